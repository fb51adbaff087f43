"""Scoring of stored cluster assignments: counts, contingency, ARI, NMI, silhouette, Davies-Bouldin
and Calinski-Harabasz, with the validity rules of the sweep.

Noise (-1) is scored as one more cluster by every metric, but is left out of the cluster count that
gates the internal metrics. Label-based metrics (ARI, NMI) come from the class-by-cluster
contingency table, an aggregate with at most classes × clusters rows per run. Centroid metrics use
``Summarizer`` (JVM-side vector aggregation). Silhouette needs all pairwise distances and runs on
the blocked pair join, once per (study, representation) for all runs of that representation. Where all rows of a
representation fit one block, their silhouettes are summed up in the task that has the distances.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterlab.functions.text import run_key_algorithm, run_key_representation
from clusterlab.operators.pairs import (
    assign_blocks,
    dense_matrix,
    distances,
    pair_distances,
    run_pairs,
    split_blocks,
    stack,
)
from clusterlab.session import cut_lineage, ship_package

RUN = ["study", "run_key"]
VECTOR = ["study", "representation", "row_id"]
ABSENT = -2  # label of a row that is not part of a run
CENTROID_BLOCK_ROWS = 4096
SILHOUETTE_BLOCK_ROWS = 1024


def distinct_assignments(assignments: DataFrame) -> DataFrame:
    """One row per (study, run_key, row_id); stored repeats are identical copies."""
    return assignments.dropDuplicates(["study", "run_key", "row_id"])


def with_run_parts(df: DataFrame, key: str = "run_key") -> DataFrame:
    """Add the algorithm and representation named in a run key."""
    return df.withColumn("algorithm", run_key_algorithm(key)).withColumn("representation", run_key_representation(key))


def cluster_counts(assign: DataFrame) -> DataFrame:
    """Rows, non-noise clusters and noise rows of every label file."""
    return assign.groupBy(*RUN).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.when(F.col("cluster") != -1, F.col("cluster"))).alias("n_clusters_found"),
        F.count_if(F.col("cluster") == -1).alias("n_noise"),
    )


def cluster_sizes(assign: DataFrame) -> DataFrame:
    """Rows per cluster of every run, noise included, with the cluster's share of the run."""
    sizes = assign.groupBy(*RUN, "cluster").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy(*RUN))
    return sizes.select(*RUN, "cluster", "n", (F.col("n") / total).alias("share"))


def labelled(assign: DataFrame, labels: DataFrame) -> DataFrame:
    """Assignment rows whose row has a non-NULL current class, with that class.

    Label files repeat so much that they are hundreds of times smaller on disk than in memory. Spark would take them for a
    small table by their file size and broadcast them, so the join is told to sort both sides.
    """
    known = labels.where(F.col("label").isNotNull()).select("row_id", "label")
    return assign.join(known.hint("merge"), "row_id")


def contingency_table(assign_labelled: DataFrame) -> DataFrame:
    """Class-by-cluster counts per run."""
    return assign_labelled.groupBy(*RUN, "label", "cluster").agg(F.count("*").alias("n"))


def _pairs(x: Column) -> Column:
    return x.cast("double") * (x.cast("double") - 1.0) / 2.0


def adjusted_rand(cont: DataFrame, runs: DataFrame) -> DataFrame:
    """Adjusted Rand index per run, in double precision; 1.0 when the expected and maximum indices agree.

    ``runs`` lists every (study, run_key) to report, so a run without labelled rows still gets a row.
    """
    cells = cont.groupBy(*RUN).agg(F.sum(_pairs(F.col("n"))).alias("s"), F.sum("n").alias("n"))
    a = cont.groupBy(*RUN, "label").agg(F.sum("n").alias("a")).groupBy(*RUN).agg(F.sum(_pairs(F.col("a"))).alias("A"))
    b = cont.groupBy(*RUN, "cluster").agg(F.sum("n").alias("b")).groupBy(*RUN).agg(F.sum(_pairs(F.col("b"))).alias("B"))
    j = runs.join(cells, RUN, "left").join(a, RUN, "left").join(b, RUN, "left").fillna(0, ["s", "n", "A", "B"])
    total = _pairs(F.col("n"))
    e = F.when(total == 0, F.lit(0.0)).otherwise(F.col("A") * F.col("B") / total)
    mean = (F.col("A") + F.col("B")) / 2.0
    ari = F.when(mean == e, F.lit(1.0)).otherwise((F.col("s") - e) / (mean - e))
    return j.select(*RUN, ari.alias("ari"))


def normalized_mutual_info(cont: DataFrame, runs: DataFrame) -> DataFrame:
    """NMI with arithmetic-mean normalisation; 1.0 for two single groups, 0.0 when MI is 0."""
    a = cont.groupBy(*RUN, "label").agg(F.sum("n").alias("a"))
    b = cont.groupBy(*RUN, "cluster").agg(F.sum("n").alias("b"))
    n = cont.groupBy(*RUN).agg(F.sum("n").alias("total"))
    cells = cont.join(a, [*RUN, "label"]).join(b, [*RUN, "cluster"]).join(n, RUN)
    mi = cells.groupBy(*RUN).agg(
        F.sum(
            F.col("n") / F.col("total") * F.log(F.col("total") * F.col("n") / (F.col("a").cast("double") * F.col("b")))
        ).alias("mi")
    )
    h_class = a.join(n, RUN).groupBy(*RUN).agg(
        (-F.sum(F.col("a") / F.col("total") * F.log(F.col("a") / F.col("total")))).alias("hc"),
        F.count("*").alias("n_classes"),
    )
    h_cluster = b.join(n, RUN).groupBy(*RUN).agg(
        (-F.sum(F.col("b") / F.col("total") * F.log(F.col("b") / F.col("total")))).alias("hk"),
        F.count("*").alias("n_clusters"),
    )
    j = runs.join(mi, RUN, "left").join(h_class, RUN, "left").join(h_cluster, RUN, "left").fillna(
        0, ["mi", "hc", "hk", "n_classes", "n_clusters"]
    )
    mi_c = F.greatest(F.col("mi"), F.lit(0.0))
    norm = (F.col("hc") + F.col("hk")) / 2.0
    nmi = (
        F.when((F.col("n_classes") <= 1) & (F.col("n_clusters") <= 1), F.lit(1.0))
        .when(mi_c == 0.0, F.lit(0.0))
        .otherwise(mi_c / F.greatest(norm, F.lit(np.finfo(np.float64).eps)))
    )
    return j.select(*RUN, nmi.alias("nmi"))


# --- scored rows -------------------------------------------------------------------------------


def scored_rows(
    assign: DataFrame, labels: DataFrame, valid: DataFrame, sparse_rows: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """The rows each run is scored on: labelled rows with a feature vector of the run's representation.

    Dense runs take the first k values of the study's valid stored vector; ``full_sparse`` runs take
    the row of the scaled sparse matrix (``sparse_rows``). Returns ``study, run_key, representation, row_id, cluster`` and,
    once for all runs, the vectors ``study, representation, row_id, features | indices, values``.
    """
    parts = with_run_parts(labelled(assign, labels)).select(*RUN, "representation", "row_id", "cluster")
    used = with_run_parts(assign.select(*RUN).distinct()).select("study", "representation").distinct()
    k = F.substring_index(F.col("representation"), "_", -1).cast("int")
    vectors = used.where(F.col("representation").startswith("svd_")).join(valid, "study").select(
        "study",
        "representation",
        "row_id",
        F.slice("features", F.lit(1), k).alias("features"),
        F.lit(None).cast("array<int>").alias("indices"),
        F.lit(None).cast("array<double>").alias("values"),
    )
    if sparse_rows is not None:
        members = parts.where(F.col("representation") == "full_sparse").select("study", "representation", "row_id").distinct()
        vectors = vectors.unionByName(
            members.join(sparse_rows.select("row_id", "indices", "values"), "row_id").select(
                "study", "representation", "row_id", F.lit(None).cast("array<double>").alias("features"), "indices", "values"
            )
        )
    vectors = cut_lineage(vectors)
    return cut_lineage(parts.join(vectors.select(*VECTOR), VECTOR, "left_semi")), vectors


def _vectors_of(scored: DataFrame) -> DataFrame:
    """The vectors of scored rows that carry them along."""
    return scored.select(*VECTOR, "features", "indices", "values").dropDuplicates(VECTOR)


def scoring_gate(scored: DataFrame) -> DataFrame:
    """Per run: scored rows, non-noise clusters, noise rows, and whether internal metrics are defined.

    Defined when ``2 <= non-noise clusters < rows`` and ``2 <= clusters counting noise <= rows - 1``.
    """
    counts = scored.groupBy(*RUN).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.when(F.col("cluster") != -1, F.col("cluster"))).alias("n_clusters_found"),
        F.count_if(F.col("cluster") == -1).alias("n_noise"),
        F.count_distinct("cluster").alias("k_all"),
    )
    valid = (
        (F.col("n_clusters_found") >= 2)
        & (F.col("n_clusters_found") < F.col("n_rows"))
        & (F.col("k_all") >= 2)
        & (F.col("k_all") <= F.col("n_rows") - 1)
    )
    return counts.withColumn("valid", valid)


def _dist(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v))


def _cluster_totals(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows and vector sum of every cluster of every run in one block."""
    x, labels = dense_matrix(rows["features"]), np.stack(rows["labels"].to_numpy())
    out = []
    for run in range(labels.shape[1]):
        for cluster in np.unique(labels[:, run]):
            if cluster != ABSENT:
                own = labels[:, run] == cluster
                out.append((run, cluster, own.sum(), x[own].sum(axis=0)))
    found = pd.DataFrame(out, columns=["run_idx", "cluster", "n", "total"])
    return found.assign(**{key: rows[key].iloc[0] for key in ("study", "representation", "blk")})


def _centroid_distances(rows: pd.DataFrame, centroids: pd.DataFrame) -> pd.DataFrame:
    """Summed distances, and their squares, from the rows of one block to the centroids of their clusters."""
    out = []
    if len(rows) and len(centroids):
        x, labels = dense_matrix(rows["features"]), np.stack(rows["labels"].to_numpy())
        for run, cluster, c in zip(centroids["run_idx"], centroids["cluster"], centroids["c"], strict=True):
            squares = ((x[labels[:, run] == cluster] - c) ** 2).sum(axis=1)
            out.append((rows["study"].iloc[0], rows["representation"].iloc[0], run, cluster, np.sqrt(squares).sum(), squares.sum()))
    return pd.DataFrame(out, columns=["study", "representation", "run_idx", "cluster", "d", "d2"])


def centroid_scores(scored_dense: DataFrame, vectors: DataFrame | None = None) -> DataFrame:
    """Davies-Bouldin and Calinski-Harabasz per run (ungated) from dense scored rows.

    All runs of a representation are scored in two passes over its vectors, block by block; only sums per cluster are shuffled.
    """
    ship_package(scored_dense.sparkSession)
    group = ["study", "representation"]
    rows, runs = _run_label_rows(scored_dense, vectors=vectors)
    blocked = assign_blocks(rows.select(*VECTOR, "features", "labels"), group, CENTROID_BLOCK_ROWS).drop("n_blocks")
    blocked = cut_lineage(blocked.repartition(*group, "blk"))
    each = "study string, representation string, run_idx int, cluster int"
    totals = cut_lineage(blocked.groupBy(*group, "blk").applyInPandas(_cluster_totals, f"{each}, blk int, n long, total array<double>"))
    cluster = [*group, "run_idx", "cluster"]
    summed = Summarizer.sum(array_to_vector("total"))
    cent = totals.groupBy(*cluster).agg(F.sum("n").alias("n_i"), vector_to_array(summed).alias("total"))
    cent = cut_lineage(cent.withColumn("c", F.transform("total", lambda v: v / F.col("n_i"))))
    needed = totals.select(*cluster, "blk").join(cent.select(*cluster, "c"), cluster).withColumnsRenamed({"study": "of", "representation": "at", "blk": "to"})
    dist = blocked.groupBy(*group, "blk").cogroup(needed.groupBy("of", "at", "to")).applyInPandas(_centroid_distances, f"{each}, d double, d2 double")
    spread = dist.groupBy(*cluster).agg(F.sum("d").alias("d"), F.sum("d2").alias("w_i"))
    overall = cent.groupBy(*group, "run_idx").agg(F.sum("n_i").alias("n"), vector_to_array(Summarizer.sum(array_to_vector("total"))).alias("m"))
    overall = overall.withColumn("m", F.transform("m", lambda v: v / F.col("n")))
    per_cluster = cent.join(spread, cluster).join(overall, [*group, "run_idx"]).join(runs, [*group, "run_idx"])
    per_cluster = cut_lineage(per_cluster.select(*RUN, "cluster", "n_i", "c", "w_i", "n", "m", (F.col("d") / F.col("n_i")).alias("s_i")))
    ch_parts = per_cluster.groupBy(*RUN).agg(
        F.sum(F.col("n_i") * F.pow(_dist(F.col("c"), F.col("m")), 2)).alias("B"),
        F.sum("w_i").alias("W"),
        F.count("*").alias("k"),
        F.first("n").alias("n"),
    )
    ch = F.when(F.col("W") == 0.0, F.lit(1.0)).otherwise(
        (F.col("B") / (F.col("k") - 1)) / (F.col("W") / (F.col("n") - F.col("k")))
    )
    left = per_cluster.select(*RUN, "cluster", "c", "s_i")
    right = per_cluster.select(*RUN, F.col("cluster").alias("cluster2"), F.col("c").alias("c2"), F.col("s_i").alias("s_j"))
    pairs = left.join(right, RUN).where(F.col("cluster") != F.col("cluster2"))
    d_ij = _dist(F.col("c"), F.col("c2"))
    r = F.when(d_ij == 0.0, F.lit(0.0)).otherwise((F.col("s_i") + F.col("s_j")) / d_ij)
    worst = pairs.groupBy(*RUN, "cluster").agg(F.max(r).alias("r"))
    db = worst.groupBy(*RUN).agg(F.avg("r").alias("davies_bouldin"))
    return ch_parts.select(*RUN, ch.alias("calinski_harabasz")).join(db, RUN, "left")


# --- silhouette ---------------------------------------------------------------------------------


def _run_label_rows(
    scored: DataFrame, subset_col: str | None = None, vectors: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Rows of each (study, representation) with one label per run of that representation.

    Returns the rows (``labels`` array, ``ABSENT`` where a row is not scored in a run) and the run
    index table ``(study, representation, run_idx, run_key)``. Labels meet first; each row then gets its vector once.
    """
    vectors = _vectors_of(scored) if vectors is None else vectors
    runs = scored.select("study", "representation", "run_key").distinct()
    runs = runs.withColumn(
        "run_idx",
        (F.row_number().over(Window.partitionBy("study", "representation").orderBy("run_key")) - 1).cast("int"),
    )
    runs = cut_lineage(runs)
    n_runs = runs.groupBy("study", "representation").agg(F.count("*").cast("int").alias("n_runs"))
    idx = scored.join(runs, ["study", "representation", "run_key"])
    agg = [F.map_from_entries(F.collect_list(F.struct("run_idx", "cluster"))).alias("m")]
    if subset_col:
        agg.append(F.map_from_entries(F.collect_list(F.struct("run_idx", subset_col))).alias("sm"))
    rows = idx.groupBy(*VECTOR).agg(*agg).join(n_runs, ["study", "representation"])
    seq = F.sequence(F.lit(0), F.col("n_runs") - 1)
    rows = rows.withColumn(
        "labels", F.transform(seq, lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(ABSENT)))
    )
    if subset_col:
        rows = rows.withColumn(
            "in_subset", F.transform(seq, lambda i: F.coalesce(F.element_at(F.col("sm"), i), F.lit(False)))
        ).drop("sm")
    return rows.drop("m", "n_runs").join(vectors, VECTOR), runs


def _run_sums(d: np.ndarray, lab_from: np.ndarray, lab_to: np.ndarray, keep_from: np.ndarray) -> Iterator[tuple]:
    """For each run: its index, the rows of one side, the clusters of the other with their counts, the distance sums from
    every row to each cluster, and whether it is the row's own."""
    for r in range(lab_from.shape[1]):
        present_to = lab_to[:, r] != ABSENT
        rows = (lab_from[:, r] != ABSENT) & keep_from[:, r]
        if not rows.any() or not present_to.any():
            continue
        clusters, inv = np.unique(lab_to[present_to, r], return_inverse=True)
        onehot = np.zeros((present_to.sum(), len(clusters)))
        onehot[np.arange(len(inv)), inv] = 1.0
        yield r, rows, clusters, onehot.sum(0), d[np.ix_(rows, present_to)] @ onehot, lab_from[rows, r][:, None] == clusters


def _cluster_sums(d: np.ndarray, lab_from: np.ndarray, lab_to: np.ndarray, ids_from: np.ndarray, keep_from: np.ndarray) -> list[pd.DataFrame]:
    """Distance sums and counts of two blocks, to be added to those of the other blocks."""
    return [
        pd.DataFrame(
            {
                "run_idx": np.full(sums.size, r, dtype=np.int32),
                "row_id": np.repeat(ids_from[rows], len(clusters)),
                "cluster": np.tile(clusters, len(sums)).astype(np.int32),
                "dsum": sums.ravel(),
                "cnt": np.tile(counts, len(sums)).astype(np.int64),
                "own": own.ravel(),
            }
        )
        for r, rows, clusters, counts, sums, own in _run_sums(d, lab_from, lab_to, keep_from)
    ]


def _whole_group(d: np.ndarray, lab_from: np.ndarray, lab_to: np.ndarray, _: np.ndarray, keep_from: np.ndarray) -> list[pd.DataFrame]:
    """The summed silhouettes of each run's rows and their number, where ``d`` has the distances to all rows of the group."""
    found = []
    for r, _, _, counts, sums, own in _run_sums(d, lab_from, lab_to, keep_from):
        others = counts[own.argmax(1)] - 1
        a = sums[own] / np.maximum(others, 1)
        b = np.where(own, np.inf, sums / counts).min(1)
        most = np.maximum(a, b)
        defined = (others > 0) & np.isfinite(b) & (most > 0)
        found.append((r, ((b - a)[defined] / most[defined]).sum(), len(sums)))
    totals = pd.DataFrame(found, columns=["run_idx", "dsum", "cnt"])
    return [totals.assign(row_id=None, cluster=None, own=None)] if found else []


def _subset_sums(pdf: pd.DataFrame, metric: str, n_runs: int, reduce: Callable[..., list[pd.DataFrame]]) -> list[pd.DataFrame]:
    """What ``reduce`` makes of the chosen rows of two blocks; no other row's distances are computed."""
    in_lo, in_hi, self_pair = split_blocks(pdf)
    sides = [(pdf[in_lo], pdf[in_hi])] if self_pair else [(pdf[in_lo], pdf[in_hi]), (pdf[in_hi], pdf[in_lo])]
    parts = []
    for rows, others in sides:
        keep = stack(rows["in_subset"], bool, n_runs)
        chosen = keep.any(axis=1)
        if not chosen.any() or others.empty:
            continue
        rows, ids = rows[chosen], rows["row_id"].to_numpy()[chosen]
        d = distances(rows, others, metric)
        d[ids[:, None] == others["row_id"].to_numpy()] = 0.0
        parts += reduce(d, stack(rows["labels"], np.int64, n_runs), stack(others["labels"], np.int64, n_runs), ids, keep[chosen])
    return parts


def silhouette_sums(
    scored: DataFrame, block_size: int = SILHOUETTE_BLOCK_ROWS, subset: DataFrame | None = None, vectors: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Per (run, row, cluster): summed Euclidean distance from the row to the cluster's rows, their count, and whether it is
    the row's ``own`` cluster. Runs whose rows share one block have a single row instead, with the sum of their silhouettes
    and the number of rows; its ``row_id``, ``cluster`` and ``own`` are NULL.

    With ``subset`` (``study, run_key, row_id`` rows to score), only those rows get sums, each still
    against every scored row of its run.
    """
    if subset is not None:
        marked = scored.join(subset.withColumn("_in", F.lit(True)), [*RUN, "row_id"], "left").withColumn(
            "_in", F.coalesce("_in", F.lit(False))
        )
        rows, runs = _run_label_rows(marked, "_in", vectors)
    else:
        rows, runs = _run_label_rows(scored, vectors=vectors)

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        rep = pdf["representation"].iloc[0]
        metric = "sparse_euclidean" if rep == "full_sparse" else "euclidean"
        n_runs = len(pdf["labels"].iloc[0])
        reduce = _whole_group if pdf["n_blocks"].iloc[0] == 1 else _cluster_sums
        if "in_subset" in pdf.columns:
            parts = _subset_sums(pdf, metric, n_runs, reduce)
        else:
            left, right, d, self_pair = pair_distances(pdf, metric)
            lab_l = stack(left["labels"], np.int64, n_runs)
            lab_r = lab_l if self_pair else stack(right["labels"], np.int64, n_runs)
            parts = reduce(d, lab_l, lab_r, left["row_id"].to_numpy(), np.ones_like(lab_l, dtype=bool))
            if not self_pair:
                parts += _cluster_sums(d.T, lab_r, lab_l, right["row_id"].to_numpy(), np.ones_like(lab_r, dtype=bool))
        if parts:
            out = pd.concat(parts, ignore_index=True)
        else:
            out = pd.DataFrame({"run_idx": pd.Series([], dtype="int32"), "row_id": pd.Series([], dtype="int64"),
                                "cluster": pd.Series([], dtype="int32"), "dsum": pd.Series([], dtype="float64"),
                                "cnt": pd.Series([], dtype="int64"), "own": pd.Series([], dtype="bool")})
        out["study"] = pdf["study"].iloc[0]
        out["representation"] = rep
        return out[["study", "representation", "run_idx", "row_id", "cluster", "dsum", "cnt", "own"]]

    schema = "study string, representation string, run_idx int, row_id long, cluster int, dsum double, cnt long, own boolean"
    # All sums of a row meet once; the steps that follow need no further exchange.
    partial = run_pairs(rows, ["study", "representation"], kernel, schema, block_size).repartition(*VECTOR)
    sums = partial.groupBy("study", "representation", "run_idx", "row_id", "cluster", "own").agg(
        F.sum("dsum").alias("dsum"), F.sum("cnt").alias("cnt")
    )
    return sums, runs


def silhouette_from_sums(sums: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean silhouette per run from the distance sums (ungated); also the number of rows scored."""
    run = ["study", "representation", "run_idx"]
    per_row = sums.groupBy(*run, "row_id").agg(
        F.max(F.when(F.col("own"), F.col("dsum"))).alias("own_sum"),
        F.max(F.when(F.col("own"), F.col("cnt"))).alias("own_cnt"),
        F.min(F.when(~F.col("own"), F.col("dsum") / F.col("cnt"))).alias("b"),
        F.max(F.when(F.col("own").isNull(), F.struct("dsum", "cnt"))).alias("whole"),
    )
    a = F.when(F.col("own_cnt") > 1, F.col("own_sum") / (F.col("own_cnt") - 1))
    b = F.col("b")
    s = (
        F.when((F.col("own_cnt") <= 1) | a.isNull() | b.isNull(), F.lit(0.0))
        .when(F.greatest(a, b) == 0.0, F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    n = F.sum(F.coalesce("whole.cnt", F.lit(1)))
    means = per_row.groupBy(*run).agg((F.sum(F.coalesce("whole.dsum", s)) / n).alias("silhouette"), n.alias("n_scored"))
    return means.join(runs, run).select(*RUN, "silhouette", "n_scored")


def silhouette(scored: DataFrame, block_size: int = SILHOUETTE_BLOCK_ROWS, vectors: DataFrame | None = None) -> DataFrame:
    """Exact mean Euclidean silhouette per run (ungated)."""
    sums, runs = silhouette_sums(scored, block_size, vectors=vectors)
    return silhouette_from_sums(sums, runs).select(*RUN, "silhouette")


def silhouette_subset(scored: DataFrame, sample_rows: int = 1000, seed: int = 17) -> DataFrame:
    """Rows to score for the estimate: at least ``min(n, sample_rows)`` per run, chosen by a seeded hash.

    A per-run hash threshold a few standard deviations above ``sample_rows/n`` keeps the choice
    independent of clusters and avoids ranking a whole run; a run that comes up short doubles it until enough rows pass.
    """
    u = F.xxhash64(F.lit(seed), F.col("row_id")).cast("double") / F.lit(2.0**64) + F.lit(0.5)
    target = F.lit(float(sample_rows)) + F.lit(6.0 * math.sqrt(sample_rows))
    sizes = scored.groupBy(*RUN).agg(F.count("*").alias("n"))
    doublings = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(u, F.lit(1e-18)) * F.col("n") / target)))
    rows = scored.select(*RUN, "row_id").join(sizes, RUN).withColumn("level", doublings)
    so_far = F.sum("rows").over(Window.partitionBy(*RUN).orderBy("level"))
    levels = rows.groupBy(*RUN, "n", "level").agg(F.count("*").alias("rows")).withColumn("so_far", so_far)
    chosen = levels.where(F.col("so_far") >= F.least("n", F.lit(sample_rows))).groupBy(*RUN).agg(F.min("level").alias("last"))
    return rows.join(chosen, RUN).where("level <= last").select(*RUN, "row_id")


def sampled_silhouette(
    scored: DataFrame, sample_rows: int = 1000, block_size: int = SILHOUETTE_BLOCK_ROWS, vectors: DataFrame | None = None
) -> DataFrame:
    """Silhouette estimated from a subset of rows, each scored against all rows of its run (ungated)."""
    subset = silhouette_subset(scored, sample_rows)
    sums, runs = silhouette_sums(scored, block_size, subset, vectors)
    return silhouette_from_sums(sums, runs).select(*RUN, F.col("silhouette").alias("silhouette_est"), "n_scored")


def score_runs(
    scored: DataFrame, cont: DataFrame, runs: DataFrame, block_size: int = SILHOUETTE_BLOCK_ROWS, vectors: DataFrame | None = None
) -> DataFrame:
    """All scores per run with the validity rules; ``runs`` lists the runs to report.

    The vectors of the scored rows are columns of ``scored``, or a table of their own (see ``scored_rows``).
    """
    gate = scoring_gate(scored)
    valid_runs = gate.where("valid").select(*RUN)
    internal = scored.join(valid_runs, RUN, "left_semi")
    sil = silhouette(internal, block_size, vectors)
    dense = internal.where(F.col("representation") != "full_sparse")
    cent = centroid_scores(dense, vectors)
    out = (
        runs.join(gate.drop("k_all", "valid"), RUN, "left")
        .join(sil, RUN, "left")
        .join(cent, RUN, "left")
        .join(adjusted_rand(cont, runs), RUN, "left")
        .join(normalized_mutual_info(cont, runs), RUN, "left")
    )
    return out.select(
        *RUN,
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_clusters_found", F.lit(0)).cast("long").alias("n_clusters_found"),
        F.coalesce("n_noise", F.lit(0)).cast("long").alias("n_noise"),
        "silhouette",
        "davies_bouldin",
        "calinski_harabasz",
        "ari",
        "nmi",
    )
