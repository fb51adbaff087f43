"""Entry points: one function per job or report, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the input tables (``term_entries``, ``title_labels``,
``feature_terms``, ``reduced_vectors``, ``sweep_runs``, ``cluster_assignments``). Each function
returns the job's result as a DataFrame; jobs that store tables write them under the session's
output folder (see ``session.output_root``) and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterlab.functions.text import ALGORITHMS
from clusterlab.operators import agreement, drift
from clusterlab.operators import dbscan as dbs
from clusterlab.operators import gmm
from clusterlab.operators import kmeans as km
from clusterlab.operators import matrix as mx
from clusterlab.operators import birch
from clusterlab.operators import catalogue
from clusterlab.operators import minibatch as mb
from clusterlab.operators import models
from clusterlab.operators import metrics as mt
from clusterlab.operators import preprocess as pp
from clusterlab.operators import profile as pf
from clusterlab.operators import runs as rn
from clusterlab.operators import svd
from clusterlab.operators import vectors as vx
from clusterlab.operators import ward
from clusterlab.operators.pairs import near_blocks
from clusterlab.operators.title_words import word_cells
from clusterlab.plans import sweep as sw
from clusterlab.plans.context import Inputs
from clusterlab.session import cut_lineage, path_exists, stored_path
from clusterlab.sources import sinks

# Loads at or after this instant are the late batch merged into the matrix built from earlier loads.
LATE_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)

# Rows that arrive from this instant on are labelled by models of the earlier ones: so many clusters, or DBSCAN's eps and min_samples.
MODEL_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
NEW_ROW_CLUSTERS = 7
NEW_ROW_DENSITY = (1.0, 5)

# Ranks of the stored reductions. One SVD at the first rank serves all; each lower rank is the leading part of it.
SVD_RANKS = (100, 50, 20, 3, 2)


# --- the term matrix --------------------------------------------------------------------------


def current_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current catalogue record per row, stored as a table."""
    inp = Inputs(spark, base_dir)
    return sinks.write_parquet(inp.current, stored_path(spark, base_dir, "current_labels"))


def load_term_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the labelled sparse matrix; invalid entries go to a quarantine table with their reason."""
    inp = Inputs(spark, base_dir)
    sinks.write_parquet(mx.quarantined_entries(inp.entries, inp.width), stored_path(spark, base_dir, "quarantined_entries"))
    return sinks.write_parquet(inp.matrix, stored_path(spark, base_dir, "term_matrix"))


def matrix_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return pf.matrix_profile(inp.row_ids, inp.cells, inp.width)


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return pf.class_distribution(inp.row_labels)


def _first_rows(inp: Inputs, n: int) -> DataFrame:
    """The ``n`` matrix rows with the smallest ids; only their entries are built into rows."""
    first = F.broadcast(inp.row_ids.orderBy("row_id").limit(n))
    entries, titles = (table.join(first, "row_id", "left_semi") for table in (inp.entries, inp.title_labels))
    return mx.load_term_matrix(entries, titles, inp.width)


def duplicate_rows_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checked, unique and duplicate rows among the first 5,000 rows of the matrix."""
    return pf.duplicate_rows_prefix(_first_rows(Inputs(spark, base_dir), 5000), None)


def duplicate_row_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return pf.duplicate_row_groups(inp.matrix)


def column_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return pf.column_activity(inp.cells, inp.feature_terms, inp.n_rows)


def approx_top_features(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return pf.approx_top_features(inp.cells, inp.feature_terms, 20)


def approx_row_nnz_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return pf.row_nnz_quantiles(inp.matrix)


def inspect_term_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inspection report: size, sparsity, classes, leading-row duplicates and column activity."""
    inp = Inputs(spark, base_dir)
    profile = pf.matrix_profile(inp.row_ids, inp.cells, inp.width)
    classes = inp.row_labels.agg(
        F.count_distinct("label").alias("n_classes"), F.count_if(F.col("label").isNull()).alias("n_unlabelled")
    )
    dups = pf.duplicate_rows_prefix(_first_rows(inp, 5000), None).select(
        F.col("n_checked").alias("dup_checked"),
        F.col("n_unique").alias("dup_unique"),
        F.col("n_duplicates").alias("dup_duplicates"),
    )
    activity = pf.column_activity(inp.cells, inp.feature_terms, inp.n_rows).agg(
        F.count_if("empty").alias("empty_columns"), F.count_if("full").alias("full_columns")
    )
    return profile.crossJoin(classes).crossJoin(dups).crossJoin(activity).select(
        "n_rows",
        "n_cols",
        "nnz",
        "sparsity",
        F.col("n_classes").cast("long"),
        F.col("n_unlabelled").cast("long"),
        "dup_checked",
        "dup_unique",
        "dup_duplicates",
        F.col("empty_columns").cast("long"),
        F.col("full_columns").cast("long"),
    )


def merge_late_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells changed by loads after the cutoff; the stored matrix built from earlier loads is upserted."""
    inp = Inputs(spark, base_dir)
    changes = mx.late_changes(inp.entries, inp.width, LATE_CUTOFF)
    base_entries = inp.entries.where(F.col("loaded_at") < F.lit(LATE_CUTOFF))
    path = stored_path(spark, base_dir, "matrix_cells")
    stored = sinks.write_parquet(mx.cells(base_entries, inp.width), path)
    stored_changes = sinks.write_parquet(changes, stored_path(spark, base_dir, "late_changes"))
    sinks.write_parquet(cut_lineage(mx.apply_changes(stored, stored_changes)), path)
    return stored_changes.select("row_id", "feature", "old_value", "new_value")


def monitor_term_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's new titles against all earlier ones: new columns, values beyond the scale, drift of column use."""
    inp = Inputs(spark, base_dir)
    return drift.term_drift(inp.entries, inp.cells)


def drop_empty_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column mask, stored with the fitted scaler."""
    inp = Inputs(spark, base_dir)
    model = sinks.write_parquet(inp.scales, stored_path(spark, base_dir, "scaler"))
    return pp.column_mask(model)


def column_scales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted max-abs scaler, stored as a model table."""
    inp = Inputs(spark, base_dir)
    return sinks.write_parquet(inp.scales, stored_path(spark, base_dir, "scaler"))


def scale_term_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return sinks.write_parquet(inp.scaled, stored_path(spark, base_dir, "scaled_matrix"))


def stratified_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact stratified sample of the labelled rows; stored with the rows' scaled features."""
    inp = Inputs(spark, base_dir)
    labelled = inp.row_labels.where(F.col("label").isNotNull())
    counts = {r["label"]: int(r["n"]) for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n = pp.sample_size(sum(counts.values()))
    sample = pp.stratified_sample(labelled, n, 42, counts)
    stored = sinks.write_parquet(
        sample.join(inp.scaled_rows_of(sample), "row_id"), stored_path(spark, base_dir, "sample")
    )
    return stored.select("row_id", "label")


# --- stored reductions ------------------------------------------------------------------------


def validate_reduced_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    sinks.write_parquet(vx.rejected_vectors(inp.reduced_vectors), stored_path(spark, base_dir, "rejected_vectors"))
    return inp.vector_status.select("study", "row_id", "width", "status")


def class_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return vx.class_projection(inp.valid, inp.current)


# --- the runs table and its reports -----------------------------------------------------------


def load_run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed runs table, stored as CSV with a header and read back."""
    inp = Inputs(spark, base_dir)
    runs = inp.runs
    path = stored_path(spark, base_dir, "clustering_metrics_csv")
    sinks.write_csv(runs, path)
    return sinks.read_csv(spark, path, runs.schema)


def best_run_per_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return rn.best_run_per_group(Inputs(spark, base_dir).runs)


def representative_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return rn.representative_runs(Inputs(spark, base_dir).runs)


def runtime_of_best_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return rn.runtime_of_best_runs(Inputs(spark, base_dir).runs)


def dbscan_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The DBSCAN parameter table, stored as one table per representation."""
    grid = rn.dbscan_grid(Inputs(spark, base_dir).runs)
    return sinks.write_parquet(grid, stored_path(spark, base_dir, "dbscan_grid"), ["representation"])


def dbscan_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return rn.dbscan_heatmap(Inputs(spark, base_dir).runs)


def k_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The choice-of-k table, stored as one table per algorithm."""
    grid = rn.k_grid(Inputs(spark, base_dir).runs)
    return sinks.write_parquet(grid, stored_path(spark, base_dir, "k_grid"), ["algorithm"])


def k_selection_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return rn.k_selection_curve(Inputs(spark, base_dir).runs)


def run_captions(spark: SparkSession, base_dir: str) -> DataFrame:
    return rn.run_captions(Inputs(spark, base_dir).runs)


def write_run_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's configuration; also written as one JSON object per run with only passed parameters."""
    configs = rn.run_configs(Inputs(spark, base_dir).runs)
    sinks.write_json_lines(rn.config_json(configs), stored_path(spark, base_dir, "run_configs"))
    return configs


def cluster_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    chosen = rn.representative_runs(inp.runs)
    assign = inp.assignments.withColumnRenamed("run_key", "run_id")
    return rn.cluster_projection(chosen, assign, inp.valid)


# --- stored label files -----------------------------------------------------------------------


def cluster_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return mt.cluster_counts(inp.assignments).select(
        "study", "run_key", F.col("n_rows").cast("long"), F.col("n_clusters_found").cast("long"), F.col("n_noise").cast("long")
    )


def cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.cluster_sizes(Inputs(spark, base_dir).assignments)


def contingency_table(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return mt.contingency_table(mt.labelled(inp.assignments, inp.current))


def adjusted_rand(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    cont = mt.contingency_table(mt.labelled(inp.assignments, inp.current))
    return mt.adjusted_rand(cont, inp.stored_runs)


def normalized_mutual_info(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    cont = mt.contingency_table(mt.labelled(inp.assignments, inp.current))
    return mt.normalized_mutual_info(cont, inp.stored_runs)


def run_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored runs ranked by how well their clusters agree with those of their study's other runs."""
    return agreement.run_agreement(Inputs(spark, base_dir).assignments)


def write_cluster_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every run's labels partitioned by study and run, then read the table back."""
    inp = Inputs(spark, base_dir)
    rows = inp.assignments.select("study", F.col("run_key").alias("run_id"), "row_id", "cluster")
    path = stored_path(spark, base_dir, "cluster_assignments")
    # Rows of a run meet first: otherwise every task would write a file for every run.
    sinks.overwrite_partitions(rows.hint("rebalance", "study", "run_id"), path, ["study", "run_id"])
    return sinks.read_parquet(spark, path, rows.schema).select("study", "run_id", "row_id", "cluster")


def runs_missing_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return inp.runs.join(
        inp.stored_runs.withColumnRenamed("run_key", "run_id"), ["study", "run_id"], "left_anti"
    ).select("study", "run_id", "run_seq", "algorithm", "representation")


def assignments_for_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of every run in the runs table; runs without a label file are stored as errors."""
    inp = Inputs(spark, base_dir)
    chosen = inp.runs.select("study", "run_id")
    missing = chosen.join(inp.stored_runs.withColumnRenamed("run_key", "run_id"), ["study", "run_id"], "left_anti")
    sinks.write_parquet(
        missing.withColumn("error", F.lit("no stored labels for run")), stored_path(spark, base_dir, "assignment_errors")
    )
    assign = inp.assignments.withColumnRenamed("run_key", "run_id")
    return assign.join(chosen, ["study", "run_id"], "left_semi").select("study", "run_id", "row_id", "cluster")


def orphan_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    per_run = inp.assignments.groupBy("study", "run_key").agg(F.count("*").alias("n_rows"))
    unknown = inp.assignments.join(inp.study_rows, ["study", "row_id"], "left_anti").groupBy("study", "run_key").agg(
        F.count("*").alias("unknown_rows")
    )
    known_runs = inp.runs.select("study", F.col("run_id").alias("run_key")).distinct().withColumn("has_metrics", F.lit(True))
    out = per_run.join(unknown, ["study", "run_key"], "left").join(known_runs, ["study", "run_key"], "left")
    out = out.select(
        "study",
        "run_key",
        F.col("n_rows").cast("long"),
        F.coalesce("has_metrics", F.lit(False)).alias("has_metrics"),
        F.coalesce("unknown_rows", F.lit(0)).cast("long").alias("unknown_rows"),
    )
    return out.where((~F.col("has_metrics")) | (F.col("unknown_rows") > 0))


def metrics_recheck(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    in_sample = inp.assignments.join(inp.study_rows, ["study", "row_id"], "left_semi")
    found = mt.cluster_counts(in_sample).withColumnRenamed("run_key", "run_id")
    has_labels = inp.stored_runs.withColumnRenamed("run_key", "run_id")
    runs = inp.runs.join(has_labels, ["study", "run_id"], "left_semi")
    fc = F.coalesce("n_clusters_found_f", F.lit(0)).cast("long")
    fn = F.coalesce("n_noise_f", F.lit(0)).cast("long")
    j = runs.select("study", "run_id", "n_clusters_found", "n_noise").join(
        found.select(
            "study", "run_id", F.col("n_clusters_found").alias("n_clusters_found_f"), F.col("n_noise").alias("n_noise_f")
        ),
        ["study", "run_id"],
        "left",
    )
    return j.select(
        "study",
        "run_id",
        F.col("n_clusters_found").alias("stored_clusters"),
        fc.alias("found_clusters"),
        F.col("n_noise").alias("stored_noise"),
        fn.alias("found_noise"),
        ((F.col("n_clusters_found") == fc) & (F.col("n_noise") == fn)).alias("matches"),
    )


def cluster_term_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five columns most often present in each non-noise cluster of every run."""
    inp = Inputs(spark, base_dir)
    members = inp.assignments.where(F.col("cluster") != -1).join(inp.row_ids, "row_id", "left_semi")
    sizes = members.groupBy("study", "run_key", "cluster").agg(F.count("*").alias("members"))
    hits = members.join(inp.cells.select("row_id", "feature"), "row_id").groupBy(
        "study", "run_key", "cluster", "feature"
    ).agg(F.count("*").alias("hits"))
    share = hits.join(sizes, ["study", "run_key", "cluster"]).withColumn("share", F.col("hits") / F.col("members"))
    order = Window.partitionBy("study", "run_key", "cluster").orderBy(F.desc("share"), F.asc("feature"))
    top = share.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= 5)
    return top.join(inp.feature_terms.select("feature", "term"), "feature", "left").select(
        "study", "run_key", "cluster", "rank", "feature", "term", "share"
    )


# --- scores -----------------------------------------------------------------------------------


def _scored(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    sample_ids = inp.assignments.select("row_id").distinct()
    return mt.scored_rows(inp.assignments, inp.current, inp.valid, inp.scaled_rows_of(sample_ids))


def score_stored_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    scored, vectors = _scored(inp)
    cont = mt.contingency_table(mt.labelled(inp.assignments, inp.current))
    return mt.score_runs(scored, cont, inp.stored_runs, vectors=vectors)


def silhouette_score(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    scored, vectors = _scored(inp)
    gate = mt.scoring_gate(scored).where("valid").select("study", "run_key")
    sil = mt.silhouette(scored.join(gate, ["study", "run_key"], "left_semi"), vectors=vectors)
    return inp.stored_runs.join(sil, ["study", "run_key"], "left")


def sampled_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    scored, vectors = _scored(inp)
    gate = mt.scoring_gate(scored).where("valid").select("study", "run_key")
    est = mt.sampled_silhouette(scored.join(gate, ["study", "run_key"], "left_semi"), vectors=vectors)
    subset_sizes = mt.silhouette_subset(scored).groupBy("study", "run_key").agg(F.count("*").alias("n_sub"))
    out = inp.stored_runs.join(est, ["study", "run_key"], "left").join(subset_sizes, ["study", "run_key"], "left")
    return out.select(
        "study",
        "run_key",
        "silhouette_est",
        F.coalesce("n_scored", "n_sub", F.lit(0)).cast("long").alias("n_scored"),
    )


def _centroid_metric(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    scored, vectors = mt.scored_rows(inp.assignments, inp.current, inp.valid, None)
    gate = mt.scoring_gate(scored).where("valid").select("study", "run_key")
    cent = mt.centroid_scores(scored.join(gate, ["study", "run_key"], "left_semi"), vectors)
    return inp.stored_runs.join(cent.select("study", "run_key", name), ["study", "run_key"], "left")


def davies_bouldin(spark: SparkSession, base_dir: str) -> DataFrame:
    return _centroid_metric(spark, base_dir, "davies_bouldin")


def calinski_harabasz(spark: SparkSession, base_dir: str) -> DataFrame:
    return _centroid_metric(spark, base_dir, "calinski_harabasz")


# --- DBSCAN -----------------------------------------------------------------------------------


def dbscan_euclidean(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    points = vx.dense_representations(inp.valid)
    settings = dbs.grid(dbs.EUCLIDEAN_EPS, dbs.MIN_SAMPLES)
    return dbs.dbscan(points, ["study", "representation"], settings)


def dbscan_core_points(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    points = vx.representation(inp.valid, 20)
    points, partners = near_blocks(points, ["study"], max(dbs.EUCLIDEAN_EPS) + dbs.TOLERANCE)
    counts = dbs.neighbour_counts(points, ["study"], list(dbs.EUCLIDEAN_EPS), partners=partners)
    cores = dbs.core_points(counts, dbs.grid(dbs.EUCLIDEAN_EPS, dbs.MIN_SAMPLES))
    return cores.select("study", "eps", "min_samples", "row_id", "neighbours", "is_core")


def dbscan_cosine(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    points = _sparse_study_rows(inp)
    settings = dbs.grid(dbs.COSINE_EPS, dbs.MIN_SAMPLES)
    return dbs.dbscan(points, ["study"], settings, metric="cosine")


def _sparse_study_rows(inp: Inputs) -> DataFrame:
    """Each study's sampled rows as scaled sparse rows (the full_sparse representation)."""
    ids = inp.study_rows.join(inp.row_ids, "row_id", "left_semi")
    return ids.join(inp.scaled_rows_of(ids), "row_id").select("study", "row_id", "indices", "values")


def single_dbscan_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """DBSCAN eps 1.0, min_samples 5 on svd_20 per study: labels, config and core points stored, one runs row."""
    inp = Inputs(spark, base_dir)
    points = vx.representation(inp.valid, 20)
    labels, cores = dbs.dbscan(points, ["study"], [(1.0, 5)], with_core_points=True)
    key = "dbscan_svd_20_eps-1.0_min_samples-5"
    assign = cut_lineage(labels.select("study", F.lit(key).alias("run_key"), "row_id", "cluster"))
    sinks.overwrite_partitions(assign, stored_path(spark, base_dir, "labels"), ["study", "run_key"])
    sinks.write_parquet(cores.where("is_core").select("study", "row_id", "neighbours"), stored_path(spark, base_dir, "core_points"))
    config = spark.createDataFrame(
        [("dbscan", "svd_20", "dense", 1.0, 5)],
        "algorithm string, representation string, input_type string, eps double, min_samples int",
    )
    params = F.struct("eps", "min_samples").alias("params")
    sinks.write_json_lines(
        config.select(F.to_json(F.struct("algorithm", "representation", params, "input_type")).alias("config")),
        stored_path(spark, base_dir, "config"),
    )
    scored, vectors = mt.scored_rows(assign, inp.current, inp.valid, None)
    cont = mt.contingency_table(mt.labelled(assign, inp.current))
    runs = assign.select("study", "run_key").distinct()
    scores = mt.score_runs(scored, cont, runs, vectors=vectors)
    return scores.select(
        "study",
        F.col("run_key").alias("run_id"),
        F.lit("dbscan").alias("algorithm"),
        F.lit("svd_20").alias("representation"),
        F.lit("dense").alias("input_type"),
        "n_clusters_found",
        "n_noise",
        "silhouette",
        "davies_bouldin",
        "calinski_harabasz",
        "ari",
        "nmi",
        F.lit(1.0).alias("param_eps"),
        F.lit(5).alias("param_min_samples"),
        F.lit(None).cast("string").alias("param_metric"),
    )



def compare_configurations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values and ranks of every configuration of the sweep across all studies."""
    return rn.compare_configurations(Inputs(spark, base_dir).runs)


# --- k-means ----------------------------------------------------------------------------------


def kmeans_fixed_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible full-batch k-means on each study's svd_20 vectors, k in 2, 3, 5, 7."""
    inp = Inputs(spark, base_dir)
    assign, centres = km.kmeans_fixed_start(vx.representation(inp.valid, 20))
    sinks.write_parquet(centres, stored_path(spark, base_dir, "kmeans_centres"))
    return assign.select("study", "k", "row_id", "cluster")


def kmeans_fixed_start_sparse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same k-means on each study's scaled sparse rows (all kept columns)."""
    inp = Inputs(spark, base_dir)
    points = _sparse_study_rows(inp)
    assign, centres = km.kmeans_fixed_start(points, dense=False, width=inp.n_kept)
    sinks.write_parquet(centres, stored_path(spark, base_dir, "kmeans_centres"))
    return assign.select("study", "k", "row_id", "cluster")


# --- truncated SVD ----------------------------------------------------------------------------


def svd_spectrum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leading singular values of the scaled matrix (uncentred) with explained variance; components stored."""
    inp = Inputs(spark, base_dir)
    cells = cut_lineage(inp.scaled_cells)
    sigma, components = svd.truncated_svd(cells, inp.n_kept, SVD_RANKS[0])
    var = svd.explained_variance(cells, sigma, components, inp.n_rows)
    sinks.write_parquet(components, stored_path(spark, base_dir, "svd_components"))
    rows = [(i + 1, float(sigma[i]), float(var[i])) for i in range(len(sigma))]
    return spark.createDataFrame(rows, "component int, singular_value double, explained_variance double")


def _with_coordinates(rows: DataFrame, cells: DataFrame, components: DataFrame, rank: int) -> DataFrame:
    """``rows`` with ``features``, their coordinates on the components; rows without cells lie at zero."""
    coords = svd.project(cells, components)
    return rows.join(coords, "row_id", "left").withColumn("features", F.coalesce("features", F.array_repeat(F.lit(0.0), rank)))


def svd_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every scaled row projected on the top three right singular vectors, with its class."""
    inp = Inputs(spark, base_dir)
    cells = cut_lineage(inp.scaled_cells)
    sigma, components = svd.truncated_svd(cells, inp.n_kept, 3)
    out = _with_coordinates(inp.row_labels, cells, components, len(sigma))
    return out.select("row_id", "label", *[F.coalesce(F.get("features", F.lit(i)), F.lit(0.0)).alias(f"c{i + 1}") for i in range(3)])


def reduce_with_title_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Singular values of the scaled matrix widened by one column per title word, and the share of it that they capture.

    The words' columns, the components and every row's coordinates are stored.
    """
    inp = Inputs(spark, base_dir)
    of_words, words = word_cells(inp.current, inp.n_kept)
    scaled = inp.scaled_cells.select("row_id", F.col("feature").cast("long").alias("feature"), "value")
    cells = cut_lineage(scaled.unionByName(of_words))
    width = inp.n_kept + words.count()
    sigma, components = svd.truncated_svd(cells, width, min(SVD_RANKS[0], inp.n_rows), tolerance=1e-3)
    sinks.write_parquet(words, stored_path(spark, base_dir, "title_word_columns"))
    stored = sinks.write_parquet(components, stored_path(spark, base_dir, "title_word_components"))
    sinks.write_parquet(_with_coordinates(inp.row_labels, cells, stored, len(sigma)), stored_path(spark, base_dir, "title_word_reduction"))
    total = cells.agg(F.sum(F.col("value") * F.col("value"))).first()[0]
    captured = np.minimum(np.cumsum(sigma**2) / total, 1.0) if total else sigma
    rows = [(i + 1, width, float(s), float(c)) for i, (s, c) in enumerate(zip(sigma, captured, strict=True))]
    return spark.createDataFrame(rows, "component int, n_columns long, singular_value double, captured double")


# --- Ward -------------------------------------------------------------------------------------


def ward_agglomerative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ward clustering of each study's svd_20 vectors cut at k = 2, 3, 5, 7; the merge tree is stored."""
    inp = Inputs(spark, base_dir)
    tree, labels = ward.ward_tree(vx.representation(inp.valid, 20))
    sinks.write_parquet(tree, stored_path(spark, base_dir, "ward_tree"))
    return labels


def ward_merge_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every Ward merge of each study's svd_20 vectors: step, height and size."""
    inp = Inputs(spark, base_dir)
    tree, _ = ward.ward_tree(vx.representation(inp.valid, 20))
    return tree


# --- composed jobs ----------------------------------------------------------------------------


def _draw_sample(inp: Inputs) -> DataFrame:
    """``row_id, label`` of a stratified sample of the labelled rows."""
    labelled = inp.row_labels.where(F.col("label").isNotNull())
    counts = {r["label"]: int(r["n"]) for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    return pp.stratified_sample(labelled, pp.sample_size(sum(counts.values())), 42, counts)


def _reduce(inp: Inputs, sample: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Components fitted on the sample's rows, and ``row_id, label, features`` with its coordinates on them."""
    cells = cut_lineage(inp.scaled_cells.join(sample.select("row_id"), "row_id", "left_semi"))
    sigma, components = svd.truncated_svd(cells, inp.n_kept, SVD_RANKS[0])
    reduced = _with_coordinates(sample, cells, components, len(sigma)).select("row_id", "label", "features")
    return components, cut_lineage(reduced)


def preprocess_term_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The preprocessing job: mask and scaler on all rows, exact stratified sample, SVD on the sample.

    Stores the scaler (with its mask), the scaled matrix, the sample, the components and the
    sample's reductions. One SVD is fitted at the top rank; each lower rank is the leading part of it.
    Returns the sample's rows with their reductions at every rank; a matrix with fewer columns than a rank has all of them there.
    """
    inp = Inputs(spark, base_dir)
    sinks.write_parquet(inp.scales, stored_path(spark, base_dir, "scaler"))
    sinks.write_parquet(inp.scaled, stored_path(spark, base_dir, "scaled_matrix"))
    sample = cut_lineage(_draw_sample(inp))
    components, reduced = _reduce(inp, sample)
    sinks.write_parquet(sample.join(inp.scaled_rows_of(sample), "row_id"), stored_path(spark, base_dir, "sample"))
    sinks.write_parquet(components, stored_path(spark, base_dir, "svd_components"))
    stored = sinks.write_parquet(reduced, stored_path(spark, base_dir, "reductions"))
    return stored.select("row_id", "label", *[F.slice("features", 1, k).alias(f"svd_{k}") for k in SVD_RANKS])


def run_clustering_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """The experiment job: preprocess, then the default grid over svd_100/50/20 and the scaled sparse
    sample; labels, configurations, models and the runs table are stored. Returns the runs table.

    A sweep that was stopped goes on where it ended, on the reduction stored then; a finished one starts anew."""
    inp = Inputs(spark, base_dir)
    sample = cut_lineage(_draw_sample(inp))
    sparse_rows = cut_lineage(inp.scaled_rows_of(sample).withColumn("study", F.lit("sweep")))
    mark = str(sparse_rows.agg(F.bit_xor(F.xxhash64("row_id", "indices", "values"))).first()[0])
    path = stored_path(spark, base_dir, "sweep_reduction")
    if not path_exists(spark, path) or not sinks.read_parquet(spark, path).where(F.col("mark") == mark).limit(1).count():
        _, reduced = _reduce(inp, sample)
        sinks.write_parquet(reduced.withColumn("mark", F.lit(mark)), path)
    valid = sinks.read_parquet(spark, path).select(F.lit("sweep").alias("study"), "row_id", "features")
    wanted = sw.grid_frame(spark).withColumn("study", F.lit("sweep"))
    return sw.fit_and_store(spark, base_dir, "sweep", wanted, valid, sparse_rows, inp.n_kept, inp.current, mark)


def run_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run per study of every algorithm on svd_20 and on the scaled sparse rows, with default parameters.

    Requests that can't be fitted are refused first, with the reason in ``error``. The others are fitted, timed, stored
    (labels, configuration, model) and scored.
    """
    inp = Inputs(spark, base_dir)
    requests = cut_lineage(inp.study_rows.select("study").distinct().crossJoin(F.broadcast(sw.experiment_frame(spark))))
    wanted = requests.where("error IS NULL").drop("error")
    runs = sw.fit_and_store(spark, base_dir, "experiment", wanted, inp.valid, cut_lineage(_sparse_study_rows(inp)), inp.n_kept, inp.current)
    results = runs.select(
        "study", "run_id", "n_clusters_found", "n_noise", "silhouette", "davies_bouldin", "calinski_harabasz", "ari", "nmi", "runtime_sec", "model_saved"
    )
    return requests.join(results, ["study", "run_id"], "left").select(
        "study", "algorithm", "representation", "input_type", "error", *results.columns[2:]
    )


def label_full_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the matrix, labelled by each study's best mini-batch k-means run on sparse rows.

    Rows of the run keep their cluster; all others take the nearest cluster mean. The labels are stored by study.
    Studies without such a run, or without any of its rows, are listed in a table of their own.
    """
    inp = Inputs(spark, base_dir)
    best = rn.best_run_per_group(inp.runs, ("ari",)).where("algorithm = 'minibatch_kmeans' AND representation = 'full_sparse'")
    best = cut_lineage(best.select("study", "run_id"))
    labels = inp.assignments.where("cluster <> -1").withColumnRenamed("run_key", "run_id").join(best, ["study", "run_id"], "left_semi")
    members = cut_lineage(
        labels.join(inp.study_rows, ["study", "row_id"], "left_semi").join(inp.row_ids, "row_id", "left_semi").select("study", "row_id", "cluster")
    )
    scaled = cut_lineage(inp.scaled.select("row_id", "indices", "values"))
    extended = catalogue.extend_clusters(scaled, members, inp.n_kept)
    left_out = inp.study_rows.select("study").union(inp.runs.select("study")).distinct().join(members, "study", "left_anti")
    reason = F.when(F.col("run_id").isNull(), "no scored run").otherwise("no rows in the run")
    sinks.write_parquet(
        left_out.join(best, "study", "left").select("study", reason.alias("reason")), stored_path(spark, base_dir, "catalogue_left_out")
    )
    named = extended.join(F.broadcast(best), "study").select("study", "run_id", "row_id", "cluster", "sampled")
    return sinks.write_parquet(named, stored_path(spark, base_dir, "labelled_catalogue"), ["study"])


def resume_clustering_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restart stopped sweeps: keep every stored run, fit only the grid runs a study is missing (on the study's
    stored reductions or its scaled sparse rows), and return the completed runs table in grid order."""
    inp = Inputs(spark, base_dir)
    grid = sw.grid_frame(spark)
    expected = inp.runs.select("study").distinct().crossJoin(F.broadcast(grid))
    missing = cut_lineage(expected.join(inp.runs.select("study", "run_id"), ["study", "run_id"], "left_anti"))
    needed = missing.where("input_type = 'sparse'").select("study").distinct()
    sparse_rows = cut_lineage(_sparse_study_rows(inp).join(needed, "study", "left_semi"))
    stored = sw.fit_and_store(spark, base_dir, "resumed", missing, inp.valid, sparse_rows, inp.n_kept, inp.current)
    combined = inp.runs.drop("run_seq").unionByName(stored.drop("run_seq"))
    ordered = combined.join(grid.select("run_id", F.col("run_seq").alias("grid_seq")), "run_id", "left")
    seq = F.row_number().over(Window.partitionBy("study").orderBy(F.coalesce("grid_seq", F.lit(10**6)), "run_id")) - 1
    return ordered.withColumn("run_seq", seq.cast("int")).select(*rn.RUNS_COLUMNS)


def build_sweep_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reporting job: writes every comparison table per study; returns rows written per table."""
    inp = Inputs(spark, base_dir)
    runs = cut_lineage(inp.runs)
    chosen = rn.representative_runs(runs)
    reports = {
        "best_runs": rn.best_run_per_group(runs),
        "representative_runs": chosen,
        "runtimes": rn.runtime_of_best_runs(runs),
        "dbscan_grid": rn.dbscan_grid(runs),
        "dbscan_heatmap": rn.dbscan_heatmap(runs),
        "dbscan_heatmap_nmi": rn.dbscan_heatmap(runs, "nmi"),
        "dbscan_heatmap_noise": rn.dbscan_heatmap(runs, "n_noise"),
        "configurations": rn.compare_configurations(runs).withColumn("study", F.lit("all")),
        "k_grid": rn.k_grid(runs),
        "k_selection": rn.k_selection_curve(runs),
        "captions": rn.run_captions(runs),
        "class_projection": vx.class_projection(inp.valid, inp.current),
        "cluster_projection": rn.cluster_projection(chosen, inp.assignments.withColumnRenamed("run_key", "run_id"), inp.valid),
    }
    written = None
    for name, df in reports.items():
        stored = sinks.write_parquet(df, stored_path(spark, base_dir, f"report_{name}"), ["study"])
        counts = stored.groupBy("study").agg(F.count("*").alias("rows")).select(F.lit(name).alias("report"), "study", "rows")
        written = counts if written is None else written.unionByName(counts)
    return written


def write_fitted_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the fitted models: scaler, SVD components, and those of every algorithm and setting on each study's svd_20 vectors.

    A run's model lies in the partition of its study and run; ``models.label_rows`` applies it to new rows. The Ward trees are
    stored whole, too. Returns one row per stored model with its row count.
    """
    inp = Inputs(spark, base_dir)
    sampled = cut_lineage(inp.scaled_cells.join(inp.study_rows.select("row_id").distinct(), "row_id", "left_semi"))
    _, components = svd.truncated_svd(sampled, inp.n_kept, SVD_RANKS[0])
    shared = {"scaler": inp.scales, "svd_components": components}
    points = cut_lineage(vx.representation(inp.valid, 20).select(F.col("study").alias("group"), "row_id", "features"))
    grid = sw.grid_frame(spark).where("representation = 'svd_20'")
    path = stored_path(spark, base_dir, "run_models")
    for algorithm in ALGORITHMS:
        settings = [(eps, m) for eps in dbs.EUCLIDEAN_EPS for m in dbs.MIN_SAMPLES]
        labels, model = sw.fit_family(algorithm, points, None, list(sw.K_VALUES), settings, None)
        places = models.places(algorithm, cut_lineage(labels), model, points)
        runs = grid.where(F.col("algorithm") == algorithm)
        sinks.overwrite_partitions(sw.of_runs(places, runs, *models.PLACE), path, ["study", "run_id"])
        if algorithm == "agglomerative":
            shared["ward_trees"] = model
    stored = sinks.read_parquet(spark, path).groupBy(F.lit("run").alias("model"), "study", "run_id").agg(F.count("*").alias("rows"))
    for name, table in shared.items():
        kept = sinks.write_parquet(table, stored_path(spark, base_dir, f"model_{name}"))
        one = kept.agg(F.count("*").alias("rows")).select(F.lit(name).alias("model"), F.lit(None).cast("string").alias("study"), F.lit(None).cast("string").alias("run_id"), "rows")
        stored = stored.unionByName(one)
    return stored


def label_new_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of the rows that arrived after a cutoff, by all five algorithms, from stored models of the rows before it.

    Works on each study's svd_20 vectors. Studies with fewer earlier rows than clusters are left out.
    """
    inp = Inputs(spark, base_dir)
    arrived = inp.entries.groupBy("row_id").agg(F.min("loaded_at").alias("arrived"))
    rows = vx.representation(inp.valid, 20).select(F.col("study").alias("group"), "row_id", "features").join(arrived, "row_id", "left")
    rows = cut_lineage(rows.withColumn("new", F.coalesce(F.col("arrived") >= F.lit(MODEL_CUTOFF), F.lit(False))))
    old, new = (cut_lineage(part.select("group", "row_id", "features")) for part in (rows.where("NOT new"), rows.where("new")))
    fitted = old.groupBy("group").count().where(F.col("count") >= NEW_ROW_CLUSTERS).select("group")
    old, new = cut_lineage(old.join(fitted, "group", "left_semi")), new.join(fitted, "group", "left_semi")
    out = new.select("group", "row_id")
    for name, algorithm in {"kmeans": "minibatch_kmeans", "agglomerative": "agglomerative", "gmm": "gmm", "dbscan": "dbscan", "birch": "birch"}.items():
        if name == "kmeans":
            labels, centres = km.kmeans_fixed_start(old.withColumnRenamed("group", "study"), (NEW_ROW_CLUSTERS,))
            labels, model = labels.withColumnRenamed("study", "group"), centres.withColumnRenamed("study", "group")
            labels = labels.withColumns({"eps": F.lit(None).cast("double"), "min_samples": F.lit(None).cast("int")})
        else:
            labels, model = sw.fit_family(algorithm, old, None, [NEW_ROW_CLUSTERS], [NEW_ROW_DENSITY], None)
        places = models.places(algorithm, cut_lineage(labels), model, old)
        stored = sinks.write_parquet(places, stored_path(spark, base_dir, f"new_row_models_{name}"))
        found = models.label_rows(new, stored, algorithm, NEW_ROW_DENSITY[0] if algorithm == "dbscan" else None)
        out = cut_lineage(out.join(found.withColumnRenamed("cluster", name), ["group", "row_id"], "left"))
    return out.select(F.col("group").alias("study"), "row_id", "kmeans", "agglomerative", "gmm", F.coalesce("dbscan", F.lit(-1)).alias("dbscan"), "birch")


# --- Gaussian mixtures ------------------------------------------------------------------------


def _mixtures(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Labels and parameters of the mixtures of every study, rank and k; the parameters are stored."""
    points = cut_lineage(vx.dense_representations(Inputs(spark, base_dir).valid))
    starts, _ = km.kmeans_fixed_start(
        points.withColumn("study", F.concat_ws("\u0001", "study", "representation")).drop("representation")
    )
    starts = starts.select(
        F.split("study", "\u0001")[0].alias("study"), F.split("study", "\u0001")[1].alias("representation"),
        "k", "row_id", "cluster",
    )
    labels, params = gmm.gaussian_mixture(points, starts)
    return labels, sinks.write_parquet(params, stored_path(spark, base_dir, "gmm_params"))


def gaussian_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-covariance mixtures per study on svd_100, svd_50 and svd_20 for k = 2, 3, 5, 7.

    Starts come from the reproducible k-means; each row gets its most probable component. The
    mixture parameters are stored as a model table.
    """
    labels, _ = _mixtures(spark, base_dir)
    return labels.select("study", "representation", "k", "row_id", "cluster")


def gaussian_mixture_loglik(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean log-likelihood of each mixture with at least k rows, and whether it converged."""
    _, params = _mixtures(spark, base_dir)
    models = params.where("n >= k").groupBy("study", "representation", "k")
    return models.agg(F.max("ll").alias("mean_loglik"), F.first("converged").alias("converged"))


# --- mini-batch k-means -----------------------------------------------------------------------


def _minibatch_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows of every mini-batch model, on dense and scaled sparse rows; the centres are stored."""
    inp = Inputs(spark, base_dir)
    dense, centres = mb.minibatch_kmeans(_dense_groups(inp))
    sparse, sparse_centres = mb.minibatch_kmeans(_sparse_groups(inp), width=inp.n_kept)
    sinks.write_parquet(_named_groups(centres.unionByName(sparse_centres), "k", "j", "c", "w"), stored_path(spark, base_dir, "minibatch_centres"))
    return _named_groups(dense.unionByName(sparse), "k", "row_id", "cluster", "d2")


def minibatch_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mini-batch k-means (k-means++ starts, ten of them, seed 42, batches of 1,024) on each study's
    svd_100, svd_50, svd_20 and scaled sparse rows for k = 2, 3, 5, 7."""
    return _minibatch_models(spark, base_dir).drop("d2")


def minibatch_kmeans_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, clusters found and inertia of each of these models."""
    return _minibatch_models(spark, base_dir).groupBy("study", "representation", "k").agg(
        F.count("*").alias("n_rows"), F.count_distinct("cluster").alias("n_clusters_found"), F.sum("d2").alias("inertia")
    )


# --- BIRCH ------------------------------------------------------------------------------------


def _dense_groups(inp: Inputs) -> DataFrame:
    return vx.dense_representations(inp.valid).select(F.concat_ws("|", "representation", "study").alias("group"), "row_id", "features")


def _sparse_groups(inp: Inputs) -> DataFrame:
    return _sparse_study_rows(inp).select(F.concat_ws("|", F.lit("full_sparse"), "study").alias("group"), "row_id", "indices", "values")


def _named_groups(df: DataFrame, *columns) -> DataFrame:
    parts = F.split("group", "[|]", 2)
    return df.select(parts[1].alias("study"), parts[0].alias("representation"), *columns)


def birch_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """BIRCH on each study's svd_100, svd_50 and svd_20 vectors for k = 2, 3, 5, 7; subclusters are stored."""
    labels, found = birch.birch(_dense_groups(Inputs(spark, base_dir)))
    sinks.write_parquet(_named_groups(found, "cid", "n", "mean", "radius"), stored_path(spark, base_dir, "birch_subclusters"))
    return _named_groups(labels, "k", "row_id", "cluster")


def birch_subclusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and greatest radius of the BIRCH subclusters of each study; the subclusters are stored."""
    found = _named_groups(birch.subclusters(_dense_groups(Inputs(spark, base_dir))), "cid", "n", "mean", "radius")
    stored = sinks.write_parquet(found, stored_path(spark, base_dir, "birch_subclusters"))
    return stored.groupBy("study", "representation").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_subclusters"), F.max("radius").alias("max_radius")
    )
