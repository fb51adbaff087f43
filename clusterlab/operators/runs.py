"""The runs (metrics) table of a sweep: typing, repair and the comparison reports built on it.

Every report is a small aggregate or a top-1-per-group window over the runs table, which holds
one row per run (about 90 per study), so these are cheap however many studies there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlab.functions.text import K_ALGORITHMS, caption, model_label, nan_to_null, run_id, series_name

METRIC_COLUMNS = ("silhouette", "davies_bouldin", "calinski_harabasz", "ari", "nmi")
DOUBLE_COLUMNS = (*METRIC_COLUMNS, "runtime_sec", "param_n_clusters", "param_random_state", "param_eps", "param_min_samples")
BEST_METRICS = ("ari", "nmi", "silhouette")
HEATMAP_EPS = (0.3, 0.5, 0.7, 1.0, 1.5)

RUNS_COLUMNS = (
    "study", "run_seq", "run_id", "n_clusters_found", "n_noise", "silhouette", "davies_bouldin",
    "calinski_harabasz", "ari", "nmi", "algorithm", "representation", "input_type", "runtime_sec",
    "model_saved", "model_save_error", "param_n_clusters", "param_random_state", "param_eps",
    "param_min_samples", "param_metric",
)


def load_run_metrics(raw: DataFrame) -> DataFrame:
    """Typed runs table: one row per (study, run_seq), NaN as NULL, integer parameters as int, run_id rebuilt."""
    return typed_runs(raw.dropDuplicates(["study", "run_seq"]))


def typed_runs(distinct: DataFrame) -> DataFrame:
    """Row-by-row typing of raw metrics rows (works on streams too): NaN as NULL, ints, run_id."""
    cleaned = distinct.select(
        *[nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in distinct.columns]
    )
    typed = cleaned.withColumns(
        {
            "param_n_clusters": F.col("param_n_clusters").cast("int"),
            "param_random_state": F.col("param_random_state").cast("int"),
            "param_min_samples": F.col("param_min_samples").cast("int"),
        }
    )
    with_id = typed.withColumn(
        "run_id",
        run_id(
            F.col("algorithm"),
            F.col("representation"),
            F.col("param_n_clusters"),
            F.col("param_random_state"),
            F.col("param_eps"),
            F.col("param_min_samples"),
            F.col("param_metric"),
        ),
    )
    return with_id.select(*RUNS_COLUMNS)


def best_run_per_group(runs: DataFrame, metrics=BEST_METRICS) -> DataFrame:
    """Highest-scoring run per (study, algorithm, representation) for each metric, ranked within the study.

    Always maximises; ties go to the smaller run_seq. Groups with no value give no row.
    """
    long = runs.select(
        "study",
        "algorithm",
        "representation",
        "run_id",
        "run_seq",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("m"),
    ).select("study", "algorithm", "representation", "run_id", "run_seq", "m.metric", "m.value")
    scored = long.where(F.col("value").isNotNull())
    pick = Window.partitionBy("study", "metric", "algorithm", "representation").orderBy(F.desc("value"), "run_seq")
    best = scored.withColumn("_r", F.row_number().over(pick)).where("_r = 1").drop("_r")
    rank = Window.partitionBy("study", "metric").orderBy(F.desc("value"), "run_seq")
    return best.select(
        "study",
        "metric",
        "algorithm",
        "representation",
        "run_id",
        "run_seq",
        "value",
        F.row_number().over(rank).cast("int").alias("rank"),
        model_label(F.col("algorithm"), F.col("representation")).alias("model_label"),
    )


def representative_runs(runs: DataFrame) -> DataFrame:
    """By ARI: the best sparse run, the best reduced run and each algorithm's best, each once."""
    best = best_run_per_group(runs, ("ari",))
    order = [F.desc("value"), F.asc("run_seq")]
    sparse = best.where(F.col("representation") == "full_sparse").withColumn(
        "_r", F.row_number().over(Window.partitionBy("study").orderBy(*order))
    )
    reduced = best.where(F.col("representation") != "full_sparse").withColumn(
        "_r", F.row_number().over(Window.partitionBy("study").orderBy(*order))
    )
    per_algo = best.withColumn("_r", F.row_number().over(Window.partitionBy("study", "algorithm").orderBy(*order)))
    chosen = (
        sparse.where("_r = 1")
        .unionByName(reduced.where("_r = 1"))
        .unionByName(per_algo.where("_r = 1"))
        .select("study", "run_seq")
        .distinct()
    )
    return chosen.join(runs, ["study", "run_seq"]).select(
        "study", "run_id", "run_seq", "algorithm", "representation", "ari", "n_clusters_found", "n_noise"
    )


def runtime_of_best_runs(runs: DataFrame) -> DataFrame:
    """Fit times of the best-by-ARI run of each algorithm and representation, slowest first."""
    best = best_run_per_group(runs, ("ari",)).join(runs.select("study", "run_seq", "runtime_sec"), ["study", "run_seq"])
    timed = best.where(F.col("runtime_sec").isNotNull())
    rank = Window.partitionBy("study").orderBy(F.desc("runtime_sec"), "run_seq")
    return timed.select(
        "study",
        "algorithm",
        "representation",
        "run_id",
        "runtime_sec",
        F.row_number().over(rank).cast("int").alias("rank"),
        "model_label",
    )


def dbscan_grid(runs: DataFrame) -> DataFrame:
    """Every DBSCAN run with both parameters, with its counts and scores."""
    sel = runs.where(
        (F.col("algorithm") == "dbscan") & F.col("param_eps").isNotNull() & F.col("param_min_samples").isNotNull()
    )
    return sel.select(
        "study",
        "representation",
        F.col("param_eps").alias("eps"),
        F.col("param_min_samples").alias("min_samples"),
        "run_id",
        "n_clusters_found",
        "n_noise",
        "silhouette",
        "ari",
        "nmi",
    )


def _eps_column(eps: float) -> str:
    return "eps_" + str(float(eps)).replace(".", "_")


def dbscan_heatmap(runs: DataFrame, value: str = "ari", eps_values=HEATMAP_EPS) -> DataFrame:
    """min_samples × eps matrix of the highest ``value`` per study and representation.

    The pivot values are listed, so Spark plans one aggregate without a pass to find them.
    """
    sel = runs.where(
        (F.col("algorithm") == "dbscan")
        & F.col("param_eps").isNotNull()
        & F.col("param_min_samples").isNotNull()
        & F.col(value).isNotNull()
    ).select("study", "representation", F.col("param_min_samples").alias("min_samples"), "param_eps", value)
    aggs = [F.max(F.when(F.col("param_eps") == F.lit(float(e)), F.col(value))).alias(_eps_column(e)) for e in eps_values]
    return sel.groupBy("study", "representation", "min_samples").agg(*aggs)


def compare_configurations(runs: DataFrame, metrics=BEST_METRICS) -> DataFrame:
    """How each configuration does over all studies: its values and its ranks among the runs of each study."""
    values = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics))
    scores = runs.select("study", "algorithm", "representation", "run_id", F.inline(values)).where("value IS NOT NULL")
    ranked = scores.withColumn("rank", F.rank().over(Window.partitionBy("metric", "study").orderBy(F.desc("value"))))
    return ranked.groupBy("metric", "algorithm", "representation", "run_id").agg(
        F.count_distinct("study").alias("studies"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("rank").alias("mean_rank"),
    )


def k_grid(runs: DataFrame) -> DataFrame:
    """Runs of the four k-based algorithms with their k, scores and runtime."""
    sel = runs.where(F.col("algorithm").isin(*K_ALGORITHMS) & F.col("param_n_clusters").isNotNull())
    return sel.select(
        "study",
        "algorithm",
        "representation",
        F.col("param_n_clusters").alias("k"),
        "run_id",
        "silhouette",
        "davies_bouldin",
        "calinski_harabasz",
        "ari",
        "nmi",
        "runtime_sec",
    )


def k_selection_curve(runs: DataFrame, metrics=BEST_METRICS) -> DataFrame:
    """Highest value of each metric per study, algorithm, representation and k."""
    sel = runs.where(F.col("algorithm").isin(*K_ALGORITHMS) & F.col("param_n_clusters").isNotNull())
    long = sel.select(
        "study",
        "algorithm",
        "representation",
        F.col("param_n_clusters").alias("k"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("m"),
    ).select("study", "algorithm", "representation", "k", "m.metric", "m.value")
    return long.where(F.col("value").isNotNull()).groupBy("study", "algorithm", "representation", "k", "metric").agg(
        F.max("value").alias("value")
    )


def run_captions(runs: DataFrame) -> DataFrame:
    """Chart label and caption of every run."""
    return runs.select(
        "study",
        "run_id",
        model_label(F.col("algorithm"), F.col("representation")).alias("model_label"),
        caption(F.col("algorithm"), F.col("representation"), F.col("ari"), F.col("n_clusters_found"), F.col("n_noise")).alias(
            "caption"
        ),
    )


def run_configs(runs: DataFrame) -> DataFrame:
    """Each run's configuration; parameters not passed are NULL."""
    return runs.select(
        "study",
        "run_id",
        "algorithm",
        "representation",
        "input_type",
        F.col("param_n_clusters").alias("n_clusters"),
        F.col("param_random_state").alias("random_state"),
        F.col("param_eps").alias("eps"),
        F.col("param_min_samples").alias("min_samples"),
        F.col("param_metric").alias("metric"),
    )


def config_json(configs: DataFrame) -> DataFrame:
    """One row per run for a JSON writer: algorithm, representation, input type and the parameters.

    JSON writers leave out NULL fields, so parameters that were not passed are absent.
    """
    params = F.struct("n_clusters", "random_state", "eps", "min_samples", "metric")
    return configs.select("study", "run_id", "algorithm", "representation", params.alias("params"), "input_type")


def cluster_projection(chosen: DataFrame, assignments: DataFrame, valid: DataFrame) -> DataFrame:
    """Coordinates of each chosen run's rows with their cluster and legend series."""
    rows = assignments.join(chosen.select("study", "run_id"), ["study", "run_id"], "left_semi")
    joined = rows.join(valid, ["study", "row_id"])
    return joined.select(
        "study",
        "run_id",
        "row_id",
        "cluster",
        series_name(F.col("cluster")).alias("series"),
        F.col("features")[0].alias("x"),
        F.col("features")[1].alias("y"),
        F.col("features")[2].alias("z"),
    )
