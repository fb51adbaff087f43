"""Streaming jobs, each taking ``(spark, base_dir)`` and returning the final table after the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterlab.functions.text import normalize_label
from clusterlab.operators import matrix as mx
from clusterlab.operators import metrics as mt
from clusterlab.operators import preprocess as pp
from clusterlab.operators.runs import typed_runs
from clusterlab.plans.context import Inputs
from clusterlab.streaming.ingest import held_cells, quarantine_stream, run_upserting_stream, stream_path, stream_table


def streaming_term_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream entries into the matrix: quarantine invalid ones, keep the latest load of each cell."""
    inp = Inputs(spark, base_dir)
    quarantine_stream(spark, base_dir, inp.width)
    stored = held_cells(spark, base_dir, inp.width)
    cells = stored.where(F.col("value").isNotNull() & (F.col("value") != 0.0)).select("row_id", "feature", "value")
    rows = pp.rows_from_cells(cells, inp.width)
    every = stored.select("row_id").distinct().join(rows, "row_id", "left")
    return mx.attach_labels(every.drop("size"), inp.current, inp.width)


def streaming_column_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column non-empty row counts of the matrix kept by the stream of entries."""
    inp = Inputs(spark, base_dir)
    stored = held_cells(spark, base_dir, inp.width, "stream_held_activity_cells")
    cells = stored.where(F.col("value").isNotNull() & (F.col("value") != 0.0))
    counts = cells.groupBy("feature").agg(F.count("*").alias("rows"))
    return inp.feature_terms.select("feature").join(counts, "feature", "left").select(
        "feature", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def streaming_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per current class as catalogue records stream in; a later record moves its row."""
    records = stream_table(spark, base_dir, "title_labels")
    latest = F.struct(F.col("updated_at"), normalize_label("label").alias("label"), F.col("title"))
    stored = run_upserting_stream(records, ["row_id"], latest, stream_path(spark, base_dir, "title_labels", "stream_held_labels"))
    return stored.groupBy("held.label").agg(F.count("*").alias("n"))


def streaming_cluster_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster and noise counts per label file as assignment rows stream in; repeats count once."""
    rows = stream_table(spark, base_dir, "cluster_assignments")
    path = stream_path(spark, base_dir, "cluster_assignments", "stream_held_clusters")
    stored = run_upserting_stream(rows, ["study", "run_key", "row_id"], F.col("cluster"), path)
    return mt.cluster_counts(stored.withColumnRenamed("held", "cluster")).select(
        "study", "run_key", F.col("n_rows").cast("long"), F.col("n_clusters_found").cast("long"), F.col("n_noise").cast("long")
    )


def streaming_run_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-by-ARI run per study, algorithm and representation, kept current as metrics rows stream in."""
    raw = stream_table(spark, base_dir, "sweep_runs")
    typed = typed_runs(raw).where(F.col("ari").isNotNull())
    best = F.struct(F.col("ari"), (-F.col("run_seq")).alias("neg_seq"), F.col("run_id"), F.col("run_seq"))
    path = stream_path(spark, base_dir, "sweep_runs", "stream_held_leaders")
    stored = run_upserting_stream(typed, ["study", "algorithm", "representation"], best, path)
    stored = stored.select("study", "algorithm", "representation", "held.run_id", "held.run_seq", F.col("held.ari").alias("value"))
    rank = Window.partitionBy("study").orderBy(F.desc("value"), "run_seq")
    return stored.select(
        "study", "algorithm", "representation", "run_id", "run_seq", "value", F.row_number().over(rank).cast("int").alias("rank")
    )
