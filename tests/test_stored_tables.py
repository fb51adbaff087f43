"""Streams over several files, reruns of jobs that store tables, and models that depend on their own rows only."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from clusterlab.operators.pairs import run_pairs
from clusterlab.plans import jobs
from clusterlab.session import stored_path
from clusterlab.sources.tables import SCHEMAS
from clusterlab.streaming import jobs as streams


@pytest.fixture(scope="module")
def split_dir(spark, sf001, tmp_path_factory):
    """The input tables with each streamed table dealt over three files."""
    base = str(tmp_path_factory.mktemp("split"))
    for name in SCHEMAS:
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        table.repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", ["streaming_class_counts", "streaming_cluster_counts", "streaming_column_activity", "streaming_run_leaderboard"])
def test_stream_of_three_files_equals_stream_of_one(spark, sf001, split_dir, name):
    job = getattr(streams, name)
    first = rows(job(spark, split_dir))
    assert first == rows(job(spark, sf001))
    assert first == rows(job(spark, split_dir))  # a second run goes on from the checkpoint


def test_rerun_leaves_one_copy(spark, sf001):
    first = jobs.load_term_matrix(spark, sf001).count()
    folder = os.path.dirname(stored_path(spark, sf001, "term_matrix").removeprefix("file:"))
    tables = sorted(os.listdir(folder))
    assert jobs.load_term_matrix(spark, sf001).count() == first and sorted(os.listdir(folder)) == tables


def test_pairs_of_one_group_spread_over_tasks(spark):
    points = spark.range(640).select(F.lit("s").alias("study"), F.col("id").alias("row_id"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        found = run_pairs(points, ["study"], lambda p: p[["row_id"]].head(1), "row_id long", block_size=64)
        assert found.select(F.spark_partition_id().alias("p")).distinct().count() > 4
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_each_run_is_stored_in_one_file(spark, tmp_path):
    labels = spark.range(4000).select(
        F.concat(F.lit("s"), F.col("id") % 2).alias("study"), F.concat(F.lit("r"), F.col("id") % 5).alias("run_key"),
        F.col("id").alias("row_id"), (F.col("id") % 3).cast("int").alias("cluster"),
    )
    labels.repartition(8).write.parquet(f"{tmp_path}/cluster_assignments.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = jobs.write_cluster_assignments(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert stored.count() == 4000 and len(stored.inputFiles()) == 10


@pytest.mark.parametrize("name, table", [("streaming_cluster_counts", "stream_held_clusters"), ("streaming_run_leaderboard", "stream_held_leaders")])
def test_files_of_a_stream_share_a_batch(spark, split_dir, name, table):
    getattr(streams, name)(spark, split_dir)
    stored = stored_path(spark, split_dir, table).removeprefix("file:")
    assert [folder for folder in os.listdir(stored) if folder.startswith("batch=")] == ["batch=0"]
