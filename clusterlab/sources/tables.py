"""Readers for the raw inputs of a clustering study, each with a declared schema.

Declaring the schema keeps every job's types fixed (no inference, no surprise widening) and lets
the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TERM_ENTRIES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("load_id", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

TITLE_LABELS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

FEATURE_TERMS = T.StructType(
    [
        T.StructField("feature", T.IntegerType()),
        T.StructField("term", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

REDUCED_VECTORS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("study", T.StringType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)

SWEEP_RUNS = T.StructType(
    [
        T.StructField("study", T.StringType()),
        T.StructField("run_seq", T.IntegerType()),
        T.StructField("n_clusters_found", T.LongType()),
        T.StructField("n_noise", T.LongType()),
        T.StructField("silhouette", T.DoubleType()),
        T.StructField("davies_bouldin", T.DoubleType()),
        T.StructField("calinski_harabasz", T.DoubleType()),
        T.StructField("ari", T.DoubleType()),
        T.StructField("nmi", T.DoubleType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("representation", T.StringType()),
        T.StructField("input_type", T.StringType()),
        T.StructField("runtime_sec", T.DoubleType()),
        T.StructField("model_saved", T.BooleanType()),
        T.StructField("model_save_error", T.StringType()),
        T.StructField("param_n_clusters", T.DoubleType()),
        T.StructField("param_random_state", T.DoubleType()),
        T.StructField("param_eps", T.DoubleType()),
        T.StructField("param_min_samples", T.DoubleType()),
        T.StructField("param_metric", T.StringType()),
    ]
)

CLUSTER_ASSIGNMENTS = T.StructType(
    [
        T.StructField("study", T.StringType()),
        T.StructField("run_key", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("cluster", T.IntegerType()),
    ]
)

SCHEMAS = {
    "term_entries": TERM_ENTRIES,
    "title_labels": TITLE_LABELS,
    "feature_terms": FEATURE_TERMS,
    "reduced_vectors": REDUCED_VECTORS,
    "sweep_runs": SWEEP_RUNS,
    "cluster_assignments": CLUSTER_ASSIGNMENTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def term_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "term_entries")


def title_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "title_labels")


def feature_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feature_terms")


def reduced_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reduced_vectors")


def sweep_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sweep_runs")


def cluster_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cluster_assignments")
