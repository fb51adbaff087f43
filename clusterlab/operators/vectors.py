"""Stored dense reductions of each study: validation and named representations.

A study stores one rank-100 vector per sampled row; its ``svd_k`` representation is the first
``k`` values. Vectors that are NULL, of the wrong width or hold a NaN are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORED_RANK = 100
DENSE_RANKS = {"svd_100": 100, "svd_50": 50, "svd_20": 20}


def validate_reduced_vectors(vectors: DataFrame, width: int = STORED_RANK) -> DataFrame:
    """``(study, row_id, width, status)`` per distinct vector; status is ok, null, width or nan.

    Repeated copies of a (study, row_id) are identical, so one is kept.
    """
    distinct = vectors.dropDuplicates(["study", "row_id"])
    size = F.when(F.col("features").isNull(), F.lit(None).cast("int")).otherwise(F.size("features"))
    has_nan = F.exists("features", lambda x: F.isnan(x))
    status = (
        F.when(F.col("features").isNull(), F.lit("null"))
        .when(size != width, F.lit("width"))
        .when(has_nan, F.lit("nan"))
        .otherwise(F.lit("ok"))
    )
    return distinct.select("study", "row_id", size.cast("int").alias("width"), status.alias("status"), "features")


def valid_vectors(vectors: DataFrame, width: int = STORED_RANK) -> DataFrame:
    """``(study, row_id, features)`` of vectors fit for clustering and scoring."""
    return validate_reduced_vectors(vectors, width).where(F.col("status") == "ok").select("study", "row_id", "features")


def rejected_vectors(vectors: DataFrame, width: int = STORED_RANK) -> DataFrame:
    """The quarantined vectors with their status."""
    return validate_reduced_vectors(vectors, width).where(F.col("status") != "ok")


def representation(valid: DataFrame, k: int) -> DataFrame:
    """The rank-``k`` representation: the first ``k`` values of each stored vector."""
    return valid.select("study", "row_id", F.slice("features", 1, k).alias("features"))


def dense_representations(valid: DataFrame, names=tuple(DENSE_RANKS)) -> DataFrame:
    """All named dense representations stacked, with a ``representation`` column."""
    ranks = valid.sparkSession.createDataFrame([(n, DENSE_RANKS[n]) for n in names], "representation string, k int")
    return valid.crossJoin(F.broadcast(ranks)).select(
        "study", "representation", "row_id", F.slice("features", F.lit(1), F.col("k")).alias("features")
    )


def class_projection(valid: DataFrame, labels: DataFrame) -> DataFrame:
    """Each valid vector's first three coordinates with the row's current class."""
    joined = valid.join(labels.select("row_id", "label"), "row_id", "left")
    return joined.select(
        "study",
        "row_id",
        "label",
        F.col("features")[0].alias("x"),
        F.col("features")[1].alias("y"),
        F.col("features")[2].alias("z"),
    )
