"""Profiles of a labelled sparse matrix: size, classes, duplicate rows and column activity.

All of them are aggregates that Spark combines partially on the map side, so a hot column (one
present in nearly every row) or a dominant class costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix_profile(n_rows: DataFrame, cells: DataFrame, width: int) -> DataFrame:
    """Rows, columns, non-zeros and sparsity ``1 - nnz/(rows*cols)``.

    ``n_rows`` is the table of row ids; ``cells`` the current non-empty cells.
    """
    rows = n_rows.agg(F.count("*").alias("n_rows"))
    nnz = cells.agg(F.count("*").alias("nnz"))
    return rows.crossJoin(nnz).select(
        F.col("n_rows").cast("long"),
        F.lit(width).cast("long").alias("n_cols"),
        F.col("nnz").cast("long"),
        (F.lit(1.0) - F.try_divide(F.col("nnz").cast("double"), F.col("n_rows") * F.lit(float(width)))).alias(
            "sparsity"
        ),
    )


def class_distribution(matrix: DataFrame) -> DataFrame:
    """Rows per class; unlabelled rows form their own NULL class."""
    return matrix.groupBy("label").agg(F.count("*").alias("n"))


def duplicate_rows_prefix(matrix: DataFrame, n_first: int | None = 5000) -> DataFrame:
    """Checked, unique and duplicate rows among the ``n_first`` rows with the smallest row_id.

    ``n_first=None`` checks the whole table. The prefix is a top-k (bounded by ``n_first``), which
    Spark plans as a per-partition top-k followed by a single merge of at most ``n_first`` rows.
    """
    checked = matrix.select("row_id", "indices", "values")
    if n_first is not None:
        checked = checked.orderBy("row_id").limit(n_first)
    per_shape = checked.groupBy("indices", "values").agg(F.count("*").alias("n"))
    return per_shape.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_checked"),
        F.count("*").cast("long").alias("n_unique"),
    ).select(
        "n_checked",
        "n_unique",
        (F.col("n_checked") - F.col("n_unique")).alias("n_duplicates"),
    )


def duplicate_row_groups(matrix: DataFrame) -> DataFrame:
    """Every group of at least two identical rows (same indices and values), labels ignored.

    Rows are grouped by a 64-bit content hash first, so the shuffle moves a fixed-size key and the
    group's few fields; the arrays themselves are compared in the final grouping, so a hash
    collision can never merge two different rows.
    """
    keyed = matrix.select(
        "row_id",
        "label",
        "indices",
        "values",
        F.xxhash64("indices", "values").alias("h"),
    )
    groups = keyed.groupBy("h", "indices", "values").agg(
        F.min("row_id").alias("first_row_id"),
        F.count("*").alias("n_rows"),
        F.count_distinct("label").alias("n_labels"),
    )
    return groups.where(F.col("n_rows") >= 2).select(
        F.col("first_row_id").cast("long"),
        F.col("n_rows").cast("long"),
        F.size("indices").cast("int").alias("nnz"),
        F.col("n_labels").cast("long"),
    )


def column_counts(cells: DataFrame) -> DataFrame:
    """Rows holding each column: ``(feature, rows)`` for columns with at least one entry."""
    return cells.groupBy("feature").agg(F.count("*").alias("rows"))


def column_activity(cells: DataFrame, feature_terms: DataFrame, n_rows: int) -> DataFrame:
    """Non-zeros per column for every dictionary column, with ``empty`` and ``full`` flags.

    The dictionary is the driving side of a left join, so empty columns appear with 0.
    """
    counts = column_counts(cells)
    joined = feature_terms.join(counts, "feature", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return joined.select(
        "feature",
        "term",
        "kind",
        rows.alias("rows"),
        (rows == 0).alias("empty"),
        (rows == F.lit(n_rows)).alias("full"),
    )


def row_nnz_quantiles(matrix: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90, p99 of entries per row, with the exact maximum and mean.

    ``percentile_approx`` keeps a mergeable quantile sketch per partition (relative rank error
    ``1/accuracy``), so the whole table is summarised in one pass without a sort.
    """
    nnz = F.size("indices")
    return matrix.agg(
        F.percentile_approx(nnz, [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max(nnz).cast("long").alias("max_nnz"),
        F.avg(nnz).alias("mean_nnz"),
    ).select(
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
        "max_nnz",
        "mean_nnz",
    )


def approx_top_features(cells: DataFrame, feature_terms: DataFrame, n_top: int = 20) -> DataFrame:
    """The ``n_top`` most widely used columns with their row counts.

    Counting rows per column is a map-side-combined aggregate whose result has at most one row per
    dictionary column, so the counts are exact; only the top-k is taken from them.
    """
    counts = column_counts(cells)
    top = counts.orderBy(F.desc("rows"), F.asc("feature")).limit(n_top)
    return top.join(feature_terms.select("feature", "term"), "feature", "left").select(
        "feature", "term", F.col("rows").cast("long").alias("approx_rows")
    )
