"""Build the labelled sparse matrix from raw coordinate entries and the title catalogue.

Two shapes of the matrix are used throughout:

* **cells** ``(row_id, feature, value)``: the current, non-empty cells in coordinate form. Column
  statistics, the Gram matrix and projections are aggregates over cells.
* **rows** ``(row_id, label, size, indices, values)``: one row per title with its entries as
  ascending parallel arrays; all-zero rows keep empty arrays.

Both come from one aggregation of the entries. The entries are hash-partitioned by ``row_id``
once; the per-cell ``max`` and the per-row ``collect_list`` then run on that partitioning with no
further exchange, since a partitioning on ``row_id`` also clusters ``(row_id, feature)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlab.functions.text import normalize_label

# Quarantine reasons of entries that cannot hold a cell value.
REASON_NULL_FEATURE = "null_feature"
REASON_FEATURE_RANGE = "feature_out_of_range"
REASON_NULL_VALUE = "null_value"
REASON_NAN_VALUE = "nan_value"


def matrix_width(feature_terms: DataFrame) -> int:
    """Columns of the matrix: one per dictionary entry, used or not."""
    return int(feature_terms.count())


def current_labels(title_labels: DataFrame) -> DataFrame:
    """One current catalogue record per row_id.

    The latest ``updated_at`` wins; at the same instant the greatest normalised label (NULL lowest),
    then the greatest title. A ``max`` over a struct orders exactly so and aggregates partially on
    the map side, so a row with many records never lands whole in one task.
    """
    best = title_labels.groupBy("row_id").agg(
        F.max(F.struct(F.col("updated_at"), normalize_label("label").alias("label"), F.col("title"))).alias("r")
    )
    return best.select(
        "row_id",
        F.col("r.label").alias("label"),
        F.col("r.title").alias("title"),
        F.col("r.updated_at").alias("updated_at"),
    )


def entry_reason(width: int) -> Column:
    """Why an entry is invalid, or NULL for a valid one."""
    return (
        F.when(F.col("feature").isNull(), F.lit(REASON_NULL_FEATURE))
        .when((F.col("feature") < 0) | (F.col("feature") >= F.lit(width)), F.lit(REASON_FEATURE_RANGE))
        .when(F.col("value").isNull(), F.lit(REASON_NULL_VALUE))
        .when(F.isnan("value"), F.lit(REASON_NAN_VALUE))
    )


def quarantined_entries(entries: DataFrame, width: int) -> DataFrame:
    """Invalid entries with the reason each was set aside."""
    return entries.withColumn("reason", entry_reason(width)).where(F.col("reason").isNotNull())


def _held(entries: DataFrame, width: int, cutoff: dt.datetime | None = None) -> Column:
    """The held value of a cell: its latest valid entry (ties: larger load_id, then larger value)."""
    valid = entry_reason(width).isNull()
    if cutoff is not None:
        valid = valid & (F.col("loaded_at") < F.lit(cutoff))
    return F.max(F.when(valid, F.struct("loaded_at", "load_id", "value"))).getField("value")


def _nonempty(value: Column) -> Column:
    """NULL for an empty cell; a held 0.0 or -0.0 empties the cell."""
    return F.when(value != 0.0, value)


def held_cells(entries: DataFrame, width: int) -> DataFrame:
    """``(row_id, feature, value)`` per cell any entry touched; value NULL when the cell is empty.

    Row ids whose entries are all invalid keep one row with a NULL feature, so that they stay
    rows of the matrix.
    """
    parted = entries.repartition("row_id")
    return parted.groupBy("row_id", "feature").agg(_nonempty(_held(parted, width)).alias("value"))


def cells(entries: DataFrame, width: int) -> DataFrame:
    """The current non-empty cells ``(row_id, feature, value)``."""
    return held_cells(entries, width).where(F.col("value").isNotNull())


def matrix_rows(entries: DataFrame, width: int) -> DataFrame:
    """Unlabelled row form ``(row_id, size, indices, values)`` for every row_id in the entries."""
    per_row = held_cells(entries, width).groupBy("row_id").agg(
        F.array_sort(
            F.collect_list(F.when(F.col("value").isNotNull(), F.struct("feature", "value")))
        ).alias("cells")
    )
    return per_row.select(
        "row_id",
        F.lit(width).alias("size"),
        F.transform("cells", lambda c: c["feature"]).alias("indices"),
        F.transform("cells", lambda c: c["value"]).alias("values"),
    )


def attach_labels(rows: DataFrame, labels: DataFrame, width: int) -> DataFrame:
    """Full outer join with current labels: catalogue rows without entries become all-zero rows."""
    joined = rows.join(labels.select("row_id", "label"), "row_id", "full_outer")
    return joined.select(
        "row_id",
        "label",
        F.lit(width).alias("size"),
        F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
        F.coalesce("values", F.array().cast("array<double>")).alias("values"),
    )


def load_term_matrix(entries: DataFrame, title_labels: DataFrame, width: int) -> DataFrame:
    """The labelled sparse matrix: one row per row_id of the entries or the catalogue."""
    return attach_labels(matrix_rows(entries, width), current_labels(title_labels), width)


def row_ids(entries: DataFrame, title_labels: DataFrame) -> DataFrame:
    """Every row of the matrix, without building its arrays."""
    return entries.select("row_id").union(title_labels.select("row_id")).distinct()


def late_changes(entries: DataFrame, width: int, cutoff: dt.datetime) -> DataFrame:
    """Cells whose held value differs between entries loaded before ``cutoff`` and all entries.

    Both states come out of one aggregation, so the entries are read and shuffled once.
    """
    parted = entries.repartition("row_id")
    both = parted.groupBy("row_id", "feature").agg(
        _nonempty(_held(parted, width, cutoff)).alias("old_value"),
        _nonempty(_held(parted, width)).alias("new_value"),
    )
    return both.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).where(F.col("feature").isNotNull())


def apply_changes(stored_cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert: replace the changed cells of a stored cell table; an emptied cell is removed.

    Idempotent, since a change states the final value of its cell.
    """
    keep = stored_cells.join(changes.select("row_id", "feature"), ["row_id", "feature"], "left_anti")
    added = changes.where(F.col("new_value").isNotNull()).select(
        "row_id", "feature", F.col("new_value").alias("value")
    )
    return keep.unionByName(added)
