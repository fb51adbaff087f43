"""Preprocessing: drop empty columns, max-abs scaling and exact stratified sampling.

Column statistics have at most one row per dictionary column, so they are the only state that is
broadcast, and only behind a check of the dictionary width.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlab.operators.matrix import attach_labels

# Largest column-statistics table (one row per kept column) that is broadcast to every task.
MAX_BROADCAST_COLUMNS = 2_000_000


def small_side(df: DataFrame, n_rows: int, limit: int = MAX_BROADCAST_COLUMNS) -> DataFrame:
    """Mark ``df`` for broadcast when its known row count is within ``limit``; else leave it to a shuffle join."""
    return F.broadcast(df) if n_rows <= limit else df


def column_scales(cells: DataFrame) -> DataFrame:
    """The fitted mask and max-abs scaler: ``(feature, new_feature, scale)`` per kept column.

    A column is kept when some row holds it; ``new_feature`` numbers the kept columns in order.
    Numbering needs one ordered pass over at most one row per dictionary column.
    """
    stats = cells.groupBy("feature").agg(F.max(F.abs("value")).alias("scale"))
    order = Window.orderBy("feature")
    return stats.select(
        "feature",
        (F.row_number().over(order) - 1).cast("int").alias("new_feature"),
        F.col("scale").cast("double"),
    )


def column_mask(scales: DataFrame) -> DataFrame:
    """The column mask ``(feature, new_feature)`` of kept columns."""
    return scales.select("feature", "new_feature")


def scaled_cells(cells: DataFrame, scales: DataFrame, width: int) -> DataFrame:
    """Cells renumbered to kept columns and divided by their column's scale, in [-1, 1]."""
    joined = cells.join(small_side(scales, width), "feature")
    return joined.select(
        "row_id",
        F.col("new_feature").alias("feature"),
        (F.col("value") / F.col("scale")).alias("value"),
    )


def rows_from_cells(cells_df: DataFrame, size: int | str) -> DataFrame:
    """Row form ``(row_id, size, indices, values)`` of a cell table, indices ascending."""
    grouped = cells_df.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("feature", "value"))).alias("c"))
    size_col = F.lit(size) if isinstance(size, int) else F.col(size)
    return grouped.select(
        "row_id",
        size_col.cast("int").alias("size"),
        F.transform("c", lambda x: x["feature"]).alias("indices"),
        F.transform("c", lambda x: x["value"]).alias("values"),
    )


def scale_term_matrix(cells: DataFrame, labels: DataFrame, scales: DataFrame, width: int, n_kept: int) -> DataFrame:
    """The scaled sparse matrix over kept columns; every catalogue or entry row is present.

    ``labels`` must hold every row id of the matrix (``row_id``, ``label``), NULL-labelled or not.
    """
    rows = rows_from_cells(scaled_cells(cells, scales, width), n_kept)
    joined = labels.select("row_id", "label").join(rows.drop("size"), "row_id", "left")
    return joined.select(
        "row_id",
        "label",
        F.lit(n_kept).cast("int").alias("size"),
        F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
        F.coalesce("values", F.array().cast("array<double>")).alias("values"),
    )


def matrix_labels(row_ids: DataFrame, current: DataFrame) -> DataFrame:
    """``(row_id, label)`` for every matrix row; rows missing from the catalogue get NULL."""
    return row_ids.join(current.select("row_id", "label"), "row_id", "left")


# --- stratified sampling -------------------------------------------------------------------------


def sample_size(n_eligible: int, n_max: int = 15000) -> int:
    """The default study size: at most ``n_max`` and at most half the eligible rows."""
    return min(n_max, n_eligible // 2)


def class_quotas(class_counts: dict[str, int], n: int) -> dict[str, int]:
    """Largest-remainder allocation of ``n`` rows to classes in proportion to their size.

    Each class gets ``floor(n*N_c/N)``; the rows still missing go one each to the classes with the
    largest fractional part, ties by label ascending. Exact integer arithmetic throughout.
    """
    total = sum(class_counts.values())
    if n > total:
        raise ValueError(f"cannot sample {n} rows from {total}")
    base = {c: (n * k) // total for c, k in class_counts.items()}
    missing = n - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-((n * class_counts[c]) % total), c))
    for c in order[:missing]:
        base[c] += 1
    return base


def _unit_hash(seed: int):
    """A reproducible pseudo-random number in [0, 1) per row, independent of partitioning."""
    h = F.xxhash64(F.lit(seed), F.col("row_id")).cast("double")
    return h / F.lit(2.0**64) + F.lit(0.5)


def stratified_sample(
    labelled: DataFrame,
    n: int,
    seed: int = 42,
    class_counts: dict[str, int] | None = None,
) -> DataFrame:
    """Exactly ``n`` rows without replacement, each class getting its largest-remainder quota.

    Within a class the rows with the smallest seeded hash are taken. Rather than ranking a whole
    class in one task (one class may hold a third of the table), a per-class hash threshold a
    little above ``quota/N_c`` filters the table in place; only the survivors, at most a few more
    than ``n``, are ranked. A class that comes up short widens its threshold and is filtered again.
    """
    labelled = labelled.select("row_id", "label").where(F.col("label").isNotNull())
    if class_counts is None:
        class_counts = {r["label"]: int(r["n"]) for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    quotas = class_quotas(class_counts, n)
    hashed = labelled.withColumn("u", _unit_hash(seed))
    spread = {c: 6.0 for c in quotas}
    while True:
        thresholds = {}
        for c, q in quotas.items():
            total = class_counts[c]
            p = q / total if total else 0.0
            margin = spread[c] * math.sqrt(max(q, 1) * (1 - p) + 1) / max(total, 1)
            thresholds[c] = 1.0 if q >= total else min(1.0, p + margin)
        limit = F.lit(0.0)
        for c, t in thresholds.items():
            limit = F.when(F.col("label") == F.lit(c), F.lit(t)).otherwise(limit)
        survivors = hashed.where(F.col("u") < limit)
        got = {r["label"]: int(r["n"]) for r in survivors.groupBy("label").agg(F.count("*").alias("n")).collect()}
        short = [c for c, q in quotas.items() if got.get(c, 0) < q]
        if not short:
            break
        for c in short:
            spread[c] *= 2.0
    ranked = survivors.withColumn(
        "rank", F.row_number().over(Window.partitionBy("label").orderBy("u", "row_id"))
    )
    quota_col = F.lit(0)
    for c, q in quotas.items():
        quota_col = F.when(F.col("label") == F.lit(c), F.lit(q)).otherwise(quota_col)
    return ranked.where(F.col("rank") <= quota_col).select("row_id", "label")
