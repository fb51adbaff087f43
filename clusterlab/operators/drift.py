"""Compare each month's new rows with all earlier ones, to tell when mask, scaler and models need refitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def utc_month(at: Column) -> Column:
    """``yyyy-MM`` of a timestamp in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM")


def _share_gap(part: Column, other: Column) -> Column:
    """One side's term of the Jensen-Shannon divergence, in bits; a zero share adds nothing."""
    return F.when(part > 0, part * F.log2(2 * part / (part + other))).otherwise(0.0)


def term_drift(entries: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per month in which rows first appear in ``entries``; ``cells`` are the matrix's non-empty cells.

    ``new_columns`` had no cell before, ``beyond_scale`` counts cells larger than any earlier one of their column, and
    ``drift`` is the Jensen-Shannon divergence between the month's use of columns and the earlier one (0 alike, 1
    nothing shared, null without cells on either side).

    Everything but the scale check works on one row per month and column.
    """
    months = entries.groupBy("row_id").agg(utc_month(F.min("loaded_at")).alias("month"))
    dated = cells.join(months, "row_id").select("month", "feature", F.abs("value").alias("size"))
    earlier = Window.partitionBy("feature").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    columns = dated.groupBy("month", "feature").agg(F.count("*").alias("n"), F.max("size").alias("top"))
    columns = columns.select("month", "feature", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"), F.max("top").over(earlier).alias("top_before"))

    beyond = dated.join(columns.select("month", "feature", "top_before"), ["month", "feature"]).where(F.col("size") > F.col("top_before"))
    beyond = beyond.groupBy("month").agg(F.count("*").alias("beyond_scale"))

    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # over one row per month
    totals = months.groupBy("month").agg(F.count("*").alias("n_titles"))
    totals = totals.join(columns.groupBy("month").agg(F.sum("n").alias("n_cells")), "month", "left").fillna(0, ["n_cells"])
    totals = totals.withColumn("cells_before", F.coalesce(F.sum("n_cells").over(before), F.lit(0)))

    now, then = F.col("n") / F.col("n_cells"), F.col("n_before") / F.when(F.col("cells_before") > 0, F.col("cells_before"))
    gaps = columns.join(totals, "month").groupBy("month").agg(
        F.count_if(F.col("n_before") == 0).alias("new_columns"),
        F.sum(_share_gap(now, then) + _share_gap(then, now)).alias("gap"),
        F.sum("n_before").alias("n_shared"),
    )
    # A column that the month lacks adds its whole earlier share.
    unused = (F.col("cells_before") - F.col("n_shared")) / F.when(F.col("cells_before") > 0, F.col("cells_before"))
    drift = F.when(F.col("cells_before") > 0, (F.col("gap") + unused) / 2)
    return totals.join(gaps, "month", "left").join(beyond, "month", "left").select(
        "month", "n_titles", "n_cells", F.coalesce("new_columns", F.lit(0)).alias("new_columns"),
        F.coalesce("beyond_scale", F.lit(0)).alias("beyond_scale"),
        F.when(drift.isNotNull(), F.least(F.greatest(drift, F.lit(0.0)), F.lit(1.0))).alias("drift"),
    )
