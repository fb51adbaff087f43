"""Blocked all-pairs computation for distance-based operators (DBSCAN, silhouette).

Rows of each group (a study and representation) are hashed into blocks of about ``block_size``
rows. Every row is sent to the block pairs ``(lo, hi)`` its block takes part in, and each pair is
one ``applyInPandas`` task that builds the distance matrix of at most ``2*block_size`` rows with
NumPy and **reduces it in place** (neighbour counts, cluster distance sums, spanning edges).
Only those reductions leave the task: the n² distances are never shuffled or stored, and no
task ever holds more than two blocks, however large a group grows.

Shuffle volume is about ``n * blocks`` rows per group, i.e. ``n² / block_size``.

Where only rows within a known distance matter, ``near_blocks`` deals rows to blocks by place and
lists the block pairs that can hold such rows. All other pairs are skipped, rows and distances alike.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlab.session import cut_lineage, ship_package

DEFAULT_BLOCK_SIZE = 512

#: Leading coordinates whose ranges tell how far two blocks are apart. Reductions hold most of their spread there.
BOX_WIDTH = 8


def assign_blocks(points: DataFrame, group_cols: list[str], block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Add ``blk`` (block of the row) and ``n_blocks`` (blocks of its group) to each row."""
    sizes = points.groupBy(*group_cols).agg(F.count("*").alias("_n"))
    sizes = sizes.select(*group_cols, F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size))).cast("int").alias("n_blocks"))
    with_n = points.join(sizes, group_cols)
    return with_n.withColumn("blk", F.pmod(F.xxhash64("row_id"), F.col("n_blocks")).cast("int"))


def pair_rows(blocked: DataFrame) -> DataFrame:
    """Send every row to each block pair ``(lo, hi)`` with ``lo <= hi`` that contains its block."""
    partner = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("partner")
    exploded = blocked.select("*", partner)
    return exploded.select(
        "*",
        F.least("blk", "partner").alias("lo"),
        F.greatest("blk", "partner").alias("hi"),
    ).drop("partner")


def _cut_along(points: DataFrame, keys: list[str], axis: int, finest: int, name: str) -> DataFrame:
    """Cut the rows of each key into ``side`` parts of about equal size along one coordinate.

    The cuts are estimated quantiles, from a summary that Spark merges; ``finest`` is the greatest ``side``.
    """
    place = F.coalesce(F.get("features", F.lit(axis)), F.lit(0.0))
    shares = F.array(*(F.lit((k + 1) / finest) for k in range(finest)))
    cuts = points.groupBy(*keys).agg(F.percentile_approx(place, shares).alias("cuts"))
    below = F.size(F.filter("cuts", lambda cut: cut < place)).cast("long")
    return points.join(cuts, keys).withColumn(name, F.floor(below * F.col("side") / finest)).drop("cuts")


def near_blocks(
    points: DataFrame, group_cols: list[str], reach: float, block_size: int = DEFAULT_BLOCK_SIZE
) -> tuple[DataFrame, DataFrame | None]:
    """Deal rows with ``features`` to blocks of neighbours, and list the block pairs within ``reach``.

    Returns ``points`` with a column ``blk``, and ``group_cols + [blk, lo, hi]`` for ``run_pairs``. A group is cut
    into slabs along its first coordinate, and each slab into blocks along the second. Rows in equal places can't
    be cut apart, so a block that holds many is dealt out at random. Two blocks can hold rows within ``reach`` only if the
    ranges of their leading coordinates come that close. Slabs are compared first, then the blocks of close slabs.

    Where no group fills more than four blocks there is nothing to skip: ``points`` come back as they are, without a list.
    """
    sizes = points.groupBy(*group_cols).agg(F.ceil(F.sqrt(F.count("*") / block_size)).alias("side"))
    finest = sizes.agg(F.max("side")).first()[0] or 1
    if finest <= 2:
        return points, None
    slabs = _cut_along(points.join(sizes, group_cols), group_cols, 0, finest, "slab")
    parts = cut_lineage(_cut_along(slabs, [*group_cols, "slab"], 1, finest, "part").drop("side"))
    axes = [F.get("features", F.lit(k)) for k in range(BOX_WIDTH)]
    boxes = parts.groupBy(*group_cols, "slab", "part").agg(
        F.ceil(F.count("*") / (2 * block_size)).alias("shares"),
        F.array(*map(F.min, axes)).alias("low"), F.array(*map(F.max, axes)).alias("high"),
    )
    boxes = cut_lineage(boxes)

    def number(share: Column) -> Column:
        return F.shiftleft(F.col("slab"), 40) + F.shiftleft(F.col("part"), 20) + share

    share = F.pmod(F.xxhash64("row_id"), "shares")
    blocked = parts.join(boxes.drop("low", "high"), [*group_cols, "slab", "part"]).withColumn("blk", number(share)).drop("slab", "part", "shares")

    far = reach * (1 + 1e-9)
    ranges = boxes.groupBy(*group_cols, "slab").agg(F.min(F.col("low")[0]).alias("from"), F.max(F.col("high")[0]).alias("to"))
    other = ranges.select(*group_cols, *(F.col(c).alias(f"other_{c}") for c in ("slab", "from", "to")))
    close = ranges.join(other, group_cols).where(
        (F.col("slab") <= F.col("other_slab")) & ~((F.col("other_from") - F.col("to") > far) | (F.col("from") - F.col("other_to") > far))
    )
    blocks = boxes.withColumn("blk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).withColumn("blk", number(F.col("blk")))
    left = blocks.select(*group_cols, "slab", F.col("blk").alias("lo"), "low", "high")
    right = blocks.select(*group_cols, F.col("slab").alias("other_slab"), F.col("blk").alias("hi"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    gaps = F.zip_with(
        F.zip_with("low", "other_high", lambda a, b: a - b), F.zip_with("other_low", "high", lambda a, b: a - b), lambda a, b: F.greatest(a, b, F.lit(0.0))
    )
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    pairs = close.select(*group_cols, "slab", "other_slab").join(left, [*group_cols, "slab"]).join(right, [*group_cols, "other_slab"])
    pairs = pairs.where((F.col("lo") <= F.col("hi")) & (apart <= far * far)).select(*group_cols, "lo", "hi")
    members = F.explode(F.array_distinct(F.array("lo", "hi"))).alias("blk")
    return cut_lineage(blocked), cut_lineage(pairs.select(*group_cols, members, "lo", "hi"))


def run_pairs(
    points: DataFrame,
    group_cols: list[str],
    kernel: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
    partners: DataFrame | None = None,
) -> DataFrame:
    """Apply ``kernel`` to every block pair of every group, or to those of ``partners`` (see ``near_blocks``).

    The kernel receives the rows of both blocks (column ``blk`` says which; ``lo == hi`` means a
    block paired with itself) and returns rows of ``schema``. Without ``partners``, ``n_blocks`` has the blocks of the group.
    """
    ship_package(points.sparkSession)
    if partners is None:
        rows = pair_rows(assign_blocks(points, group_cols, block_size))
    else:
        rows = points.join(partners, [*group_cols, "blk"])
    # A join may leave a whole group in one partition; each block pair needs a place of its own.
    return rows.repartition(*group_cols, "lo", "hi").groupBy(*group_cols, "lo", "hi").applyInPandas(kernel, schema)


# --- kernel helpers (run inside tasks) ---------------------------------------------------------


def split_blocks(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, bool]:
    """Boolean masks of the ``lo`` and ``hi`` rows of a pair group, and whether it is a self pair."""
    lo = int(pdf["lo"].iloc[0])
    hi = int(pdf["hi"].iloc[0])
    blk = pdf["blk"].to_numpy()
    return blk == lo, blk == hi, lo == hi


def dense_matrix(series: pd.Series, width: int | None = None) -> np.ndarray:
    """Stack a column of equal-length arrays into a float64 matrix (first ``width`` values)."""
    if len(series) == 0:
        return np.zeros((0, width or 0))
    mat = np.stack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()])
    return mat[:, :width] if width is not None else mat


def stack(series: pd.Series, dtype, n_cols: int) -> np.ndarray:
    """Stack a column of per-row arrays (flags, labels) into a 2-D array; empty sides give 0 rows."""
    if len(series) == 0:
        return np.zeros((0, n_cols), dtype=dtype)
    return np.stack([np.asarray(v, dtype=dtype) for v in series.to_numpy()])


def sparse_block(indices: pd.Series, values: pd.Series, columns: np.ndarray) -> np.ndarray:
    """Densify sparse rows over ``columns`` (sorted union of the columns both blocks use)."""
    out = np.zeros((len(indices), len(columns)))
    for r, (idx, val) in enumerate(zip(indices.to_numpy(), values.to_numpy())):
        if len(idx):
            out[r, np.searchsorted(columns, np.asarray(idx))] = np.asarray(val, dtype=np.float64)
    return out


def used_columns(indices: pd.Series) -> np.ndarray:
    arrays = [np.asarray(a, dtype=np.int64) for a in indices.to_numpy() if len(a)]
    return np.unique(np.concatenate(arrays)) if arrays else np.zeros(0, dtype=np.int64)


def euclidean(a: np.ndarray, b: np.ndarray, chunk: int = 64) -> np.ndarray:
    """Exact Euclidean distances from differences (no cancellation), in row chunks of ``a``."""
    out = np.empty((a.shape[0], b.shape[0]))
    for s in range(0, a.shape[0], chunk):
        diff = a[s : s + chunk, None, :] - b[None, :, :]
        out[s : s + chunk] = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
    return out


def euclidean_gram(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances by the Gram identity, for wide (densified sparse) rows."""
    scale = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :]
    sq = scale - 2.0 * (a @ b.T)
    near = sq < 1e-9 * scale  # what is left here is mostly rounding, so take these from the differences
    for i in np.flatnonzero(near.any(1)):
        sq[i, near[i]] = ((a[i] - b[near[i]]) ** 2).sum(1)
    return np.sqrt(np.maximum(sq, 0.0))


def cosine_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``1 - cos``; an all-zero row is at distance 1 from every other row."""
    na = np.linalg.norm(a, axis=1)
    nb = np.linalg.norm(b, axis=1)
    an = np.divide(a, na[:, None], out=np.zeros_like(a), where=na[:, None] > 0)
    bn = np.divide(b, nb[:, None], out=np.zeros_like(b), where=nb[:, None] > 0)
    return 1.0 - an @ bn.T


def distances(left: pd.DataFrame, right: pd.DataFrame, metric: str, width: int | None = None) -> np.ndarray:
    """Distances from every row of ``left`` to every row of ``right``."""
    if metric == "euclidean":
        return euclidean(dense_matrix(left["features"], width), dense_matrix(right["features"], width))
    cols = used_columns(pd.concat([left["indices"], right["indices"]]))
    a, b = (sparse_block(side["indices"], side["values"], cols) for side in (left, right))
    return cosine_distance(a, b) if metric == "cosine" else euclidean_gram(a, b)


def pair_distances(pdf: pd.DataFrame, metric: str, width: int | None = None):
    """Distances between the ``lo`` and ``hi`` rows of a pair group.

    Returns ``(rows_lo, rows_hi, D, self_pair)``; for a self pair both sides are the same rows and
    the diagonal is exactly 0.
    """
    m_lo, m_hi, self_pair = split_blocks(pdf)
    left = pdf[m_lo].reset_index(drop=True)
    right = left if self_pair else pdf[m_hi].reset_index(drop=True)
    d = distances(left, right, metric, width)
    if self_pair:
        np.fill_diagonal(d, 0.0)
    return left, right, d, self_pair
