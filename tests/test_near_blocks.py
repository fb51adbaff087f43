"""Blocks of neighbours: no close pair is missed, distant blocks are never compared."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from clusterlab.operators.pairs import near_blocks


@pytest.fixture(scope="module")
def places() -> dict[str, np.ndarray]:
    """A spread-out group, one with a third of its rows in one place, one of one coordinate and one of a single row."""
    random = np.random.default_rng(11)
    spread = random.uniform(-40, 40, (1500, 3))
    return {
        "spread": spread, "heavy": np.concatenate([np.full((500, 3), 2.5), random.normal(0, 4, (900, 3))]),
        "line": random.uniform(0, 90, (300, 1)), "single": np.zeros((1, 2)),
    }


@pytest.fixture(scope="module")
def points(spark, places):
    rows = [(study, k, row.tolist()) for study, block in places.items() for k, row in enumerate(block)]
    return spark.createDataFrame(rows, "study string, row_id long, features array<double>").repartition(5)


def apart(block: np.ndarray) -> np.ndarray:
    return np.sqrt(((block[:, None] - block[None]) ** 2).sum(-1))


def test_close_rows_share_a_block_pair(points, places):
    blocked, partners = near_blocks(points, ["study"], 1.5, block_size=32)
    block = {(r.study, r.row_id): r.blk for r in blocked.collect()}
    pairs = {(r.study, r.lo, r.hi) for r in partners.collect()}
    assert len(block) == blocked.count() == sum(map(len, places.values()))
    for study, rows in places.items():
        for a, b in zip(*np.nonzero(apart(rows) <= 1.5), strict=True):
            assert (study, *sorted((block[study, a], block[study, b]))) in pairs


def test_distant_blocks_are_skipped_and_heavy_places_split(points):
    blocked, partners = near_blocks(points, ["study"], 1.5, block_size=32)
    sizes = blocked.groupBy("study", "blk").count()
    assert sizes.agg(F.max("count")).first()[0] <= 4 * 32
    n = sizes.where("study = 'spread'").count()
    assert n >= 40
    assert partners.where("study = 'spread'").select("lo", "hi").distinct().count() < n * (n + 1) / 2 / 4
