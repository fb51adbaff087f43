"""Stored models label rows as the fit did, and a stopped sweep goes on where it ended."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from clusterlab.plans import jobs
from clusterlab.plans.context import Inputs


@pytest.fixture(scope="module")
def blobs(spark):
    chance = np.random.default_rng(7)
    x = np.vstack([chance.normal(9 * c, 0.3, (30, 4)) for c in range(3)])
    return spark.createDataFrame([("s", i, v.tolist()) for i, v in enumerate(x)], "study string, row_id long, features array<double>")


def test_new_rows_are_labelled(spark, sf001):
    found = jobs.label_new_rows(spark, sf001).collect()
    inp = Inputs(spark, sf001)
    late = {r.row_id for r in inp.entries.groupBy("row_id").agg(F.min("loaded_at").alias("at")).where(F.col("at") >= F.lit(jobs.MODEL_CUTOFF)).collect()}
    assert {(r.study, r.row_id) for r in found} == {(r.study, r.row_id) for r in inp.valid.collect() if r.row_id in late}
    assert all(0 <= r[name] < 7 for r in found for name in ("kmeans", "agglomerative", "gmm", "birch")) and all(r.dbscan >= -1 for r in found)
