"""Sweep jobs, and the operators behind them on repeated, sparse and large inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterlab.operators import  metrics
from clusterlab.operators.pairs import euclidean_gram
from clusterlab.plans import jobs


def test_sampled_silhouette_is_close_to_the_exact_one(spark):
    noise = [F.pmod(F.xxhash64("id", F.lit(k)), F.lit(1000)) / 500 for k in (1, 2)]
    scored = spark.range(1500).select(
        F.lit("s").alias("study"), F.lit("r").alias("run_key"), F.lit("svd_2").alias("representation"), F.col("id").alias("row_id"),
        (F.col("id") % 3).cast("int").alias("cluster"), F.array((F.col("id") % 3) * 2 + noise[0], noise[1]).alias("features"),
        F.lit(None).cast("array<int>").alias("indices"), F.lit(None).cast("array<double>").alias("values"),
    )
    exact = metrics.silhouette(scored).first().silhouette
    estimate = metrics.sampled_silhouette(scored, sample_rows=200).first()
    assert 200 <= estimate.n_scored < 600 and estimate.silhouette_est == pytest.approx(exact, abs=0.1)


def test_identical_sparse_rows_are_at_distance_zero():
    rows = np.random.default_rng(1).random((50, 30))
    apart = euclidean_gram(rows, rows.copy())
    assert (np.diag(apart) == 0).all() and (apart[~np.eye(50, dtype=bool)] > 0).all()
