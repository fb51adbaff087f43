"""Silhouettes of groups that fit one block, and the stored scaler."""

import pytest
from pyspark.sql import functions as F

from clusterlab.operators import metrics
from clusterlab.plans.context import Inputs


@pytest.fixture
def scored(spark):
    """Three runs over forty rows: one with noise and a cluster of one row, one with gaps, one with a single cluster."""
    rows = []
    for i in range(40):
        vector = [float(i % 7), float(i * i % 11), float(i // 10)]
        rows.append(("s", "a_svd_3", "svd_3", i, -1 if i < 4 else 9 if i == 20 else i % 3, vector, None, None))
        if i % 2:
            rows.append(("s", "b_svd_3", "svd_3", i, i // 20, vector, None, None))
        rows.append(("s", "c_svd_3", "svd_3", i, 5, vector, None, None))
    schema = "study string, run_key string, representation string, row_id long, cluster int, features array<double>, indices array<int>, values array<double>"
    return spark.createDataFrame(rows, schema)


def test_small_groups_are_scored_within_their_task(scored):
    sums, _ = metrics.silhouette_sums(scored)
    assert sums.count() == 3
    whole, dealt = ({r.run_key: r.silhouette for r in metrics.silhouette(scored, size).collect()} for size in (1024, 7))
    assert whole == pytest.approx(dealt, abs=1e-12) and whole["c_svd_3"] == 0.0 and whole["a_svd_3"] != 0.0


def test_subsets_of_small_groups_match_those_of_large_ones(scored):
    subset = scored.where(F.col("row_id") % 3 == 0).select("study", "run_key", "row_id")
    found = []
    for size in (1024, 7):
        scores = metrics.silhouette_from_sums(*metrics.silhouette_sums(scored, size, subset))
        found.append({r.run_key: (r.silhouette, r.n_scored) for r in scores.collect()})
    assert found[0].keys() == found[1].keys() == {"a_svd_3", "b_svd_3", "c_svd_3"}
    for run, (score, n) in found[0].items():
        assert score == pytest.approx(found[1][run][0], abs=1e-12) and n == found[1][run][1]


def test_scaler_is_fitted_once(spark, sf001):
    assert not Inputs(spark, sf001).scales.inputFiles()
