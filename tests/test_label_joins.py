"""Label files are small on disk and large in memory, so the joins that add each row's class never broadcast them."""

from __future__ import annotations

import pytest

from clusterlab.operators import metrics
from clusterlab.plans import jobs
from clusterlab.plans.context import Inputs


@pytest.mark.parametrize("name", ["adjusted_rand", "contingency_table", "normalized_mutual_info"])
def test_classes_are_joined_by_sorting(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [row_id" in plan
    assert "BroadcastHashJoin [row_id" not in plan


def test_labels_are_not_broadcast_unmeasured(spark, sf001):
    inp = Inputs(spark, sf001)
    plan = inp.valid.join(inp.assignments, ["study", "row_id"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan


def test_runs_of_a_representation_share_their_vectors(spark):
    runs = spark.range(12).selectExpr("'s' AS study", "concat('minibatch_kmeans_svd_20_n_clusters-', id % 4) AS run_key", "id DIV 4 AS row_id", "int(id % 2) AS cluster")
    labels = spark.range(3).selectExpr("id AS row_id", "'horror' AS label")
    valid = spark.range(3).selectExpr("'s' AS study", "id AS row_id", "transform(sequence(0, 99), i -> double(id + i)) AS features")
    scored, vectors = metrics.scored_rows(runs, labels, valid, None)
    assert scored.count() == 12 and "features" not in scored.columns
    assert sorted((r.row_id, r.features) for r in vectors.collect()) == [(i, [float(i + k) for k in range(20)]) for i in range(3)]
