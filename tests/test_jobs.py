"""Jobs without reference SQL, against the tables they start from."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterlab.plans import jobs
from clusterlab.plans.context import Inputs
from clusterlab.streaming import jobs as streams


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return Inputs(spark, sf001)


def test_preprocessed_sample(spark, sf001, inputs):
    rows = jobs.preprocess_term_matrix(spark, sf001)
    assert rows.columns == ["row_id", "label", "svd_100", "svd_50", "svd_20", "svd_3", "svd_2"]
    found = rows.collect()
    labels = {r.row_id: r.label for r in inputs.row_labels.collect()}
    assert len({r.row_id for r in found}) == len(found) and all(r.label is not None and labels[r.row_id] == r.label for r in found)
    assert all(len(r.svd_100) == 100 and r.svd_100[:50] == r.svd_50 and r.svd_20[:2] == r.svd_2 and r.svd_50[:3] == r.svd_3 for r in found)
    x = np.array([r.svd_100 for r in found])
    products = x.T @ x
    assert np.abs(products - np.diag(np.diag(products))).max() < 1e-6 * products[0, 0]  # components are orthogonal on their sample


def test_approximate_profiles_are_close(spark, sf001, inputs):
    rows = inputs.matrix.select("row_id", F.size("indices").alias("nnz")).toPandas()["nnz"].to_numpy()
    found = jobs.approx_row_nnz_quantiles(spark, sf001).first().asDict()
    assert max(found.values()) >= rows.max() and any(v == pytest.approx(rows.mean()) for v in found.values())
    wide = {r.feature for r in inputs.cells.groupBy("feature").count().orderBy(F.desc("count")).limit(25).collect()}
    top = jobs.approx_top_features(spark, sf001).collect()
    assert len(top) == 20 and len({r.feature for r in top} & wide) >= 18


def test_single_experiment_equals_the_grid(spark, sf001):
    run = jobs.single_dbscan_experiment(spark, sf001).first()
    grid = jobs.dbscan_euclidean(spark, sf001).where("representation = 'svd_20' AND eps = 1.0 AND min_samples = 5")
    labelled = grid.join(Inputs(spark, sf001).row_labels.where("label IS NOT NULL"), "row_id").where(F.col("study") == run.study)
    assert run.n_noise == labelled.where("cluster = -1").count()
    assert run.n_clusters_found == labelled.where("cluster <> -1").select("cluster").distinct().count()


def test_streamed_matrix_equals_the_batch(spark, sf001, inputs):
    streamed = streams.streaming_term_ingest(spark, sf001)
    batch = inputs.matrix.select(*streamed.columns)
    assert streamed.count() == batch.count() and streamed.exceptAll(batch).count() == 0


def test_every_report_has_rows(spark, sf001):
    counts = {r.report: r.rows for r in jobs.build_sweep_reports(spark, sf001).groupBy("report").agg(F.sum("rows").alias("rows")).collect()}
    assert len(counts) == 13 and min(counts.values()) > 0
    assert counts["dbscan_grid"] + counts["k_grid"] <= Inputs(spark, sf001).runs.count()


def test_every_model_is_stored_with_its_run(spark, sf001, inputs):
    found = jobs.write_fitted_models(spark, sf001).collect()
    studies = {r.study for r in inputs.valid.select("study").distinct().collect()}
    runs = {(r.study, r.run_id) for r in found if r.model == "run"}
    assert {r.model for r in found} == {"run", "scaler", "svd_components", "ward_trees"} and {s for s, _ in runs} == studies
    for algorithm in ("minibatch_kmeans", "agglomerative", "gmm", "birch"):
        assert sum(r.startswith(algorithm) for _, r in runs) == 4 * len(studies)
