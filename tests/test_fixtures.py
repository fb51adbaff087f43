"""Hand-made inputs with known answers: DBSCAN, Ward, metric edge cases, scaling, sampling, reports."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from clusterlab.operators import metrics as mt
from clusterlab.operators import preprocess as pp
from clusterlab.operators import runs as rn

SQUARES = [(0, 0), (0, 1), (1, 0), (1, 1), (5, 5), (5, 6), (6, 5), (6, 6), (2, 1), (10, 0)]
SQUARE_CLASSES = list("aaaabbbbba")


def dense_points(spark, study, coords):
    rows = [(study, i, [float(x) for x in (c if isinstance(c, tuple) else (c,))]) for i, c in enumerate(coords)]
    return spark.createDataFrame(rows, "study string, row_id long, features array<double>")


def clusters_of(df, **filters):
    for k, v in filters.items():
        df = df.where(F.col(k) == v)
    return [r.cluster for r in df.orderBy("row_id").collect()]


def scored_frame(spark, coords, clusters, classes, run="r"):
    rows = [
        ("s", run, "svd_2", i, int(c), [float(x) for x in (p if isinstance(p, tuple) else (p,))], None, None)
        for i, (p, c) in enumerate(zip(coords, clusters))
    ]
    scored = spark.createDataFrame(
        rows,
        "study string, run_key string, representation string, row_id long, cluster int, "
        "features array<double>, indices array<int>, values array<double>",
    )
    labels = spark.createDataFrame([(i, c) for i, c in enumerate(classes)], "row_id long, label string")
    return scored, labels


def scores(spark, coords, clusters, classes):
    scored, labels = scored_frame(spark, coords, clusters, classes)
    assign = scored.select("study", "run_key", "row_id", "cluster")
    cont = mt.contingency_table(mt.labelled(assign, labels))
    runs = assign.select("study", "run_key").distinct()
    return mt.score_runs(scored, cont, runs, block_size=3).collect()[0]


def test_scores_of_two_squares_with_noise(spark):
    r = scores(spark, SQUARES, [0, 0, 0, 0, 1, 1, 1, 1, 0, -1], SQUARE_CLASSES)
    assert (r.n_clusters_found, r.n_noise) == (2, 1)
    assert r.silhouette == pytest.approx(0.730823, abs=1e-6)
    assert r.davies_bouldin == pytest.approx(0.185841, abs=1e-6)
    assert r.calinski_harabasz == pytest.approx(90.358333, abs=1e-6)
    assert r.ari == pytest.approx(0.448980, abs=1e-6)
    assert r.nmi == pytest.approx(0.541335, abs=1e-6)


@pytest.mark.parametrize(
    "clusters, found, noise, internal, ari, nmi",
    [
        ([-1, -1, -1, -1], 0, 4, False, 0.0, 0.0),
        ([0, 0, -1, -1], 1, 2, False, 1.0, 1.0),
        ([0, 1, 0, 1], 2, 0, True, -0.5, 0.0),
        ([0, 1, 2, -1], 3, 1, False, 0.0, 0.666667),
    ],
)
def test_metric_edge_cases(spark, clusters, found, noise, internal, ari, nmi):
    r = scores(spark, [0, 1, 10, 11], clusters, list("aabb"))
    assert (r.n_clusters_found, r.n_noise) == (found, noise)
    assert (r.silhouette is not None) == internal
    assert r.ari == pytest.approx(ari, abs=1e-6)
    assert r.nmi == pytest.approx(nmi, abs=1e-6)


def test_renumbering_clusters_keeps_scores(spark):
    a = scores(spark, SQUARES, [0, 0, 0, 0, 1, 1, 1, 1, 0, -1], SQUARE_CLASSES)
    b = scores(spark, SQUARES, [7, 7, 7, 7, 3, 3, 3, 3, 7, -1], SQUARE_CLASSES)
    for f in ("silhouette", "davies_bouldin", "calinski_harabasz", "ari", "nmi"):
        assert getattr(a, f) == pytest.approx(getattr(b, f), abs=1e-12)


F1_ROWS = [[1, 2, 0, 0, 1], [1, 2, 0, 0, 1], [0, -4, 0, 0, 2], [0, 0, 0, 5, 1], [2, 0, 0, 10, 4], [0, 0, 0, 0, 1]]


def f1_cells(spark):
    cells = [(i, j, float(v)) for i, row in enumerate(F1_ROWS) for j, v in enumerate(row) if v != 0]
    return spark.createDataFrame(cells, "row_id long, feature int, value double")


def test_mask_and_scales(spark):
    scales = pp.column_scales(f1_cells(spark)).orderBy("feature").collect()
    assert [(r.feature, r.new_feature, r.scale) for r in scales] == [(0, 0, 2.0), (1, 1, 4.0), (3, 2, 10.0), (4, 3, 4.0)]


def test_quotas_follow_largest_remainder():
    assert pp.class_quotas({"0": 4, "1": 2}, 4) == {"0": 3, "1": 1}
    assert pp.class_quotas({"a": 1, "b": 1, "c": 1}, 2) == {"a": 1, "b": 1, "c": 0}


def test_stratified_sample_is_exact_and_reproducible(spark):
    rows = [(i, "big" if i % 10 < 7 else ("mid" if i % 10 < 9 else "small")) for i in range(5000)]
    df = spark.createDataFrame(rows, "row_id long, label string")
    a = pp.stratified_sample(df, 333, 42)
    b = pp.stratified_sample(df, 333, 42)
    counts = {r.label: r.n for r in a.groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert counts == pp.class_quotas({"big": 3500, "mid": 1000, "small": 500}, 333)
    assert a.count() == a.select("row_id").distinct().count() == 333
    assert sorted(r.row_id for r in a.collect()) == sorted(r.row_id for r in b.collect())


F6 = [
    (0, "minibatch_kmeans", "svd_20", 2, 42, None, None, None, 0.10, 0.30, 1.0),
    (1, "minibatch_kmeans", "svd_20", 3, 42, None, None, None, 0.10, 0.40, 2.0),
    (2, "gmm", "svd_20", 2, 42, None, None, None, 0.20, 0.10, 5.0),
    (3, "dbscan", "svd_20", None, None, 0.5, 5, None, 0.00, None, 3.0),
    (4, "dbscan", "svd_20", None, None, 1.0, 10, None, 0.05, 0.20, 4.0),
    (5, "minibatch_kmeans", "full_sparse", 2, 42, None, None, None, 0.15, 0.05, 6.0),
    (6, "dbscan", "full_sparse", None, None, 0.5, 5, "cosine", 0.01, None, 7.0),
]


@pytest.fixture
def f6_runs(spark):
    from clusterlab.sources.tables import SWEEP_RUNS

    rows = []
    for seq, algo, rep, k, rs, eps, ms, metric, ari, sil, rt in F6:
        rows.append(
            ("s", seq, 2, 0, sil if sil is not None else float("nan"), None, None, ari, ari, algo, rep,
             "sparse" if rep == "full_sparse" else "dense", rt, True, "",
             None if k is None else float(k), None if rs is None else float(rs), eps,
             None if ms is None else float(ms), metric)
        )
    return rn.load_run_metrics(spark.createDataFrame(rows, SWEEP_RUNS))


def seqs(df):
    return [r.run_seq for r in df.collect()]


def test_best_runs_and_representatives(f6_runs):
    best = rn.best_run_per_group(f6_runs)
    assert seqs(best.where("metric = 'ari'").orderBy("rank")) == [2, 5, 0, 4, 6]
    assert seqs(best.where("metric = 'silhouette'").orderBy("rank")) == [1, 4, 2, 5]
    assert sorted(seqs(rn.representative_runs(f6_runs))) == [2, 4, 5]


def test_runtime_dbscan_and_k_tables(spark, f6_runs):
    runtime = rn.runtime_of_best_runs(f6_runs).orderBy("rank")
    assert [r.run_id.split("_")[0] for r in runtime.collect()][:1] == ["dbscan"]
    assert [r.runtime_sec for r in runtime.collect()] == [7.0, 6.0, 5.0, 4.0, 1.0]
    grid = rn.dbscan_grid(f6_runs).orderBy("representation", "min_samples", "eps").collect()
    assert [(r.representation, r.eps, r.min_samples) for r in grid] == [
        ("full_sparse", 0.5, 5), ("svd_20", 0.5, 5), ("svd_20", 1.0, 10)
    ]
    heat = {r.min_samples: (r.eps_0_5, r.eps_1_0) for r in rn.dbscan_heatmap(f6_runs).where("representation = 'svd_20'").collect()}
    assert heat == {5: (0.0, None), 10: (None, 0.05)}
    curve = rn.k_selection_curve(f6_runs).where("metric = 'silhouette' and algorithm = 'minibatch_kmeans'")
    assert sorted((r.representation, r.k, r.value) for r in curve.collect()) == [
        ("full_sparse", 2, 0.05), ("svd_20", 2, 0.30), ("svd_20", 3, 0.40)
    ]
    ids = {r.run_seq: r.run_id for r in f6_runs.collect()}
    assert ids[6] == "dbscan_full_sparse_eps-0.5_min_samples-5_metric-cosine"
    assert ids[0] == "minibatch_kmeans_svd_20_n_clusters-2_random_state-42"
    caption = rn.run_captions(f6_runs).where("run_id like 'gmm%'").collect()[0].caption
    assert caption == "gmm on svd_20 | ARI=0.2000 | clusters=2 | noise=0"
