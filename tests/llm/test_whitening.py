"""Whitening against NumPy on vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from clusterlab.llm.whitening import refine_eigenvectors, whiten


def test_matches_numpy(spark):
    chance = np.random.default_rng(5)
    x = np.floor(chance.normal(size=(400, 12)) * np.linspace(90, 3, 12)).astype(int) + 1_000_000
    x[7] = x[3]
    rows = [(k, [float(v) for v in row]) for k, row in enumerate(x)]
    odd = [(500, None), (501, []), (502, [1.0] * 11), (503, [None] + [1.0] * 11), (504, [float("nan")] * 12), (505, [float("-inf")] * 12)]
    table = spark.createDataFrame([(i, v, 1, "a") for i, v in rows + odd], "vec_id long, embedding array<double>, n int, whitened string")
    found = {r.vec_id: r for r in whiten(table.repartition(5), components=8).collect()}
    assert found.keys() == {i for i, _ in rows}
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    whitened = np.array([found[i].whitened for i, _ in rows])
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9)
    sums = x.sum(axis=0)
    assert [found[i].deviation for i, _ in rows] == ((len(x) * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(found[0].explained, values[::-1][:8] / values.sum()) and found[0].identity_error < 1e-9 and found[0].n == 400


def test_axes_without_variance_are_left_out(spark):
    rows = [(None, [1, 2, 5]), (1, [1, 4, 10]), (1, [1, 4, 10]), (2, [3_000_000_000, 4, 10])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<long>")).collect()
    assert sorted(len(r.whitened) for r in found) == [1] * 4 and found[0].identity_error < 1e-4  # the other axes drown in the first one's rounding
    assert [r.deviation for r in found if r.vec_id == 2] == [None]  # exceeds 64 bits
    same = whiten(spark.createDataFrame(rows[1:3], "vec_id long, embedding array<long>")).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(2, 0, [], [])] * 2
    assert whiten(spark.createDataFrame([], "vec_id string, embedding array<float>")).collect() == []


@pytest.mark.parametrize("gap", [1.0, 1e-4, 1e-8, 0.0])
def test_clustered_eigenvalues(gap):
    chance = np.random.default_rng(2)
    basis, _ = np.linalg.qr(chance.normal(size=(40, 40)))
    values = np.sort(np.concatenate([3 + gap * np.arange(6), np.linspace(0.1, 2, 34)]))[::-1]
    a = basis * values @ basis.T
    a = (a + a.T) / 2
    found, vectors = refine_eigenvectors(a, np.linalg.eigh(a.astype(np.float32))[1])
    assert np.allclose(found, values, rtol=0, atol=1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-13
    assert np.abs(a @ vectors - vectors * found).max() < 1e-13
