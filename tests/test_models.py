"""Jobs without a fixed SQL form, checked against brute-force NumPy versions on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
import pytest


def numpy_kmeans(x: np.ndarray, k: int, updates: int = 10) -> np.ndarray:
    centres = x[:k].copy()
    for _ in range(updates + 1):
        d = np.round(np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)), 9)
        assign = d.argmin(1)
        if _ == updates:
            return assign
        for j in range(k):
            if (assign == j).any():
                centres[j] = x[assign == j].mean(0)
    return assign


def test_sampled_silhouette_equals_exact_for_small_runs(spark, sf001):
    from clusterlab.plans import jobs

    exact = {(r.study, r.run_key): r.silhouette for r in jobs.silhouette_score(spark, sf001).collect()}
    est = jobs.sampled_silhouette(spark, sf001).collect()
    for r in est:
        if exact[(r.study, r.run_key)] is None:
            assert r.silhouette_est is None
        else:
            assert r.silhouette_est == pytest.approx(exact[(r.study, r.run_key)], abs=1e-9)


def numpy_mixture(x: np.ndarray, cluster: np.ndarray, k: int) -> tuple[float, bool, list[float]]:
    """EM from hard memberships; returns the last mean log-likelihood, whether it settled, and the weights."""
    resp, values = np.eye(k)[cluster], []
    while True:
        mass = resp.sum(axis=0)
        dense = np.full((len(x), k), -np.inf)
        for c in np.flatnonzero(mass):
            mean = resp[:, c] @ x / mass[c]
            cov = (resp[:, c, None] * (x - mean)).T @ (x - mean) / mass[c] + 1e-6 * np.eye(x.shape[1])
            apart = ((x - mean) @ np.linalg.inv(cov) * (x - mean)).sum(axis=1)
            dense[:, c] = np.log(mass[c] / len(x)) - 0.5 * (apart + np.linalg.slogdet(2 * np.pi * cov)[1])
        top = dense.max(axis=1, keepdims=True)
        each = top[:, 0] + np.log(np.exp(dense - top).sum(axis=1))
        values.append(each.mean())
        if len(values) == 100 or (len(values) > 1 and abs(values[-1] - values[-2]) < 1e-3):
            return values[-1], abs(values[-1] - values[-2]) < 1e-3, (mass / len(x)).tolist()
        resp = np.exp(dense - each[:, None])
