"""Agreement of runs and drift of terms on a few rows whose results follow from their definitions."""

from __future__ import annotations

import datetime as dt

import pytest

from clusterlab.operators.agreement import run_agreement
from clusterlab.operators.drift import term_drift


def test_runs_without_shared_rows_are_not_compared(spark):
    labels = {"a": {1: 0, 2: 0, 3: 1, 4: 1}, "b": {1: 5, 2: 5, 3: -1, 4: 2}, "far": {8: 0, 9: 1}, "one": {1: 0, 2: 0}, "same": {1: 1, 2: 1, 3: 0, 4: 0}}
    rows = [("s", run, row, cluster) for run, found in labels.items() for row, cluster in found.items()]
    got = {r.run_key: r for r in run_agreement(spark.createDataFrame(rows, "study string, run_key string, row_id long, cluster int")).collect()}
    assert set(got) == {"a", "b", "far", "same"}  # a single cluster is no clustering
    assert (got["a"].closest_run, got["a"].closest_agreement, got["a"].n_compared, got["a"].rank) == ("same", 1.0, 2, 1)
    assert got["b"].closest_run == "a" and got["b"].rank == 3
    assert got["far"].n_compared == 0 and got["far"].mean_agreement is None and got["far"].rank is None


def test_months_with_same_other_and_no_columns(spark):
    def at(month):
        return dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc)

    entries = [(1, at(1)), (2, at(2)), (3, at(3)), (3, at(9)), (4, at(4))]
    cells = [(1, 0, 2.0), (1, 1, 2.0), (2, 0, -3.0), (2, 1, 1.0), (3, 7, 1.0)]
    found = term_drift(spark.createDataFrame(entries, "row_id long, loaded_at timestamp"), spark.createDataFrame(cells, "row_id long, feature int, value double"))
    got = {r.month: tuple(r)[1:] for r in found.collect()}
    assert got["2024-01"] == (1, 2, 2, 0, None)
    assert got["2024-02"] == (1, 2, 0, 1, pytest.approx(0.0))
    assert got["2024-03"] == (1, 1, 1, 0, pytest.approx(1.0))
    assert got["2024-04"][:4] == (1, 0, 0, 0)
