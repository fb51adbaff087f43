"""The jobs accept the small tables with nulls, repeated rows, repeated keys and invalid entries."""

from __future__ import annotations

import os

import pytest

from clusterlab.plans import jobs


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("name", ["load_term_matrix", "inspect_term_matrix", "load_run_metrics", "cluster_counts"])
def test_job_runs_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    rows = df.collect()
    assert rows and len(set(map(str, rows))) == len(rows)


def test_matrix_keys_are_unique_on_odd_rows(spark, odd_dir):
    m = jobs.load_term_matrix(spark, odd_dir)
    assert m.count() == m.select("row_id").distinct().count()
    bad = m.where("exists(indices, i -> i < 0 or i >= size)").count()
    assert bad == 0
