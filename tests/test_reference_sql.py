"""Every job that has reference SQL returns the same rows as that SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from clusterlab.plans import jobs, reference_sql
from clusterlab.streaming import jobs as streams
from tests.compare import assert_same, duck_rows


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_job_matches_reference_sql(spark, sf001, name):
    job = getattr(streams, name) if name.startswith("streaming_") else getattr(jobs, name)
    expected = duck_rows(sf001, reference_sql.QUERIES[name])
    assert_same(job(spark, sf001), expected)


def test_dense_silhouette_matches_reference_sql(spark, sf001):
    from pyspark.sql import functions as F

    expected = duck_rows(sf001, reference_sql.SILHOUETTE_DENSE)
    got = jobs.silhouette_score(spark, sf001).where(~F.col("run_key").contains("full_sparse"))
    assert_same(got, expected)
