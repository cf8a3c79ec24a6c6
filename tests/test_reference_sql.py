"""Each job that has reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from headway.plans import jobs
from headway.plans.oracles import reference_sql
from compare import difference, duckdb_rows, spark_rows

REFERENCE = reference_sql()


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_equals_reference_sql(spark, small_archive, name):
    got = spark_rows(getattr(jobs, name)(spark, small_archive))
    want = duckdb_rows(small_archive, REFERENCE[name])
    assert got == want, difference(got, want)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_equals_reference_sql_on_odd_rows(spark, odd_archive, name):
    got = spark_rows(getattr(jobs, name)(spark, odd_archive))
    want = duckdb_rows(odd_archive, REFERENCE[name])
    assert got == want, difference(got, want)
