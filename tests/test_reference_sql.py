"""Every report that has reference SQL, against DuckDB running it, on generated and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duckdb_rows, spark_rows
from tillroll import jobs
from tillroll.plans.sql_texts import reference_sql, reference_sql_names

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(spark_rows(df), duckdb_rows(reference_sql(name), sf001), name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same(spark_rows(df), duckdb_rows(reference_sql(name), odd), name)
