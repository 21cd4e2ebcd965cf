"""The batch jobs equal their DuckDB statements on the scale tables and the odd tables."""

from __future__ import annotations

import pytest

from sellstar import jobs
from sellstar.plans import sql_text
from tests.conftest import assert_same_rows, duck

BATCH_JOBS = [
    "feed_ingest", "clean_sales", "batch_dim_date", "batch_dim_sale_type", "batch_dim_product",
    "batch_dim_reseller", "batch_dim_distributor", "batch_fact", "units_by_week_type_sale_type",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_matches_sql(spark, medium, name):
    df = getattr(jobs, name)(spark, medium)
    assert_same_rows(df, duck(medium), sql_text.statement(name))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, duck(odd), sql_text.statement(name))


def test_dimension_keys_are_dense(spark, medium):
    for name, key in [("batch_dim_date", "data_key"), ("batch_dim_product", "produto_key"),
                      ("batch_dim_reseller", "drevenda_key")]:
        keys = sorted(r[0] for r in getattr(jobs, name)(spark, medium).select(key).collect())
        assert keys == list(range(1, len(keys) + 1))
