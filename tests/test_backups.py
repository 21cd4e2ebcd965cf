"""Batches restored from their backups."""

from __future__ import annotations

from sellstar import jobs
from sellstar.plans import sql_text
from tests.conftest import assert_same_rows, duck


def test_restored_batch_matches_sql(spark, small):
    assert_same_rows(jobs.restore_batch_backup(spark, small), duck(small),
                     sql_text.statement("restored_batch"))


def test_restored_batch_matches_sql_on_odd_rows(spark, odd):
    assert_same_rows(jobs.restore_batch_backup(spark, odd), duck(odd),
                     sql_text.statement("restored_batch"))
