"""A batch's clean lines between the stages of a load."""

from __future__ import annotations

from sellstar import schemas as S
from sellstar.plans.weekly import prepare_batch


def test_stages_read_only_the_columns_they_need(spark):
    """The one feed line is made up for the test."""
    line = {**dict.fromkeys(S.FEED_COLUMNS, "1"), "src_file": 0, "line_no": 1, "SalesDate": "06/05/2024",
            "QTY": "3", "SalesType": S.KEPT_SALE_TYPES[0], "Type": S.KEPT_PRODUCT_TYPES[0]}
    feed = spark.createDataFrame([tuple(line[c] for c in S.FEED_SCHEMA.fieldNames())], S.FEED_SCHEMA)
    batch = prepare_batch(feed)
    clean = batch.clean
    assert [(row.line_no, row.QTY) for row in clean.collect()] == [(1, 3)]
    assert clean.inputFiles()
    plan = clean.select("QTY")._jdf.queryExecution().executedPlan().toString()
    assert "QTY" in plan and "Invoice_Number" not in plan
    assert [(row.line_no, row.QTY) for row in batch.accepted.collect()] == [(1, 3)]
    assert batch.accepted.columns == clean.columns == S.CLEAN_COLUMNS
    plan = batch.accepted.select("QTY")._jdf.queryExecution().executedPlan().toString()
    assert "QTY" in plan and "Invoice_Number" not in plan
