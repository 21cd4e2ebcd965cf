"""Jobs see a feed file that was replaced since the session last read it."""

from __future__ import annotations

import shutil

from sellstar import jobs
from sellstar.functions import cleaning as X


def test_replaced_feed_is_read_anew(spark, small, tmp_path):
    for name in ("mon_feed", "mob_feed"):
        shutil.copyfile(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = jobs.feed_ingest(spark, str(tmp_path)).count(), jobs.clean_sales(spark, str(tmp_path)).count()
    shutil.copyfile(f"{small}/mob_feed.parquet", tmp_path / "mon_feed.parquet")
    spark.catalog.refreshByPath(str(tmp_path))
    mobile = spark.read.parquet(f"{small}/mob_feed.parquet").count()
    assert jobs.feed_ingest(spark, str(tmp_path)).count() == 2 * mobile != before[0]
    assert jobs.clean_sales(spark, str(tmp_path)).count() != before[1]


def test_a_final_newline_is_no_part_of_a_value(spark):
    row = spark.createDataFrame([("5\n", "01/02/2024\n", "a\nb_7")], "q string, d string, k string")
    assert tuple(row.select(X.coerce_quantity("q"), X.normalize_date("d"), X.line_key("k")).first()) \
        == (0, None, "a\nb")


def test_large_whole_quantities_stay_exact(spark):
    texts = ["9007199254740993", "-9007199254740993", "9223372036854775808", "+7", "2.9", "1e3"]
    rows = spark.createDataFrame([(t,) for t in texts], "q string").select(X.coerce_quantity("q")).collect()
    assert [r[0] for r in rows] == [9007199254740993, -9007199254740993, 9223372036854775807, 7, 2, 1000]


def test_filters_use_parsed_values(spark, small):
    plan = jobs.clean_sales(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    above = plan[:plan.index("Generate")]
    assert "isnotnull(SalesDate" in above and "try_to_date" not in above
    assert "RLIKE(SalesDate" not in above and "RLIKE(QTY" not in above


def test_each_text_is_parsed_once_a_line(spark, small):
    plan = jobs.clean_sales(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[0-9]{4}\\z") <= 2  # the pattern of day-first dates, for each of the two feeds
    for code in ("Tier1_PartnerCode", "Tier2_PartnerCode", "EndCustomer_Code"):
        assert plan.count(f"replace(replace(replace({code}") == 1


def test_dates_are_real_and_in_range(spark):
    texts = {"1/2/2024": "2024-02-01", "31/12/2262": None, "31/2/2024": None, "29/02/2023": None, "0/1/2024": None,
             "1/13/2024": None, "29/02/2024": "2024-02-29", "1/1/1600": None, "45000.7": "2023-03-15", "9e9": None,
             " 1/2/2024": None, "1/2/24": None}
    rows = spark.createDataFrame([(t,) for t in texts], "d string").select(
        "d", X.normalize_date("d").cast("string").alias("day")).collect()
    assert {r.d: r.day for r in rows} == texts
