"""Current sales from a stream of delivery files against one pass over all of them."""

from __future__ import annotations

from collections import Counter

from sellstar import jobs
from sellstar.plans.clean import clean_sales
from sellstar.plans.load import accepted_lines, load_rejects
from sellstar.sources.deliveries import delivered_lines, in_delivery_order
from sellstar.streaming.current_sales import current_sales, stream_current_sales


def test_order_of_arrival_and_repeated_files_do_not_matter(spark, small, tmp_path):
    files = jobs.read_table(spark, small, "feed_file")
    landing, target, checkpoint = (str(tmp_path / name) for name in ("landing", "sales", "progress"))
    files.where("file_id % 2 = 0").coalesce(1).write.parquet(landing)
    stream_current_sales(spark, landing, target, checkpoint)
    # The earlier files follow, with some that were there already.
    files.where("file_id % 2 = 1 OR file_id % 8 = 0").coalesce(2).write.mode("append").parquet(landing)
    found = stream_current_sales(spark, landing, target, checkpoint, files_per_batch=1)
    clean = clean_sales(in_delivery_order(delivered_lines(files)))
    wanted = current_sales(accepted_lines(clean))
    assert Counter(map(tuple, found.select(*wanted.columns).collect())) == Counter(map(tuple, wanted.collect()))
    rejects = spark.read.parquet(f"{target}/rejects").distinct().count()
    assert rejects == load_rejects(clean).count()
