"""The current version of every sale while delivery files arrive as a stream, in any order.

Spark's state store keeps one row for each business key: its last line in source order and the deliveries that
had it.  A line's place in source order comes with it, so late and repeated files change nothing that they
should not, and each micro-batch writes only the keys that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.plans.clean import clean_sales
from sellstar.plans.load import accepted_lines, load_rejects
from sellstar.sources.deliveries import delivered_lines, in_delivery_order

FILE_SCHEMA = "file_id long, delivered_on date, src_file int, content string"
SALE_COLUMNS = ["SalesDate", "SalesType", "PN", "QTY", "Invoice_Number", "Projeto", "cnpj_revenda"]


def current_sales(accepted: DataFrame) -> DataFrame:
    """One row for each business key of accepted lines, which may be a stream."""
    day = F.col("src_file.delivered_on")
    found = accepted.groupBy("chave_negocio").agg(
        F.max(F.struct("src_file", "line_no", *SALE_COLUMNS)).alias("last"), F.min(day).alias("first_delivered_on"),
        F.max(day).alias("last_delivered_on"), F.collect_set(day).alias("days"))
    return found.select("chave_negocio", *[F.col(f"last.{c}").alias(c) for c in SALE_COLUMNS],
                        "first_delivered_on", "last_delivered_on", F.size("days").cast("long").alias("deliveries"))


def stream_current_sales(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         files_per_batch: int = 1000) -> DataFrame:
    """Take in the delivery files that have landed and return the current sales.

    Changed sales go to ``<target>/sales`` and refused lines to ``<target>/rejects``.  Called again with the same
    folders it goes on where it stopped.
    """
    files = spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    clean = clean_sales(in_delivery_order(delivered_lines(files)))

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target}/sales/batch={batch_id}")

    queries = [
        current_sales(accepted_lines(clean)).writeStream.outputMode("update").foreachBatch(write_changes)
        .option("checkpointLocation", f"{checkpoint}/sales").trigger(availableNow=True).start(),
        load_rejects(clean).select("src_file.*", "line_no", "chave_negocio", "reason").writeStream
        .option("checkpointLocation", f"{checkpoint}/rejects").trigger(availableNow=True)
        .start(f"{target}/rejects", format="parquet")]
    for query in queries:
        query.awaitTermination()
    changes = spark.read.parquet(f"{target}/sales")
    rest = [c for c in changes.columns if c not in ("batch", "chave_negocio")]
    newest = changes.groupBy("chave_negocio").agg(F.max(F.struct("batch", *rest)).alias("last"))
    return newest.select("chave_negocio", *[F.col(f"last.{c}").alias(c) for c in rest])
