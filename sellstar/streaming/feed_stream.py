"""The weekly load and the weekly units report, fed by a stream of feed lines.

Feed lines land as Parquet files in a landing folder, already aligned to the
feed contract (``src_file``, ``line_no`` and the 21 contract columns; see
``sellstar.sources.feeds``).  Files are taken in arrival order, so a delivery
must land in source order: the monitor feed before the mobile feed, and each
feed's files in line order.  Micro-batches may hold any number of files.

Both jobs use Structured Streaming's file source with a checkpoint for the
progress of the stream, and ``foreachBatch`` to apply each micro-batch to
tables kept in a ``TableStore``.  Work per micro-batch follows the
micro-batch: the report is updated by a delta, and the kept lines and the
fact are rewritten only for the sale months the micro-batch touches.  Every update is an order-based merge (first
line wins by the smallest order, last line wins by the largest, the load is
rerun-safe), so a micro-batch replayed after a stop changes nothing and no
line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar import schemas as S
from sellstar.operators.ordering import first_row_per_key, last_row_per_key
from sellstar.plans import weekly as W
from sellstar.plans.clean import clean_sales
from sellstar.plans.load import sale_month
from sellstar.session import cut_lineage, keep
from sellstar.sources.store import WHOLE, TableStore

DATES = "stream_date_weeks"
PRODUCTS = "stream_product_types"
KEPT = "stream_kept_lines"
UNITS_REPORT = "units_by_week_type_sale_type"


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Feed lines from a landing folder as a stream, oldest file first."""
    return (spark.readStream.schema(S.FEED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False)
            .parquet(landing))


def _run(stream: DataFrame, apply, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _merge(store: TableStore, name: str, batch: DataFrame, keys: list[str], cols: list[str],
           pick) -> None:
    """Replace state table ``name`` by ``pick`` over its rows and the batch's rows."""
    rows = batch.select(*keys, *S.ORDER_COLUMNS, *cols)
    if store.has(name):
        rows = store.read(name).select(*keys, *S.ORDER_COLUMNS, *cols).unionByName(rows)
    store.replace(name, pick(rows, keys, cols))


GROUP = ["Ano", "Semana_Fiscal", "Type", "SalesType"]
KEPT_COLUMNS = ["SalesDate", "PN", "SalesType", "QTY"]


def _contributions(kept: DataFrame, store: TableStore, sign: int) -> DataFrame:
    """Each kept line's report group, with ``sign`` times its units and one line."""
    weeks = store.read(DATES).select(
        "SalesDate", F.year("SalesDate").alias("Ano"), F.col("Week").alias("Semana_Fiscal"))
    types = store.read(PRODUCTS).select("PN", "Type")
    joined = kept.join(F.broadcast(weeks), "SalesDate", "left").join(types, "PN", "left")
    return joined.select(*GROUP, (F.col("QTY") * sign).alias("units"),
                         F.lit(sign).cast("long").alias("n_lines"))


def update_units_state(feed_batch: DataFrame, store: TableStore) -> None:
    """Merge one micro-batch into the state tables and update the report.

    The first line of each date and part number (smallest source order) and
    the last line of each business key (largest source order) are kept.
    Kept lines are stored in sale-month parts, and only the months of this
    micro-batch's keys are read and rewritten.  The report changes by the
    new contributions of this micro-batch's keys minus their earlier ones;
    kept lines and report are committed together, so a replayed micro-batch
    finds nothing left to change.  A date's week and a part's type never
    change once seen, so earlier contributions keep their groups.
    """
    clean = keep(clean_sales(feed_batch).select(
        "chave_negocio", *S.ORDER_COLUMNS, *KEPT_COLUMNS, "Week", "Type"), "clean-lines", "zstd")
    _merge(store, DATES, clean, ["SalesDate"], ["Week"], first_row_per_key)
    _merge(store, PRODUCTS, clean, ["PN"], ["Type"], first_row_per_key)

    keyed = clean.filter(F.col("chave_negocio").isNotNull())
    latest = cut_lineage(last_row_per_key(keyed, ["chave_negocio"], KEPT_COLUMNS))
    touched = {r[0] for r in latest.select(sale_month().alias("m")).distinct().collect()}
    parts = store.parts(KEPT) if store.has(KEPT) else {}
    affected = [p for p in parts if p in touched or p == WHOLE]
    unchanged = {p: path for p, path in parts.items() if p not in affected}
    columns = ["chave_negocio", *S.ORDER_COLUMNS, *KEPT_COLUMNS]
    old = store.read(KEPT, affected).select(*columns) if affected else None
    rows = latest.select(*columns) if old is None else old.unionByName(latest.select(*columns))
    merged = cut_lineage(last_row_per_key(rows, ["chave_negocio"], KEPT_COLUMNS))

    keys = latest.select("chave_negocio")
    delta = _contributions(merged.join(keys, "chave_negocio", "left_semi"), store, 1)
    if old is not None:
        delta = delta.unionByName(
            _contributions(old.join(keys, "chave_negocio", "left_semi"), store, -1))
    if store.has(UNITS_REPORT):
        delta = store.read(UNITS_REPORT).select(*GROUP, "units", "n_lines").unionByName(delta)
    report = (delta.groupBy(*GROUP)
              .agg(F.sum("units").alias("units"), F.sum("n_lines").alias("n_lines"))
              .filter(F.col("n_lines") != 0))
    store.replace_parts(KEPT, merged.withColumn("_sale_month", sale_month()), "_sale_month",
                        unchanged, together={UNITS_REPORT: report})


def stream_units_by_week(spark: SparkSession, landing: str, state_root: str,
                         checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Keep the weekly units report current while feed lines arrive; return it.

    Runs until the landing folder is drained (``availableNow``).  Started again
    with the same checkpoint it resumes after the last committed micro-batch.
    """
    store = TableStore(spark, state_root)
    _run(read_feed_stream(spark, landing, files_per_batch),
         lambda df, batch_id: update_units_state(df, store), checkpoint)
    store.refresh()
    return store.read(UNITS_REPORT)


def stream_feed_upsert(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Load each micro-batch into the stored star as the weekly load does; return the fact.

    Each micro-batch is cleaned, its rejects are added to the rejects table,
    the dimensions are extended and the fact is merged.  Micro-batches follow
    source order, so first-wins members and last-wins facts, and the order of
    new keys, are those of one load of the whole input.
    """
    store = TableStore(spark, store_root)

    def apply(feed_batch: DataFrame, batch_id: int) -> None:
        batch = W.prepare_batch(feed_batch)
        W.load_batch(batch, store, None, piecewise=True, checks=False)

    _run(read_feed_stream(spark, landing, files_per_batch), apply, checkpoint)
    store.refresh()
    return store.read("star_fact")
