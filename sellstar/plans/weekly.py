"""The weekly job, end to end: two feeds in, the updated stored star out.

Stages, in order:

1. ``ingest``: read both feeds (a missing feed fails here, before any write); for
   delimited feeds, write the report of lines whose field count is off.
2. ``rejects``: write the lines the load refuses.
3. ``dimensions``: replace each stored dimension by its extended version.
4. ``fact``: replace the stored fact by the merge with the batch.
5. ``checks``: write the integrity findings of the new star (never fails the run).
6. ``backups``: write the batch fact and the five batch dimensions.

Each stored table is replaced whole and atomically (``TableStore``).  Every
stage computes its result from the batch and the store as it is now, and
applying a stage twice gives the same store as applying it once.  A run that
stopped anywhere is therefore finished by running it again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar import schemas as S
from sellstar.plans import checks as K
from sellstar.plans import load as L
from sellstar.plans import model as M
from sellstar.plans.clean import clean_sales
from sellstar.session import keep
from sellstar.sources.exports import export_dimensions, export_fact_backup
from sellstar.sources.feeds import ingest_feeds, ragged_csv_lines
from sellstar.sources.store import WHOLE, TableStore

STAGES = ("ingest", "rejects", "dimensions", "fact", "checks", "backups")
REJECTS = "load_rejects"
RAGGED = "ragged_lines"
INTEGRITY_REPORT = "integrity_report"


class StoppedAfter(RuntimeError):
    """Raised when a run is asked to stop after a stage (to rehearse a restart)."""


@dataclass
class WeeklyBatch:
    """A batch's clean lines and accepted lines, materialised once for all stages."""

    clean: DataFrame
    accepted: DataFrame


def seed_store(store: TableStore, tables: dict[str, DataFrame]) -> None:
    """Write the initial stored star (any table absent from ``tables`` starts empty)."""
    spark = store.spark
    for name in S.STAR_TABLES:
        schema = S.STORED_SCHEMAS[name]
        df = tables.get(name)
        df = spark.createDataFrame([], schema) if df is None else df.to(schema)
        store.replace(name, df)


def prepare_batch(feed: DataFrame,
                  excluded_distributor: str = S.EXCLUDED_DISTRIBUTOR) -> WeeklyBatch:
    """Clean a batch of feed lines and keep it for all stages in the shared folder."""
    clean = clean_sales(feed, excluded_distributor=excluded_distributor)
    # Every stage reads the accepted lines; a kept flag spares each of them the columns that decide it.
    kept = keep(clean.withColumn("_accepted", L.reject_reason(clean).isNull()), "clean-lines", "zstd")
    return WeeklyBatch(clean=kept.drop("_accepted"), accepted=kept.filter("_accepted").drop("_accepted"))


def _stop(stage: str, stop_after: str | None) -> None:
    if stop_after == stage:
        raise StoppedAfter(stage)


def extend_dimensions(batch: WeeklyBatch, store: TableStore, piecewise: bool = False) -> None:
    """Replace the stored dimensions by the stored rows plus new members, all at once.

    ``piecewise`` is for a delivery loaded in parts (a stream): reseller codes
    and distributor names met in earlier parts are remembered in the store, so
    each is judged by its first line only, as in one load of the whole input.
    """
    new = {"star_date": L.append_dim_date(batch.accepted, store.read("star_date")),
           "star_sale_type": L.append_dim_sale_type(batch.accepted,
                                                    store.read("star_sale_type")),
           "star_product": L.append_dim_product(batch.accepted, store.read("star_product"))}
    keyed = {"star_reseller": (L.append_dim_reseller, "cnpj_revenda", "cnpj_revenda"),
             "star_distributor": (L.append_dim_distributor, "nome_distribuidor", "Distributor")}
    for name, (append, key, source) in keyed.items():
        seen_name = f"seen_{name}"
        seen = store.read(seen_name) if piecewise and store.has(seen_name) else None
        new[name] = append(batch.accepted, store.read(name), seen=seen)
        if piecewise:
            now = batch.accepted.select(F.col(source).alias(key)).filter(F.col(key).isNotNull())
            if seen is not None:
                now = seen.unionByName(now)
            new[seen_name] = now.distinct()
    store.replace_many(new)


def merge_fact(batch: WeeklyBatch, store: TableStore) -> DataFrame:
    """Merge the batch into the stored fact, rewriting only the sale months it touches.

    The stored fact is kept in one part per sale month.  Only the parts of the
    months in the batch's keys (and any rows not yet split by month) are read,
    merged and rewritten; the other parts carry over unchanged.  The new
    version becomes visible at once, when complete.
    """
    spark = store.spark
    schema = S.STORED_SCHEMAS["star_fact"]
    touched = {r[0] for r in batch.accepted.filter(F.col("chave_negocio").isNotNull())
               .select(L.sale_month().alias("m")).distinct().collect()}
    parts = store.parts("star_fact")
    affected = [p for p in parts if p in touched or p == WHOLE]
    unchanged = {p: path for p, path in parts.items() if p not in affected}
    stored = store.read("star_fact", affected) if affected else spark.createDataFrame([], schema)
    next_id = L.max_key(store.read("star_fact"), "fato_id") + 1
    merged = L.fact_upsert(batch.accepted, store.read("star_date"),
                           store.read("star_sale_type"), store.read("star_product"),
                           stored.to(schema), next_id=next_id)
    return store.replace_parts("star_fact", merged.withColumn("_sale_month", L.sale_month()),
                               "_sale_month", unchanged)


def star_of(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read(name) for name in S.STAR_TABLES}


def write_backups(batch: WeeklyBatch, backups: str) -> DataFrame:
    """Write the batch fact and the five batch dimensions; return rows per sheet."""
    clean = batch.clean
    dims = {
        "dim_date": M.batch_dim_date(clean), "dim_sale_type": M.batch_dim_sale_type(clean),
        "dim_product": M.batch_dim_product(clean), "dim_reseller": M.batch_dim_reseller(clean),
        "dim_distributor": M.batch_dim_distributor(clean),
    }
    fact = M.batch_fact(clean, dims["dim_date"], dims["dim_sale_type"], dims["dim_product"])
    export_fact_backup(fact, backups)
    return export_dimensions(dims, backups)


def load_batch(batch: WeeklyBatch, store: TableStore, backups: str | None, *,
               stop_after: str | None = None, publish=None, piecewise: bool = False,
               checks: bool = True) -> DataFrame:
    """Apply the stages after ingestion to one batch; return the stored fact.

    ``piecewise`` is for one delivery loaded in parts, such as the
    micro-batches of a stream: rejects are added to those already stored
    instead of replacing them, and dimensions remember the keys met so far.
    ``checks`` writes the integrity report of the new star.
    """
    rejects = L.load_rejects(batch.clean)
    if piecewise and store.has(REJECTS):
        earlier = store.read(REJECTS)
        rejects = earlier.unionByName(rejects).distinct()
    store.replace(REJECTS, rejects)
    _stop("rejects", stop_after)

    extend_dimensions(batch, store, piecewise)
    _stop("dimensions", stop_after)

    fact = merge_fact(batch, store)
    _stop("fact", stop_after)

    publish_error = None
    if publish is not None:
        try:
            publish(store)
        except Exception as err:
            publish_error = err

    if checks:
        store.replace(INTEGRITY_REPORT, K.integrity_report(star_of(store)))
    _stop("checks", stop_after)

    if backups is not None:
        write_backups(batch, backups)
    if publish_error is not None:
        raise publish_error
    _stop("backups", stop_after)
    return fact


def weekly_load(spark: SparkSession, mon_path: str, mob_path: str, store_root: str, *,
                backup_root: str | None = None, fmt: str = "parquet",
                on_missing: str = "error", excluded_distributor: str = S.EXCLUDED_DISTRIBUTOR,
                stop_after: str | None = None, publish=None, **feed_options) -> DataFrame:
    """Run the weekly load and return the stored fact after it.

    ``store_root`` holds the stored star (see ``seed_store``); backups go to a
    new folder in ``backup_root`` (default: ``<store_root>/_backups``), named by the time.  ``stop_after`` ends
    the run after the named stage with ``StoppedAfter``, to rehearse a restart.
    ``publish``, when given, is called with the store after the fact merge
    (for example to publish the star to a database); the backups are written
    even when it fails, and its error is raised afterwards.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}; stages are {STAGES}")
    store = TableStore(spark, store_root)
    backups = f"{backup_root or f'{store_root}/_backups'}/{datetime.now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:6]}"
    feed = ingest_feeds(spark, mon_path, mob_path, fmt, on_missing, **feed_options)
    batch = prepare_batch(feed, excluded_distributor)
    if fmt == "csv":
        # Records with fields missing are in the batch, those with too many are not; this report lists both.
        ragged = ragged_csv_lines(spark, mon_path, S.FEED_RANKS["mon"], on_missing=on_missing, **feed_options) \
            .unionByName(ragged_csv_lines(spark, mob_path, S.FEED_RANKS["mob"], on_missing=on_missing,
                                          **feed_options))
        store.replace(RAGGED, ragged)
    _stop("ingest", stop_after)
    return load_batch(batch, store, backups, stop_after=stop_after, publish=publish)
