"""Named jobs over a folder of tables.

Each job takes a ``SparkSession`` and a folder holding one Parquet table per
name (``mon_feed.parquet``, ``mob_feed.parquet``, ``star_fact.parquet``, ...),
and returns a DataFrame.  The feeds of the folder are the weekly batch; the
``star_*`` tables are the stored star as earlier loads left it.  Jobs that
write (backups, loads) write under a fresh folder inside the cluster's shared
folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from sellstar import schemas as S
from sellstar.plans import backlog as D
from sellstar.plans import batch_reports as B
from sellstar.plans import catalog
from sellstar.plans import checks as K
from sellstar.plans import clean as C
from sellstar.plans import enrich as E
from sellstar.plans import load as L
from sellstar.plans import model as M
from sellstar.plans import repair
from sellstar.plans import star_reports as R
from sellstar.plans import weekly as W
from sellstar.session import cut_lineage, scratch_dir
from sellstar.sources import deliveries
from sellstar.sources.exports import export_dimensions, export_fact_backup, restore_batch
from sellstar.sources.feeds import feed_paths, ingest_feeds
from sellstar.sources.store import TableStore


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    mon, mob = feed_paths(folder)
    return ingest_feeds(spark, mon, mob)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's clean lines, read from the feeds as they are now."""
    return C.clean_sales(_feed(spark, folder))


def _clean_once(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines, materialised because several steps read them."""
    return cut_lineage(_clean(spark, folder))


# --- ingestion and cleaning -------------------------------------------------

def feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """All raw lines of both feeds, aligned by column name, in source order."""
    return _feed(spark, folder)


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, filtered and normalised in-scope lines with reseller code and business key."""
    return _clean(spark, folder)


def feed_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and units per feed and first failed cleaning rule."""
    return C.feed_drop_reasons(_feed(spark, folder))


def quarantine_unparsed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines whose quantity or date is missing or unreadable."""
    return C.quarantine_unparsed_values(_feed(spark, folder))


def repeated_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines that repeat an earlier line of the same feed."""
    return C.repeated_feed_lines(_feed(spark, folder))


# --- the batch star ---------------------------------------------------------

def batch_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The batch date dimension."""
    return M.batch_dim_date(_clean(spark, folder))


def batch_dim_sale_type(spark: SparkSession, folder: str) -> DataFrame:
    """The batch sale-type dimension."""
    return M.batch_dim_sale_type(_clean(spark, folder))


def batch_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """The batch product dimension."""
    return M.batch_dim_product(_clean(spark, folder))


def batch_dim_reseller(spark: SparkSession, folder: str) -> DataFrame:
    """The batch reseller dimension."""
    return M.batch_dim_reseller(_clean(spark, folder))


def batch_dim_distributor(spark: SparkSession, folder: str) -> DataFrame:
    """The batch distributor dimension."""
    return M.batch_dim_distributor(_clean(spark, folder))


def batch_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The batch sell-out fact, one row per clean line."""
    clean = _clean_once(spark, folder)
    return M.batch_fact(clean, M.batch_dim_date(clean), M.batch_dim_sale_type(clean),
                        M.batch_dim_product(clean))


def units_by_week_type_sale_type(spark: SparkSession, folder: str) -> DataFrame:
    """Units and lines by fiscal year, week, product type and sale type of the batch."""
    return M.units_by_week_type_sale_type(_clean(spark, folder))



# --- reports on the batch ---------------------------------------------------

def units_by_distributor_month(spark: SparkSession, folder: str) -> DataFrame:
    """Units, lines and distinct invoices per distributor and sale month."""
    return B.units_by_distributor_month(_clean(spark, folder))


def units_by_state_type(spark: SparkSession, folder: str) -> DataFrame:
    """Units, lines and distinct resellers per reseller state and product type."""
    return B.units_by_state_type(_clean(spark, folder))


def top_resellers_per_distributor(spark: SparkSession, folder: str) -> DataFrame:
    """The five resellers with the most units for each distributor."""
    return B.top_resellers_per_distributor(_clean(spark, folder))


def distributor_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each distributor's share of units per sale month."""
    return B.distributor_share_by_month(_clean(spark, folder))


def product_type_mix_by_distributor(spark: SparkSession, folder: str) -> DataFrame:
    """Units per product type within each distributor, with the type's share."""
    return B.product_type_mix_by_distributor(_clean(spark, folder))


def cnpj_root_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Resellers grouped by company root."""
    return B.cnpj_root_summary(_clean(spark, folder))


def invoice_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units, parts, date range and returns per distributor invoice."""
    return B.invoice_summary(_clean(spark, folder))


def parts_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of parts sold on the same invoice, with the counts to judge them."""
    return B.parts_bought_together(_clean(spark, folder))


def late_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dated before the batch week, per distributor and sale month."""
    return B.late_sales_lines(_clean(spark, folder))


def date_week_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sale dates tagged with more than one fiscal week."""
    return B.date_week_conflicts(_clean(spark, folder))


def distributor_cnpj_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Distributor names paired with more than one tier-1 code."""
    return B.distributor_cnpj_conflicts(_clean(spark, folder))


def approx_resellers_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct resellers per fiscal week."""
    return B.approx_resellers_by_week(_clean(spark, folder))


def approx_distinct_invoices_by_distributor(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct invoices per distributor."""
    return B.approx_distinct_invoices_by_distributor(_clean(spark, folder))


def new_resellers_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Resellers absent from the stored dimension, by week of first sale."""
    return B.new_resellers_by_week(_clean(spark, folder), read_table(spark, folder, "star_reseller"))


def product_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored products described differently by this batch."""
    return B.product_attribute_drift(_clean(spark, folder),
                                     read_table(spark, folder, "star_product"))


def reseller_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reseller attributes that this batch gives differently."""
    return B.reseller_attribute_drift(_clean(spark, folder),
                                      read_table(spark, folder, "star_reseller"))


def batch_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per distributor, batch keys already stored and keys that are new."""
    return B.batch_key_overlap(_clean(spark, folder), read_table(spark, folder, "star_fact"))


# --- reports on the stored star ---------------------------------------------

def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in S.STAR_TABLES}


def star_units_by_month_type(spark: SparkSession, folder: str) -> DataFrame:
    """Units and fact rows by year, month, product type and sale type."""
    t = _star(spark, folder)
    return R.star_units_by_month_type(t["star_fact"], t["star_date"], t["star_product"],
                                      t["star_sale_type"])


def top_products_by_units(spark: SparkSession, folder: str) -> DataFrame:
    """The ten part numbers with the most units in each year."""
    t = _star(spark, folder)
    return R.top_products_by_units(t["star_fact"], t["star_date"], t["star_product"])


def weekly_units_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Units per fiscal week with the running total within the year."""
    t = _star(spark, folder)
    return R.weekly_units_running_total(t["star_fact"], t["star_date"])


def week_over_week_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units per product type and week with the change from the previous week."""
    t = _star(spark, folder)
    return R.week_over_week_units(t["star_fact"], t["star_date"], t["star_product"])


def returns_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Returned and sold units per part number, with the return rate."""
    t = _star(spark, folder)
    return R.returns_by_product(t["star_fact"], t["star_product"])


def corrected_quantity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts of one line that differ only in quantity."""
    return R.corrected_quantity_pairs(read_table(spark, folder, "star_fact"))


def sale_type_mix_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Sell-out and sell-through units per product type and year."""
    t = _star(spark, folder)
    return R.sale_type_mix_by_type(t["star_fact"], t["star_date"], t["star_product"],
                                   t["star_sale_type"])


def approx_qty_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of fact quantity per product type."""
    t = _star(spark, folder)
    return R.approx_qty_quantiles_by_type(t["star_fact"], t["star_product"])


# --- integrity checks -------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose required columns are NULL."""
    return K.check_not_null(_star(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Stored key values that occur more than once."""
    return K.check_unique(_star(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts whose keys point at no dimension member."""
    return K.check_foreign_keys(_star(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Stored values that break their declared width or integer range."""
    return K.check_domains(_star(spark, folder))


# --- the load ---------------------------------------------------------------

def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return L.accepted_lines(_clean(spark, folder))


def _accepted_once(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines, materialised because several steps read them."""
    return cut_lineage(_accepted(spark, folder))


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines the load refuses, with the first reason."""
    return L.load_rejects(_clean(spark, folder))


def append_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The stored date dimension extended with this batch's new dates."""
    return L.append_dim_date(_accepted(spark, folder), read_table(spark, folder, "star_date"))


def append_dim_sale_type(spark: SparkSession, folder: str) -> DataFrame:
    """The stored sale-type dimension extended with this batch's new sale types."""
    return L.append_dim_sale_type(_accepted(spark, folder),
                                  read_table(spark, folder, "star_sale_type"))


def append_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """The stored product dimension extended with this batch's new part numbers."""
    return L.append_dim_product(_accepted(spark, folder),
                                read_table(spark, folder, "star_product"))


def append_dim_reseller(spark: SparkSession, folder: str) -> DataFrame:
    """The stored reseller dimension extended with this batch's new resellers."""
    return L.append_dim_reseller(_accepted(spark, folder),
                                 read_table(spark, folder, "star_reseller"))


def append_dim_distributor(spark: SparkSession, folder: str) -> DataFrame:
    """The stored distributor dimension extended with this batch's new distributors."""
    return L.append_dim_distributor(_accepted(spark, folder),
                                    read_table(spark, folder, "star_distributor"))


def _upsert_inputs(spark: SparkSession, folder: str):
    accepted = _accepted_once(spark, folder)
    dates = L.append_dim_date(accepted, read_table(spark, folder, "star_date"))
    sale_types = L.append_dim_sale_type(accepted, read_table(spark, folder, "star_sale_type"))
    products = L.append_dim_product(accepted, read_table(spark, folder, "star_product"))
    return accepted, dates, sale_types, products, read_table(spark, folder, "star_fact")


def fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact merged with the batch by business key."""
    return L.fact_upsert(*_upsert_inputs(spark, folder))


def fact_upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts the upsert would change, and which columns."""
    return L.fact_upsert_changes(*_upsert_inputs(spark, folder))


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Control totals of the batch, from delivered lines to loaded facts."""
    return L.batch_reconciliation(_feed(spark, folder), _clean_once(spark, folder),
                                  read_table(spark, folder, "star_fact"))


def _working_store(spark: SparkSession, folder: str) -> TableStore:
    """A new store in the shared folder whose first versions are the folder's star tables."""
    store = TableStore(spark, scratch_dir(spark, "star"))
    store.adopt_many({name: f"{folder}/{name}.parquet" for name in S.STAR_TABLES})
    return store


def _load(spark: SparkSession, folder: str, store: TableStore, **kwargs) -> DataFrame:
    mon, mob = feed_paths(folder)
    return W.weekly_load(spark, mon, mob, store.root, **kwargs)


def weekly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly load against a working copy of the stored star; return the fact."""
    store = _working_store(spark, folder)
    _load(spark, folder, store)
    return TableStore(spark, store.root).read("star_fact")


def reload_same_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the batch twice; the second run leaves the star as the first left it."""
    store = _working_store(spark, folder)
    _load(spark, folder, store)
    _load(spark, folder, store)
    return TableStore(spark, store.root).read("star_fact")


def resume_interrupted_load(spark: SparkSession, folder: str,
                            stop_after: str = "dimensions") -> DataFrame:
    """Stop a load after a stage, start it again, and return the final fact."""
    store = _working_store(spark, folder)
    try:
        _load(spark, folder, store, stop_after=stop_after)
    except W.StoppedAfter:
        pass
    _load(spark, folder, store)
    return TableStore(spark, store.root).read("star_fact")


def fact_backup_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the batch fact backup and return what reads back."""
    return export_fact_backup(batch_fact(spark, folder), scratch_dir(spark, "backups"))


def _batch_dimensions(clean: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_date": M.batch_dim_date(clean), "dim_sale_type": M.batch_dim_sale_type(clean),
        "dim_product": M.batch_dim_product(clean), "dim_reseller": M.batch_dim_reseller(clean),
        "dim_distributor": M.batch_dim_distributor(clean),
    }


def dimension_export(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the five batch dimensions, one folder per sheet; rows written per sheet."""
    return export_dimensions(_batch_dimensions(_clean_once(spark, folder)), scratch_dir(spark, "backups"))


def restore_batch_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the batch and restore it, with natural values in place of keys."""
    backups = scratch_dir(spark, "backups")
    W.write_backups(W.WeeklyBatch(clean=_clean_once(spark, folder), accepted=None), backups)
    return restore_batch(spark, backups)


# --- deliveries over time ------------------------------------------------------

FAULTY_DELIVERY = datetime.date(2025, 10, 27)


def ragged_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Records of delivered files whose number of fields differs from their header's."""
    return deliveries.ragged_records(read_table(spark, folder, "feed_file"))


def delivered_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all delivered files, bound to the feed contract by their headers."""
    return deliveries.delivered_lines(read_table(spark, folder, "feed_file"))


def _delivered_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines of all deliveries in source order, read once for all that follows."""
    return cut_lineage(C.clean_sales(deliveries.in_delivery_order(delivered_feed_lines(spark, folder))))


def _load_backlog(spark: SparkSession, folder: str) -> tuple[DataFrame, TableStore]:
    """Load all deliveries into a working copy of the star, with rejects and ragged records beside it."""
    store, clean = _working_store(spark, folder), _delivered_sales(spark, folder)
    store.replace_many({W.REJECTS: L.load_rejects(clean).select("src_file.*", "line_no", "chave_negocio", "reason"),
                        W.RAGGED: ragged_csv_lines(spark, folder)})
    accepted = L.accepted_lines(clean)
    store.replace_many(D.load_backlog(accepted, _star(spark, folder)))
    return accepted, store


def load_delivery_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact after all weekly deliveries, loaded oldest first as one job."""
    return _load_backlog(spark, folder)[1].read("star_fact")


def withdraw_delivery(spark: SparkSession, folder: str,
                      delivered_on: datetime.date = FAULTY_DELIVERY) -> DataFrame:
    """The loaded fact as if one delivery had never come; facts that only it had go to an archive."""
    accepted, store = _load_backlog(spark, folder)
    loaded = {name: store.read(name) for name in S.STAR_TABLES}
    kept, archived = D.withdraw_delivery(accepted, read_table(spark, folder, "star_fact"), loaded, delivered_on)
    store.replace("withdrawn_facts", archived)
    return store.replace("star_fact", kept)


def reseller_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each reseller's name, state and city over the deliveries."""
    return D.reseller_history(L.accepted_lines(_delivered_sales(spark, folder)),
                              read_table(spark, folder, "star_reseller"))


def project_units_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """How each delivery changed the units credited to every project."""
    # One row for each weekly delivery.
    days = [row[0] for row in read_table(spark, folder, "feed_file").select("delivered_on").distinct().collect()]
    return D.project_units_by_delivery(L.accepted_lines(_delivered_sales(spark, folder)),
                                       read_table(spark, folder, "star_fact"), days)


def repair_stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact with every constraint met; facts that cannot stay go to a quarantine first."""
    store = _working_store(spark, folder)
    split = cut_lineage(repair.split_stored_fact(_star(spark, folder)))
    store.replace("quarantined_facts", repair.quarantined(split))
    return store.replace("star_fact", repair.repaired(split))


def create_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the star's tables in Spark's catalog and fill them; rows loaded and refused."""
    return catalog.create_star_tables(spark, _star(spark, folder), scratch_dir(spark, "star-tables"))


# --- enrichment -------------------------------------------------------------

def fill_reserved_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact with reserved ids filled for this batch's keys."""
    return E.fill_reserved_ids(_accepted(spark, folder), read_table(spark, folder, "star_fact"),
                               read_table(spark, folder, "star_reseller"),
                               read_table(spark, folder, "star_distributor"))


def reseller_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Tax ids of the batch and the reseller dimension grouped by company."""
    return E.reseller_identity_groups(_clean(spark, folder),
                                      read_table(spark, folder, "star_reseller"))


def weekly_units_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next weeks' units per product type and sale type from the stored history."""
    t = _star(spark, folder)
    return E.weekly_units_forecast(t["star_fact"], t["star_date"], t["star_product"],
                                   t["star_sale_type"])


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """All four integrity checks of the stored star in one table."""
    return K.integrity_report(_star(spark, folder))
