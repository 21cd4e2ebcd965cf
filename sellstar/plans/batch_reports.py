"""Reports on one weekly batch of clean lines.

All of them group clean lines and aggregate with partial (map-side)
aggregation, so a distributor or date holding a large share of the lines
ships one pre-aggregated row per task.  Top-k reports use a row-number filter,
which Spark applies per task before the shuffle as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellstar.operators.ordering import first_row_per_key
from sellstar.plans.model import date_members, product_members, reseller_members

# Relative standard deviation asked of the distinct-count sketches.
SKETCH_RSD = 0.01


def _units_lines():
    return [F.sum("QTY").alias("units"), F.count(F.lit(1)).alias("lines")]


def units_by_distributor_month(clean: DataFrame) -> DataFrame:
    """Units, lines and distinct invoices per distributor and sale month."""
    return (clean.groupBy("Distributor", F.year("SalesDate").alias("Ano"),
                          F.month("SalesDate").alias("Mes"))
            .agg(*_units_lines(), F.count_distinct("Invoice_Number").alias("invoices")))


def units_by_state_type(clean: DataFrame) -> DataFrame:
    """Units, lines and distinct resellers per reseller state (as delivered) and type."""
    return (clean.groupBy("Tier2_PartnerState", "Type")
            .agg(*_units_lines(), F.count_distinct("cnpj_revenda").alias("resellers")))


def top_resellers_per_distributor(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` resellers with the most units per distributor (ties by code)."""
    per_reseller = (clean.filter(F.col("Distributor").isNotNull()
                                 & F.col("cnpj_revenda").isNotNull())
                    .groupBy("Distributor", "cnpj_revenda").agg(*_units_lines()))
    rank = F.row_number().over(Window.partitionBy("Distributor")
                               .orderBy(F.col("units").desc(), F.col("cnpj_revenda").asc()))
    return (per_reseller.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("Distributor", "rank", "cnpj_revenda", "units", "lines"))


def _share(units: str, total: str):
    return F.when(F.col(total) != 0, F.col(units) / F.col(total)).cast("double")


def distributor_share_by_month(clean: DataFrame) -> DataFrame:
    """Each distributor's share of the month's units."""
    per = (clean.groupBy(F.year("SalesDate").alias("Ano"), F.month("SalesDate").alias("Mes"),
                         "Distributor")
           .agg(F.sum("QTY").alias("units")))
    month_total = F.sum("units").over(Window.partitionBy("Ano", "Mes"))
    return (per.withColumn("_total", month_total)
            .select("Ano", "Mes", "Distributor", "units", _share("units", "_total").alias("share")))


def product_type_mix_by_distributor(clean: DataFrame) -> DataFrame:
    """Units and lines per product type within each distributor, with the type's share."""
    per = clean.groupBy("Distributor", "Type").agg(*_units_lines())
    dist_total = F.sum("units").over(Window.partitionBy("Distributor"))
    return (per.withColumn("_total", dist_total)
            .select("Distributor", "Type", "units", "lines",
                    _share("units", "_total").alias("share")))


def cnpj_root_summary(clean: DataFrame) -> DataFrame:
    """Resellers with a 14-digit company id grouped by company root (first 8 digits)."""
    companies = clean.filter(F.col("cnpj_revenda").rlike(r"^[0-9]{14}\z"))
    return (companies.groupBy(F.substring("cnpj_revenda", 1, 8).alias("root"))
            .agg(F.count_distinct("cnpj_revenda").alias("branches"),
                 F.count(F.lit(1)).alias("lines"), F.sum("QTY").alias("units")))


def invoice_summary(clean: DataFrame) -> DataFrame:
    """Lines, units, distinct parts, date range and return lines per distributor invoice."""
    return (clean.groupBy("Distributor", "Invoice_Number")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("QTY").alias("units"),
                 F.count_distinct("PN").alias("parts"),
                 F.min("SalesDate").alias("first_date"), F.max("SalesDate").alias("last_date"),
                 F.count_if(F.col("QTY") < 0).alias("returns")))


def parts_bought_together(clean: DataFrame) -> DataFrame:
    """Pairs of parts sold on the same invoice: invoices with both, and with each of them.

    Only lines with a positive quantity, a distributor, an invoice and a part count.  Parts of an
    invoice meet in a join, never in one row, so a very long invoice is split like any skewed key;
    every pair that the join builds is part of the result.
    """
    invoice = ["Distributor", "Invoice_Number"]
    bought = (clean.filter(F.col("QTY") > 0).select(*invoice, "PN")
              .dropna().distinct())
    totals = bought.groupBy("PN").agg(F.count(F.lit(1)).alias("invoices"))
    pairs = (bought.withColumnRenamed("PN", "part_a")
             .join(bought.withColumnRenamed("PN", "part_b"), invoice)
             .filter(F.col("part_a") < F.col("part_b"))
             .groupBy("part_a", "part_b").agg(F.count(F.lit(1)).alias("invoices")))
    for side in ("a", "b"):
        pairs = pairs.join(totals.select(F.col("PN").alias(f"part_{side}"),
                                         F.col("invoices").alias(f"invoices_{side}")), f"part_{side}")
    return pairs.select("part_a", "part_b", "invoices", "invoices_a", "invoices_b")


def late_sales_lines(clean: DataFrame, week_start: str | dt.date = "2025-09-29") -> DataFrame:
    """Lines dated before the batch week, per distributor and sale month."""
    start = F.lit(str(week_start)).cast("date")
    late = clean.filter(F.col("SalesDate") < start)
    return (late.groupBy("Distributor", F.year("SalesDate").alias("Ano"),
                         F.month("SalesDate").alias("Mes"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("QTY").alias("units"),
                 F.datediff(start, F.min("SalesDate")).cast("int").alias("days_late_max")))


def _conflicts(clean: DataFrame, key: str, value: str, list_name: str,
               chosen_name: str) -> DataFrame:
    first = first_row_per_key(clean, [key], [value]).select(
        key, F.col(value).alias(chosen_name))
    values = (clean.groupBy(key)
              .agg(F.array_sort(F.collect_set(value)).alias(list_name),
                   F.count(F.lit(1)).alias("lines"))
              .filter(F.size(list_name) > 1))
    joined = values.join(first, values[key].eqNullSafe(first[key]), "inner")
    return joined.select(values[key], list_name, chosen_name, "lines")


def date_week_conflicts(clean: DataFrame) -> DataFrame:
    """Sale dates tagged with more than one fiscal week, and the week the dimension keeps."""
    return _conflicts(clean, "SalesDate", "Week", "weeks", "chosen_week")


def distributor_cnpj_conflicts(clean: DataFrame) -> DataFrame:
    """Distributor names paired with more than one cleaned tier-1 code."""
    return _conflicts(clean, "Distributor", "Tier1_PartnerCode", "codes", "chosen_code")


def _week_of(clean: DataFrame) -> DataFrame:
    """Clean lines with ``Ano`` and ``Semana_Fiscal`` of their date's first line.

    The date table has one row per calendar day seen, so it is broadcast.
    """
    weeks = date_members(clean).select(
        "SalesDate", F.year("SalesDate").alias("Ano"), F.col("Week").alias("Semana_Fiscal"))
    return clean.join(F.broadcast(weeks), "SalesDate", "left")


def approx_resellers_by_week(clean: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Exact lines and estimated distinct resellers per fiscal week (HyperLogLog++)."""
    lines = F.count(F.lit(1))
    return (_week_of(clean).groupBy("Ano", "Semana_Fiscal")
            .agg(lines.alias("lines"),
                 F.least(F.approx_count_distinct("cnpj_revenda", rsd), lines)
                 .alias("resellers")))


def approx_distinct_invoices_by_distributor(clean: DataFrame,
                                            rsd: float = SKETCH_RSD) -> DataFrame:
    """Exact lines and estimated distinct invoices per distributor (HyperLogLog++)."""
    lines = F.count(F.lit(1))
    return (clean.groupBy("Distributor")
            .agg(lines.alias("lines"),
                 F.least(F.approx_count_distinct("Invoice_Number", rsd), lines)
                 .alias("invoices")))


def new_resellers_by_week(clean: DataFrame, star_reseller: DataFrame) -> DataFrame:
    """Resellers absent from the stored dimension, by the week of their earliest sale."""
    per = (clean.filter(F.col("cnpj_revenda").isNotNull())
           .groupBy("cnpj_revenda")
           .agg(F.min("SalesDate").alias("SalesDate"), F.sum("QTY").alias("units")))
    stored = star_reseller.select("cnpj_revenda").filter(F.col("cnpj_revenda").isNotNull())
    new = per.join(stored, "cnpj_revenda", "left_anti")
    weeks = date_members(clean).select(
        "SalesDate", F.year("SalesDate").alias("Ano"), F.col("Week").alias("Semana_Fiscal"))
    return (new.join(F.broadcast(weeks), "SalesDate", "left")
            .groupBy("Ano", "Semana_Fiscal")
            .agg(F.count(F.lit(1)).alias("new_resellers"), F.sum("units").alias("units")))


def product_attribute_drift(clean: DataFrame, star_product: DataFrame) -> DataFrame:
    """Stored products whose first description in this batch differs."""
    batch = product_members(clean).select(
        "PN", F.col("Type").alias("batch_type"), F.col("LFD_Flag").alias("batch_lfd_flag"))
    stored = star_product.select(
        "PN", F.col("Type").alias("stored_type"), F.col("LFD_Flag").alias("stored_lfd_flag"))
    joined = stored.join(batch, "PN", "inner")
    differs = ~(F.col("stored_type").eqNullSafe(F.col("batch_type"))
                & F.col("stored_lfd_flag").eqNullSafe(F.col("batch_lfd_flag")))
    return joined.filter(differs).select(
        "PN", "stored_type", "batch_type", "stored_lfd_flag", "batch_lfd_flag")


RESELLER_ATTRIBUTES = ["distributor_name", "tier1_partner_code", "tier2_partner_name",
                       "estado", "cidade"]


def reseller_attribute_drift(clean: DataFrame, star_reseller: DataFrame) -> DataFrame:
    """Stored reseller attributes whose first value in this batch differs."""
    batch = reseller_members(clean).select(
        "cnpj_revenda", *[F.col(a).alias(f"b_{a}") for a in RESELLER_ATTRIBUTES])
    stored = star_reseller.select(
        "cnpj_revenda", *[F.col(a).alias(f"s_{a}") for a in RESELLER_ATTRIBUTES])
    joined = stored.join(batch, "cnpj_revenda", "inner")
    pairs = F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(f"s_{a}").alias("stored_value"),
                 F.col(f"b_{a}").alias("batch_value"))
        for a in RESELLER_ATTRIBUTES])
    exploded = joined.select("cnpj_revenda", F.explode(pairs).alias("p"))
    return (exploded.filter(~F.col("p.stored_value").eqNullSafe(F.col("p.batch_value")))
            .select("cnpj_revenda", "p.attribute", "p.stored_value", "p.batch_value"))


def batch_key_overlap(clean: DataFrame, star_fact: DataFrame) -> DataFrame:
    """Per distributor, distinct batch keys already stored, keys that are new, and lines."""
    keys = (clean.filter(F.col("chave_negocio").isNotNull())
            .groupBy("Distributor", "chave_negocio").agg(F.count(F.lit(1)).alias("n")))
    stored = (star_fact.select("chave_negocio").filter(F.col("chave_negocio").isNotNull())
              .distinct().withColumn("_stored", F.lit(1)))
    flagged = keys.join(stored, "chave_negocio", "left")
    found = F.col("_stored").isNotNull()
    return (flagged.groupBy("Distributor")
            .agg(F.count_if(found).alias("existing"), F.count_if(~found).alias("new"),
                 F.sum("n").alias("lines")))
