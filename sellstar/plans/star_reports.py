"""Reports on the stored star.

The fact is by far the largest table, so every report first aggregates the
fact by the dimension keys it needs (partial aggregation before the shuffle)
and only then joins the dimensions, which then meet one row per key
combination instead of one row per fact.  The date dimension is bounded by
the calendar and the sale-type dimension by its handful of types, so both are
broadcast; the product dimension is left to the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellstar.functions.cleaning import line_key

# Accuracy asked of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10000


def _rollup(fact: DataFrame, keys: list[str], *aggs) -> DataFrame:
    return fact.groupBy(*keys).agg(*aggs)


def _dates(star_date: DataFrame, *cols: str) -> DataFrame:
    return F.broadcast(star_date.select("data_key", *cols))


def _sale_types(star_sale_type: DataFrame) -> DataFrame:
    return F.broadcast(star_sale_type.select("tipo_venda_key", "SalesType"))


def star_units_by_month_type(star_fact: DataFrame, star_date: DataFrame,
                             star_product: DataFrame, star_sale_type: DataFrame) -> DataFrame:
    """Units and fact rows by year, month, product type and sale type.

    Facts without a matching member keep NULL attributes and still count.
    """
    per_key = _rollup(star_fact, ["data_key", "produto_key", "tipo_venda_key"],
                      F.sum("QTY").alias("units"), F.count(F.lit(1)).alias("facts"))
    joined = (per_key.join(_dates(star_date, "Ano", "Mes"), "data_key", "left")
              .join(star_product.select("produto_key", "Type"), "produto_key", "left")
              .join(_sale_types(star_sale_type), "tipo_venda_key", "left"))
    return (joined.groupBy("Ano", "Mes", "Type", "SalesType")
            .agg(F.sum("units").alias("units"), F.sum("facts").alias("facts")))


def top_products_by_units(star_fact: DataFrame, star_date: DataFrame,
                          star_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` part numbers with the most units in each year (ties by part number)."""
    per_key = _rollup(star_fact, ["data_key", "produto_key"], F.sum("QTY").alias("units"))
    joined = (per_key.join(_dates(star_date, "Ano"), "data_key", "inner")
              .join(star_product.select("produto_key", "PN", "Type"), "produto_key", "inner"))
    per_pn = joined.groupBy("Ano", "PN", "Type").agg(F.sum("units").alias("units"))
    rank = F.row_number().over(Window.partitionBy("Ano")
                               .orderBy(F.col("units").desc(), F.col("PN").asc()))
    return (per_pn.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("Ano", "rank", "PN", "Type", "units"))


def _weekly(star_fact: DataFrame, star_date: DataFrame, keys: list[str]) -> DataFrame:
    per_key = _rollup(star_fact, ["data_key", *keys], F.sum("QTY").alias("units"))
    return per_key.join(_dates(star_date, "Ano", "Semana_Fiscal"), "data_key", "inner")


def weekly_units_running_total(star_fact: DataFrame, star_date: DataFrame) -> DataFrame:
    """Units per fiscal week with the running total within the year (week text order).

    A week without a label sorts after the labelled weeks of its year.
    """
    weekly = (_weekly(star_fact, star_date, [])
              .groupBy("Ano", "Semana_Fiscal").agg(F.sum("units").alias("units")))
    to_date = F.sum("units").over(
        Window.partitionBy("Ano").orderBy(F.col("Semana_Fiscal").asc_nulls_last())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return weekly.withColumn("units_to_date", to_date)


def week_over_week_units(star_fact: DataFrame, star_date: DataFrame,
                         star_product: DataFrame) -> DataFrame:
    """Units per product type and week, with the change from the type's previous week.

    Weeks order by year, then week text; a week without a label sorts last.
    """
    weekly = (_weekly(star_fact, star_date, ["produto_key"])
              .join(star_product.select("produto_key", "Type"), "produto_key", "left")
              .groupBy("Type", "Ano", "Semana_Fiscal").agg(F.sum("units").alias("units")))
    order = [F.col("Ano").asc_nulls_last(), F.col("Semana_Fiscal").asc_nulls_last()]
    prev = F.lag("units").over(Window.partitionBy("Type").orderBy(*order))
    return (weekly.withColumn("prev_units", prev)
            .withColumn("change", F.col("units") - F.col("prev_units")))


def returns_by_product(star_fact: DataFrame, star_product: DataFrame) -> DataFrame:
    """Returned and sold units per part number, for parts with at least one return."""
    qty = F.col("QTY")
    per_key = _rollup(star_fact, ["produto_key"],
                      F.count_if(qty < 0).alias("return_lines"),
                      (-F.sum(F.when(qty < 0, qty).otherwise(0))).alias("returned_units"),
                      F.sum(F.when(qty > 0, qty).otherwise(0)).alias("sold_units"))
    joined = per_key.join(star_product.select("produto_key", "PN", "Type"), "produto_key",
                          "left")
    per_pn = (joined.groupBy("PN", "Type")
              .agg(F.sum("return_lines").alias("return_lines"),
                   F.sum("returned_units").alias("returned_units"),
                   F.sum("sold_units").alias("sold_units")))
    rate = F.when(F.col("sold_units") != 0,
                  F.col("returned_units") / F.col("sold_units")).cast("double")
    return (per_pn.filter(F.col("return_lines") > 0)
            .withColumn("return_rate", rate))


def corrected_quantity_pairs(star_fact: DataFrame) -> DataFrame:
    """Facts sharing distributor, invoice, part and date but differing in quantity."""
    keyed = star_fact.select(line_key("chave_negocio").alias("line_key"), "QTY", "fato_id")
    groups = (keyed.groupBy("line_key")
              .agg(F.count(F.lit(1)).alias("facts"),
                   F.array_sort(F.collect_set("QTY")).alias("quantities"),
                   F.min("fato_id").alias("first_fato_id"),
                   F.max("fato_id").alias("last_fato_id"),
                   F.sum("QTY").alias("net_units")))
    return groups.filter(F.size("quantities") >= 2)


def sale_type_mix_by_type(star_fact: DataFrame, star_date: DataFrame, star_product: DataFrame,
                          star_sale_type: DataFrame) -> DataFrame:
    """Sell-out and sell-through units per product type and year, with the sell-through share."""
    per_key = _rollup(star_fact, ["data_key", "produto_key", "tipo_venda_key"],
                      F.sum("QTY").alias("units"))
    joined = (per_key.join(_dates(star_date, "Ano"), "data_key", "inner")
              .join(star_product.select("produto_key", "Type"), "produto_key", "inner")
              .join(_sale_types(star_sale_type), "tipo_venda_key", "inner"))
    sellout = F.sum(F.when(F.col("SalesType") == "Sellout", F.col("units")).otherwise(0))
    seltru = F.sum(F.when(F.col("SalesType") == "Seltru", F.col("units")).otherwise(0))
    mix = joined.groupBy("Type", "Ano").agg(sellout.alias("sellout_units"),
                                           seltru.alias("seltru_units"))
    total = F.col("sellout_units") + F.col("seltru_units")
    return mix.withColumn("seltru_share",
                          F.when(total != 0, F.col("seltru_units") / total).cast("double"))


def approx_qty_quantiles_by_type(star_fact: DataFrame, star_product: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact fact count and approximate median and 95th percentile of quantity per type."""
    typed = star_fact.select("produto_key", "QTY").join(
        star_product.select("produto_key", "Type"), "produto_key", "left")
    quantiles = F.percentile_approx("QTY", [0.5, 0.95], accuracy)
    out = typed.groupBy("Type").agg(F.count(F.lit(1)).alias("facts"), quantiles.alias("_q"))
    return out.select("Type", "facts", F.col("_q")[0].cast("long").alias("qty_p50"),
                      F.col("_q")[1].cast("long").alias("qty_p95"))
