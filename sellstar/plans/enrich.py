"""Enrichment of the stored star: reserved ids, reseller identities and a forecast.

- ``fill_reserved_ids`` fills the fact's four reserved id columns for the
  facts of a batch from the reseller, product and distributor dimensions.
- ``reseller_identity_groups`` groups the tax ids met in the feeds and the
  reseller dimension by company.
- ``weekly_units_forecast`` projects weekly units per product type and sale
  type from the stored history.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellstar import schemas as S
from sellstar.operators.ordering import last_row_per_key

# A 14-digit company id (CNPJ): its first 8 digits name the company.
COMPANY_ID = r"\A[0-9]{14}\z"
# Check digits weigh the digits before them 2, 3, ... from the right: up to 9 and again from
# 2 in company ids, without end in personal ids (CPF, 11 digits).
COMPANY_WEIGHTS, PERSONAL_WEIGHTS = 8, 14
# Weeks are counted from this Monday.
FIRST_MONDAY = date(1970, 1, 5)


def _checks_out(code: Column, weights: int) -> Column:
    """Whether the last two of 14 digits are the check digits of the others."""
    digits = [F.substring(code, i, 1).try_cast("int") for i in range(1, 15)]
    right = F.lit(True)
    for at in (12, 13):
        rest = reduce(add, [d * (2 + i % weights) for i, d in enumerate(reversed(digits[:at]))]) % 11
        right &= digits[at] == F.when(rest < 2, 0).otherwise(11 - rest)
    return right


def company_root(code) -> Column:
    """The company root (first 8 digits) of a 14-digit company id, else NULL.

    Cleaning pads codes with zeros, so a code that starts with 000 and has the check digits of a
    personal id, but not those of a company, is a person's.
    """
    code = F.col(code) if isinstance(code, str) else code
    person = (code.startswith("000") & _checks_out(code, PERSONAL_WEIGHTS)
              & ~_checks_out(code, COMPANY_WEIGHTS))
    return F.when(code.rlike(COMPANY_ID) & ~person, F.substring(code, 1, 8))


def fill_reserved_ids(accepted: DataFrame, star_fact: DataFrame, star_reseller: DataFrame,
                      star_distributor: DataFrame) -> DataFrame:
    """The stored fact with its reserved ids filled.

    ``id_skus`` is the fact's own ``produto_key``.  The others come from the last
    accepted line of the fact's business key: ``id_revenda`` is the reseller's
    ``drevenda_key``, ``id_cf_raiz`` the company root of the end customer as a
    number (0 without a company id) and ``id_dist`` the distributor's
    ``ddist_key``; facts outside the batch keep what is stored.  So do ids that
    do not fit a 32-bit integer.
    """
    schema = S.STORED_SCHEMAS["star_fact"]
    last = last_row_per_key(accepted.filter(F.col("chave_negocio").isNotNull()),
                            ["chave_negocio"], ["cnpj_revenda", "EndCustomer_Code", "Distributor"])
    resellers = star_reseller.groupBy("cnpj_revenda").agg(F.min("drevenda_key").alias("_rev"))
    distributors = (star_distributor.groupBy(F.col("nome_distribuidor").alias("Distributor"))
                    .agg(F.min("ddist_key").alias("_dist")))
    ids = (last.join(resellers, "cnpj_revenda", "left")
           .join(distributors, "Distributor", "left")
           .select("chave_negocio", "_rev", "_dist",
                   F.coalesce(company_root("EndCustomer_Code").try_cast("int"), F.lit(0))
                   .alias("_root")))
    joined = star_fact.to(schema).join(ids, "chave_negocio", "left")

    def filled(stored: str, value: Column) -> Column:
        return F.coalesce(value.try_cast("int"), stored).alias(stored)

    return joined.select(
        "fato_id", "chave_negocio", "data_key", "tipo_venda_key", "produto_key",
        filled("id_revenda", F.col("_rev")), filled("id_cf_raiz", F.col("_root")),
        filled("id_skus", F.col("produto_key")), filled("id_dist", F.col("_dist")),
        "QTY", "Invoice_Number", "Projeto").to(schema)


CODE_ROLES = [("Tier2_PartnerCode", "tier2"), ("EndCustomer_Code", "end_customer"),
              ("Tier1_PartnerCode", "tier1")]


def reseller_identity_groups(clean: DataFrame, star_reseller: DataFrame) -> DataFrame:
    """One row per cleaned tax id with its identity group.

    Codes met as tier-2, end-customer or tier-1 codes in clean lines, or as
    stored reseller codes, are grouped by company: a 14-digit company id by
    its root (first 8 digits), so the branches of one company, and a company
    acting both as distributor and reseller, share a group; any other code
    (an 11-digit personal id, a malformed code) is a group of its own.
    Columns: ``identity`` (``company:<root>`` or ``code:<code>``), ``code``, ``roles`` (sorted
    roles the code appears in), ``lines`` and ``units`` (clean lines naming
    the code in any role, and their units), ``group_codes`` (codes in the
    group).
    """
    # A line that names a code in two roles counts once for it.
    codes = F.array_distinct(F.array(*[column for column, _ in CODE_ROLES]))
    roles = F.array_compact(F.array(*[F.when(F.col("code") == F.col(column), role)
                                      for column, role in CODE_ROLES]))
    uses = clean.select("*", F.explode(codes).alias("code")).select(
        "code", roles.alias("roles"), "QTY", F.lit(1).alias("line"))
    stored = star_reseller.select(F.col("cnpj_revenda").alias("code"),
                                  F.array(F.lit("stored_reseller")).alias("roles"),
                                  F.lit(0).cast("long").alias("QTY"), F.lit(0).alias("line"))
    uses = uses.unionByName(stored).filter(F.col("code").isNotNull())
    per_code = (uses.groupBy("code")
                .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("roles")))).alias("roles"),
                     F.sum("line").cast("long").alias("lines"),
                     F.sum("QTY").alias("units")))
    identity = F.coalesce(F.concat(F.lit("company:"), company_root("code")),
                          F.concat(F.lit("code:"), F.col("code")))
    grouped = per_code.withColumn("identity", identity)
    sizes = grouped.groupBy("identity").agg(F.count(F.lit(1)).alias("group_codes"))
    return (grouped.join(sizes, "identity")
            .select("identity", "code", "roles", "lines", "units", "group_codes"))


def weekly_units_forecast(star_fact: DataFrame, star_date: DataFrame, star_product: DataFrame,
                          star_sale_type: DataFrame, *, horizon: int = 4) -> DataFrame:
    """Units forecast for the next ``horizon`` weeks per product type and sale type.

    A least-squares line is fitted to each series' units per calendar week, from its first week
    with facts to the last week of the whole star; weeks without facts count as zero.  A series
    of one week forecasts that week's units.  Facts without a sale date are left out.  Columns:
    ``Type``, ``SalesType``, ``weeks_used``, ``week_ahead``, ``week_start`` (a Monday) and
    ``forecast_units``.
    """
    week = F.floor(F.datediff("SalesDate", F.lit(FIRST_MONDAY)) / 7)
    per_key = star_fact.groupBy("data_key", "produto_key", "tipo_venda_key") \
        .agg(F.sum("QTY").cast("double").alias("qty"))
    series = (per_key
              .join(F.broadcast(star_date.filter(F.col("SalesDate").isNotNull())
                                .select("data_key", week.alias("week"))), "data_key")
              .join(star_product.select("produto_key", "Type"), "produto_key", "left")
              .join(F.broadcast(star_sale_type.select("tipo_venda_key", "SalesType")),
                    "tipo_venda_key", "left")
              .groupBy("Type", "SalesType")
              .agg(F.min("week").alias("first"), F.max("week").alias("last"),
                   F.sum("qty").alias("units"), F.sum(F.col("qty") * F.col("week")).alias("moment")))
    # One row per series is left here, so one task can find the last week of all.
    series = series.withColumn("last", F.max("last").over(Window.partitionBy())) \
        .withColumn("n", F.col("last") - F.col("first") + 1)
    # With weeks numbered 1 to n, empty weeks change only n: their units add nothing to the sums.
    n, middle = F.col("n"), (F.col("n") + 1) / 2
    moment = F.col("moment") - (F.col("first") - 1) * F.col("units")
    slope = F.when(n > 1, (moment - middle * F.col("units")) / (n * (n * n - 1) / 12)).otherwise(0.0)
    ahead = series.withColumn("week_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.select(
        "Type", "SalesType", n.alias("weeks_used"), "week_ahead",
        F.date_add(F.lit(FIRST_MONDAY), ((F.col("last") + F.col("week_ahead")) * 7).cast("int"))
        .alias("week_start"),
        (F.col("units") / n + slope * (n + F.col("week_ahead") - middle)).alias("forecast_units"))
