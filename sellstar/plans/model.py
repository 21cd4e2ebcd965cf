"""The batch star: five dimensions and the sell-out fact of one weekly batch.

Dimensions see only clean lines.  Each member takes its attributes from its
first line in source order and its key from its rank of first appearance
(1, 2, 3, ... without gaps).  The fact has one row per clean line and looks its
keys up in the batch dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellstar import schemas as S
from sellstar.operators.lookup import lookup_key
from sellstar.operators.ordering import first_row_per_key, last_row_per_key, number_by_order


def date_members(clean: DataFrame) -> DataFrame:
    """One row per sale date: the fiscal week of its first line, and that line's order."""
    return first_row_per_key(clean, ["SalesDate"], ["Week"])


def date_parts(df: DataFrame) -> DataFrame:
    """Add ``Dia``, ``Mes`` and ``Ano`` from ``SalesDate``."""
    return df.withColumns({
        "Dia": F.dayofmonth("SalesDate"),
        "Mes": F.month("SalesDate"),
        "Ano": F.year("SalesDate"),
    })


def product_members(clean: DataFrame) -> DataFrame:
    """One row per part number (NULL is a member) with its first line's description."""
    return first_row_per_key(clean, ["PN"], ["Type", "LFD_Flag"])


def sale_type_members(clean: DataFrame) -> DataFrame:
    return first_row_per_key(clean, ["SalesType"], [])


def reseller_members(clean: DataFrame) -> DataFrame:
    """One row per reseller code with the attributes of its first line, taken whole."""
    first = first_row_per_key(
        clean, ["cnpj_revenda"],
        ["Distributor", "Tier1_PartnerCode", "Tier2_PartnerName", "Tier2_PartnerState",
         "Tier2_PartnerCity"])
    return first.select(
        "cnpj_revenda", *S.ORDER_COLUMNS,
        F.col("Distributor").alias("distributor_name"),
        F.col("Tier1_PartnerCode").alias("tier1_partner_code"),
        F.col("Tier2_PartnerName").alias("tier2_partner_name"),
        F.col("Tier2_PartnerState").alias("estado"),
        F.col("Tier2_PartnerCity").alias("cidade"),
        F.lit(S.RESELLER_NATURE).alias("Natureza"),
    )


def distributor_members(clean: DataFrame) -> DataFrame:
    """One row per distributor name with the tier-1 code of its first line."""
    first = first_row_per_key(clean, ["Distributor"], ["Tier1_PartnerCode"])
    return first.select(F.col("Distributor").alias("nome_distribuidor"), *S.ORDER_COLUMNS,
                        F.col("Tier1_PartnerCode").alias("cnpj_distribuidor"))


def _keyed(members: DataFrame, key: str, schema_name: str) -> DataFrame:
    numbered = number_by_order(members, key).withColumn(key, F.col(key).cast("int"))
    return numbered.select(*S.BATCH_SCHEMAS[schema_name].fieldNames())


def batch_dim_date(clean: DataFrame) -> DataFrame:
    """Distinct sale dates with first-seen fiscal week and date parts, keyed by first appearance."""
    members = date_parts(date_members(clean)).withColumnRenamed("Week", "Semana_Fiscal")
    return _keyed(members, "data_key", "dim_date")


def batch_dim_sale_type(clean: DataFrame) -> DataFrame:
    """Distinct sale types, keyed by first appearance."""
    return _keyed(sale_type_members(clean), "tipo_venda_key", "dim_sale_type")


def batch_dim_product(clean: DataFrame) -> DataFrame:
    """Distinct part numbers with their first description, keyed by first appearance."""
    return _keyed(product_members(clean), "produto_key", "dim_product")


def batch_dim_reseller(clean: DataFrame) -> DataFrame:
    """Distinct reseller codes with first-seen attributes, keyed by first appearance."""
    return _keyed(reseller_members(clean), "drevenda_key", "dim_reseller")


def batch_dim_distributor(clean: DataFrame) -> DataFrame:
    """Distinct distributor names with first-seen tier-1 code, keyed by first appearance."""
    return _keyed(distributor_members(clean), "ddist_key", "dim_distributor")


def with_reserved_ids(df: DataFrame) -> DataFrame:
    """The reserved reseller, customer-root, SKU and distributor ids, all 0."""
    return df.withColumns({c: F.lit(0).cast("int") for c in S.RESERVED_ID_COLUMNS})


def batch_fact(clean: DataFrame, dim_date: DataFrame, dim_sale_type: DataFrame,
               dim_product: DataFrame) -> DataFrame:
    """One fact row per clean line, with its date, sale-type and product keys.

    Lines are not deduplicated, so a business key may repeat.  A missing part
    number takes the key of the missing member.  The date dimension is bounded
    by the calendar and the sale-type dimension by the kept sale types, so
    both are broadcast; the product lookup is left to the planner.
    """
    fact = lookup_key(clean, dim_date, "SalesDate", "data_key", broadcast=True)
    fact = lookup_key(fact, dim_sale_type, "SalesType", "tipo_venda_key", broadcast=True)
    fact = lookup_key(fact, dim_product, "PN", "produto_key")
    return with_reserved_ids(fact).select(*S.ORDER_COLUMNS, *S.FACT_COLUMNS)


def kept_lines(clean: DataFrame, cols: list[str]) -> DataFrame:
    """The last clean line of each non-NULL business key (quantities are not added)."""
    keyed = clean.filter(F.col("chave_negocio").isNotNull())
    return last_row_per_key(keyed, ["chave_negocio"], cols)


def units_by_week_type_sale_type(clean: DataFrame) -> DataFrame:
    """Units and lines per fiscal year, fiscal week, product type and sale type.

    Each business key counts once, by its last line.  The week comes from the
    batch date dimension (first week seen for the date) and the type from the
    batch product dimension (first type seen for the part), both built from all
    clean lines.
    """
    kept = kept_lines(clean, ["SalesDate", "PN", "SalesType", "QTY"])
    weeks = date_members(clean).select(
        "SalesDate", F.year("SalesDate").alias("Ano"), F.col("Week").alias("Semana_Fiscal"))
    types = product_members(clean).select("PN", "Type")
    joined = (kept.join(F.broadcast(weeks), "SalesDate", "left")
              .join(types, "PN", "left"))
    return (joined.groupBy("Ano", "Semana_Fiscal", "Type", "SalesType")
            .agg(F.sum("QTY").alias("units"), F.count(F.lit(1)).alias("n_lines")))
