"""Weekly deliveries over time: loading a backlog, taking a delivery back, and what changed when.

Lines come in delivery order (see ``sellstar.sources.deliveries``).  First-seen members, last-seen values
and new keys by first appearance then follow from the order of all lines, so a backlog of any length is
merged once, with the result of one load for each delivery.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellstar import schemas as S
from sellstar.functions.cleaning import fits_width
from sellstar.operators.ordering import first_row_per_key, last_row_per_key
from sellstar.plans import load as L

DELIVERY = "src_file.delivered_on"
# Widths that keep a reseller or distributor out, by the line columns that describe it.
RESELLER_LINE_WIDTHS = {"cnpj_revenda": 18, "Tier1_PartnerCode": 18, "Distributor": 100, "Tier2_PartnerName": 100,
                        "Tier2_PartnerCity": 100, "Tier2_PartnerState": 5}
DISTRIBUTOR_LINE_WIDTHS = {"Distributor": 100, "Tier1_PartnerCode": 18}


def first_of_delivery(accepted: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Each delivery's first accepted line with a key."""
    return first_row_per_key(accepted.withColumn("delivered_on", F.col(DELIVERY)), ["delivered_on", key], cols)


def _fitting(accepted: DataFrame, key: str, widths: dict[str, int]) -> DataFrame:
    """First lines that fit the store: a member refused in one delivery may enter with a later one."""
    found = first_of_delivery(accepted.where(F.col(key).isNotNull()), key, [c for c in widths if c != key])
    for column, width in widths.items():
        found = found.where(fits_width(column, width))
    return found


def load_backlog(accepted: DataFrame, star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The stored tables after all deliveries: extended dimensions and the merged fact."""
    after = {
        "star_date": L.append_dim_date(accepted, star["star_date"]),
        "star_sale_type": L.append_dim_sale_type(accepted, star["star_sale_type"]),
        "star_product": L.append_dim_product(accepted, star["star_product"]),
        "star_reseller": L.append_dim_reseller(
            _fitting(accepted, "cnpj_revenda", RESELLER_LINE_WIDTHS), star["star_reseller"]),
        "star_distributor": L.append_dim_distributor(
            _fitting(accepted, "Distributor", DISTRIBUTOR_LINE_WIDTHS), star["star_distributor"]),
    }
    after["star_fact"] = L.fact_upsert(accepted, after["star_date"], after["star_sale_type"],
                                       after["star_product"], star["star_fact"])
    return after


def withdraw_delivery(accepted: DataFrame, before: DataFrame, loaded: dict[str, DataFrame],
                      delivered_on: datetime.date) -> tuple[DataFrame, DataFrame]:
    """The loaded fact without one delivery, and the facts that only it had.

    ``before`` is the stored fact before the backlog and ``loaded`` the star after it.  A fact that the
    delivery named takes the values of its last line in the other deliveries, or else those it had before.
    """
    schema = S.STORED_SCHEMAS["star_fact"]
    named = accepted.where(F.col(DELIVERY) == delivered_on).select("chave_negocio").distinct()
    others = accepted.where(F.col(DELIVERY) != delivered_on)
    lines = L.batch_fact_rows(others, loaded["star_date"], loaded["star_sale_type"], loaded["star_product"])
    values = F.struct(*L.FACT_VALUE_COLUMNS)
    touched = (loaded["star_fact"].join(named, "chave_negocio", "left_semi")
               .join(lines.select("chave_negocio", values.alias("_line")), "chave_negocio", "left")
               .join(before.select("fato_id", values.alias("_stored")), "fato_id", "left"))
    known = F.col("_line").isNotNull() | F.col("_stored").isNotNull()
    row = F.coalesce("_line", "_stored")
    restored = touched.where(known).select("fato_id", "chave_negocio",
                                           *[row[c].alias(c) for c in L.FACT_VALUE_COLUMNS])
    untouched = loaded["star_fact"].join(named, "chave_negocio", "left_anti")
    return untouched.to(schema).unionByName(restored.to(schema)), touched.where(~known).to(schema)


def reseller_history(accepted: DataFrame, star_reseller: DataFrame) -> DataFrame:
    """Each reseller's name, state and city over the deliveries: one row for each change.

    The first version is the stored description, or that of the first delivery to name the reseller.  A
    delivery describes a reseller by its first accepted line.  Lines without a reseller code are left out.
    """
    described = F.struct(F.col("Tier2_PartnerName").alias("name"), F.col("Tier2_PartnerState").alias("estado"),
                         F.col("Tier2_PartnerCity").alias("cidade")).alias("now")
    lines = first_of_delivery(accepted.where("cnpj_revenda IS NOT NULL"), "cnpj_revenda",
                              ["Tier2_PartnerName", "Tier2_PartnerState", "Tier2_PartnerCity"])
    kept = F.struct(F.col("tier2_partner_name").alias("name"), "estado", "cidade")
    stored = (star_reseller.where("cnpj_revenda IS NOT NULL").groupBy("cnpj_revenda")
              .agg(F.min(F.struct("drevenda_key", kept.alias("now")))["now"].alias("now"))
              .select("cnpj_revenda", F.lit(None).cast("date").alias("valid_from"), "now"))
    over_time = Window.partitionBy("cnpj_revenda").orderBy("valid_from")
    versions = (stored.unionByName(lines.select("cnpj_revenda", F.col("delivered_on").alias("valid_from"), described))
                .withColumn("before", F.lag("now").over(over_time))
                .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("now"))))
    return versions.select(
        "cnpj_revenda", F.row_number().over(over_time).alias("version"), "valid_from",
        F.lead("valid_from").over(over_time).alias("valid_to"), "now.name", "now.estado", "now.cidade")


def project_units_by_delivery(accepted: DataFrame, before: DataFrame, deliveries: list[datetime.date]) -> DataFrame:
    """How each delivery changed the units credited to every project.

    ``before`` is the stored fact before the first delivery.  A fact's states are the stored one and, for each
    delivery that names its key, that delivery's last line; only changes between them are summed.
    """
    lines = last_row_per_key(accepted.withColumn("delivered_on", F.col(DELIVERY)), ["delivered_on", "chave_negocio"],
                             ["Projeto", "QTY"]).select("delivered_on", "chave_negocio", "Projeto", "QTY")
    stored = before.select(F.lit(None).cast("date").alias("delivered_on"), "chave_negocio", "Projeto", "QTY", "fato_id")
    states = stored.unionByName(lines.join(before.select("chave_negocio", "fato_id"), "chave_negocio", "left"))
    in_fact = Window.partitionBy("chave_negocio", "fato_id").orderBy("delivered_on")
    changed = states.withColumn("was", F.lag(F.struct("Projeto", "QTY")).over(in_fact))
    new, moved = F.col("was").isNull(), ~F.col("was.Projeto").eqNullSafe(F.col("Projeto"))
    zero, qty, old = F.lit(0).cast("long"), F.col("QTY"), F.col("was.QTY")

    def change(project, units, new_units, moved_in, moved_out, facts):
        return F.struct(project.alias("Projeto"), units.alias("units"), new_units.alias("new_units"),
                        moved_in.alias("moved_in"), moved_out.alias("moved_out"), F.lit(facts).alias("facts"))

    here, there = F.col("Projeto"), F.col("was.Projeto")
    changes = (F.when(new, F.array(change(here, qty, qty, zero, zero, 1)))
               .when(moved, F.array(change(here, qty, zero, qty, zero, 1), change(there, -old, zero, zero, old, -1)))
               .otherwise(F.array(change(here, qty - old, zero, zero, zero, 0))))
    sums = ["units", "new_units", "moved_in", "moved_out", "facts"]
    by_delivery = (changed.select("delivered_on", F.explode(changes).alias("c")).select("delivered_on", "c.*")
                   .groupBy("delivered_on", "Projeto").agg(*[F.sum(c).alias(c) for c in sums]))
    every = by_delivery.select("Projeto").distinct().select(
        F.explode(F.array(*[F.lit(day) for day in deliveries]).cast("array<date>")).alias("delivered_on"), "Projeto",
        *[zero.alias(c) for c in sums])
    in_project = Window.partitionBy("Projeto").orderBy("delivered_on")
    total = (by_delivery.unionByName(every).groupBy("delivered_on", "Projeto").agg(*[F.sum(c).alias(c) for c in sums])
             .withColumns({"units": F.sum("units").over(in_project), "_after": F.sum("facts").over(in_project)}))
    return (total.where("delivered_on IS NOT NULL AND (_after > 0 OR _after - facts > 0)")
            .select("delivered_on", "Projeto", *sums[:-1]))
