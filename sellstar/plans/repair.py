"""Repair a stored fact that breaks its declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellstar import schemas as S
from sellstar.plans.checks import FOREIGN_KEYS, row_faults


def split_stored_fact(star: dict[str, DataFrame]) -> DataFrame:
    """Every stored fact with its ``reason`` to leave the store, or NULL, and the id that it is kept under.

    A fact is unfit if it lacks or cannot hold a value, refers to no member, or if its business key does not end
    in its own date and quantity.  Of fit facts with one business key the newest (largest id) is kept, under
    the smallest id.  If an id is then still held twice, the least business key has it.
    """
    facts = star["star_fact"].withColumn("_faults", row_faults("star_fact"))
    for column, table in FOREIGN_KEYS:
        own = F.min("SalesDate").alias("_date") if table == "star_date" else F.lit(True).alias(f"_has_{column}")
        members = star[table].groupBy(column).agg(own)
        if table != "star_product":  # calendar days and sale types are few by rule
            members = F.broadcast(members)
        facts = facts.join(members, column, "left")
    ending = F.concat(F.lit("_"), F.date_format("_date", "yyyyMMdd"), F.lit("_"), F.col("QTY").cast("string"))
    reason = (F.when(F.size("_faults") > 0, F.get("_faults", F.lit(0)))
              .when(F.col("_date").isNull(), "data_key: no_member")
              .when(F.col("_has_tipo_venda_key").isNull(), "tipo_venda_key: no_member")
              .when(F.col("_has_produto_key").isNull(), "produto_key: no_member")
              .when(~F.endswith("chave_negocio", ending), "chave_negocio: not_its_date_and_quantity"))
    judged = facts.withColumn("reason", reason).select(*S.STORED_SCHEMAS["star_fact"].fieldNames(), "reason")

    fit = judged.where("reason IS NULL")
    same_key = Window.partitionBy("chave_negocio")
    newest = same_key.orderBy(F.desc("fato_id"), *[F.desc(c) for c in S.FACT_COLUMNS[1:]])
    merged = fit.withColumns({"kept_id": F.min("fato_id").over(same_key), "_age": F.row_number().over(newest)})
    older = merged.where("_age > 1").withColumn("reason", F.lit("chave_negocio: newer_fact_kept"))
    same_id = Window.partitionBy("kept_id").orderBy("chave_negocio")
    kept = merged.where("_age = 1").withColumn(
        "reason", F.when(F.row_number().over(same_id) > 1, "fato_id: held_twice"))
    unfit = judged.where("reason IS NOT NULL").withColumn("kept_id", F.lit(None).cast("long"))
    return unfit.unionByName(older.drop("_age")).unionByName(kept.drop("_age"))


def repaired(split: DataFrame) -> DataFrame:
    """The facts that stay, one for each business key."""
    schema = S.STORED_SCHEMAS["star_fact"]
    return split.where("reason IS NULL").withColumn("fato_id", F.col("kept_id")).to(schema)


def quarantined(split: DataFrame) -> DataFrame:
    """The facts that leave, unchanged, each with its reason."""
    return split.where("reason IS NOT NULL").drop("kept_id")
