"""Loading a weekly batch into the stored star.

The load refuses lines that the stored model cannot hold (rejects), extends
each stored dimension with the members first seen in the batch (stored members
and keys never change), and merges the batch fact into the stored fact by
business key: a known key is updated in place and keeps its ``fato_id``; a new
key gets the next id.  Running the same batch again changes nothing, and a
stopped run finishes correctly when started again, because every step derives
its result from the batch and the current store only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellstar import schemas as S
from sellstar.functions.cleaning import fits_int, fits_width
from sellstar.operators.lookup import lookup_key
from sellstar.operators.ordering import first_row_per_key, number_by_order
from sellstar.plans.model import date_parts, reseller_members
from sellstar.session import cut_lineage

# Widths that make a new reseller or distributor member unfit for the store.
RESELLER_WIDTHS = [("cnpj_revenda", 18), ("tier1_partner_code", 18), ("distributor_name", 100),
                   ("tier2_partner_name", 100), ("cidade", 100), ("estado", 5)]
DISTRIBUTOR_WIDTHS = [("nome_distribuidor", 100), ("cnpj_distribuidor", 18)]


def reject_reason(lines: DataFrame):
    """The first reason the load refuses a clean line, or NULL when it is accepted."""
    too_long = None
    for column, width in S.LINE_WIDTHS:
        bad = ~fits_width(column, width)
        too_long = bad if too_long is None else (too_long | bad)
    return (F.when(F.col("chave_negocio").isNull(), F.lit("null_key"))
            .when(too_long, F.lit("too_long"))
            .when(~fits_int("QTY"), F.lit("qty_range")))


def load_rejects(clean: DataFrame) -> DataFrame:
    """Clean lines the load refuses, with the first reason."""
    flagged = clean.withColumn("reason", reject_reason(clean))
    return (flagged.filter(F.col("reason").isNotNull())
            .select("src_file", "line_no", "chave_negocio", "reason"))


def accepted_lines(clean: DataFrame) -> DataFrame:
    """Clean lines the load accepts (the complement of ``load_rejects``)."""
    return clean.filter(reject_reason(clean).isNull())


def max_key(df: DataFrame, key: str) -> int:
    """The largest stored key, or 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def _append(stored: DataFrame, candidates: DataFrame, natural: str, key: str,
            table: str) -> DataFrame:
    """Stored rows unchanged, plus candidates whose natural key is not stored.

    New members are numbered after the largest stored key in order of their
    first line.  The anti join against the stored natural keys lets the
    planner broadcast the smaller side.
    """
    schema = S.STORED_SCHEMAS[table]
    known = stored.select(F.col(natural)).filter(F.col(natural).isNotNull())
    new = candidates.join(known, natural, "left_anti")
    numbered = number_by_order(new, key, start=max_key(stored, key) + 1)
    return stored.to(schema).unionByName(numbered.to(schema))


def append_dim_date(accepted: DataFrame, star_date: DataFrame) -> DataFrame:
    """The stored date dimension plus dates first seen in the accepted lines."""
    candidates = date_parts(first_row_per_key(accepted, ["SalesDate"], ["Week"])) \
        .withColumnRenamed("Week", "Semana_Fiscal")
    return _append(star_date, candidates, "SalesDate", "data_key", "star_date")


def append_dim_sale_type(accepted: DataFrame, star_sale_type: DataFrame) -> DataFrame:
    """The stored sale-type dimension plus new sale types (``Descricao`` NULL)."""
    candidates = first_row_per_key(accepted, ["SalesType"], []) \
        .withColumn("Descricao", F.lit(None).cast("string"))
    return _append(star_sale_type, candidates, "SalesType", "tipo_venda_key", "star_sale_type")


def append_dim_product(accepted: DataFrame, star_product: DataFrame) -> DataFrame:
    """The stored product dimension plus part numbers first seen, with their first description."""
    candidates = first_row_per_key(accepted, ["PN"], ["Type", "LFD_Flag"]) \
        .filter(F.col("PN").isNotNull())
    return _append(star_product, candidates, "PN", "produto_key", "star_product")


def _fits(widths) -> F.Column:
    ok = F.lit(True)
    for column, width in widths:
        ok = ok & fits_width(column, width)
    return ok


def _unseen(candidates: DataFrame, key: str, seen: DataFrame | None) -> DataFrame:
    """Candidates whose key was not met in an earlier part of the same delivery."""
    if seen is None:
        return candidates
    return candidates.join(seen.select(F.col(key)).filter(F.col(key).isNotNull()), key,
                           "left_anti")


def append_dim_reseller(accepted: DataFrame, star_reseller: DataFrame,
                        seen: DataFrame | None = None) -> DataFrame:
    """The stored reseller dimension plus new reseller codes that fit the store.

    A code is judged by its first line; ``seen`` (codes met in earlier parts
    of a delivery loaded piecewise) keeps a code whose first line did not fit
    from entering through a later line.
    """
    candidates = _unseen(reseller_members(accepted), "cnpj_revenda", seen)
    candidates = candidates.filter(F.col("cnpj_revenda").isNotNull() & _fits(RESELLER_WIDTHS))
    return _append(star_reseller, candidates, "cnpj_revenda", "drevenda_key", "star_reseller")


def append_dim_distributor(accepted: DataFrame, star_distributor: DataFrame,
                           seen: DataFrame | None = None) -> DataFrame:
    """The stored distributor dimension plus new distributor names that fit the store.

    ``seen`` works as in ``append_dim_reseller``, on names.
    """
    first = first_row_per_key(accepted, ["Distributor"], ["Tier1_PartnerCode"])
    candidates = first.select(
        F.col("Distributor").alias("nome_distribuidor"), *S.ORDER_COLUMNS,
        F.col("Tier1_PartnerCode").alias("cnpj_distribuidor"))
    candidates = _unseen(candidates, "nome_distribuidor", seen)
    candidates = candidates.filter(
        F.col("nome_distribuidor").isNotNull() & _fits(DISTRIBUTOR_WIDTHS))
    return _append(star_distributor, candidates, "nome_distribuidor", "ddist_key",
                   "star_distributor")


def _one_key(dim: DataFrame, natural: str, key: str) -> DataFrame:
    """One surrogate key per natural key (the smallest), so a lookup never multiplies rows."""
    return dim.groupBy(natural).agg(F.min(key).alias(key))


def batch_fact_rows(accepted: DataFrame, star_date: DataFrame, star_sale_type: DataFrame,
                    star_product: DataFrame) -> DataFrame:
    """One fact row per business key: its last accepted line, keyed by the stored dimensions.

    ``src_file`` and ``line_no`` are those of the key's first accepted line,
    which orders the ids of new keys.  The date and sale-type dimensions are
    bounded by the calendar and the kept sale types, so they are broadcast.
    """
    cols = ["SalesDate", "SalesType", "PN", "QTY", "Invoice_Number", "Projeto"]
    packed_last = F.struct(*[F.col(c) for c in (*S.ORDER_COLUMNS, *cols)])
    packed_first = F.struct(*[F.col(c) for c in S.ORDER_COLUMNS])
    per_key = (accepted.groupBy("chave_negocio")
               .agg(F.max(packed_last).alias("_last"), F.min(packed_first).alias("_first")))
    rows = per_key.select(
        "chave_negocio", *[F.col(f"_last.{c}").alias(c) for c in cols],
        F.col("_first.src_file").alias("src_file"), F.col("_first.line_no").alias("line_no"))
    rows = lookup_key(rows, _one_key(star_date, "SalesDate", "data_key"),
                      "SalesDate", "data_key", broadcast=True)
    rows = lookup_key(rows, _one_key(star_sale_type, "SalesType", "tipo_venda_key"),
                      "SalesType", "tipo_venda_key", broadcast=True)
    rows = lookup_key(rows, _one_key(star_product, "PN", "produto_key"), "PN", "produto_key")
    reserved = {c: F.lit(0).cast("int") for c in S.RESERVED_ID_COLUMNS}
    return rows.withColumns(reserved)


FACT_VALUE_COLUMNS = ["data_key", "tipo_venda_key", "produto_key", *S.RESERVED_ID_COLUMNS,
                      "QTY", "Invoice_Number", "Projeto"]


def sale_month(business_key: str = "chave_negocio") -> F.Column:
    """The ``yyyyMM`` sale month of the date inside a business key (``none`` when absent).

    The date is part of the key, so a fact never moves between months: the
    stored fact is kept in one part per sale month.
    """
    month = F.regexp_extract(F.col(business_key), r"_([0-9]{6})[0-9]{2}_[^_]*$", 1)
    return F.when(month != "", month).otherwise(F.lit("none"))


def fact_upsert(accepted: DataFrame, star_date: DataFrame, star_sale_type: DataFrame,
                star_product: DataFrame, star_fact: DataFrame,
                next_id: int | None = None) -> DataFrame:
    """The stored fact merged with the batch by business key.

    Per key the batch keeps its last accepted line (quantities are not added).
    A stored row whose key is in the batch keeps ``fato_id`` and takes every
    other column from the batch row, NULLs included; other stored rows stay as
    they are; a new key gets ``max(fato_id) + 1, + 2, ...`` in order of its
    first accepted line.  Nothing is deleted.

    The batch (one row per key) is materialised once.  Stored rows meet it in
    a left join, which the planner can turn into a broadcast join when the
    batch is small, leaving the stored fact unshuffled; new keys are those of
    the batch that no stored row has.

    ``star_fact`` may be only the stored rows of the sale days the batch
    touches (a key's day is inside the key); ``next_id`` is then the first
    free ``fato_id`` of the whole stored fact.
    """
    schema = S.STORED_SCHEMAS["star_fact"]
    batch = cut_lineage(batch_fact_rows(accepted, star_date, star_sale_type, star_product).select(
        "chave_negocio", *S.ORDER_COLUMNS, *FACT_VALUE_COLUMNS))
    b = batch.select("chave_negocio", F.lit(True).alias("_in_batch"),
                     *[F.col(c).alias(f"_b_{c}") for c in FACT_VALUE_COLUMNS])
    in_batch = F.col("_in_batch").isNotNull()
    stored_rows = star_fact.to(schema).join(b, "chave_negocio", "left").select(
        "fato_id", "chave_negocio",
        *[F.when(in_batch, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c)
          for c in FACT_VALUE_COLUMNS])
    # The small batch picks its keys out of the stored ones, which so need not be shuffled.
    known_keys = star_fact.select("chave_negocio").join(batch.select("chave_negocio"),
                                                        "chave_negocio", "left_semi")
    new_rows = batch.join(known_keys, "chave_negocio", "left_anti")
    start = next_id if next_id is not None else max_key(star_fact, "fato_id") + 1
    numbered = number_by_order(new_rows, "fato_id", start=start)
    return stored_rows.to(schema).unionByName(numbered.to(schema))


def fact_upsert_changes(accepted: DataFrame, star_date: DataFrame, star_sale_type: DataFrame,
                        star_product: DataFrame, star_fact: DataFrame) -> DataFrame:
    """Stored facts the upsert would change, with the names of the changed columns.

    Pass the dimensions as the load extends them.  Only stored rows whose key
    is among the accepted keys can change, and they take the batch row's
    values; rows the batch leaves identical and new keys are not listed.
    """
    batch = batch_fact_rows(accepted, star_date, star_sale_type, star_product).select(
        "chave_negocio", *[F.col(c).alias(f"_n_{c}") for c in FACT_VALUE_COLUMNS])
    old = star_fact.select("fato_id", "chave_negocio",
                           *[F.col(c).alias(f"_o_{c}") for c in FACT_VALUE_COLUMNS])
    joined = old.join(batch, "chave_negocio", "inner")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")), F.lit(c))
        for c in sorted(FACT_VALUE_COLUMNS)]))
    return (joined.withColumn("changed", changed).filter(F.size("changed") > 0)
            .select("fato_id", "chave_negocio", "changed",
                    F.col("_o_Projeto").alias("old_projeto"),
                    F.col("_n_Projeto").alias("new_projeto")))


def batch_reconciliation(feed: DataFrame, clean: DataFrame, star_fact: DataFrame) -> DataFrame:
    """Control totals of one batch, its feed lines and clean lines, as ``measure``, ``value`` rows.

    Measures: delivered lines, clean lines and units, clean lines without a
    business key, rejected lines, distinct accepted keys, units of the last
    accepted line per key, accepted keys already stored, and the row counts of
    the batch date, product, reseller and distributor dimensions.  Each group
    of measures is one aggregation, so the whole report is a few passes.
    """
    from sellstar.plans.model import (date_members, distributor_members, product_members,
                                      reseller_members)

    flagged = clean.withColumn("_reason", reject_reason(clean))
    line_totals = flagged.agg(
        F.count(F.lit(1)).alias("clean_lines"),
        F.coalesce(F.sum("QTY"), F.lit(0)).alias("clean_units"),
        F.count_if(F.col("chave_negocio").isNull()).alias("null_key_lines"),
        F.count_if(F.col("_reason").isNotNull()).alias("rejected_lines"))
    accepted = flagged.filter(F.col("_reason").isNull())
    last = (accepted.groupBy("chave_negocio")
            .agg(F.max(F.struct(*[F.col(c) for c in S.ORDER_COLUMNS], F.col("QTY")))
                 .alias("_last")))
    stored = (star_fact.select("chave_negocio").filter(F.col("chave_negocio").isNotNull())
              .distinct().withColumn("_stored", F.lit(1)))
    key_totals = (last.join(stored, "chave_negocio", "left")
                  .agg(F.count(F.lit(1)).alias("distinct_keys"),
                       F.coalesce(F.sum("_last.QTY"), F.lit(0)).alias("kept_units"),
                       F.count("_stored").alias("existing_keys")))
    feed_total = feed.agg(F.count(F.lit(1)).alias("feed_lines"))
    dims = [("dim_date_rows", date_members(clean)), ("dim_product_rows", product_members(clean)),
            ("dim_reseller_rows", reseller_members(clean)),
            ("dim_distributor_rows", distributor_members(clean))]

    def measures(df: DataFrame) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("measure"),
                                   F.col(c).cast("long").alias("value")) for c in df.columns])
        return df.select(F.explode(pairs).alias("m")).select("m.measure", "m.value")

    frames = [measures(feed_total), measures(line_totals), measures(key_totals)]
    frames += [d.agg(F.count(F.lit(1)).alias(name)) for name, d in dims]
    out = frames[0]
    for df in frames[1:3]:
        out = out.unionByName(df)
    for df in frames[3:]:
        out = out.unionByName(measures(df))
    return out
