"""Cleaning a weekly batch: typing, business filters, codes and the business key.

``clean_sales`` is one narrow stage (projection and filter, no shuffle).  The
quality reports beside it (drop reasons, unreadable values, repeated lines)
explain what cleaning removed or could not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellstar import schemas as S
from sellstar.functions import cleaning as X


def _keep_sale_type(c: Column, sale_types: Sequence[str]) -> Column:
    return c.isin(list(sale_types)) & c.isNotNull()


def _keep_distributor(c: Column, excluded: str) -> Column:
    # A missing distributor is kept: only the exact excluded name is dropped.
    return ~c.eqNullSafe(F.lit(excluded))


def _keep_product_type(c: Column, product_types: Sequence[str]) -> Column:
    return c.isin(list(product_types)) & c.isNotNull()


def typed_lines(feed: DataFrame) -> DataFrame:
    """Feed lines with ``QTY`` as a long and ``SalesDate`` as a date (NULL if unreadable)."""
    # The steps of ``normalize_date``, each a column because the next one uses it more than once.
    dated = (feed.withColumn("_number", X.decimal_number("SalesDate"))
             .withColumn("_date", X.written_date("SalesDate", "_number")))
    parsed = F.struct(X.coerce_quantity("QTY").alias("QTY"),
                      X.in_date_range("_date").alias("SalesDate"))
    # A generated row is not taken apart again by the optimizer, so that what reads the
    # values, such as a filter on the date, does not parse the text once more.
    rest = [c for c in feed.columns if c not in ("QTY", "SalesDate")]
    return dated.select(*rest, F.inline(F.array(parsed))).select(*feed.columns)


def clean_sales(feed: DataFrame, *, sale_types: Sequence[str] = S.KEPT_SALE_TYPES,
                product_types: Sequence[str] = S.KEPT_PRODUCT_TYPES,
                excluded_distributor: str = S.EXCLUDED_DISTRIBUTOR) -> DataFrame:
    """In-scope lines, typed and normalised, with reseller code and business key.

    Keeps lines with a readable date, a kept sale type, a kept product type and
    a distributor other than the excluded one (a missing distributor stays).
    Comparisons are exact: no trimming and no case folding.  Tier-1 and tier-2
    codes are stripped of punctuation and zero-padded to 14 characters; the end
    customer code is stripped only.  ``cnpj_revenda`` is tier 2, else end
    customer, else tier 1.  ``Branch`` becomes ``Tier2_PartnerName`` and
    ``LFD`` becomes ``LFD_Flag``.
    """
    in_scope = feed.filter(
        _keep_sale_type(F.col("SalesType"), sale_types)
        & _keep_product_type(F.col("Type"), product_types)
        & _keep_distributor(F.col("Distributor"), excluded_distributor))
    typed = typed_lines(in_scope).filter(F.col("SalesDate").isNotNull())
    # Each step uses the one before more than once, so as steps of their own all are computed once a line.
    partners = ["Tier1_PartnerCode", "Tier2_PartnerCode"]
    coded = typed
    for step, columns in ((X.without_marks, [*partners, "EndCustomer_Code"]),
                          (X.blank_to_null, [*partners, "EndCustomer_Code"]), (X.pad_code, partners)):
        coded = coded.withColumns({c: step(c) for c in columns})
    keyed = coded.withColumns({
        "cnpj_revenda": X.resolve_reseller(F.col("Tier2_PartnerCode"),
                                           F.col("EndCustomer_Code"),
                                           F.col("Tier1_PartnerCode")),
        "chave_negocio": X.business_key(F.col("Distributor"), F.col("Invoice_Number"),
                                        F.col("PN"), F.col("SalesDate"), F.col("QTY")),
    })
    renamed = keyed.withColumnsRenamed({"Branch": "Tier2_PartnerName", "LFD": "LFD_Flag"})
    return renamed.select(*S.CLEAN_COLUMNS)


def drop_reason(feed: DataFrame, *, sale_types: Sequence[str] = S.KEPT_SALE_TYPES,
                product_types: Sequence[str] = S.KEPT_PRODUCT_TYPES,
                excluded_distributor: str = S.EXCLUDED_DISTRIBUTOR) -> Column:
    """The first cleaning rule a typed line fails, or ``kept``."""
    return (F.when(F.col("SalesDate").isNull(), F.lit("bad_date"))
            .when(~F.coalesce(_keep_sale_type(F.col("SalesType"), sale_types), F.lit(False)),
                  F.lit("sale_type"))
            .when(~_keep_distributor(F.col("Distributor"), excluded_distributor),
                  F.lit("excluded_distributor"))
            .when(~F.coalesce(_keep_product_type(F.col("Type"), product_types), F.lit(False)),
                  F.lit("product_type"))
            .otherwise(F.lit("kept")))


def feed_drop_reasons(feed: DataFrame, **rules) -> DataFrame:
    """Lines and units per feed and first failed rule (``kept`` for clean lines).

    Lines over all reasons add up to the feed's line count.
    """
    typed = typed_lines(feed)
    return (typed.groupBy("src_file", drop_reason(typed, **rules).alias("reason"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("QTY").alias("units")))


def quarantine_unparsed_values(feed: DataFrame) -> DataFrame:
    """One row per line and problem with its quantity or date text.

    ``qty``: text that is not a finite plain decimal number; ``qty_null``: no
    quantity; ``date``: text that yields no date; ``date_null``: no date.
    """
    qty, date = F.col("QTY"), F.col("SalesDate")
    problems = F.array(
        F.when(qty.isNull(), F.struct(F.lit("qty_null").alias("problem"),
                                      F.lit(None).cast("string").alias("raw_value")))
        .when(~X.quantity_is_readable(qty), F.struct(F.lit("qty").alias("problem"),
                                                     qty.alias("raw_value"))),
        F.when(date.isNull(), F.struct(F.lit("date_null").alias("problem"),
                                       F.lit(None).cast("string").alias("raw_value")))
        .when(X.normalize_date(date).isNull(), F.struct(F.lit("date").alias("problem"),
                                                        date.alias("raw_value"))),
    )
    exploded = feed.select("src_file", "line_no", F.explode(problems).alias("p"))
    return (exploded.filter(F.col("p").isNotNull())
            .select("src_file", "line_no", "p.problem", "p.raw_value"))


def repeated_feed_lines(feed: DataFrame) -> DataFrame:
    """Lines that repeat an earlier line of the same feed in all 21 contract columns.

    Copies group by ``src_file`` and all contract columns (NULL equal to NULL,
    text exact).  Each group is reduced to its first line and size by one
    partial aggregation, then joined back on the group's hash bucket and exact
    columns, so a group of any size never meets one task whole.
    """
    group_cols = ["src_file", *S.FEED_COLUMNS]
    digest = F.xxhash64(*[F.col(c) for c in group_cols]).alias("_h")
    hashed = feed.select("line_no", digest, *group_cols)
    groups = (hashed.groupBy("_h", *group_cols)
              .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") > 1))
    groups = groups.select(*[F.col(c).alias(f"_g_{c}") for c in ["_h", *group_cols]],
                           "first_line_no", "copies")
    cond = [F.col("_h") == F.col("_g__h")] + [
        F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_cols]
    joined = hashed.join(groups, cond, "inner")
    return (joined.filter(F.col("line_no") != F.col("first_line_no"))
            .select("src_file", "line_no", "first_line_no", "copies"))
