"""Integrity checks of the stored star.

Parquet enforces no key or width, so each rule of the relational model is a
job that returns the offending rows; an empty result means the star passes.
Every check is a filter or an aggregation over one table at a time (the
foreign-key check is an anti join), so they scale with the tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellstar import schemas as S
from sellstar.functions.cleaning import fits_int, fits_width

# Columns each stored table must fill, besides its surrogate and natural keys.
REQUIRED_EXTRA = {"star_fact": ["data_key", "tipo_venda_key", "produto_key", "QTY"]}

# Fact columns that reference a dimension's surrogate key.
FOREIGN_KEYS = [("data_key", "star_date"), ("tipo_venda_key", "star_sale_type"),
                ("produto_key", "star_product")]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _row_key(table: str):
    return F.col(S.SURROGATE_KEYS[table]).cast("string")


def _findings(star: dict[str, DataFrame], rules: Callable[[str], list]) -> DataFrame:
    """What each table's rows break, from one scan per table.

    ``rules`` gives a table's pairs of a condition and the struct to report where it holds.
    """
    frames = []
    for table in S.STAR_TABLES:
        pairs = rules(table)
        broken = reduce(or_, [condition for condition, _ in pairs])
        found = F.array_compact(F.array(*[F.when(condition, what) for condition, what in pairs]))
        frames.append(star[table].filter(broken).select(
            F.lit(table).alias("table_name"), _row_key(table).alias("row_key"),
            F.explode(found).alias("found")))
    return _union(frames)


def check_not_null(star: dict[str, DataFrame]) -> DataFrame:
    """One row per stored row and required column holding NULL."""
    def rules(table: str) -> list:
        return [(F.col(column).isNull(), F.lit(column)) for column in required_columns(table)]

    return _findings(star, rules).select(
        "table_name", F.col("found").alias("column_name"), "row_key")


def required_columns(table: str) -> list[str]:
    """The columns that every row of a stored table must fill."""
    return [S.SURROGATE_KEYS[table], S.NATURAL_KEYS[table], *REQUIRED_EXTRA.get(table, [])]


def row_faults(table: str) -> Column:
    """What a row of a stored table lacks or cannot hold: an array of ``column: reason``."""
    rules = [*[(F.col(c).isNull(), f"{c}: missing") for c in required_columns(table)],
             *[(~fits_width(c, width), f"{c}: too_long") for c, width in S.STORED_WIDTHS.get(table, {}).items()],
             *[(~fits_int(c), f"{c}: out_of_range") for c in S.STORED_INT_COLUMNS.get(table, [])]]
    return F.array_compact(F.array(*[F.when(broken, F.lit(what)) for broken, what in rules]))


def _as_text(df: DataFrame, column: str):
    kind = df.schema[column].dataType.simpleString()
    c = F.col(column)
    return F.date_format(c, "yyyy-MM-dd") if kind == "date" else c.cast("string")


def check_unique(star: dict[str, DataFrame]) -> DataFrame:
    """One row per table, key column and non-NULL value held by two or more rows."""
    frames = []
    for table in S.STAR_TABLES:
        df = star[table]
        for column in (S.SURROGATE_KEYS[table], S.NATURAL_KEYS[table]):
            counts = (df.filter(F.col(column).isNotNull()).groupBy(column)
                      .agg(F.count(F.lit(1)).alias("occurrences"))
                      .filter(F.col("occurrences") > 1))
            frames.append(counts.select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                _as_text(counts, column).alias("value"), "occurrences"))
    return _union(frames)


def check_foreign_keys(star: dict[str, DataFrame]) -> DataFrame:
    """One row per fact and foreign-key column whose value matches no member."""
    fact = star["star_fact"]
    frames = []
    for column, table in FOREIGN_KEYS:
        members = star[table].select(F.col(S.SURROGATE_KEYS[table]).alias(column)).filter(
            F.col(column).isNotNull()).distinct()
        orphans = fact.select("fato_id", column).join(members, column, "left_anti")
        frames.append(orphans.select(
            "fato_id", F.lit(column).alias("column_name"),
            F.col(column).cast("long").alias("missing_value")))
    return _union(frames)


def check_domains(star: dict[str, DataFrame]) -> DataFrame:
    """One row per stored value longer than its width or outside the 32-bit range."""
    def what(column: str, reason: str):
        return F.struct(F.lit(column).alias("column_name"),
                        F.col(column).cast("string").alias("value"), F.lit(reason).alias("reason"))

    def rules(table: str) -> list:
        return [*[(~fits_width(column, width), what(column, "too_long"))
                  for column, width in S.STORED_WIDTHS.get(table, {}).items()],
                *[(~fits_int(column), what(column, "out_of_range"))
                  for column in S.STORED_INT_COLUMNS.get(table, [])]]

    return _findings(star, rules).select(
        "table_name", "found.column_name", "row_key", "found.value", "found.reason")


def integrity_report(star: dict[str, DataFrame]) -> DataFrame:
    """All four checks in one table: check, table, column, row key, value and reason."""
    def tagged(df: DataFrame, check: str) -> DataFrame:
        cols = {"row_key": F.lit(None).cast("string"), "value": F.lit(None).cast("string"),
                "reason": F.lit(None).cast("string")}
        for name in list(cols):
            if name in df.columns:
                cols.pop(name)
        return df.withColumns(cols).select(
            F.lit(check).alias("check_name"), "table_name", "column_name", "row_key",
            "value", "reason")

    fk = check_foreign_keys(star).select(
        F.lit("star_fact").alias("table_name"), "column_name",
        F.col("fato_id").cast("string").alias("row_key"),
        F.col("missing_value").cast("string").alias("value"),
        F.lit("missing_member").alias("reason"))
    unique = check_unique(star).select(
        "table_name", "column_name", F.lit(None).cast("string").alias("row_key"), "value",
        F.concat(F.lit("occurs_"), F.col("occurrences").cast("string")).alias("reason"))
    return _union([tagged(check_not_null(star), "not_null"), tagged(unique, "unique"),
                   tagged(fk, "foreign_key"), tagged(check_domains(star), "domain")])
