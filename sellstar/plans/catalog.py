"""The star as tables of Spark's catalog, with the widths and types of the relational model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellstar import schemas as S
from sellstar.plans.checks import required_columns, row_faults

TABLE_NAMES = {"star_date": "dim_data", "star_sale_type": "dim_tipo_venda", "star_product": "dim_produto",
               "star_reseller": "drevenda", "star_distributor": "ddistribuidor", "star_fact": "fsellout"}


def declared_columns(table: str) -> str:
    """The column list of a stored table: texts by width, keys 64-bit, other whole numbers 32-bit."""
    widths, small = S.STORED_WIDTHS.get(table, {}), S.STORED_INT_COLUMNS.get(table, [])

    def kind(field: T.StructField) -> str:
        if field.name in widths:
            return f"VARCHAR({widths[field.name]})"
        return "INT" if field.name in small else field.dataType.simpleString().upper()

    return ", ".join(f"`{field.name}` {kind(field)}{' NOT NULL' if field.name in required_columns(table) else ''}"
                     for field in S.STORED_SCHEMAS[table])


def create_star_tables(spark: SparkSession, star: dict[str, DataFrame], folder: str) -> DataFrame:
    """Create and fill the six tables; return ``table_name``, ``loaded`` and ``refused`` for each.

    Tables that exist already keep their place and get the rows of ``star`` in place of their own.  Rows that lack a
    required value or hold one that is too wide are written to ``folder`` with their reasons instead.  Spark checks
    the widths of later inserts itself; it notes which columns are required but does not check Parquet tables for NULLs.
    """
    counts = []
    for table, name in TABLE_NAMES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({declared_columns(table)}) USING parquet "
                  f"LOCATION '{folder}/{name}'")
        rows = star[table].withColumn("reasons", row_faults(table))
        target = spark.table(name)
        (rows.where(F.size("reasons") == 0)
         .select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema])
         .write.insertInto(name, overwrite=True))
        refused = f"{folder}/refused/{name}"
        rows.where(F.size("reasons") > 0).write.mode("errorifexists").parquet(refused)
        spark.catalog.refreshTable(name)
        totals = [frame.agg(F.count(F.lit(1))).first()[0] for frame in (spark.table(name), spark.read.parquet(refused))]
        counts.append((name, *totals))
    return spark.createDataFrame(counts, "table_name string, loaded long, refused long")
