"""Backups of a weekly batch: the batch fact and the five batch dimensions, as plain Parquet folders.

Each run backs up to a new folder, so any Parquet reader opens the batch as it was and nothing is deleted.
The fact backup keeps the batch exactly as built: repeated business keys and whole repeated rows stay, and there
is no ``fato_id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar import schemas as S

FACT_BACKUP = "fact_backup"


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_fact_backup(batch_fact: DataFrame, folder: str) -> DataFrame:
    """Write the batch fact's 11 columns to a new backup folder; return what reads back."""
    return _write(batch_fact.select(*S.FACT_COLUMNS), f"{folder}/{FACT_BACKUP}")


def export_dimensions(dimensions: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write one folder per sheet name; return ``sheet`` and ``rows`` read back.

    ``dimensions`` maps ``dim_date``, ``dim_sale_type``, ``dim_product``,
    ``dim_reseller`` and ``dim_distributor`` to the batch dimensions.
    """
    counts = [_write(dimensions[name], f"{folder}/{sheet}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(sheet).alias("sheet"), "rows") for name, sheet in S.SHEET_NAMES.items()]
    return reduce(DataFrame.unionByName, counts)


def restore_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The backed-up facts with natural values in place of keys, from a backup folder alone."""
    dates, sale_types, products = (spark.read.parquet(f"{folder}/{S.SHEET_NAMES[name]}")
                                   for name in ("dim_date", "dim_sale_type", "dim_product"))
    # Calendar days and the kept sale types are few by rule.
    return (spark.read.parquet(f"{folder}/{FACT_BACKUP}")
            .join(F.broadcast(dates.select("data_key", "SalesDate", "Semana_Fiscal")), "data_key", "left")
            .join(F.broadcast(sale_types), "tipo_venda_key", "left")
            .join(products, "produto_key", "left")
            .select("chave_negocio", "SalesDate", "Semana_Fiscal", "SalesType", "PN", "Type", "LFD_Flag",
                    "QTY", "Invoice_Number", "Projeto"))
