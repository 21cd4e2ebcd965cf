"""Reading the distributor feeds.

A feed is a delivery of sales lines in one of two layouts (monitor, mobile).
Layouts differ in column order and in optional columns, so columns are always
matched by name.  Every value is kept as text exactly as delivered, except the
missing-value tokens, which become NULL.

Feeds come as Parquet tables carrying their ``line_no`` or as ``;``-delimited
CSV files with headers, whose lines the reader numbers itself (see ``read_csv_feed``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellstar import schemas as S
from sellstar.functions.cleaning import na_to_null_text
from sellstar.sources.deliveries import bind_columns, read_records


class MissingFeedError(FileNotFoundError):
    """A feed path does not exist."""


class FeedLayoutError(ValueError):
    """A feed lacks a contract column."""


def empty_feed(spark: SparkSession) -> DataFrame:
    """A typed feed with no lines."""
    return spark.createDataFrame([], S.FEED_SCHEMA)


def _check_layout(present: list[str], path: str) -> None:
    missing = [c for c in S.FEED_COLUMNS if c not in present and c not in S.OPTIONAL_FEED_COLUMNS]
    if missing:
        raise FeedLayoutError(f"feed {path} lacks contract columns: {missing}")


def _align(raw: DataFrame, src_file: int, path: str) -> DataFrame:
    """Select the contract columns by name, as text, with NA tokens as NULL."""
    present = set(raw.columns)
    _check_layout(raw.columns, path)
    cols = [na_to_null_text(c).alias(c) if c in present
            else F.lit(None).cast("string").alias(c) for c in S.FEED_COLUMNS]
    return raw.select(F.lit(src_file).cast("int").alias("src_file"),
                      F.col("line_no").cast("long").alias("line_no"), *cols)


def _path_missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err)


def read_parquet_feed(spark: SparkSession, path: str, src_file: int,
                      on_missing: str = "error") -> DataFrame:
    """Read one Parquet feed that carries ``line_no``, aligned to the contract."""
    try:
        raw = spark.read.parquet(path)
    except AnalysisException as err:
        if not _path_missing(err):
            raise
        if on_missing == "empty":
            return empty_feed(spark)
        raise MissingFeedError(f"feed not found: {path}") from err
    if "line_no" not in raw.columns:
        raise FeedLayoutError(f"feed {path} has no line_no column")
    return _align(raw, src_file, path)


def _csv_records(spark: SparkSession, path: str, src_file: int, sep: str, encoding: str) -> DataFrame:
    """Data records of a delimited feed's files, numbered through in path order.

    Each file has a header of its own, which counts as a line only in the first file.
    """
    try:
        found = spark.read.format("binaryFile").load(path)
    except AnalysisException as err:
        if not _path_missing(err):
            raise
        raise MissingFeedError(f"feed not found: {path}") from err
    files = found.select(
        F.col("path").alias("file_id"), F.lit(None).cast("date").alias("delivered_on"),
        F.lit(src_file).cast("int").alias("src_file"), F.decode("content", encoding).alias("content"))
    records = read_records(files, sep)
    lines = records.withColumn("_lines", F.length("record") - F.length(F.replace("record", F.lit("\n"))) + 1)
    sizes = lines.groupBy("file_id").agg(F.max(F.col("line_no") + F.col("_lines") - 2).alias("_size"))
    # One row for each file.
    earlier = Window.orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("file_id", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    return (records.join(before, "file_id").withColumn("line_no", F.col("line_no") + F.col("_before"))
            .drop("_before", "delivered_on"))


def read_csv_feed(spark: SparkSession, path: str, src_file: int, sep: str = ";",
                  encoding: str = "UTF-8", on_missing: str = "error") -> DataFrame:
    """Read a delimited feed of one or more files with headers, aligned to the contract.

    Columns are bound by each file's own header and read as text, blanks kept; quoted fields may hold separators
    and line breaks.  ``line_no`` is the line that a record starts on, the header being line 1; more files follow in
    path order.  A record with too few fields reads the missing ones as NULL; one with too many is left out (see
    ``ragged_csv_lines``).
    """
    try:
        records = _csv_records(spark, path, src_file, sep, encoding)
        # The first file's header is looked at now; others are checked as they are read.
        present = spark.read.options(header=True, sep=sep, encoding=encoding, escape='"').csv(path).columns
        _check_layout(present, path)
    except MissingFeedError:
        if on_missing == "empty":
            return empty_feed(spark)
        raise
    return bind_columns(records, sep).select("src_file", "line_no", *S.FEED_COLUMNS)


def ragged_csv_lines(spark: SparkSession, path: str, src_file: int, sep: str = ";",
                     encoding: str = "UTF-8", on_missing: str = "error") -> DataFrame:
    """Records of a delimited feed whose field count differs from their header's.

    Columns: ``src_file``, ``line_no`` and ``raw_line`` (the record as delivered).
    """
    try:
        records = _csv_records(spark, path, src_file, sep, encoding).where("found <> expected")
    except MissingFeedError:
        if on_missing != "empty":
            raise
        return spark.createDataFrame([], "src_file int, line_no long, raw_line string")
    return records.select("src_file", "line_no", F.col("record").alias("raw_line"))


def read_feed(spark: SparkSession, path: str, src_file: int, fmt: str = "parquet",
              on_missing: str = "error", **options) -> DataFrame:
    """Read one feed in ``fmt`` (``parquet`` or ``csv``)."""
    if fmt == "parquet":
        return read_parquet_feed(spark, path, src_file, on_missing=on_missing)
    if fmt == "csv":
        return read_csv_feed(spark, path, src_file, on_missing=on_missing, **options)
    raise ValueError(f"unknown feed format: {fmt}")


def ingest_feeds(spark: SparkSession, mon_path: str, mob_path: str, fmt: str = "parquet",
                 on_missing: str = "error", **options) -> DataFrame:
    """Both feeds as one table of raw lines; source order is (src_file, line_no).

    The monitor feed is ``src_file`` 0 and the mobile feed 1.  A missing feed
    raises ``MissingFeedError`` unless ``on_missing='empty'``: half a delivery
    is not loaded, so there are then no lines at all.  The union needs no shuffle.
    """
    try:
        mon = read_feed(spark, mon_path, S.FEED_RANKS["mon"], fmt, **options)
        mob = read_feed(spark, mob_path, S.FEED_RANKS["mob"], fmt, **options)
    except MissingFeedError:
        if on_missing == "empty":
            return empty_feed(spark)
        raise
    return mon.unionByName(mob)


def feed_paths(folder: str, fmt: str = "parquet") -> tuple[str, str]:
    """The two feed paths in a folder that keeps one table per name."""
    ext = "parquet" if fmt == "parquet" else "csv"
    return f"{folder}/mon_feed.{ext}", f"{folder}/mob_feed.{ext}"
