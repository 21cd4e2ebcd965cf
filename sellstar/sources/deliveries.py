"""Reading weekly deliveries that come as whole delimited files, one per row.

A file's text is split into records where a line ends outside quotes; Spark's CSV functions
read the fields.  Columns are bound to each file's own header, so files may order them as they like.

A delivery is all files of one ``delivered_on``.  Lines of many deliveries share one source order:
by delivery, feed, file and line.  ``src_file`` holds the first three of these, so everything that
orders lines by ``src_file`` and ``line_no`` works on a backlog as it does on one batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellstar import schemas as S
from sellstar.functions.cleaning import na_to_null

#: Text up to a line break outside quotes.  A quote left open ends with the file.
RECORD = r'([^"\n]*+(?:"[^"]*+(?:"|\z)[^"\n]*+)*+)(?:\n|\z)'
QUOTED = r'"[^"]*+(?:"|\z)'
#: Fields that are read of a record; a header with more is an error.
MOST_FIELDS = 64

FILE_ORDER = ("delivered_on", "src_file", "file_id")


def _with_fields(records: DataFrame, record: str, name: str, sep: str) -> DataFrame:
    """Add the first fields of a record as an array; those that it lacks are NULL."""
    columns = [f"_field{i}" for i in range(MOST_FIELDS)]
    parsed = F.from_csv(F.col(record), ", ".join(f"{column} string" for column in columns),
                        {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    # As a generated row the record is parsed once, not once for each field that is read.
    return records.select("*", F.inline(F.array(parsed))).withColumn(name, F.array(*columns)).drop(*columns)


def _field_count(record: Column, sep: str) -> Column:
    plain = F.regexp_replace(record, QUOTED, "")
    return F.length(plain) - F.length(F.replace(plain, F.lit(sep))) + 1


def _breaks(record: Column) -> Column:
    return F.length(record) - F.length(F.replace(record, F.lit("\n")))


def read_records(files: DataFrame, sep: str = ";") -> DataFrame:
    """One row for each data record of the files, with its file's header.

    ``files`` has ``file_id``, ``delivered_on``, ``src_file`` and ``content``.  Columns: the first three,
    ``line_no`` (the line that the record starts on, the header's first line being 1), ``record`` (its text as
    in the file, without the ending line break), ``header`` (its file's first record), ``expected`` and
    ``found`` (their numbers of fields).  Empty lines are no records but count as lines.  Files are
    split where they are read, without a shuffle, so this also works on a stream of files.
    """
    records = F.regexp_extract_all("content", F.lit(RECORD), 1)
    header = F.filter("records", lambda record: record != "")
    # Few records hold line breaks; only these move the lines after them.
    held = F.filter(F.transform("records", lambda record, at: F.struct(at.alias("at"), _breaks(record).alias("n"))),
                    lambda record: record["n"] > 0)
    split = (files.select(*FILE_ORDER, records.alias("records"))
             .select(*FILE_ORDER, "records", F.get(header, F.lit(0)).alias("header"), held.alias("held"))
             .withColumn("header_at", F.array_position("records", F.col("header")))
             .select(*FILE_ORDER, "header", "held", "header_at", F.posexplode("records").alias("at", "record")))
    before = F.aggregate(F.filter("held", lambda record: record["at"] < F.col("at")), F.lit(0),
                         lambda total, record: total + record["n"])
    return split.where((F.col("record") != "") & (F.col("at") >= F.col("header_at"))).select(
        *FILE_ORDER, (F.col("at") + before + 1).cast("long").alias("line_no"), "record", "header",
        _field_count(F.col("header"), sep).alias("expected"), _field_count(F.col("record"), sep).alias("found"))


def ragged_records(files: DataFrame, sep: str = ";") -> DataFrame:
    """Records whose number of fields differs from that of their file's header."""
    return read_records(files, sep).where("found <> expected").select(
        "file_id", "line_no", F.col("expected").cast("int").alias("expected"),
        F.col("found").cast("int").alias("found"), "record")


def bind_columns(records: DataFrame, sep: str = ";") -> DataFrame:
    """The contract columns of data records, by the names in their file's header; others stay as they are.

    Records with more fields than the header are left out.  A header without a contract column is an error.
    """
    records = records.where("found <= expected")
    required = F.array(*[F.lit(c) for c in S.FEED_COLUMNS if c not in S.OPTIONAL_FEED_COLUMNS])
    records = _with_fields(_with_fields(records, "header", "names", sep), "record", "fields", sep)
    names = F.slice("names", 1, F.least("expected", F.lit(MOST_FIELDS)).cast("int"))
    lacking = F.array_except(required, names)
    problem = F.concat(F.lit("delivered file "), F.col("file_id").cast("string"), F.lit(" lacks contract columns: "),
                       F.array_join(lacking, ", "))
    checked = F.when(F.size(lacking) == 0, names).otherwise(F.raise_error(problem))
    others = [c for c in records.columns if c not in ("record", "header", "expected", "found", "names", "fields")]
    bound = records.select(*others, checked.alias("names"), "fields")

    def value(name: str) -> Column:
        at = F.array_position("names", name).cast("int")
        return na_to_null(F.when(at > 0, F.get("fields", at - 1))).alias(name)

    # A generated row again: what reads a column does not look it up in the record once more.
    return bound.select(*others, F.inline(F.array(F.struct(*[value(name) for name in S.FEED_COLUMNS]))))


def delivered_lines(files: DataFrame, sep: str = ";") -> DataFrame:
    """The feed lines of the files, aligned to the contract by their headers' column names.

    Columns: ``delivered_on``, ``src_file``, ``file_id``, ``line_no`` and the contract columns as text, with
    missing-value tokens as NULL.  A record that lacks its last fields has NULL in them; one with more fields
    than its header cannot be bound and is left to ``ragged_records``.  A file without a contract column
    is an error.
    """
    return bind_columns(read_records(files, sep), sep)


def in_delivery_order(lines: DataFrame) -> DataFrame:
    """Delivered lines as one feed, ordered by delivery, feed, file and line."""
    return lines.select(F.struct(*FILE_ORDER).alias("src_file"), "line_no", *S.FEED_COLUMNS)
