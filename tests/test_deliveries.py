"""Delimited files delivered as text, against Python's CSV reader.  The file contents are made up."""

from __future__ import annotations

import csv
import datetime
import io
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sellstar import schemas as S
from sellstar.sources.deliveries import delivered_lines, ragged_records, read_records

DAY = datetime.date(2025, 10, 6)
SCHEMA = "file_id long, delivered_on date, src_file int, content string"


def by_csv_reader(content: str) -> tuple[list[str], list[tuple[int, list[str]]]]:
    """Header and (first line, fields) of each record that is not an empty line."""
    reader, rows, line = csv.reader(io.StringIO(content, newline=""), delimiter=";"), [], 1
    for fields in reader:
        if fields:
            rows.append((line, fields))
        line = reader.line_num + 1
    return rows[0][1], rows[1:]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_lines_and_ragged_records_equal_csv_reader(spark, name):
    files = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], name, "feed_file.parquet"))
    lines, ragged = {}, {}
    for row in files.collect():
        header, records = by_csv_reader(row.content)
        for line, fields in records:
            if len(fields) != len(header):
                ragged[row.file_id, line] = (len(header), len(fields))
            if len(fields) <= len(header):
                found = dict(zip(header, fields, strict=False))
                lines[row.file_id, line] = tuple(
                    None if found.get(c) in (None, *S.NA_TOKENS) else found[c] for c in S.FEED_COLUMNS)
    got = delivered_lines(files).collect()
    assert {(r.file_id, r.line_no): tuple(r[c] for c in S.FEED_COLUMNS) for r in got} == lines
    found = ragged_records(files).collect()
    assert {(r.file_id, r.line_no): (r.expected, r.found) for r in found} == ragged and ragged
    # Records with too many fields and the lines read make up all data records.
    assert len(got) + sum(r.found > r.expected for r in found) == read_records(files).count()


def test_quotes_breaks_and_odd_files(spark):
    header = ";".join(S.FEED_COLUMNS)
    body = f'\n{header}\n\n"a;b";"say ""hi""";"two\nlines"\n;;;;x\n{";" * 21}\n"open;\n'
    files = spark.createDataFrame([(1, DAY, 0, body), (2, DAY, 1, ""), (3, DAY, 1, header)], SCHEMA)
    rows = {r.line_no: r for r in delivered_lines(files).collect()}
    assert sorted(rows) == [4, 6, 8]
    assert (rows[4][4], rows[4][5], rows[4][6]) == ("a;b", 'say "hi"', "two\nlines")
    assert rows[6]["SalesDate"] == "x" and rows[6]["Distributor"] is None
    ragged = {r.line_no: (r.expected, r.found, r.record) for r in ragged_records(files).collect()}
    assert ragged[7] == (21, 22, ";" * 21) and ragged[4][2] == '"a;b";"say ""hi""";"two\nlines"'
    lacking = spark.createDataFrame([(1, DAY, 0, "PN;QTY\n1;2")], SCHEMA)
    with pytest.raises(PySparkException, match="lacks contract columns"):
        delivered_lines(lacking).select(F.count("PN")).collect()
