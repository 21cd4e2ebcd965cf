"""Find benchmark passages in documents by a prefix-filtered join on rare shingles.

A window of benchmark words occurs in a document only if each of its shingles does.  So it is
enough to look where the window's rarest shingle stands (for full containment, a prefix of one
in order of rarity), and to compare the words around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellstar.llm.links import keep
from sellstar.llm.words import (
    ALPHANUMERIC,
    TALLY,
    Tally,
    find_words,
    map_rows,
    shingle_hashes,
    summed,
)

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Shingle hashes are filtered by a table of so many flags, whatever the benchmark's size.
SLOTS = 1 << 22


def slots(hashes: DataFrame, column: str) -> np.ndarray:
    """A flag for each slot that one of the hashes falls in: a filter of fixed size."""
    flags = np.zeros(SLOTS, bool)
    found = hashes.select(F.col(column).bitwiseAND(SLOTS - 1).cast("int").alias("slot")).distinct()
    flags[found.toPandas()["slot"].to_numpy(np.int64)] = True
    return flags


def matches(hashes: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Positions of hashes whose slot is flagged."""
    return np.flatnonzero(flags[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)])


def words_between(text: bytes, starts: np.ndarray, ends: np.ndarray, a: int, b: int) -> str:
    """Words ``a`` to ``b`` in lower case, with a space between them."""
    return b" ".join(text[i:j] for i, j in zip(starts[a:b], ends[a:b], strict=True)).lower().decode()


def item_windows(benchmark: DataFrame, window: int, shingle: int) -> DataFrame:
    """Each distinct window of words with its items and its shingles in order."""

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for item_id, text in rows:
            starts, ends, words = find_words(text, ALPHANUMERIC)
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if size else 0):
                found = shingle_hashes(words[at:at + size], shingle).view(np.int64)
                yield item_id, words_between(text, starts, ends, at, at + size), size, found

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    rows = map_rows(items, cut, "item_id string, words string, size int, shingles array<long>")
    return rows.groupBy("words").agg(F.first("size").alias("size"), F.first("shingles").alias("shingles"),
                                     F.collect_set("item_id").alias("items"))


def occurrences(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                shingle: int = SHINGLE_WORDS) -> tuple[DataFrame, DataFrame]:
    """Documents (row, doc_id, n_words) and places (row, start, size, items) of benchmark windows."""
    windows = keep(item_windows(benchmark, window, shingle), "benchmark-windows")
    pieces = windows.select("words", F.posexplode("shingles").alias("offset", "value"))
    known = slots(pieces, "value")
    # Windows of fewer words than a shingle are themselves shorter shingles.
    sizes = sorted({min(row.size, shingle) for row in windows.select("size").distinct().collect()})

    def shingles(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for size in sizes:
            if len(words) >= size:
                yield size, shingle_hashes(words, size)

    def count(batches: Iterator[list[tuple]]) -> Iterator[tuple]:
        tally = Tally()
        for batch in batches:
            for (text,) in batch:
                for _, found in shingles(find_words(text, ALPHANUMERIC)[2]):
                    yield from tally.add(found[matches(found, known)].view(np.int64))
        yield from tally.rows()

    frequency = summed(map_rows(docs.select("text"), count, TALLY, batch_rows=20, whole_task=True))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "value", "offset"))
    keys = keep(pieces.join(frequency, "value", "left").groupBy("words")
                       .agg(rarest.alias("key")).join(windows, "words")
                       .select("words", "size", "items", "key.value", "key.offset"), "benchmark-keys")
    wanted = slots(keys, "value")

    def look(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row, doc_id, text in rows:
            starts, ends, words = find_words(text, ALPHANUMERIC)
            yield row, doc_id, len(words), None, None, None, None
            for _, found in shingles(words):
                for at in matches(found, wanted).tolist():
                    first = max(0, at - window)
                    yield (row, doc_id, len(words), int(found[at].view(np.int64)), at, first,
                           words_between(text, starts, ends, first, at + window))

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    seen = keep(map_rows(numbered, look, """row long, doc_id long, n_words long, value long,
        at long, first long, around string"""), "shingles-found")
    start = F.col("at") - F.col("offset")
    inside = (start >= 0) & (start + F.col("size") <= F.col("n_words"))
    same = F.array_join(F.slice(F.split("around", " "), (start - F.col("first") + 1).cast("int"),
                                F.col("size")), " ") == F.col("words")
    places = (seen.where("value IS NOT NULL").join(keys, "value").where(inside).where(same)
              .select("row", start.alias("start"), "size", "items"))
    return seen.where("value IS NULL").select("row", "doc_id", "n_words"), places


def overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
            shingle: int = SHINGLE_WORDS) -> DataFrame:
    """How much of each document stands in a benchmark: doc_id, n_words, n_hit and items.

    A hit is a document word inside an occurrence of ``window`` consecutive words of an item, or
    of all its words if it has fewer.  ``items`` are the ids, as sorted text, of items with such
    windows; an item without an id counts for hits but is not listed.  NULL texts and texts
    without words have no hits and give none.  Repeated rows, on either side, each count as they
    are, and other columns are ignored.
    """
    rows, places = occurrences(docs, benchmark, window, shingle)
    before = F.max(F.col("start") + F.col("size")).over(
        Window.partitionBy("row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1))
    new = F.col("start") + F.col("size") - F.greatest("start", F.coalesce(before, F.lit(0)))
    hits = (places.withColumn("new", F.greatest(new, F.lit(0))).groupBy("row")
            .agg(F.sum("new").alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return rows.join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def documents_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in a folder's documents, with a digest of the items found."""
    found = overlap(spark.read.parquet(f"{folder}/documents.parquet"),
                    spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
