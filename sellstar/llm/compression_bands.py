"""Quality rules on word statistics and on how well a text compresses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.llm.links import keep
from sellstar.llm.words import (
    AS_WRITTEN,
    SPACED,
    SPACES,
    code_points,
    find_words,
    map_rows,
    shingle_hashes,
)

#: For texts of up to so many bytes: the smallest and the largest allowed ratio of
#: original to compressed size, as far as there are no texts to learn from.
GENERAL_BANDS = ((200, 0.5, 3.0), (1_000, 0.9, 5.0), (10_000, 1.15, 7.0), (float("inf"), 1.25, 9.0))
#: A band is learnt from so many different texts of the nearest lengths, or more, if there are as many.
LEAST_TEXTS = 100
#: The general bands count as much as so many texts.
GENERAL_TEXTS = 10
#: How far a ratio's logarithm may lie from the median of its length: so many times the distance
#: of the quartile on that side, and at least LEAST_MARGIN.
QUARTILES, LEAST_MARGIN = 6, 0.25
#: Lengths are told apart by half powers of two, and logarithms of ratios by steps of 1 / STEPS.
LENGTHS, STEPS = 128, 200
CHUNK_BYTES = 4096
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

PIECE = "struct<length: int, ratio: double>"
SCHEMA = f"""doc_id long, digest long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, base_failed boolean, whole {PIECE}, chunks array<{PIECE}>"""


def length_of(size: int) -> int:
    """The class of lengths that ``size`` bytes, at least one, belong to."""
    return int(2 * np.log2(size))


def bands(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest ratio allowed for each length.

    ``counts`` has a row for each text or group of texts: length, step of the ratio's logarithm
    and number of texts.  Half the texts may be junk of one kind before a median follows them.
    """
    sizes = 2 ** ((np.arange(LENGTHS) + 0.5) / 2)
    low, high = np.log([next(b[1:] for b in GENERAL_BANDS if size <= b[0]) for size in sizes]).T
    if not len(counts):
        return np.exp(low), np.exp(high)
    counts = counts[np.argsort(counts[:, 1], kind="stable")]
    for length in range(LENGTHS):
        away = np.abs(counts[:, 0] - length)
        texts = np.cumsum(np.bincount(away, counts[:, 2]))
        near = counts[away <= np.searchsorted(texts, LEAST_TEXTS)]
        up_to = np.cumsum(near[:, 2])
        first, middle, third = near[np.searchsorted(up_to, up_to[-1] * np.array([0.25, 0.5, 0.75])), 1] / STEPS
        general = GENERAL_TEXTS / (GENERAL_TEXTS + up_to[-1])
        low[length] += (1 - general) * (middle - max(LEAST_MARGIN, QUARTILES * (middle - first)) - low[length])
        high[length] += (1 - general) * (middle + max(LEAST_MARGIN, QUARTILES * (third - middle)) - high[length])
    return np.exp(low), np.exp(high)


def repeated_words(words: np.ndarray, size: int = 5) -> int:
    """Words that lie in a window of ``size`` words found at least twice."""
    if len(words) <= size:
        return 0
    windows = shingle_hashes(words, size)
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + size] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def measure(rows: Iterator[tuple]) -> Iterator[tuple]:
    compressor = zstandard.ZstdCompressor(level=3)

    def piece(part: bytes) -> dict:
        return {"length": length_of(len(part)), "ratio": len(part) / len(compressor.compress(part))}

    for doc_id, digest, text in rows:
        starts, ends, words = find_words(text, SPACED, AS_WRITTEN)
        data = np.frombuffer(text, np.uint8)
        spaces = len(data) - int((ends - starts).sum())
        repeats = repeated_words(words)
        failed = len(words) < 10 or 100 * repeats > 20 * len(words)
        yield (doc_id, digest, len(words), code_points(text) - spaces,
               int(np.count_nonzero(SYMBOLS[data])), duplicate_lines(text), repeats, failed,
               piece(text) if text else None,
               [piece(text[i:i + CHUNK_BYTES]) for i in range(0, len(text), CHUNK_BYTES)])


def quality(docs: DataFrame) -> DataFrame:
    """Word statistics, compression ratios and a verdict for each document.

    ``kept`` is false for fewer than ten words, for more than a fifth of the words in
    repeated five-word windows, and where the zstandard ratio of the whole text, or of
    more than half of its fixed chunks, leaves the band of its length: above it the text
    repeats itself, below it the text looks like random data.  The bands come from the ratios
    of all different texts in ``docs``.  NULL and empty texts have no words and are not kept.
    Repeated rows are judged alike; other columns of ``docs`` are ignored.
    """
    measured = keep(map_rows(docs.select("doc_id", F.xxhash64("text").alias("digest"), "text"),
                             measure, SCHEMA), "ratios")
    counts = (measured.where("whole IS NOT NULL").groupBy("digest").agg(F.first("whole").alias("whole"))
              .groupBy("whole.length", F.round(F.log("whole.ratio") * STEPS).cast("int").alias("step"))
              .agg(F.count("*").alias("n")).toPandas())
    low, high = (F.lit(limits.tolist()) for limits in bands(counts.to_numpy(np.int64)))

    def outside(piece: Column) -> Column:
        return ~piece["ratio"].between(low[piece["length"]], high[piece["length"]])

    bad = F.size(F.filter("chunks", outside)).cast("long")
    fits = ~outside(F.col("whole")) & (2 * bad <= F.size("chunks"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (F.coalesce(fits, F.lit(False)) & ~F.col("base_failed")).alias("kept"),
        F.coalesce("whole.ratio", F.lit(0.0)).alias("whole_ratio"), bad.alias("bad_chunks"))


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdicts of the ``documents`` table of a folder."""
    return quality(spark.read.parquet(f"{folder}/documents.parquet"))
