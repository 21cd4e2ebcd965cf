"""Words and word shingles of whole texts, as numpy arrays over UTF-8 bytes.

Both word definitions used here can be decided byte by byte, so a text is never
decoded: a table of 256 flags says which bytes belong to words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

SPACES = b" \t\n\x0b\x0c\r"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_WRITTEN = np.arange(256, dtype=np.uint8)

#: Runs of anything but ASCII white space.
SPACED = ~np.isin(np.arange(256), list(SPACES))
#: Runs of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

PIECE_BYTES = 1 << 18
#: Rows of an Arrow batch that are Python objects at one time.
HELD_ROWS = 500
_FACTOR = 0x9E3779B97F4A7C15 | 1


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2**64."""
    inverse = pow(_FACTOR, -1, 1 << 64)
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(PIECE_BYTES, f, np.uint64)])
                 for f in (_FACTOR, inverse))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def find_words(text: bytes, members: np.ndarray, read_as: np.ndarray = LOWER,
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (in bytes) and 64-bit hash of each word, by default with A-Z read as a-z.

    Long texts are worked through in pieces cut between words, so memory beyond
    the result does not grow with the text.  A single word longer than a piece
    is hashed piece by piece.
    """
    data = np.frombuffer(text, np.uint8)
    inside = members[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(data) and inside[0]:
        edges = np.r_[0, edges]
    if len(edges) % 2:
        edges = np.r_[edges, len(data)]
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    power, inverse = _powers()
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = int(np.searchsorted(ends, origin + PIECE_BYTES, "right"))
        if last == first:  # one word longer than a piece
            value = np.uint64(0)
            for at in range(origin, ends[first], PIECE_BYTES):
                part = read_as[data[at:min(at + PIECE_BYTES, ends[first])]].astype(np.uint64)
                value = mix(np.array([value]) + np.sum((part + np.uint64(1)) * power[:len(part)]))[0]
            hashes[first] = value
            first += 1
            continue
        part = read_as[data[origin:ends[last - 1]]].astype(np.uint64)
        part += np.uint64(1)
        part *= power[:len(part)]
        total = np.r_[np.uint64(0), np.cumsum(part, dtype=np.uint64)]
        a, b = starts[first:last] - origin, ends[first:last] - origin
        hashes[first:last] = mix((total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64))
        first = last
    return starts, ends, hashes


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` words, in order of position.

    A text with fewer words, but not none, is one shorter shingle.
    """
    size = min(size, len(words))
    if not size:
        return words[:0]
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(_FACTOR) + words[k:k + count])
    return total


class Tally:
    """Counts of signed 64-bit values (or smaller ones), merged whenever many have come in.

    ``rows`` gives arrays of values and counts for one output row each.  If more values differ
    than memory should hold, a part of the counts leaves early, so callers sum them again.
    """

    def __init__(self, merge_at: int = 1 << 22, hold: int = 1 << 22) -> None:
        self.merge_at, self.hold = merge_at, hold
        self.values, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.waiting: list[np.ndarray] = []
        self.size = 0

    def add(self, values: np.ndarray) -> Iterator[tuple]:
        self.waiting.append(values)
        self.size += len(values)
        if self.size >= self.merge_at:
            self.merge()
            if len(self.values) > self.hold:
                yield from self.rows()

    def merge(self) -> None:
        if not self.waiting:
            return
        values, counts = np.unique(np.concatenate(self.waiting), return_counts=True)
        self.waiting, self.size = [], 0
        both = np.concatenate([self.values, values])
        order = np.argsort(both, kind="stable")
        both, counts = both[order], np.concatenate([self.counts, counts])[order]
        first = np.flatnonzero(np.r_[True, both[1:] != both[:-1]]) if len(both) else order
        self.values = both[first]
        self.counts = np.add.reduceat(counts, first) if len(first) else counts

    def rows(self) -> Iterator[tuple]:
        self.merge()
        for i in range(0, len(self.values), 50_000):
            yield self.values[i:i + 50_000], self.counts[i:i + 50_000]
        self.values, self.counts = self.values[:0], self.counts[:0]


TALLY = "values array<long>, counts array<long>"


def summed(tallies: DataFrame, *keys: str) -> DataFrame:
    """Total count ``n`` of each ``value`` over the rows of tallies, within ``keys``."""
    pairs = tallies.select(*keys, F.explode(F.arrays_zip("values", "counts")).alias("pair"))
    return (pairs.select(*keys, F.col("pair.values").alias("value"), F.col("pair.counts").alias("n"))
            .groupBy(*keys, "value").agg(F.sum("n").alias("n")))


def code_points(text: bytes) -> int:
    """Length in characters."""
    return len(text) - int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80))


def give_back() -> None:
    """Return freed memory to the system; Python workers live on after a task, several on a core."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """A few hundred rows at a time as tuples, texts as UTF-8 bytes and NULL texts empty."""
    for batch in (b.slice(at, HELD_ROWS) for b in batches for at in range(0, b.num_rows, HELD_ROWS)):
        columns = []
        for name, column in zip(batch.schema.names, batch.columns, strict=True):
            if name == "text":
                columns.append([t or b"" for t in column.cast(pa.large_binary()).to_pylist()])
            else:
                columns.append(column.to_pylist())
        yield list(zip(*columns, strict=True))


def map_rows(docs: DataFrame, rows: Callable[[Iterator], Iterator[tuple]], schema: str,
             batch_rows: int = 2000, whole_task: bool = False) -> DataFrame:
    """Apply a generator of output tuples to the rows of ``docs``.

    ``rows`` gets the tuples of some hundred rows, or an iterator over all such lists of the
    task if ``whole_task`` is set, and may yield any number of tuples that follow
    ``schema``; they leave in batches of ``batch_rows``.
    """
    target = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = text_rows(batches)
        found = rows(parts) if whole_task else chain.from_iterable(map(rows, parts))
        while out := list(islice(found, batch_rows)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type)
                 for column, field in zip(zip(*out, strict=True), target, strict=True)],
                schema=target)
        give_back()

    return docs.mapInArrow(run, schema)


def text_column(function: Callable[[bytes], object], kind: str, text: str = "text") -> Column:
    """A column of what ``function`` makes of each text's UTF-8 bytes; NULL texts are empty."""
    target = to_arrow_type(DataType.fromDDL(kind))

    @F.arrow_udf(kind)
    def run(texts: pa.Array) -> pa.Array:
        parts = [pa.array([function(t or b"") for t in part.cast(pa.large_binary()).to_pylist()], target)
                 for part in (texts.slice(at, HELD_ROWS) for at in range(0, len(texts), HELD_ROWS))]
        give_back()
        return pa.concat_arrays([pa.array([], target), *parts])

    return run(F.col(text))


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a split that never changes."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % divisor
