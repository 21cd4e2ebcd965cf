"""Group documents whose word shingles overlap: an exact Jaccard join on count vectors.

Each document's distinct shingles are hashed into groups, and the counts of the groups are a
point.  Two documents share at most the sum of their smaller counts, so an R-tree over the
points rules out most pairs; the rest are compared shingle by shingle.

With so many dimensions one tree over all documents would hardly rule out any branch, so there
are many.  Similar documents always share some of their rarest quarter of shingles, in any order
that is the same for all; each such shingle puts them in the tree of its first document.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellstar.llm.links import components, keep, near
from sellstar.llm.words import SPACED, find_words, map_rows, shingle_hashes

SHINGLE_WORDS = 5
PERCENT = 80
GROUPS = 256
LEAF, FANOUT = 8, 8
#: Counters for the frequency of shingles; those that share one only change their order.
COUNTERS = 1 << 22
COUNTED_FROM = 8
#: Counters that are added up and packed together.
BLOCK = 1 << 12
#: Larger trees are split into trees of about so many documents for each pair of parts.
TREE_SIZE = 4000

SET_SCHEMA = "doc_id long, n_shingles long, same binary, counts binary, rare array<long>"


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending."""
    return np.unique(shingle_hashes(find_words(text, SPACED)[2], size))


def counter_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)


def frequency_levels(docs: DataFrame, size: int) -> np.ndarray:
    """For each counter, the logarithm of how many documents have a shingle that it counts.

    Tasks add the counts up by blocks of counters and pack them, so that only a byte for each
    counter leaves them.
    """

    def count(batches: Iterator[list[tuple]]) -> Iterator[tuple]:
        counts = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            for (text,) in batch:
                np.add.at(counts, counter_of(shingle_set(text, size)), 1)
        often = np.flatnonzero(counts >= COUNTED_FROM)
        for own in np.split(often, np.flatnonzero(np.diff(often // BLOCK)) + 1) if len(often) else ():
            yield int(own[0]) // BLOCK, (own % BLOCK).astype("<u4").tobytes(), counts[own].astype("<u4").tobytes()

    def add(batches: Iterator[list[tuple]]) -> Iterator[tuple]:
        totals = defaultdict(lambda: np.zeros(BLOCK, np.int64))
        for block, counters, counts in chain.from_iterable(batches):
            totals[block][np.frombuffer(counters, "<u4")] += np.frombuffer(counts, "<u4")
        for block, total in totals.items():
            yield block, np.log2(total + 1).astype(np.uint8).tobytes()

    found = map_rows(docs.select("text"), count, "block int, counters binary, counts binary", batch_rows=200,
                     whole_task=True)
    levels = np.zeros(COUNTERS, np.uint8)
    for row in map_rows(found.repartition("block"), add, "block int, levels binary", whole_task=True).collect():
        levels[row.block * BLOCK:(row.block + 1) * BLOCK] = np.frombuffer(row.levels, np.uint8)
    return levels


def least_shared(n):
    """How many of their rare shingles two linked sets share, the smaller having ``n``.

    It works for numbers and columns.
    """
    return 1 + (n - n % 40) / 40


def needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The least overlap of two linked sets of sizes ``a`` and ``b``."""
    return -(-percent * (a + b) // (100 + percent))


def tree(points: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of an R-tree from the leaves up: each node's upper corner and smallest set.

    Rows are packed in the order given, which has similar documents side by side.
    """
    levels, step = [], LEAF
    while True:
        starts = np.arange(0, len(points), step)
        points, sizes = np.maximum.reduceat(points, starts), np.minimum.reduceat(sizes, starts)
        levels.append((points, sizes))
        if len(points) == 1:
            return levels
        step = FANOUT


def close_pairs(points: np.ndarray, sizes: np.ndarray, classes: np.ndarray, sides: np.ndarray,
                percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of rows that the sums of smaller counts don't rule out.

    Rows of one class are known to be linked, and rows of one side are paired in another tree.
    """
    levels = tree(points, sizes)
    for row in range(1, len(points)):
        nodes = np.array([0])
        for depth in range(len(levels) - 1, -1, -1):
            corners, least = levels[depth]
            bound = np.minimum(corners[nodes], points[row]).sum(axis=1)
            nodes = nodes[bound >= needed(least[nodes], sizes[row], percent)]
            step = FANOUT if depth else LEAF
            below = len(levels[depth - 1][0]) if depth else row
            nodes = (nodes[:, None] * step + np.arange(step)).ravel()
            nodes = nodes[nodes < below]
        nodes = nodes[(classes[nodes] != classes[row]) & (sides[nodes] != sides[row])]
        bound = np.minimum(points[nodes], points[row]).sum(axis=1)
        for other in nodes[bound >= needed(sizes[nodes], sizes[row], percent)].tolist():
            yield row, other


def linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets overlap enough, compared exactly."""

    def sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, shingle_set(text, size).view(np.int64)

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    found = map_rows(near(docs.select("doc_id", "text"), ids, "left_semi"), sets,
                     "doc_id long, shingles array<long>", batch_rows=200)
    first = found.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    second = found.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(second, "b").join(first, "a")
            .where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def group_similar(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of each document: doc_id, n_shingles and component_id.

    Documents link if the shingles they share are at least ``percent`` of those that either has;
    component_id is the smallest doc_id that links lead to.  Words are runs of anything but ASCII
    white space, A-Z read as a-z; a text of fewer than ``size`` words is one shingle.  Texts without
    words, and NULL texts, link with nothing.  Rows that share a doc_id each come back and share
    their links; a NULL doc_id has no component.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    levels = frequency_levels(docs, size)

    def describe(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = shingle_set(text, size)
            n = len(found)
            counts = np.bincount((found >> np.uint64(56)).astype(np.int64), minlength=GROUPS)
            order = np.lexsort((found, levels[counter_of(found)]))
            prefix = n - -(-percent * n // 100) + int(least_shared(n)) if n else 0
            yield (doc_id, n, hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                   counts.astype("<u4").tobytes(), found[order[:prefix]].view(np.int64))

    described = keep(map_rows(docs, describe, SET_SCHEMA), "shingle-sets")
    known = described.where("n_shingles > 0 AND doc_id IS NOT NULL")

    # Equal sets: all link to the first of them, which alone is compared with others.
    firsts = known.groupBy("same").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    copies = keep(known.select("doc_id", "same").join(firsts, "same").where("doc_id > a")
                  .select("a", F.col("doc_id").alias("b")), "equal-sets")
    skipped = copies.select(F.col("b").alias("doc_id"))
    rare = known.join(skipped, "doc_id", "left_anti").select(
        "doc_id", F.col("n_shingles").alias("n"), F.explode("rare").alias("shingle"))
    first = F.min("doc_id").over(Window.partitionBy("shingle"))
    last = F.max("doc_id").over(Window.partitionBy("shingle"))
    shared = keep(rare.withColumn("first", first).withColumn("last", last)
                  .where("first < last").select("shingle", "doc_id", "n", "first"), "shared-shingles")
    smaller = F.ceil(F.col("n") * percent / 100)  # the least size of a linked set

    # Most groups hold together by their first document; one comparison for each document
    # finds that, so that trees need not go through all pairs of a group.
    nearest = keep(shared.where("first < doc_id").groupBy("doc_id", "n", "first")
                   .agg(F.count("*").alias("both")).where(F.col("both") >= least_shared(smaller))
                   .groupBy("doc_id").agg(F.max_by("first", F.struct("both", -F.col("first"))).alias("a"))
                   .select("a", F.col("doc_id").alias("b")), "first-pairs")
    stars = keep(linked(nearest, docs, size, percent), "first-links")
    placed = shared.join(components(stars), "doc_id", "left").select(
        "shingle", "first", "doc_id", "n", F.coalesce("component_id", "doc_id").alias("class"))

    def mixed(rows: DataFrame, key: str) -> DataFrame:
        """Keys that rows of different classes share, and in how many parts to search them."""
        return rows.groupBy(key).agg(
            F.min("class").alias("low"), F.max("class").alias("high"),
            F.ceil(F.count("*") / TREE_SIZE).cast("int").alias("parts")).where("low < high") \
            .select(key, "parts")

    # A document that shares too few such shingles with all others has no link left to find.
    across = placed.join(mixed(placed, "shingle"), "shingle")
    enough = across.groupBy("doc_id").agg(F.count("*").alias("all"), F.first("n").alias("n")).where(
        F.col("all") >= least_shared(smaller)).select("doc_id")
    members = keep(across.join(enough, "doc_id").groupBy("first", "doc_id", "class", "n")
                   .agg(F.count("*").alias("shared")), "tree-members")
    own = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    points = (members.join(mixed(members, "first"), "first").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .join(known.select("doc_id", "counts").dropDuplicates(["doc_id"]), "doc_id")
              .select("first", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      "class", "n", "doc_id", "own", "shared", "counts"))

    def search(batches: Iterator[list[tuple]]) -> Iterator[tuple]:
        for (_, low, high), rows in groupby(chain.from_iterable(batches), lambda row: row[:3]):
            _, _, _, classes, sizes, ids, own, shared, counts = zip(*rows, strict=True)
            points = np.frombuffer(b"".join(counts), "<u4").reshape(-1, GROUPS).astype(np.int64)
            sides = np.array(own) if low < high else np.arange(len(ids))
            for i, j in close_pairs(points, np.array(sizes), np.array(classes), sides, percent):
                yield (min(ids[i], ids[j]), max(ids[i], ids[j]), min(sizes[i], sizes[j]),
                       min(shared[i], shared[j]))

    trees = points.repartition("first", "low", "high").sortWithinPartitions(
        "first", "low", "high", "class", "n", "doc_id")
    pairs = keep(map_rows(trees, search, "a long, b long, n long, shared long", whole_task=True)
                 .groupBy("a", "b", "n").agg(F.sum("shared").alias("both"))
                 .where(F.col("both") >= least_shared(F.col("n"))).select("a", "b"), "close-pairs")
    links = linked(pairs, docs, size, percent)
    groups = components(copies.unionByName(stars).unionByName(links))
    return described.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def documents_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of similar documents in a folder."""
    return group_similar(spark.read.parquet(f"{folder}/documents.parquet"))
