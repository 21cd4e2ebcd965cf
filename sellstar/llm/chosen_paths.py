"""Near duplicates by a similarity join along chosen paths, for two-word shingles by default.

Each distinct shingle set has a list of minwise tokens; two sets agree on a token with a probability
that is their Jaccard similarity.  A tree starts with all sets in one node.  A node chooses one token
of the list, sometimes two, so that a pair at the limit of similarity can expect to stay together in one
child, and sends each set on to the child of its token.  Small nodes, and those that a token
hardly splits, are compared exhaustively.  A tree may part a similar pair, so independent trees are
added until a pair at the limit is missed by all with a probability of at most ``1 - RECALL``.

Sets that come together and have similar sketches form classes.  Within a class, links are confirmed
on the full shingle sets, each of which is read once for that.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.llm.links import components, join_groups, keep, near
from sellstar.llm.words import SPACED, find_words, map_rows, mix, shingle_hashes

SHINGLE_WORDS = 2
PERCENT = 80
RECALL = 0.99999
TOKENS = 64
#: First token and number of tokens to choose from at each level of a tree, the last one repeating.
CHOICES = ((0, 32), (32, 16), (48, 16), (32, 32))
#: Nodes of at most so many sets are compared exhaustively.
SMALL_NODE = 24
#: So are nodes that keep this share of their parent's sets; more tokens would not part them.
UNSPLIT_SHARE = 0.5
#: Exhaustive comparisons of larger nodes are dealt out in parts of about so many sets.
PART_SETS = 2000
#: Classes are dealt out in parts of about so many shingles, where each set counts as at least so many.
PART_SHINGLES, LEAST_SHINGLES = 1 << 20, 128
#: Standard deviations that the agreement of two sketches may fall short of the limit (a loss of 1e-5).
MARGIN = 4.3

FACTORS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
SET_SCHEMA = "doc_id long, n_shingles long, same binary, tokens binary, sketch binary"


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending."""
    return np.unique(shingle_hashes(find_words(text, SPACED)[2], size))


def minwise_tokens(hashes: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` orders of all shingles, a 32-bit token for the first one in the set."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 2048):
        np.minimum(least, (hashes[at:at + 2048, None] * FACTORS).min(axis=0), out=least)
    return mix(least).astype("<u4")


def trees_needed(levels: int, percent: int, recall: float) -> int:
    """Trees of so many levels that find a pair at the limit with probability ``recall``."""
    limit, second = percent / 100, 100 / percent - 1
    together = 1.0
    for _ in range(levels):
        lost = 1 - limit * together
        together = 1 - (1 - second) * lost - second * lost ** 2
    return math.ceil(math.log(1 - recall) / math.log(1 - together)) if together < 1 else 1


def children(node: Column, level: int, percent: int) -> Column:
    """The nodes that a set goes on to: one or two tokens, chosen by the node alone."""
    first, choices = CHOICES[min(level, len(CHOICES) - 1)]

    def child(chosen: Column) -> Column:
        token = F.substring("tokens", 4 * (first + F.pmod(chosen, F.lit(choices)).cast("int")) + 1, 4)
        return F.xxhash64(node, chosen, token)

    chosen = F.xxhash64(node) if level else node
    second = F.pmod(F.xxhash64(node, F.lit(1)), F.lit(1000)) < round(1000 * (100 / percent - 1))
    return F.explode(F.when(second, F.array(child(chosen), child(chosen + choices // 2)))
                     .otherwise(F.array(child(chosen))))


def least_agreement(percent: int) -> float:
    """Places of two sketches that agree at least if their sets are similar enough."""
    limit = percent / 100
    return TOKENS * limit - MARGIN * math.sqrt(TOKENS * limit * (1 - limit))


def alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches agree."""
    least = least_agreement(percent)

    def compare(rows: list[tuple]) -> Iterator[tuple]:
        a, b, of_a, of_b = zip(*rows, strict=True)
        same = np.frombuffer(b"".join(of_a), np.uint8) == np.frombuffer(b"".join(of_b), np.uint8)
        for at in np.flatnonzero(np.count_nonzero(same.reshape(-1, TOKENS), axis=1) >= least).tolist():
            yield a[at], b[at]

    firsts = keep(pairs.groupBy("a").agg(F.count("*").alias("members")).join(
        sets.select(F.col("doc_id").alias("a"), F.col("sketch").alias("of_a")), "a"), "firsts")
    seconds = sets.select(F.col("doc_id").alias("b"), F.col("sketch").alias("of_b"))
    return map_rows(join_groups(pairs, firsts, "a", "b").join(seconds, "b").select("a", "b", "of_a", "of_b"),
                    compare, "a long, b long")


def close_pairs(percent: int):
    """A generator of pairs whose sketches agree, from rows in order of node and part.

    A pair of classes that other pairs have already brought together is left out, so there are fewer
    pairs than sets, however many of them are alike.
    """
    least = least_agreement(percent)

    def search(batches: Iterator[list[tuple]]) -> Iterator[tuple]:
        for (_, low, high), rows in groupby(chain.from_iterable(batches), lambda row: row[:3]):
            _, _, _, classes, ids, sizes, own, sketches = zip(*rows, strict=True)
            _, classes, count = np.unique(classes, return_inverse=True, return_counts=True)
            # Sets of the largest class are only compared with others, which follow them.
            order = np.argsort(classes != count.argmax(), kind="stable")
            classes, sizes, ids, sides = (np.array(values)[order] for values in (classes, sizes, ids, own))
            points = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, TOKENS)[order]
            for at in range(int(count.max()), len(ids), 64):
                end = min(at + 64, len(ids))
                same = np.count_nonzero(points[at:end, None] == points[None, :end], axis=2)
                a, b = np.nonzero(same >= least)
                a += at
                fits = (b < a) & (classes[a] != classes[b])
                fits &= 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
                if low < high:  # pairs within a part are found where it meets itself
                    fits &= sides[a] != sides[b]
                a, b = a[fits], b[fits]
                _, first = np.unique(a * len(count) + classes[b], return_index=True)
                for i, j in zip(a[first].tolist(), b[first].tolist(), strict=True):
                    if classes[i] != classes[j]:
                        yield int(min(ids[i], ids[j])), int(max(ids[i], ids[j]))
                        classes[classes == classes[j]] = classes[i]

    return search


def linked_sets(percent: int):
    """A generator of links between full shingle sets, from rows in order of class and part.

    Each pair of a class is compared unless links already lead from one set to the other.
    """
    least = least_agreement(percent)

    def search(batches: Iterator[list[tuple]]) -> Iterator[tuple]:
        for (_, low, high), rows in groupby(chain.from_iterable(batches), lambda row: row[:3]):
            _, _, _, ids, own, sketches, sets = zip(*rows, strict=True)
            sides, sizes = np.array(own), np.array([len(s) // 8 for s in sets])
            points = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, TOKENS)
            known, codes = np.unique(np.frombuffer(b"".join(sets), np.int64), return_inverse=True)
            sets, group = np.split(codes, np.cumsum(sizes)[:-1]), np.arange(len(ids))
            held = np.zeros(len(known), bool)
            for a in range(1, len(ids)):
                same = np.count_nonzero(points[:a] == points[a], axis=1)
                fits = (same >= least) & (
                    100 * np.minimum(sizes[:a], sizes[a]) >= percent * np.maximum(sizes[:a], sizes[a]))
                if low < high:
                    fits &= sides[:a] != sides[a]
                left, some = np.flatnonzero(fits), 1
                left = left[np.argsort(-same[left], kind="stable")]
                held[sets[a]] = True
                while len(left):  # the likeliest first: its links often spare the others
                    now, left = left[:some], left[some:]
                    both = np.array([np.count_nonzero(held[sets[b]]) for b in now])
                    for b in now[100 * both >= percent * (sizes[now] + sizes[a] - both)]:
                        if group[b] != group[a]:
                            yield ids[b], ids[a]
                            group[group == group[b]] = group[a]
                    left, some = left[group[left] != group[a]], 4 * some
                held[sets[a]] = False

    return search


def confirmed(classed: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between full shingle sets that hold together all that is linked within a class."""

    def sets(rows: list[tuple]) -> Iterator[tuple]:
        for doc_id, text, *others in rows:
            yield doc_id, *others, shingle_set(text, size).tobytes()

    parts = F.least(F.ceil(F.col("shingles") / PART_SHINGLES), "members").cast("int")
    classes = keep(classed.groupBy("class").agg(
        F.count("*").alias("members"), F.sum(F.greatest("n_shingles", F.lit(LEAST_SHINGLES))).alias("shingles"),
    ).where("members > 1").select("class", "members", parts.alias("parts")), "classes")
    members = keep(join_groups(classed.select("class", "doc_id", "sketch"), classes, "class", "doc_id")
                   .select("doc_id", "class", "parts", "sketch"), "class-members")
    full = map_rows(near(docs, members, "left_semi").join(members, "doc_id").select(
        "doc_id", "text", "class", "parts", "sketch"), sets,
        "doc_id long, class long, parts int, sketch binary, shingles binary", batch_rows=200)
    return map_rows(in_parts(full.dropDuplicates(["doc_id"]), "class").select(
        "class", "low", "high", "doc_id", "own", "sketch", "shingles"), linked_sets(percent), "a long, b long",
        whole_task=True)


def in_parts(rows: DataFrame, group: str) -> DataFrame:
    """Rows in order of group and of each two of its ``parts``, so that any two rows of a group meet."""
    return (rows.withColumn("own", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .repartition(group, "low", "high").sortWithinPartitions(group, "low", "high"))


def grow(sets: DataFrame, first_tree: int, trees: int, percent: int) -> tuple[DataFrame, int]:
    """The final nodes of some trees (node, doc_id, members) and how many levels they have.

    Nodes with sets of one class only, which are compared anyway, are left out.
    """
    roots = F.explode(F.expr(f"sequence({first_tree}L, {first_tree + trees - 1}L)"))
    rows = sets.select("doc_id", "class", "tokens", roots.alias("node"), F.lit(0).alias("above"))
    ended, level = None, 0
    while True:
        rows = rows.select("doc_id", "class", children(F.col("node"), level, percent).alias("node"), "above")
        level += 1
        nodes = keep(rows.groupBy("node").agg(
            F.count("*").alias("members"), F.max("above").alias("above"), F.min("class").alias("low"),
            F.max("class").alias("high")).where("low < high").select("node", "members", "above"), "tree-nodes")
        members = keep(join_groups(rows.drop("above"), nodes, "node", "doc_id"), "tree-members")
        done = (F.col("members") <= SMALL_NODE) | (
            (F.col("above") > 0) & (F.col("members") >= UNSPLIT_SHARE * F.col("above")))
        found = members.where(done).select("node", "doc_id", "members")
        ended = found if ended is None else ended.unionByName(found)
        rest = members.where(~done)
        if rest.isEmpty():
            return ended, level
        rows = rest.select("node", "doc_id", "class", F.col("members").alias("above")).join(
            sets.select("doc_id", "tokens"), "doc_id")


def in_classes(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The sets with a ``class`` for each group that the pairs found so far hold together."""
    return keep(sets.join(components(pairs), "doc_id", "left").select(
        "doc_id", "n_shingles", "tokens", "sketch", F.coalesce("component_id", "doc_id").alias("class")),
        "classed-sets")


def candidates(sets: DataFrame, ended: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that bring together the classes of all sets that share a final node and are alike."""
    placed = ended.withColumn("parts", F.ceil(F.col("members") / PART_SETS).cast("int")).join(
        sets.select("doc_id", "class", "n_shingles", "sketch"), "doc_id")
    return map_rows(in_parts(placed, "node").select(
        "node", "low", "high", "class", "doc_id", "n_shingles", "own", "sketch"), close_pairs(percent),
        "a long, b long", whole_task=True).distinct()


def group_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT,
                          recall: float = RECALL) -> DataFrame:
    """The group of each document: doc_id, n_shingles and component_id.

    Documents link if the shingles they share are at least ``percent`` of those that either has;
    component_id is the smallest doc_id that links lead to.  Words are runs of anything but ASCII
    white space, A-Z read as a-z; a text of fewer than ``size`` words is one shingle.  Texts without
    words, and NULL texts, link with nothing.  Equal sets always link; of other pairs at the very limit,
    ``recall`` are found, and more of those above it.

    Rows that share a doc_id should share their text; a NULL doc_id has no component.  Other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text")

    def describe(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = shingle_set(text, size)
            tokens = minwise_tokens(found)
            yield (doc_id, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                   tokens.tobytes(), tokens.astype(np.uint8).tobytes())

    described = keep(map_rows(docs, describe, SET_SCHEMA), "shingle-sets")
    first = F.min(F.struct("doc_id", "n_shingles", "tokens", "sketch")).alias("first")
    sets = keep(described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("same").agg(
        first, F.count("*").alias("members")).select("same", "members", "first.*"), "distinct-sets")

    # Large groups mostly hang together by their first set.  Finding that before spares comparing all
    # their pairs in each tree: sets meet if they agree on two tokens.
    pair = F.explode(F.array(*[F.xxhash64(F.lit(at), F.substring("tokens", at, 8)) for at in range(1, 65, 8)]))
    met = sets.select("doc_id", pair.alias("node"))
    nodes = keep(met.groupBy("node").agg(F.min("doc_id").alias("a"), F.count("*").alias("members"))
                 .where("members > 1"), "first-sets")
    nearest = keep(join_groups(met, nodes, "node", "doc_id").where("a < doc_id").groupBy("doc_id", "a")
                   .agg(F.count("*").alias("times")).groupBy("doc_id")
                   .agg(F.max_by("a", F.struct("times", -F.col("a"))).alias("a"))
                   .select("a", F.col("doc_id").alias("b")), "first-pairs")
    pairs = keep(alike(nearest, sets, percent), "alike-pairs")
    classed = in_classes(sets, pairs)

    trees, wanted = 0, trees_needed(2, percent, recall)
    while trees < wanted:
        ended, levels = grow(classed, trees, wanted - trees, percent)
        pairs = pairs.unionByName(keep(candidates(classed, ended, percent), "close-pairs"))
        classed = in_classes(sets, pairs)
        trees, wanted = wanted, trees_needed(levels, percent, recall)
    links = keep(confirmed(classed, docs, size, percent), "set-links")

    groups = sets.join(components(links), "doc_id", "left").select(
        "same", "members", F.coalesce("component_id", "doc_id").alias("component_id"))
    linked = join_groups(described.where("n_shingles > 0 AND doc_id IS NOT NULL").select(
        "doc_id", "n_shingles", "same"), keep(groups, "set-groups"), "same", "doc_id")
    alone = described.where("n_shingles = 0 OR doc_id IS NULL").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return linked.select(*columns).unionByName(alone.select(*columns))


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of near duplicates in a folder's documents, and which document of each stays."""
    groups = group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
