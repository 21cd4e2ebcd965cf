"""The best documents for each query text by BM25, with posting lists in blocks of similar documents.

A term's posting list is clustered by the similarity of its documents.  A block keeps the largest
weight that any of its documents has for each term, so the block's score for a query, computed from
these, is never less than that of a document in it.  A block is opened only if that bound reaches
the last of the best scores found so far, and results are those of scoring every document.

Documents are indexed in shards, each by one task that searches it for all queries at once; what is
kept of a shard are its best documents.  Only the terms of the queries are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellstar.llm.benchmark_overlap import matches, slots
from sellstar.llm.links import keep
from sellstar.llm.words import ALPHANUMERIC, Tally, find_words, map_rows

BEST = 50
BLOCK_DOCS = 64
#: Documents of a shard times terms of the queries.
SHARD_CELLS = 1 << 24
SHARD_DOCS = 4096
#: Queries go to the tasks in groups of about so many terms, with one pass over the documents each.
QUERY_TERMS = 1 << 19


class Queries:
    """Terms and weights of some queries, in order of query."""

    def __init__(self, rows) -> None:
        rows = rows.sort_values(["query", "term"])
        self.ids, starts = np.unique(rows["query"].to_numpy(np.int64), return_index=True)
        terms = rows["term"].to_numpy(np.int64).view(np.uint64)
        self.vocabulary, columns = np.unique(terms, return_inverse=True)
        self.columns = np.split(columns, starts[1:])
        self.weights = np.split(rows["weight"].to_numpy(np.int64), starts[1:])

    @cached_property
    def beside(self) -> list[np.ndarray]:
        """For each term, all terms of the queries that have it."""
        found: list[list[np.ndarray]] = [[] for _ in self.vocabulary]
        for columns in self.columns:
            for column in columns.tolist():
                found[column].append(columns)
        return [np.unique(np.concatenate(lists)) for lists in found]


class Shard:
    """Posting lists of some documents, put into blocks when they are first needed."""

    def __init__(self, impacts: np.ndarray, queries: Queries) -> None:
        self.impacts, self.queries = impacts, queries  # impacts: document x term
        self.highest = impacts.max(axis=0).astype(np.int64)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents by block, where blocks start and their largest impacts."""
        if term not in self.lists:
            docs = np.flatnonzero(self.impacts[:, term])
            vectors = self.impacts[np.ix_(docs, self.queries.beside[term])]
            centres = -(-len(docs) // BLOCK_DOCS)
            if centres > 1:
                sparse = vectors.astype(np.float32)
                sparse /= np.linalg.norm(sparse, axis=1, keepdims=True)
                likest = (sparse @ sparse[::len(docs) // centres].T).argmax(axis=1)
                order = np.argsort(likest, kind="stable")
                docs, vectors, likest = docs[order], vectors[order], likest[order]
                first = np.flatnonzero(np.r_[True, likest[1:] != likest[:-1]])
                within = np.arange(len(docs)) - np.repeat(first, np.diff(np.r_[first, len(docs)]))
                starts = np.flatnonzero(within % BLOCK_DOCS == 0)
            else:
                starts = np.zeros(1, np.int64)
            self.lists[term] = docs, starts, np.maximum.reduceat(vectors, starts, axis=0)
        return self.lists[term]

    def search(self, query: int, least: int, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that may be among the ``best``, of which the last has ``least`` so far."""
        columns, weights = self.queries.columns[query], self.queries.weights[query]
        order = np.argsort(-weights * self.highest[columns], kind="stable")
        columns, weights = columns[order], weights[order]
        left = np.cumsum((weights * self.highest[columns])[::-1])[::-1]
        seen = np.zeros(len(self.impacts), bool)
        found, scores = [], np.empty(0, np.int64)
        for at, term in enumerate(columns.tolist()):
            # Documents not seen yet have none of the terms before this one.
            if left[at] < max(least, 1):
                break
            docs, starts, summaries = self.blocks(term)
            places = np.searchsorted(self.queries.beside[term], columns[at:])
            open_blocks = summaries[:, places].astype(np.int64) @ weights[at:] >= max(least, 1)
            docs = docs[np.repeat(open_blocks, np.diff(np.r_[starts, len(docs)]))]
            docs = docs[~seen[docs]]
            if not len(docs):
                continue
            seen[docs] = True
            found.append(docs)
            scores = np.r_[scores, self.impacts[np.ix_(docs, columns)].astype(np.int64) @ weights]
            if len(scores) >= best:
                least = max(least, int(np.partition(scores, -best)[-best]))
        docs = np.concatenate(found) if found else np.empty(0, np.int64)
        good = scores >= max(least, 1)
        return docs[good], scores[good]


def search_all(queries: Queries, flags: np.ndarray, n_docs: int, n_words: int, best: int):
    """A generator of each query's best documents of a task: query, doc_id, score."""
    size = max(1, min(SHARD_DOCS, SHARD_CELLS // len(queries.vocabulary)))

    def search(batches: Iterator[list[tuple]]) -> Iterator[tuple]:
        kept = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries.ids]
        rows: list[tuple] = []

        def finish() -> None:
            impacts = np.zeros((len(rows), len(queries.vocabulary)), np.int32)
            for row, (_, length, columns, often) in enumerate(rows):
                around = 50 + 50 * length * n_docs // n_words
                impacts[row, columns] = 1_000_000_000 * often // (1000 * often + 20 * around)
            shard, ids = Shard(impacts, queries), np.array([row[0] for row in rows])
            for query, (old_ids, old_scores) in enumerate(kept):
                least = int(old_scores[-1]) if len(old_scores) == best else 0
                docs, scores = shard.search(query, least, best)
                if len(docs):
                    scores, found = np.r_[old_scores, scores], np.r_[old_ids, ids[docs]]
                    order = np.lexsort((found, -scores))[:best]
                    kept[query] = found[order], scores[order]
            rows.clear()

        for batch in batches:
            for doc_id, text in batch:
                words = find_words(text, ALPHANUMERIC)[2]
                known = words[matches(words, flags)]
                at = np.searchsorted(queries.vocabulary, known)
                at = at[queries.vocabulary[np.minimum(at, len(queries.vocabulary) - 1)] == known]
                if len(at):
                    rows.append((doc_id, len(words), *np.unique(at, return_counts=True)))
                if len(rows) == size:
                    finish()
        if rows:
            finish()
        for query, (ids, scores) in zip(queries.ids.tolist(), kept, strict=True):
            for doc_id, score in zip(ids.tolist(), scores.tolist(), strict=True):
                yield query, doc_id, score

    return search


def rank(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: item_id, rank (from 1), doc_id and score.

    Terms are runs of ASCII letters, digits and anything beyond ASCII, A-Z read as a-z.  A term weighs
    ``floor(1000 ln((2N + 2) / (2 df + 1)))`` for N documents with terms, df of them with this one; an
    item's terms count once.  Equal scores are in order of doc_id, and a score of 0 is no result.

    Items and documents without terms, NULL texts included, find nothing and are not found.  Each row of
    ``items`` gets results of its own, repeated ones too, and each row of ``docs`` a rank of its own.
    Documents without an id count for the weights but are not returned.  Other columns are ignored.
    """

    def terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        for query, text in rows:
            for term in np.unique(find_words(text, ALPHANUMERIC)[2]).view(np.int64).tolist():
                yield query, term

    numbered = keep(items.select(F.monotonically_increasing_id().alias("query"), "item_id", "text"), "queries")
    asked = keep(map_rows(numbered.select("query", "text"), terms, "query long, value long"), "query-terms")
    flags = slots(asked, "value")

    def count(batches: Iterator[list[tuple]]) -> Iterator[tuple]:
        tally, n_docs, n_words = Tally(), 0, 0
        for batch in batches:
            for (text,) in batch:
                words = find_words(text, ALPHANUMERIC)[2]
                n_docs, n_words = n_docs + (len(words) > 0), n_words + len(words)
                for part in tally.add(np.unique(words[matches(words, flags)]).view(np.int64)):
                    yield *part, 0, 0
        for part in tally.rows():
            yield *part, 0, 0
        yield [], [], n_docs, n_words

    counted = keep(map_rows(docs.select("text"), count, "values array<long>, counts array<long>, docs long, words long",
                            batch_rows=20, whole_task=True), "term-counts")
    n_docs, n_words = (int(n or 0) for n in counted.agg(F.sum("docs"), F.sum("words")).first())
    pairs = counted.select(F.explode(F.arrays_zip("values", "counts")).alias("pair"))
    frequency = pairs.groupBy(F.col("pair.values").alias("value")).agg(F.sum("pair.counts").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = keep(asked.join(frequency, "value").select("query", F.col("value").alias("term"),
                                                          weight.alias("weight")).where("weight > 0"), "weights")
    groups = -(-weighted.count() // QUERY_TERMS)
    found = None
    for group in range(groups):
        part = weighted.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).toPandas()
        if len(part):
            search = search_all(Queries(part), flags, n_docs, n_words, best)
            rows = map_rows(docs.select("doc_id", "text").where("doc_id IS NOT NULL"), search,
                            "query long, doc_id long, score long", whole_task=True)
            found = rows if found is None else found.unionByName(rows)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(numbered.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents of a folder for each of its benchmark items."""
    return rank(spark.read.parquet(f"{folder}/documents.parquet"),
                spark.read.parquet(f"{folder}/benchmark.parquet"))
