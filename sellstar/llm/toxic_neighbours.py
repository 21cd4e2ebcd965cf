"""Toxicity by the votes of the most similar labelled texts.

Texts are compared by TF-IDF cosine over all their terms.  Those that tell the two labels apart
weigh more, so that what a text is about does not drown what makes it toxic.  Terms are words and
their beginnings, which insults keep when they are inflected or joined to other words.

Labelled texts stand in blocks of similar ones, and the index knows the largest weight of each common
term in each block.  These give a bound for every cosine in a block, and blocks whose bound does not
reach the neighbours found so far are skipped, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.llm.words import (
    ALPHANUMERIC,
    LOWER,
    TALLY,
    find_words,
    map_rows,
    remainder,
    summed,
    text_column,
)

SPLIT, HELD_OUT = 4, 2
#: Labelled texts to compare with, at most so many of each label.
EXAMPLES = 2000
NEIGHBOURS = 25
#: A term weighs in full from this chi-squared (one degree) of its shares in the two labels on,
#: and others in proportion, but never less than LEAST_WEIGHT.
FULL_EVIDENCE, LEAST_WEIGHT = 24.0, 0.03
#: Words in at least this share of the examples have a weight for every example, and block maxima.
COMMON_SHARE = 1 / 16
BLOCK = 16
#: Blocks with the highest bounds to compare first; each further step takes twice as many.
FIRST_BLOCKS = 16
#: More than rounding can change a cosine by.
ROUNDING = 1e-9
STEM_BYTES = 4
TOXIC_FROM = 0.3


class Index(NamedTuple):
    """For each word of the examples, which of them have it and with what weight."""

    words: np.ndarray  # hashes, ascending
    idf: np.ndarray  # times how telling the word is
    common: np.ndarray  # the row of each common word, -1 for others
    rows: np.ndarray  # a row for each block of each common word in turn
    tops: np.ndarray  # common word x block: the largest weight
    starts: np.ndarray  # where each other word's examples start, and the end of the last
    places: np.ndarray
    weights: np.ndarray
    examples: np.ndarray  # the example at each place, -1 for none
    example_ids: np.ndarray
    toxic: np.ndarray
    importance: np.ndarray  # rows that each example stands for
    votes: np.ndarray  # calibration: the vote from which on a score holds
    scores: np.ndarray
    prior: float  # score of a text that is like no example


def terms_of(text: bytes) -> np.ndarray:
    """Hashes of a text's words, and the first bytes of each as a number."""
    starts, ends, words = find_words(text, ALPHANUMERIC)
    long = starts[ends - starts >= STEM_BYTES]
    letters = LOWER[np.frombuffer(text, np.uint8)].astype(np.int64)
    stems = sum((letters[long + i] << (8 * i) for i in range(STEM_BYTES)), np.zeros(len(long), np.int64))
    return np.r_[words.view(np.int64), stems]


def vector(text: bytes, words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of the index in a text, and their TF-IDF weights, of length one together."""
    if not len(words):
        return np.empty(0, np.int64), np.empty(0)
    found = terms_of(text)
    at = np.minimum(np.searchsorted(words, found), len(words) - 1)
    terms, counts = np.unique(at[words[at] == found], return_counts=True)
    weights = (1 + np.log(counts)) * idf[terms]
    return terms, weights / np.sqrt(np.sum(weights ** 2)) if len(terms) else weights


def nearest(terms: np.ndarray, weights: np.ndarray, index: Index, size: int,
            without: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` most similar examples and their cosines, exactly; ties go to the first."""
    common = index.common[terms]
    rare, rare_weights = terms[common < 0], weights[common < 0]
    weights, common = weights[common >= 0], common[common >= 0]
    lengths = index.starts[rare + 1] - index.starts[rare]
    at = np.arange(lengths.sum()) + np.repeat(index.starts[rare + 1] - np.cumsum(lengths), lengths)
    partial = np.bincount(index.places[at], index.weights[at] * np.repeat(rare_weights, lengths),
                          len(index.examples)).astype(float).reshape(-1, BLOCK)
    bounds = partial.max(axis=1) + weights @ index.tops[common]
    blocks = np.argsort(-bounds)
    blocks, step, least = blocks[bounds[blocks] > 0], FIRST_BLOCKS, 0.0
    cosines = np.zeros_like(partial)
    while len(blocks):
        now, blocks = blocks[:step], blocks[step:]
        rows = np.take(index.rows, common[:, None] * len(bounds) + now, axis=0)
        rows = rows.reshape(len(common), len(now) * BLOCK)
        cosines[now] = partial[now] + (weights @ rows).reshape(-1, BLOCK)
        if without >= 0:
            cosines.flat[index.examples == without] = 0
        if cosines.size > size:
            least = np.partition(cosines.ravel(), -size)[-size]
        blocks, step = blocks[bounds[blocks] >= least - ROUNDING], 2 * step
    places = np.flatnonzero((cosines.ravel() > 0) & (cosines.ravel() >= least - ROUNDING))
    found, cosines = index.examples[places], cosines.ravel()[places]
    order = np.lexsort((found, -np.round(cosines, 12)))[:size]
    return found[order], cosines[order]


def vote(found: np.ndarray, cosines: np.ndarray, index: Index) -> float:
    """The share of toxic neighbours, each by its cosine and by how many rows it stands for."""
    weights = cosines * index.importance[found]
    return float(np.sum(weights * index.toxic[found]) / np.sum(weights))


def rising(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic fit: the weighted means of ``y`` in steps that never fall as ``x`` grows."""
    steps: list[list[float]] = []
    for value in np.unique(x):
        same = x == value
        steps.append([value, float(np.average(y[same], weights=weight[same])), weight[same].sum()])
        while len(steps) > 1 and steps[-2][1] >= steps[-1][1]:
            _, mean, size = steps.pop()
            last = steps[-1]
            last[1] = (last[1] * last[2] + mean * size) / (last[2] + size)
            last[2] += size
    return np.array([s[0] for s in steps]), np.array([s[1] for s in steps])


def choose_examples(docs: DataFrame, labels: DataFrame, size: int) -> pd.DataFrame:
    """At most ``size`` texts of each label, as distinct word hashes with counts."""

    def words(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, toxic, importance, text in rows:
            found, counts = np.unique(terms_of(text), return_counts=True)
            yield doc_id, toxic, importance, found, counts

    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    totals = {row.toxic: row.n for row in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = None
    for toxic, total in sorted(totals.items()):
        part = (known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id")
                .limit(size).withColumn("importance", F.lit(total / min(size, total))))
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        return pd.DataFrame({c: [] for c in ("doc_id", "toxic", "importance", "words", "counts")})
    # At most two times ``size`` ids are broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "toxic", "importance", "text")
    return (map_rows(texts, words, """doc_id long, toxic int, importance double,
        words array<long>, counts array<long>""").toPandas()
        .drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True))


def similar_blocks(weights: np.ndarray, examples: np.ndarray) -> list[np.ndarray]:
    """Split examples (rows of ``weights``) in halves around two unlike ones until each fits a block."""
    if len(examples) <= BLOCK:
        return [examples]
    own = weights[examples]
    one = own @ own[np.argmin(own @ own[0])]
    other = own @ own[np.argmin(one)]
    order = np.argsort(other - one, kind="stable")
    half = -(-len(examples) // (2 * BLOCK)) * BLOCK  # only the last block may have free places
    return similar_blocks(weights, examples[order[:half]]) + similar_blocks(weights, examples[order[half:]])


def arrange(words: np.ndarray, examples: np.ndarray, weights: np.ndarray, n_words: int,
            n_examples: int) -> tuple[np.ndarray, ...]:
    """The fields of an index from ``common`` to ``examples``, for each word in each example."""
    often = np.bincount(words, minlength=n_words) >= max(1, COMMON_SHARE * n_examples)
    common = np.where(often, np.cumsum(often) - 1, -1)
    inside = often[words]
    n_blocks = -(-n_examples // BLOCK)
    rows = np.zeros((n_blocks * BLOCK, int(often.sum())))
    rows[examples[inside], common[words[inside]]] = weights[inside]
    order = np.concatenate(similar_blocks(rows, np.arange(n_examples)))
    rows[:n_examples] = rows[order]
    rows = np.ascontiguousarray(rows.T).reshape(rows.shape[1], n_blocks, BLOCK)
    place = np.argsort(order)
    words, places, weights = words[~inside], place[examples[~inside]], weights[~inside]
    by_word = np.argsort(words, kind="stable")
    starts = np.r_[0, np.cumsum(np.bincount(words, minlength=n_words))].astype(np.int64)
    return (common, rows.reshape(len(rows) * n_blocks, BLOCK), rows.max(axis=2), starts, places[by_word].astype(np.int32), weights[by_word],
            np.r_[order, np.full(n_blocks * BLOCK - n_examples, -1)])


def document_counts(docs: DataFrame, terms: np.ndarray) -> tuple[int, np.ndarray]:
    """How many documents there are, and how many have each of ``terms``."""

    def count(batches: Iterator[list[tuple]]) -> Iterator[tuple]:
        counts = np.zeros(len(terms) + 1, np.int64)  # the last one counts all documents
        for batch in batches:
            for (text,) in batch:
                found = terms_of(text)
                at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                counts[np.unique(at[terms[at] == found])] += 1
            counts[-1] += len(batch)
        own = np.flatnonzero(counts)
        for i in range(0, len(own), 50_000):
            yield own[i:i + 50_000], counts[own[i:i + 50_000]]

    totals = np.zeros(len(terms) + 1, np.int64)
    if len(terms):
        rows = summed(map_rows(docs.select("text"), count, TALLY, batch_rows=20, whole_task=True)).toPandas()
        totals[rows["value"].to_numpy(np.int64)] = rows["n"]
    return int(totals[-1]), totals[:-1]


def build(docs: DataFrame, labels: DataFrame, size: int = EXAMPLES) -> Index:
    """Index labelled texts: a documented sample of ``size`` for each label.

    How rare a term is comes from all of ``docs``.  Labels other than 0 and 1, NULL labels and
    labels without a text are left out; of repeated labels the larger counts.
    """
    examples = choose_examples(docs, labels, size)
    terms = np.unique(np.concatenate([np.empty(0, np.int64), *examples["words"]]))
    return index_examples(examples, terms, *document_counts(docs, terms))


def index_examples(examples: pd.DataFrame, terms: np.ndarray, n_docs: int, having: np.ndarray) -> Index:
    """The index of examples whose ``terms`` stand in ``having`` of ``n_docs`` documents."""
    toxic = examples["toxic"].to_numpy(np.int64)
    importance = examples["importance"].to_numpy(np.float64)
    rows = np.repeat(np.arange(len(examples)), [len(w) for w in examples["words"]])
    at = np.searchsorted(terms, np.concatenate([np.empty(0, np.int64), *examples["words"]]))
    counts = np.concatenate([np.empty(0, np.int64), *examples["counts"]])
    bad = np.bincount(at[toxic[rows] == 1], minlength=len(terms)).astype(float)
    good = np.bincount(at[toxic[rows] == 0], minlength=len(terms)).astype(float)
    n_bad, n_good = max(1, toxic.sum()), max(1, len(toxic) - toxic.sum())
    share = (bad + good) / (n_bad + n_good)
    spread = np.maximum(share * (1 - share) * (1 / n_bad + 1 / n_good), 1e-12)
    evidence = (bad / n_bad - good / n_good) ** 2 / spread
    idf = (np.log((1 + n_docs) / (1 + having)) + 1) * np.clip(evidence / FULL_EVIDENCE, LEAST_WEIGHT, 1)
    weights = (1 + np.log(counts)) * idf[at]
    weights /= np.sqrt(np.bincount(rows, weights ** 2, len(examples)))[rows]
    index = Index(terms, idf, *arrange(at, rows, weights, len(terms), len(examples)),
                  examples["doc_id"].to_numpy(np.int64), toxic, importance, np.empty(0), np.empty(0), 0.0)
    # Each example is scored by the others to learn what a vote is worth.
    votes = np.full(len(examples), -1.0)
    ends = np.cumsum([0, *map(len, examples["words"])])
    for i in range(len(examples)):
        own = slice(ends[i], ends[i + 1])
        found, cosines = nearest(at[own], weights[own], index, NEIGHBOURS, without=i)
        if len(found):
            votes[i] = vote(found, cosines, index)
    alone = votes < 0
    prior = float(np.average(toxic[alone], weights=importance[alone])) if alone.any() else 0.0
    steps = rising(votes[~alone], toxic[~alone], importance[~alone])
    return index._replace(votes=steps[0], scores=steps[1], prior=prior)


def toxicity(docs: DataFrame, index: Index, size: int = NEIGHBOURS) -> DataFrame:
    """Score texts: doc_id, score (0 to 1) and evidence, the nearest examples with their cosines.

    The score is the share of toxic texts among labelled ones with such a vote.  A NULL or empty
    text, or one that shares no word with an example, gets the share among examples
    like that.  Repeated rows are scored alike; other columns are ignored.
    """

    def judge(text: bytes) -> dict:
        found, cosines = nearest(*vector(text, index.words, index.idf), index, size)
        if not len(found):
            return {"score": index.prior, "evidence": []}
        step = np.searchsorted(index.votes, vote(found, cosines, index), "right") - 1
        return {"score": float(index.scores[max(step, 0)]) if len(index.scores) else index.prior,
                "evidence": [{"doc_id": int(index.example_ids[i]), "toxic": int(index.toxic[i]),
                              "cosine": float(c)} for i, c in zip(found[:5], cosines[:5], strict=True)]}

    kind = "score double, evidence array<struct<doc_id: long, toxic: int, cosine: double>>"
    return docs.select("doc_id", text_column(judge, kind).alias("found")).select("doc_id", "found.*")


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score a folder's documents by the labels of three quarters of the ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    index = build(docs, labels.where(remainder(F.col("doc_id"), SPLIT) != HELD_OUT))
    return toxicity(docs, index).select(
        "doc_id", (remainder(F.col("doc_id"), SPLIT) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")
