"""Ranked search against scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from sellstar.llm import ranked_search
from sellstar.llm.ranked_search import rank


def terms(text: str | None) -> list[str]:
    lower = {c: c.lower() for c in map(chr, range(65, 91))}
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(lower)))


def by_scoring_all(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    split = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n, length = sum(1 for _, c in split if c), sum(c.total() for _, c in split)
    often = Counter(term for _, c in split for term in c)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, c in split:
            around = 50 + 50 * c.total() * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * often[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * around)) for t in set(terms(text)) if c[t])
            if score and doc_id is not None:
                scored.append((-score, doc_id))
        found += [(item_id, at, doc_id, -score) for at, (score, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return found


def test_ranks_equal_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", 70)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 4)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 30)
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Élan", "中文", "a_b", "x" * 3000]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(pick.choices(vocabulary, weights, k=pick.randint(1, 60)))) for i in range(400)]
    docs += [(i + 1000, text) for i, text in docs[:30]]  # ties
    docs += [(5000, None), (5001, " ?! "), (None, docs[0][1]), docs[7]]
    items = [(i, " ".join(pick.choices(vocabulary, k=8))) for i in range(12)]
    items += [(99, None), (98, "unknown words"), (97, ""), items[0], (None, "W1 w1 W2")]
    frame = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, query int").repartition(3)
    asked = spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, score int")
    found = Counter(tuple(row) for row in rank(frame, asked, best=10).collect())
    assert found == Counter(by_scoring_all(docs, items, 10))
    assert rank(frame.limit(0), asked).count() == 0
    assert rank(frame, asked.limit(0)).count() == 0
