"""Strict personal data against plain patterns, and texts that take slow patterns long.  All data is made up."""

from __future__ import annotations

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from sellstar.llm import boosted_trees, personal_data
from sellstar.llm.personal_data import Judge, find, strict_spans

PLAIN = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def checksum(digits: str) -> int:
    doubled = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


def by_plain_patterns(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == 2 and 13 <= len(digits) <= 19 and not checksum(digits)
                    or kind == 3 and 9 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_strict_spans_equal_plain_patterns():
    pick = random.Random(7)
    parts = ["a", "B.c", "@", "@", ".", "-", " ", "é", "1", "25", "192.168.0.1", "256", "+49 (30) 1234567", "%",
             "4111 1111 1111 1111", "x@y.org", "\n", "()"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 14)))
        assert strict_spans(text) == by_plain_patterns(text), text


def test_long_runs_take_seconds():
    begun = time.monotonic()
    nobody = Judge(None, (1.0,) * 4)
    for text in ("x" * 1_000_000 + " a@b.org", "7" * 1_000_000, "a@" * 300_000, "1.2." * 200_000, "+1 234 567 890 " * 30_000):
        find(text, nobody)
    assert find("y" * 1_000_000 + "@b.org", nobody) == [(0, 0, 1_000_006)]
    assert time.monotonic() - begun < 60


def test_judge_learns_from_all_candidates(spark, monkeypatch):
    # Made-up addresses, each an example as written and one in disguise, and wrong card numbers.
    seen = []

    def fit(rows):
        seen.append(rows.agg(F.sum("n"), F.sum("ones")).first())
        return boosted_trees.fit(rows, rounds=1)

    monkeypatch.setattr(personal_data, "fit", fit)
    table = spark.range(30_000).select(F.format_string(
        "mail n%d@example.com, card 4111 1111 1111 11%02d", "id", F.col("id") % 100).alias("text"))
    personal_data.learn(table.unionByName(table))
    assert len(seen) == 1 and 39_000 < seen[0][1] < 42_000 and 0 < seen[0][0] - seen[0][1] < 1000


def test_trees_tell_examples_apart(spark):
    pick = random.Random(2)
    rows = [([float(a), float(b), 5.0], 3, 3 * (a > 4 and b < 7)) for a, b in
            ((pick.randint(0, 9), pick.randint(0, 9)) for _ in range(500))]
    table = spark.createDataFrame(rows, "features array<double>, n long, ones long")
    trees = boosted_trees.fit(table.repartition(3), rounds=10)
    found = trees.probability(np.array([r[0] for r in rows]))
    assert all((p > 0.5) == (ones > 0) for p, (_, _, ones) in zip(found, rows, strict=True))
    again = boosted_trees.fit(table.repartition(5), rounds=10)
    assert all(np.array_equal(a, b) for a, b in zip(trees, again, strict=True))
