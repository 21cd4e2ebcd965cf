"""Near duplicates along chosen paths against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from sellstar.llm import chosen_paths, links
from sellstar.llm.chosen_paths import group_near_duplicates, minwise_tokens, trees_needed
from tests.llm.conftest import prose


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + 2]) for k in range(max(1, len(words) - 1))} if words else set()


def grouped(rows: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets, group = {i: shingles(text) for i, text in rows.items()}, {i: i for i in rows}
    for a, b in itertools.combinations(sorted(rows), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in rows}


def test_groups_equal_all_pairs(spark, monkeypatch, texts):
    monkeypatch.setattr(chosen_paths, "SMALL_NODE", 10)
    monkeypatch.setattr(chosen_paths, "PART_SETS", 20)
    monkeypatch.setattr(chosen_paths, "PART_SHINGLES", 2000)
    monkeypatch.setattr(links, "HOT_ROWS", 60)
    pick, rows = random.Random(4), dict(texts)
    for i in range(100, 260):  # near copies on both sides of the limit, and chains of them
        own = rows[pick.choice([16, 5, i - 1 if i > 100 else 1])].split()
        for _ in range(pick.randint(0, 9)):
            own[pick.randrange(len(own))] = f"new{pick.randrange(40)}"
        rows[i] = " ".join(own)
    for i in range(300, 340):
        rows[i] = texts[16] if i % 2 else prose(i, 60)
    frame = spark.createDataFrame([(*row, "x", 1) for row in [*rows.items(), (5, rows[5]), (None, rows[5])]],
                                  "doc_id long, text string, same string, node int").repartition(3)
    found = group_near_duplicates(frame).collect()
    assert len(found) == len(rows) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == grouped(rows)
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert group_near_duplicates(frame.limit(0)).count() == 0


def test_tokens_agree_as_often_as_sets_overlap():
    pick, agree = np.random.default_rng(1), []
    for _ in range(200):
        values = pick.integers(0, 1 << 63, 120).astype(np.uint64)
        agree.append((minwise_tokens(values[:110]) == minwise_tokens(values[10:])).mean())
    assert abs(np.mean(agree) - 100 / 120) < 0.01


def test_more_levels_need_more_trees():
    needed = [trees_needed(levels, 80, 0.99999) for levels in range(1, 6)]
    assert needed == sorted(needed) and needed[0] > trees_needed(1, 80, 0.9)


def test_sets_that_are_all_alike_make_few_pairs(spark):
    # Made-up sketches: any two of them agree, and no two sets have a class in common.
    rows = [(i, i, 100, bytes([i % 7] * 8 + [1] * 56)) for i in range(1, 401)]
    sets = spark.createDataFrame(rows, "doc_id long, class long, n_shingles long, sketch binary")
    ended = sets.selectExpr("explode(array(1L, 2L)) AS node", "doc_id", "400L AS members")
    pairs = chosen_paths.candidates(sets, ended, 80)
    assert pairs.count() < 2 * len(rows)
    assert {r.component_id for r in links.components(pairs).collect()} == {1}
