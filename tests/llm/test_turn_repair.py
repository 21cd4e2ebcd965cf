"""Conversation repair against an exhaustive search, and odd rows.  All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

from sellstar.llm import turn_repair
from sellstar.llm.turn_repair import Turn, edits_of, repair, report, step_cost


def cheapest(turns: list[Turn]) -> tuple[int, str]:
    """Cost and edits by a search over all repairs, cheapest and then least edits first."""
    seen, waiting = {}, [(0, "", 0, "")]
    while waiting:
        cost, edits, at, last = heapq.heappop(waiting)
        if (at, last) in seen:
            continue
        seen[at, last] = cost, edits
        following = {"": "us", "s": "u", "u": "a", "a": "u"}[last]
        if at < len(turns):
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, last))
        for role in following:
            step = step_cost(turns[at], role) if at < len(turns) else None
            if step:
                heapq.heappush(waiting, (cost + step[1], edits + step[0], at + 1, role))
            if role != "s":
                heapq.heappush(waiting, (cost + 2, edits + "I", at, role))
    return min(seen[end] for end in [(len(turns), ""), (len(turns), "a")] if end in seen)


def test_edits_equal_exhaustive_search():
    pick = random.Random(1)
    for k in range(1500):
        weights = pick.choice([(1, 5, 5, 1), (3, 3, 3, 3), (0, 9, 1, 0), (0, 1, 9, 0)])
        turns = [Turn(pick.choices("suax", weights)[0],
                      pick.choices([None, "blank", "duplicate", "truncated"], (8, 1, 1, 3))[0])
                 for _ in range(pick.randint(0, 40 if k % 20 == 0 else 10))]
        assert "".join(edits_of(iter(turns))) == cheapest(turns)[1]


def test_repaired_turns_and_report(spark):
    rows = [
        (1, 0, "user", "Hi?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."),  # said twice
        (2, 3, "assistant", "Cut off he"), (2, 1, "system", "Be kind."),  # a gap, no user
        (3, None, None, None), (4, 0, "user", " \n"), (None, 5, "user", "Who?")]
    given = spark.createDataFrame([(*row, "x", 1) for row in rows],
                                  "conv_id long, turn long, role string, text string, edit string, at int")
    turns = repair(given)
    kept = [tuple(r) for r in turns.where("conv_id = 2 AND edit <> 'D'").orderBy("place")
            .select("role", "text", "edit").collect()]
    assert kept == [("system", "Be kind.", "K"), ("user", "", "I"), ("assistant", "Cut off he", "K")]
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 9, None)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:-1] for r in report(turns, ids).collect()}
    assert found == {
        1: (0, 0, 1, 0, 1, 3, "KKD"), 2: (1, 0, 0, 1, 1, 3, "KIK"), 3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 1, 0, 0, 0, 3, "D"), 9: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 2, "KI")}
    digests = {r.conv_id: r.repaired_sha256 for r in report(turns, ids).collect()}
    assert digests[2] == hashlib.sha256(b"system:Be kind.\nuser:\nassistant:Cut off he").hexdigest()
    assert digests[9] == hashlib.sha256(b"").hexdigest()
    assert report(repair(given.limit(0)), ids.limit(0)).count() == 0


def test_segments_do_not_change_repairs(monkeypatch):
    pick = random.Random(2)
    turns = [Turn(pick.choice("ua"), pick.choice([None, "truncated"])) for _ in range(60)]
    whole = []
    for size in (1, 8, 60):
        monkeypatch.setattr(turn_repair, "SEGMENT_TURNS", size)
        whole.append("".join(edits_of(iter(turns))))
    assert len(set(whole)) == 1
