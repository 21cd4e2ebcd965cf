"""Repair the turn structure of conversations by aligning them to the turns they should have.

A conversation should hold an optional system turn and then user and assistant turns by turns.
Its turns are aligned (Wagner and Fischer's table) to that string of roles at each feasible length.
An alignment found sets the highest cost that others may have, which leaves a narrow band of the
table to fill (Ukkonen) and few lengths to try.  Of equally cheap repairs the one whose edits read
least in ASCII order is taken.

Long conversations are aligned in segments.  Only the role that a segment's repair starts after and
the one it ends with matter to its neighbours, so the best repair for each such pair is kept, and
edits leave as soon as all repairs still possible share them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellstar.llm.links import keep
from sellstar.llm.words import map_rows

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What an undeleted turn costs more if its text breaks off.
TRUNCATED_COST = 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
SEGMENT_TURNS = 8
#: The roles that may follow each last role (none at the start), as far as needed.
STARTS = {"": ("ua", "sua"), "s": ("ua",), "u": ("au",), "a": ("ua",)}
#: A repaired conversation is empty or ends with the assistant.
ENDS = ("", "a")


class Turn(NamedTuple):
    initial: str
    fault: str | None


def wanted_roles(start: str, length: int) -> str:
    """The first ``length`` roles of the alternating string that begins with ``start``."""
    return (start + start[-2:] * (length // 2 + 1))[:length]


def least_cost(surplus: int) -> int:
    """What it costs at least to have so many turns more than given, or fewer."""
    return COSTS[INSERT] * surplus if surplus > 0 else -COSTS[DELETE] * surplus


def step_cost(turn: Turn, role: str) -> tuple[str, int] | None:
    """How a turn becomes one of the wanted role, and the cost; None if it can't."""
    if turn.fault in (BLANK, DUPLICATE):
        return None
    broken = TRUNCATED_COST if turn.fault == TRUNCATED else 0
    if turn.initial == role:
        return KEEP, broken
    return (REROLE, COSTS[REROLE] + broken) if role in ROLES else None


def align(turns: list[Turn], roles: str, limit: int) -> tuple[int, str] | None:
    """Cost and edits of the cheapest repair to ``roles``, or None if it costs more than ``limit``.

    Only diagonals of the table that a repair within the limit can touch are filled.
    """
    n, m = len(turns), len(roles)
    low, high = min(0, m - n), max(0, m - n)
    if least_cost(m - n) > limit:
        return None
    while least_cost(low - 1) + least_cost(m - n - low + 1) <= limit and low > -n:
        low -= 1
    while least_cost(high + 1) + least_cost(m - n - high - 1) <= limit and high < m:
        high += 1
    never = limit + 1
    table = [[never] * (high - low + 3) for _ in range(n + 2)]  # [turn][diagonal + 1]

    def moves(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits possible at a cell in ASCII order: edit, cost to the end, next cell."""
        at = j - i - low + 1
        if i < n:
            yield DELETE, COSTS[DELETE] + table[i + 1][at - 1], i + 1, j
        if j < m and roles[j] in ROLES:
            yield INSERT, COSTS[INSERT] + table[i][at + 1], i, j + 1
        if i < n and j < m and (step := step_cost(turns[i], roles[j])):
            yield step[0], step[1] + table[i + 1][at], i + 1, j + 1

    for i in range(n, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            least = 0 if (i, j) == (n, m) else min((move[1] for move in moves(i, j)), default=never)
            table[i][j - i - low + 1] = min(least, never)
    cost = table[0][1 - low]
    if cost > limit:
        return None
    i = j = 0
    edits = []
    while (i, j) != (n, m):
        left = table[i][j - i - low + 1]
        edit, _, i, j = next(move for move in moves(i, j) if move[1] == left)
        edits.append(edit)
    return cost, "".join(edits)


def repairs(turns: list[Turn], after: str, ends: tuple[str, ...]) -> dict[str, tuple[int, str]]:
    """The best cost and edits for each last role in ``ends``, if the role before was ``after``."""
    best: dict[str, tuple[int, str]] = {}
    n = len(turns)
    for start in STARTS[after]:
        shorter, longer = range(n, -1, -1), range(n + 1, 2 * n + 4)
        for lengths in (shorter, longer):
            for length in lengths:
                roles = wanted_roles(start, length)
                end = roles[-1:] or after
                bound = least_cost(length - n)
                if all(e in best and best[e][0] < bound for e in ends):
                    break
                if end not in ends:
                    continue
                found, limit = None, best[end][0] if end in best else max(4, bound)
                while not (found := align(turns, roles, limit)) and end not in best \
                        and limit < COSTS[DELETE] * n + COSTS[INSERT] * length:
                    limit *= 2
                if found and (end not in best or found < best[end]):
                    best[end] = found
    return best


def edits_of(turns: Iterator[Turn]) -> Iterator[str]:
    """The edits of the best repair of one conversation, in pieces."""
    known = {"": (0, "")}
    turns = iter(turns)
    segment = list(islice(turns, SEGMENT_TURNS))
    while segment:
        following = list(islice(turns, SEGMENT_TURNS))
        ends = ("", "s", "u", "a") if following else ENDS
        after: dict[str, tuple[int, str]] = {}
        for role, (cost, edits) in known.items():
            for end, (more, added) in repairs(segment, role, ends).items():
                whole = (cost + more, edits + added)
                if end not in after or whole < after[end]:
                    after[end] = whole
        shared = len(commonprefix([edits for _, edits in after.values()]))
        yield next(iter(after.values()))[1][:shared]
        least = min(cost for cost, _ in after.values())
        known = {end: (cost - least, edits[shared:]) for end, (cost, edits) in after.items()}
        segment = following
    yield min(known[end] for end in ENDS if end in known)[1]


def plan(batches: Iterator[list[tuple]]) -> Iterator[tuple]:
    """Edits for rows of conv_id, at, initial and fault in order: conv_id, place, at, edit, new role."""
    for conv_id, rows in groupby(chain.from_iterable(batches), lambda row: row[0]):
        waiting: list[str] = []

        def read(rows: Iterator[tuple] = rows, waiting: list[str] = waiting) -> Iterator[Turn]:
            for _, _, initial, fault in rows:
                waiting.append(initial)
                yield Turn(initial, fault)

        place, at, last = 0, 0, ""
        for piece in edits_of(read()):
            used = 0
            for edit in piece:
                place += 1
                role = None
                if edit != INSERT:
                    at, used = at + 1, used + 1
                    if edit == KEEP:
                        last = waiting[used - 1]
                if edit in (INSERT, REROLE):
                    last = "a" if last == "u" else "u"
                    role = ROLES[last]
                yield conv_id, place, None if edit == INSERT else at, edit, role
            del waiting[:used]


def repair(rows: DataFrame) -> DataFrame:
    """Each turn with its edit, inserted turns included, in the order of ``place``.

    Columns: conv_id, place, turn, given_role (NULL if inserted), role, text, edit (K keep, R new role,
    D delete, I insert) and fault (blank, duplicate, truncated or NULL).  The repaired conversation is
    what isn't deleted.  Blank turns and repetitions of an earlier role and text are always deleted; a
    text is truncated if its last character that is not white space isn't one of ``.!?``.

    Turns are taken by ``turn`` (NULL first), those of the same turn by role and text.  A NULL role or
    text counts as empty, and rows with a NULL conv_id are one conversation.  Other columns are ignored.
    """
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
             .when(F.row_number().over(earlier) > 1, DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED))
    given = keep(rows.withColumn("fault", fault).withColumn("at", F.row_number().over(order)), "turns")
    kind = rows.schema["conv_id"].dataType.simpleString()
    edits = map_rows(
        given.select("conv_id", "at", F.substring("role", 1, 1).alias("initial"), "fault")
        .repartition("conv_id").sortWithinPartitions("conv_id", "at"),
        plan, f"conv_id {kind}, place long, at int, edit string, new_role string", whole_task=True)
    found = edits.alias("e").join(
        given.alias("g"), F.col("e.conv_id").eqNullSafe(F.col("g.conv_id")) & (F.col("e.at") == F.col("g.at")),
        "left")
    return found.select("e.conv_id", "place", "turn", F.col("role").alias("given_role"),
                        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                        "edit", "fault")


def summarize(batches: Iterator[list[tuple]]) -> Iterator[tuple]:
    """What was wrong with each conversation and its repair, from rows in order of place."""
    for conv_id, rows in groupby(chain.from_iterable(batches), lambda row: row[0]):
        faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        illegal = cost = turns = 0
        edits, digest, first, before, lowest, highest = [], hashlib.sha256(), True, None, None, None
        for _, turn, given_role, role, text, edit, fault in rows:
            edits.append(edit)
            cost += COSTS[edit]
            if edit != INSERT:
                if fault:
                    faults[fault] += 1
                if before is not None and before + given_role[:1] not in LEGAL_PAIRS:
                    illegal += 1
                before = given_role[:1]
                if turn is not None and turn != highest:
                    lowest, highest, turns = turn if lowest is None else lowest, turn, turns + 1
            if edit != DELETE:
                cost += TRUNCATED_COST if fault == TRUNCATED else 0
                digest.update((b"" if first else b"\n") + role.encode() + b":" + text)
                first = False
        gaps = highest - lowest + 1 - turns if turns else 0
        yield (conv_id, gaps, *faults.values(), illegal, cost, "".join(edits), digest.hexdigest())


def report(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: its faults, the cost and edits, and a digest.

    Columns: conv_id, gaps (turn numbers missing between the first and last), blank, duplicate,
    truncated, illegal (neighbours whose roles may not follow each other), cost, audit (the edits in
    order) and repaired_sha256 (of the repaired turns as lines ``role:text``).  A conversation without
    turns has zeros, no edits and the digest of nothing.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").select(
        "conv_id", "turn", "given_role", "role", "text", "edit", "fault")
    counts = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    found = map_rows(rows, summarize, f"found_id {kind}, {', '.join(f'{c} long' for c in counts)}, "
                     "audit string, repaired_sha256 string", whole_task=True)
    ids = conversations.select("conv_id").distinct()
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
