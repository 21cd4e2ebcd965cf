"""Chat conversations as training text with marked turns, checked by parsing them back.

The grammar: a turn is ``<|im_start|>`` role ``<|im_sep|>`` text ``<|im_end|>``, and a
conversation is its turns end to end.  No role or text holds ``<|`` as written, so the marks
alone decide how a text is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, however many there are."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Take back what ``escape`` added."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parse_turn(turn: Column) -> Column:
    """Role and text of one formatted turn, without its end mark."""
    return F.struct(
        unescape(F.substring_index(F.substring_index(turn, SEPARATOR, 1), START, -1)).alias("role"),
        unescape(F.substring_index(turn, SEPARATOR, -1)).alias("text"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    turns = F.split(formatted, r"<\|im_end\|>")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), parse_turn)


def survives(content: Column) -> Column:
    """Whether a role or text comes back unchanged when it is formatted as it is."""
    turn = F.concat(F.lit(START), content, F.lit(SEPARATOR), content, F.lit(END))
    back = parse(turn)
    return (F.size(back) == 1) & (back[0]["role"] == content) & (back[0]["text"] == content)


def format_turns(rows: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, turns, segments, formatted and round_trip.

    A role or text is formatted as it is and parsed; only if that changes it, it is escaped.
    ``segments`` are the pieces of ``formatted`` with a flag that is set on what a model should
    learn, the assistant's texts.  ``round_trip`` says whether parsing ``formatted`` gives
    ``turns`` again.

    Rows are ordered by turn (NULL first), those of the same turn by role and text, and repeated
    rows stay.  A NULL role or text counts as empty, a NULL conv_id as one conversation.  Other
    columns are ignored.
    """
    plain = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    written = plain.select("conv_id", F.struct(
        "turn", "role", "text",
        F.when(survives(F.col("role")), F.col("role")).otherwise(escape(F.col("role"))).alias("a"),
        F.when(survives(F.col("text")), F.col("text")).otherwise(escape(F.col("text"))).alias("b"),
    ).alias("row"))
    gathered = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def segments(row: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(START), row["a"], F.lit(SEPARATOR)).alias("text"),
                     F.lit(False).alias("learned")),
            F.struct(row["b"].alias("text"), (row["role"] == LEARNED_ROLE).alias("learned")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("learned")))

    pieces = gathered.select(
        "conv_id",
        F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
        .alias("turns"),
        F.flatten(F.transform("rows", segments)).alias("segments"))
    whole = pieces.withColumn("formatted", F.array_join("segments.text", ""))
    return whole.withColumn("round_trip", parse(F.col("formatted")) == F.col("turns"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read from the output alone."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]),
                                       lambda s: unescape(s["text"])), "")
    turns = formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"),
                             learned.alias("learned"), "round_trip")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "round_trip")
