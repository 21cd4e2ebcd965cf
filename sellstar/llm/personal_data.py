"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns give the spans that are always redacted.  Wider patterns propose more, written
in other ways, and boosted trees judge those by their form and by what stands around them.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.llm.boosted_trees import Trees, fit, matrix
from sellstar.llm.words import map_rows, text_column
from sellstar.session import keep

KINDS = ("email", "ip", "card", "phone")
STRICT = (
    re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),  # what stands before the @ is found from there
    re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"),
    re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
)
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
#: The same data as people write it to fool machines or by habit.
WIDE = (
    re.compile(r"[\w.%+-]{1,64} ?(?:@|[(\[{] ?at ?[)\]}]) ?[\w-]{1,63}"
               r"(?: ?(?:\.|[(\[{] ?dot ?[)\]}]) ?[\w-]{1,63}){1,8}", re.IGNORECASE),
    re.compile(r"(?<!\w)[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\.)[0-9]{1,3}){3}(?!\w)"),
    re.compile(r"(?<!\w)[0-9](?:[\x20./_-]{0,3}[0-9]){12,18}(?!\w)"),
    re.compile(r"(?<!\w)(?:\(?\+|\(|00|[0-9])[0-9](?:[\x20()./-]{0,3}[0-9]){7,14}(?!\w)"),
)
#: What looks like a wide e-mail address but is none: a mention, or an @ in a sentence that a full
#: stop ends.
FULL_STOP = re.compile(r"\w\. ")
MENTION = re.compile(r" @\w")
ENDING = re.compile(r"(?:[^\W\d_]{2,63}|xn--[\w-]+)\Z", re.IGNORECASE)
#: How people disguise the @ and the dots of an address.
DISGUISES = ((" @ ", "."), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" @ ", " . "), ("{at}", "."))
#: A text without one of these signs has no candidate of the kind.
SIGNS = (re.compile(r"@|[(\[{] ?at ?[)\]}]", re.IGNORECASE), *[re.compile(r"[0-9]")] * 3)
CUES = tuple(re.compile(words, re.IGNORECASE) for words in (
    r"mail|contact|write to|kontakt|correo|courriel",
    r"\bip\b|server|host|address|gateway",
    r"card|visa|credit|account|karte|tarjeta|carte",
    r"phone|call|\btel|mobile|fax|whatsapp|anruf|llam|appel"))
CONTEXT_CHARS = 24
LEAST_PRECISION = 0.98
#: Thresholds are whole multiples of its inverse.
SCORE_STEPS = 1 << 16


class Judge(NamedTuple):
    """Trees that judge candidates, and the score that each kind must reach."""

    trees: Trees | None
    thresholds: tuple[float, ...]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def address(found: str) -> bool:
    """Whether a wide e-mail candidate can be an address: no mention, sentence or price."""
    return not FULL_STOP.search(found) and not MENTION.search(found) and bool(
        ENDING.search(re.split(r"[\s.)\]}]", found)[-1]))


def valid(kind: int, found: str) -> bool:
    """Whether a strict find's digits can be of its kind."""
    if kind == 0:
        return True
    if kind == 1:
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in re.findall("[0-9]+", found))
    digits = re.sub("[^0-9]", "", found)
    return (13 <= len(digits) <= 19 and luhn(digits)) if kind == 2 else 9 <= len(digits) <= 15


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the e-mail addresses, looking back from each @, in linear time."""
    free = 0
    for m in STRICT[0].finditer(text):
        start = free + len(text[free:m.start()].rstrip(LOCAL_PART))
        found = start < m.start()
        if found:
            yield start, m.end()
        free = m.end() if found else m.start() + 1


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of what the strict patterns find, by kind and start."""
    emails = [(0, *span) for span in addresses(text)] if "@" in text else []
    return emails + [(kind, *m.span()) for kind in (1, 2, 3) if SIGNS[kind].search(text)
                     for m in STRICT[kind].finditer(text) if valid(kind, m.group())]


def possible(kind: int, found: str) -> bool:
    """Whether a candidate of the wide patterns can be of its kind."""
    return address(found) if kind == 0 else valid(kind, found)


def before_full_stop(text: str, start: int, end: int) -> int:
    """Where an address ends if the next sentence was taken for a part of it."""
    stop = FULL_STOP.search(text, start, end)
    return stop.start() + 1 if stop and WIDE[0].fullmatch(text, start, stop.start() + 1) else end


def candidates(text: str) -> list[tuple[int, int, int]]:
    """What the wide patterns propose; spans of different kinds may overlap."""
    return [(kind, m.start(), m.end() if kind else before_full_stop(text, *m.span()))
            for kind, pattern in enumerate(WIDE) if SIGNS[kind].search(text)
            for m in pattern.finditer(text)]


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Form and context of a candidate, but not the signs that the strict patterns ask for."""
    found, before = text[start:end], text[max(0, start - CONTEXT_CHARS):start]
    groups = re.findall("[0-9]+", found)
    return [
        kind, end - start, sum(map(len, groups)), len(groups), max(map(len, groups), default=0),
        min(map(len, groups), default=0), len(set("".join(groups))), sum(map(str.isalpha, found)),
        found.count(" "), found.count("-"), found.count("/"), len(re.findall(r"[()\[\]{}]", found)),
        before[-1:].isalnum(), text[end:end + 1].isalnum(), before[-1:] in list("=\"'/_.:#"),
        sum(c.isdigit() for c in before), *(bool(cue.search(before)) for cue in CUES)]


class Taken:
    """The characters of a text that spans cover."""

    def __init__(self, text: str, spans: list[tuple]) -> None:
        self.flags = bytearray(len(text)) if spans else bytearray()
        for span in spans:
            self.add(span)

    def add(self, span: tuple) -> None:
        if len(self.flags) < span[2]:
            self.flags.extend(bytes(span[2] - len(self.flags)))
        self.flags[span[1]:span[2]] = b"\1" * (span[2] - span[1])

    def meets(self, span: tuple) -> bool:
        return self.flags.find(1, span[1], span[2]) >= 0


def learn(docs: DataFrame) -> Judge:
    """Fit the judge on the candidates of all documents.

    Strict finds are the positive examples, e-mail addresses also in disguise; candidates that
    cannot be of their kind are the negative ones.  The same find in the same surroundings counts once.
    A third of the finds sets each kind's threshold: the lowest score from which on the share of
    positives is LEAST_PRECISION.
    """

    def examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (text,) in rows:
            text = text.decode()
            strict = strict_spans(text)
            for span in strict:
                found = text[span[1]:span[2]]
                yield True, found, features(text, *span)
                if span[0] == 0:
                    at, dot = DISGUISES[len(found) % len(DISGUISES)]
                    hidden = found.replace("@", at).replace(".", dot)
                    before = text[max(0, span[1] - CONTEXT_CHARS):span[1]]
                    yield True, hidden, features(before + hidden + text[span[2]:span[2] + 1], 0,
                                                 len(before), len(before) + len(hidden))
            taken = Taken(text, strict)
            for span in candidates(text):
                if not taken.meets(span) and not possible(span[0], text[span[1]:span[2]]):
                    yield False, text[span[1]:span[2]], features(text, *span)

    found = map_rows(docs.select("text"), examples,
                     "positive boolean, found string, features array<double>")
    each = found.select("positive", F.xxhash64("found").alias("found"), "features").distinct()
    rows = keep(each.groupBy("features", (F.pmod("found", F.lit(3)) == 0).alias("check")).agg(
        F.count("*").alias("n"), F.count_if("positive").alias("ones")), "candidates")
    training = rows.where("NOT check")
    totals = training.agg(F.sum("n").alias("n"), F.sum("ones").alias("ones")).first()
    if not totals.n or totals.ones in (0, totals.n):
        return Judge(None, (np.inf,) * len(KINDS))
    trees = fit(training)

    @F.arrow_udf("long")
    def step(values: pa.Array) -> pa.Array:
        return pa.array((trees.probability(matrix(values)) * SCORE_STEPS).astype(np.int64) if len(values) else [],
                        pa.int64())

    reached = rows.where("check").groupBy(F.col("features")[0].alias("kind"), step("features").alias("step")).agg(
        F.sum("n").alias("n"), F.sum("ones").alias("ones")).toPandas().sort_values("step", ascending=False)
    thresholds = []
    for kind in range(len(KINDS)):
        own = reached[reached["kind"] == kind]
        good = own["step"][own["ones"].cumsum() >= LEAST_PRECISION * own["n"].cumsum()]
        thresholds.append(good.min() / SCORE_STEPS if len(good) else np.inf)
    return Judge(trees, tuple(max(0.5, float(t)) for t in thresholds))


def find(text: str, judge: Judge) -> list[tuple[int, int, int]]:
    """All spans to redact: the strict ones, then what the judge adds beside them."""
    spans = strict_spans(text)
    taken = Taken(text, spans)
    more = [s for s in candidates(text)
            if not taken.meets(s) and possible(s[0], text[s[1]:s[2]])] if judge.trees else []
    if more:
        scores = judge.trees.probability(np.array([features(text, *s) for s in more], float))
        for i in np.argsort(-scores, kind="stable"):
            if scores[i] >= judge.thresholds[more[i][0]] and not taken.meets(more[i]):
                spans.append(more[i])
                taken.add(more[i])
    return sorted(spans)


def spans(judge: Judge) -> Column:
    """Personal data in ``text``: structs of kind, start and end (in characters) and strict.

    Spans come by kind and start.  NULL and empty texts have none.
    """

    def search(text: bytes) -> list[dict]:
        text = text.decode()
        strict = set(strict_spans(text))
        return [{"kind": KINDS[s[0]], "start": s[1], "end": s[2], "strict": s in strict}
                for s in find(text, judge)]

    return text_column(search, "array<struct<kind: string, start: long, end: long, strict: boolean>>")


def redact(docs: DataFrame, judge: Judge) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; NULL texts stay NULL.

    Of overlapping spans, the one that starts first, and then the longest, names the kind.
    """

    def clean(text: bytes) -> str:
        text, out, at = text.decode(), [], 0
        for kind, start, end in sorted(find(text, judge), key=lambda s: (s[1], -s[2])):
            if start >= at:
                out += [text[at:start], f"[{KINDS[kind].upper()}]"]
            at = max(at, end)
        return "".join([*out, text[at:]])

    return docs.withColumn("text", F.when(F.col("text").isNotNull(), text_column(clean, "string")))


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in a folder's documents: counts and digests of the strict finds, all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", spans(learn(docs)).alias("spans"))
    strict = F.filter("spans", lambda s: s["strict"])

    def written(values: Column) -> Column:
        return F.array_join(F.transform(
            values, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(strict), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
