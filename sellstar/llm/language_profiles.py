"""Language identification by comparing the ranks of frequent letter sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellstar.llm.words import LOWER, TALLY, Tally, map_rows, remainder, summed, text_column

PROFILE_GRAMS = 400
UNKNOWN = "und"
HELD_OUT_OF = 5
#: Below this score a text's most frequent sequences hardly occur in any profile.
LEAST_SCORE = 0.15

#: Sequences of a language that wait to be counted; each task holds so many for every language.
MERGED_GRAMS = 1 << 20

#: ASCII letters in lower case, bytes beyond ASCII as they are, the rest a space.
LETTERS = np.array([c if c >= 128 or chr(c).isalpha() else 32 for c in LOWER.tolist()], np.uint32)


class Profiles(NamedTuple):
    """Sequences in ascending order, and their rank in each language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def grams(text: bytes) -> np.ndarray:
    """All sequences of one to three bytes, spaces in a row read as one; none without letters."""
    data = LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)]
    space = data == 32
    data = data[~(space & np.r_[False, space[:-1]])]
    if len(data) < 2:
        return data[:0]
    two = data[:-1] << np.uint32(8) | data[1:]
    return np.concatenate([data[data != 32], two, two[:-1] << np.uint32(8) | data[2:]])


def has_letter(text: bytes) -> bool:
    return text.lower() != text.upper() or any(map(str.isalpha, text.decode()))


def ranked(found: np.ndarray, size: int) -> np.ndarray:
    """The most frequent sequences, most frequent first, ties by value."""
    values, counts = np.unique(found, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:size]]


def learn(docs: DataFrame, size: int = PROFILE_GRAMS) -> Profiles:
    """Profiles of the languages in ``lang``, from all rows where it and the text are known.

    Counts are summed inside each task before they are shuffled.  What reaches the driver is
    ``size`` rows for each language.
    """

    def counts(batches: Iterator[list[tuple]]) -> Iterator[tuple]:
        tallies: dict[str, Tally] = defaultdict(lambda: Tally(merge_at=MERGED_GRAMS))
        for batch in batches:
            for lang, text in batch:
                for row in tallies[lang].add(grams(text)):
                    yield lang, *row
        for lang, tally in tallies.items():
            for row in tally.rows():
                yield lang, *row

    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    total = summed(map_rows(known, counts, f"lang string, {TALLY}", batch_rows=20,
                            whole_task=True), "lang")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "value")
    top = (total.withColumn("place", F.row_number().over(order))
           .where(F.col("place") <= size).collect())
    languages = sorted({row.lang for row in top})
    values = np.array(sorted({row.value for row in top}), np.uint32)
    ranks = np.full((len(values), len(languages)), size, np.int32)
    for row in top:
        ranks[np.searchsorted(values, row.value), languages.index(row.lang)] = row.place - 1
    return Profiles(languages, values, ranks)


def distances(text: bytes, profiles: Profiles, size: int) -> np.ndarray:
    """Out-of-place distance to each language, as a share of the largest possible one."""
    own = ranked(grams(text), size)
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    known = profiles.grams[at] == own
    ranks = np.where(known[:, None], profiles.ranks[at], size)
    apart = np.where(ranks == size, size, np.abs(ranks - np.arange(len(own))[:, None]))
    return apart.sum(axis=0) / (size * len(own))


def identify(docs: DataFrame, profiles: Profiles, size: int = PROFILE_GRAMS) -> DataFrame:
    """Add lang_pred and lang_score (0 to 1) to ``docs``.

    The score is one minus the distance to the nearest profile; ties go to the language that
    comes first in the alphabet.  A text that is NULL or has no letter is ``und`` with score 0,
    and so is every text if there is nothing to learn from.  Columns of these two names are
    replaced, all others stay.
    """

    def predict(text: bytes) -> dict:
        if not profiles.languages or not has_letter(text):
            return {"lang": UNKNOWN, "score": 0.0}
        apart = distances(text, profiles, size)
        best = int(np.argmin(apart))
        return {"lang": profiles.languages[best], "score": float(1 - apart[best])}

    found = text_column(predict, "lang string, score double")
    return (docs.withColumn("lang_pred", found)
            .withColumn("lang_score", F.col("lang_pred.score"))
            .withColumn("lang_pred", F.col("lang_pred.lang")))


def documents_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of a folder's documents from profiles of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = remainder(F.col("doc_id"), HELD_OUT_OF) == 0
    profiles = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
