"""Documents made up for the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, row string, value int, start int"


def prose(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    pick = random.Random(seed)
    parts = ["an", "be", "co", "da", "er", "fi", "go", "hu", "il", "ka"]
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    base = prose(1, 200)
    return {
        1: base, 2: base, 3: base.replace("an", "AN", 1), 4: base + " and one more",
        5: prose(2, 150), 6: prose(2, 150) + " " + prose(3, 150), 7: None, 8: "", 9: " \n\t ",
        10: "one two", 11: "One TWO", 12: prose(4, 30_000), 13: "x" * 70_000, 14: "né à 中文 \x00 …",
        15: "same line\n" * 40, 16: prose(5, 120)}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """One row for each text, one row repeated, and columns whose names operators use too."""
    rows = [(i, t, "xx" if i % 2 else None, "r", 1, 2) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
