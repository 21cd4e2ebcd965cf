"""DuckDB statements of what the batch jobs compute, used to check them.

Each ``<name>.sql`` file beside this module states one job's result in plain
SQL over the tables as named in a folder (``mon_feed``, ``star_fact``, ...).
``{name}`` inside a file stands for another statement of this folder, and
``{na}`` and ``{num}`` for the missing-value tokens and the decimal-number
pattern, so the rules are written once.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from sellstar import schemas as S
from sellstar.functions.cleaning import DECIMAL_PATTERN

_HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def names() -> list[str]:
    """Names of all statements."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


@cache
def statement(name: str) -> str:
    """The complete statement ``name``, with every placeholder filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    na = ", ".join("'" + t.replace("'", "''") + "'" for t in S.NA_TOKENS)

    def fill(match: re.Match) -> str:
        key = match.group(1)
        if key == "na":
            return na
        if key == "num":
            return DECIMAL_PATTERN.strip("^$")
        return statement(key)

    return _PLACEHOLDER.sub(fill, text)
