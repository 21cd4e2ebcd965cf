"""Swapping a natural key for a surrogate key (left equi-join lookups)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_key(df: DataFrame, dim: DataFrame, natural: str, surrogate: str, *,
               dim_natural: str | None = None, broadcast: bool = False) -> DataFrame:
    """Add ``surrogate`` from ``dim`` where ``dim_natural`` equals ``df[natural]``.

    NULL matches a NULL member (null-safe equality, still planned as a hash
    join).  Rows without a match keep a NULL key; no row is multiplied as long
    as the dimension holds one row per natural key.  ``broadcast`` is for
    dimensions whose size is bounded by the rules themselves (calendar days,
    sale types); otherwise the planner picks the strategy at run time.
    """
    dim_natural = dim_natural or natural
    side = dim.select(F.col(dim_natural).alias("_nk"), F.col(surrogate))
    if broadcast:
        side = F.broadcast(side)
    joined = df.join(side, df[natural].eqNullSafe(side["_nk"]), "left")
    return joined.drop("_nk")
