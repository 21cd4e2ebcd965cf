"""Order-aware building blocks: first or last row per key, and dense numbering.

The star's rules depend on the order in which lines were delivered: the first
line of a part number describes the product, the last line of a business key
wins the upsert, and surrogate keys number members by first appearance.  Source
order is an explicit pair of columns, ``(src_file, line_no)``, so every rule is
deterministic and independent of partitioning.

All three blocks stay distributed:

- first/last row per key is one aggregation of ``min``/``max`` over a struct
  whose leading fields are the order columns.  Spark combines partially on the
  map side, so a key holding a third of all rows still ships one row per task.
- numbering sorts nothing globally.  Rows are grouped into order blocks of
  bounded size, each block is numbered on its own, and the running total of
  earlier blocks (a table with one row per block) is added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellstar.schemas import ORDER_COLUMNS
from sellstar.session import cut_lineage

# Lines per numbering block.  A block is numbered by one task, so this bounds
# the rows any task sorts; the offset table has one row per block.
BLOCK_LINES = 1 << 17


def _pick(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
          order: Sequence[str], agg) -> DataFrame:
    payload = [c for c in cols if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    out = df.groupBy(*keys).agg(agg(packed).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in (*order, *payload)])


def first_row_per_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                      order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """The whole first row (by ``order``) of each key, NULLs included.

    Keys compare exactly and NULL keys form one group.  The result holds the
    keys, the order columns of the chosen row, and ``cols``.
    """
    return _pick(df, keys, cols, order, F.min)


def last_row_per_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                     order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """The whole last row (by ``order``) of each key; see ``first_row_per_key``."""
    return _pick(df, keys, cols, order, F.max)


def number_by_order(df: DataFrame, name: str, *, start: Column | int = 1,
                    block: Sequence[Column] | None = None,
                    within: Sequence[str] | None = None,
                    block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add ``name`` = start, start + 1, ... in order, without gaps.

    By default rows are ordered by ``(src_file, line_no)``, which must be
    unique; blocks are ``(src_file, line_no div block_lines)``.  A caller with
    another order passes ``block`` (coarse, ordered block columns whose blocks
    are each small enough for one task) and ``within`` (the order inside a
    block).  ``start`` may be a column, for example a stored maximum + 1
    joined onto every row.

    Rows are shuffled once, by block, and numbered within their block; the
    numbered rows are materialised in the checkpoint folder, so the input is
    computed once.  The block sizes (one row per block) are summed into
    offsets and joined back.
    """
    if block is None:
        block = [F.col("src_file"),
                 F.expr(f"line_no div {int(block_lines)}")]
        within = ["line_no"] if within is None else list(within)
    elif within is None:
        raise ValueError("within is required when block is given")
    block_names = [f"_blk{i}" for i in range(len(block))]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(block, block_names)])

    in_block = Window.partitionBy(*block_names).orderBy(*within)
    ranked = cut_lineage(tagged.withColumn("_rn", F.row_number().over(in_block)))
    sizes = ranked.groupBy(*block_names).agg(F.max("_rn").alias("_size"))
    earlier = Window.orderBy(*block_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*block_names,
                           F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))

    start_col = F.lit(start) if isinstance(start, int) else start
    numbered = (ranked.join(offsets, block_names)
                .withColumn(name, start_col + F.col("_offset") + F.col("_rn") - F.lit(1)))
    return numbered.drop(*block_names, "_offset", "_rn")
