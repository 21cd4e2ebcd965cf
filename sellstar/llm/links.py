"""Select documents by id, join them to groups, and group linked documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellstar.session import keep

#: Ids are first compared by slot.  There are so many slots, a bit for each and 64 in a row, so they
#: can be broadcast whatever the number of ids; only rows in those slots are shuffled and compared.
SLOTS = 1 << 19
#: Groups with more rows are spread over tasks when rows are joined to them.
HOT_ROWS = 2000


def slot(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(SLOTS)).cast("int")


def near(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose slot is (``left_semi``) or is not (``left_anti``) that of an id."""
    slots = F.broadcast(ids.select(slot(F.col("doc_id")).alias("id_slot")).groupBy(
        F.shiftright("id_slot", 6).alias("id_field")).agg(F.expr("bit_or(shiftleft(1L, id_slot & 63))").alias("id_bits")))
    own = slot(docs["doc_id"])
    return docs.join(slots, (F.shiftright(own, 6) == slots["id_field"])
                     & (F.getbit(slots["id_bits"], own.bitwiseAND(63)) == 1), how)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``ids``; rows without an id stay."""
    ids = ids.select("doc_id")
    return near(docs, ids, "left_anti").unionByName(
        near(docs, ids, "left_semi").join(ids, "doc_id", "left_anti").select(*docs.columns))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, by: str) -> DataFrame:
    """Inner join of rows to the one row of ``groups`` with their ``key``.

    ``groups`` has a column ``members``, the rows that have the key.  Rows of large groups are spread by
    the hash of column ``by`` over as many tasks as a shuffle has, each with its own copy of the group.
    Both frames are read more than once.
    """
    hot = groups.where(F.col("members") > HOT_ROWS)
    if hot.isEmpty():
        return rows.join(groups, key)
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = F.broadcast(hot.select(slot(F.col(key)).alias("key_slot")).distinct())
    here = slot(F.col(key)) == F.col("key_slot")
    parts = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    large = rows.join(slots, here, "left_semi").withColumn(
        "key_part", F.pmod(F.xxhash64(by), F.lit(spread)).cast("int")).join(
        groups.join(slots, here, "left_semi").withColumn("key_part", parts), [key, "key_part"]).drop("key_part")
    return rows.join(slots, here, "left_anti").join(groups, key).unionByName(large)


def components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns doc_id and component_id.

    ``edges`` has columns a and b.  Each round moves every node's larger neighbours, then its
    smaller ones, to the smallest neighbour, until all hang from the smallest id of their group.
    Groups are never gathered; the rounds grow with the logarithm of the longest path.
    """
    def pairs(frame: DataFrame, high: str, low: str) -> DataFrame:
        return frame.select(F.col(high).alias("high"), F.col(low).alias("low")).where("high <> low")

    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges, before = keep(edges.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("doc_id"), F.col("low").alias("component_id"))
        before = state
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select(
            "high", F.least("high", "least").alias("least"))
        larger = pairs(both.where("low > high").join(least, "high").select("low", "least"), "low", "least")
        larger = larger.unionByName(pairs(least, "high", "least")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = pairs(larger.join(least, "high").select("low", "least"), "low", "least")
        edges = keep(smaller.unionByName(pairs(least, "high", "least")).distinct(), "links")
