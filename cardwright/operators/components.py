"""Groups of rows connected through shared values or links.

Links are pulled towards the smallest id around them, first over larger and then
over smaller neighbours, until every node links to the smallest id it can reach.
The number of rounds grows with the logarithm of the longest chain, and each
round is a table in the checkpoint folder.

One value or node may belong to a large share of all rows. Its smallest id comes
from an aggregate that is combined before the shuffle, and is sent to the rows
instead of gathering them (``with_least``), so no task receives a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.operators.skew import split_join
from cardwright.session import cut_lineage


def with_least(rows: DataFrame, key: str, value: str, least: str = "least", total: int | None = None) -> DataFrame:
    """Add the smallest ``value`` among the rows of each ``key``."""
    found = rows.groupBy(key).agg(F.min(value).alias(least), F.count(F.lit(1)).alias("_rows"))
    return split_join(rows, found, key, rows.count() if total is None else total)


def _pull(links: DataFrame, total: int) -> DataFrame:
    """For each link u, v the smallest id ``m`` among u and all its neighbours."""
    return with_least(links, "u", "v", "m", total).withColumn("m", F.least("u", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has long columns a and b. Returns node and component_id, the
    smallest node it is connected with, for every linked node. Self links, repeats
    and NULLs are ignored; without links the result is empty."""
    now = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                      .distinct(), "links")
    state = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _pull(both, 2 * seen[0]).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = cut_lineage(large.where("u != v").distinct(), "links")
        pulled = _pull(large, seen[0])
        small = (pulled.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(pulled.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        now = cut_lineage(small, "links")
    nodes = now.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
    return nodes.unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct())


def members_connected(members: DataFrame, member: str, value: str) -> DataFrame:
    """Components of members that share a value, directly or through others.

    ``members`` has one row per member (a long) and value it holds. Each value
    links its members to the smallest of them, so a value shared by n members
    gives n links, not n squared. Returns node and component_id; members that
    share nothing are left out.
    """
    held = cut_lineage(members.select(F.col(member).alias("a"), F.col(value).alias("value"))
                       .where("a is not null and value is not null").distinct(), "members")
    return connected_components(with_least(held, "value", "a", "b").select("a", "b"))
