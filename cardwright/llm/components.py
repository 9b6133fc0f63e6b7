"""Connected components of a link table, found with joins and aggregates.

Every round moves links towards the smallest id around them (first over larger
neighbours, then over smaller ones), until each node links to its component's
smallest id. Rounds grow with the logarithm of the longest chain, and each is
written to the shared checkpoint folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.session import cut_lineage


def _pull(links: DataFrame) -> DataFrame:
    """For each node ``u`` the smallest id among itself and its neighbours ``v``."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least, "u").withColumn("m", F.least("u", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has long columns a, b. Returns node, component_id for every
    linked node, the component named by its smallest node. Self links, repeats
    and nulls are ignored; without links the result is empty."""
    now = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                      .distinct(), "links")
    state = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _pull(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        pulled = _pull(large)
        small = (pulled.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(pulled.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        now = cut_lineage(small, "links")
    stars = now.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
    return stars.unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct())
