"""Walking a parent-pointer hierarchy of any depth with pointer jumping.

Each participant starts pointing at its parent. Every round joins the table
to itself so that each pointer jumps to its target's pointer, doubling the
distance covered, so a chain of length n resolves in about log2(n) rounds.
Chains that end at a NULL parent are 'ok', chains that end at a parent absent
from the snapshot are 'broken'. Every round resolves at least one node while
any pending node can reach an end, so the walk stops at the first round that
resolves none; the nodes still pending then lead into a loop: 'cycle'.

Each round's result is written as a table in the checkpoint folder, so the
lineage stays short however deep the hierarchy is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.session import cut_lineage


def single_parent(edges: DataFrame, id_col: str = "participant_id", parent_col: str = "parent_id") -> DataFrame:
    """One row per id; when an id has several parents the smallest non-NULL one counts."""
    return edges.groupBy(F.col(id_col).alias("id")).agg(F.min(parent_col).alias("parent"))


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Top ancestor of every node of a ``(id, parent)`` table.

    Returns ``id, root_id, depth, status`` with status 'ok', 'broken' or
    'cycle' (root and depth NULL for cycles).
    """
    ids = nodes.select(F.col("id").alias("pid"))
    start = (nodes.join(ids, nodes.parent == ids.pid, "left")
             .select("id",
                     F.when(F.col("parent").isNull() | F.col("pid").isNull(), F.col("id"))
                     .otherwise(F.col("parent")).alias("anc"),
                     F.when(F.col("parent").isNull() | F.col("pid").isNull(), F.lit(0))
                     .otherwise(F.lit(1)).cast("bigint").alias("dist"),
                     F.when(F.col("parent").isNull(), F.lit("ok"))
                     .when(F.col("pid").isNull(), F.lit("broken")).alias("status")))
    state = cut_lineage(start, "hierarchy")
    pending = state.where(F.col("status").isNull()).count()
    rounds = int(math.ceil(math.log2(max(pending, 1) + 1))) + 2
    for _ in range(rounds):
        if pending == 0:
            break
        nxt = state.select(F.col("id").alias("n_id"), F.col("anc").alias("n_anc"),
                           F.col("dist").alias("n_dist"), F.col("status").alias("n_status"))
        state = (state.join(nxt, (F.col("status").isNull()) & (F.col("anc") == F.col("n_id")), "left")
                 .select("id",
                         F.when(F.col("status").isNull(), F.col("n_anc")).otherwise(F.col("anc")).alias("anc"),
                         F.when(F.col("status").isNull(), F.col("dist") + F.col("n_dist"))
                         .otherwise(F.col("dist")).alias("dist"),
                         F.when(F.col("status").isNull(), F.col("n_status"))
                         .otherwise(F.col("status")).alias("status")))
        state = cut_lineage(state, "hierarchy")
        left = state.where(F.col("status").isNull()).count()
        # Distances along a chain are contiguous, so while any pending node
        # can reach an end, every round resolves at least one. A round that
        # resolves none leaves only nodes that lead into a cycle.
        if left == pending:
            break
        pending = left
    return state.select(
        F.col("id"),
        F.when(F.col("status").isNotNull(), F.col("anc")).alias("root_id"),
        F.when(F.col("status").isNotNull(), F.col("dist")).cast("int").alias("depth"),
        F.coalesce(F.col("status"), F.lit("cycle")).alias("status"),
    )
