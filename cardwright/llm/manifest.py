"""A Merkle manifest of a table: one digest for the whole, and a proof per row.

Rows are leaves. Within a group they stand in key order, and every FANOUT
neighbours are hashed into their parent until one node is left; the groups' last
nodes are joined in the same way to the root. A row's proof holds its siblings on
the way up. Proofs are built by pointer jumping: every node starts with the
siblings that lead to its parent, and each self-join appends what the node ahead
knows, which doubles the distance covered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwright.session import cut_lineage

FANOUT = 3
# Digests this many, of 32 bytes each, are sent to all tasks; more are joined by a shuffle.
BROADCAST_DIGESTS = 500_000


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (bytes) of the values in turn, each as its length in bytes, a colon
    and its text, or - if null. No two lists of values give the same input."""
    texts = [v.cast("string") for v in values]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf digest leads to by the siblings of a proof."""
    return F.aggregate(steps, digest, lambda own, s: _digest(F.concat(_hex(s["before"]), _hex(own), _hex(s["after"]))))


def proof_digest(steps: Column) -> Column:
    """SHA-256 (hex) of all siblings in a proof, from the leaf upwards and left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(_hex(s["before"]), _hex(s["after"]))), ""), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each group g by ``order``: adds i (from 0) and n (rows of the group).

    Rows are sorted across tasks, and only each task's row counts are added up, so
    a group of any size is numbered in parallel.
    """
    rows = cut_lineage(rows.repartitionByRange("g", *order).sortWithinPartitions("g", *order)
                       .withColumn("at", F.monotonically_increasing_id()), "manifest").withColumn("part", F.shiftright("at", 33))
    group = Window.partitionBy("g")
    counts = rows.groupBy("g", "part").agg(F.min("at").alias("first"), F.count("*").alias("many"))
    counts = counts.select("g", "part", F.sum("many").over(group).alias("n"),
                           (F.sum("many").over(group.orderBy("part")) - F.col("many") - F.col("first")).alias("shift"))
    return rows.join(counts, ["g", "part"]).withColumn("i", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _siblings(kids: Column, own: Column) -> Column:
    """The digests on either side of node ``own`` among its parent's children."""
    def joined(side: Column) -> Column:
        return F.aggregate(side, F.lit(b""), lambda done, kid: F.concat(done, kid["digest"]))

    return F.struct(joined(F.filter(kids, lambda k: k["i"] < own)).alias("before"), joined(F.filter(kids, lambda k: k["i"] > own)).alias("after"))


def _few(nodes: DataFrame, digests: int) -> DataFrame:
    return F.broadcast(nodes) if nodes.count() * digests <= BROADCAST_DIGESTS else nodes


def _jump(nodes: DataFrame, ahead: DataFrame, reach: int) -> DataFrame:
    """Append to each node's steps those of its ancestor ``reach`` levels up."""
    ahead = _few(ahead.select(F.col("g").alias("ag"), F.col("level").alias("al"), F.col("i").alias("ai"), F.col("steps").alias("more")), 2 * reach)
    up = F.expr(f"i div {FANOUT ** reach}L")
    joined = nodes.join(ahead, (F.col("g") == F.col("ag")) & (F.col("level") + reach == F.col("al")) & (up == F.col("ai")), "left")
    return joined.withColumn("steps", F.when(F.col("more").isNull(), F.col("steps")).otherwise(F.concat("steps", "more"))).drop("ag", "al", "ai", "more")


def _grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` has g, i, n, digest. Returns them with their steps to the top of
    their group, and the tops (g, digest)."""
    nodes, runs = leaves.select("g", "i", "n", "digest"), []
    tops = [nodes.where("n = 1").select("g", "digest")]
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        run = (nodes.where("n > 1").groupBy("g", F.expr(f"i div {FANOUT}").alias("up"))
               .agg(F.array_sort(F.collect_list(F.struct("i", "digest"))).alias("kids"), F.ceil(F.first("n") / FANOUT).alias("n")))
        runs.append(cut_lineage(run, "manifest"))
        digest = _digest(F.array_join(F.transform("kids", lambda k: _hex(k["digest"])), ""))
        nodes = runs[-1].select("g", F.col("up").alias("i"), "n", digest.alias("digest"))
        tops.append(nodes.where("n = 1").select("g", "digest"))
        most = -(-most // FANOUT)
    tops = cut_lineage(reduce(DataFrame.unionByName, tops), "manifest")
    if not runs:
        return leaves.withColumn("steps", F.array().cast("array<struct<before:binary,after:binary>>")), tops
    first = runs[0].select(F.col("g").alias("rg"), "up", "kids")
    lower = (leaves.join(first, (F.col("g") == F.col("rg")) & (F.expr(f"i div {FANOUT}") == F.col("up")), "left").withColumn("level", F.lit(0))
             .withColumn("steps", F.when(F.col("kids").isNull(), F.array()).otherwise(F.array(_siblings(F.col("kids"), F.col("i"))))).drop("rg", "up", "kids"))
    above = [r.select("g", F.lit(k).alias("level"), "kids", F.explode("kids").alias("kid"))
             .select("g", "level", F.col("kid.i").alias("i"), F.array(_siblings(F.col("kids"), F.col("kid.i"))).alias("steps"))
             for k, r in enumerate(runs) if k]
    reach = 1
    while reach < len(runs):
        ahead = cut_lineage(reduce(DataFrame.unionByName, above), "manifest")
        lower = _jump(lower, ahead.where(F.col("level") == reach), reach)
        above = [_jump(ahead.where(F.col("level") % (2 * reach) == 0), ahead, reach)]
        reach *= 2
    return lower.drop("level"), tops


def build_manifest(rows: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source") -> DataFrame:
    """Leaf, subroot (its group's digest), root (all hex) and proof of every row.

    A leaf covers ``columns``. Leaves stand by key, then by digest, so repeated
    rows have neighbouring leaves; groups stand in the byte order of their text,
    null first. ``steps`` is the proof, for fold and proof_digest. An empty table
    has an empty manifest.
    """
    own = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = cut_lineage(rows.select(own.alias("g"), F.col(key).alias("key"), leaf_digest(*map(F.col, columns)).alias("digest")), "manifest")
    leaves, tops = _grow(_placed(leaves, ["key", "digest"]))
    groups, top = _grow(_placed(tops.select(F.lit("").alias("g"), F.col("g").alias("name"), "digest"), ["name"]))
    root = top.select(F.hex("digest")).first()
    groups = _few(cut_lineage(groups.select("name", F.col("digest").alias("subroot"), F.col("steps").alias("last")), "manifest"), 32)
    return leaves.join(groups, F.col("g") == F.col("name")).select(
        F.col("key").alias(key), _hex(F.col("digest")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"),
        F.lit(root[0].lower() if root else None).cast("string").alias("root"), F.concat("steps", "last").alias("steps"))


def verify_rows(manifest: DataFrame, rows: DataFrame, columns: list[str], key: str = "doc_id") -> DataFrame:
    """Check the present ``rows`` against a manifest made earlier.

    Adds folded_root, to which the present row of that key leads by the old proof,
    and verified, whether that is the root. A key that is gone has a null
    folded_root and fails; of several present rows with one key the least digest counts.
    """
    now = rows.groupBy(F.col(key).alias("__now")).agg(F.min(leaf_digest(*map(F.col, columns))).alias("__leaf"))
    joined = manifest.join(now, F.col(key).eqNullSafe(F.col("__now")), "left")
    return (joined.withColumn("folded_root", _hex(fold(F.col("__leaf"), F.col("steps"))))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("__now", "__leaf"))
