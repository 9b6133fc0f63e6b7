"""Choosing documents so that sources meet target sizes.

Each document has a pseudo-random hash. A source takes all documents whose hash
lies below a threshold, and the threshold is found from histograms: sizes
summed by hash bucket show the bucket in which the budget runs out, and only
that bucket is summed again at a finer grain. Nothing is sorted, and a source
holding a third of all rows costs as little as any other. A budget above a
source's size takes everything once and a part of it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwright.session import cut_lineage

# Hash digits by level: each level splits the boundary bucket into 2^12 parts.
DIGIT_BITS = 12
LEVELS = 5


def word_count(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float) -> DataFrame:
    """Target size of every source. ``sizes`` has source, source_size.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times the total size by weight. No target exceeds ``most_repeats``
    times its source; what is cut off goes to the others by weight. Sources fill
    up in the order of limit / weight, so running sums over that order tell which
    ones are full. The table has one row per source.
    """
    place = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(place) - 1) % len(weights) + 1).cast("int"))
    limit = F.lit(float(most_repeats)) * F.col("source_size")
    filling = Window.orderBy("fills", F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy())
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    ordered = (sizes.withColumn("weight", weight).withColumn("limit", limit)
               .withColumn("fills", F.col("limit") / F.col("weight")).withColumn("level", level)
               .withColumn("full", F.col("fills") <= F.col("level")))
    # The first source that does not fill sets the level for all after it.
    common = F.min(F.when(~F.col("full"), F.struct("fills", F.col("source").isNull(), "source", "level"))).over(Window.partitionBy())
    return ordered.select("source", "source_size", F.when(F.col("full"), F.col("limit"))
                          .otherwise(F.col("weight") * common["level"]).alias("target"))


def _digit(level: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - DIGIT_BITS * (level + 1)).bitwiseAND((1 << DIGIT_BITS) - 1)


def _hash(key: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"), F.lit("mix"))


def source_thresholds(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most_repeats: float = 2.0,
                      source: str = "source", size: str = "size", key: str = "doc_id") -> DataFrame:
    """One row per source: source_size, target, whole passes over it, and the hash
    below which documents are taken once more. Null sources form one source."""
    rows = cut_lineage(docs.select(F.col(source).alias("source"), F.col(size).alias("size"), _hash(key).alias("hash")), "mix")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    goal = cut_lineage(targets(sizes, weights, share, most_repeats), "mix")
    # Whole passes over the source, then the part that a threshold has to cut out.
    edge = goal.select("source", "source_size", "target",
                       F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int").alias("passes"))
    edge = edge.withColumn("left", F.col("target") - F.col("passes") * F.col("source_size")).withColumn("prefix", F.array().cast("array<long>"))
    for level in range(LEVELS):
        inside = _in_bucket(rows, edge, level)
        sums = inside.groupBy("source", _digit(level).alias("digit")).agg(F.sum("size").alias("words"))
        upto = Window.partitionBy("source").orderBy("digit")
        running = sums.withColumn("upto", F.sum("words").over(upto))
        # The bucket in which the budget runs out; the last level rounds to the nearer side.
        reached = F.col("upto") if level < LEVELS - 1 else F.col("upto") - F.col("words") / 2
        cut = (running.join(edge.select(F.col("source").alias("s"), "left"), F.col("source").eqNullSafe(F.col("s")))
               .where(reached > F.col("left")).groupBy("source").agg(F.min(F.struct("digit", (F.col("upto") - F.col("words")).alias("below"))).alias("cut"))
               .select(F.col("source").alias("s"), "cut"))
        edge = cut_lineage(edge.join(cut, F.col("source").eqNullSafe(F.col("s")), "left")
                           .withColumn("left", F.col("left") - F.coalesce("cut.below", F.lit(0)))
                           .withColumn("prefix", F.concat("prefix", F.array(F.coalesce("cut.digit", F.lit(1 << DIGIT_BITS)))))
                           .drop("s", "cut"), "mix")
    return edge.select("source", "source_size", "target", "passes", "prefix")


def take_copies(docs: DataFrame, thresholds: DataFrame, source: str = "source", key: str = "doc_id") -> DataFrame:
    """Add source_size, target and copies (how often the mix takes the row) to ``docs``.

    Documents meet only the small threshold table, so they are neither sorted nor moved."""
    edge = thresholds.withColumnRenamed("source", "__source").withColumnRenamed("prefix", "__prefix").withColumnRenamed("passes", "__passes")
    plain = docs.drop("source_size", "target", "copies").withColumn("hash", _hash(key))
    digits = F.array(*[_digit(k) for k in range(LEVELS)])
    return (plain.join(edge, F.col(source).eqNullSafe(F.col("__source")))
            .withColumn("copies", F.col("__passes") + (digits < F.col("__prefix")).cast("int"))
            .drop("__source", "__prefix", "__passes", "hash"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most_repeats: float = 2.0,
                text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """How often the mix takes each document, so that sources come near their targets.

    Returns the key, source, size (words; null text: 0), source_size, target and
    copies. Whole documents are taken; each source ends within half a document
    of its target. Rows with equal keys are taken alike.
    """
    sized = cut_lineage(docs.select(key, source, word_count(F.col(text)).alias("size")), "mix")
    return take_copies(sized, source_thresholds(sized, weights, share, most_repeats, source, "size", key), source, key)


def _in_bucket(rows: DataFrame, edge: DataFrame, level: int) -> DataFrame:
    """Rows whose first ``level`` hash digits are those of their source's boundary bucket."""
    if not level:
        return rows
    digits = F.array(*[_digit(k) for k in range(level)])
    match = F.col("source").eqNullSafe(F.col("s")) & (digits == F.col("prefix"))
    return rows.join(edge.select(F.col("source").alias("s"), "prefix"), match, "left_semi")
