"""Groups of documents that share most of their word n-grams, found exactly.

Documents with equal n-gram sets are one class. Similar classes are put into
groups by the smallest hash of their sets, and a matrix of (n-gram, group) pairs
tells which groups can hold a partner of a document: only groups that share one
of its rarest n-grams are looked at, a group is opened only if the union of its
n-grams covers enough of the document, and only then are sets compared. No
pair of documents is written out unless it is a verified link.

How rare an n-gram is comes from a counting sketch over all texts, of fixed
size. It only decides in which order n-grams are tried, never what links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwright.llm.blocks import link_sets, map_runs
from cardwright.llm.components import connected_components
from cardwright.llm.textarrays import mix, slices, word_shingles
from cardwright.session import bound_batches, cut_lineage

SKETCH_BITS = 21
# Slots of the sketch that travel in one row (4 bytes each).
PART_SLOTS = 1 << 13
GROUP_ROWS = 1024
# A group is opened for about so many visiting documents at a time.
VISITORS = 4096
# So many of their rarest n-grams must two similar sets share (fewer if they are tiny).
SHARED = 4
# Ids of documents to read again, and shared n-grams, are broadcast up to this many (16 bytes each).
BROADCAST_IDS = 1_000_000


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, _, raw, offsets in slices(column):
        yield from word_shingles(raw, offsets, size)


def _class_of(codes: np.ndarray) -> int:
    """Fingerprint of a set of hashes."""
    return int((mix(codes).sum(dtype=np.uint64) + np.uint64(len(codes))).astype(np.int64)) if len(codes) else 0


def _sketches(docs: DataFrame, size: int, text: str) -> DataFrame:
    """part, counts: how often the documents of each task use the slots of a part of the sketch."""
    shift = np.uint64(64 - SKETCH_BITS)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, dtype=np.int32)
        for batch in batches:
            for codes in _sets(batch.column(0), size):
                np.add.at(counts, (codes >> shift).astype(np.int64), np.int32(1))
        for part, own in enumerate(counts.reshape(-1, PART_SLOTS)):
            if own.any():
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([own.tobytes()], pa.binary())], names=["part", "counts"])

    return docs.select(text).mapInArrow(task, "part int, counts binary")


def rarity(docs: DataFrame, size: int, text: str = "text") -> np.ndarray:
    """Level of each sketch slot, rising with the number of documents that use it (one byte each)."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total.setdefault(part, np.zeros(PART_SLOTS, dtype=np.int32))
                total[part] += np.frombuffer(counts.as_buffer(), dtype=np.int32)
        levels = [(4 * np.log2(n + np.float32(1))).astype(np.uint8).tobytes() for n in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(levels, pa.binary())], names=["part", "levels"])

    # Tasks send their counts in small rows, and each part is summed by itself.
    bound_batches(docs.sparkSession)
    found = _sketches(docs, size, text).repartition("part").mapInArrow(task, "part int, levels binary").collect()
    levels = np.zeros(((1 << SKETCH_BITS) // PART_SLOTS, PART_SLOTS), dtype=np.uint8)
    for part, own in found:
        levels[part] = np.frombuffer(own, dtype=np.uint8)
    return levels.ravel()


def _signatures(docs: DataFrame, size: int, percent: int, levels, text: str, key: str) -> DataFrame:
    """key, n, class, least hash and the rarest n-grams: of those, a set that
    overlaps enough shares at least SHARED, or as many as its overlap has."""
    shift = np.uint64(64 - SKETCH_BITS)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = levels.value
        for batch in batches:
            n, kinds, least, rare = [], [], [], []
            for codes in _sets(batch.column(1), size):
                n.append(len(codes))
                kinds.append(_class_of(codes))
                least.append(int(codes[:1].astype(np.int64)[0]) if len(codes) else 0)
                overlap = -(-percent * len(codes) // 100)
                most = len(codes) - overlap + min(SHARED, overlap)
                order = np.argsort(level[(codes >> shift).astype(np.int64)], kind="stable")[:most]
                rare.append(codes[order].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(kinds, pa.int64()), pa.array(least, pa.int64()),
                 pa.array(rare, pa.list_(pa.int64()))], names=["key", "n", "class", "least", "rare"])

    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .mapInArrow(task, "key long, n long, class long, least long, rare array<long>"))


def _placed_texts(docs: DataFrame, places: DataFrame, text: str, key: str) -> DataFrame:
    """The text of every key in ``places``, with that row's other columns.

    Texts travel instead of their n-gram sets, as they take less room.
    """
    few = places.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return texts.join(F.broadcast(places) if few else places, "key").drop("key")


def _open_groups(size: int, percent: int):
    """Links within a group and with its visitors, as few as connect the same classes."""

    def work(run: pa.Table) -> pa.Table | None:
        side, kinds = run["side"].to_numpy(), run["class"].to_numpy()
        sets = list(_sets(run["text"], size))
        # A repeated key may bring a text of another class.
        own = np.array([_class_of(s) for s in sets]) == kinds
        held = np.flatnonzero(own & (side == 0))
        asked = np.flatnonzero(own) if run["turn"][0].as_py() == 0 else np.flatnonzero(own & (side == 1))
        return link_sets(kinds, sets, held, asked, percent)

    return work


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Components of documents linked by n-gram similarity.

    Words are runs of characters other than space and tab to carriage return,
    with A-Z as a-z. A document's set holds its distinct sequences of ``size``
    words; with fewer words, the whole sequence. Two documents link when their
    sets' intersection has at least ``percent`` percent of the union's size.

    Returns key, n_shingles, component_id (the smallest key reachable by links)
    and class (equal for equal sets), one row per row of ``docs``. Documents
    without words link with nothing. A null key keeps its row, and has a
    component only through documents with keys.
    """
    spark = docs.sparkSession
    levels = spark.sparkContext.broadcast(rarity(docs, size, text))
    signed = cut_lineage(_signatures(docs, size, percent, levels, text, key), "ngrams")
    classes = cut_lineage(signed.where("n > 0").groupBy("class").agg(
        F.min("key").alias("key"), F.first("n").alias("n"), F.first("least").alias("least"), F.first("rare").alias("rare")), "ngrams")

    # Rare n-grams that more than one class has; a class needs enough of them to have a partner.
    need = F.least(F.lit(SHARED), F.ceil(F.col("n") * percent / 100)).cast("int").alias("need")
    held = classes.where("key is not null").select("class", F.explode("rare").alias("gram"))
    shared = cut_lineage(held.groupBy("gram").agg(F.count("*").alias("users")).where("users > 1").select("gram"), "ngrams")
    few = shared.count() <= BROADCAST_IDS
    cells = cut_lineage(held.join(F.broadcast(shared) if few else shared, "gram", "left_semi"), "ngrams")
    members = (cells.groupBy("class").count().join(classes.select("class", "key", "n", "least", need), "class")
               .where("count >= need").drop("count"))
    members = cut_lineage(members, "ngrams")
    crowd = members.groupBy("least").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
    members = cut_lineage(members.join(crowd, "least").withColumn("group", F.xxhash64("least", F.pmod("class", "parts"))).drop("parts"), "ngrams")

    # The matrix: one cell per n-gram and group, and the groups it brings together.
    ranges = members.groupBy("group").agg(F.min("n").alias("small"), F.max("n").alias("large"), F.min("need").alias("need"), F.count("*").alias("rows"))
    matrix = (cells.join(members.select("class", "group"), "class").groupBy("gram", "group").agg(F.count("*").alias("users"))
              .join(ranges.drop("rows"), "group"))
    matrix = cut_lineage(matrix, "ngrams")
    a, b = matrix.alias("a"), matrix.alias("b")
    fits = (F.col("a.large") * 100 >= F.col("b.small") * percent) & (F.col("b.large") * 100 >= F.col("a.small") * percent)
    across = (a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.group") < F.col("b.group")) & fits)
              .groupBy(F.col("a.group").alias("low"), F.col("b.group").alias("high"))
              .agg(F.count("*").alias("shared"), F.min(F.least("a.need", "b.need")).alias("need")).where("shared >= need"))
    within = (matrix.where("users > 1").groupBy("group").agg(F.count("*").alias("shared"), F.min("need").alias("need")).where("shared >= need")
              .select(F.col("group").alias("low"), F.col("group").alias("high")))
    across = cut_lineage(across.select("low", "high").unionByName(within), "ngrams")
    # The smaller group of a pair visits the larger one, which stays where it is.
    rows = ranges.select("group", "rows")
    sized = (across.join(rows.select(F.col("group").alias("low"), F.col("rows").alias("a")), "low")
             .join(rows.select(F.col("group").alias("high"), F.col("rows").alias("b")), "high"))
    host = F.when(F.col("a") >= F.col("b"), F.col("low")).otherwise(F.col("high")).alias("host")
    guest = F.when(F.col("a") >= F.col("b"), F.col("high")).otherwise(F.col("low")).alias("group")
    queue = Window.partitionBy("host").orderBy("side", "group")
    visits = (sized.select(host, guest, (F.col("low") != F.col("high")).cast("int").alias("side"), F.least("a", "b").alias("rows"))
              .withColumn("turn", F.floor(F.sum(F.when(F.col("side") == 1, F.col("rows")).otherwise(0)).over(queue) / VISITORS)))
    at_home = visits.select("host", "turn").distinct().select("host", "turn", F.lit(0).alias("side"), F.col("host").alias("group"))
    sides = cut_lineage(at_home.unionByName(visits.where("side = 1").select("host", "turn", "side", "group")), "ngrams")
    places = cut_lineage(members.select("key", "class", "group").join(sides, "group").drop("group"), "ngrams")
    opened = _placed_texts(docs, places, text, key)
    links = map_runs(opened, ["host", "turn"], _open_groups(size, percent), "a long, b long")
    joined = connected_components(links).withColumnRenamed("component_id", "root").withColumnRenamed("node", "class")

    roots = classes.select("class", "key").join(joined, "class", "left").withColumn("root", F.coalesce("root", "class"))
    named = cut_lineage(roots.join(roots.groupBy("root").agg(F.min("key").alias("component_id")), "root").select("class", "component_id"), "ngrams")
    return (signed.select("key", "n", "class").join(named, "class", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"), "class"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Drop every document but the one with the smallest key of each component."""
    found = similar_documents(docs, size, percent, text, key)
    gone = cut_lineage(found.where(F.col(key) != F.col("component_id")).select(key).distinct(), "ngrams")
    return docs.join(gone, key, "left_anti").select(docs.columns)
