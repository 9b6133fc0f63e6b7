"""Benchmark passages in a corpus, found by winnowing.

Every run of GRAM words has a hash, and of all such hashes in a stretch of SPAN
words the least is kept as a fingerprint. Two texts that share SPAN words in a
row share that stretch's fingerprint, so a join on fingerprints misses none of
them. Each match is then extended word by word to see how far the texts agree.
Items shorter than SPAN words have a single hash of their own, which is looked
up at every place of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.llm.textarrays import mix, slices, span_hashes, words
from cardwright.session import cut_lineage

GRAM = 5
SPAN = 10
REACH = SPAN - GRAM
# Bits of the table that tells which hashes cannot be an item's (2 MB).
FILTER_BITS = 1 << 24
PAGE_BITS = 1 << 15
# Fingerprints of about 120 bytes each; more than these are joined by a shuffle.
BROADCAST_PRINTS = 200_000

PRINT = "struct<print:long,length:int,at:int,before:array<long>,after:array<long>>"
_STEPS = [np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64)) for k in range(SPAN)]

# Digits, letters and all bytes beyond ASCII make words; every other byte parts them.
_WORDS_ONLY = np.full(256, 0x20, dtype=np.uint8)
for _part in (range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B), range(0x80, 0x100)):
    _WORDS_ONLY[list(_part)] = list(_part)


def _gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on."""
    n = max(0, len(codes) - size + 1)
    total = np.full(n, size, dtype=np.uint64)
    for k, step in enumerate(_STEPS[:size]):
        total += codes[k:k + n] * step
    return mix(total)


def _winnow(grams: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Places of the least hash in every stretch of SPAN words of one text."""
    if len(owner) < SPAN:
        return np.zeros(0, dtype=np.int64)
    stretches = np.lib.stride_tricks.sliding_window_view(grams, REACH + 1)
    least = np.arange(len(stretches)) + stretches.argmin(axis=1)
    return np.unique(least[owner[:len(stretches)] == owner[SPAN - 1:]])


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values))


def _prints(texts: pa.Array, lengths: list[int], keep: np.ndarray | None) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
    """Word counts and fingerprints of runs of texts.

    ``lengths`` are those of short items, whose hashes are taken at every place;
    None takes the hash of each text that is itself that short. ``keep`` is the
    bit table of hashes worth returning.
    """
    for _, _, raw, offsets in slices(texts):
        raw = _WORDS_ONLY[raw]
        first, last, bounds = words(raw, offsets)
        codes = span_hashes(raw, first, last, fold=True)
        counts = np.diff(bounds)
        owner = np.repeat(np.arange(len(counts)), counts)
        grams = _gram_hashes(codes, GRAM)
        at = _winnow(grams, owner)
        found = [(at, grams[at], np.zeros(len(at), dtype=np.int32))]
        for size in range(1, SPAN) if lengths is None else lengths:
            whole = _gram_hashes(codes, size)
            if lengths is None:
                at = bounds[:-1][counts == size]
            else:
                at = np.flatnonzero(owner[:len(whole)] == owner[size - 1:]) if len(whole) else np.zeros(0, dtype=np.int64)
            found.append((at, whole[at], np.full(len(at), size, dtype=np.int32)))
        at, prints, size = (np.concatenate(x) for x in zip(*found))
        if keep is not None:
            bit = prints & np.uint64(FILTER_BITS - 1)
            some = (keep[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            at, prints, size = at[some], prints[some], size[some]
        order = np.argsort(at, kind="stable")
        at, prints, size = at[order], prints[order], size[order]
        text = owner[at] if len(at) else at
        around = []
        for places in (at[:, None] - np.arange(1, REACH + 1), at[:, None] + np.arange(GRAM, SPAN)):
            inside = (places >= bounds[text][:, None]) & (places < bounds[text + 1][:, None]) & (size == 0)[:, None]
            around.append(np.where(inside, codes[np.where(inside, places, 0)] if len(codes) else 0, 0).astype(np.uint64).view(np.int64))
        each = np.full(len(at), REACH)
        rows = pa.StructArray.from_arrays(
            [pa.array(prints.view(np.int64)), pa.array(size, pa.int32()), pa.array(at - bounds[text], pa.int32()),
             *[_lists(a.ravel(), each) for a in around]], names=["print", "length", "at", "before", "after"])
        yield counts, pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(text, minlength=len(counts)))), pa.int32()), rows)


def _scan(rows: DataFrame, key: str, text: str, lengths: list[int] | None = None, keep: np.ndarray | None = None) -> DataFrame:
    """key, n_words and prints (fingerprints in word order) of every row."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for counts, prints in _prints(batch.column(1), lengths, keep):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(counts)), pa.array(counts, pa.int64()), prints],
                                                 names=["key", "n_words", "prints"])
                done += len(counts)

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        task, f"key {kind}, n_words long, prints array<{PRINT}>")


def _agreeing(one: str, other: str) -> Column:
    """How many words agree before the first that differs; 0 stands for no word."""
    same = F.zip_with(one, other, lambda a, b: (a == b) & (a != 0))
    return (F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1).cast("int")


def _bit_table(prints: DataFrame) -> np.ndarray:
    """The bits of all hashes in ``prints``, as packed bytes of fixed size."""
    bit = F.col("print").bitwiseAND(F.lit(FILTER_BITS - 1))
    pages = (prints.groupBy(F.floor(bit / PAGE_BITS).alias("page"))
             .agg(F.bitmap_construct_agg(bit % PAGE_BITS).alias("bits")).collect())
    table = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for page in pages:
        at = page["page"] * (PAGE_BITS // 8)
        table[at:at + PAGE_BITS // 8] = np.frombuffer(page["bits"], dtype=np.uint8)
    return table


def overlaps(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
             item_text: str = "text") -> DataFrame:
    """What each document shares with the benchmark ``items``.

    A word is a run of digits, letters and non-ASCII characters, A-Z counting as
    a-z. A document shares an item if SPAN consecutive words of it occur there, or
    the whole item if that is shorter. Returns one row per row of ``docs``: key,
    n_words, n_hit (words inside such an occurrence) and items (keys of the shared
    items as sorted text). Null and wordless texts share nothing; equal rows are
    treated alike, and an item without key marks words but is not listed.
    """
    prints = cut_lineage(_scan(items, item_key, item_text).select(F.col("key").cast("string").alias("item"), F.inline("prints")), "benchmark")
    held = prints.groupBy("length").count().collect()
    scanned = cut_lineage(_scan(docs, key, text, [r["length"] for r in held if r["length"]], _bit_table(prints))
                          .withColumn("row", F.monotonically_increasing_id()), "overlaps")
    theirs = prints.select("item", "print", "length", F.col("before").alias("b"), F.col("after").alias("a"))
    if sum(r["count"] for r in held) <= BROADCAST_PRINTS:
        theirs = F.broadcast(theirs)
    met = scanned.select("row", F.inline("prints")).join(theirs, ["print", "length"])
    long = F.col("length") == 0
    start = F.when(long, F.col("at") - _agreeing("before", "b")).otherwise(F.col("at"))
    end = F.when(long, F.col("at") + GRAM + _agreeing("after", "a")).otherwise(F.col("at") + F.col("length"))
    spans = met.select("row", "item", start.alias("start"), end.alias("end"), "length").where((F.col("length") > 0) | (F.col("end") - F.col("start") >= SPAN))
    spans = cut_lineage(spans.drop("length").distinct(), "overlaps")
    hit = (spans.select("row", "start", "end").distinct().select("row", F.explode(F.sequence("start", F.col("end") - 1)).alias("at"))
           .distinct().groupBy("row").agg(F.count("*").alias("n_hit")))
    shared = spans.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return (scanned.select("row", F.col("key").alias(key), "n_words").join(hit, "row", "left").join(shared, "row", "left")
            .select(key, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def clean_documents(docs: DataFrame, items: DataFrame, most: float = 0.0, key: str = "doc_id", text: str = "text", **names: str) -> DataFrame:
    """The documents of which at most the share ``most`` of all words is benchmark text."""
    found = overlaps(docs, items, key, text, **names).where(F.col("n_hit") > most * F.col("n_words"))
    return docs.join(found.select(F.col(key).alias("__shared")).distinct(), F.col(key).eqNullSafe(F.col("__shared")), "left_anti")
