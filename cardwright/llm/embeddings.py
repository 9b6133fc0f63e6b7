"""Near-duplicate embeddings by spherical-cap filters.

Filters are random directions with structure: a vector is cut into two parts,
each part has a small code of random directions, and every pair of code words
is a filter. A vector belongs to all filters whose direction it exceeds by a
threshold; the code's structure lets them be listed without trying each one.
Vectors this similar nearly always share a filter, so only rows of one filter
are compared, exactly and in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.llm.blocks import BLOCK, BUCKET, HIGH, LOW, block_pairs, map_runs, spanning
from cardwright.llm.components import connected_components
from cardwright.session import cut_lineage

BLOCK_ROWS = 1024
# Filters that a vector belongs to, on average, and its nearest ones that always count.
FILTERS_EACH = 12
ALWAYS = 8


def usable(vector: Column) -> Column:
    """Neither null nor holding a null or non-finite component."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & whole, F.lit(False))


def _codes(dims: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20240701)
    half = dims // 2
    parts = draw.standard_normal((words, half)), draw.standard_normal((words, dims - half))
    return tuple(p / np.maximum(np.linalg.norm(p, axis=1, keepdims=True), 1e-9) * sqrt(0.5) for p in parts)


def decode(rows: np.ndarray, words: int) -> list[np.ndarray]:
    """Ids of all filters that each unit vector exceeds, and its ALWAYS nearest, sorted."""
    dims = rows.shape[1]
    if dims < 2:
        return [np.zeros(1, dtype=np.int64) for _ in rows]
    first, second = _codes(dims, words)
    a, b = rows[:, :dims // 2] @ first.T, rows[:, dims // 2:] @ second.T
    # Normal quantile of the share FILTERS_EACH / words^2, by its tail expansion.
    tail = sqrt(2 * log(words * words / FILTERS_EACH))
    least = (tail - log(tail * 2.5066) / tail) / sqrt(dims) if tail > 1 else 0.0
    best = b.max(axis=1)
    own, found = [], []
    for word in range(words):
        near = np.flatnonzero(a[:, word] + best >= least)  # no second word can lift the others over the cap
        row, other = np.nonzero(a[near, word, None] + b[near] >= least)
        own.append(near[row])
        found.append(word * words + other)
    few = min(ALWAYS, words)
    top_a, top_b = np.argsort(-a, axis=1)[:, :few], np.argsort(-b, axis=1)[:, :few]
    sums = np.take_along_axis(a, top_a, 1)[:, :, None] + np.take_along_axis(b, top_b, 1)[:, None, :]
    pick = np.argsort(-sums.reshape(len(rows), -1), axis=1)[:, :ALWAYS]
    nearest = np.take_along_axis(top_a, pick // few, 1) * words + np.take_along_axis(top_b, pick % few, 1)
    owner = np.concatenate([*own, np.repeat(np.arange(len(rows)), pick.shape[1])])
    ids = np.concatenate([*found, nearest.ravel()])
    pairs = np.unique(owner.astype(np.int64) * (words * words) + ids)
    return np.split(pairs % (words * words), np.searchsorted(pairs // (words * words), np.arange(1, len(rows))))


def _compare(least: float):
    """Links in two blocks of one filter. A pair that shares several filters
    counts in the smallest of them alone."""

    def work(run: pa.Table) -> pa.Table | None:
        ids, copies, block = run["id"].to_numpy(), run["copies"].to_numpy(), run[BLOCK].to_numpy()
        rows = np.stack([np.frombuffer(v, dtype=np.float64) for v in run["unit"].to_pylist()])
        close = rows @ rows.T >= least
        np.fill_diagonal(close, False)
        if run[LOW][0].as_py() != run[HIGH][0].as_py():
            close &= block[:, None] != block[None, :]
        if not close.any():
            return None
        here = run["filter"][0].as_py()
        lists = [np.asarray(f) for f in run["filters"].to_pylist()]
        earlier = [f[f < here] for f in lists]
        names, at = np.unique(np.concatenate(earlier), return_inverse=True)
        if len(names):
            has = np.zeros((len(ids), len(names)), dtype=np.float32)
            has[np.repeat(np.arange(len(ids)), [len(f) for f in earlier]), at] = 1
            close &= (has @ has.T) == 0
        counts = close @ copies
        some = np.flatnonzero(counts)
        left, right = np.nonzero(np.triu(close))
        a, b = spanning(len(ids), left.tolist(), right.tolist())
        return pa.table({"a": np.append(ids[some], ids[a]), "b": np.append(ids[some], ids[b]),
                         "n": np.append(counts[some], np.zeros(len(a), dtype=np.int64)).astype(np.int64)})

    return work


def near_vectors(vectors: DataFrame, least: float = 0.98, vector: str = "embedding", label: str = "label", key: str = "vec_id") -> DataFrame:
    """Components of vectors with equal labels and cosine of at least ``least``.

    Returns key, n_links (other vectors linked directly), component_id (the
    smallest key reachable) and kept (the key is that smallest). Vectors that
    are null, zero, of other length than their peers or hold null or non-finite
    components, and vectors without label, link with nothing. Equal vectors are
    compared once.
    """
    good = vectors.where(usable(F.col(vector)) & F.exists(vector, lambda x: x != 0) & F.col(label).isNotNull() & F.col(key).isNotNull())
    classes = cut_lineage(good.groupBy(F.col(label).alias("label"), F.col(vector).alias("v"))
                          .agg(F.min(key).alias("id"), F.count("*").alias("copies")), "vectors")
    words = min(256, max(8, ceil(sqrt(classes.count() / 32))))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column(1).to_pylist()])
            for dims in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == dims)))
                rows = np.stack([np.asarray(v, dtype=np.float64) for v in part.column(1).to_pylist()])
                rows /= np.abs(rows).max(axis=1, keepdims=True)
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(rows), dims), pa.int32()), part.column(2), part.column(3), pa.array([r.tobytes() for r in rows], pa.binary()),
                     pa.array(decode(rows, words), pa.list_(pa.int64()))], names=["label", "dims", "id", "copies", "unit", "filters"])

    kind = vectors.schema[label].dataType.simpleString()
    listed = classes.select("label", "v", "id", "copies").mapInArrow(
        task, f"label {kind}, dims int, id long, copies long, unit binary, filters array<long>")
    dealt = block_pairs(listed.withColumn("filter", F.explode("filters")), F.xxhash64("label", "dims", "filter"), F.xxhash64("id"), BLOCK_ROWS)
    found = cut_lineage(map_runs(dealt, [BUCKET, LOW, HIGH], _compare(least), "a long, b long, n long"), "vectors")
    counts = found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    roots = connected_components(found.where("a != b")).withColumnRenamed("node", "id")
    named = (classes.join(counts, "id", "left").join(roots, "id", "left")
             .select("label", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    own = vectors.select(F.col(key).alias("key"), F.col(label).alias("own"), F.when(usable(F.col(vector)), F.col(vector)).alias("w"))
    joined = own.join(named, (F.col("own") == F.col("label")) & (F.col("w") == F.col("v")), "left")
    component = F.coalesce("component_id", "key")
    return joined.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == F.col("key"), F.lit(True)).alias("kept"))
