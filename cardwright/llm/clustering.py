"""k-means over columns of vectors that are dealt out by dimension.

Vectors are cut into blocks of columns. A task with one block of some rows adds
up exact squared distances to the matching slice of every centroid; these partial
distances are summed over the blocks, and the nearest centroid is taken. Each
block then computes its own slice of the new centroids from its own columns. No
task holds a whole cluster; the centroid table, whose size the caller sets by the
number of clusters, is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.llm.blocks import map_runs
from cardwright.session import cut_lineage

# Columns in a block and vectors in a chunk of rows.
WIDTH = 32
CHUNK = 1024


def _matrix(cell: bytes, width: int) -> np.ndarray:
    return np.frombuffer(cell, dtype=np.int64).reshape(-1, width)


def _chunks(vectors: DataFrame, dims: int) -> DataFrame:
    """Chunks of rows: their number, keys, and for each block of columns a matrix."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.slice(start, CHUNK)
                rows = part.column(1).flatten().to_numpy().reshape(len(part), dims)
                parts = [np.ascontiguousarray(rows[:, k:k + WIDTH]).tobytes() for k in range(0, dims, WIDTH)]
                keys = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(0))
                yield pa.RecordBatch.from_arrays([pa.array([at]), keys, pa.array([parts], pa.list_(pa.binary()))], names=["chunk", "keys", "parts"])
                at += 1

    kind = vectors.schema["key"].dataType.simpleString()
    return vectors.select("key", "v").mapInArrow(task, f"chunk long, keys array<{kind}>, parts array<binary>")


def _slices(centroids: DataFrame) -> DataFrame:
    """One row per block with its slice of all centroids, by number."""
    ordered = F.array_sort(F.collect_list(F.struct("cluster", "slice")))
    return centroids.groupBy("block").agg(F.transform(ordered, lambda c: c["slice"]).alias("slices"))


def _partial_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for part, slices in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            centres = np.array(slices, dtype=np.int64)
            rows = _matrix(part, centres.shape[1])
            most = int(max(np.abs(rows).max(initial=0), np.abs(centres).max()))
            # Doubles are exact up to 2^53, and their matrix product is much faster.
            exact = 4 * most * most * centres.shape[1] < 1 << 53
            a, b = (rows.astype(np.float64), centres.astype(np.float64)) if exact else (rows, centres)
            found.append(((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in batch.column(2)], pa.int32()), pa.array(found, pa.binary())],
                                         names=["chunk", "k", "partial"])


def _nearest(run: pa.Table) -> pa.Table:
    """Sum a chunk's partial distances over its blocks; ties go to the smaller number."""
    k = run["k"][0].as_py()
    total = sum(_matrix(p, k) for p in run["partial"].to_pylist())
    best = total.argmin(axis=1)
    return pa.table({"chunk": run["chunk"][:1], "clusters": pa.array([best.tolist()], pa.list_(pa.int32())),
                     "distances": pa.array([total[np.arange(len(total)), best].tolist()], pa.list_(pa.int64()))})


def _assign(shards: DataFrame, centroids: DataFrame) -> DataFrame:
    """chunk, clusters, distances of all its rows."""
    partial = (shards.join(F.broadcast(_slices(centroids)), "block").select("chunk", "part", "slices")
               .mapInArrow(_partial_distances, "chunk long, k int, partial binary"))
    return cut_lineage(map_runs(partial, ["chunk"], _nearest, "chunk long, clusters array<int>, distances array<long>"), "clusters")


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Column sums and row counts of each cluster in a task, by block."""
    total: dict[int, dict[int, np.ndarray]] = {}
    for batch in batches:
        for block, width, part, clusters in zip(*(c.to_pylist() for c in batch.columns)):
            rows, names = _matrix(part, width), np.array(clusters)
            order = np.argsort(names, kind="stable")
            found, first, many = np.unique(names[order], return_index=True, return_counts=True)
            held = total.setdefault(block, {})
            for name, row in zip(found.tolist(), np.column_stack([many, np.add.reduceat(rows[order], first, axis=0)])):
                held[name] = held.get(name, 0) + row
    flat = [(b, c, row.tolist()) for b, held in total.items() for c, row in held.items()]
    if flat:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*flat), (pa.int32(), pa.int32(), pa.list_(pa.int64())))],
                                         names=["block", "cluster", "sums"])


def _update(shards: DataFrame, assigned: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each block's slice of the new centroids; a centroid without vectors stays."""
    sums = (shards.join(assigned.select("chunk", "clusters"), "chunk").select("block", "width", "part", "clusters")
            .mapInArrow(_sums, "block int, cluster int, sums array<long>"))
    added = (sums.select("block", "cluster", F.posexplode("sums").alias("at", "s")).groupBy("block", "cluster", "at").agg(F.sum("s").alias("s"))
             .groupBy("block", "cluster").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "s"))), lambda x: x["s"]).alias("sums")))
    count = F.element_at("sums", 1)
    means = F.transform(F.slice("sums", 2, WIDTH), lambda s: _floor_div(s, count))
    moved = added.select("block", "cluster", means.alias("moved"))
    return cut_lineage(centroids.join(moved, ["block", "cluster"], "left").select("block", "cluster", F.coalesce("moved", "slice").alias("slice")), "centroids")


def _floor_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a - F.pmod(a, b), b)


def cluster_vectors(vectors: DataFrame, first: DataFrame, rounds: int, dims: int) -> tuple[DataFrame, DataFrame]:
    """Lloyd's algorithm in whole numbers.

    ``vectors`` has key and v, an array of ``dims`` longs; ``first`` has cluster
    (0, 1, ...) and v, the starting centroids, few enough for every task to hold
    one block of them. Each round assigns every vector to its nearest centroid by
    squared distance, ties to the smaller number, and replaces each centroid by the
    floor of its vectors' mean; one without vectors stays. Equal vectors count each.
    Squared distances have to fit in a long.

    Returns key, cluster, distance (squared, after a last assignment), and the
    final centroids as cluster, v. Without vectors or centroids both are empty.
    """
    chunks = cut_lineage(_chunks(vectors, dims), "vectors")
    width = F.least(F.lit(WIDTH), F.lit(dims) - F.col("block") * WIDTH).cast("int")
    shards = cut_lineage(chunks.select("chunk", F.posexplode("parts").alias("block", "part")).withColumn("width", width)
                         .repartition("block", "chunk"), "vectors")
    starts = F.sequence(F.lit(0), F.lit((dims - 1) // WIDTH))
    centroids = cut_lineage(first.select("cluster", "v", F.explode(starts).alias("block"))
                            .select("block", "cluster", F.slice("v", F.col("block") * WIDTH + 1, WIDTH).alias("slice")), "centroids")
    assigned = _assign(shards, centroids)
    for _ in range(rounds):
        centroids = _update(shards, assigned, centroids)
        assigned = _assign(shards, centroids)
    rows = (chunks.select("chunk", "keys").join(assigned, "chunk")
            .select(F.explode(F.arrays_zip("keys", "clusters", "distances")).alias("r"))
            .select(F.col("r.keys").alias("key"), F.col("r.clusters").alias("cluster"), F.col("r.distances").alias("distance")))
    whole = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("block", "slice"))), lambda b: b["slice"]))
    return rows, centroids.groupBy("cluster").agg(whole.alias("v"))
