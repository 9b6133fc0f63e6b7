"""Comparing rows that share a bucket, in blocks of bounded size.

A bucket (a hash value, a filter, a group) may hold a third of all rows. Its
rows are dealt to blocks of at most about ``block`` rows, and every pair of
blocks is compared in a call of its own, so no task ever holds a whole bucket
and no pair of rows is written out before it is verified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reserved column names that the helpers add and remove again.
BUCKET, LOW, HIGH, BLOCK = "__bucket", "__low", "__high", "__block"

# So many sets are compared one by one; for more, an index of their elements pays.
FEW = 4


def block_pairs(rows: DataFrame, bucket: Column, spread: Column, block: int) -> DataFrame:
    """Copy each row to every pair of blocks of its bucket that it belongs to.

    Buckets of one row are dropped. ``spread`` deals rows to blocks.
    """
    keyed = rows.withColumn(BUCKET, bucket)
    sizes = keyed.groupBy(BUCKET).agg(F.count("*").alias("__n")).where("__n > 1")
    sized = keyed.join(sizes, BUCKET).withColumn("__k", F.ceil(F.col("__n") / F.lit(block)).cast("int"))
    placed = sized.withColumn(BLOCK, F.pmod(spread, F.col("__k")).cast("int"))
    return (placed.withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__k") - 1)))
            .withColumn(LOW, F.least(BLOCK, "__other")).withColumn(HIGH, F.greatest(BLOCK, "__other"))
            .drop("__n", "__k", "__other"))


def map_runs(rows: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Call ``work`` with all rows of each combination of ``keys``.

    Rows are dealt out by the keys and sorted, and one pass over a partition
    cuts the runs: millions of small groups cost little each.
    """
    from pyspark.sql.types import _parse_datatype_string
    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = to_arrow_schema(_parse_datatype_string(schema))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if not len(table):
                continue
            cols = [table[k].to_numpy() for k in keys]
            change = np.zeros(len(table), dtype=bool)
            for k, col in zip(keys, cols):
                change[1:] |= col[1:] != col[:-1]
            if held:
                last = held[-1]
                change[0] = any(last[k][-1].as_py() != col[0] for k, col in zip(keys, cols))
            cuts = np.flatnonzero(change).tolist()
            at = 0
            for cut in cuts:
                if cut > at:
                    held.append(table.slice(at, cut - at))
                if held:
                    yield pa.concat_tables(held)
                held, at = [], cut
            held.append(table.slice(at))
        if held:
            yield pa.concat_tables(held)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[pa.Table] = []
        for run in runs(batches):
            found = work(run)
            if found is not None and len(found):
                ready.append(found)
                if len(ready) >= 500:
                    yield from pa.concat_tables(ready).cast(out_schema).combine_chunks().to_batches()
                    ready = []
        if ready:
            yield from pa.concat_tables(ready).cast(out_schema).combine_chunks().to_batches()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(task, schema)


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join and cut sorted batches so that each table has all rows of its ``keys``.

    Also gives the row at which every run of equal keys starts.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        if not len(table):
            continue
        change = np.zeros(len(table), dtype=bool)
        change[0] = True
        for k in keys:
            col = table[k].to_numpy()
            change[1:] |= col[1:] != col[:-1]
        starts = np.flatnonzero(change)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts[:-1]
        held = table.slice(starts[-1])
    if held is not None:
        yield held, np.zeros(1, dtype=np.int64)


def spanning(n: int, left, right) -> tuple[list[int], list[int]]:
    """Of links between ``n`` rows, as few as keep the same rows connected."""
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    a_out, b_out = [], []
    for a, b in zip(left, right):
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
            a_out.append(a)
            b_out.append(b)
    return a_out, b_out


def link_sets(ids: np.ndarray, sets: list[np.ndarray], held: np.ndarray, asked: np.ndarray, percent: int) -> pa.Table | None:
    """Verify which sets among ``asked`` and ``held`` (row numbers) are similar.

    A set is compared only with rows it is not connected to yet, and, if these are
    many, only if the union of the held sets covers enough of it. Two sets link
    when 100 * intersection >= percent * union. Returns as few links (a, b) as
    connect the same ids.
    """
    if not len(held) or not len(asked):
        return None
    sizes = np.array([len(s) for s in sets])
    group = np.unique(ids, return_inverse=True)[1]  # equal ids are connected from the start
    index = None
    left, right = [], []
    for q in asked.tolist():
        others = held[group[held] != group[q]]
        others = others[100 * np.minimum(sizes[others], sizes[q]) >= percent * np.maximum(sizes[others], sizes[q])]
        if not len(others):
            continue
        if len(others) <= FEW:
            shared = np.array([len(np.intersect1d(sets[q], sets[k], assume_unique=True)) for k in others.tolist()])
        else:
            index = index or _index(sets, sizes, held)
            union, owner = index
            first, last = np.searchsorted(union, sets[q], "left"), np.searchsorted(union, sets[q], "right")
            hit = last > first
            if 100 * int(hit.sum()) < percent * sizes[q]:
                continue
            first, many = first[hit], (last - first)[hit]
            at = np.repeat(first - np.append(0, np.cumsum(many)[:-1]), many) + np.arange(many.sum())
            shared = np.bincount(owner[at], minlength=len(sets))[others]
        for k in others[100 * shared >= percent * (sizes[q] + sizes[others] - shared)].tolist():
            if group[k] != group[q]:
                left.append(q)
                right.append(k)
                group[group == group[k]] = group[q]
    return pa.table({"a": ids[left], "b": ids[right]}) if left else None


def _index(sets: list[np.ndarray], sizes: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All elements of the held sets in order, and the row each belongs to."""
    union, owner = np.concatenate([sets[k] for k in held]), np.repeat(held, sizes[held])
    order = np.argsort(union, kind="stable")
    return union[order], owner[order]
