"""Near-duplicate lines across a corpus, keeping one of each.

Equal lines belong together whatever their length. Every line of at least one
shingle also has a MinHash signature over its character shingles. Signatures are
cut into bands; lines that agree in a band are compared exactly, in blocks, and
connected lines form one component. Its first line, by document and position,
stays; the others leave their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.llm.blocks import BLOCK, BUCKET, HIGH, LOW, block_pairs, link_sets, spanning, whole_runs
from cardwright.llm.components import connected_components
from cardwright.llm.textarrays import mix, slices
from cardwright.session import cut_lineage

SHINGLE = 8
# Ten bands of four: lines of similarity 0.8 meet with probability 0.995, of 0.2 with 0.016.
BANDS, ROWS = 10, 4
BLOCK_LINES = 256
# Up to so many lines that meet, of so many bytes in all, are compared along with others.
FEW_LINES = 32
SLICE_BYTES = 1 << 16
# Limits up to which hashes (16 bytes each) and line positions are broadcast.
BROADCAST_IDS = 1_000_000
BROADCAST_POSITIONS = 8_000_000

_STEPS = (mix(np.arange(1, 1 + BANDS * ROWS, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_POWERS = [np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64)) for k in range(SHINGLE)]


def _shingle_codes(points: np.ndarray) -> np.ndarray:
    """Hash of the SHINGLE characters from each position on (code points in)."""
    if len(points) < SHINGLE:
        return np.zeros(0, dtype=np.uint64)
    codes, width = points.astype(np.uint64) * _POWERS[0], 1
    while width < SHINGLE:  # sums over 2, 4 and 8 characters
        codes = codes[:-width] + codes[width:] * _POWERS[width - 1]
        width *= 2
    return mix(codes)


def _code_points(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a run of lines, and where each line starts and ends among them."""
    points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    return points, offsets if len(points) == len(raw) else np.append(0, np.cumsum((raw & 0xC0) != 0x80))[offsets]


def _bands(column: pa.Array) -> Iterator[np.ndarray]:
    """Band hashes (rows x BANDS) for runs of lines of at least SHINGLE characters."""
    for _, _, raw, offsets in slices(column, SLICE_BYTES):
        points, at = _code_points(raw, offsets)
        codes = (_shingle_codes(points) >> np.uint64(32)).astype(np.uint32)
        # Line ends: [start, end) of each line's shingles, skipping those that run into the next line.
        edges = np.stack([at[:-1], at[1:] - SHINGLE + 1], axis=1).ravel()
        edges = edges[:-1] if edges[-1] >= len(codes) else edges
        out, scaled = np.zeros((len(offsets) - 1, BANDS), dtype=np.uint64), np.empty_like(codes)
        for k, step in enumerate(_STEPS):
            least = np.minimum.reduceat(np.multiply(codes, step, out=scaled), edges)[::2].astype(np.uint64)
            out[:, k // ROWS] = mix(out[:, k // ROWS] + least + np.uint64(k + 1))
        yield out


def _signatures(lines: DataFrame) -> DataFrame:
    """h, bands of each distinct line that a task meets."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            part = batch.take(pa.array(np.sort(first)))
            rows = np.concatenate(list(_bands(part.column(1)))).astype(np.int64)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, BANDS), pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([part.column(0), flat], names=["h", "bands"])

    return lines.select("h", "line").mapInArrow(task, "h long, bands array<long>")


def _compare_many(run: pa.Table, percent: int) -> pa.Table | None:
    """Links that connect the similar lines of one pair of blocks."""
    sets = [np.unique(_shingle_codes(np.frombuffer(t.encode("utf-32-le"), dtype=np.uint32))) for t in run["line"].to_pylist()]
    block, low, high = run[BLOCK].to_numpy(), run[LOW][0].as_py(), run[HIGH][0].as_py()
    return link_sets(run["h"].to_numpy(), sets, np.flatnonzero(block == low), np.flatnonzero(block == high), percent)


def _compare_few(column: pa.Array, group: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """Links (row numbers) that connect the similar lines of each group.

    A group has at most FEW_LINES rows, one after the other. One sort brings the
    equal shingles of each group together; pairs of rows are counted from there.
    """
    _, _, raw, offsets = next(slices(column, 1 << 62))
    points, at = _code_points(raw, offsets)
    codes = _shingle_codes(points)
    own = np.ones(len(codes), dtype=bool)
    own[(at[1:-1, None] - np.arange(1, SHINGLE)).ravel()] = False  # these run into the next line
    row = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(at))[:len(codes)]
    # 48 bits of hash, told apart by group, and 16 of the row: a slice has far fewer rows.
    codes ^= mix(group.astype(np.uint64) + np.uint64(1))[row]
    codes = np.sort((codes >> np.uint64(16) << np.uint64(16) | row)[own])
    codes = codes[np.append(True, codes[1:] != codes[:-1])]
    row, codes = (codes & np.uint64(0xFFFF)).astype(np.int64), codes >> np.uint64(16)
    sizes, here, pairs = np.bincount(row, minlength=len(column)), np.arange(len(codes)), []
    for far in range(1, FEW_LINES):
        here = here[:np.searchsorted(here, len(codes) - far)]
        here = here[codes[here] == codes[here + far]]
        pairs.append(row[here] * FEW_LINES + row[here + far] - row[here])
    shared = np.bincount(np.concatenate(pairs))
    met = np.flatnonzero(shared)
    left, right, shared = met // FEW_LINES, met // FEW_LINES + met % FEW_LINES, shared[met]
    alike = 100 * shared >= percent * (sizes[left] + sizes[right] - shared)
    return spanning(len(column), left[alike].tolist(), right[alike].tolist())


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Links a, b that connect the similar lines of every pair of blocks."""
    keys = [BUCKET, LOW, HIGH]

    def found(table: pa.Table, starts: np.ndarray) -> Iterator[pa.Table | None]:
        counts, width = np.diff(np.append(starts, len(table))), pc.binary_length(table["line"]).to_numpy().astype(np.int64)
        few = (counts <= FEW_LINES) & (np.add.reduceat(width, starts) <= SLICE_BYTES)
        for k in np.flatnonzero(~few).tolist():
            yield _compare_many(table.slice(starts[k], counts[k]), percent)
        if not few.any():
            return
        rows = np.repeat(few, counts)
        table, group = table.select(["h", "line"]).filter(pa.array(rows)), np.repeat(np.arange(len(counts)), counts)[rows]
        ids, line = table["h"].to_numpy(), table["line"].combine_chunks()
        # Slices end with a group.
        ends = np.cumsum(counts[few])
        part = np.cumsum(width[rows])[ends - 1] // SLICE_BYTES
        cuts = [0, *ends[np.append(part[1:] != part[:-1], True)].tolist()]
        for at, end in zip(cuts, cuts[1:]):
            left, right = _compare_few(line.slice(at, end - at), group[at:end], percent)
            yield pa.table({"a": ids[at:end][left], "b": ids[at:end][right]}) if left else None

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_runs(batches, keys):
            links = [part for part in found(table, starts) if part is not None]
            if links:
                yield from pa.concat_tables(links).combine_chunks().to_batches()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(task, "a long, b long")


def _only(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Rows whose ``name`` is in ``ids``; the ids are broadcast if they are few."""
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return rows.join(F.broadcast(ids) if few else ids, name, "left_semi")


def similar_lines(lines: DataFrame, percent: int = 80) -> DataFrame:
    """``lines`` has h (hash of the line) and line. Returns node (a hash), component_id
    for lines with a near-duplicate that differs from them."""
    signed = cut_lineage(_signatures(lines), "lines")
    banded = signed.select("h", F.posexplode("bands").alias("b", "code")).select("h", F.xxhash64("b", "code").alias("band"))
    met = banded.groupBy("band").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low < high").select("band")
    held = cut_lineage(_only(banded, cut_lineage(met, "lines"), "band").distinct(), "lines")
    # Bands that bring the same lines together are compared once.
    alike = held.groupBy("band").agg(F.sum(F.col("h").cast("decimal(20,0)")).alias("total"), F.count("*").alias("n"))
    once = alike.groupBy("total", "n").agg(F.min("band").alias("band")).select("band")
    held = cut_lineage(held.join(once, "band", "left_semi"), "lines")
    texts = _only(lines.select("h", "line"), held.select("h").distinct(), "h").groupBy("h").agg(F.first("line").alias("line"))
    dealt = block_pairs(held, F.col("band"), F.xxhash64("h"), BLOCK_LINES)
    runs = dealt.join(texts, "h").select("h", "line", BUCKET, LOW, HIGH, BLOCK)
    return connected_components(_links(runs, percent))


def dedup_lines(docs: DataFrame, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove lines that equal or resemble an earlier line of the corpus.

    Lines are parted by newlines. Blank ones always stay, since they part
    paragraphs; those shorter than a shingle go only if they equal an earlier one.
    Earlier means a smaller key, then a smaller line number; rows with equal keys
    are treated alike, and rows with a null key lose nothing. Adds n_lines and
    dropped_lines; a null text stays null with 0 lines.
    """
    lines = (docs.select(F.col(key).alias("key"), F.posexplode(F.split(text, "\\n", -1)).alias("pos", "line"))
             .where(F.col("line").rlike(r"(?U)\S")).withColumn("h", F.xxhash64("line")))
    places = cut_lineage(lines.select("key", "pos", "h"), "lines")
    groups = cut_lineage(similar_lines(lines.where(F.length("line") >= SHINGLE), percent).select(F.col("node").alias("h"), F.col("component_id").alias("root")), "lines")
    first = places.groupBy("h").agg(F.min(F.struct("key", "pos")).alias("first"), F.count("*").alias("n"))
    several = first.join(groups, "h", "left").where("n > 1 or root is not null").withColumn("root", F.coalesce("root", "h"))
    kept = several.groupBy("root").agg(F.min("first").alias("kept"))
    known = cut_lineage(several.select("h", "root").join(kept, "root").select("h", "kept"), "lines")
    gone = (places.join(known, "h").where(~F.struct("key", "pos").eqNullSafe(F.col("kept")))
            .groupBy(F.col("key").alias("__key")).agg(F.collect_set("pos").alias("__gone")))
    parts = F.split(text, "\\n", -1)
    # As an element of a list the text is split once, not again for every line.
    left = F.get(F.transform(F.array(parts), lambda p: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(p) - 1), "__gone"), lambda at: F.get(p, at))), F.lit(0))
    gone = cut_lineage(gone, "lines")
    # Positions take 4 bytes each; few enough of them go to the texts instead of moving these.
    few = (gone.agg(F.sum(F.size("__gone") + 8)).first()[0] or 0) <= BROADCAST_POSITIONS
    joined = docs.join(F.broadcast(gone) if few else gone, F.col(key) == F.col("__key"), "left")
    return (joined.withColumn("n_lines", F.coalesce(F.size(parts), F.lit(0)))
            .withColumn("dropped_lines", F.coalesce(F.size("__gone"), F.lit(0)))
            .withColumn(text, F.when(F.col("__gone").isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))).drop("__key", "__gone"))
