"""Exact top-k search by inner product with a pivot table.

Every vector stores its distances to a few pivots. For a query, the largest
difference of pivot distances is a lower bound of the true distance, hence an
upper bound of the score. Candidates are scored in the order of that bound, and
a query stops at the first bound that cannot reach its k-th best score.
Queries and candidates travel in blocks of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwright.session import cut_lineage

PIVOTS = 32
PIVOT_POOL = 2000
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
BATCH = 256


def choose_pivots(pool: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Rows of ``pool`` far from one another, each the farthest from those before."""
    if not len(pool):
        return pool
    chosen, away = [0], np.linalg.norm(pool - pool[0], axis=1)
    while len(chosen) < count and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, np.linalg.norm(pool - pool[chosen[-1]], axis=1))
    return pool[chosen]


def _blocks(rows: DataFrame, pivots: np.ndarray, size: int) -> DataFrame:
    """Pack rows (id long, v array) of one length into blocks with their pivot distances."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                ids = part.column(0).to_numpy()
                v = part.column(1).flatten().to_numpy().reshape(len(part), -1).astype(np.float64)
                away = np.sqrt(np.maximum(0, (v * v).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * v @ pivots.T))
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (ids, v, away)], names=["ids", "v", "away"])

    return rows.mapInArrow(task, "ids binary, v binary, away binary")


def search_block(query: np.ndarray, query_away: np.ndarray, own: int, ids: np.ndarray, rows: np.ndarray, away: np.ndarray,
                 norms: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """The block's best k rows for one query; ``floor`` is a score that k other rows reach."""
    gap = np.abs(away - query_away).max(axis=1) if away.shape[1] else np.zeros(len(ids))
    # Half a unit covers the rounding of distances; scores are whole numbers.
    bound = (query @ query + norms - np.maximum(0, gap - 1e-6) ** 2) / 2 + 0.5
    bound[ids == own] = -np.inf
    order = np.argsort(-bound, kind="stable")
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    for at in range(0, len(order), BATCH):
        reach = max(floor, best.min() if len(best) == k else -np.inf)
        part = order[at:at + BATCH]
        part = part[(bound[part] >= reach) & (bound[part] > -np.inf)]
        if not len(part):
            break
        best, best_ids = np.append(best, rows[part] @ query), np.append(best_ids, ids[part])
        top = np.lexsort((best_ids, -best))[:k]
        best, best_ids = best[top], best_ids[top]
    return best_ids, best


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The k candidates with the highest inner product for each query, ties to the smaller id.

    Both tables have id (long) and v (array of whole numbers, below 2^20 or so);
    a query's own id is no candidate, and vectors of other lengths never meet.
    Returns query_id, rank, vec_id, score. Repeated rows count once.
    """
    spark = queries.sparkSession
    candidates = cut_lineage(candidates.select("id", "v").distinct(), "candidates")
    lengths = [r[0] for r in queries.select(F.size("v").alias("n")).distinct().orderBy("n").collect()]
    parts = [_top_k(queries.where(F.size("v") == n), candidates.where(F.size("v") == n), k) for n in lengths if n > 0]
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    total = candidates.count()
    pool = (candidates.where(F.pmod(F.xxhash64("id"), F.lit(max(1, total // PIVOT_POOL))) == 0).orderBy("id").limit(2 * PIVOT_POOL)
            .select("v").collect())
    pivots = choose_pivots(np.array([r[0] for r in pool], dtype=np.float64).reshape(len(pool), -1))
    if not pivots.size:
        pivots = np.zeros((0, 1))
        pivots = np.zeros((0, len(candidates.first()["v"]))) if total else pivots
    asked = max(1, -(-queries.count() // QUERY_BLOCK))
    dealt = queries.repartition(asked)
    blocks = _blocks(dealt, pivots, QUERY_BLOCK).select(*[F.col(c).alias(f"q_{c}") for c in ("ids", "v", "away")])
    pairs = _blocks(candidates, pivots, CANDIDATE_BLOCK).join(blocks)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[int, float] = {}
        for batch in batches:
            for row in range(len(batch)):
                ids, v, away, q_ids, q_v, q_away = (c[row].as_buffer() for c in batch.columns)
                ids, q_ids = np.frombuffer(ids, np.int64), np.frombuffer(q_ids, np.int64)
                v, q_v = np.frombuffer(v).reshape(len(ids), -1), np.frombuffer(q_v).reshape(len(q_ids), -1)
                away, q_away = np.frombuffer(away).reshape(len(ids), -1), np.frombuffer(q_away).reshape(len(q_ids), -1)
                norms, out = (v * v).sum(1), []
                for one, vector, far in zip(q_ids.tolist(), q_v, q_away):
                    near, score = search_block(vector, far, one, ids, v, away, norms, k, reached.get(one, -np.inf))
                    if len(score) == k:
                        reached[one] = max(reached.get(one, -np.inf), float(score.min()))
                    out.append((np.full(len(near), one), near, score.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    return pairs.mapInArrow(task, "query_id long, vec_id long, score long")
