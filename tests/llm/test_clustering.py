"""Clustering by column blocks against Lloyd's algorithm on whole vectors."""

from __future__ import annotations

import numpy as np
import pytest

from cardwright.llm.clustering import cluster_vectors


def lloyd(rows, centres, rounds):
    rows, centres = np.array(rows, dtype=object), np.array(centres, dtype=object)
    for k in range(rounds + 1):
        far = ((rows[:, None] - centres[None]) ** 2).sum(axis=2)
        nearest = [min(range(len(centres)), key=lambda c: (f[c], c)) for f in far]
        if k < rounds:
            for c in set(nearest):
                own = rows[[n == c for n in nearest]]
                centres[c] = own.sum(axis=0) // len(own)
    return [(n, f[n]) for n, f in zip(nearest, far)], centres.tolist()


@pytest.mark.parametrize("dims,scale", [(1, 50), (32, 300), (70, 300), (40, 2 ** 26)])
def test_clusters_equal_plain_lloyd(spark, dims, scale):
    draw = np.random.default_rng(dims)
    rows = draw.integers(-scale, scale, (300, dims)).tolist()
    rows += rows[:40]  # repeated vectors, and so ties between equal centroids
    centres = [*rows[:6], rows[0], [scale * 3] * dims]  # the last one stays without vectors
    vectors = spark.createDataFrame(list(enumerate(rows)), "key long, v array<long>").repartition(3)
    found, final = cluster_vectors(vectors, spark.createDataFrame(list(enumerate(centres)), "cluster int, v array<long>"), 3, dims)
    want, moved = lloyd(rows, centres, 3)
    assert [(r["cluster"], r["distance"]) for r in sorted(found.collect())] == want
    assert [r["v"] for r in sorted(final.collect())] == moved


def test_no_vectors_give_no_rows(spark):
    vectors = spark.createDataFrame([], "key string, v array<long>")
    found, final = cluster_vectors(vectors, spark.createDataFrame([], "cluster int, v array<long>"), 2, 4)
    assert found.count() == 0 and final.count() == 0
