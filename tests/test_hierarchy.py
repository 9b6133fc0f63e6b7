"""Pointer-jumping ancestry against a brute-force walk (made-up hierarchy)."""

from __future__ import annotations

from cardwright.plans import dimensions
from tests.tables import D, PARTICIPANT_SCHEMA, TERMINAL_SCHEMA


def walk(parents):
    out = {}
    for start in parents:
        seen, cur, depth = {start}, start, 0
        while True:
            p = parents[cur]
            if p is None:
                out[start] = (cur, depth, "ok")
                break
            if p not in parents:
                out[start] = (cur, depth, "broken")
                break
            if p in seen:
                out[start] = (None, None, "cycle")
                break
            seen.add(p)
            cur, depth = p, depth + 1
    return out


def test_ancestry_matches_walk(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 8: 7, 9: 99, 10: 9, 11: 11, 12: 13, 13: 12, 14: 12, 15: 1}
    rows = [(k, v, f"n{k}", D) for k, v in parents.items()] + [(2, 1, "n2", D), (15, 3, "n15b", D)]
    df = spark.createDataFrame(rows, PARTICIPANT_SCHEMA)
    parents[15] = 1  # smallest non-NULL parent counts
    got = {r.participant_id: (r.root_id, r.depth, r.status) for r in dimensions.participant_ancestry(df, D).collect()}
    assert got == walk(parents)


def test_terminal_root_partner(spark):
    p = spark.createDataFrame([(1, None, " Top ", D), (2, 1, "mid", D), (3, 2, "site", D), (5, 5, "loop", D)],
                              PARTICIPANT_SCHEMA)
    t = spark.createDataFrame([(3, " T1", D), (3, "T1", D), (5, "T2", D), (9, "T3", D)], TERMINAL_SCHEMA)
    got = {r.terminal_id: tuple(r)[1:] for r in dimensions.terminal_root_partner(p, t, D).collect()}
    assert got == {"T1": (3, 1, 2, "ok", "Top"), "T2": (5, None, None, "cycle", None),
                   "T3": (9, None, None, "missing", None)}


def test_random_hierarchies_match_walk(spark):
    import random

    from cardwright.operators.hierarchy import resolve_roots
    rng = random.Random(11)
    for n in (40, 150):
        parents = {}
        for i in range(1, n + 1):
            r = rng.random()
            if r < 0.03:
                parents[i] = None
            elif r < 0.06:
                parents[i] = 10_000 + i          # parent absent from the snapshot
            elif r < 0.25:
                parents[i] = rng.randint(1, n)   # may close a cycle
            else:
                parents[i] = i + 1 if i < n else None
        df = spark.createDataFrame(list(parents.items()), "id bigint, parent bigint")
        got = {r.id: (r.root_id, r.depth, r.status) for r in resolve_roots(df).collect()}
        assert got == walk(parents)
