"""The idle-machine rule in batch and as a stream (samples are made up)."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from cardwright.plans import idle
from cardwright.streaming import idle as idle_stream
from tests.tables import SAMPLE_SCHEMA

T0 = dt.datetime(2024, 8, 1, 23, 0, 0)


def _samples(spark, rows):
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)


def _s(host, seconds, cpu, late=0):
    t = T0 + dt.timedelta(seconds=seconds)
    return (host, t, cpu, t + dt.timedelta(seconds=5 + late))


def brute_force(rows, threshold=10.0, period=3600):
    seen, out = set(), []
    clean = sorted({(h, t, c) for h, t, c, _ in rows if c is not None})
    start = {}
    for h, t, c in clean:
        if c < threshold:
            start.setdefault(h, t)
            el = (t - start[h]).total_seconds()
            if el > period:
                out.append((h, t, c, start[h], int(el)))
        else:
            start.pop(h, None)
    return sorted(out)


def test_strict_period_and_threshold(spark):
    rows = [_s("a", 0, 5.0), _s("a", 3600, 5.0), _s("a", 3601, 5.0),          # 3600 s not flagged, 3601 s flagged
            _s("b", 0, 5.0), _s("b", 1800, 10.0), _s("b", 5401, 5.0), _s("b", 9002, 5.0),  # 10.0 resets the run
            _s("c", 0, 1.0), _s("c", 7200, 1.0),                               # a gap does not end a run
            _s("c", 7300, None), _s("c", 7200, 1.0)]                           # NULL ignored, repeat counted once
    got = sorted(tuple(r) for r in idle.idle_runs(_samples(spark, rows)).collect())
    assert got == brute_force(rows)
    assert [(h, s) for h, _, _, _, s in got] == [("a", 3601), ("b", 3601), ("c", 7200)]


def test_runs_cross_chunk_boundaries(spark):
    # an idle run spanning midnight and several hour chunks
    rows = [_s("h", k * 600, 2.0 if k % 13 else 50.0) for k in range(60)]
    for chunk in ("day", "hour"):
        got = sorted(tuple(r) for r in idle.idle_runs(_samples(spark, rows), chunk=chunk).collect())
        assert got == brute_force(rows)
    periods = idle.idle_periods(_samples(spark, rows)).collect()
    assert all(p.first_fired > p.run_start and p.run_end >= p.first_fired for p in periods)


def test_stream_resumes_from_checkpoint_and_matches_batch(spark, scratch):
    rows = [_s("a", k * 300, 3.0 if k % 20 else 40.0) for k in range(80)] + \
           [_s("b", k * 300, 5.0) for k in range(40)] + [_s("a", 1500, 1.0, late=4000)]   # one late sample
    df = pd.DataFrame(rows, columns=["host", "sample_ts", "cpu_pct", "ingested_at"]).sort_values("ingested_at")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    half = len(df) // 2
    spark.createDataFrame(df.iloc[:half], SAMPLE_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "part1"))
    first = idle_stream.run_idle_stream(spark, src + "/*", out, ckpt).count()
    spark.createDataFrame(df.iloc[half:], SAMPLE_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "part2"))
    streamed = sorted(tuple(r) for r in idle_stream.run_idle_stream(spark, src + "/*", out, ckpt).collect())
    accepted = idle.accepted_in_arrival_order(_samples(spark, rows))
    batch = sorted(tuple(r) for r in idle.idle_runs(accepted).collect())
    assert first > 0 and streamed == batch
    assert len(streamed) == len(set((h, t) for h, t, *_ in streamed))
