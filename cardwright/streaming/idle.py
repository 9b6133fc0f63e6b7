"""The idle-machine rule over a stream of samples, with per-host state.

Each host's state is (last accepted sample time, whether an idle run is
open, its start). Within a micro-batch a host's samples are taken in arrival
order (ingested_at, sample_ts, cpu_pct); a sample not later than the last
accepted one is dropped as late or repeated. State lives in the stream's
checkpoint, so a restart resumes every host where it stopped.

The per-host step is vectorised with pandas: acceptance is a running
maximum, runs are cumulative counts of non-idle samples.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupStateTimeout

from cardwright.plans.idle import PERIOD_SECONDS, THRESHOLD

OUTPUT_SCHEMA = "host string, sample_ts timestamp, cpu_pct double, run_start timestamp, idle_seconds bigint"
STATE_SCHEMA = "last_ts long, in_run boolean, run_start long"


def _to_micros(series: pd.Series) -> np.ndarray:
    return series.astype("datetime64[us]").astype("int64").to_numpy()


def host_step(host: str, batch: pd.DataFrame, last_ts, in_run: bool, run_start, threshold: float, period: int):
    """Advance one host over one micro-batch. Returns (flagged rows, new state)."""
    b = batch[batch["cpu_pct"].notna()].sort_values(["ingested_at", "sample_ts", "cpu_pct"], kind="stable")
    ts = _to_micros(b["sample_ts"])
    cpu = b["cpu_pct"].to_numpy(dtype="float64")
    floor = np.iinfo(np.int64).min if last_ts is None else last_ts
    prev_max = np.maximum.accumulate(np.concatenate([[floor], ts]))[:-1]
    keep = ts > prev_max
    ts, cpu = ts[keep], cpu[keep]
    empty = pd.DataFrame({"host": pd.Series(dtype=object), "sample_ts": pd.Series(dtype="datetime64[us]"),
                          "cpu_pct": pd.Series(dtype="float64"), "run_start": pd.Series(dtype="datetime64[us]"),
                          "idle_seconds": pd.Series(dtype="int64")})
    if len(ts) == 0:
        return empty, (last_ts, in_run, run_start)
    idle = cpu < threshold
    run_id = np.cumsum(~idle)
    # Run k >= 1 begins with the non-idle sample that ended the previous run,
    # so its first idle sample sits right after the group's first row.
    first_pos = pd.Series(np.arange(len(ts))).groupby(run_id).transform("min").to_numpy()
    start_pos = np.where(run_id == 0, first_pos, first_pos + 1)
    starts = ts[np.minimum(start_pos, len(ts) - 1)]
    # Samples of the leading run (before the first non-idle sample) continue
    # the run left open by earlier batches.
    leading = run_id == 0
    if in_run and run_start is not None:
        starts[leading] = run_start
    elapsed = ts - starts
    flagged = idle & (elapsed > period * 1_000_000)
    out = pd.DataFrame({
        "host": host,
        "sample_ts": pd.to_datetime(ts[flagged], unit="us"),
        "cpu_pct": cpu[flagged],
        "run_start": pd.to_datetime(starts[flagged], unit="us"),
        "idle_seconds": (elapsed[flagged] // 1_000_000).astype("int64"),
    }) if flagged.any() else empty
    now_idle = bool(idle[-1])
    new_start = int(starts[-1]) if now_idle else None
    return out, (int(ts[-1]), now_idle, new_start)


def _state_fn(threshold: float, period: int):
    def fn(key, pdfs, state):
        host = key[0]
        batch = pd.concat(list(pdfs), ignore_index=True)
        if state.exists:
            last_ts, in_run, run_start = state.get
        else:
            last_ts, in_run, run_start = None, False, None
        out, new_state = host_step(host, batch, last_ts, bool(in_run), run_start, threshold, period)
        state.update(new_state)
        yield out
    return fn


def idle_runs_stream(samples: DataFrame, threshold: float = THRESHOLD, period: int = PERIOD_SECONDS) -> DataFrame:
    """Streaming DataFrame of flagged samples (append mode)."""
    return samples.select("host", "sample_ts", "cpu_pct", "ingested_at").groupBy("host").applyInPandasWithState(
        _state_fn(threshold, period), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def run_idle_stream(spark: SparkSession, source_path: str, out_path: str, checkpoint: str,
                    threshold: float = THRESHOLD, period: int = PERIOD_SECONDS,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the sample files under ``source_path`` into ``out_path`` and
    return everything written so far. Re-running resumes from ``checkpoint``."""
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = idle_runs_stream(reader.parquet(source_path), threshold, period)
    q = (stream.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(OUTPUT_SCHEMA).parquet(out_path)
