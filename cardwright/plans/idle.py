"""The idle-machine rule: samples that stayed below a CPU threshold too long.

A sample is idle when ``cpu_pct < threshold``. A run is a maximal stretch of
a host's consecutive idle samples (ordered by time, then value); a non-idle
sample ends it, a gap in time does not. A sample is flagged when it is
idle and more than ``period`` seconds after its run's first sample.

Plan shape: a run's start is the sample right after the latest non-idle
sample before it. That is computed per (host, chunk), where a chunk is a
time bucket (a day by default), so no task holds a host's whole history. A
per-host window over the chunk summaries (one row per chunk) carries each
chunk's open run into the next chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD = 10.0
PERIOD_SECONDS = 3600


def clean_samples(samples: DataFrame) -> DataFrame:
    """Samples with a value; exact repeats of a sample count once."""
    return samples.where(F.col("cpu_pct").isNotNull()).select("host", "sample_ts", "cpu_pct").distinct()


def with_run_start(samples: DataFrame, threshold: float = THRESHOLD, chunk: str = "day") -> DataFrame:
    """Adds ``idle`` and, for idle samples, ``run_start``."""
    s = samples.withColumn("idle", F.col("cpu_pct") < F.lit(threshold)) \
        .withColumn("chunk", F.date_trunc(chunk, "sample_ts"))
    in_chunk = Window.partitionBy("host", "chunk").orderBy("sample_ts", "cpu_pct")
    s = s.withColumn("next_ts", F.lead("sample_ts").over(in_chunk))
    # After-break time: the sample following the latest non-idle sample so far.
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("local_start", F.last(F.when(~F.col("idle"), F.col("next_ts")), ignorenulls=True).over(before))

    last_break = F.max(F.when(~F.col("idle"), F.struct("sample_ts", "cpu_pct", "next_ts")))
    summary = s.groupBy("host", "chunk").agg(F.min("sample_ts").alias("first_ts"), last_break.alias("lb"))
    by_chunk = Window.partitionBy("host").orderBy("chunk")
    summary = summary.withColumn("next_first", F.lead("first_ts").over(by_chunk)) \
        .withColumn("break_after", F.when(F.col("lb").isNotNull(), F.coalesce(F.col("lb.next_ts"), F.col("next_first"))))
    earlier_chunks = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "host", "chunk",
        F.coalesce(F.last("break_after", ignorenulls=True).over(earlier_chunks),
                   F.min("first_ts").over(Window.partitionBy("host"))).alias("carry_start"))
    joined = s.join(summary, ["host", "chunk"], "inner")
    return joined.select("host", "sample_ts", "cpu_pct", "idle",
                         F.when(F.col("idle"), F.coalesce("local_start", "carry_start")).alias("run_start"))


def _elapsed_micros() -> F.Column:
    return F.unix_micros("sample_ts") - F.unix_micros("run_start")


def idle_runs(samples: DataFrame, threshold: float = THRESHOLD, period: int = PERIOD_SECONDS,
              chunk: str = "day") -> DataFrame:
    """One row per flagged sample, with its run start and idle seconds."""
    r = with_run_start(clean_samples(samples), threshold, chunk)
    flagged = r.where(F.col("idle") & (_elapsed_micros() > F.lit(period * 1_000_000)))
    return flagged.select("host", "sample_ts", "cpu_pct", "run_start",
                          F.floor(_elapsed_micros() / F.lit(1_000_000)).cast("bigint").alias("idle_seconds"))


def idle_periods(samples: DataFrame, threshold: float = THRESHOLD, period: int = PERIOD_SECONDS,
                 chunk: str = "day") -> DataFrame:
    """One row per idle run that fired: start, first firing, end, samples, length."""
    r = with_run_start(clean_samples(samples), threshold, chunk).where("idle")
    fired = F.when(_elapsed_micros() > F.lit(period * 1_000_000), F.col("sample_ts"))
    g = r.groupBy("host", "run_start").agg(F.min(fired).alias("first_fired"),
                                           F.max("sample_ts").alias("run_end"),
                                           F.count(F.lit(1)).alias("samples"))
    return g.where(F.col("first_fired").isNotNull()).select(
        "host", "run_start", "first_fired", "run_end", "samples",
        F.floor((F.unix_micros("run_end") - F.unix_micros("run_start")) / F.lit(1_000_000)).cast("bigint")
        .alias("idle_seconds"))


def accepted_in_arrival_order(samples: DataFrame) -> DataFrame:
    """Samples a streaming consumer accepts: taken per host in arrival order,
    keeping only those later than every sample accepted before them.

    The batch counterpart of the streaming rule, used to check it.
    """
    s = samples.where(F.col("cpu_pct").isNotNull())
    w = (Window.partitionBy("host").orderBy("ingested_at", "sample_ts", "cpu_pct")
         .rowsBetween(Window.unboundedPreceding, -1))
    s = s.withColumn("prev_max", F.max("sample_ts").over(w))
    return s.where(F.col("prev_max").isNull() | (F.col("sample_ts") > F.col("prev_max"))) \
        .select("host", "sample_ts", "cpu_pct")
