"""Backfill bookkeeping: finished days, pending days and resumable exports.

A feed day is finished when its folder ``<root>year=Y/month=M/day=D/`` holds
the ``0.csv`` marker, which is always written after the day's other batch
files. A resumed run starts the day after the newest finished day.

Resumable exports compute every pending day in one Spark job and cut the
lineage with a table written to the checkpoint folder. New day
folders are then written together in one job and moved into place by
renames; a day whose folder already exists is replaced by its own overwrite.
A stop loses nothing: the next run sees which days are finished and starts
after them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.functions.dates import as_date, date_spine, path_partition_date
from cardwright.plans import campaign, feed
from cardwright.sinks import fs
from cardwright.session import cut_lineage, work_dir
from cardwright.sinks.csv import stage_escaped_csv_groups, write_escaped_csv_files
from cardwright.sinks.exports import day_folder, export_day
from cardwright.sources.files import csv_records, text_columns

FEED_ROOT = "txn_feed/type=issue/"
MARKER = "0.csv"
DEFAULT_START = dt.date(2024, 7, 2)
BATCH_WIDTH = 100_000


def completed_days(listing: DataFrame, root: str = FEED_ROOT, marker: str = MARKER) -> DataFrame:
    """Dates of marker files under ``root`` in a listing with a ``path`` column."""
    cand = listing.where(F.col("path").startswith(root) & F.col("path").endswith("/" + marker))
    return cand.select(path_partition_date(F.substring("path", len(root) + 1, 1 << 30)).alias("day")) \
        .where(F.col("day").isNotNull())


def latest_complete_partition(listing: DataFrame, root: str = FEED_ROOT, marker: str = MARKER,
                              default=DEFAULT_START) -> DataFrame:
    """One row: the newest finished day (or ``default``) and the marker count."""
    days = completed_days(listing, root, marker)
    return days.agg(F.coalesce(F.max("day"), F.lit(as_date(default))).alias("latest_day"),
                    F.count(F.lit(1)).alias("markers"))


def pending_feed_days(spark: SparkSession, listing: DataFrame, end, root: str = FEED_ROOT,
                      marker: str = MARKER, default=DEFAULT_START) -> DataFrame:
    """Days after the newest finished day through ``end``."""
    latest = latest_complete_partition(listing, root, marker, default).first()["latest_day"]
    return date_spine(spark, latest + dt.timedelta(days=1), end)


def feed_day_folder(base: str, day, root: str = FEED_ROOT) -> str:
    d = as_date(day)
    return f"{base.rstrip('/')}/{root.rstrip('/')}/year={d.year}/month={d.month}/day={d.day}"


def with_batch_files(records: DataFrame, width: int = BATCH_WIDTH, day_col: str | None = None) -> DataFrame:
    """Adds ``batch_file``: ids in [m + bW, m + (b+1)W) go to (B-1-b).csv, where m
    is the day's smallest id and B its number of batches (the last is 0.csv)."""
    keys = [day_col] if day_col else []
    bounds = records.groupBy(*keys).agg(F.min("transaction_id").alias("_m"), F.max("transaction_id").alias("_x"))
    j = records.join(bounds, keys, "inner") if keys else records.join(bounds.hint("broadcast"), how="inner")
    b = F.floor((F.col("transaction_id") - F.col("_m")) / F.lit(width))
    n = F.floor((F.col("_x") - F.col("_m")) / F.lit(width)) + 1
    return j.withColumn("batch_file", F.concat((n - 1 - b).cast("bigint").cast("string"), F.lit(".csv"))) \
        .drop("_m", "_x")


def _write_day_batches(day_rows: DataFrame, folder: str, hold_marker: bool = False):
    return write_escaped_csv_files(day_rows, "batch_file", "transaction_id", folder, last_file=MARKER,
                                   columns=list(feed.FEED_COLUMNS), hold_last=hold_marker)


def parallel_days(spark: SparkSession) -> int:
    """How many day folders to write at once: small jobs run side by side."""
    return max(1, min(8, spark.sparkContext.defaultParallelism))


def transaction_feed_batches(spark: SparkSession, txn, txn_detail, contact, participant, terminal, outlet,
                             day, base: str, width: int = BATCH_WIDTH, root: str = FEED_ROOT,
                             snapshot_day=None, hierarchy_day=None) -> DataFrame:
    """Write a day's feed as escaped CSV batch files; returns the records with batch_file.

    The records are materialised once in the checkpoint folder, then written; empty batches write no
    file, ``0.csv`` is renamed into place last and the day's folder is
    replaced on a re-run. A day without records writes nothing.
    """
    structs = feed.feed_structs(txn, txn_detail, contact, participant, terminal, outlet, day,
                                snapshot_day=snapshot_day, hierarchy_day=hierarchy_day)
    records = feed.to_feed_records(structs, keep=("transaction_id",))
    batched = cut_lineage(with_batch_files(records, width), "feed_batches")
    if not batched.isEmpty():
        _write_day_batches(batched, feed_day_folder(base, day, root))
    return batched.select(*feed.FEED_COLUMNS, "batch_file")


def feed_resumable_backfill(spark: SparkSession, txn, txn_detail, contact, participant, terminal, outlet,
                            listing: DataFrame, base: str, end, width: int = BATCH_WIDTH,
                            root: str = FEED_ROOT, marker: str = MARKER, default=DEFAULT_START) -> DataFrame:
    """Export the feed for every day after the newest finished one through ``end``.

    ``listing`` lists paths (relative to ``base``) of existing output. All
    pending days are computed in one job, each day enriched from its own
    snapshots, and materialised. Day folders are then written, but markers
    are put in place strictly in date order, so finished days always form an unbroken run and a stop at any
    point resumes without gaps or repeats. New day folders are written in
    one job (one file per batch, staged inside ``base``) and moved into place
    by renames; a day whose folder already exists (a stopped earlier run) is
    replaced by its own overwrite. Returns one row per written record with
    ``feed_day``.
    """
    latest = latest_complete_partition(listing, root, marker, default).first()["latest_day"]
    first, last = latest + dt.timedelta(days=1), as_date(end)
    headers = feed.headers_by_day(txn, first, last)
    structs = feed.feed_structs_by_day(headers, txn_detail, contact, participant, terminal, outlet, first, last)
    records = feed.to_feed_records(structs, keep=("feed_day", "transaction_id"))
    batched = cut_lineage(with_batch_files(records, width, day_col="feed_day"), "feed_backfill")
    days = [r["feed_day"] for r in batched.select("feed_day").distinct().orderBy("feed_day").collect()]
    fresh = [d for d in days if not fs.exists(spark, feed_day_folder(base, d, root))]
    again = [d for d in days if d not in fresh]

    markers = {}
    if fresh:
        staging = f"{base.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
        staged = stage_escaped_csv_groups(batched.where(F.col("feed_day").isin(fresh)), ["feed_day", "batch_file"],
                                          "transaction_id", staging, list(feed.FEED_COLUMNS))
        for (day_text, name), src in sorted(staged.items()):
            target = f"{feed_day_folder(base, day_text, root)}/{name}"
            if name == marker:
                markers[as_date(day_text)] = (src, target)
            else:
                fs.rename(spark, src, target)

    def rewrite(d):
        return _write_day_batches(batched.where(F.col("feed_day") == F.lit(d)), feed_day_folder(base, d, root),
                                  hold_marker=True)[1]

    with ThreadPoolExecutor(parallel_days(spark)) as pool:
        placers = dict(zip(again, pool.map(rewrite, again)))
    for d in days:
        if d in markers:
            fs.rename(spark, *markers[d])
        else:
            placers[d]()
    if fresh:
        fs.delete_own(spark, staging, recursive=True)
    return (batched.where(F.col("feed_day").isin(days) if days else F.lit(False))
            .select("feed_day", *feed.FEED_COLUMNS, "batch_file"))


def output_listing(spark: SparkSession, base: str) -> DataFrame:
    """Paths of files under ``base``, relative to it, as a listing table."""
    q = fs.qualify(spark, base).rstrip("/") + "/"
    rows = [(p[len(q):],) for p, _, _ in fs.list_files(spark, base)]
    return spark.createDataFrame(rows, "path string")


def extract_done(spark: SparkSession, prefix: str, day) -> bool:
    """A day's extract is done when its folder holds its CSV (renamed last)."""
    return any(p.endswith(".csv") for p, _, _ in fs.list_files(spark, day_folder(prefix, day), recursive=False))


def run_first_purchase_backfill(spark: SparkSession, txn, card, app_member, first, last, prefix: str,
                                rules: campaign.CampaignRules = campaign.DEFAULT_RULES,
                                rerun: bool = False) -> DataFrame:
    """Write the daily extract for every day of [first, last] under ``<prefix>/<day>/``.

    Days already written are skipped unless ``rerun``; each written day is
    replaced as a whole (header-only when no card wins). The rows of all days
    are computed in one job and materialised; new day folders are then
    written in one job (one file per day) and moved into place by renames,
    while days whose folder already exists are replaced by their own
    overwrite. Returns the rows of every day of the range with
    ``observation_day``.
    """
    rows = campaign.first_purchase_backfill(txn, card, app_member, first, last, rules)
    staged = cut_lineage(rows, "first_purchase_backfill")
    lo, hi = as_date(first), as_date(last)
    todo = [lo + dt.timedelta(days=k) for k in range((hi - lo).days + 1)] if lo <= hi else []
    if not rerun:
        todo = [d for d in todo if not extract_done(spark, prefix, d)]
    columns = [c for c in rows.columns if c != "observation_day"]
    fresh = [d for d in todo if not fs.exists(spark, day_folder(prefix, d))]
    again = [d for d in todo if d not in fresh]

    if fresh:
        staging = f"{prefix.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
        files = stage_escaped_csv_groups(staged.where(F.col("observation_day").isin(fresh)), "observation_day",
                                         "card_no", staging, columns)
        for d in fresh:
            src = files.get((d.isoformat(),))
            folder = day_folder(prefix, d)
            if src is None:
                fs.write_text(spark, f"{folder}/part-00000-header.csv", ",".join(columns) + "\n")
            else:
                fs.rename(spark, src, f"{folder}/{src.rsplit('/', 1)[-1]}")
        fs.delete_own(spark, staging, recursive=True)

    def rewrite(d):
        export_day(staged.where(F.col("observation_day") == F.lit(d)).select(*columns), prefix, d)

    with ThreadPoolExecutor(parallel_days(spark)) as pool:
        list(pool.map(rewrite, again))
    return staged.select(*rows.columns)


def object_dates(listing: DataFrame) -> DataFrame:
    """Each listed object with the date named by its year=/month=/day= folders
    (NULL when a segment is missing or the date is impossible)."""
    return listing.select("path", path_partition_date(F.col("path")).alias("day"))


def delivered_feed_records(spark: SparkSession, base: str, root: str = FEED_ROOT) -> DataFrame:
    """One row per record of the feed files under ``base``: its landing day
    (from the folder names), batch file name and transaction id (from the
    gateway JSON). Files outside ``root`` (such as staging folders) are not read.
    """
    parsed = text_columns(csv_records(spark, base, prefix=root), ["gateway"])
    return parsed.select(
        path_partition_date(F.col("source_path")).alias("day"),
        F.regexp_extract("source_path", r"([^/]+)$", 1).alias("batch_file"),
        F.get_json_object("gateway", "$.transactionId").try_cast("bigint").alias("transaction_id"),
    ).where(F.col("day").isNotNull())


def feed_batch_audit(spark: SparkSession, txn, base: str, first, last, width: int = BATCH_WIDTH,
                     root: str = FEED_ROOT, marker: str = MARKER) -> DataFrame:
    """The written feed batch files of each day in [first, last], checked
    against that day's issuing headers.

    One row per (day, batch file) with the file's record count and id range,
    and the day's totals: expected records (distinct issuing header rows),
    delivered records, ``missing`` (expected but not delivered), ``surplus``
    (delivered more often than expected, or not expected at all),
    ``misplaced`` (in another batch file than its id calls for) and whether
    the completion marker is present. ``complete`` holds when the marker is
    there and nothing is missing, surplus or misplaced. A day with headers
    but no files has one row with a NULL batch file.

    Records are compared per (day, id) with their multiplicities in one
    shuffle join, so a day holding most of the rows is spread over tasks;
    the files are parsed once, and the per-file figures come from the same
    per-(day, id, file) aggregate.
    """
    lo, hi = as_date(first), as_date(last)
    delivered = delivered_feed_records(spark, base, root).where(F.col("day").between(F.lit(lo), F.lit(hi)))
    header_ids = feed.headers_by_day(txn, lo, hi).select(F.col("feed_day").alias("day"), "transaction_id")
    expected = (with_batch_files(header_ids, width, day_col="day")
                .groupBy("day", "transaction_id")
                .agg(F.count(F.lit(1)).alias("e"), F.first("batch_file").alias("expected_file")))
    got = delivered.groupBy("day", "transaction_id", "batch_file").agg(F.count(F.lit(1)).alias("n"))
    j = got.join(expected, ["day", "transaction_id"], "full")
    per_id = j.groupBy("day", "transaction_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("delivered"),
        F.coalesce(F.max("e"), F.lit(0)).alias("expected"),
        F.coalesce(F.sum(F.when(F.col("batch_file") != F.col("expected_file"), F.col("n"))), F.lit(0))
        .alias("misplaced"))
    per_day = per_id.groupBy("day").agg(
        F.sum("expected").cast("bigint").alias("day_expected"),
        F.sum("delivered").cast("bigint").alias("day_delivered"),
        F.sum(F.greatest(F.col("expected") - F.col("delivered"), F.lit(0))).cast("bigint").alias("missing"),
        F.sum(F.greatest(F.col("delivered") - F.col("expected"), F.lit(0))).cast("bigint").alias("surplus"),
        F.sum("misplaced").cast("bigint").alias("misplaced"))
    per_file = got.groupBy("day", "batch_file").agg(
        F.sum("n").alias("records"),
        F.min("transaction_id").alias("min_id"),
        F.max("transaction_id").alias("max_id"))
    # A window over the (few) file rows of a day, so the per-file plan is reused as it is.
    per_file = per_file.withColumn("has_marker", F.max(F.col("batch_file") == F.lit(marker))
                                   .over(Window.partitionBy("day")))
    out = per_day.join(per_file, "day", "left")
    has_marker = F.coalesce(F.col("has_marker"), F.lit(False))
    return out.select(
        "day", "batch_file",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "min_id", "max_id",
        "day_expected", "day_delivered", "missing", "surplus", "misplaced",
        has_marker.alias("has_marker"),
        (has_marker & (F.col("missing") == 0) & (F.col("surplus") == 0) & (F.col("misplaced") == 0))
        .alias("complete"))
