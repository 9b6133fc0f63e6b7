"""Ready-to-run jobs over a warehouse folder, with the programme's defaults.

Each function takes a session and the folder holding the tables
(``<root>/<table>.parquet``), runs one job with its standard parameters and
returns the result as a DataFrame. Jobs that deliver files write them under
a new folder below the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.text import strip_all_strings as strip_all
from cardwright.plans import assignments, audits, backfill, campaign, delivery, dimensions, feed, holders, idle, members
from cardwright.session import cut_lineage, work_dir
from cardwright.sinks import csv as csv_sink
from cardwright.sinks import exports
from cardwright.sources import files as file_sources
from cardwright.sources import sql as sql_sources
from cardwright.streaming import feeds as feed_streams
from cardwright.streaming import idle as idle_stream
from cardwright.warehouse import SNAPSHOT_TABLES, open_warehouse

# Standard parameters of the programme's daily runs.
OBSERVATION_DAY = dt.date(2024, 8, 10)
CAMPAIGN_FIRST_DAY = dt.date(2024, 7, 22)
BUSINESS_FIRST_DAY = dt.date(2024, 7, 1)
BUSINESS_LAST_DAY = dt.date(2024, 9, 30)
BATCH_LO = 410000000000
BATCH_HI = 410000100000
NEW_SNAPSHOT_DAY = dt.date(2024, 8, 31)
RUN_DAY = dt.date(2024, 8, 11)
EXPORT_FIRST_DAY = dt.date(2024, 8, 8)
EXPORT_LAST_DAY = dt.date(2024, 8, 10)


def _wh(spark, root):
    return open_warehouse(spark, root)


def _feed_tables(w):
    return w.txn, w.txn_detail, w.contact, w.participant, w.terminal, w.outlet


# ---- first-purchase campaign ------------------------------------------------

def qualifying_transactions(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return campaign.qualifying_transactions(w.txn, w.card, w.app_member, OBSERVATION_DAY)


def first_qualifying_per_card(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return campaign.first_qualifying_per_card(w.txn, w.card, w.app_member, OBSERVATION_DAY)


def first_purchase_extract(spark: SparkSession, root: str, day=OBSERVATION_DAY, prefix: str | None = None) -> DataFrame:
    """The daily extract, written as one CSV under ``<prefix>/<day>/`` with its
    comma report beside it; returns the delivered rows."""
    w = _wh(spark, root)
    prefix = prefix or work_dir(spark, "first_purchase")
    return campaign.run_daily_extract(w.txn, w.card, w.app_member, day, prefix)


def campaign_funnel(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return campaign.campaign_funnel(w.txn, w.card, w.app_member, OBSERVATION_DAY)


def comma_audit(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return campaign.comma_audit(w.txn, w.card, w.app_member, OBSERVATION_DAY)


def first_purchase_backfill(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    w = _wh(spark, root)
    prefix = prefix or work_dir(spark, "first_purchase")
    return backfill.run_first_purchase_backfill(spark, w.txn, w.card, w.app_member, CAMPAIGN_FIRST_DAY,
                                                BUSINESS_LAST_DAY, prefix)


def first_purchase_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return campaign.first_purchase_daily_counts(spark, w.txn, w.card, w.app_member, CAMPAIGN_FIRST_DAY,
                                                BUSINESS_LAST_DAY)


def repeat_first_purchase_cards(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return campaign.repeat_first_purchase_cards(w.txn, w.card, w.app_member, CAMPAIGN_FIRST_DAY, BUSINESS_LAST_DAY)


def campaign_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return campaign.campaign_reach_approx(w.txn, w.card, w.app_member, BUSINESS_LAST_DAY)


def first_purchase_stream(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    base = work_dir(spark, "first_purchase_stream")
    return feed_streams.run_first_purchase_stream(spark, f"{root.rstrip('/')}/txn*.parquet", w.card, w.app_member,
                                                  f"{base}/out", f"{base}/checkpoint")


# ---- dimensions ---------------------------------------------------------------

def snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.snapshot_scan(_wh(spark, root).participant, OBSERVATION_DAY)


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return dimensions.snapshot_coverage(spark, {n: w.table(n) for n in SNAPSHOT_TABLES})


def hierarchy_flatten(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return dimensions.hierarchy_flatten(w.participant, w.terminal, OBSERVATION_DAY)


def feed_terminal_locations(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return dimensions.feed_terminal_locations(w.participant, w.terminal, w.outlet, OBSERVATION_DAY)


def feed_group_codes(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.feed_group_codes(_wh(spark, root).group_ref, OBSERVATION_DAY)


def feed_contacts(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.feed_contacts(_wh(spark, root).contact, OBSERVATION_DAY)


def card_identity(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.card_identity(_wh(spark, root).contact, OBSERVATION_DAY)


def participant_ancestry(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.participant_ancestry(_wh(spark, root).participant, OBSERVATION_DAY)


def terminal_root_partner(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return dimensions.terminal_root_partner(w.participant, w.terminal, OBSERVATION_DAY)


# ---- transaction feed -----------------------------------------------------------

def id_range_filter(spark: SparkSession, root: str) -> DataFrame:
    return feed.issuing_headers(_wh(spark, root).txn, OBSERVATION_DAY, BATCH_LO, BATCH_HI)


def enriched_lines(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return feed.enriched_lines(w.txn, w.txn_detail, w.group_ref, OBSERVATION_DAY)


def transaction_products(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return feed.transaction_products(w.txn, w.txn_detail, OBSERVATION_DAY)


def transaction_locations(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return feed.transaction_locations(w.txn, w.participant, w.terminal, w.outlet, OBSERVATION_DAY)


def unmatched_terminals(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return feed.unmatched_terminals(w.txn, w.participant, w.terminal, w.outlet, OBSERVATION_DAY)


def transaction_feed(spark: SparkSession, root: str) -> DataFrame:
    return feed.transaction_feed(*_feed_tables(_wh(spark, root)), OBSERVATION_DAY)


def escaped_json_feed(spark: SparkSession, root: str) -> DataFrame:
    return feed.escape_feed_json(transaction_feed(spark, root))


def feed_products_flat(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_products_flat(*_feed_tables(_wh(spark, root)), OBSERVATION_DAY)


def feed_daily_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_daily_reconciliation(*_feed_tables(_wh(spark, root)), BUSINESS_FIRST_DAY, BUSINESS_LAST_DAY)


def transaction_feed_batches(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    base = base or work_dir(spark, "feed")
    return backfill.transaction_feed_batches(spark, *_feed_tables(_wh(spark, root)), OBSERVATION_DAY, base)


def feed_resumable_backfill(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Resume the feed export after the newest finished day in the listing of
    the feed output (the recorded object listing plus files already written)."""
    w = _wh(spark, root)
    base = base or work_dir(spark, "feed")
    listing = w.feed_objects.select("path").unionByName(backfill.output_listing(spark, base))
    return backfill.feed_resumable_backfill(spark, *_feed_tables(w), listing, base, BUSINESS_LAST_DAY)


def feed_batch_audit(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Export the pending feed days (after the newest finished day of the
    recorded listing) and audit the written batch files of those days
    against their issuing headers."""
    w = _wh(spark, root)
    base = base or work_dir(spark, "feed")
    listing = w.feed_objects.select("path")
    first = backfill.latest_complete_partition(listing).first()["latest_day"] + dt.timedelta(days=1)
    backfill.feed_resumable_backfill(spark, *_feed_tables(w), listing, base, BUSINESS_LAST_DAY)
    return backfill.feed_batch_audit(spark, w.txn, base, first, BUSINESS_LAST_DAY)


def transaction_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    base = work_dir(spark, "feed_stream")
    return feed_streams.run_transaction_feed_stream(spark, f"{root.rstrip('/')}/txn*.parquet", w.txn_detail,
                                                    w.contact, w.participant, w.terminal, w.outlet,
                                                    f"{base}/out", f"{base}/checkpoint")


# ---- backfill bookkeeping -------------------------------------------------------

def latest_complete_partition(spark: SparkSession, root: str) -> DataFrame:
    return backfill.latest_complete_partition(_wh(spark, root).feed_objects)


def pending_feed_days(spark: SparkSession, root: str) -> DataFrame:
    return backfill.pending_feed_days(spark, _wh(spark, root).feed_objects, BUSINESS_LAST_DAY)


# ---- audits and metrics ---------------------------------------------------------

def card_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.card_key_audit(_wh(spark, root).txn)


def duplicate_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_transaction_ids(_wh(spark, root).txn)


def amount_mismatches(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return audits.amount_mismatches(w.txn, w.txn_detail)


def campaign_scenarios(spark: SparkSession, root: str, day=dt.date(2024, 9, 30), minimum_amounts=(10, 20, 30, 50, 100),
                       window_ends=(7, 14, 30, 60)) -> DataFrame:
    w = _wh(spark, root)
    return campaign.campaign_scenarios(w.txn, w.card, w.app_member, day, minimum_amounts, window_ends)


def orphan_detail_lines(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return audits.orphan_detail_lines(w.txn, w.txn_detail)


def late_transactions(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_transactions(_wh(spark, root).txn)


def daily_active_cards_approx(spark: SparkSession, root: str) -> DataFrame:
    return audits.daily_active_cards_approx(_wh(spark, root).txn)


def txn_value_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return audits.txn_value_quantiles_approx(_wh(spark, root).txn)


def limited_query(spark: SparkSession, root: str) -> DataFrame:
    return audits.limited_query(_wh(spark, root).txn, 1000)


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return audits.contact_history(w.card, w.contact)


def sql_source(spark: SparkSession, root: str) -> DataFrame:
    return sql_sources.sql_source(_wh(spark, root), sql_sources.DAILY_ISSUING_SQL,
                                  {"first": BUSINESS_FIRST_DAY, "last": BUSINESS_LAST_DAY})


# ---- idle machines --------------------------------------------------------------

def idle_runs(spark: SparkSession, root: str) -> DataFrame:
    return idle.idle_runs(_wh(spark, root).usage_samples)


def idle_periods(spark: SparkSession, root: str) -> DataFrame:
    return idle.idle_periods(_wh(spark, root).usage_samples)


def idle_runs_stream(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "idle_stream")
    return idle_stream.run_idle_stream(spark, f"{root.rstrip('/')}/usage_samples*.parquet", f"{base}/out",
                                       f"{base}/checkpoint")


# ---- sinks ----------------------------------------------------------------------

def _day_txn(w, day=OBSERVATION_DAY) -> DataFrame:
    return w.txn.where(F.col("partition_dt") == F.lit(day))


def escaped_csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the day's transactions as escaped CSV and read the files back."""
    w = _wh(spark, root)
    rows = _day_txn(w)
    out = work_dir(spark, "escaped_csv")
    csv_sink.write_escaped_csv(rows, out)
    return file_sources.read_csv_files(spark, out, rows.schema)


def escaped_csv_gzip_sink(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    rows = _day_txn(w)
    out = work_dir(spark, "escaped_csv_gz")
    csv_sink.write_escaped_csv(rows, out, compression="gzip")
    return file_sources.read_csv_files(spark, out, rows.schema, suffixes=(".csv.gz",), encoding="gzip")


def quoted_csv_gzip_sink(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    rows = _day_txn(w)
    out = work_dir(spark, "quoted_csv_gz")
    csv_sink.write_quoted_csv_gzip(rows, out)
    return csv_sink.read_quoted_csv(spark, out, rows.schema)


def parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    rows = _wh(spark, root).txn_detail
    out = work_dir(spark, "parquet")
    exports.write_parquet(rows, out)
    return spark.read.parquet(out)


def partitioned_parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    rows = _wh(spark, root).txn
    out = work_dir(spark, "partitioned_parquet")
    exports.write_partitioned_parquet(rows, out, "partition_dt")
    return file_sources.partitioned_parquet_scan(spark, out)


def table_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Load all contact rows into a table, then replace its contents with one day."""
    contact = _wh(spark, root).contact
    location = work_dir(spark, "contact_table")
    name = "contact_snapshot_" + location.rsplit("-", 1)[-1]
    exports.overwrite_table(contact, name, location)
    exports.overwrite_table(contact.where(F.col("snapshot_date") == F.lit(OBSERVATION_DAY)), name)
    return spark.table(name)


def dated_export(spark: SparkSession, root: str) -> DataFrame:
    """Export each day's transactions under ``<prefix>/<day>/``, re-run the last
    day with no rows, and read every day folder back."""
    w = _wh(spark, root)
    prefix = work_dir(spark, "dated_export")
    for d in exports.days_between(EXPORT_FIRST_DAY, EXPORT_LAST_DAY):
        exports.export_day(_day_txn(w, d), prefix, d, single_file=False)
    exports.export_day(_day_txn(w, EXPORT_LAST_DAY).limit(0), prefix, EXPORT_LAST_DAY, single_file=False)
    return read_dated_export(spark, prefix, w.txn.schema)


def read_dated_export(spark: SparkSession, prefix: str, schema) -> DataFrame:
    frames = []
    for d in exports.days_between(EXPORT_FIRST_DAY, EXPORT_LAST_DAY):
        back = file_sources.read_csv_files(spark, exports.day_folder(prefix, d), schema)
        frames.append(back.select(F.lit(d).alias("export_day"), *schema.names))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_by_extension(spark: SparkSession, root: str, extension: str = ".csv") -> DataFrame:
    w = _wh(spark, root)
    rows = _day_txn(w)
    target = work_dir(spark, "export") + "/transactions" + extension
    fmt = exports.write_by_extension(rows, target)
    if fmt == "parquet":
        return spark.read.parquet(target)
    if fmt == "csv.gz":
        return file_sources.read_csv_files(spark, target, rows.schema, suffixes=(".csv.gz",), encoding="gzip")
    return file_sources.read_csv_files(spark, target, rows.schema)


# ---- programme reports ----------------------------------------------------------

def partner_daily_issuance(spark: SparkSession, root: str) -> DataFrame:
    return feed.partner_daily_issuance(*_feed_tables(_wh(spark, root)), BUSINESS_FIRST_DAY, BUSINESS_LAST_DAY)


def contact_changes(spark: SparkSession, root: str) -> DataFrame:
    return audits.contact_changes(_wh(spark, root).contact)


def card_reissue_history(spark: SparkSession, root: str) -> DataFrame:
    return audits.card_reissue_history(_wh(spark, root).card)


# ---- members and holders ----------------------------------------------------------

def _report(spark: SparkSession, rows: DataFrame, label: str, table: str | None) -> DataFrame:
    """Replace the named report table, or make a new one below the checkpoint folder."""
    if table:
        return exports.refresh_table(rows, table)
    path = work_dir(spark, label)
    return exports.refresh_table(rows, f"{label}_{path.rsplit('-', 1)[-1]}", path)


def repeat_reward_holders(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return holders.repeat_reward_holders(w.card, w.contact, w.txn, w.app_member, BUSINESS_LAST_DAY)


def terminal_assignment_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    w = _wh(spark, root)
    return _report(spark, assignments.assignment_history(w.participant, w.terminal), "terminal_assignments", table)


def card_profile(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    w = _wh(spark, root)
    return _report(spark, members.card_profile(w.card, w.app_member, w.contact, w.txn, OBSERVATION_DAY), "card_profile", table)


def unrewarded_card_reasons(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return members.unrewarded_card_reasons(w.txn, w.card, w.app_member, OBSERVATION_DAY)


# ---- corrections, refreshes and the daily run ---------------------------------------

def feed_corrections(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_corrections(*_feed_tables(_wh(spark, root)), OBSERVATION_DAY, NEW_SNAPSHOT_DAY)


def sql_table_refresh(spark: SparkSession, root: str, text: str = sql_sources.PAYMENT_MODE_SQL, table: str | None = None) -> DataFrame:
    """Replace a reporting table by the whole result of a SQL text over the warehouse."""
    return _report(spark, sql_sources.sql_source(_wh(spark, root), text), "sql_report", table)


def daily_delivery_run(spark: SparkSession, root: str, run_day=RUN_DAY, base: str | None = None) -> DataFrame:
    base = base or work_dir(spark, "daily_delivery")
    return delivery.daily_delivery_run(_wh(spark, root), run_day, f"{base}/first_purchase", f"{base}/feed")


# ---- single operators over the tables ---------------------------------------------

def header_detail_join(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return feed.header_detail_join(w.txn, w.txn_detail, OBSERVATION_DAY)


def strip_all_strings(spark: SparkSession, root: str) -> DataFrame:
    """The day's transactions with every text column stripped of edge whitespace."""
    return strip_all(_day_txn(_wh(spark, root)))


def partition_path_date(spark: SparkSession, root: str) -> DataFrame:
    return backfill.object_dates(_wh(spark, root).feed_objects.select("path"))


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day from the first to the last landing day of the transactions."""
    bounds = _wh(spark, root).txn.agg(F.min("partition_dt").alias("lo"), F.max("partition_dt").alias("hi"))
    return bounds.select(F.explode(F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi"))
                                   .otherwise(F.array())).alias("day"))
