"""Completion markers, pending days and resumable exports."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from cardwright import runs
from cardwright.plans import backfill


def test_latest_marker_compares_dates(spark):
    paths = ["txn_feed/type=issue/year=2024/month=9/day=3/0.csv", "txn_feed/type=issue/year=2024/month=10/day=1/0.csv",
             "txn_feed/type=issue/year=2024/month=11/day=1/1.csv", "txn_feed/type=issue/year=2024/month=12/day=1/10.csv",
             "txn_feed/type=issue/year=2024/month=12/day=2/0.csv.tmp", "archive/txn_feed/type=issue/year=2025/month=1/day=1/0.csv",
             "txn_feed/type=issue/year=2024/month=2/day=30/0.csv"]
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    r = backfill.latest_complete_partition(listing).first()
    assert (r.latest_day, r.markers) == (dt.date(2024, 10, 1), 2)
    empty = backfill.latest_complete_partition(listing.limit(0)).first()
    assert (empty.latest_day, empty.markers) == (dt.date(2024, 7, 2), 0)
    days = [r.day for r in backfill.pending_feed_days(spark, listing, "2024-10-03").collect()]
    assert days == [dt.date(2024, 10, 2), dt.date(2024, 10, 3)]
    assert backfill.pending_feed_days(spark, listing, "2024-09-30").count() == 0


def test_feed_batches_names_and_marker(spark, sf001, scratch):
    rows = runs.transaction_feed_batches(spark, sf001, base=scratch)
    folder = backfill.feed_day_folder(scratch, "2024-08-10")
    assert folder.endswith("year=2024/month=8/day=10")
    names = sorted(os.path.basename(p) for p in glob.glob(folder + "/*.csv"))
    assert "0.csv" in names and set(names) == {r.batch_file for r in rows.select("batch_file").distinct().collect()}
    assert rows.count() == runs.transaction_feed(spark, sf001).count()


def test_feed_backfill_resumes_without_duplicates(spark, sf001, scratch):
    from cardwright.warehouse import open_warehouse
    w = open_warehouse(spark, sf001)
    tables = (w.txn, w.txn_detail, w.contact, w.participant, w.terminal, w.outlet)
    seed = spark.createDataFrame([("txn_feed/type=issue/year=2024/month=9/day=20/0.csv",)], "path string")
    listing = lambda: seed.unionByName(backfill.output_listing(spark, scratch))
    part1 = backfill.feed_resumable_backfill(spark, *tables, listing(), scratch, "2024-09-23")
    days1 = {r.feed_day for r in part1.select("feed_day").distinct().collect()}
    part2 = backfill.feed_resumable_backfill(spark, *tables, listing(), scratch, "2024-09-30")
    days2 = {r.feed_day for r in part2.select("feed_day").distinct().collect()}
    assert days1 == {dt.date(2024, 9, 21), dt.date(2024, 9, 22), dt.date(2024, 9, 23)}
    assert not (days1 & days2) and max(days2) == dt.date(2024, 9, 30) and min(days2) == dt.date(2024, 9, 24)
    expected = w.txn.where(F.col("partition_dt") > "2024-09-20").where(
        F.regexp_replace("tx_type_code", r"(?U)^\s+|\s+$", "").isin("0", "4")).distinct().count()
    assert part1.count() + part2.count() == expected
    third = backfill.feed_resumable_backfill(spark, *tables, listing(), scratch, "2024-09-30")
    assert third.count() == 0


def test_first_purchase_backfill_resumes(spark, sf001, scratch):
    from cardwright.warehouse import open_warehouse
    w = open_warehouse(spark, sf001)
    args = (spark, w.txn, w.card, w.app_member, "2024-08-01", "2024-08-06", scratch)
    backfill.run_first_purchase_backfill(*args[:5], "2024-08-02", scratch)
    assert len(glob.glob(scratch + "/*/*.csv")) == 2
    rows = backfill.run_first_purchase_backfill(*args)
    files = sorted(glob.glob(scratch + "/*/*.csv"))
    assert len(files) == 6
    lines = sum(len(open(f).read().splitlines()) - 1 for f in files)
    assert lines == rows.count()


def _feed_tables(spark, days):
    from tests.tables import (CONTACT_SCHEMA, DETAIL_SCHEMA, OUTLET_SCHEMA, PARTICIPANT_SCHEMA, TERMINAL_SCHEMA)
    participant = spark.createDataFrame([(1, None, "Partner", d) for d in days] + [(10, 1, "Outlet", d) for d in days]
                                        + [(100, 10, "Site", d) for d in days], PARTICIPANT_SCHEMA)
    terminal = spark.createDataFrame([(100, "T1", d) for d in days], TERMINAL_SCHEMA)
    outlet = spark.createDataFrame([(10, 3.0, 101.0, d) for d in days], OUTLET_SCHEMA)
    contact = spark.createDataFrame([("1001", "a@x", None, d) for d in days], CONTACT_SCHEMA)
    detail = spark.createDataFrame([(3, "300001", "12", 1.0, "5.0", "5", None)], DETAIL_SCHEMA)
    return detail, contact, participant, terminal, outlet


def test_feed_batch_audit_finds_missing_repeated_and_misplaced_records(spark, scratch):
    import shutil
    from tests.tables import D, txn, txn_row

    d1, d2 = D - dt.timedelta(days=1), D - dt.timedelta(days=2)
    # Day D: ids 1..25 (id 5 twice with different amounts, so two records), one non-issuing row.
    rows = [txn_row(i, day=D) for i in range(1, 26)] + [txn_row(5, day=D, amount=70.0), txn_row(40, day=D, code="1")]
    rows += [txn_row(i, day=d1) for i in range(101, 111)]       # written and left intact
    rows += [txn_row(i, day=d2) for i in range(201, 204)]       # never written
    t = txn(spark, rows)
    tables = _feed_tables(spark, [D, d1, d2])
    for day in (D, d1):
        backfill.transaction_feed_batches(spark, t, *tables, day, scratch, width=4)

    clean = backfill.feed_batch_audit(spark, t, scratch, d2, D, width=4).collect()
    by_day = {}
    for r in clean:
        by_day.setdefault(r.day, []).append(r)
    assert all(r.complete for d in (D, d1) for r in by_day[d])
    assert sum(r.records for r in by_day[D]) == 26 and by_day[D][0].day_expected == 26
    assert len(by_day[D]) == 7 and {r.batch_file for r in by_day[D]} == {f"{i}.csv" for i in range(7)}
    assert [(r.batch_file, r.records, r.missing, r.complete) for r in by_day[d2]] == [(None, 0, 3, False)]

    folder = backfill.feed_day_folder(scratch, D)
    removed = folder + "/3.csv"
    copied = folder + "/1.csv"
    removed_n = next(r.records for r in by_day[D] if r.batch_file == "3.csv")
    copied_n = next(r.records for r in by_day[D] if r.batch_file == "1.csv")
    os.remove(removed)
    shutil.copy(copied, folder + "/9.csv")

    damaged = {(r.day, r.batch_file): r for r in backfill.feed_batch_audit(spark, t, scratch, d2, D, width=4).collect()}
    r = damaged[(D, "0.csv")]
    assert (r.missing, r.surplus, r.misplaced, r.has_marker, r.complete) == (removed_n, copied_n, copied_n, True, False)
    assert r.day_delivered == 26 - removed_n + copied_n
    assert (D, "3.csv") not in damaged and damaged[(D, "9.csv")].records == copied_n
    assert damaged[(d1, "0.csv")].complete
