"""Assignment periods, corrections, member tables, table refreshes and the daily run."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from collections import Counter

import pytest

from cardwright import runs
from cardwright.plans import assignments, audits, campaign, dimensions, feed, members
from cardwright.sinks.exports import refresh_table
from cardwright.warehouse import open_warehouse
from tests.helpers import df_rows
from tests.tables import D, DETAIL_SCHEMA, PARTICIPANT_SCHEMA, TERMINAL_SCHEMA, apps, cards, ts, txn, txn_row


def test_periods_give_back_every_day(spark, sf001):
    w = open_warehouse(spark, sf001)
    history = assignments.assignment_history(w.participant, w.terminal).persist()
    for day in ("2024-07-01", "2024-08-14", "2024-08-15", "2024-08-20", "2024-08-30", "2024-09-30"):
        daily = dimensions.hierarchy_flatten(w.participant, w.terminal, day).distinct()
        assert df_rows(assignments.assignments_on(history, day)) == df_rows(daily)


def test_periods_of_a_made_up_hierarchy(spark):
    days = [D + dt.timedelta(days=k) for k in (0, 1, 4, 5, 6, 7)]
    p, t = [], []
    for k, d in enumerate(days):
        p += [(1, None, "New" if k >= 4 else "Old ", d), (2, 1, "Outlet", d), (3, 2, "Site", d)]
        if k != 2:  # absent on a snapshot day: the period ends and a new one starts
            t += [(3, " T1", d), (3, "T1", d)]
        else:
            t += [(3, "T2", d)]
    p.append((1, None, "Old", D + dt.timedelta(days=2)))  # a day on which only one table has rows
    history = assignments.assignment_history(spark.createDataFrame(p, PARTICIPANT_SCHEMA), spark.createDataFrame(t, TERMINAL_SCHEMA))
    got = sorted((r.terminal_id, r.participant_name, r.valid_from, r.valid_to) for r in history.collect())
    assert got == sorted([("T1", "Old", days[0], days[1]), ("T2", "Old", days[2], days[2]), ("T1", "Old", days[3], days[3]), ("T1", "New", days[4], days[5])])


def _record(r):
    """A feed record as comparable values, JSON parsed."""
    return tuple(json.dumps(json.loads(r[c]), sort_keys=True) if c in feed.JSON_COLUMNS else r[c] for c in feed.FEED_COLUMNS)


def test_corrections_are_the_records_that_differ(spark, sf001):
    w = open_warehouse(spark, sf001)
    tables = (w.txn, w.txn_detail, w.contact, w.participant, w.terminal, w.outlet)
    for day, new in (("2024-08-10", "2024-08-31"), ("2024-08-10", "2024-08-20")):
        old = Counter(map(_record, feed.transaction_feed(*tables, day).collect()))
        fresh = Counter(map(_record, feed.transaction_feed(*tables, day, snapshot_day=new).collect()))
        found = feed.feed_corrections(*tables, day, new).collect()
        assert Counter(map(_record, found)) == fresh - old and found
        assert all(r.changed and set(r.changed) <= set(feed.CORRECTABLE) for r in found)
    assert feed.feed_corrections(*tables, "2024-08-10", "2024-08-10").count() == 0


def test_reasons_and_rewards_cover_all_registered_cards(spark, sf001):
    w = open_warehouse(spark, sf001)
    missed = {r.card_no for r in runs.unrewarded_card_reasons(spark, sf001).collect()}
    won = {r.card_no for r in campaign.qualifying_transactions(w.txn, w.card, w.app_member, D).collect()}
    registered = {r.card_no for r in runs.card_profile(spark, sf001).collect()}
    assert not missed & won and registered <= missed | won


def test_each_reason_on_made_up_cards(spark):
    card = cards(spark, [(str(k), D.replace(day=1), None, None, "n", None) for k in range(1, 7)] + [("1", D.replace(day=2), None, None, "n", None)])
    member = apps(spark, [(k, ts(D.replace(day=2))) for k in (2, 3, 4, 5, 6)] + [(1, dt.datetime(2024, 7, 1))])
    rows = [txn_row(1, "1"), txn_row(3, "3", amount=29.99), txn_row(4, "3", amount=None), txn_row(5, "4", when=ts(dt.date(2024, 7, 23)), day=D.replace(day=2)),
            txn_row(6, "5"), txn_row(7, "6", code="1"), txn_row(8, "VOID", code="1")]
    got = {r.card_no: r.reason for r in members.unrewarded_card_reasons(txn(spark, rows), card, member, D).collect()}
    assert got == {1: "no_campaign_install", 2: "no_campaign_purchase", 3: "below_minimum", 4: "outside_window", 6: "no_campaign_purchase"}


def test_refresh_reads_its_own_table_and_changes_columns(spark, scratch):
    name, path = "refreshed_" + os.path.basename(scratch).replace("-", "_"), f"{scratch}/table"
    refresh_table(spark.range(5), name, path)
    assert df_rows(refresh_table(spark.sql(f"SELECT id * 2 AS twice, 'x' AS label FROM {name} WHERE id > 2"), name, path)) == [(6, "x"), (8, "x")]
    with pytest.raises(Exception):
        refresh_table(spark.sql(f"SELECT raise_error('made up') AS twice FROM {name}"), name, path)
    assert spark.table(name).count() == 2
    assert refresh_table(spark.table(name).where("twice < 0"), name, path).count() == 0 and spark.table(name).columns == ["twice", "label"]


def test_daily_run_can_be_repeated(spark, sf001, scratch):
    first = df_rows(runs.daily_delivery_run(spark, sf001, base=scratch))
    runs.daily_delivery_run(spark, sf001, run_day="2024-08-12", base=scratch)
    files = lambda: sorted((p, os.path.getsize(p)) for p in glob.glob(f"{scratch}/**/*.csv", recursive=True))
    before = [(os.path.dirname(p), size) for p, size in files()]
    assert df_rows(runs.daily_delivery_run(spark, sf001, base=scratch)) == first
    assert [(os.path.dirname(p), size) for p, size in files()] == before
    assert {r[:2] for r in first} == {("first_purchase", dt.date(2024, 8, 11)), ("transaction_feed", dt.date(2024, 8, 10))}
    w = open_warehouse(spark, sf001)
    sent = feed.transaction_feed(w.txn, w.txn_detail, w.contact, w.participant, w.terminal, w.outlet, "2024-08-10", hierarchy_day="2024-08-11")
    assert sorted(str(r[5]) for r in first if r[0] == "transaction_feed") == sorted(r.partner for r in sent.collect())


def test_amounts_are_compared_with_all_lines_of_each_delivery(spark):
    later = D + dt.timedelta(days=1)
    headers = [txn_row(1, amount=30.0), txn_row(1, amount=30.0), txn_row(1, amount=31.0, day=later), txn_row(2, amount=None, code=" 4"),
               txn_row(3, amount=5.0), txn_row(4, amount=9.0, code="7"), txn_row(5, amount=10.004)]
    values = [(1, "10"), (1, " 20.0"), (2, "NaN"), (4, "1"), (5, "5"), (5, "5"), (6, "1")]
    lines = spark.createDataFrame([(k, "1", "1", 1.0, v, None, None) for k, v in values], DETAIL_SCHEMA)
    got = audits.amount_mismatches(txn(spark, headers), lines)
    assert df_rows(got) == sorted([(D, 2, None, 0.0, 1), (later, 1, 31.0, 30.0, 2)], key=str)


def test_scenarios_agree_with_the_campaign_and_with_each_other(spark, sf001):
    w = open_warehouse(spark, sf001)
    got = {(r.minimum_amount, r.window_end): r for r in runs.campaign_scenarios(spark, sf001).collect()}
    assert len(got) == 20
    winners = campaign.first_qualifying_per_card(w.txn, w.card, w.app_member, "2024-09-30")
    assert got[30.0, 30].cards == winners.count() > 0
    for (least, end), r in got.items():
        assert all(r.cards >= o.cards for (m, e), o in got.items() if m >= least and e <= end)
    none = campaign.campaign_scenarios(w.txn.limit(0), w.card, w.app_member, "2024-09-30", [30], [7, 30])
    assert df_rows(none) == [(30.0, 30, 0, 0.0), (30.0, 7, 0, 0.0)]
