"""First-purchase campaign rules on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardwright.plans import campaign
from tests.tables import D, apps, cards, ts, txn, txn_row

REG = dt.date(2024, 8, 1)


def _members(spark, keys=("1001",), mobile="555", name="Ann, Lee\t"):
    c = cards(spark, [(k, REG, mobile, "0555", name, "a@x") for k in keys])
    a = apps(spark, [(int(k.strip()), ts(REG, 9)) for k in keys])
    return c, a


def _extract(spark, rows, day=D, **kw):
    c, a = _members(spark, **kw)
    return campaign.first_purchase_extract(txn(spark, rows), c, a, day).collect()


def test_yesterdays_winner_is_not_reported_again(spark):
    rows = [txn_row(1, day=D - dt.timedelta(days=1)), txn_row(2, day=D)]
    assert _extract(spark, rows) == []


def test_minimum_amount_is_inclusive(spark):
    rows = [txn_row(1, amount=29.99), txn_row(2, amount=30.0)]
    got = _extract(spark, rows)
    assert [r.transaction_id for r in got] == [2]


def test_lowest_id_wins_even_if_later_in_time(spark):
    rows = [txn_row(1, when=ts(D, 20)), txn_row(2, when=ts(D, 8))]
    assert [r.transaction_id for r in _extract(spark, rows)] == [1]


def test_padded_and_zero_prefixed_cards_are_one_card(spark):
    c, a = _members(spark, keys=("7",))
    rows = [txn_row(5, card=" 7"), txn_row(6, card="007")]
    got = campaign.first_purchase_extract(txn(spark, rows), c, a, D).collect()
    assert [(r.card_no, r.transaction_id) for r in got] == [(7, 5)]


def test_day_window_bounds(spark):
    # registration -3, -2, 30 and 31 days from the purchase day; install always valid
    rows, members = [], []
    for k, off in enumerate((-3, -2, 30, 31)):
        key = str(2000 + k)
        rows.append(txn_row(10 + k, card=key))
        members.append((key, D - dt.timedelta(days=off)))
    c = cards(spark, [(k, r, "5", "5", "n", "e") for k, r in members])
    a = apps(spark, [(int(k), ts(D - dt.timedelta(days=5), 1)) for k, _ in members])
    got = campaign.qualifying_transactions(txn(spark, rows), c, a, D).collect()
    assert sorted(r.reg_day_diff for r in got) == [-2, 30]
    assert {r.app_day_diff for r in got} == {5}


def test_missing_card_or_app_row_drops_the_purchase(spark):
    c = cards(spark, [("1001", REG, "5", "5", "n", "e")])
    a = apps(spark, [(1002, ts(REG))])
    rows = [txn_row(1, card="1001"), txn_row(2, card="1002")]
    assert campaign.qualifying_transactions(txn(spark, rows), c, a, D).count() == 0


def test_non_issuing_types_and_bad_text_on_them_are_ignored(spark):
    rows = [txn_row(1, code="1", card="VOID"), txn_row(2, code=" 4"), txn_row(3, code="0\t"), txn_row(4, code="04")]
    got = campaign.qualifying_transactions(txn(spark, rows), *_members(spark), D).collect()
    assert sorted(r.transaction_id for r in got) == [2, 3]


def test_delivered_text_is_scrubbed_and_falls_back(spark):
    got = _extract(spark, [txn_row(1)], mobile=None)
    assert got[0].mobile == "0555" and got[0].name == "Ann Lee" and got[0].partition_dt == "2024-08-10"
    got = _extract(spark, [txn_row(1)], mobile="")
    assert got[0].mobile == ""


def test_comma_audit_reports_raw_values(spark):
    c, a = _members(spark)
    got = campaign.comma_audit(txn(spark, [txn_row(1)]), c, a, D).collect()
    assert [(r.column_name, r.value) for r in got] == [("name", "Ann, Lee\t")]


def test_backfill_equals_daily_extract_for_each_day(spark):
    days = [D - dt.timedelta(days=k) for k in range(4)]
    keys = ("1001", "1002", "1003")
    # made-up history: card 1002 gets a lower id delivered late, so it is reported twice
    rows = [txn_row(30, card="1001", day=days[3]), txn_row(31, card="1002", day=days[2]),
            txn_row(20, card="1002", day=days[0], when=ts(days[1])), txn_row(32, card="1003", day=days[1]),
            txn_row(33, card="1003", day=days[0])]
    c, a = _members(spark, keys=keys)
    t = txn(spark, rows)
    back = campaign.first_purchase_backfill(t, c, a, days[3], days[0])
    for d in days:
        want = sorted(tuple(r) for r in campaign.first_purchase_extract(t, c, a, d).collect())
        got = sorted(tuple(r)[1:] for r in back.where(F.col("observation_day") == d).collect())
        assert got == want
    rep = campaign.repeat_first_purchase_cards(t, c, a, days[3], days[0]).collect()
    assert [(r.card_no, r.days, r.first_txn, r.last_txn) for r in rep] == [(1002, 2, 31, 20)]
    counts = {r.observation_day: r.new_cards
              for r in campaign.first_purchase_daily_counts(spark, t, c, a, days[3], days[0]).collect()}
    assert counts == {days[3]: 1, days[2]: 1, days[1]: 1, days[0]: 1}
    assert campaign.first_purchase_backfill(t, c, a, days[0], days[3]).count() == 0


def test_strict_card_key_fails_on_qualifying_text(spark):
    import pytest
    c, a = _members(spark)
    rows = [txn_row(1, card="12a")]
    with pytest.raises(Exception):
        campaign.qualifying_transactions(txn(spark, rows), c, a, D).collect()


def test_salting_hot_cards_keeps_results(spark, sf001):
    from cardwright.warehouse import open_warehouse
    w = open_warehouse(spark, sf001)
    plain = campaign.CampaignRules(hot_card_rows=None)
    salted = campaign.CampaignRules(hot_card_rows=5)
    from cardwright.operators.skew import hot_keys
    t = campaign.campaign_txn(w.txn, "2024-09-30", salted)
    assert hot_keys(t, "card_key", 5), "the test needs at least one hot card"
    for fn in (campaign.qualifying_transactions, campaign.first_purchase_extract):
        a = sorted(map(tuple, fn(w.txn, w.card, w.app_member, "2024-09-30", plain).collect()))
        b = sorted(map(tuple, fn(w.txn, w.card, w.app_member, "2024-09-30", salted).collect()))
        assert a == b


def test_daily_extract_writes_csv_and_comma_report(spark, scratch):
    import glob
    import os
    c, a = _members(spark)
    rows = campaign.run_daily_extract(txn(spark, [txn_row(1)]), c, a, D, scratch)
    (csv_file,) = glob.glob(os.path.join(scratch, D.isoformat(), "*.csv"))
    lines = open(csv_file).read().splitlines()
    assert lines[0] == ",".join(campaign.EXTRACT_COLUMNS) and len(lines) == 2 and "Ann Lee" in lines[1]
    audit = spark.read.parquet(os.path.join(scratch, "_comma_audit", D.isoformat())).collect()
    assert [(r.column_name, r.value) for r in audit] == [("name", "Ann, Lee\t")]
    assert [r.transaction_id for r in rows.collect()] == [1]
    empty = campaign.run_daily_extract(txn(spark, [txn_row(1, amount=1.0)]), c, a, D, scratch)
    (csv_file,) = glob.glob(os.path.join(scratch, D.isoformat(), "*.csv"))
    assert empty.count() == 0 and open(csv_file).read() == ",".join(campaign.EXTRACT_COLUMNS) + "\n"


def test_funnel_counts_each_card_once_at_its_first_registration(spark):
    early = REG - dt.timedelta(days=3)
    c = cards(spark, [
        ("1001", REG, "555", None, "Ann", None),      # installs and wins
        (" 1001", early, "555", None, "Ann", None),   # same key registered again, earlier
        ("1002", REG, None, None, "Bo", None),        # installs before the campaign, buys
        ("1003", REG, None, None, "Cy", None),        # non-issuing purchase only
        ("1004", None, None, None, "Di", None),       # no registration day
        ("x-9", REG, None, None, "Ed", None),         # not a card number
    ])
    a = apps(spark, [(1001, ts(REG, 9)), (1002, ts(dt.date(2024, 7, 1))), (1005, ts(REG))])
    t = txn(spark, [txn_row(1, card="1001"), txn_row(2, card="1002"), txn_row(3, card="1003", code="1"),
                    txn_row(4, card="1005")])
    got = {r.registration_day: (r.registered, r.installed, r.purchased, r.qualified)
           for r in campaign.campaign_funnel(t, c, a, D).collect()}
    assert got == {early: (1, 1, 1, 1), REG: (2, 0, 1, 0), None: (1, 0, 0, 0)}
