"""Transaction feed records on hand-built rows (all values made up)."""

from __future__ import annotations

import json

from cardwright.plans import dimensions, feed
from tests.tables import (CONTACT_SCHEMA, D, DETAIL_SCHEMA, GROUP_SCHEMA, OUTLET_SCHEMA, PARTICIPANT_SCHEMA,
                          TERMINAL_SCHEMA, txn, txn_row)


def _dims(spark, contacts=None):
    participant = spark.createDataFrame([
        (1, None, " Partner A ", D), (10, 1, "Outlet X", D), (100, 10, "Site", D),
        (2, None, "Other", D), (20, 2, "Outlet Y", D), (200, 20, "Site", D),
        (1, None, "Old name", D.replace(day=9)),
    ], PARTICIPANT_SCHEMA)
    terminal = spark.createDataFrame([(100, "T1 ", D), (200, "TSTPOS01", D), (100, "T9", D)], TERMINAL_SCHEMA)
    outlet = spark.createDataFrame([(10, 3.1, 101.5, D), (20, 4.0, 102.0, D), (30, None, None, D)], OUTLET_SCHEMA)
    contact = spark.createDataFrame(contacts or [("1001 ", "A@X ", "555", D), ("1001", "b@x", None, D),
                                                 ("1002", None, "777", D), ("1003", None, None, D)], CONTACT_SCHEMA)
    return contact, participant, terminal, outlet


def _feed(spark, rows, lines, contacts=None):
    contact, participant, terminal, outlet = _dims(spark, contacts)
    detail = spark.createDataFrame(lines, DETAIL_SCHEMA)
    return feed.transaction_feed(txn(spark, rows), detail, contact, participant, terminal, outlet, D).collect()


def test_record_shape_and_defaults(spark):
    rows = [txn_row(1, card="1001", terminal=" T1", bonus=None, merch=" R1\t"),
            txn_row(2, card="1003", terminal=None), txn_row(3, card="1002", code="1")]
    lines = [(1, "300001", "12.0", 2.0, "5.5", "5", None), (1, "300001", "12.0", 2.0, "5.5", "5", None),
             (1, "N/A", "X", None, "NaN", "", " 1e1 ")]
    got = {r.cardId: r for r in _feed(spark, rows, lines)}
    assert set(got) == {1001, 1003}
    r = got[1001]
    assert json.loads(r.user) == {"id": "b@x", "type": "email"}
    assert json.loads(r.gateway) == {"id": 1, "transactionId": "1"}
    assert json.loads(r.points) == {"standard": 10.0, "bonus": 0.0}
    assert (r.partner, r.latitude, r.longitude, r.terminalId, r.merchantReference, r.type) == \
        ("Partner A", 3.1, 101.5, "T1", "R1", "issue")
    products = json.loads(r.products)
    assert len(products) == 3 and products == sorted(products, key=lambda p: (p["amount"], p["categoryCode"]))
    assert products[0] == {"amount": 0.0, "categoryCode": "", "points": {"standard": 0.0, "bonus": 10.0},
                           "productCode": 0, "quantity": 0.0}
    assert products[1] == products[2] == {"amount": 5.5, "categoryCode": "12", "points": {"standard": 5.0, "bonus": 0.0},
                                          "productCode": 300001, "quantity": 2.0}
    empty = got[1003]
    assert json.loads(empty.user) == {"id": "", "type": ""}
    assert (empty.partner, empty.latitude, empty.terminalId) == ("", 0.0, None)
    assert json.loads(empty.products) == [{"amount": 0.0, "categoryCode": "", "points": {"standard": 0.0, "bonus": 0.0},
                                           "productCode": 0, "quantity": 0.0}]


def test_repeated_contacts_and_headers_do_not_multiply(spark):
    rows = [txn_row(1, card="1001"), txn_row(1, card="1001")]
    lines = [(1, "1", "1", 1.0, "1", "1", "1")]
    got = _feed(spark, rows, lines)
    assert len(got) == 1 and len(json.loads(got[0].products)) == 1


def test_test_terminals_stay_in_feed_with_defaults(spark):
    got = _feed(spark, [txn_row(1, terminal="TSTPOS01")], [])
    assert (got[0].partner, got[0].latitude, got[0].terminalId) == ("", 0.0, "TSTPOS01")


def test_hierarchy_uses_one_day_and_drops_test_terminals(spark):
    contact, participant, terminal, outlet = _dims(spark)
    h = dimensions.hierarchy_flatten(participant, terminal, D).collect()
    assert sorted(tuple(r) for r in h) == [(1, "Partner A", 10, "Outlet X", "T1"), (1, "Partner A", 10, "Outlet X", "T9")]
    locs = dimensions.feed_terminal_locations(participant, terminal, outlet, D).collect()
    assert len(locs) == 4 and {r.outlet_id for r in locs if r.terminal_id is None} == {20, 30}


def test_group_codes_and_contacts(spark):
    g = spark.createDataFrame([("12", "A", "a", "x", D), ("12.0", "B", None, None, D), ("X", "C", "c", "c", D),
                               (" 7\t", "D", "d", "d", D), (None, "E", "e", "e", D), ("7.5", "F", "f", "f", D)],
                              GROUP_SCHEMA)
    got = sorted(tuple(r) for r in dimensions.feed_group_codes(g, D).collect())
    assert got == [(7, "D", "d", "d"), (12, "B", None, None)]
    contact, *_ = _dims(spark)
    ids = {r.card_no: (r.user_id, r.user_type) for r in dimensions.card_identity(contact, D).collect()}
    assert ids == {1001: ("b@x", "email"), 1002: ("777", "mobile")}


def test_id_range_is_half_open_and_adjacent_ranges_partition(spark):
    t = txn(spark, [txn_row(i) for i in range(10, 20)])
    ids = lambda lo, hi: sorted(r.transaction_id for r in feed.issuing_headers(t, D, lo, hi).collect())
    assert ids(10, 15) == [10, 11, 12, 13, 14]
    assert ids(10, 15) + ids(15, 20) == ids(10, 20)


def test_reconciliation_laws_hold(spark, sf001):
    from cardwright import runs
    for r in runs.feed_daily_reconciliation(spark, sf001).collect():
        assert r.records == r.headers
        assert r.products == r.lines + r.empty_headers


def test_escaped_json_parses_back_to_feed(spark, sf001):
    from cardwright import runs
    plain = {r.gateway: r for r in runs.transaction_feed(spark, sf001).collect()}
    for r in runs.escaped_json_feed(spark, sf001).collect():
        key = r.gateway.replace('\\"', '"')
        for c in feed.JSON_COLUMNS:
            assert json.loads(getattr(r, c).replace('\\"', '"')) == json.loads(getattr(plain[key], c))


def test_salting_hot_cards_keeps_feed(spark, sf001):
    from cardwright.operators import skew
    from cardwright.warehouse import open_warehouse
    w = open_warehouse(spark, sf001)
    tables = (w.txn, w.txn_detail, w.contact, w.participant, w.terminal, w.outlet)
    headers = feed.issuing_headers(w.txn, "2024-08-10").withColumn("contact_key", feed.strict_card_key("card_no"))
    assert skew.hot_keys(headers, "contact_key", 2), "the test needs a card with several headers"
    key = lambda rows: sorted(map(tuple, rows), key=str)
    plain = key(feed.transaction_feed(*tables, "2024-08-10", hot_card_rows=None).collect())
    salted = key(feed.transaction_feed(*tables, "2024-08-10", hot_card_rows=2).collect())
    assert salted == plain
    a = key(feed.feed_daily_reconciliation(*tables, "2024-08-01", "2024-08-12", hot_card_rows=None).collect())
    b = key(feed.feed_daily_reconciliation(*tables, "2024-08-01", "2024-08-12", hot_card_rows=2).collect())
    assert a == b
