"""Small hand-built warehouse tables for edge-case tests (all values made up)."""

from __future__ import annotations

import datetime as dt

TXN_SCHEMA = ("transaction_id bigint, card_no string, terminal_id string, transaction_date timestamp, "
              "partition_dt date, total_txn_value double, std_points_value double, bonus_points_value double, "
              "tx_type_code string, merch_ref string, form_of_pmt string, source string, statement_id string, "
              "name string, card_type string")
DETAIL_SCHEMA = ("transaction_id bigint, product_code string, group_code string, qty double, value string, "
                 "std_pts string, bonus_pts string")
CARD_SCHEMA = "card_no string, assign_date date, mobile string, mobile_original string, first_name string, email string"
APP_SCHEMA = "blcard bigint, createddateutc timestamp"
CONTACT_SCHEMA = "card_no string, email string, mobile string, snapshot_date date"
PARTICIPANT_SCHEMA = "participant_id bigint, parent_id bigint, description string, snapshot_date date"
TERMINAL_SCHEMA = "participant_id bigint, terminal_id string, snapshot_date date"
OUTLET_SCHEMA = "outletid bigint, latitude double, longitude double, snapshot_date date"
GROUP_SCHEMA = "group_code string, category string, sub_category string, product_type string, snapshot_date date"
SAMPLE_SCHEMA = "host string, sample_ts timestamp, cpu_pct double, ingested_at timestamp"

D = dt.date(2024, 8, 10)


def ts(day: dt.date, hour: int = 12, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, minute, second)


def txn_row(tid, card="1001", day=D, amount=50.0, code="0", when=None, terminal="T1", pts=10.0, bonus=None,
            merch="R1", pmt="CASH"):
    return (tid, card, terminal, when or ts(day), day, amount, pts, bonus, code, merch, pmt, "POS", "S1", "n", "PHYSICAL")


def txn(spark, rows):
    return spark.createDataFrame(rows, TXN_SCHEMA)


def cards(spark, rows):
    return spark.createDataFrame(rows, CARD_SCHEMA)


def apps(spark, rows):
    return spark.createDataFrame(rows, APP_SCHEMA)
