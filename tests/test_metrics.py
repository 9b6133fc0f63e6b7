"""Approximate metrics against exact answers computed here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cardwright import runs
from cardwright.functions.numbers import card_key
from cardwright.plans import campaign


def test_daily_active_cards_within_five_percent(spark, sf001):
    txn = spark.read.parquet(f"{sf001}/txn.parquet")
    exact = {r.partition_dt: r.n for r in txn.select("partition_dt", card_key("card_no").alias("k"))
             .where("k IS NOT NULL").groupBy("partition_dt").agg(F.countDistinct("k").alias("n")).collect()}
    approx = {r.partition_dt: r.cards for r in runs.daily_active_cards_approx(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_campaign_reach_within_five_percent(spark, sf001):
    w = {t: spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("txn", "card", "app_member")}
    q = campaign.qualifying_transactions(w["txn"], w["card"], w["app_member"], "2024-09-30")
    exact = {r.partition_dt: r.n for r in q.groupBy("partition_dt").agg(F.countDistinct("card_no").alias("n")).collect()}
    approx = {r.partition_dt: r.cards for r in runs.campaign_reach_approx(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    txn = spark.read.parquet(f"{sf001}/txn.parquet")
    rows = txn.where(campaign.is_issuing("tx_type_code") & F.col("total_txn_value").isNotNull())
    values = {}
    for r in rows.select("partition_dt", "total_txn_value").collect():
        values.setdefault(r.partition_dt, []).append(r.total_txn_value)
    got = runs.txn_value_quantiles_approx(spark, sf001).collect()
    assert {r.partition_dt for r in got} == set(values)
    for r in got:
        v = sorted(values[r.partition_dt])
        n = len(v)
        assert r.n == n
        for q, x in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert x in v
            target = math.ceil(q * n)
            lo = sum(1 for y in v if y < x) + 1
            hi = sum(1 for y in v if y <= x)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
