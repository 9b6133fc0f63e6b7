"""Streaming feeds over transactions split into arrival files, with a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cardwright.plans import campaign, feed
from cardwright.streaming import feeds as streams


def _split_txn(spark, sf001, scratch):
    txn = spark.read.parquet(f"{sf001}/txn.parquet")
    src = os.path.join(scratch, "txn")
    txn.where(F.col("partition_dt") <= "2024-08-09").coalesce(1).write.parquet(os.path.join(src, "a"))
    return txn, src


def _add_rest(txn, src):
    txn.where(F.col("partition_dt") > "2024-08-09").coalesce(1).write.parquet(os.path.join(src, "b"))


def test_first_purchase_stream_resumes_and_matches_batch(spark, sf001, scratch):
    w = {t: spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("card", "app_member")}
    txn, src = _split_txn(spark, sf001, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first = streams.run_first_purchase_stream(spark, src + "/*", w["card"], w["app_member"], out, ckpt).count()
    _add_rest(txn, src)
    got = streams.run_first_purchase_stream(spark, src + "/*", w["card"], w["app_member"], out, ckpt)
    want = campaign.first_qualifying_per_card(txn, w["card"], w["app_member"], "2024-09-30")
    assert 0 < first <= got.count()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_transaction_feed_stream_resumes_and_matches_daily_feeds(spark, sf001, scratch):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet")
         for n in ("txn_detail", "contact", "participant", "terminal", "outlet")}
    dims = (t["txn_detail"], t["contact"], t["participant"], t["terminal"], t["outlet"])
    txn, src = _split_txn(spark, sf001, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    streams.run_transaction_feed_stream(spark, src + "/*", *dims, out, ckpt)
    _add_rest(txn, src)
    got = streams.run_transaction_feed_stream(spark, src + "/*", *dims, out, ckpt)
    for day in ("2024-08-09", "2024-08-10", "2024-08-31"):
        a = sorted(map(tuple, got.where(F.col("feed_day") == day).drop("feed_day").collect()), key=str)
        b = sorted(map(tuple, feed.transaction_feed(txn, *dims, day).collect()), key=str)
        assert a == b and a
    assert got.count() == feed.headers_by_day(txn).count()


def test_feed_stream_keeps_late_days_and_drops_repeats_across_batches(spark, sf001, scratch):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("txn_detail", "contact", "participant", "terminal", "outlet")}
    dims = (t["txn_detail"], t["contact"], t["participant"], t["terminal"], t["outlet"])
    txn = spark.read.parquet(f"{sf001}/txn.parquet").where("partition_dt between '2024-08-05' and '2024-08-31'")
    src, out, ckpt = (os.path.join(scratch, n) for n in ("txn", "out", "ckpt"))
    parts = {"a": "2024-08-31", "b": "2024-08-05", "c": "2024-08-31"}  # newest first, an old day later, then a repeat
    for name, day in parts.items():
        txn.where(F.col("partition_dt") == day).coalesce(1).write.parquet(os.path.join(src, name))
        got = streams.run_transaction_feed_stream(spark, src + "/*", *dims, out, ckpt)
    for day in ("2024-08-05", "2024-08-31"):
        a = sorted(map(tuple, got.where(F.col("feed_day") == day).drop("feed_day").collect()), key=str)
        assert a and a == sorted(map(tuple, feed.transaction_feed(txn, *dims, day).collect()), key=str)
