"""The daily run that sends both deliveries to the partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.dates import RunDay
from cardwright.plans import backfill, campaign
from cardwright.warehouse import Warehouse


def daily_delivery_run(w: Warehouse, run_day, extract_prefix: str, feed_base: str,
                       rules: campaign.CampaignRules = campaign.DEFAULT_RULES) -> DataFrame:
    """Write the first-purchase extract of the run day and the transaction feed of
    the day before; returns one row per delivered record.

    The feed takes contacts and coordinates from its own day and the partner
    hierarchy from the run day, when moved outlets have settled. A second run
    replaces both outputs and leaves those of other days alone.
    """
    spark: SparkSession = w.spark
    days = RunDay.of(run_day)
    extract = campaign.run_daily_extract(w.txn, w.card, w.app_member, days.today, extract_prefix, rules=rules)
    feed = backfill.transaction_feed_batches(spark, w.txn, w.txn_detail, w.contact, w.participant, w.terminal, w.outlet,
                                             days.yesterday, feed_base, hierarchy_day=days.today)
    first = extract.select(F.lit("first_purchase").alias("delivery"), F.lit(days.today).alias("business_day"), "transaction_id", "card_no",
                           F.col("total_txn_value").alias("amount"), F.lit(None).cast("string").alias("partner"))
    sent = feed.select(F.lit("transaction_feed").alias("delivery"), F.lit(days.yesterday).alias("business_day"),
                       F.get_json_object("gateway", "$.transactionId").cast("bigint").alias("transaction_id"),
                       F.col("cardId").alias("card_no"), "amount", "partner")
    return first.unionByName(sent)
