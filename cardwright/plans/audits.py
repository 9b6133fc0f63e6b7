"""Data-quality audits and programme metrics over the transaction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwright.functions.dates import day_diff
from cardwright.functions.numbers import card_key, decimal_or_null
from cardwright.functions.text import strip
from cardwright.plans.campaign import ISSUING_CODES, is_issuing
from cardwright.plans.dimensions import contacts_by_day


def card_key_audit(txn: DataFrame, codes=ISSUING_CODES) -> DataFrame:
    """Transaction rows whose card text is not NULL and not a 64-bit integer."""
    bad = txn.where(F.col("card_no").isNotNull() & card_key("card_no").isNull())
    return bad.select("transaction_id", "partition_dt", "card_no", "tx_type_code",
                      is_issuing("tx_type_code", codes).alias("issuing"))


def duplicate_transaction_ids(txn: DataFrame) -> DataFrame:
    """Ids delivered more than once: copies, landing days, and whether all copies agree.

    Ids are counted first, so only rows of repeated ids are compared whole.
    ``identical`` compares the smallest and greatest row of the id (NULL fields
    compare equal).
    """
    repeated = txn.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("transaction_id").alias("again"))
    row = F.struct(*[F.col(c) for c in txn.columns])
    rows = txn.join(repeated, F.col("transaction_id").eqNullSafe(F.col("again")), "left_semi")
    g = rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("partition_dt").alias("days"),
        F.min(row).alias("lo"), F.max(row).alias("hi"))
    return (g.where(F.col("copies") > 1)
            .select("transaction_id", "copies", "days", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def amount_mismatches(txn: DataFrame, txn_detail: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Issuing transactions with lines whose amount is missing or differs from the
    total of the lines by more than ``tolerance``.

    A transaction is judged on each day that it landed on; exact repeats of a header
    count once. Repeated lines all count, as in the feed, and lines whose value is no number as 0.
    """
    headers = txn.where(is_issuing("tx_type_code")).select("partition_dt", "transaction_id", F.col("total_txn_value").alias("amount")).distinct()
    totals = txn_detail.groupBy("transaction_id").agg(
        F.sum(F.coalesce(decimal_or_null("value"), F.lit(0.0))).alias("lines_amount"), F.count(F.lit(1)).alias("lines"))
    differs = F.col("amount").isNull() | (F.abs(F.col("amount") - F.col("lines_amount")) > tolerance)
    return headers.join(totals, "transaction_id").where(differs).select("partition_dt", "transaction_id", "amount", "lines_amount", "lines")


def orphan_detail_lines(txn: DataFrame, txn_detail: DataFrame) -> DataFrame:
    """Line transaction ids with no header on any day, with their line counts."""
    headers = txn.select("transaction_id").distinct()
    orphans = txn_detail.select("transaction_id").join(headers, "transaction_id", "left_anti")
    return orphans.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("lines"))


def late_transactions(txn: DataFrame) -> DataFrame:
    """Transactions that landed after their purchase day, with the delay in days."""
    late = txn.where(F.col("partition_dt") > F.to_date("transaction_date"))
    pairs = late.groupBy("transaction_id", "partition_dt").agg(F.min("transaction_date").alias("transaction_date"))
    return pairs.select("transaction_id", "transaction_date", "partition_dt",
                        day_diff(F.col("partition_dt"), F.col("transaction_date")).alias("delay_days"))


def daily_active_cards_approx(txn: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct integer card keys per landing day (HyperLogLog++)."""
    keyed = txn.select("partition_dt", card_key("card_no").alias("k")).where(F.col("k").isNotNull())
    return keyed.groupBy("partition_dt").agg(F.approx_count_distinct("k", rsd).alias("cards"))


def txn_value_quantiles_approx(txn: DataFrame, accuracy: int = 10000, codes=ISSUING_CODES) -> DataFrame:
    """Approximate quartiles and 95th percentile of issuing amounts per landing day.

    ``percentile_approx`` keeps a bounded sketch per group, so its rank error
    is at most 1/accuracy of the day's row count.
    """
    rows = txn.where(is_issuing("tx_type_code", codes) & F.col("total_txn_value").isNotNull())
    q = F.percentile_approx("total_txn_value", [0.25, 0.5, 0.75, 0.95], accuracy)
    g = rows.groupBy("partition_dt").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("partition_dt", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p95"))])


def limited_query(txn: DataFrame, n: int | None = 1000) -> DataFrame:
    """The first ``n`` rows ordered by id, landing day, then the other columns.

    With a limit this plans as a per-partition top-k followed by a merge;
    ``n=None`` returns every row in that order.
    """
    rest = [c for c in txn.columns if c not in ("transaction_id", "partition_dt")]
    ordered = txn.orderBy(*[F.col(c).asc_nulls_first() for c in ("transaction_id", "partition_dt", *rest)])
    return ordered if n is None else ordered.limit(n)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates and NULL-filling missing columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def contact_history(card: DataFrame, contact: DataFrame) -> DataFrame:
    """Card registrations and contact snapshots as one contact-history table."""
    return union_by_name(card, contact)


def card_reissue_history(card: DataFrame) -> DataFrame:
    """Cards registered more than once: how often, first and last registration
    day, and how many distinct stripped mobiles they were registered with."""
    keyed = card.select(card_key("card_no").alias("card_no"), "assign_date", strip("mobile").alias("mobile")) \
        .where(F.col("card_no").isNotNull())
    g = keyed.groupBy("card_no").agg(F.count(F.lit(1)).alias("registrations"),
                                     F.min("assign_date").alias("first_assign_date"),
                                     F.max("assign_date").alias("last_assign_date"),
                                     F.countDistinct("mobile").alias("distinct_mobiles"))
    return g.where(F.col("registrations") > 1)


def contact_changes(contact: DataFrame) -> DataFrame:
    """Cards whose feed identity (user id and type) changed between two
    consecutive snapshots in which the card has a usable contact.

    The per-card window holds one row per snapshot day, so it stays small
    however many cards there are.
    """
    c = contacts_by_day(contact, None).select("card_no", "snapshot_date", "user_id", "user_type")
    w = Window.partitionBy("card_no").orderBy("snapshot_date")
    c = c.select("*", F.lag("snapshot_date").over(w).alias("prev_snapshot_date"),
                 F.lag("user_id").over(w).alias("prev_user_id"), F.lag("user_type").over(w).alias("prev_user_type"))
    changed = c.where(F.col("prev_snapshot_date").isNotNull()
                      & ~(F.col("user_id").eqNullSafe(F.col("prev_user_id"))
                          & F.col("user_type").eqNullSafe(F.col("prev_user_type"))))
    return changed.select("card_no", "prev_snapshot_date", "snapshot_date", "prev_user_id", "prev_user_type",
                          "user_id", "user_type")
