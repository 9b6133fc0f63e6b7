"""Member tables: one row per registered card."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.functions.dates import as_date
from cardwright.functions.numbers import card_key, strict_card_key
from cardwright.plans.campaign import DEFAULT_RULES, ISSUING_CODES, CampaignRules, is_issuing, qualifying_combinations
from cardwright.plans.dimensions import card_identity


def purchases_by_card(txn: DataFrame, day, codes=ISSUING_CODES) -> DataFrame:
    """Purchases, amounts and points of every card up to ``day``.

    Rows that differ in nothing but the landing day are one purchase. Amounts are
    added up per transaction first, so a card with very many purchases is shared
    out over tasks.
    """
    issued = txn.where((F.col("partition_dt") <= F.lit(as_date(day))) & is_issuing("tx_type_code", codes)).drop("partition_dt").distinct()
    measures = {"amount": "total_txn_value", "standard_points": "std_points_value", "bonus_points": "bonus_points_value"}
    each = (issued.withColumn("card_no", strict_card_key("card_no")).where(F.col("card_no").isNotNull()).groupBy("card_no", "transaction_id")
            .agg(*[F.sum(F.coalesce(c, F.lit(0.0))).alias(name) for name, c in measures.items()],
                 F.min("transaction_date").alias("first_at"), F.max("transaction_date").alias("last_at")))
    return each.groupBy("card_no").agg(F.count(F.lit(1)).alias("transactions"), *[F.sum(name).alias(name) for name in measures],
                                       F.min("first_at").alias("first_purchase_at"), F.max("last_at").alias("last_purchase_at"))


def card_profile(card: DataFrame, app_member: DataFrame, contact: DataFrame, txn: DataFrame, day) -> DataFrame:
    """Every card registered up to ``day`` with its app account, feed identity and
    purchases up to that day; cards without purchases have zeros.

    Each table is reduced to one row per card before it is joined, so repeated
    registrations and app accounts never multiply sums.
    """
    d = F.lit(as_date(day))
    cards = (card.where(F.col("assign_date") <= d).groupBy(strict_card_key("card_no").alias("card_no"))
             .agg(F.min("assign_date").alias("registered_on")).where(F.col("card_no").isNotNull()))
    apps = (app_member.where(F.to_date("createddateutc") <= d).groupBy(F.col("blcard").alias("card_no"))
            .agg(F.min("createddateutc").alias("app_since")))
    joined = (cards.join(apps, "card_no", "left").join(card_identity(contact, day), "card_no", "left")
              .join(purchases_by_card(txn, day), "card_no", "left"))

    def filled(name: str, default) -> Column:
        return F.coalesce(name, F.lit(default)).alias(name)

    return joined.select("card_no", "registered_on", "app_since", filled("user_id", ""), filled("user_type", ""),
                         F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"), filled("amount", 0.0),
                         filled("standard_points", 0.0), filled("bonus_points", 0.0), "first_purchase_at", "last_purchase_at")


def unrewarded_card_reasons(txn: DataFrame, card: DataFrame, app_member: DataFrame, day, rules: CampaignRules = DEFAULT_RULES) -> DataFrame:
    """Why a card registered up to ``day`` has no qualifying purchase: the first
    campaign condition that it misses.

    Every table marks the cards for which it meets a condition. The marks are
    stacked and reduced per card in one aggregate, whose map-side step absorbs a
    card with very many rows.
    """
    d = F.lit(as_date(day))
    marks = ("registered", "installed", "purchased", "large", "qualified")

    def marked(rows: DataFrame, key: Column, **met: Column) -> DataFrame:
        return rows.select(key.alias("card_no"), *[F.coalesce(met.get(m, F.lit(False)), F.lit(False)).alias(m) for m in marks])

    true = F.lit(True)
    bought = txn.where(F.col("partition_dt").between(F.lit(rules.history_start), d) & is_issuing("tx_type_code", rules.issuing_codes)
                       & (F.col("transaction_date") >= F.lit(rules.campaign_start)))
    stacked = (marked(card.where(F.col("assign_date") <= d), card_key("card_no"), registered=true)
               .unionByName(marked(app_member.where(F.col("createddateutc") >= F.lit(rules.campaign_start)), F.col("blcard"), installed=true))
               .unionByName(marked(bought, card_key("card_no"), purchased=true, large=F.col("total_txn_value") >= rules.min_amount))
               .unionByName(marked(qualifying_combinations(txn, card, app_member, day, rules), F.col("card_no"), qualified=true)))
    per_card = stacked.where(F.col("card_no").isNotNull()).groupBy("card_no").agg(*[F.max(m).alias(m) for m in marks])
    reason = (F.when(~F.col("installed"), "no_campaign_install").when(~F.col("purchased"), "no_campaign_purchase")
              .when(~F.col("large"), "below_minimum").otherwise("outside_window"))
    return per_card.where(F.col("registered") & ~F.col("qualified")).select("card_no", reason.alias("reason"))
