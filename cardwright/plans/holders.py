"""Card holders: cards that belong together by shared contact details.

The programme registers cards, not people. Cards that share an e-mail or a
mobile, in any registration or contact snapshot, are taken to have one holder,
also when only a chain of other cards connects them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.functions.numbers import strict_card_key
from cardwright.functions.text import strip
from cardwright.operators.components import members_connected
from cardwright.operators.skew import split_join
from cardwright.plans import campaign
from cardwright.session import cut_lineage


def _details(rows: DataFrame, mobile: Column) -> DataFrame:
    """One row per card key and contact detail; the detail is NULL when not usable."""
    email = F.lower(strip("email"))
    kinds = [F.when(text != "", F.concat(F.lit(kind), text)) for kind, text in (("e:", email), ("m:", strip(mobile)))]
    return rows.select(strict_card_key("card_no").alias("card_no"), F.explode(F.array(*kinds)).alias("detail"))


def card_holders(card: DataFrame, contact: DataFrame) -> DataFrame:
    """card_no and holder_id, the smallest card key of its holder, for every card.

    E-mails count without case and outer white space, mobiles without outer white
    space; a registration's missing mobile falls back to its original one. Missing
    and empty details connect nothing.
    """
    held = _details(card, F.coalesce("mobile", "mobile_original")).unionByName(_details(contact, F.col("mobile")))
    held = cut_lineage(held.where(F.col("card_no").isNotNull()).distinct(), "holders")
    groups = members_connected(held, "card_no", "detail").select(F.col("node").alias("card_no"), F.col("component_id").alias("holder_id"))
    return held.select("card_no").distinct().join(groups, "card_no", "left").select("card_no", F.coalesce("holder_id", "card_no").alias("holder_id"))


def repeat_reward_holders(card: DataFrame, contact: DataFrame, txn: DataFrame, app_member: DataFrame, day,
                          rules: campaign.CampaignRules = campaign.DEFAULT_RULES) -> DataFrame:
    """Every card with its holder, and how many of the holder's cards earned the
    first-purchase reward up to ``day``."""
    winners = campaign.qualifying_combinations(txn, card, app_member, day, rules).select("card_no").distinct()
    cards = card_holders(card, contact).join(winners.withColumn("rewarded", F.lit(True)), "card_no", "left")
    cards = cut_lineage(cards.withColumn("rewarded", F.coalesce("rewarded", F.lit(False))), "holders")
    totals = cards.groupBy("holder_id").agg(F.count(F.lit(1)).alias("holder_cards"), F.count_if("rewarded").alias("holder_rewards"))
    joined = split_join(cards, totals.withColumn("_rows", F.col("holder_cards")), "holder_id", cards.count())
    return joined.select("card_no", "holder_id", "holder_cards", "rewarded", "holder_rewards")
