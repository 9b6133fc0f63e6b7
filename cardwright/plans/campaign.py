"""First-purchase campaign: which cards made their first qualifying purchase.

A transaction qualifies when it is an issuing purchase (type code 0 or 4 after
stripping) of at least the minimum amount, made on or after the campaign
start, landed between the history start and the observation day, and both its
card registration and an app install of the same card lie within -2 to +30
calendar days of the purchase day. Each card's winner is its qualifying
combination with the lowest transaction id over all history; the daily
extract reports the winners that landed on the observation day.

Plan shape: the transaction scan is filtered and pruned at the Parquet
reader, joined once to the pre-joined app and card rows on the integer card
key with both day bands as the join residual (hot cards salted), and
winners are picked with an aggregate of ``min(struct(...))``. The struct
holds text, so Spark runs it as a sort-based aggregate; its partial
(map-side) step still reduces each task's rows to one per card before the
shuffle, so a hot card, such as a shared counter card, never gathers its
rows into one task.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.functions.dates import as_date, date_spine, day_diff
from cardwright.functions.numbers import card_key, strict_card_key
from cardwright.functions.text import scrub_commas, strip
from cardwright.operators.skew import DEFAULT_ROWS_PER_TASK, SALT, salt_sides
from cardwright.session import cut_lineage
from cardwright.sinks.exports import day_folder, export_day, write_parquet

# Issuing transaction type codes, after stripping.
ISSUING_CODES = ("0", "4")


@dataclass(frozen=True)
class CampaignRules:
    """Parameters of the first-purchase campaign."""

    history_start: dt.date = dt.date(2024, 7, 15)
    campaign_start: dt.date = dt.date(2024, 7, 22)
    min_amount: float = 30.0
    window_lo: int = -2
    window_hi: int = 30
    issuing_codes: tuple = ISSUING_CODES
    # Cards with more campaign transactions than this are salted in the
    # member join (None: no hot-key pass).
    hot_card_rows: int | None = DEFAULT_ROWS_PER_TASK


DEFAULT_RULES = CampaignRules()

EXTRACT_COLUMNS = ("transaction_id", "card_no", "total_txn_value", "transaction_date",
                   "registration_date", "day_diff", "mobile", "name", "partition_dt")


def is_issuing(type_code, codes=ISSUING_CODES) -> Column:
    code = F.col(type_code) if isinstance(type_code, str) else type_code
    return strip(code).isin(*codes)


def campaign_txn(txn: DataFrame, last_day, rules: CampaignRules) -> DataFrame:
    """Campaign purchases landed in [history start, last_day], keyed by card.

    The filters reach the Parquet scan; the strict card-key parse runs only
    on the surviving rows, so text on other transaction types cannot fail it.
    """
    cond = (F.col("partition_dt") >= F.lit(rules.history_start)) \
        & is_issuing("tx_type_code", rules.issuing_codes) \
        & (F.col("total_txn_value") >= F.lit(rules.min_amount)) \
        & (F.col("transaction_date") >= F.lit(rules.campaign_start))
    if last_day is not None:
        cond = cond & (F.col("partition_dt") <= F.lit(as_date(last_day)))
    return (txn.where(cond)
            .select("transaction_id", "total_txn_value", "transaction_date", "partition_dt",
                    strict_card_key("card_no").alias("card_key")))


def _campaign_members(card: DataFrame, app_member: DataFrame, rules: CampaignRules):
    cards = card.select(card_key("card_no").alias("c_key"), "assign_date", "mobile", "mobile_original",
                        F.col("first_name").alias("raw_name")).where(F.col("c_key").isNotNull())
    apps = (app_member.where(F.col("createddateutc") >= F.lit(rules.campaign_start))
            .select(F.col("blcard").alias("a_key"), "createddateutc"))
    return cards, apps


def campaign_members(card: DataFrame, app_member: DataFrame, rules: CampaignRules = DEFAULT_RULES) -> DataFrame:
    """Every (app install, card registration) pair of the same integer card key.

    A card has few registrations and installs, so this member-sized table
    has a handful of rows per card.
    """
    cards, apps = _campaign_members(card, app_member, rules)
    return apps.join(cards, apps.a_key == cards.c_key, "inner").select(
        F.col("a_key").alias("m_key"), "createddateutc", "assign_date", "mobile", "mobile_original", "raw_name")


def qualifying_combinations(txn: DataFrame, card: DataFrame, app_member: DataFrame, last_day=None,
                            rules: CampaignRules = DEFAULT_RULES) -> DataFrame:
    """Every qualifying (transaction, card row, app row) combination.

    Carries both day differences and the card holder's contact columns;
    repeated source rows give repeated combinations. Transactions meet the
    pre-joined members in a single equi-join on the card key with both day
    bands as its residual: broadcast when the members are small, otherwise a
    sort-merge join. Cards with more transactions than
    ``rules.hot_card_rows`` (a shared counter card) are salted so that their
    rows spread over several tasks.
    """
    t = campaign_txn(txn, last_day, rules)
    members = campaign_members(card, app_member, rules)
    if txn.isStreaming:
        t, members = t.withColumn(SALT, F.lit(0)), members.withColumn(SALT, F.lit(0))
    else:
        spread = F.xxhash64("transaction_id", "partition_dt", "transaction_date")
        t, members = salt_sides(t, "card_key", members, "m_key", spread, rules.hot_card_rows)
    app_diff = day_diff(F.col("transaction_date"), F.col("createddateutc"))
    reg_diff = day_diff(F.col("transaction_date"), F.col("assign_date"))
    joined = t.join(members, (t.card_key == members.m_key) & (t[SALT] == members[SALT])
                    & app_diff.between(rules.window_lo, rules.window_hi)
                    & reg_diff.between(rules.window_lo, rules.window_hi), "inner")
    return joined.select(
        "transaction_id", F.col("card_key").alias("card_no"), "total_txn_value", "transaction_date",
        "partition_dt", "assign_date", "createddateutc",
        app_diff.alias("app_day_diff"), reg_diff.alias("reg_day_diff"),
        "mobile", "mobile_original", "raw_name",
    )


def qualifying_transactions(txn, card, app_member, day, rules: CampaignRules = DEFAULT_RULES) -> DataFrame:
    """Qualifying combinations up to ``day``, before one is picked per card."""
    return qualifying_combinations(txn, card, app_member, day, rules).select(
        "transaction_id", "card_no", "total_txn_value", "transaction_date", "partition_dt",
        "assign_date", "createddateutc", "app_day_diff", "reg_day_diff")


def with_contact_text(combos: DataFrame) -> DataFrame:
    """Mobile falls back to the original mobile ('' counts as present); the
    delivered text has commas deleted and its ends stripped."""
    raw_mobile = F.coalesce(F.col("mobile"), F.col("mobile_original"))
    return combos.select(
        "*",
        raw_mobile.alias("raw_mobile"),
        strip(scrub_commas(raw_mobile)).alias("clean_mobile"),
        strip(scrub_commas(F.col("raw_name"))).alias("clean_name"),
    )


# Winner order: lowest id, then earliest install, registration and landing
# day, then smallest delivered mobile and name; the rest only fixes the row.
_WINNER_FIELDS = ("transaction_id", "createddateutc", "assign_date", "partition_dt", "clean_mobile",
                  "clean_name", "total_txn_value", "transaction_date", "app_day_diff", "raw_mobile",
                  "raw_name")


def winner_struct() -> Column:
    return F.struct(*[F.col(c) for c in _WINNER_FIELDS])


def unpack_winner(df: DataFrame, name: str = "w", keep=()) -> DataFrame:
    return df.select(*keep, "card_no", *[F.col(f"{name}.{c}").alias(c) for c in _WINNER_FIELDS])


def first_qualifying(txn, card, app_member, day, rules: CampaignRules = DEFAULT_RULES) -> DataFrame:
    """Each card's winning combination over all history up to ``day`` (wide form)."""
    combos = with_contact_text(qualifying_combinations(txn, card, app_member, day, rules))
    best = combos.groupBy("card_no").agg(F.min(winner_struct()).alias("w"))
    return unpack_winner(best)


def _delivery_columns(df: DataFrame, partition_as_text: bool) -> list:
    part = F.date_format("partition_dt", "yyyy-MM-dd") if partition_as_text else F.col("partition_dt")
    return [F.col("transaction_id"), F.col("card_no"), F.col("total_txn_value"), F.col("transaction_date"),
            F.col("assign_date").alias("registration_date"), F.col("app_day_diff").alias("day_diff"),
            F.col("clean_mobile").alias("mobile"), F.col("clean_name").alias("name"),
            part.alias("partition_dt")]


def first_qualifying_per_card(txn, card, app_member, day, rules: CampaignRules = DEFAULT_RULES) -> DataFrame:
    """One row per card with any qualifying combination up to ``day``."""
    w = first_qualifying(txn, card, app_member, day, rules)
    cols = _delivery_columns(w, partition_as_text=False)
    return w.select(cols[1], cols[0], *cols[2:])


def first_purchase_rows(txn, card, app_member, day, rules: CampaignRules = DEFAULT_RULES) -> DataFrame:
    """Winners over history up to ``day`` that landed on ``day`` (wide form)."""
    return first_qualifying(txn, card, app_member, day, rules).where(F.col("partition_dt") == F.lit(as_date(day)))


def first_purchase_extract(txn, card, app_member, day, rules: CampaignRules = DEFAULT_RULES) -> DataFrame:
    """The daily extract: cards whose first qualifying purchase landed on ``day``."""
    return first_purchase_rows(txn, card, app_member, day, rules).select(
        *_delivery_columns(None, partition_as_text=True))


def campaign_funnel(txn, card, app_member, day, rules: CampaignRules = DEFAULT_RULES) -> DataFrame:
    """Registered cards per first registration day, and how many of them
    reached each campaign stage up to ``day``: an app install on or after
    the campaign start (``installed``), a campaign-sized issuing purchase
    (``purchased``) and a qualifying combination (``qualified``).

    Cards are integer card keys; a key registered more than once counts on
    its earliest registration day (NULL when it has none). Each stage gives
    a set of keys; the sets are stacked with one flag each and reduced per
    key in one aggregate (its map-side step absorbs a hot counter card), so
    no stage is joined to another.
    """
    zero, one, no_day = F.lit(0), F.lit(1), F.lit(None).cast("date")

    def stage(keys: DataFrame, key: str, flag: str, reg_day=no_day) -> DataFrame:
        flags = [(one if f == flag else zero).alias(f) for f in ("r", "i", "p", "q")]
        return keys.select(F.col(key).alias("k"), reg_day.alias("reg_day"), *flags)

    registered = stage(card.select(card_key("card_no").alias("k"), "assign_date"), "k", "r", F.col("assign_date"))
    installed = stage(app_member.where(F.col("createddateutc") >= F.lit(rules.campaign_start)), "blcard", "i")
    purchased = stage(campaign_txn(txn, day, rules), "card_key", "p")
    qualified = stage(qualifying_combinations(txn, card, app_member, day, rules), "card_no", "q")
    per_card = (registered.unionByName(installed).unionByName(purchased).unionByName(qualified)
                .where(F.col("k").isNotNull())
                .groupBy("k").agg(F.min("reg_day").alias("reg_day"), *[F.max(f).alias(f) for f in ("r", "i", "p", "q")]))
    return per_card.where(F.col("r") == 1).groupBy(F.col("reg_day").alias("registration_day")).agg(
        F.count(F.lit(1)).alias("registered"),
        F.sum("i").cast("bigint").alias("installed"),
        F.sum("p").cast("bigint").alias("purchased"),
        F.sum("q").cast("bigint").alias("qualified"))


def comma_audit(txn, card, app_member, day, rules: CampaignRules = DEFAULT_RULES) -> DataFrame:
    """String values of the day's extract rows that hold a comma, before scrubbing.

    Values are shown after the mobile fallback and before stripping.
    """
    return comma_values(first_purchase_rows(txn, card, app_member, day, rules))


def backfill_winners(txn, card, app_member, first_day, last_day,
                     rules: CampaignRules = DEFAULT_RULES) -> DataFrame:
    """The daily extract for every observation day in [first_day, last_day] (wide form).

    A card is reported on day d when its best combination landed on d beats
    every combination landed before d. This is computed in one pass: combos
    are reduced to one per (card, landing day) with a partial aggregate, then
    a per-card running minimum over landing days (at most one row per day per
    card) finds the days on which the card's winner changed.
    """
    lo, hi = as_date(first_day), as_date(last_day)
    if lo > hi:
        combos = with_contact_text(qualifying_combinations(txn, card, app_member, hi, rules)).limit(0)
    else:
        combos = with_contact_text(qualifying_combinations(txn, card, app_member, hi, rules))
    per_day = combos.groupBy("card_no", "partition_dt").agg(F.min(winner_struct()).alias("w"))
    earlier = Window.partitionBy("card_no").orderBy("partition_dt").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_day.select("card_no", "partition_dt", "w", F.min("w").over(earlier).alias("prev"))
    changed = ranked.where((F.col("prev").isNull() | (F.col("w") < F.col("prev")))
                           & F.col("partition_dt").between(F.lit(lo), F.lit(hi)))
    return unpack_winner(changed.select(F.col("partition_dt").alias("observation_day"), "card_no", "w"),
                          keep=("observation_day",))


def first_purchase_backfill(txn, card, app_member, first_day, last_day,
                            rules: CampaignRules = DEFAULT_RULES) -> DataFrame:
    """Extract rows for every day of a range, with the observation day."""
    w = backfill_winners(txn, card, app_member, first_day, last_day, rules)
    return w.select("observation_day", *_delivery_columns(w, partition_as_text=True))


def first_purchase_daily_counts(spark: SparkSession, txn, card, app_member, first_day, last_day,
                                rules: CampaignRules = DEFAULT_RULES) -> DataFrame:
    """Number of extract rows per observation day, zero-filled over the range."""
    counts = (backfill_winners(txn, card, app_member, first_day, last_day, rules)
              .groupBy("observation_day").agg(F.count(F.lit(1)).alias("n")))
    spine = date_spine(spark, first_day, last_day, "observation_day")
    return (spine.join(counts, "observation_day", "left")
            .select("observation_day", F.coalesce("n", F.lit(0)).cast("bigint").alias("new_cards")))


def repeat_first_purchase_cards(txn, card, app_member, first_day, last_day,
                                rules: CampaignRules = DEFAULT_RULES) -> DataFrame:
    """Cards the daily extract reported on two or more days of the range."""
    rows = backfill_winners(txn, card, app_member, first_day, last_day, rules)
    return (rows.groupBy("card_no")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.min("observation_day").alias("first_day"), F.max("observation_day").alias("last_day"),
                 F.min_by("transaction_id", "observation_day").alias("first_txn"),
                 F.max_by("transaction_id", "observation_day").alias("last_txn"))
            .where(F.col("days") >= 2))


def campaign_reach_approx(txn, card, app_member, day, rules: CampaignRules = DEFAULT_RULES,
                          rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cards with a qualifying purchase, per landing day."""
    q = qualifying_combinations(txn, card, app_member, day, rules)
    return q.groupBy("partition_dt").agg(F.approx_count_distinct("card_no", rsd).alias("cards"))


def comma_values(rows: DataFrame) -> DataFrame:
    """String values of wide extract rows that hold a comma (after the mobile
    fallback, before scrubbing and stripping), one row per card and column."""
    raw = rows.select("card_no", F.col("raw_mobile").alias("mobile"), F.col("raw_name").alias("name"),
                      F.date_format("partition_dt", "yyyy-MM-dd").alias("partition_dt"))
    long = raw.unpivot("card_no", ["mobile", "name", "partition_dt"], "column_name", "value")
    return long.where(F.col("value").contains(","))


def run_daily_extract(txn, card, app_member, day, prefix: str, audit_prefix: str | None = None,
                      rules: CampaignRules = DEFAULT_RULES) -> DataFrame:
    """Deliver the day's extract as one CSV under ``<prefix>/<day>/`` (replacing
    that day's output; header-only when no card wins) and report the string
    values that held commas before they were deleted, as a table under
    ``<audit_prefix>/<day>/`` (default ``<prefix>/_comma_audit``) and a log
    line. Returns the delivered rows.
    """
    wide = cut_lineage(first_purchase_rows(txn, card, app_member, day, rules), "first_purchase")
    audit = comma_values(wide)
    write_parquet(audit, day_folder(audit_prefix or f"{prefix.rstrip('/')}/_comma_audit", day))
    found = audit.count()
    if found:
        logging.getLogger(__name__).warning("%d string values with commas in the %s extract were scrubbed",
                                            found, as_date(day).isoformat())
    rows = wide.select(*_delivery_columns(wide, partition_as_text=True))
    export_day(rows, prefix, day)
    return rows


def campaign_scenarios(txn, card, app_member, day, minimum_amounts, window_ends, rules: CampaignRules = DEFAULT_RULES) -> DataFrame:
    """How many cards would earn the reward up to ``day`` under other terms, and
    what their first qualifying purchases add up to.

    One row per minimum amount and window end, also without cards. Combinations
    are found once, under the widest terms, and each card's first purchase under
    every pair of terms comes from one aggregate that is combined before the shuffle.
    """
    widest = replace(rules, min_amount=min(minimum_amounts), window_hi=max(window_ends))
    combos = qualifying_combinations(txn, card, app_member, day, widest)
    days = F.greatest("app_day_diff", "reg_day_diff")
    terms = [(float(least), int(end)) for least in minimum_amounts for end in window_ends]
    # Of a purchase delivered with different amounts, the greatest counts.
    first = F.struct("transaction_id", (-F.col("total_txn_value")).alias("minus"))
    per_card = combos.groupBy("card_no").agg(*[
        F.min(F.when((F.col("total_txn_value") >= least) & (days <= end), first)).alias(f"w{k}") for k, (least, end) in enumerate(terms)])
    totals = per_card.agg(*[
        F.struct(F.lit(least).alias("minimum_amount"), F.lit(end).alias("window_end"), F.count(f"w{k}").alias("cards"),
                 F.coalesce(-F.sum(f"w{k}.minus"), F.lit(0.0)).alias("amount")).alias(f"s{k}") for k, (least, end) in enumerate(terms)])
    return totals.select(F.inline(F.array(*[f"s{k}" for k in range(len(terms))])))
