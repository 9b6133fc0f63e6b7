"""The feed's dimension lookups, built from daily snapshot tables.

Every dimension table is a full copy per ``snapshot_date``; a lookup selects
one day (the filter reaches the Parquet scan). The ``*_by_day`` forms keep
``snapshot_date`` so that several days can be built in one job and joined
on (day, key), as the multi-day feed and the streaming feed do.

Dimensions are reduced to one row per key before they meet the facts, so a
repeated key never multiplies transaction rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.dates import as_date
from cardwright.functions.numbers import integral_or_null, strict_card_key
from cardwright.functions.text import strip
from cardwright.operators.hierarchy import resolve_roots, single_parent

# Test terminals whose paths are left out of the hierarchy.
TEST_TERMINALS = ("TSTPOS01", "TSTPOS02", "TSTPOS03", "TSTPOS04", "TSTPOS05",
                  "TSTPOS06", "TSTPOS07", "TSTPOS08", "TSTPOS09", "TSTPOS10")

BUSINESS_START = dt.date(2024, 7, 1)
BUSINESS_END = dt.date(2024, 9, 30)


def _days(df: DataFrame, day, col: str = "snapshot_date") -> DataFrame:
    return df if day is None else df.where(F.col(col) == F.lit(as_date(day)))


def snapshot_scan(table: DataFrame, day) -> DataFrame:
    """Rows of one day's snapshot, all columns unchanged, repeats kept."""
    return table.where(F.col("snapshot_date") == F.lit(as_date(day)))


def snapshot_coverage(spark: SparkSession, tables: dict, first=BUSINESS_START, last=BUSINESS_END) -> DataFrame:
    """Snapshot rows per (table, day) over a day range, zero where a day is missing."""
    lo, hi = F.lit(as_date(first)), F.lit(as_date(last))
    counts = None
    for name, df in tables.items():
        c = (df.where(F.col("snapshot_date").between(lo, hi)).groupBy("snapshot_date").count()
             .select(F.lit(name).alias("table_name"), F.col("snapshot_date").alias("day"), "count"))
        counts = c if counts is None else counts.unionByName(c)
    names = F.array(*[F.lit(n) for n in tables])
    spine = spark.range(1).select(F.explode(names).alias("table_name"),
                                  F.sequence(lo, hi).alias("days")) \
        .select("table_name", F.explode("days").alias("day"))
    return (spine.join(counts, ["table_name", "day"], "left")
            .select("table_name", "day", F.coalesce("count", F.lit(0)).cast("bigint").alias("row_count")))


def hierarchy_by_day(participant: DataFrame, terminal: DataFrame, day=None,
                     excluded=TEST_TERMINALS) -> DataFrame:
    """Partner -> outlet -> site -> terminal paths, per snapshot day.

    Exactly three participant levels; descriptions and terminal ids are
    stripped; test terminals are dropped; one row per distinct path
    (partner, outlet, site, terminal), so repeated snapshot rows collapse.
    """
    p = _days(participant, day).select("snapshot_date", "participant_id", "parent_id", "description")
    partner = p.select(F.col("snapshot_date").alias("d"), F.col("participant_id").alias("p_id"),
                       strip("description").alias("participant_name")).distinct()
    outlet = p.select(F.col("snapshot_date").alias("d"), F.col("participant_id").alias("o_id"),
                      F.col("parent_id").alias("o_parent"), strip("description").alias("outlet_name")).distinct()
    site = p.select(F.col("snapshot_date").alias("d"), F.col("participant_id").alias("s_id"),
                    F.col("parent_id").alias("s_parent")).distinct()
    term = (_days(terminal, day)
            .select(F.col("snapshot_date").alias("d"), F.col("participant_id").alias("t_site"),
                    strip("terminal_id").alias("terminal_id"))
            .where(~F.col("terminal_id").isin(*excluded)).distinct())
    paths = (partner.join(outlet, (partner.d == outlet.d) & (outlet.o_parent == partner.p_id))
             .select(partner.d, "p_id", "participant_name", "o_id", "outlet_name"))
    paths = (paths.join(site, (paths.d == site.d) & (site.s_parent == paths.o_id))
             .select(paths.d, "p_id", "participant_name", "o_id", "outlet_name", "s_id"))
    paths = (paths.join(term, (paths.d == term.d) & (term.t_site == paths.s_id))
             .select(paths.d.alias("snapshot_date"), F.col("p_id").alias("participant_id"), "participant_name",
                     F.col("o_id").alias("outlet_id"), "outlet_name", "s_id", "terminal_id"))
    # One row per distinct path: repeated snapshot rows collapse, while two
    # sites leading to the same terminal id remain two paths.
    return paths.distinct().drop("s_id")


def hierarchy_flatten(participant, terminal, day, excluded=TEST_TERMINALS) -> DataFrame:
    return hierarchy_by_day(participant, terminal, day, excluded).drop("snapshot_date")


def terminal_locations_by_day(participant, terminal, outlet, day=None, hierarchy_day=None,
                              excluded=TEST_TERMINALS) -> DataFrame:
    """Outlet coordinates with partner, outlet and terminal from the hierarchy.

    With ``day`` given, coordinates come from that day and the hierarchy from
    ``hierarchy_day`` (default the same day). With ``day`` None every day is
    built, each day's outlets joined to that day's hierarchy.
    """
    outlets = (_days(outlet, day).select("snapshot_date", F.col("outletid").alias("outlet_id"),
                                         "latitude", "longitude").distinct())
    if day is None:
        hier = hierarchy_by_day(participant, terminal, None, excluded)
        keys = ["snapshot_date", "outlet_id"]
    else:
        hier = hierarchy_by_day(participant, terminal, hierarchy_day or day, excluded).drop("snapshot_date")
        keys = ["outlet_id"]
    joined = outlets.join(hier, keys, "left")
    return joined.select("snapshot_date", "outlet_id", "latitude", "longitude", "participant_id",
                         "participant_name", "outlet_name", "terminal_id").distinct()


def feed_terminal_locations(participant, terminal, outlet, day, hierarchy_day=None,
                            excluded=TEST_TERMINALS) -> DataFrame:
    return terminal_locations_by_day(participant, terminal, outlet, day, hierarchy_day, excluded) \
        .drop("snapshot_date")


def location_by_terminal(locations: DataFrame, keys=("snapshot_date",)) -> DataFrame:
    """One location per terminal: the greatest (partner, latitude, longitude), NULL lowest."""
    return (locations.where(F.col("terminal_id").isNotNull())
            .groupBy(*keys, "terminal_id")
            .agg(F.max(F.struct("participant_name", "latitude", "longitude")).alias("loc")))


def group_codes_by_day(group_ref: DataFrame, day=None) -> DataFrame:
    """One row per integer product-group code and day; the greatest triple wins."""
    g = _days(group_ref, day).select("snapshot_date", integral_or_null("group_code").alias("group_code"),
                                     "category", "sub_category", "product_type")
    best = (g.where(F.col("group_code").isNotNull()).groupBy("snapshot_date", "group_code")
            .agg(F.max(F.struct("category", "sub_category", "product_type")).alias("g")))
    return best.select("snapshot_date", "group_code", "g.category", "g.sub_category", "g.product_type")


def feed_group_codes(group_ref, day) -> DataFrame:
    return group_codes_by_day(group_ref, day).drop("snapshot_date")


def contacts_by_day(contact: DataFrame, day=None) -> DataFrame:
    """One contact per card and day with the derived feed user identity.

    user_id is the e-mail, else the mobile ('' counts as present); user_type
    says which. Among several rows of a card the greatest
    (user_id, user_type, email, mobile) wins. Card text that is not an
    integer fails the job.
    """
    c = (_days(contact, day).where(F.col("email").isNotNull() | F.col("mobile").isNotNull())
         .select("snapshot_date", strict_card_key("card_no").alias("card_no"),
                 strip("email").alias("email"), strip("mobile").alias("mobile")))
    c = c.select("snapshot_date", "card_no", "email", "mobile",
                 F.coalesce("email", "mobile").alias("user_id"),
                 F.when(F.col("email").isNotNull(), F.lit("email")).otherwise(F.lit("mobile")).alias("user_type"))
    best = c.groupBy("snapshot_date", "card_no").agg(F.max(F.struct("user_id", "user_type", "email", "mobile")).alias("b"))
    return best.select("snapshot_date", "card_no", "b.email", "b.mobile", "b.user_id", "b.user_type")


def feed_contacts(contact, day) -> DataFrame:
    return contacts_by_day(contact, day).drop("snapshot_date")


def card_identity(contact, day) -> DataFrame:
    return feed_contacts(contact, day).select("card_no", "user_id", "user_type")


def participant_ancestry(participant: DataFrame, day) -> DataFrame:
    """Top ancestor, depth and status of every participant of one snapshot day."""
    edges = _days(participant, day).select("participant_id", "parent_id").distinct()
    roots = resolve_roots(single_parent(edges))
    return roots.select(F.col("id").alias("participant_id"), "root_id", "depth", "status")


def terminal_root_partner(participant: DataFrame, terminal: DataFrame, day) -> DataFrame:
    """Each terminal of a day mapped to its top-level partner at any depth."""
    terms = (_days(terminal, day).groupBy(strip("terminal_id").alias("terminal_id"))
             .agg(F.min("participant_id").alias("site_id")))
    anc = participant_ancestry(participant, day)
    names = (_days(participant, day).groupBy(F.col("participant_id").alias("r_id"))
             .agg(F.max(strip("description")).alias("root_name")))
    out = (terms.join(anc, terms.site_id == anc.participant_id, "left")
           .join(names, F.col("root_id") == names.r_id, "left"))
    return out.select(
        "terminal_id", "site_id", "root_id", "depth",
        F.coalesce("status", F.lit("missing")).alias("status"),
        F.when(F.col("status") == "ok", F.col("root_name")).alias("partner_name"),
    )
