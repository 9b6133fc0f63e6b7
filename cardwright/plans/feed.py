"""The partner transaction feed: one nested record per issuing transaction.

Plan shape, chosen for scale:

* Headers are the day's distinct issuing transaction rows; the day filter and
  the optional id range reach the Parquet scan.
* Lines are semi-joined to the header ids *before* grouping, so only the
  day's lines are shuffled; they are typed and collected per transaction into
  one sorted array of product structs (a transaction's basket is small).
* Dimensions (contacts, terminal locations) are reduced to one row per key
  first and joined at header grain, so repeated dimension keys never multiply
  products. They are small per day and adaptive execution broadcasts them when
  their measured size allows, falling back to a shuffle join otherwise.
* JSON text is produced only at the end with ``to_json``.

The ``*_by_day`` forms carry a ``feed_day`` and join each day to that day's
snapshots, so a range of days (or a streaming micro-batch) is one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwright.functions.dates import as_date
from cardwright.functions.numbers import decimal_or_null, integral_or_null, strict_card_key
from cardwright.functions.text import escape_json_quotes, strip
from cardwright.operators.skew import DEFAULT_ROWS_PER_TASK, SALT, salt_sides
from cardwright.plans import dimensions as dims
from cardwright.plans.campaign import ISSUING_CODES, is_issuing
from cardwright.session import cut_lineage

FEED_TYPE = "issue"
FEED_COLUMNS = ("cardId", "user", "amount", "gateway", "issuedAt", "merchantReference", "partner",
                "paymentMode", "points", "products", "terminalId", "type", "latitude", "longitude")
JSON_COLUMNS = ("user", "gateway", "points", "products")
# Headers of one card (per day) beyond this many are salted in the contact join.
HOT_CARD_HEADERS = DEFAULT_ROWS_PER_TASK

PRODUCT_TYPE = T.StructType([
    T.StructField("amount", T.DoubleType()),
    T.StructField("categoryCode", T.StringType()),
    T.StructField("points", T.StructType([T.StructField("standard", T.DoubleType()),
                                          T.StructField("bonus", T.DoubleType())])),
    T.StructField("productCode", T.LongType()),
    T.StructField("quantity", T.DoubleType()),
])


def issuing_headers(txn: DataFrame, day, lo=None, hi=None, codes=ISSUING_CODES) -> DataFrame:
    """Distinct issuing txn rows landed on ``day`` with ``lo <= id < hi``."""
    cond = (F.col("partition_dt") == F.lit(as_date(day))) & is_issuing("tx_type_code", codes)
    if lo is not None:
        cond = cond & (F.col("transaction_id") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("transaction_id") < F.lit(hi))
    return txn.where(cond).distinct()


def headers_by_day(txn: DataFrame, first=None, last=None, codes=ISSUING_CODES) -> DataFrame:
    """Distinct issuing txn rows of a day range, with ``feed_day`` = landing day."""
    cond = is_issuing("tx_type_code", codes)
    if first is not None:
        cond = cond & (F.col("partition_dt") >= F.lit(as_date(first)))
    if last is not None:
        cond = cond & (F.col("partition_dt") <= F.lit(as_date(last)))
    return txn.where(cond).distinct().withColumn("feed_day", F.col("partition_dt"))


def _lines_of(txn_detail: DataFrame, headers: DataFrame, prune_by_id_range: bool = False) -> DataFrame:
    """Lines of the headers' transactions, repeats kept.

    Lines carry no landing day, so a day's lines would otherwise need a scan
    of the whole line table. Ids rise with arrival, so one day's ids span a
    narrow range: with ``prune_by_id_range`` that range (two scalars from
    the day's headers) is pushed into the Parquet scan as literal bounds,
    letting row groups outside it be skipped, before the exact semi-join.
    """
    ids = headers.select("transaction_id").distinct()
    if prune_by_id_range:
        lo, hi = headers.agg(F.min("transaction_id"), F.max("transaction_id")).first()
        if lo is None:
            return txn_detail.limit(0)
        txn_detail = txn_detail.where(F.col("transaction_id").between(F.lit(lo), F.lit(hi)))
    return txn_detail.join(ids, "transaction_id", "left_semi")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines with codes as integers and measures as doubles (NULL when not numbers)."""
    return lines.select(
        "transaction_id",
        integral_or_null("product_code").alias("product_code"),
        integral_or_null("group_code").alias("group_code"),
        "qty",
        decimal_or_null("value").alias("value"),
        decimal_or_null("std_pts").alias("std_pts"),
        decimal_or_null("bonus_pts").alias("bonus_pts"),
    )


def enriched_lines(txn, txn_detail, group_ref, day, snapshot_day=None) -> DataFrame:
    """The day's issuing lines, typed, with their product-group categories."""
    headers = issuing_headers(txn, day)
    lines = typed_lines(_lines_of(txn_detail, headers, prune_by_id_range=True))
    groups = dims.feed_group_codes(group_ref, snapshot_day or day)
    return lines.join(groups, "group_code", "left").select(
        "transaction_id", "product_code", "group_code", "qty", "value", "std_pts", "bonus_pts",
        "category", "sub_category", "product_type")


def _product_struct() -> Column:
    zero = F.lit(0.0)
    return F.struct(
        F.coalesce(F.col("value"), zero).alias("amount"),
        F.coalesce(F.col("group_code").cast("string"), F.lit("")).alias("categoryCode"),
        F.struct(F.coalesce(F.col("std_pts"), zero).alias("standard"),
                 F.coalesce(F.col("bonus_pts"), zero).alias("bonus")).alias("points"),
        F.coalesce(F.col("product_code"), F.lit(0).cast("bigint")).alias("productCode"),
        F.coalesce(F.col("qty"), zero).alias("quantity"),
    )


def placeholder_product() -> Column:
    """The all-zero product of a header without lines."""
    return F.struct(
        F.lit(0.0).alias("amount"), F.lit("").alias("categoryCode"),
        F.struct(F.lit(0.0).alias("standard"), F.lit(0.0).alias("bonus")).alias("points"),
        F.lit(0).cast("bigint").alias("productCode"), F.lit(0.0).alias("quantity"))


def products_by_id(txn_detail: DataFrame, headers: DataFrame, prune_by_id_range: bool = False) -> DataFrame:
    """Sorted product arrays per transaction id, for the ids of ``headers``."""
    lines = typed_lines(_lines_of(txn_detail, headers, prune_by_id_range))
    return (lines.groupBy("transaction_id")
            .agg(F.sort_array(F.collect_list(_product_struct())).alias("products"),
                 F.count(F.lit(1)).alias("n_lines")))


def _attach_products(headers: DataFrame, products: DataFrame) -> DataFrame:
    joined = headers.join(products, "transaction_id", "left")
    return joined.withColumn("products", F.coalesce(F.col("products"), F.array(placeholder_product()))) \
        .withColumn("n_lines", F.coalesce(F.col("n_lines"), F.lit(0).cast("bigint")))


def transaction_products(txn, txn_detail, day) -> DataFrame:
    """Each issuing header id of the day with its sorted product structs."""
    ids = issuing_headers(txn, day).select("transaction_id").distinct()
    return _attach_products(ids, products_by_id(txn_detail, ids, prune_by_id_range=True)) \
        .select("transaction_id", "products", "n_lines")


def _attach_locations(headers: DataFrame, by_terminal: DataFrame, day_keyed: bool) -> DataFrame:
    h = headers.withColumn("terminal_key", strip("terminal_id"))
    loc = by_terminal.withColumnRenamed("terminal_id", "terminal_key")
    keys = ["terminal_key"]
    if day_keyed:
        loc = loc.withColumnRenamed("snapshot_date", "feed_day")
        keys = ["feed_day", "terminal_key"]
    return h.join(loc, keys, "left")


def transaction_locations(txn, participant, terminal, outlet, day, snapshot_day=None) -> DataFrame:
    """Partner and coordinates of the day's issuing transactions, by terminal."""
    headers = issuing_headers(txn, day)
    locs = dims.feed_terminal_locations(participant, terminal, outlet, snapshot_day or day)
    by_terminal = dims.location_by_terminal(locs, keys=())
    j = _attach_locations(headers, by_terminal, day_keyed=False)
    return j.select(
        "transaction_id", F.col("terminal_key").alias("terminal_id"),
        F.coalesce(F.col("loc.participant_name"), F.lit("")).alias("partner"),
        F.coalesce(F.col("loc.latitude"), F.lit(0.0)).alias("latitude"),
        F.coalesce(F.col("loc.longitude"), F.lit(0.0)).alias("longitude"),
        F.col("loc").isNotNull().alias("matched"),
    )


def unmatched_terminals(txn, participant, terminal, outlet, day, snapshot_day=None) -> DataFrame:
    """Issuing transactions per stripped terminal id that found no location."""
    loc = transaction_locations(txn, participant, terminal, outlet, day, snapshot_day)
    return loc.where(~F.col("matched")).groupBy("terminal_id").agg(F.count(F.lit(1)).alias("transactions"))


def _feed_struct_columns(df: DataFrame) -> list:
    """Feed columns with JSON parts still as structs (names as delivered)."""
    return [
        strict_card_key("card_no").alias("cardId"),
        F.struct(F.coalesce(F.col("c.user_id"), F.lit("")).alias("id"),
                 F.coalesce(F.col("c.user_type"), F.lit("")).alias("type")).alias("user"),
        F.col("total_txn_value").alias("amount"),
        F.struct(F.lit(1).alias("id"), F.col("transaction_id").cast("string").alias("transactionId")).alias("gateway"),
        F.col("transaction_date").alias("issuedAt"),
        strip("merch_ref").alias("merchantReference"),
        F.coalesce(F.col("loc.participant_name"), F.lit("")).alias("partner"),
        strip("form_of_pmt").alias("paymentMode"),
        F.struct(F.coalesce(F.col("std_points_value"), F.lit(0.0)).alias("standard"),
                 F.coalesce(F.col("bonus_points_value"), F.lit(0.0)).alias("bonus")).alias("points"),
        F.col("products"),
        F.col("terminal_key").alias("terminalId"),
        F.lit(FEED_TYPE).alias("type"),
        F.coalesce(F.col("loc.latitude"), F.lit(0.0)).alias("latitude"),
        F.coalesce(F.col("loc.longitude"), F.lit(0.0)).alias("longitude"),
    ]


def _contacts_as_struct(contacts: DataFrame, day_keyed: bool) -> DataFrame:
    cols = [F.col("card_no").alias("contact_key"), F.struct("user_id", "user_type").alias("c")]
    if day_keyed:
        cols.insert(0, F.col("snapshot_date").alias("feed_day"))
    return contacts.select(*cols)


def _attach_contacts(headers: DataFrame, contacts: DataFrame, keys: list[str],
                     hot_rows: int | None) -> DataFrame:
    """Left-join the one-row-per-card contacts at header grain. A shared
    counter card holds many headers, so hot cards are salted."""
    if headers.isStreaming:
        return headers.join(contacts, keys, "left")
    spread = F.xxhash64("transaction_id", "partition_dt")
    h, c = salt_sides(headers, keys, contacts, keys, spread, hot_rows)
    return h.join(c, [*keys, SALT], "left").drop(SALT)


def feed_structs(txn, txn_detail, contact, participant, terminal, outlet, day, lo=None, hi=None,
                 snapshot_day=None, hot_card_rows: int | None = HOT_CARD_HEADERS, hierarchy_day=None) -> DataFrame:
    """One day's feed with user, gateway, points and products still as structs.

    Contacts and coordinates come from ``snapshot_day`` (default the day itself),
    the partner hierarchy from ``hierarchy_day`` (default the snapshot day). Also
    carries ``transaction_id`` and ``n_lines`` for checks.
    """
    s = snapshot_day or day
    headers = issuing_headers(txn, day, lo, hi)
    with_products = _attach_products(headers, products_by_id(txn_detail, headers, prune_by_id_range=True))
    by_terminal = dims.location_by_terminal(dims.feed_terminal_locations(participant, terminal, outlet, s, hierarchy_day), keys=())
    j = _attach_locations(with_products, by_terminal, day_keyed=False)
    j = j.withColumn("contact_key", strict_card_key("card_no"))
    contacts = _contacts_as_struct(dims.feed_contacts(contact, s), day_keyed=False)
    j = _attach_contacts(j, contacts, ["contact_key"], hot_card_rows)
    return j.select("transaction_id", "n_lines", *_feed_struct_columns(j))


def _snapshot_days(df: DataFrame, first=None, last=None, days=None) -> DataFrame:
    if days is not None:
        return df.where(F.col("snapshot_date").isin([as_date(d) for d in days]))
    if first is not None:
        df = df.where(F.col("snapshot_date") >= F.lit(as_date(first)))
    if last is not None:
        df = df.where(F.col("snapshot_date") <= F.lit(as_date(last)))
    return df


def feed_structs_by_day(headers: DataFrame, txn_detail, contact, participant, terminal, outlet,
                        first=None, last=None, days=None,
                        hot_card_rows: int | None = HOT_CARD_HEADERS) -> DataFrame:
    """The feed for headers carrying ``feed_day``, each day enriched from that
    day's snapshots. Output adds ``feed_day``, ``transaction_id``, ``n_lines``.

    ``first``/``last`` or ``days`` bound the snapshot days read from the
    dimension tables (the filter reaches their scans), so a range of days or
    a micro-batch reads only the snapshots it needs. Without ``contact`` the
    users stay unknown, for reports that do not show them.
    """
    participant, terminal, outlet = (_snapshot_days(t, first, last, days) for t in (participant, terminal, outlet))
    with_products = _attach_products(headers, products_by_id(txn_detail, headers, prune_by_id_range=True))
    locs = dims.terminal_locations_by_day(participant, terminal, outlet, None)
    by_terminal = dims.location_by_terminal(locs, keys=("snapshot_date",))
    j = _attach_locations(with_products, by_terminal, day_keyed=True)
    if contact is None:
        j = j.withColumn("c", F.lit(None).cast("struct<user_id:string,user_type:string>"))
    else:
        j = j.withColumn("contact_key", strict_card_key("card_no"))
        contacts = _contacts_as_struct(dims.contacts_by_day(_snapshot_days(contact, first, last, days), None), day_keyed=True)
        j = _attach_contacts(j, contacts, ["feed_day", "contact_key"], hot_card_rows)
    return j.select("feed_day", "transaction_id", "n_lines", *_feed_struct_columns(j))


def to_feed_records(structs: DataFrame, keep=()) -> DataFrame:
    """Serialise the JSON parts and order the delivered columns."""
    cols = [F.to_json(F.col(c)).alias(c) if c in JSON_COLUMNS else F.col(c) for c in FEED_COLUMNS]
    return structs.select(*keep, *cols)


def transaction_feed(txn, txn_detail, contact, participant, terminal, outlet, day, lo=None, hi=None,
                     snapshot_day=None, hot_card_rows: int | None = HOT_CARD_HEADERS, hierarchy_day=None) -> DataFrame:
    """The partner feed for one landing day (and optional id range)."""
    return to_feed_records(feed_structs(txn, txn_detail, contact, participant, terminal, outlet,
                                        day, lo, hi, snapshot_day, hot_card_rows, hierarchy_day))


def escape_feed_json(feed: DataFrame) -> DataFrame:
    """Backslash before every double quote of the JSON columns, applied once."""
    return feed.select([escape_json_quotes(F.col(c)).alias(c) if c in JSON_COLUMNS else F.col(c)
                        for c in feed.columns])


def feed_products_flat(txn, txn_detail, contact, participant, terminal, outlet, day) -> DataFrame:
    """One row per product element of the day's feed records."""
    s = feed_structs(txn, txn_detail, contact, participant, terminal, outlet, day)
    e = s.select(F.col("gateway.transactionId").cast("bigint").alias("transaction_id"),
                 F.explode("products").alias("p"))
    return e.select("transaction_id", F.col("p.amount").alias("amount"),
                    F.col("p.categoryCode").alias("category_code"),
                    F.col("p.points.standard").alias("std_points"), F.col("p.points.bonus").alias("bonus_points"),
                    F.col("p.productCode").alias("product_code"), F.col("p.quantity").alias("quantity"))


def feed_daily_reconciliation(txn, txn_detail, contact, participant, terminal, outlet, first, last,
                              hot_card_rows: int | None = HOT_CARD_HEADERS) -> DataFrame:
    """Per day: headers, records, lines, products and header-without-line counts."""
    headers = headers_by_day(txn, first, last)
    feed = feed_structs_by_day(headers, txn_detail, None, participant, terminal, outlet, first, last,
                               hot_card_rows=hot_card_rows)
    per_day = feed.groupBy("feed_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("n_lines").alias("lines"),
        F.sum(F.size("products")).cast("bigint").alias("products"),
        F.sum(F.when(F.col("n_lines") == 0, 1).otherwise(0)).cast("bigint").alias("empty_headers"),
    )
    head_counts = headers.groupBy("feed_day").agg(F.count(F.lit(1)).alias("headers"))
    out = head_counts.join(per_day, "feed_day", "left")
    return out.select(F.col("feed_day").alias("day"), "headers",
                      F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                      F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                      F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                      F.coalesce("empty_headers", F.lit(0)).cast("bigint").alias("empty_headers"))


def partner_daily_issuance(txn, txn_detail, contact, participant, terminal, outlet, first, last) -> DataFrame:
    """Feed records, amounts and points per landing day and partner, each day
    enriched from its own snapshots ('' is the partner of unmatched terminals)."""
    headers = headers_by_day(txn, first, last)
    f = feed_structs_by_day(headers, txn_detail, None, participant, terminal, outlet, first, last)
    return f.groupBy(F.col("feed_day").alias("day"), "partner").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("amount").alias("amount"),
        F.sum("points.standard").alias("standard_points"),
        F.sum("points.bonus").alias("bonus_points"))


def header_detail_join(txn, txn_detail, day) -> DataFrame:
    """The day's distinct issuing headers with their raw lines attached: one
    row per line (repeats kept), and one row with NULL line columns for a
    header without lines. Lines are pruned to the day's ids before the join."""
    headers = issuing_headers(txn, day)
    lines = _lines_of(txn_detail, headers, prune_by_id_range=True)
    return headers.join(lines, "transaction_id", "left")


# What a later snapshot can change in a delivered record, in the order it is reported.
CORRECTABLE = ("user", "partner", "latitude", "longitude")


def feed_corrections(txn, txn_detail, contact, participant, terminal, outlet, day, new_day,
                     hot_card_rows: int | None = HOT_CARD_HEADERS) -> DataFrame:
    """Records of a delivered feed day whose user, partner or place differs under
    the snapshots of ``new_day``: the new record, and in ``changed`` what differs.

    Both versions are looked up for the same header and compared after the feed's
    defaults; lines are read only for headers that changed.
    """
    def looked_up(headers: DataFrame, snapshot) -> DataFrame:
        places = dims.location_by_terminal(dims.feed_terminal_locations(participant, terminal, outlet, snapshot), keys=())
        contacts = _contacts_as_struct(dims.feed_contacts(contact, snapshot), day_keyed=False)
        return _attach_contacts(_attach_locations(headers, places, day_keyed=False), contacts, ["contact_key"], hot_card_rows)

    def delivered(c: str, loc: str) -> list[Column]:
        user = F.struct(F.coalesce(f"{c}.user_id", F.lit("")), F.coalesce(f"{c}.user_type", F.lit("")))
        return [user, F.coalesce(f"{loc}.participant_name", F.lit("")), F.coalesce(f"{loc}.latitude", F.lit(0.0)),
                F.coalesce(f"{loc}.longitude", F.lit(0.0))]

    headers = issuing_headers(txn, day).withColumn("contact_key", strict_card_key("card_no"))
    old = looked_up(headers, day).withColumnsRenamed({"c": "old_c", "loc": "old_loc"}).drop("terminal_key")
    both = looked_up(old, new_day)
    differing = [F.when(a != b, F.lit(name)) for name, a, b in zip(CORRECTABLE, delivered("old_c", "old_loc"), delivered("c", "loc"))]
    changed = cut_lineage(both.withColumn("changed", F.array_compact(F.array(*differing))).where(F.size("changed") > 0), "feed_corrections")
    full = _attach_products(changed, products_by_id(txn_detail, changed, prune_by_id_range=True))
    return to_feed_records(full.select("changed", *_feed_struct_columns(full)), keep=("changed",))
