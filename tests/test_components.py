"""Connected components and card holders against a plain union-find."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardwright import runs
from cardwright.functions.text import WHITESPACE_CHARS
from cardwright.operators import skew
from cardwright.operators.components import connected_components, members_connected, with_least
from cardwright.plans import holders
from tests.tables import CARD_SCHEMA, CONTACT_SCHEMA, D


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


CHAIN = [(k, k + 1) for k in range(1, 200)]
SHUFFLED = [(7919 * k % 100_003, 7919 * (k + 1) % 100_003) for k in range(150)]
STAR = [(500_000, 500_001 + k) for k in range(3000)] + [(500_001 + k, 600_000 + k) for k in range(0, 3000, 7)]


@pytest.mark.parametrize("links", [[], CHAIN, SHUFFLED, STAR, CHAIN + SHUFFLED + [(5, 5), (7, 7)], [(k, k % 97) for k in range(1, 900)]])
def test_components_equal_union_find(spark, links):
    df = spark.createDataFrame([*links, (None, 3), (4, None)], "a long, b long")
    got = {r.node: r.component_id for r in connected_components(df).collect()}
    assert got == union_find([x for x in links if x[0] != x[1]])


def test_random_values_connect_their_members(spark):
    rng = random.Random(5)
    held = [(rng.randrange(400), f"v{rng.randrange(300)}") for _ in range(500)] + [(k, "shared") for k in range(0, 400, 9)]
    want = union_find([(a, b) for v in {v for _, v in held} for a in [min(m for m, x in held if x == v)] for b, x in held if x == v and b != a])
    df = spark.createDataFrame(held + [(1, None), (None, "v1")], "card long, value string")
    assert {r.node: r.component_id for r in members_connected(df, "card", "value").collect()} == want


def test_a_busy_key_stays_where_its_rows_are(spark):
    """No task of the join receives the rows of a key that holds half of the table."""
    rows = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), "id").repartition(8)
    found = with_least(rows, "k", "id", total=20_000)
    assert found.where("k = 0").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 2000
    assert found.count() == 20_000 and found.where("least != if(k = 0, 0, id)").count() == 0


def test_busy_keys_are_few(spark):
    assert int(1 / skew.BUSY_SHARE) <= 1000


def test_holders_of_made_up_cards(spark):
    card = spark.createDataFrame([
        ("01", D, None, " 555 ", "n", " A@x "), ("1", D, "", "999", "n", None), ("2", D, "777", None, "n", "a@X"), ("3", D, "555\t", None, "n", None),
        ("4", D, None, None, "n", ""), ("5", D, "", None, "n", None), ("9", D, "a@x", None, "n", "555")], CARD_SCHEMA)
    contact = spark.createDataFrame([("7 ", None, "777", D), ("8", "B@y", None, D), ("6", "b@Y", None, D.replace(day=1)), ("4", None, None, D)], CONTACT_SCHEMA)
    got = {r.card_no: r.holder_id for r in holders.card_holders(card, contact).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 1, 4: 4, 5: 5, 6: 6, 8: 6, 9: 9}


def test_repeat_reward_holders_of_the_warehouse(spark, sf001):
    card, contact = pd.read_parquet(f"{sf001}/card.parquet"), pd.read_parquet(f"{sf001}/contact.parquet")
    card["mobile"] = card.mobile.where(card.mobile.notna(), card.mobile_original)
    both = pd.concat([card[["card_no", "email", "mobile"]], contact[["card_no", "email", "mobile"]]])
    first, links, cards = {}, [], set()
    for number, email, mobile in both.itertuples(index=False):
        key = int(number.strip(WHITESPACE_CHARS))
        cards.add(key)
        for kind, text in (("e", email), ("m", mobile)):
            text = text.strip(WHITESPACE_CHARS).lower() if isinstance(text, str) else ""
            if text:
                links.append((first.setdefault((kind, text), key), key))
    root = union_find(links)
    rewarded = {r.card_no for r in _first_qualifying(spark, sf001).collect()}
    groups = {}
    for c in cards:
        groups.setdefault(root.get(c, c), []).append(c)
    want = sorted((c, h, len(m), c in rewarded, len(rewarded & set(m))) for h, m in groups.items() for c in m)
    assert sorted(tuple(r) for r in runs.repeat_reward_holders(spark, sf001).collect()) == want


def _first_qualifying(spark, root):
    from cardwright.plans import campaign
    from cardwright.warehouse import open_warehouse
    w = open_warehouse(spark, root)
    return campaign.first_qualifying_per_card(w.txn, w.card, w.app_member, runs.BUSINESS_LAST_DAY)
