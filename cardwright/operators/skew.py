"""Salting hot join keys.

A few keys can hold a large share of the rows (a shared counter card takes
about a tenth of all transactions). In a shuffle join every row of a key
goes to one task, so such keys would stall the stage. Hot keys are found
exactly with a partial aggregate of the key column (map-side combined, so
cheap) inside the same plan, and only keys with more than ``rows_per_task``
rows are salted: their
rows on the large side are spread over ``ceil(rows / rows_per_task)`` salts,
and their few rows on the small side are replicated once per salt. Other
keys keep salt 0, so the join result is unchanged and nothing is dropped.

The hot-key table is bounded by ``total rows / rows_per_task`` entries, so it
is safe to broadcast to both sides of the join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 2_000_000
SALT = "_salt"


# Over how many salts rows with a NULL key are spread.
NULL_SALTS = 1024


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def hot_keys(df: DataFrame, key, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> list[tuple]:
    """(key value(s), salts) for every non-NULL key holding more than ``rows_per_task`` rows.

    ``key`` is a column name or a list of names (then the key value is a tuple).
    """
    cols = _keys(key)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    counts = (df.where(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > F.lit(rows_per_task)))
    out = []
    for r in counts.collect():
        value = r[cols[0]] if len(cols) == 1 else tuple(r[c] for c in cols)
        out.append((value, int(math.ceil(r["_n"] / rows_per_task))))
    return out


def hot_key_table(df: DataFrame, key, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Hot keys with their salt counts as a (lazy) table: ``_h0.., _salts``.

    It has at most ``rows / rows_per_task`` rows, which bounds its size and
    makes it safe to broadcast.
    """
    cols = _keys(key)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    counts = df.where(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(rows_per_task))
    return counts.select(*[F.col(c).alias(f"_h{i}") for i, c in enumerate(cols)],
                         F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias("_salts"))


def _with_salts(df: DataFrame, cols: list[str], hot: DataFrame) -> DataFrame:
    cond = None
    for i, c in enumerate(cols):
        e = df[c] == hot[f"_h{i}"]
        cond = e if cond is None else cond & e
    joined = df.join(F.broadcast(hot), cond, "left")
    return joined.drop(*[f"_h{i}" for i in range(len(cols))])


def salt_sides(big: DataFrame, big_key, small: DataFrame, small_key, spread: Column,
               rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides of a join on ``big_key = small_key``.

    Keys are a column name or matching lists of names. ``spread`` is a
    column of the large side used to scatter a hot key's rows (for example a
    hash of the row id). Join on the keys and ``_salt``. The hot keys are
    found inside the same plan (an aggregate of the large side's key
    columns) and broadcast to both sides; nothing runs until the join does.
    With ``rows_per_task`` None no salting is done (salt 0 everywhere).
    """
    if not rows_per_task:
        return big.withColumn(SALT, F.lit(0)), small.withColumn(SALT, F.lit(0))
    bk, sk = _keys(big_key), _keys(small_key)
    hot = hot_key_table(big, bk, rows_per_task)
    n = F.coalesce(F.col("_salts"), F.lit(1))
    # Rows without a key match nothing, so they are scattered and nothing is copied for them.
    keyless = F.lit(False)
    for c in bk:
        keyless = keyless | F.col(c).isNull()
    salts = F.when(keyless, F.lit(NULL_SALTS)).otherwise(n)
    big_salted = _with_salts(big, bk, hot).withColumn(SALT, F.pmod(spread, salts).cast("int")).drop("_salts")
    small_salted = (_with_salts(small, sk, hot).withColumn(SALT, F.explode(F.sequence(F.lit(0), n - 1)))
                    .drop("_salts"))
    return big_salted, small_salted


# A key with more than this share of all rows is busy; there are fewer than its inverse.
BUSY_SHARE = 1 / 1000


def split_join(rows: DataFrame, per_key: DataFrame, key: str, total: int) -> DataFrame:
    """Join one row per key to all rows of that key without gathering busy keys.

    ``per_key`` has the key, ``_rows`` (how many of the ``total`` rows hold it) and
    further columns. Busy keys, at most a thousand however large the table, are
    broadcast and meet their rows where these are; the rest is joined by key.
    Rows whose key is NULL or missing in ``per_key`` are left out.
    """
    busy = F.col("_rows") > max(1, int(total * BUSY_SHARE))
    hot = F.broadcast(per_key.where(busy).drop("_rows"))
    rest = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(per_key.where(~busy).drop("_rows"), key))
