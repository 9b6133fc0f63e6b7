"""Helpers for comparing DataFrames with expected rows and with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("txn", "txn_detail", "card", "app_member", "contact", "participant", "terminal", "outlet",
          "group_ref", "usage_samples", "feed_objects", "landing_files")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir.rstrip('/')}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def rows(records) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def df_rows(df) -> list[tuple]:
    return rows([tuple(r) for r in df.collect()])


def explain_diff(a, b, limit=5) -> str:
    ca, cb = Counter(a), Counter(b)
    return (f"left={len(a)} right={len(b)} only_left={list((ca - cb).elements())[:limit]} "
            f"only_right={list((cb - ca).elements())[:limit]}")
