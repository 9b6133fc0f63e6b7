"""Scalar expressions: stripping, strict and lenient number parsing, path dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardwright.functions.dates import date_spine, day_diff, path_partition_date
from cardwright.functions.numbers import card_key, decimal_or_null, integral_or_null, strict_card_key
from cardwright.functions.text import escape_json_quotes, scrub_commas, strip


def _one(spark, values, fn, t="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {t}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_removes_all_edge_whitespace(spark):
    got = _one(spark, [" a ", "\tb ", "　c d\x1f", None, " "], strip)
    assert got == ["a", "b", "c d", None, ""]


def test_card_key_parses_padded_and_zero_prefixed(spark):
    got = _one(spark, [" 007\t", "6012340000001907", "0601234000001", "VOID", "", "N/A", None, "1.0",
                       "99999999999999999999", "+5"], card_key)
    assert got == [7, 6012340000001907, 601234000001, None, None, None, None, None, None, 5]


def test_strict_card_key_fails_on_text(spark):
    import pytest
    df = spark.createDataFrame([("x",)], "v string")
    with pytest.raises(Exception):
        df.select(strict_card_key("v")).collect()
    ok = spark.createDataFrame([(None,), (" 12",)], "v string").select(strict_card_key("v")).collect()
    assert [r[0] for r in ok] == [None, 12]


def test_decimal_text(spark):
    got = _one(spark, ["1.5", " 2 ", "1e3", "NaN", "", "1d", None, "-.5", "nan", "3."], decimal_or_null)
    assert got == [1.5, 2.0, 1000.0, None, None, None, None, -0.5, None, 3.0]


def test_integral_codes(spark):
    got = _one(spark, ["12", "12.0", " 7\t", "X", "1d", "nan", "7.5", None, "300123.0", "N/A"], integral_or_null)
    assert got == [12, 12, 7, None, None, None, None, None, 300123, None]


def test_scrub_and_escape(spark):
    assert _one(spark, ["a,b", None, ",,"], scrub_commas) == ["ab", None, ""]
    assert _one(spark, ['{"a":1}'], escape_json_quotes) == ['{\\"a\\":1}']


def test_day_difference_is_calendar_based(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 8, 2, 0, 1), dt.datetime(2024, 8, 1, 23, 59))], "a timestamp, b timestamp")
    assert df.select(day_diff("a", "b")).first()[0] == 1


def test_date_spine(spark):
    assert date_spine(spark, "2024-03-01", "2024-02-28").count() == 0
    got = [r[0] for r in date_spine(spark, "2024-02-28", "2024-03-01").collect()]
    assert got == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]


def test_path_partition_date(spark):
    paths = ["r/year=2024/month=9/day=30/0.csv", "r/year=2024/month=09/day=05/0.csv", "r/year=2024/month=2/day=30/0.csv",
             "r/year=2024/day=3/0.csv", "r/year=2024/month=10/day=1/0.csv"]
    got = _one(spark, paths, path_partition_date)
    assert got == [dt.date(2024, 9, 30), dt.date(2024, 9, 5), None, None, dt.date(2024, 10, 1)]
