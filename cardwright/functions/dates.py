"""Date helpers: day differences, date spines and dates in folder names."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class RunDay:
    """The day a job runs for; the days around it follow from it, never from a clock."""

    today: dt.date

    @classmethod
    def of(cls, value) -> RunDay:
        return value if isinstance(value, cls) else cls(as_date(value))

    @property
    def yesterday(self) -> dt.date:
        return self.today - dt.timedelta(days=1)

    @property
    def tomorrow(self) -> dt.date:
        return self.today + dt.timedelta(days=1)


def day_diff(later, earlier) -> Column:
    """Signed calendar days between the UTC days of two timestamps or dates."""
    return F.datediff(F.to_date(later), F.to_date(earlier))


def date_spine(spark: SparkSession, first, last, name: str = "day") -> DataFrame:
    """One row per day from first to last inclusive; empty when first > last."""
    lo, hi = F.lit(as_date(first)), F.lit(as_date(last))
    return (spark.range(1)
            .select(F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array())).alias(name)))


def path_partition_date(path: Column) -> Column:
    """The date named by ``year=``, ``month=`` and ``day=`` path segments.

    Segments may be zero-padded or not; a missing segment or an impossible
    date gives NULL.
    """
    def segment(key: str) -> Column:
        text = F.regexp_extract(path, rf"(?:^|/){key}=([0-9]{{1,9}})(?:/|$)", 1)
        return F.when(text != "", text.cast("int"))

    year, month, day = segment("year"), segment("month"), segment("day")
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(year.isNotNull() & month.isNotNull() & day.isNotNull() & (year <= 9999),
                  F.try_to_date(text, "yyyy-MM-dd"))


def iso_day(c) -> Column:
    return F.date_format(c, "yyyy-MM-dd")
