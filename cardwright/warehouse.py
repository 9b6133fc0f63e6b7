"""Access to the warehouse tables as lazy DataFrames.

A warehouse is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``). Every job takes DataFrames, so the same code runs
over catalog tables, views or files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cardwright.session import apply_job_conf

TABLES = (
    "txn", "txn_detail", "card", "app_member", "contact", "participant",
    "terminal", "outlet", "group_ref", "usage_samples", "feed_objects", "landing_files",
)

# The daily dimension snapshots and their snapshot-day column.
SNAPSHOT_TABLES = ("participant", "terminal", "outlet", "group_ref", "contact")


@dataclass
class Warehouse:
    """Lazily opened tables under one root folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self.table(name)

    def register_views(self, names=TABLES) -> None:
        """Expose the tables as temporary views for SQL callers."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the tables under ``root``. The session's time zone becomes UTC, in which
    the tables' timestamps and business days are kept."""
    apply_job_conf(spark)
    return Warehouse(spark, root)
