"""Parquet and table sinks, dated exports and extension-based dispatch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from cardwright.functions.dates import as_date
from cardwright.session import cut_lineage
from cardwright.sinks.csv import write_escaped_csv


def write_parquet(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Parquet files under ``path`` (replaced), with the writer's default codec
    unless ``compression`` is given (e.g. 'gzip')."""
    w = df.write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    w.parquet(path)


def write_partitioned_parquet(df: DataFrame, path: str, columns, compression: str | None = None) -> None:
    """Parquet split into one folder per value of ``columns`` (not stored in files).

    Rows are gathered by the partition values first, so each task writes few
    files; a value with many rows is split over several tasks.
    """
    cols = [columns] if isinstance(columns, str) else list(columns)
    w = df.hint("rebalance", *cols).write.mode("overwrite").partitionBy(*cols)
    if compression:
        w = w.option("compression", compression)
    w.parquet(path)


def overwrite_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Replace a catalog table's whole contents with ``df``.

    The first write creates the table (at ``path`` when given); later writes
    overwrite its contents in place, keeping its definition; columns are
    matched by name. An empty input leaves the table empty.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        df.select(spark.table(name).columns).write.insertInto(name, overwrite=True)
    else:
        w = df.write.mode("overwrite").format("parquet")
        if path:
            w = w.option("path", path)
        w.saveAsTable(name)


def refresh_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replace a catalog table by ``df``, columns and types included; returns the table.

    The result is complete in the checkpoint folder before the table is touched, so
    ``df`` may read the table itself and a failing query leaves it as it was. An
    empty result leaves an empty table.
    """
    staged = cut_lineage(df, "refresh")
    w = staged.write.mode("overwrite").format("parquet")
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def day_folder(prefix: str, day) -> str:
    return f"{prefix.rstrip('/')}/{as_date(day).isoformat()}"


def export_day(df: DataFrame, prefix: str, day, single_file: bool = True) -> list[str]:
    """Write one day's rows as escaped CSV under ``<prefix>/<day>/``.

    The day's folder is replaced, even when there are no rows (then it holds
    one header-only file); other days' folders are untouched.
    """
    return write_escaped_csv(df, day_folder(prefix, day), single_file=single_file)


# Writers by target extension; the longest matching extension wins.
_EXTENSIONS = (".csv.gz", ".csv", ".parquet")


def write_by_extension(df: DataFrame, target: str) -> str:
    """Write ``df`` in the format named by the target's extension, replacing it.

    '.csv' writes escaped CSV, '.csv.gz' gzip escaped CSV, '.parquet' Parquet.
    Any other ending (case-sensitive) raises ``ValueError`` before anything
    is written. Returns the format used.
    """
    for ext in _EXTENSIONS:
        if target.endswith(ext):
            break
    else:
        raise ValueError(f"unsupported target extension: {target}")
    if ext == ".parquet":
        write_parquet(df, target)
        return "parquet"
    write_escaped_csv(df, target, compression="gzip" if ext == ".csv.gz" else None)
    return "csv.gz" if ext == ".csv.gz" else "csv"


def days_between(first, last) -> list[dt.date]:
    lo, hi = as_date(first), as_date(last)
    return [lo + dt.timedelta(days=k) for k in range((hi - lo).days + 1)] if lo <= hi else []
