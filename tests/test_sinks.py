"""Sinks: byte-level escaped CSV, round trips, dispatch and replacement."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os

import pytest

from cardwright.sinks import csv as csv_sink
from cardwright.sinks import exports
from tests.tables import TXN_SCHEMA, txn, txn_row


def _csv_files(path):
    return sorted(glob.glob(os.path.join(path, "*.csv")) + glob.glob(os.path.join(path, "*.csv.gz")))


def test_escaped_line_bytes(spark, scratch):
    df = spark.createDataFrame([("a,b", "a\\b", "o'x", None, "l1\nl2", 'q"t')], "a string, b string, c string, d string, e string, f string")
    out = os.path.join(scratch, "esc")
    csv_sink.write_escaped_csv(df, out)
    (path,) = _csv_files(out)
    assert open(path, encoding="utf-8").read() == "a,b,c,d,e,f\na\\,b,a\\\\b,o'x,,l1\\\nl2,q\"t\n"


def test_empty_input_writes_header_only(spark, scratch):
    df = txn(spark, [])
    out = os.path.join(scratch, "empty")
    csv_sink.write_escaped_csv(df, out)
    (path,) = _csv_files(out)
    assert open(path).read() == ",".join(df.columns) + "\n"


def test_quoted_gzip_keeps_empty_and_null(spark, scratch):
    df = txn(spark, [txn_row(1, merch=""), txn_row(2, merch=None), txn_row(3, merch=' a,"b"\n '), txn_row(4, merch="\\x")])
    out = os.path.join(scratch, "q")
    csv_sink.write_quoted_csv_gzip(df, out)
    assert all(p.endswith(".gz") for p in glob.glob(os.path.join(out, "part-*")))
    back = csv_sink.read_quoted_csv(spark, out, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_write_by_extension(spark, scratch):
    df = txn(spark, [txn_row(1)])
    for bad in ("t.json", "t.CSV", "t"):
        with pytest.raises(ValueError):
            exports.write_by_extension(df, os.path.join(scratch, bad))
        assert not os.path.exists(os.path.join(scratch, bad))
    assert exports.write_by_extension(df, os.path.join(scratch, "t.parquet")) == "parquet"
    assert spark.read.parquet(os.path.join(scratch, "t.parquet")).collect() == df.collect()
    assert exports.write_by_extension(df, os.path.join(scratch, "t.csv.gz")) == "csv.gz"
    assert _csv_files(os.path.join(scratch, "t.csv.gz"))[0].endswith(".csv.gz")


def test_table_overwrite_replaces_contents(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    name = "overwrite_test_" + os.path.basename(scratch).replace("-", "_")
    exports.overwrite_table(df, name, os.path.join(scratch, "tbl"))
    exports.overwrite_table(df.where("k = 2"), name)
    assert [tuple(r) for r in spark.table(name).collect()] == [(2, "b")]
    exports.overwrite_table(df.limit(0), name)
    assert spark.table(name).count() == 0


def test_parquet_gzip_codec(spark, scratch):
    t = txn(spark, [txn_row(1)])
    out = os.path.join(scratch, "gz")
    exports.write_parquet(t, out, compression="gzip")
    assert any(".gz." in p for p in os.listdir(out))
    assert spark.read.parquet(out).collect() == t.collect()
