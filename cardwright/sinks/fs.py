"""Small file-system helpers over Hadoop's FileSystem API.

They work for any URI Spark can write (``file:``, ``hdfs:``, ``s3a:``,
``gs:``) and only touch metadata: listing, renaming and tiny marker files.
Bulk data is always read and written by Spark tasks.
"""

from __future__ import annotations

import gzip

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualify(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, root: str, recursive: bool = True) -> list[tuple[str, int, int]]:
    """(qualified path, length, modification millis) of every file under ``root``."""
    fs, p = _fs_path(spark, root)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, recursive)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return out


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    fs, p = _fs_path(spark, root)
    if not fs.exists(p):
        return []
    return [st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory()]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def delete_own(spark: SparkSession, path: str, recursive: bool = False) -> None:
    """Delete a file or folder that the calling job created in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, recursive)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Create a small file (a header-only CSV or a marker) with ``data``."""
    fs, p = _fs_path(spark, path)
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str, gzip_it: bool = False) -> None:
    data = text.encode("utf-8")
    write_bytes(spark, path, gzip.compress(data) if gzip_it else data)
