"""Spark session settings and the shared work folder.

Jobs that write intermediate tables (lineage cuts, staged exports, stream
sinks) put them under the cluster's checkpoint folder, read from the session.
Only when the session names none (a local run) is a fresh folder created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# handling, and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}

# Python tasks get rows in batches of 10,000. Long texts fill one sooner: its bytes
# are held several times, by the executor and by Python.
BATCH_BYTES = 1 << 20


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cardwright",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the session time zone the jobs' date arithmetic assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_batches(spark: SparkSession) -> None:
    """Send rows to Python tasks in batches of about BATCH_BYTES at most."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local-mode session gets a new temporary folder; any
    other master must name shared storage, since executors on other machines
    cannot see a folder local to this one.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage (for example HDFS or an "
                             "object store) that every executor can reach")
        configured = tempfile.mkdtemp(prefix="cardwright-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def cut_lineage(df, label: str = "stage"):
    """Materialise ``df`` as a Parquet table under the checkpoint folder and
    return a DataFrame reading it: one job, and the plan restarts from files
    that survive the loss of any executor."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
