"""Streaming forms of the first-purchase extract and the partner feed.

Transactions arrive as a stream; the member and dimension tables are static.
Each stream keeps its progress in a checkpoint and writes each micro-batch
idempotently (a replayed batch overwrites its own folder), so a restart
neither loses nor repeats output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.plans import campaign, feed
from cardwright.sinks import fs


def _batch_writer(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}")
    return write


def _drain(stream: DataFrame, writer, checkpoint: str, mode: str) -> None:
    q = (stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
         .outputMode(mode).trigger(availableNow=True).start())
    q.awaitTermination()


def first_purchase_updates(txn_stream: DataFrame, card: DataFrame, app_member: DataFrame,
                           rules: campaign.CampaignRules = campaign.DEFAULT_RULES) -> DataFrame:
    """Streaming per-card best qualifying combination (update mode).

    The running minimum per card lives in the state store; each micro-batch
    emits only the cards whose best combination improved.
    """
    combos = campaign.with_contact_text(
        campaign.qualifying_combinations(txn_stream, card, app_member, None, rules))
    return combos.groupBy("card_no").agg(F.min(campaign.winner_struct()).alias("w"))


def final_first_purchases(spark: SparkSession, out_path: str) -> DataFrame:
    """The stream's result so far: each card's best combination over all updates."""
    updates = spark.read.parquet(out_path)
    best = updates.groupBy("card_no").agg(F.min("w").alias("w"))
    w = campaign.unpack_winner(best)
    return w.select("card_no", "transaction_id", "total_txn_value", "transaction_date",
                    F.col("assign_date").alias("registration_date"), F.col("app_day_diff").alias("day_diff"),
                    F.col("clean_mobile").alias("mobile"), F.col("clean_name").alias("name"), "partition_dt")


def run_first_purchase_stream(spark: SparkSession, txn_path: str, card: DataFrame, app_member: DataFrame,
                              out_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
                              rules: campaign.CampaignRules = campaign.DEFAULT_RULES) -> DataFrame:
    schema = spark.read.parquet(txn_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = first_purchase_updates(reader.parquet(txn_path), card, app_member, rules)
    _drain(updates, _batch_writer(out_path), checkpoint, "update")
    return final_first_purchases(spark, out_path)


def run_transaction_feed_stream(spark: SparkSession, txn_path: str, txn_detail, contact, participant, terminal,
                                outlet, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed records for streamed headers, each enriched from its landing day's
    snapshots; returns all records written so far with ``feed_day``.

    Landing days may arrive in any order and as late as they like. Delivered
    headers are kept beside the output in a table split by landing day; a
    micro-batch is compared with those of its own days, so an exact repeat within
    a day yields one record, however much later it comes. A replayed batch
    ignores its own earlier attempt and overwrites it.
    """
    schema = spark.read.parquet(txn_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    headers = reader.parquet(txn_path).where(campaign.is_issuing("tx_type_code") & F.col("partition_dt").isNotNull())
    delivered = f"{out_path.rstrip('/')}-headers"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # The landing days of one micro-batch are few; only their headers and snapshots are read.
        days = [r[0] for r in batch.select("partition_dt").distinct().collect()]
        fresh = batch.distinct()
        if batch_id and fs.exists(session, delivered):
            known = session.read.schema(f"{_ddl(schema)}, feed_day date, batch_id bigint").parquet(delivered)
            fresh = batch.subtract(known.where(F.col("feed_day").isin(days) & (F.col("batch_id") < batch_id)).select(batch.columns))
        own = f"{delivered}/batch_id={batch_id}"
        fresh.withColumn("feed_day", F.col("partition_dt")).write.mode("overwrite").partitionBy("feed_day").parquet(own)
        new = session.read.schema(f"{_ddl(schema)}, feed_day date").parquet(own)
        structs = feed.feed_structs_by_day(new, txn_detail, contact, participant, terminal, outlet, days=days)
        records = feed.to_feed_records(structs, keep=("feed_day",))
        records.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}")

    _drain(headers, write, checkpoint, "append")
    return spark.read.parquet(out_path).drop("batch_id")


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
