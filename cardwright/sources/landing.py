"""Loading dropped export files into a clean, typed, de-duplicated table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.functions.numbers import card_key
from cardwright.functions.text import strip
from cardwright.sinks.exports import overwrite_table

LOADED_COLUMNS = ("transaction_id", "card_no", "total_txn_value", "transaction_date", "registration_date",
                  "day_diff", "mobile", "name", "partition_dt", "email", "source_path")


def validate_exports(rows: DataFrame) -> DataFrame:
    """Cleaned export rows with a ``reason`` (NULL when the row is valid).

    card_no, mobile and name are stripped and card_no read as a 64-bit
    integer. A row needs transaction_id, card_no, transaction_date and
    partition_dt, and a card number that parses.
    """
    cleaned = rows.select(
        "transaction_id", card_key("card_no").alias("card_no"), F.col("card_no").alias("raw_card_no"),
        "total_txn_value", "transaction_date", "registration_date", "day_diff",
        strip("mobile").alias("mobile"), strip("name").alias("name"), "partition_dt", "email", "source_path")
    reason = (F.when(F.col("transaction_id").isNull(), F.lit("missing transaction_id"))
              .when(F.col("raw_card_no").isNull(), F.lit("missing card_no"))
              .when(F.col("card_no").isNull(), F.lit("card_no is not an integer"))
              .when(F.col("transaction_date").isNull(), F.lit("missing transaction_date"))
              .when(F.col("partition_dt").isNull(), F.lit("missing partition_dt")))
    return cleaned.withColumn("reason", reason)


def loaded_rows(checked: DataFrame) -> DataFrame:
    """Valid rows, one per transaction: the one from the greatest source path wins."""
    valid = checked.where(F.col("reason").isNull())
    best = valid.groupBy("transaction_id").agg(
        F.max(F.struct("source_path", *[c for c in LOADED_COLUMNS if c not in ("transaction_id", "source_path")]))
        .alias("b"))
    return best.select("transaction_id", *[F.col(f"b.{c}").alias(c) for c in LOADED_COLUMNS[1:]])


def quarantined_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "source_path", "transaction_id", F.col("raw_card_no").alias("card_no"), "transaction_date",
        "partition_dt", "reason")


def landing_load(rows: DataFrame, loaded_table: str | None = None, quarantine_table: str | None = None,
                 loaded_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Clean and de-duplicate scanned export rows.

    When table names are given, the valid rows replace the loaded table's
    contents and the rejected rows, with their reason, replace the
    quarantine table's. Returns the loaded rows.
    """
    checked = validate_exports(rows)
    loaded = loaded_rows(checked)
    if loaded_table:
        overwrite_table(loaded, loaded_table, loaded_path)
        loaded = rows.sparkSession.table(loaded_table)
    if quarantine_table:
        overwrite_table(quarantined_rows(checked), quarantine_table, quarantine_path)
    return loaded.select(*LOADED_COLUMNS)
