"""Terminal assignments over time, condensed from the daily hierarchy snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwright.functions.dates import as_date
from cardwright.plans.dimensions import TEST_TERMINALS, hierarchy_by_day

ASSIGNMENT = ("participant_id", "participant_name", "outlet_id", "outlet_name", "terminal_id")


def assignment_history(participant: DataFrame, terminal: DataFrame, excluded=TEST_TERMINALS) -> DataFrame:
    """Periods in which a terminal belonged to the same outlet and partner.

    Snapshot days are those on which both tables have rows. A period joins
    successive snapshot days that hold an equal assignment; calendar days without
    snapshot do not end it, a snapshot day without the assignment does. A new name
    of partner or outlet begins a new period.
    """
    days = participant.select("snapshot_date").distinct().join(terminal.select("snapshot_date").distinct(), "snapshot_date", "left_semi")
    # One row per snapshot day, so its number may be counted in a single task.
    numbered = days.select("snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("n"))
    daily = hierarchy_by_day(participant, terminal, None, excluded).distinct().join(F.broadcast(numbered), "snapshot_date")
    # Within an unbroken stretch the day's number and the row's number rise together.
    stretch = F.col("n") - F.row_number().over(Window.partitionBy(*ASSIGNMENT).orderBy("n"))
    return (daily.withColumn("stretch", stretch).groupBy(*ASSIGNMENT, "stretch")
            .agg(F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"))
            .select(*ASSIGNMENT, "valid_from", "valid_to"))


def assignments_on(history: DataFrame, day) -> DataFrame:
    """The hierarchy of one snapshot day, read back from the periods."""
    return history.where(F.lit(as_date(day)).between(F.col("valid_from"), F.col("valid_to"))).select(*ASSIGNMENT)
