"""cardwright: loyalty-card programme analytics on Apache Spark.

Jobs are plain ``DataFrame -> DataFrame`` functions over the warehouse tables
(transactions, lines, cards, app accounts and the daily dimension snapshots),
plus the file sources and sinks that deliver and load the programme's exports.
"""

__all__ = ["session", "warehouse"]
