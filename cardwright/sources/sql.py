"""SQL over the warehouse tables.

Callers pass SQL text (with optional named parameters); the tables are
exposed as temporary views under their names, so the text reads like the
warehouse queries it replaces and Catalyst plans it like any DataFrame job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwright.functions.text import WHITESPACE_CHARS
from cardwright.warehouse import TABLES, Warehouse

# Default report: issuing transactions, amounts and distinct registered cards
# per landing day.
DAILY_ISSUING_SQL = """
WITH per_card AS (  -- one row per day and card, so that a shared card is small before the join
  SELECT partition_dt, try_cast(btrim(card_no, :blank) AS BIGINT) AS card_no, count(*) AS n, sum(total_txn_value) AS value
  FROM txn
  WHERE btrim(tx_type_code, :blank) IN ('0', '4') AND partition_dt BETWEEN :first AND :last
  GROUP BY 1, 2
), registered AS (
  SELECT DISTINCT try_cast(btrim(card_no, :blank) AS BIGINT) AS card_no FROM card
)
SELECT p.partition_dt, sum(p.n) AS transactions, sum(p.value) AS total_value, count(r.card_no) AS registered_cards
FROM per_card p LEFT JOIN registered r ON p.card_no = r.card_no
GROUP BY p.partition_dt
"""

# Issued transactions and amounts per landing day and payment mode; exact repeats count once.
PAYMENT_MODE_SQL = """
SELECT partition_dt AS day, btrim(form_of_pmt, :blank) AS payment_mode,
       count(DISTINCT transaction_id) AS transactions, sum(coalesce(total_txn_value, 0)) AS amount
FROM (SELECT DISTINCT * FROM txn WHERE btrim(tx_type_code, :blank) IN ('0', '4'))
GROUP BY 1, 2
"""


def sql_source(warehouse: Warehouse, text: str, args: dict | None = None, tables=TABLES, limit: int | None = None) -> DataFrame:
    """Run ``text`` over the warehouse tables registered as views.

    The text may use :blank, the characters that count as white space, and the
    names in ``args``. With ``limit`` at most so many rows are returned.
    """
    warehouse.register_views(tables)
    found = warehouse.spark.sql(text, args={"blank": WHITESPACE_CHARS, **(args or {})})
    return found if limit is None else found.limit(limit)
