"""Physical plan checks: the hot jobs stay in the JVM, use equi-joins and
push their day filters into the Parquet scans."""

from __future__ import annotations

import pytest

from cardwright import runs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BAD_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", ["qualifying_transactions", "first_qualifying_per_card", "transaction_feed",
                                  "feed_daily_reconciliation", "enriched_lines", "transaction_locations",
                                  "idle_runs", "duplicate_transaction_ids", "daily_active_cards_approx",
                                  "campaign_funnel"])
def test_jvm_only_equi_joins(spark, sf001, name):
    plan = _plan(getattr(runs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in BAD_JOINS), plan


@pytest.mark.parametrize("name,pushed", [
    ("qualifying_transactions", "LessThanOrEqual(partition_dt,2024-08-10)"),
    ("transaction_feed", "EqualTo(partition_dt,2024-08-10)"),
    ("enriched_lines", "GreaterThanOrEqual(transaction_id,"),
    ("snapshot_scan", "EqualTo(snapshot_date,2024-08-10)"),
    ("campaign_funnel", "GreaterThanOrEqual(total_txn_value,30.0)"),
])
def test_filters_reach_the_scan(spark, sf001, name, pushed):
    plan = _plan(getattr(runs, name)(spark, sf001))
    assert pushed in plan, plan


def test_column_pruning(spark, sf001):
    plan = _plan(runs.daily_active_cards_approx(spark, sf001))
    assert "ReadSchema: struct<card_no:string,partition_dt:date>" in plan, plan
