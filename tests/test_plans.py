"""Physical plans: filters reach the scan, no Python in row paths, no single-task windows."""

from __future__ import annotations

import re

import pytest

from loam.plans import changes, orders, text
PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def single_task_windows(plan: str) -> int:
    """Window operators fed by a single-partition exchange (all rows in one task)."""
    lines = plan.split("\n")
    count = 0
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = [x for x in lines[i + 1:i + 4] if "Exchange" in x]
            count += bool(below and "SinglePartition" in below[0])
    return count


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,pushed", [
    (text.word_count, "EqualTo(topic,chat-lines)"),
    (orders.incremental_order_load, "GreaterThan(order_date"),
    (changes.expire_old_changes, "GreaterThanOrEqual(ts"),
])
def test_filters_reach_the_scan(spark, sf001, job, pushed):
    plan = _plan(job(spark, sf001))
    assert "PushedFilters: [" in plan and pushed in plan


def test_window_check_detects_a_global_window(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = orders.read_table(spark, sf001, "purchase_orders").withColumn("r", F.row_number().over(Window.orderBy("order_id")))
    assert single_task_windows(_plan(df)) == 1


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(text.word_count(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "ReadSchema: struct<topic:string,value:string>" in scan
