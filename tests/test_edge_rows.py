"""Edge rows for the building blocks: ties, NULLs, signs and constant columns."""

from __future__ import annotations

import datetime as dt

from loam.functions.numeric import integer_mean
from loam.operators.windows import running_sum
from loam.plans.transactions import clean_transactions


def test_running_sum_ties_share_a_total(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, t, 1.0), (1, t, 2.0), (1, t + dt.timedelta(minutes=1), 4.0)],
                               "id long, ts timestamp, v double")
    assert sorted(r.running_sum for r in running_sum(df, "id", "ts", "v").collect()) == [3.0, 3.0, 7.0]


def test_status_filter_is_exact(spark):
    rows = [("1", "valid"), ("2", "verified"), ("3", "invalid"), ("4", "Valid"), ("5", None), ("6", " valid")]
    df = spark.createDataFrame([(i, s, 1.0, None, None, None) for i, s in rows],
                               "id string, status string, value double, category string, date string, amount string")
    assert sorted(r.id for r in clean_transactions(df).collect()) == ["1", "2"]


def test_integer_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([("p", -3), ("p", -4), ("q", 7), ("q", 2), ("r", None)], "k string, q long")
    got = {r.k: r.m for r in df.groupBy("k").agg(integer_mean("q").alias("m")).collect()}
    assert got == {"p": -3, "q": 4, "r": None}
