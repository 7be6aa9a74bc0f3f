"""Joins with what is valid at a time, and sparse levels of many values, on rows made up here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from loam.operators.intervals import join_valid, valid_days

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def test_rows_meet_what_is_valid_at_their_time(spark):
    changes = [("a", 0, 1.0), ("a", 36, 2.0), ("a", 40, 3.0), ("b", 24 * 90, 4.0), (None, 0, 9.0), ("a", None, 8.0)]
    rates = spark.createDataFrame([(k, None if h is None else T0 + dt.timedelta(hours=h), r) for k, h, r in changes], "key string, since timestamp, rate double")
    asked = {("a", -1): None, ("a", 0): 1.0, ("a", 35): 1.0, ("a", 36): 2.0, ("a", 39): 2.0, ("a", 40): 3.0, ("a", 24 * 5000): 3.0, ("b", 24 * 89): None, ("b", 24 * 91): 4.0, ("c", 1): None}
    rows = spark.createDataFrame([(k, h, T0 + dt.timedelta(hours=h)) for k, h in asked] + [(None, 1, T0), ("a", None, None)], "key string, hour int, at timestamp")
    found = join_valid(rows, rates, "key", F.col("at"), "since").collect()
    assert {(r.key, r.hour): r.rate for r in found} == asked | {(None, 1): None, ("a", None): None}
    assert len(found) == len(asked) + 2
    assert all(r.rate is None for r in join_valid(rows, rates.limit(0), "key", F.col("at"), "since").collect())


def test_a_day_has_few_entries_however_long_the_history(spark):
    daily = spark.range(3650).select(F.lit("x").alias("key"), F.date_add(F.lit("2015-01-01").cast("date"), F.col("id").cast("int")).alias("since"))
    days, _ = valid_days(daily, "key", "since")
    assert days.groupBy("valid_day").count().agg(F.max("count")).first()[0] <= 2
