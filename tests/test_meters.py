"""Meter-reading jobs against reference SQL and hand-made edge rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from loam.plans import meters
from tests.conftest import assert_same

CASES = [
    (meters.daily_category_metrics, meters.DAILY_CATEGORY_METRICS_SQL),
    (meters.reading_unique_ids, meters.READING_UNIQUE_IDS_SQL),
    (meters.value_bands, meters.VALUE_BANDS_SQL),
    (meters.parse_reading_times, meters.PARSE_READING_TIMES_SQL),
    (meters.describe_reading_values, meters.DESCRIBE_READING_VALUES_SQL),
    (meters.distinct_readings, meters.DISTINCT_READINGS_SQL),
    (meters.clean_category_names, meters.CLEAN_CATEGORY_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_running_peak_ties_and_unknown_times(spark):
    readings = spark.createDataFrame(
        [Row(id=1, ts="2024-01-01 10:00:00", value=1.0), Row(id=1, ts="2024-01-01 10:00:00", value=2.0),
         Row(id=1, ts="2024-01-02 00:00:00", value=4.0), Row(id=1, ts="bad", value=10.0),
         Row(id=1, ts="2024-01-02 00:00:01", value=-3.0)],
        "id long, ts string, value double",
    )
    cats = spark.createDataFrame([Row(id=1, category="A")], "id long, category string")
    got = {(r.window_date.isoformat(), r.max_running_sum, r.avg_value)
           for r in meters.daily_category_frame(readings, cats).collect()}
    assert got == {("2024-01-01", 13.0, 1.5), ("2024-01-02", 17.0, 4.0)}


def test_positions_are_dense_and_ordered(spark, odd):
    out = meters.reading_positions(spark, odd)
    from pyspark.sql import functions as F
    from loam.functions.times import parse_timestamp
    per_id = out.groupBy("id").agg(F.count("*").alias("n"), F.min("position").alias("lo"),
                                   F.max("position").alias("hi"), F.countDistinct("position").alias("d"))
    assert per_id.filter("lo != 1 or hi != n or d != n").count() == 0
    t = out.withColumn("t", parse_timestamp("ts"))
    a, b = t.alias("a"), t.alias("b")
    bad = a.join(b, (F.col("a.id") == F.col("b.id")) & (F.col("a.position") < F.col("b.position"))
                 & (F.col("a.t").isNull() == F.lit(False)) & (F.col("b.t").isNull() | (F.col("b.t") < F.col("a.t"))))
    assert bad.count() == 0
    assert out.count() == spark.read.parquet(f"{odd}/readings.parquet").count()


def test_compacted_readings_round_trip(spark, odd, tmp_path):
    out = meters.compact_readings(spark, odd)
    path = str(tmp_path / "compact")
    meters.compact_table(meters.read_table(spark, odd, "readings"), path, files=1)
    import os
    parts = [n for n in os.listdir(path) if n.endswith(".parquet")]
    assert len(parts) == 1 and parts[0].endswith(".gz.parquet")
    src = spark.read.parquet(f"{odd}/readings.parquet")
    assert out.schema == meters.read_table(spark, odd, "readings").schema
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
