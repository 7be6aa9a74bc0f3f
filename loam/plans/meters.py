"""Meter-reading jobs: the daily category report and its per-reading helpers.

Inputs are the ``readings`` table (meter id, reading time as text, value)
and the ``categories`` lookup (meter id to category). Reading times arrive
in several layouts; the jobs accept only 'yyyy-MM-dd HH:mm:ss' in UTC and
treat every other text as an unknown time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.numeric import nan_to_null, value_band
from loam.functions.text import clean_string, unique_id
from loam.functions.times import as_timestamp, parse_timestamp
from loam.operators.cleaning import median_exact, most_frequent
from loam.operators.relational import describe_column
from loam.operators.windows import daily_running_peak, positions_within
from loam.session import TARGET_PARTITION_BYTES, folder_bytes, fresh_path, require_path, table_path
from loam.sources.sinks import write_parquet
from loam.sources.tables import read_table

RUN_AS_OF = dt.datetime(2025, 1, 1)


def daily_category_frame(readings: DataFrame, categories: DataFrame, as_of=RUN_AS_OF) -> DataFrame:
    """Per UTC day and meter category: mean positive reading and peak running total.

    Steps: NULL (and NaN) values become 0 and NULL texts 'unknown'; times
    parse strictly; only positive values stay. Each meter's running total
    counts every earlier reading, with unknown times first. A reading joins
    every category row of its meter (none gives a NULL category). The running
    totals are reduced per meter and day before the join, which keeps a busy
    meter from landing in one task.
    """
    r = readings.select(
        "id",
        F.coalesce(nan_to_null("value"), F.lit(0.0)).alias("value"),
        F.coalesce(F.col("ts"), F.lit("unknown")).alias("ts"),
    ).filter(F.col("value") > 0)
    r = r.select("id", "value", parse_timestamp("ts").alias("t"))
    per_day = daily_running_peak(r, "id", "t", "value")
    cats = categories.select("id", F.coalesce(F.col("category"), F.lit("unknown")).alias("category"))
    joined = per_day.join(cats, "id", "left")
    return joined.groupBy(F.col("day").alias("window_date"), "category").agg(
        (F.sum("total") / F.sum("rows")).alias("avg_value"),
        F.max("peak").alias("max_running_sum"),
    ).withColumn("processing_time", as_timestamp(as_of))


def daily_category_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and meter category: the mean positive reading and the highest running total of any meter."""
    return daily_category_frame(read_table(spark, folder, "readings"), read_table(spark, folder, "categories"))


def write_daily_category_report(df: DataFrame, destinations: list[str], mode: str = "errorifexists") -> int:
    """Write the report, partitioned by ``window_date``, to every destination.

    The result is persisted once so the second write does not recompute it,
    and each destination must exist afterwards. Returns the row count.
    """
    df = df.persist()
    try:
        rows = df.count()
        for path in destinations:
            write_parquet(df, path, mode=mode, partition_by=["window_date"])
            require_path(df.sparkSession, path)
        return rows
    finally:
        df.unpersist()


DAILY_CATEGORY_METRICS_SQL = """
WITH r AS (
  SELECT id,
         coalesce(CASE WHEN (lower(CAST(value AS VARCHAR)) = 'nan') THEN NULL ELSE value END, 0) AS value,
         coalesce(ts, 'unknown') AS ts
  FROM readings
), p AS (
  SELECT id, value,
         CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS t
  FROM r WHERE value > 0
), w AS (
  SELECT id, value, t,
         sum(value) OVER (PARTITION BY id ORDER BY t ASC NULLS FIRST
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
  FROM p
), c AS (
  SELECT id, coalesce(category, 'unknown') AS category FROM categories
)
SELECT CAST(w.t AS DATE) AS window_date, c.category,
       avg(w.value) AS avg_value, max(w.running_sum) AS max_running_sum,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS processing_time
FROM w LEFT JOIN c ON w.id = c.id
WHERE w.t IS NOT NULL
GROUP BY 1, 2
"""


def reading_unique_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A text id per reading: meter id, '-', and the time text without '-', ':' and ' '."""
    r = read_table(spark, folder, "readings")
    return r.select("id", "ts", unique_id("id", "ts").alias("unique_id"))


READING_UNIQUE_IDS_SQL = """
SELECT id, ts, CAST(id AS VARCHAR) || '-' || replace(replace(replace(ts, '-', ''), ':', ''), ' ', '') AS unique_id
FROM readings
"""


def value_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Band each reading value: High above 100, Medium above 50, else Low."""
    r = read_table(spark, folder, "readings")
    return r.select("id", "value", value_band("value").alias("band"))


VALUE_BANDS_SQL = """
SELECT id, value,
       CASE WHEN value IS NULL OR (lower(CAST(value AS VARCHAR)) = 'nan') THEN NULL
            WHEN value > 100 THEN 'High' WHEN value > 50 THEN 'Medium' ELSE 'Low' END AS band
FROM readings
"""


def parse_reading_times(spark: SparkSession, folder: str) -> DataFrame:
    """Reading time parsed strictly as UTC, with its year, month and day."""
    r = read_table(spark, folder, "readings").select("id", "ts", parse_timestamp("ts").alias("event_time"))
    return r.select(
        "id", "ts", "event_time",
        F.year("event_time").alias("year"),
        F.month("event_time").alias("month"),
        F.dayofmonth("event_time").alias("day"),
    )


PARSE_READING_TIMES_SQL = """
WITH p AS (
  SELECT id, ts,
         CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS t
  FROM readings
)
SELECT id, ts, timezone('UTC', t) AS event_time, CAST(year(t) AS INTEGER) AS year,
       CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day
FROM p
"""


def reading_positions(spark: SparkSession, folder: str) -> DataFrame:
    """1-based position of each reading in its meter's history, unknown times first."""
    r = read_table(spark, folder, "readings")
    return positions_within(r, "id", parse_timestamp("ts")).select("id", "ts", "value", F.col("position").cast("int").alias("position"))


def describe_reading_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of reading values."""
    return describe_column(read_table(spark, folder, "readings"), "value")


DESCRIBE_READING_VALUES_SQL = """
WITH v AS (SELECT CASE WHEN (lower(CAST(value AS VARCHAR)) = 'nan') THEN NULL ELSE value END AS value FROM readings)
SELECT count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max
FROM v
"""


def save_statistics_csv(stats: DataFrame, path: str) -> None:
    """Save a one-row statistics frame as a header CSV in a single file."""
    stats.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)


def distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with whole-row repeats removed (NULL equals NULL, NaN equals NaN)."""
    return read_table(spark, folder, "readings").distinct()


DISTINCT_READINGS_SQL = "SELECT DISTINCT id, ts, value FROM readings"


def compact_table(df: DataFrame, path: str, files: int = 1, codec: str = "gzip") -> DataFrame:
    """Rewrite a table as ``files`` compressed Parquet files at a new path; return the new table.

    The input is only read, never replaced, so a failure part-way leaves the
    original intact; readers switch to the returned table afterwards.
    """
    df.repartition(files).write.mode("errorifexists").option("compression", codec).parquet(path)
    require_path(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compact_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings rewritten as few gzip Parquet files (one per 128 MB) at a fresh path, read back."""
    files = -(-folder_bytes(spark, table_path(folder, "readings")) // TARGET_PARTITION_BYTES)
    return compact_table(read_table(spark, folder, "readings"), fresh_path(spark, "readings-compacted"), max(1, files))


def clean_category_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw category with its normalized key."""
    cats = read_table(spark, folder, "categories").select("category").filter(F.col("category").isNotNull())
    return cats.distinct().select("category", clean_string("category").alias("cleaned"))


CLEAN_CATEGORY_NAMES_SQL = r"""
SELECT category,
       regexp_replace(lower(regexp_replace(category, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                      '[^a-z0-9]', '_', 'g') AS cleaned
FROM (SELECT DISTINCT category FROM categories WHERE category IS NOT NULL)
"""


COMPACT_READINGS_SQL = "SELECT id, ts, value FROM readings"


def impute_reading_values(spark: SparkSession, folder: str, constant: float = 0.0) -> DataFrame:
    """Readings with missing values filled by the exact median, the most frequent value and a constant."""
    readings = read_table(spark, folder, "readings").withColumn("value", nan_to_null("value"))
    values = readings.select("value")
    fills = {"median": median_exact(values, "value"), "most_frequent": most_frequent(values, ["value"])["value"], "constant": constant}
    filled = [F.coalesce("value", F.lit(fill).cast("double")).alias(f"value_{name}") for name, fill in fills.items()]
    return readings.select("id", "ts", *filled)


IMPUTE_READING_VALUES_SQL = """
WITH r AS (SELECT id, ts, CASE WHEN lower(CAST(value AS VARCHAR)) <> 'nan' THEN value END AS v FROM readings),
m AS (SELECT v FROM r WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1)
SELECT id, ts, coalesce(v, (SELECT median(v) FROM r)) AS value_median, coalesce(v, (SELECT v FROM m)) AS value_most_frequent,
       coalesce(v, 0) AS value_constant
FROM r
"""
