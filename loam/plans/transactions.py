"""Transaction-extract jobs: cleaning, reports, ingestion and validation.

The ``txn_records`` extract arrives as delivered text: amounts and dates are
strings in mixed layouts, statuses and countries have case and blank
variants, and a few percent of ids repeat. The jobs parse strictly and never
fail on bad text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loam.functions.numeric import decimal_text
from loam.functions.text import contains_ignore_case, title_case, upper_case
from loam.functions.times import as_timestamp, parse_date
from loam.operators import cleaning
from loam.operators.quality import conform_schema, count_violations
from loam.operators.relational import quality_intersect
from loam.plans.sqlbits import decimal_sql, strict_date_sql, strict_ts_sql
from loam.sources.files import scan_files
from loam.sources.sinks import write_files
from loam.sources.tables import read_table

RUN_AS_OF = dt.datetime(2025, 1, 1)

# Category groups of the yearly report; every other category, NULL included, is 'Others'.
CATEGORY_GROUPS = {
    "Electronics": "Tech",
    "Appliances": "Tech",
    "Books": "Reading",
    "Magazines": "Reading",
    "Clothes": "Fashion",
    "Shoes": "Fashion",
}

# World region of each country name, matched exactly and case-sensitively.
COUNTRY_REGIONS = [
    ("USA", "North America"),
    ("Canada", "North America"),
    ("Mexico", "North America"),
    ("UK", "Europe"),
    ("Germany", "Europe"),
    ("France", "Europe"),
    ("India", "Asia"),
    ("Japan", "Asia"),
    ("Brazil", "South America"),
    ("Australia", "Oceania"),
]

# Statuses that count as accepted transactions (whole text, case-sensitive).
ACCEPTED_STATUSES = ["valid", "verified"]

# Expected layout of the extract: (name, type, nullable).
EXPECTED_TXN_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("date", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
])


def category_group(c) -> F.Column:
    """Tech, Reading, Fashion or Others for an exact category text."""
    mapping = F.create_map(*[F.lit(x) for kv in CATEGORY_GROUPS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, c), F.lit("Others"))


def clean_transactions(txn: DataFrame) -> DataFrame:
    """Drop rows without a value, default the category, keep accepted statuses, parse fields."""
    return (
        txn.filter(F.col("value").isNotNull())
        .withColumn("category", F.coalesce(F.col("category"), F.lit("Unknown")))
        .filter(F.col("status").isin(ACCEPTED_STATUSES))
        .withColumn("date_value", parse_date("date"))
        .withColumn("amount_value", decimal_text("amount"))
    )


def yearly_report(cleaned: DataFrame) -> DataFrame:
    """Count, total and mean amount per year and category group, ordered NULLs first."""
    return (
        cleaned.groupBy(
            F.year("date_value").alias("year"),
            category_group(F.col("category")).alias("category_group"),
        )
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount_value").alias("total_amount"),
            F.avg("amount_value").alias("average_amount"),
        )
        .orderBy(F.col("year").asc_nulls_first(), F.col("category_group").asc_nulls_first())
    )


def yearly_category_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly transaction report by category group after status and value cleaning."""
    return yearly_report(clean_transactions(read_table(spark, folder, "txn_records")))


def run_yearly_report(spark: SparkSession, source_csv: str, target: str) -> DataFrame:
    """Read the extract from header CSV with every field as text, and write the report as Parquet."""
    from loam.sources.files import scan_csv_strings

    report = yearly_report(clean_transactions(scan_csv_strings(spark, source_csv)))
    report.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


_GROUP_SQL = ("CASE WHEN category IN ('Electronics', 'Appliances') THEN 'Tech' "
              "WHEN category IN ('Books', 'Magazines') THEN 'Reading' "
              "WHEN category IN ('Clothes', 'Shoes') THEN 'Fashion' ELSE 'Others' END")

YEARLY_CATEGORY_TRANSACTIONS_SQL = f"""
WITH t AS (
  SELECT coalesce(category, 'Unknown') AS category, {strict_date_sql('date')} AS d,
         {decimal_sql('amount')} AS amount_value
  FROM txn_records WHERE value IS NOT NULL AND status IN ('valid', 'verified')
)
SELECT CAST(year(d) AS INTEGER) AS year, {_GROUP_SQL} AS category_group,
       count(*) AS transaction_count, sum(amount_value) AS total_amount, avg(amount_value) AS average_amount
FROM t GROUP BY 1, 2
"""


def ingest_valid_rows(df: DataFrame, as_of=RUN_AS_OF) -> DataFrame:
    """Rows flagged valid, projected to (id, name, value) and stamped with the run time."""
    return df.filter(F.col("is_valid").eqNullSafe(True)).select(
        "id", "name", "value", as_timestamp(as_of).alias("ingestion_timestamp")
    )


def quarantined_rows(df: DataFrame) -> DataFrame:
    """Rows not flagged valid (false or NULL), with all their columns."""
    return df.filter(~F.col("is_valid").eqNullSafe(True))


def run_batch_ingest(spark: SparkSession, source: str, fmt: str, target: str, quarantine: str,
                     files: int = 4, as_of=RUN_AS_OF, mode: str = "errorifexists") -> dict:
    """Load a source in its named format, write valid rows and quarantine the rest.

    Valid rows go to ``target`` in ``files`` files; the rest go to
    ``quarantine`` as JSON lines. ``mode='overwrite'`` replaces earlier output
    at both paths (the default refuses existing paths). Fails if the target is
    missing afterwards. Returns the counts written to each side.
    """
    df = scan_files(spark, source, fmt)
    written = write_files(ingest_valid_rows(df, as_of), target, "parquet", files=files, mode=mode)
    quarantined = write_files(quarantined_rows(df), quarantine, "json", mode=mode)
    return {"written": written, "quarantined": quarantined}


def batch_ingest_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transaction rows stamped with the run time, as the ingestion job writes them."""
    return ingest_valid_rows(read_table(spark, folder, "txn_records"))


BATCH_INGEST_VALID_SQL = """
SELECT id, name, value, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_timestamp
FROM txn_records WHERE is_valid
"""


def staged_totals(txn: DataFrame, as_of=RUN_AS_OF) -> dict[str, DataFrame]:
    """The staged category totals, one frame per stage.

    cleaned: rows with a value; deduped: one row per id (the smallest value,
    then category with NULL first, so reruns agree); transformed: value
    doubled; totals: per category count, total and total / count.
    """
    cleaned = txn.select("id", "value", "category").filter(F.col("value").isNotNull())
    survivor = F.min(F.struct(F.col("value"), F.col("category"))).alias("s")
    deduped = cleaned.groupBy("id").agg(survivor).select("id", "s.value", "s.category")
    transformed = deduped.withColumn("transformed_value", F.col("value") * 2)
    totals = (
        transformed.groupBy("category")
        .agg(F.count(F.lit(1)).alias("count"), F.sum("transformed_value").alias("total_value"))
        .withColumn("analyzed_value", F.try_divide(F.col("total_value"), F.col("count")))
        .withColumn("aggregation_date", F.to_date(as_timestamp(as_of)))
    )
    return {"cleaned": cleaned, "deduped": deduped, "transformed": transformed, "totals": totals}


def staged_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: surviving ids, doubled-value total and their ratio."""
    return staged_totals(read_table(spark, folder, "txn_records"))["totals"]


STAGED_CATEGORY_TOTALS_SQL = """
WITH c AS (SELECT id, value, category FROM txn_records WHERE value IS NOT NULL),
d AS (
  SELECT id, value, category,
         row_number() OVER (PARTITION BY id ORDER BY value ASC, category ASC NULLS FIRST) AS rn
  FROM c
)
SELECT category, count(*) AS count, sum(2 * value) AS total_value, sum(2 * value) / count(*) AS analyzed_value,
       DATE '2025-01-01' AS aggregation_date
FROM d WHERE rn = 1 GROUP BY category
"""


def run_staged_totals(spark: SparkSession, source_csv: str, out_dir: str, as_of=RUN_AS_OF) -> DataFrame:
    """Read a header CSV with inferred types and write each stage as header CSV under ``out_dir``."""
    txn = spark.read.option("header", True).option("inferSchema", True).csv(source_csv)
    stages = staged_totals(txn, as_of)
    for name, frame in stages.items():
        frame.write.mode("errorifexists").option("header", True).csv(f"{out_dir}/{name}")
    return spark.read.option("header", True).option("inferSchema", True).csv(f"{out_dir}/totals")


def cast_txn_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Typed amount and date from the text fields; unparseable text gives NULL."""
    t = read_table(spark, folder, "txn_records")
    return t.select("id", "amount", decimal_text("amount").alias("amount_value"), "date",
                    parse_date("date").alias("date_value"))


CAST_TXN_FIELDS_SQL = f"""
SELECT id, amount, {decimal_sql('amount')} AS amount_value, date, {strict_date_sql('date')} AS date_value
FROM txn_records
"""


def normalize_txn_names(spark: SparkSession, folder: str) -> DataFrame:
    """Title-case names (only a space starts a word) and upper-case countries."""
    t = read_table(spark, folder, "txn_records")
    return t.select("id", title_case("name").alias("name"), upper_case("country").alias("country"))


NORMALIZE_TXN_NAMES_SQL = """
SELECT id,
       CASE WHEN name IS NULL THEN NULL ELSE array_to_string(
         list_transform(string_split(lower(name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS name,
       upper(country) AS country
FROM txn_records
"""


def redact_names(spark: SparkSession, folder: str) -> DataFrame:
    """The extract with every customer name overwritten by 'REDACTED'."""
    t = read_table(spark, folder, "txn_records")
    return t.withColumn("name", F.lit("REDACTED"))


REDACT_NAMES_SQL = """
SELECT id, 'REDACTED' AS name, amount, date, category, status, country, value, is_valid FROM txn_records
"""


def conform_txn_schema(spark: SparkSession, folder: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Per column: expected and actual type, whether they agree, bad values and NULL violations."""
    t = read_table(spark, folder, "txn_records")
    return conform_schema(t, EXPECTED_TXN_SCHEMA, renames or {"customer_name": "name"})


CONFORM_TXN_SCHEMA_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE amount IS NOT NULL AND {decimal_sql('amount')} IS NULL) AS bad_amount,
         count(*) FILTER (WHERE id IS NULL) AS null_id
  FROM txn_records
)
SELECT * FROM (VALUES
  ('id', 'string', 'string', true, 0, (SELECT null_id FROM c)),
  ('name', 'string', 'string', true, 0, 0),
  ('amount', 'double', 'string', false, (SELECT bad_amount FROM c), 0),
  ('date', 'string', 'string', true, 0, 0),
  ('category', 'string', 'string', true, 0, 0),
  ('status', 'string', 'string', true, 0, 0),
  ('country', 'string', 'string', true, 0, 0),
  ('value', NULL, 'double', false, 0, 0),
  ('is_valid', NULL, 'boolean', false, 0, 0)
) AS v(column_name, expected_type, actual_type, matches, bad_values, null_violations)
"""


def validate_txn_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the business rules (no negative value, amount above 100) and pass flags."""
    t = read_table(spark, folder, "txn_records")
    return count_violations(t, [
        ("value_not_negative", F.col("value") < 0),
        ("amount_above_100", decimal_text("amount") <= 100),
    ])


VALIDATE_TXN_RULES_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE value < 0) AS a, count(*) FILTER (WHERE {decimal_sql('amount')} <= 100) AS b
  FROM txn_records
)
SELECT 'value_not_negative' AS rule, a AS violations, a = 0 AS passed FROM c
UNION ALL SELECT 'amount_above_100', b, b = 0 FROM c
"""


def _amounts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_table(spark, folder, "txn_records")
    return t.select("id", "amount", decimal_text("amount").alias("amount_value"), "category", "status")


def iqr_filter_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose amount lies within 1.5 IQR of the exact quartiles."""
    t = _amounts(spark, folder)
    return cleaning.keep_within(t, "amount_value", cleaning.iqr_bounds_exact(t, "amount_value"))


IQR_FILTER_TRANSACTIONS_SQL = f"""
WITH t AS (SELECT id, amount, {decimal_sql('amount')} AS amount_value, category, status FROM txn_records),
s AS (SELECT amount_value AS v, row_number() OVER (ORDER BY amount_value) AS k FROM t WHERE amount_value IS NOT NULL),
n AS (SELECT count(*) AS n FROM s),
q AS (
  SELECT (SELECT v FROM s WHERE k = (SELECT CAST(ceil(0.25 * n) AS BIGINT) FROM n)) AS q1,
         (SELECT v FROM s WHERE k = (SELECT CAST(ceil(0.75 * n) AS BIGINT) FROM n)) AS q3
)
SELECT t.* FROM t, q
WHERE t.amount_value BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
"""


def iqr_filter_transactions_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The interquartile filter with approximate quartiles from one aggregate pass."""
    t = _amounts(spark, folder)
    return cleaning.keep_within(t, "amount_value", cleaning.iqr_bounds_approx(t, "amount_value"))


def quality_intersect_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions with a value and a non-empty name."""
    t = read_table(spark, folder, "txn_records")
    return quality_intersect(t, [F.col("value").isNotNull(), F.length(F.col("name")) > 0])


QUALITY_INTERSECT_TRANSACTIONS_SQL = """
SELECT DISTINCT * FROM txn_records WHERE value IS NOT NULL AND name IS NOT NULL AND length(name) > 0
"""


def search_transactions(spark: SparkSession, folder: str, category: str = "Books", keyword: str = "ka") -> DataFrame:
    """Transactions of one category whose name contains a keyword, ignoring case."""
    t = read_table(spark, folder, "txn_records")
    return t.filter((F.col("category") == F.lit(category)) & contains_ignore_case("name", keyword))


SEARCH_TRANSACTIONS_SQL = """
SELECT * FROM txn_records WHERE category = 'Books' AND contains(lower(name), lower('ka'))
"""


def region_lookup(spark: SparkSession) -> DataFrame:
    """The fixed country-to-region table (ten rows)."""
    return spark.createDataFrame(COUNTRY_REGIONS, "country string, region string")


def enrich_country_region(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction plus its world region from an exact country match."""
    t = read_table(spark, folder, "txn_records")
    return t.join(F.broadcast(region_lookup(spark)), "country", "left").select(*t.columns, "region")


ENRICH_COUNTRY_REGION_SQL = "SELECT t.*, r.region FROM txn_records t LEFT JOIN (VALUES " + ", ".join(
    f"('{c}', '{r}')" for c, r in COUNTRY_REGIONS
) + ") AS r(country, region) ON t.country = r.country"


def people_in_region(spark: SparkSession, folder: str, age: int = 30, region: str = "North America") -> DataFrame:
    """People of at least an age who live in a region."""
    countries = [country for country, of in COUNTRY_REGIONS if of == region]
    return read_table(spark, folder, "people").where((F.col("age") >= age) & F.col("country").isin(countries))


PEOPLE_IN_REGION_SQL = "SELECT * FROM people WHERE age >= 30 AND country IN ('USA', 'Canada', 'Mexico')"


def people_country_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: its region, valid people (with a name and no negative age), their mean age, and how many are 30 or over."""
    valid = read_table(spark, folder, "people").where("name IS NOT NULL AND (age IS NULL OR age >= 0)")
    countries = valid.groupBy("country").agg(
        F.count("*").alias("people"), F.avg("age").alias("average_age"), F.count_if(F.col("age") >= 30).alias("seniors"), F.count_if(F.col("age") < 30).alias("juniors"),
    )
    return countries.join(region_lookup(spark), "country", "left").select("country", "region", "people", "average_age", "seniors", "juniors")


PEOPLE_COUNTRY_REPORT_SQL = """
SELECT p.country, any_value(r.region) AS region, count(*) AS people, avg(age) AS average_age,
       count(*) FILTER (age >= 30) AS seniors, count(*) FILTER (age < 30) AS juniors
FROM people p LEFT JOIN (VALUES """ + ", ".join(f"('{c}', '{r}')" for c, r in COUNTRY_REGIONS) + """) r(country, region) USING (country)
WHERE name IS NOT NULL AND (age IS NULL OR age >= 0) GROUP BY p.country
"""


def full_etl_frames(txn: DataFrame, readings: DataFrame, categories: DataFrame, as_of=RUN_AS_OF) -> dict[str, DataFrame]:
    """Both reports from one cleaned input: complete rows only, then each report's own cleaning."""
    from loam.plans.meters import daily_category_frame

    return {
        "yearly_transactions": yearly_report(clean_transactions(txn.na.drop("any"))),
        "daily_category": daily_category_frame(readings.na.drop("any"), categories.na.drop("any"), as_of),
    }


def full_etl_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Both reports of the full run in one long table: report, period, group and measures."""
    frames = full_etl_frames(
        read_table(spark, folder, "txn_records"),
        read_table(spark, folder, "readings"),
        read_table(spark, folder, "categories"),
    )
    yearly = frames["yearly_transactions"].select(
        F.lit("yearly_transactions").alias("report"), F.col("year").cast("string").alias("period"),
        F.col("category_group").alias("group_name"), F.col("transaction_count").alias("rows"),
        F.col("total_amount").alias("total"), F.col("average_amount").alias("average"),
        F.lit(None).cast("double").alias("peak"),
    )
    daily = frames["daily_category"].select(
        F.lit("daily_category").alias("report"), F.col("window_date").cast("string").alias("period"),
        F.col("category").alias("group_name"), F.lit(None).cast("long").alias("rows"),
        F.lit(None).cast("double").alias("total"), F.col("avg_value").alias("average"),
        F.col("max_running_sum").alias("peak"),
    )
    return yearly.unionByName(daily)


def run_full_etl(spark: SparkSession, folder: str, out_dir: str) -> dict[str, int]:
    """Write both reports of the full run under ``out_dir``; returns their row counts."""
    frames = full_etl_frames(
        read_table(spark, folder, "txn_records"),
        read_table(spark, folder, "readings"),
        read_table(spark, folder, "categories"),
    )
    counts = {}
    for name, frame in frames.items():
        counts[name] = write_files(frame, f"{out_dir}/{name}", "parquet")
    return counts



FULL_ETL_REPORTS_SQL = f"""
WITH txn AS (
  SELECT * FROM txn_records
  WHERE id IS NOT NULL AND name IS NOT NULL AND amount IS NOT NULL AND date IS NOT NULL AND category IS NOT NULL
    AND status IS NOT NULL AND country IS NOT NULL AND value IS NOT NULL AND lower(CAST(value AS VARCHAR)) <> 'nan'
    AND is_valid IS NOT NULL
), t AS (
  SELECT category, {strict_date_sql('date')} AS d, {decimal_sql('amount')} AS amount_value
  FROM txn WHERE status IN ('valid', 'verified')
), yearly AS (
  SELECT 'yearly_transactions' AS report, CAST(CAST(year(d) AS INTEGER) AS VARCHAR) AS period,
         {_GROUP_SQL} AS group_name, count(*) AS rows, sum(amount_value) AS total,
         avg(amount_value) AS average, CAST(NULL AS DOUBLE) AS peak
  FROM t GROUP BY 2, 3
), r AS (
  SELECT id, value, ts FROM readings
  WHERE id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND lower(CAST(value AS VARCHAR)) <> 'nan'
), c AS (SELECT id, category FROM categories WHERE id IS NOT NULL AND category IS NOT NULL),
p AS (
  SELECT id, value, {strict_ts_sql('ts')} AS t FROM r WHERE value > 0
), w AS (
  SELECT id, value, t, sum(value) OVER (PARTITION BY id ORDER BY t ASC NULLS FIRST
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
  FROM p
), daily AS (
  SELECT 'daily_category' AS report, CAST(CAST(w.t AS DATE) AS VARCHAR) AS period, c.category AS group_name,
         CAST(NULL AS BIGINT) AS rows, CAST(NULL AS DOUBLE) AS total, avg(w.value) AS average,
         max(w.running_sum) AS peak
  FROM w LEFT JOIN c ON w.id = c.id WHERE w.t IS NOT NULL GROUP BY 2, 3
)
SELECT * FROM yearly UNION ALL SELECT * FROM daily
"""
