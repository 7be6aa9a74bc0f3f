"""Order-system jobs: feature preparation, order reports, lookups and layouts.

Inputs are ``purchase_orders`` (with repeats, NULLs and skewed buyers),
``accounts`` (with stale duplicate users) and ``payments``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loam.functions.numeric import integer_mean, null_safe_sum
from loam.functions.times import as_timestamp, utc_from_micros
from loam.operators import cleaning
from loam.operators.intervals import join_valid
from loam.operators.relational import (
    first_per_key,
    missing_cells,
    paginate,
    schema_roles,
    table_totals,
)
from loam.operators.udf import map_rows
from loam.session import fresh_path
from loam.sources.files import newer_than, scan_incremental
from loam.sources.sinks import write_clustered, write_sharded
from loam.sources.tables import read_table

NUMERIC = ["quantity", "total_amount"]
CATEGORICAL = ["status", "currency"]


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchase_orders")


def profile_order_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each order column's role (numeric, categorical, other) and missing count, with the row count."""
    df = _orders(spark, folder)
    roles = F.create_map(*[F.lit(x) for kv in schema_roles(df.schema).items() for x in kv])
    return missing_cells(df).select(
        "column_name", F.element_at(roles, F.col("column_name")).alias("role"), "missing", "rows"
    )


PROFILE_ORDER_COLUMNS_SQL = """
SELECT column_name,
       CASE WHEN column_name IN ('quantity', 'total_amount') THEN 'numeric'
            WHEN column_name = 'order_date' THEN 'other' ELSE 'categorical' END AS role,
       missing, rows
FROM (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE order_id IS NULL) AS order_id, count(*) FILTER (WHERE user_id IS NULL) AS user_id,
         count(*) FILTER (WHERE product_id IS NULL) AS product_id, count(*) FILTER (WHERE status IS NULL) AS status,
         count(*) FILTER (WHERE quantity IS NULL) AS quantity, count(*) FILTER (WHERE order_date IS NULL) AS order_date,
         count(*) FILTER (WHERE total_amount IS NULL OR (lower(CAST(total_amount AS VARCHAR)) = 'nan')) AS total_amount,
         count(*) FILTER (WHERE currency IS NULL) AS currency
  FROM purchase_orders
) UNPIVOT (missing FOR column_name IN (order_id, user_id, product_id, status, quantity, order_date, total_amount, currency))
"""


def sparse_columns_report(spark: SparkSession, folder: str, threshold: float = 0.1) -> DataFrame:
    """Each order column's missing share and whether the prune job drops it (share above 10%)."""
    df = _orders(spark, folder)
    return missing_cells(df).select(
        "column_name",
        F.try_divide(F.col("missing"), F.col("rows")).alias("missing_fraction"),
        (F.try_divide(F.col("missing"), F.col("rows")) > F.lit(threshold)).alias("dropped"),
    )


SPARSE_COLUMNS_REPORT_SQL = """
SELECT column_name, missing / rows AS missing_fraction, missing / rows > 0.1 AS dropped
FROM (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE order_id IS NULL) AS order_id, count(*) FILTER (WHERE user_id IS NULL) AS user_id,
         count(*) FILTER (WHERE product_id IS NULL) AS product_id, count(*) FILTER (WHERE status IS NULL) AS status,
         count(*) FILTER (WHERE quantity IS NULL) AS quantity, count(*) FILTER (WHERE order_date IS NULL) AS order_date,
         count(*) FILTER (WHERE total_amount IS NULL OR (lower(CAST(total_amount AS VARCHAR)) = 'nan')) AS total_amount,
         count(*) FILTER (WHERE currency IS NULL) AS currency
  FROM purchase_orders
) UNPIVOT (missing FOR column_name IN (order_id, user_id, product_id, status, quantity, order_date, total_amount, currency))
"""


def impute_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and total amount as doubles with NULLs filled by the column mean."""
    df = cleaning.impute_mean(_orders(spark, folder), NUMERIC)
    return df.select("order_id", "quantity", "total_amount", "status", "currency")


IMPUTE_ORDER_NUMBERS_SQL = """
SELECT order_id,
       coalesce(CAST(quantity AS DOUBLE), (SELECT avg(quantity) FROM purchase_orders)) AS quantity,
       coalesce(total_amount, (SELECT avg(total_amount) FROM purchase_orders)) AS total_amount,
       status, currency
FROM purchase_orders
"""


def impute_order_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Status and currency with NULLs filled by the most frequent value (smallest on a tie)."""
    df = cleaning.impute_mode(_orders(spark, folder), CATEGORICAL)
    return df.select("order_id", "status", "currency")


IMPUTE_ORDER_CATEGORIES_SQL = """
WITH s AS (SELECT status AS v FROM purchase_orders WHERE status IS NOT NULL GROUP BY 1
           ORDER BY count(*) DESC, v ASC LIMIT 1),
c AS (SELECT currency AS v FROM purchase_orders WHERE currency IS NOT NULL GROUP BY 1
      ORDER BY count(*) DESC, v ASC LIMIT 1)
SELECT order_id, coalesce(status, (SELECT v FROM s)) AS status, coalesce(currency, (SELECT v FROM c)) AS currency
FROM purchase_orders
"""


def zscore_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders surviving z-score filters on quantity, then on total amount (|z| <= 3)."""
    return cleaning.zscore_filter(_orders(spark, folder), NUMERIC, 3.0)


ZSCORE_FILTER_ORDERS_SQL = """
WITH s1 AS (SELECT avg(quantity) AS m, stddev_samp(quantity) AS sd FROM purchase_orders),
p1 AS (
  SELECT o.* FROM purchase_orders o, s1
  WHERE NOT coalesce(s1.sd IS NOT NULL AND s1.sd > 0 AND abs((o.quantity - s1.m) / s1.sd) > 3, false)
),
s2 AS (SELECT avg(total_amount) AS m, stddev_samp(total_amount) AS sd FROM p1)
SELECT p1.* FROM p1, s2
WHERE NOT coalesce(s2.sd IS NOT NULL AND s2.sd > 0 AND abs((p1.total_amount - s2.m) / s2.sd) > 3, false)
"""


def standardize_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """z = (x - mean) / population deviation for quantity and total amount."""
    df = cleaning.scale_standard(_orders(spark, folder), NUMERIC, "_z")
    return df.select("order_id", "quantity_z", "total_amount_z")


STANDARDIZE_ORDER_NUMBERS_SQL = """
WITH s AS (SELECT avg(quantity) AS mq, stddev_pop(quantity) AS sq, avg(total_amount) AS mt,
                  stddev_pop(total_amount) AS st FROM purchase_orders)
SELECT order_id,
       CASE WHEN quantity IS NULL THEN NULL WHEN sq = 0 THEN 0.0 ELSE (quantity - mq) / sq END AS quantity_z,
       CASE WHEN total_amount IS NULL THEN NULL WHEN st = 0 THEN 0.0 ELSE (total_amount - mt) / st END AS total_amount_z
FROM purchase_orders, s
"""


def minmax_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """(x - min) / (max - min) for quantity and total amount."""
    df = cleaning.scale_minmax(_orders(spark, folder), NUMERIC, "_scaled")
    return df.select("order_id", "quantity_scaled", "total_amount_scaled")


MINMAX_ORDER_NUMBERS_SQL = """
WITH s AS (SELECT min(quantity) AS lq, max(quantity) AS hq, min(total_amount) AS lt, max(total_amount) AS ht
           FROM purchase_orders)
SELECT order_id,
       CASE WHEN quantity IS NULL THEN NULL WHEN hq = lq THEN 0.0 ELSE (quantity - lq) / (hq - lq) END AS quantity_scaled,
       CASE WHEN total_amount IS NULL THEN NULL WHEN ht = lt THEN 0.0
            ELSE (total_amount - lt) / (ht - lt) END AS total_amount_scaled
FROM purchase_orders, s
"""


def onehot_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids with status and currency replaced by sorted 0/1 indicator columns."""
    df = _orders(spark, folder).select("order_id", *CATEGORICAL)
    return cleaning.encode_onehot(df, CATEGORICAL)


def sparse_order_features(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids with the levels of their status, currency and product in one array.

    Products are far too many for an indicator column each.
    """
    cols = [*CATEGORICAL, "product_id"]
    df = _orders(spark, folder).select("order_id", *cols)
    return cleaning.encode_sparse(df, cols, cleaning.level_numbers(df, cols))


SPARSE_ORDER_FEATURES_SQL = """
WITH v AS (SELECT DISTINCT 0 AS part, status AS value FROM purchase_orders WHERE status IS NOT NULL
           UNION ALL SELECT DISTINCT 1, currency FROM purchase_orders WHERE currency IS NOT NULL
           UNION ALL SELECT DISTINCT 2, product_id FROM purchase_orders WHERE product_id IS NOT NULL),
l AS (SELECT part, value, row_number() OVER (ORDER BY part, value) - 1 AS level FROM v)
SELECT order_id, list_filter([s.level, c.level, p.level], lambda x: x IS NOT NULL) AS features
FROM purchase_orders o LEFT JOIN l s ON s.part = 0 AND o.status = s.value
LEFT JOIN l c ON c.part = 1 AND o.currency = c.value LEFT JOIN l p ON p.part = 2 AND o.product_id = p.value
"""


def label_encode_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Currency as a 0-based code in sorted order of the distinct currencies; NULL gives -1."""
    df = _orders(spark, folder).select("order_id", "currency")
    return cleaning.encode_label(df, "currency", "code").select("order_id", "currency", "code")


LABEL_ENCODE_CURRENCY_SQL = """
WITH l AS (SELECT currency, CAST(row_number() OVER (ORDER BY currency) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT currency FROM purchase_orders WHERE currency IS NOT NULL))
SELECT o.order_id, o.currency, coalesce(l.code, -1) AS code
FROM purchase_orders o LEFT JOIN l ON o.currency = l.currency
"""


def correlated_order_columns(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    """Numeric order columns with their largest |r| against any earlier column and a flag."""
    df = _orders(spark, folder)
    rows = cleaning.correlated_columns(df, NUMERIC, threshold)
    return spark.createDataFrame(rows, "column_name string, max_abs_r double, flagged boolean")


def drop_correlated(df: DataFrame, cols: list[str], threshold: float = 0.9) -> DataFrame:
    """Drop the columns flagged by :func:`loam.operators.cleaning.correlated_columns`."""
    return df.drop(*[c for c, _, flagged in cleaning.correlated_columns(df, cols, threshold) if flagged])


CORRELATED_ORDER_COLUMNS_SQL = """
WITH r AS (SELECT regr_sxy(total_amount, quantity) / sqrt(regr_sxx(total_amount, quantity) *
                  regr_syy(total_amount, quantity)) AS r FROM purchase_orders)
SELECT 'quantity' AS column_name, CAST(NULL AS DOUBLE) AS max_abs_r, false AS flagged
UNION ALL
SELECT 'total_amount', CASE WHEN isfinite(r) THEN abs(r) END, coalesce(isfinite(r) AND abs(r) > 0.9, false) FROM r
"""


def feature_prep_frame(orders: DataFrame, z_threshold: float = 3.0, corr_threshold: float = 0.9) -> DataFrame:
    """Identify roles, dedup, impute, z-filter, standardize, one-hot, drop correlated columns.

    Roles come from the schema: numeric columns are imputed with their mean,
    filtered by z-score and standardized; categorical feature columns
    (status, currency) are imputed with their mode and one-hot encoded; the
    remaining columns pass through. Correlated numeric columns are dropped
    last. The deduplicated rows are written once as Parquet, so the statistic
    passes that follow read only their own columns instead of repeating the shuffle.
    """
    roles = schema_roles(orders.schema)
    numeric = [c for c in orders.columns if roles[c] == "numeric"]
    path = fresh_path(orders.sparkSession, "distinct-orders")
    orders.distinct().write.parquet(path)
    df = orders.sparkSession.read.schema(orders.schema).parquet(path)
    df = cleaning.impute_mean(df, numeric)
    df = cleaning.impute_mode(df, CATEGORICAL)
    df = cleaning.zscore_filter(df, numeric, z_threshold)
    df = cleaning.scale(df, numeric, "standard")
    df = cleaning.encode_onehot(df, CATEGORICAL)
    return drop_correlated(df, numeric, corr_threshold)


def feature_prep(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared feature table of the order data."""
    return feature_prep_frame(_orders(spark, folder))


def export_features(df: DataFrame, path: str) -> None:
    """Export a prepared feature table as header CSV."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def prune_sparse_frame(df: DataFrame, drop: list[str], threshold: float = 0.1, name: str = "row_sum") -> DataFrame:
    """Drop listed and mostly-empty columns, then add the row sum of the numeric columns left."""
    df = cleaning.drop_sparse_columns(df.drop(*drop), threshold)
    numeric = [c for c, role in schema_roles(df.schema).items() if role == "numeric"]
    return df.withColumn(name, null_safe_sum(*numeric))


def prune_sparse_row_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Orders without the product id and sparse columns, plus a numeric row sum."""
    return prune_sparse_frame(_orders(spark, folder), ["product_id"])


def order_row_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: row sum, product of quantity and amount, doubled amount and amount per unit."""
    o = _orders(spark, folder)
    q, t = F.col("quantity").cast("double"), F.col("total_amount")
    return o.select(
        "order_id",
        null_safe_sum("quantity", "total_amount").alias("row_sum"),
        (q * t).alias("product"),
        (t * 2).alias("doubled"),
        F.try_divide(t, q).alias("ratio"),
    )


ORDER_ROW_ARITHMETIC_SQL = """
SELECT order_id, coalesce(CAST(quantity AS DOUBLE), 0) + coalesce(total_amount, 0) AS row_sum,
       quantity * total_amount AS product, 2 * total_amount AS doubled,
       CASE WHEN quantity = 0 THEN NULL ELSE total_amount / quantity END AS ratio
FROM purchase_orders
"""


def order_table_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and grand total amount of the order table."""
    return table_totals(_orders(spark, folder), "total_amount")


ORDER_TABLE_TOTALS_SQL = "SELECT count(*) AS rows, sum(total_amount) AS total_amount FROM purchase_orders"


def write_with_totals(df: DataFrame, path: str, column: str) -> dict:
    """Write a table and report its row count and column total from the same pass."""
    from pyspark.sql import Observation

    obs = Observation("load_totals")
    df.observe(obs, F.count(F.lit(1)).alias("rows"), F.sum(column).alias(column)).write.mode(
        "errorifexists").parquet(path)
    return dict(obs.get)


def orders_as_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each order as one JSON object text; NULL fields are left out.

    Times are written as ISO-8601 UTC text with all six fractional digits, so
    they read back as the same instant.
    """
    o = _orders(spark, folder)
    iso = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return o.select("order_id", F.to_json(F.struct(*o.columns), iso).alias("json"))


def write_order_json(df: DataFrame, path: str) -> None:
    """Write the rendered orders as JSON lines, one object per line."""
    df.select(F.col("json").alias("value")).write.mode("errorifexists").text(path)


def complete_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with no missing field (NaN amounts count as missing)."""
    o = _orders(spark, folder)
    return o.na.drop("any").filter(~F.isnan("total_amount"))


COMPLETE_ORDERS_SQL = """
SELECT * FROM purchase_orders
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL AND status IS NOT NULL
  AND quantity IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL AND NOT (lower(CAST(total_amount AS VARCHAR)) = 'nan')
  AND currency IS NOT NULL
"""


def integer_mean_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Integer mean quantity per product, truncated toward zero."""
    o = _orders(spark, folder)
    return (
        o.groupBy("product_id")
        .agg(integer_mean("quantity").alias("mean_quantity"))
        .filter(F.col("mean_quantity").isNotNull())
    )


INTEGER_MEAN_QUANTITY_SQL = """
SELECT product_id, CAST(trunc(sum(quantity) / count(quantity)) AS BIGINT) AS mean_quantity
FROM purchase_orders GROUP BY product_id HAVING count(quantity) > 0
"""


def paginate_orders(spark: SparkSession, folder: str, page: int = 3, size: int = 50) -> DataFrame:
    """One page of distinct orders sorted by order id, then every other column (NULLs first)."""
    o = _orders(spark, folder).distinct()
    order = [F.col(c).asc_nulls_first() for c in o.columns]
    return paginate(o, order, page, size).select("row_number", *o.columns)


PAGINATE_ORDERS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY order_id ASC NULLS FIRST, user_id ASC NULLS FIRST,
                            product_id ASC NULLS FIRST, status ASC NULLS FIRST,
                            quantity ASC NULLS FIRST, order_date ASC NULLS FIRST, total_amount ASC NULLS FIRST,
                            currency ASC NULLS FIRST) AS row_number, *
  FROM (SELECT DISTINCT * FROM purchase_orders)
) WHERE row_number BETWEEN 101 AND 150
"""


def orders_by_owner(spark: SparkSession, folder: str, domain: str = "@post.example") -> DataFrame:
    """Orders owned by principals whose account email ends with ``domain``."""
    o = _orders(spark, folder)
    principals = (
        read_table(spark, folder, "accounts")
        .filter(F.col("email").endswith(domain))
        .select("user_id")
        .distinct()
    )
    return o.filter(F.col("user_id").isNotNull()).join(principals, "user_id", "left_semi").select(*o.columns)


ORDERS_BY_OWNER_SQL = """
SELECT * FROM purchase_orders
WHERE user_id IN (SELECT user_id FROM accounts WHERE ends_with(email, '@post.example'))
"""


def current_accounts(accounts: DataFrame) -> DataFrame:
    """One row per user: the latest ``updated_at``; ties go to the smallest email (NULL last).

    A partially aggregated ``min`` over (newest first, email) per user, so a
    user with many stale copies is reduced before the shuffle.
    """
    order = F.struct(
        (-F.unix_micros(F.col("updated_at"))).alias("newest"),
        F.col("email").isNull().alias("no_email"),
        F.col("email").alias("email"),
    )
    return first_per_key(accounts, "user_id", order)


def user_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per known user: name, order count, total and mean order amount."""
    o = _orders(spark, folder)
    users = current_accounts(read_table(spark, folder, "accounts")).select("user_id", "first_name", "last_name")
    per_user = o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("total_amount"),
        F.avg("total_amount").alias("avg_amount"),
    )
    return users.join(per_user, "user_id", "inner").select(
        "user_id", "first_name", "last_name", "orders", "total_amount", "avg_amount"
    )


USER_ORDER_SUMMARY_SQL = """
WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC,
                 email ASC NULLS LAST) AS rn FROM accounts) WHERE rn = 1
)
SELECT o.user_id, a.first_name, a.last_name, count(*) AS orders, sum(o.total_amount) AS total_amount,
       avg(o.total_amount) AS avg_amount
FROM purchase_orders o JOIN a ON o.user_id = a.user_id
GROUP BY o.user_id, a.first_name, a.last_name
"""


def lookup_account_keys(spark: SparkSession, folder: str, default: str = "not-found") -> DataFrame:
    """For each distinct ordering user id: whether an account exists and its current email."""
    keys = _orders(spark, folder).select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    accounts = current_accounts(read_table(spark, folder, "accounts")).select(
        "user_id", "email", F.lit(True).alias("found")
    )
    joined = keys.join(accounts, "user_id", "left")
    return joined.select(
        "user_id",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        F.when(F.col("found"), F.col("email")).otherwise(F.lit(default)).alias("email"),
    )


LOOKUP_ACCOUNT_KEYS_SQL = """
WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC,
                 email ASC NULLS LAST) AS rn FROM accounts) WHERE rn = 1
), k AS (SELECT DISTINCT user_id FROM purchase_orders WHERE user_id IS NOT NULL)
SELECT k.user_id, a.user_id IS NOT NULL AS found, CASE WHEN a.user_id IS NULL THEN 'not-found' ELSE a.email END AS email
FROM k LEFT JOIN a ON k.user_id = a.user_id
"""


ORDER_MARK = dt.datetime(2024, 3, 1)


def incremental_order_load(spark: SparkSession, folder: str, mark=ORDER_MARK) -> DataFrame:
    """Orders strictly newer than the stored high-water mark."""
    return newer_than(_orders(spark, folder), "order_date", mark)


INCREMENTAL_ORDER_LOAD_SQL = "SELECT * FROM purchase_orders WHERE order_date > TIMESTAMPTZ '2024-03-01 00:00:00+00'"


def run_incremental_load(spark: SparkSession, source: DataFrame, target: str, state: str, time_col: str,
                         initial_mark=ORDER_MARK) -> dict:
    """Append rows newer than the stored mark to ``target``, then store the new mark.

    Each run adds its mark as a new one-row file under ``state`` (any file
    system Spark can write) and the largest stored mark is the current one;
    nothing is rewritten, and a mark is added only after the append succeeded,
    so a failed run is simply repeated.
    """
    from pyspark.sql import Observation

    mark = initial_mark
    try:
        stored = spark.read.schema("mark_us long").json(state).agg(F.max("mark_us")).first()
        if stored is not None and stored[0] is not None:
            mark = utc_from_micros(stored[0])
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    fresh, next_mark = scan_incremental(source, time_col, mark)
    obs = Observation("incremental")
    fresh.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(target)
    rows = obs.get["rows"]
    # The mark is kept as whole microseconds, since JSON timestamps would round to milliseconds.
    marks = spark.range(1).select(F.unix_micros(as_timestamp(next_mark)).alias("mark_us"))
    marks.coalesce(1).write.mode("append").json(state)
    return {"rows": rows, "mark": next_mark}


def shard_orders_by_key(spark: SparkSession, folder: str, shards: int = 100) -> DataFrame:
    """Orders written into 100 hash shards of the order id, read back with their shard."""
    path = fresh_path(spark, "orders-sharded")
    out = write_sharded(_orders(spark, folder), "order_id", path, shards)
    return spark.read.schema(out.schema).parquet(path)


def cluster_orders_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Orders rewritten sorted by (user, date) in files of disjoint user ranges, read back."""
    o = _orders(spark, folder)
    path = fresh_path(spark, "orders-clustered")
    write_clustered(o, ["user_id", "order_date"], path)
    return spark.read.schema(o.schema).parquet(path)


def convert_currency(orders: DataFrame, rates: DataFrame, amount: str = "total_amount",
                     currency: str = "currency", at: str = "order_date") -> DataFrame:
    """Amount in US dollars using the rate valid for the currency at the row's time.

    ``rates`` holds (currency, valid_from, usd_per_unit); each rate is valid
    until the next one of its currency. Currency codes match in either case.
    No valid rate gives NULL.
    """
    coded = orders.withColumn("__currency", F.upper(currency))
    priced = join_valid(coded, rates.withColumnRenamed("currency", "__currency"), "__currency", F.col(at), "valid_from")
    return priced.select(*orders.columns, (F.col(amount) * F.col("usd_per_unit")).alias("amount_usd"))


def convert_order_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's total in US dollars at the rate of its UTC order date."""
    converted = convert_currency(_orders(spark, folder), read_table(spark, folder, "exchange_rates"))
    return converted.select("order_id", "currency", "order_date", "total_amount", "amount_usd")


_RATE_PERIODS_SQL = "SELECT *, lead(valid_from) OVER (PARTITION BY currency ORDER BY valid_from) AS valid_to FROM exchange_rates"


def _rate_on_sql(currency: str, at: str) -> str:
    return f"upper({currency}) = r.currency AND CAST({at} AS DATE) >= r.valid_from AND (r.valid_to IS NULL OR CAST({at} AS DATE) < r.valid_to)"


CONVERT_ORDER_CURRENCY_SQL = f"""
WITH r AS ({_RATE_PERIODS_SQL})
SELECT o.order_id, o.currency, o.order_date, o.total_amount, o.total_amount * r.usd_per_unit AS amount_usd
FROM purchase_orders o LEFT JOIN r ON {_rate_on_sql('o.currency', 'o.order_date')}
"""


def product_revenue_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue in US dollars per product, from completed payments at the rate of the payment's UTC date."""
    orders = _orders(spark, folder).distinct().select("order_id", "product_id", "currency")
    paid = read_table(spark, folder, "payments").where("payment_status = 'completed' AND amount IS NOT NULL")
    pairs = paid.select("order_id", "payment_date", "amount").join(orders, "order_id")
    usd = convert_currency(pairs, read_table(spark, folder, "exchange_rates"), "amount", at="payment_date")
    return usd.groupBy("product_id").agg(
        F.count("*").alias("payments"), F.count_if(F.col("amount_usd").isNull()).alias("unconverted"),
        F.sum("amount_usd").alias("revenue_usd"), F.avg("amount_usd").alias("average_usd"),
    )


PRODUCT_REVENUE_USD_SQL = f"""
WITH r AS ({_RATE_PERIODS_SQL}), o AS (SELECT DISTINCT * FROM purchase_orders),
u AS (SELECT o.product_id, p.amount * r.usd_per_unit AS usd
      FROM payments p JOIN o ON p.order_id = o.order_id LEFT JOIN r ON {_rate_on_sql('o.currency', 'p.payment_date')}
      WHERE p.payment_status = 'completed' AND p.amount IS NOT NULL)
SELECT product_id, count(*) AS payments, count(*) - count(usd) AS unconverted, sum(usd) AS revenue_usd, avg(usd) AS average_usd
FROM u GROUP BY product_id
"""


def product_of(first: str, second: str) -> Callable[[dict], float | None]:
    """A row function: the product of two columns, 0 if the row lacks one of them, nothing for NULL and NaN."""

    def product(row: dict) -> float | None:
        if first not in row or second not in row:
            return 0.0
        a, b = row[first], row[second]
        return None if a is None or b is None or a != a or b != b else float(a) * float(b)

    return product


def custom_order_column(spark: SparkSession, folder: str, computed=product_of("quantity", "total_amount"),
                        absent=product_of("quantity", "discount")) -> DataFrame:
    """Orders with two columns that the caller's own row functions compute."""
    return map_rows(_orders(spark, folder), computed_column=computed, absent_column=absent)


CUSTOM_ORDER_COLUMN_SQL = """
SELECT *, CASE WHEN lower(CAST(total_amount AS VARCHAR)) <> 'nan' THEN quantity * total_amount END AS computed_column,
       CAST(0 AS DOUBLE) AS absent_column
FROM purchase_orders
"""


#: Payment methods that the order system allows.
ALLOWED_METHODS = ["credit card", "paypal", "bank transfer"]


def payment_method_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Number and total amount of payments per method and status, ignoring case and surrounding spaces."""
    named = read_table(spark, folder, "payments").select(
        F.lower(F.trim("payment_method")).alias("method"), F.lower(F.trim("payment_status")).alias("status"), "amount",
    )
    totals = named.groupBy("method", "status").agg(F.count("*").alias("payments"), F.sum("amount").alias("total_amount"))
    known = F.coalesce(F.col("method").isin(ALLOWED_METHODS), F.lit(False))
    return totals.select("method", "status", known.alias("known_method"), "payments", "total_amount")


PAYMENT_METHOD_TOTALS_SQL = """
SELECT lower(trim(payment_method)) AS method, lower(trim(payment_status)) AS status,
       coalesce(lower(trim(payment_method)) IN ('credit card', 'paypal', 'bank transfer'), false) AS known_method,
       count(*) AS payments, sum(amount) AS total_amount
FROM payments GROUP BY ALL
"""


def payment_order_reconciliation(spark: SparkSession, folder: str, tolerance: float = 0.005) -> DataFrame:
    """Per order: total, sum of completed payments and whether they agree within half a cent."""
    cols = _orders(spark, folder).columns
    row = F.struct(*[F.col(c) for c in cols])
    # One pass per order id: its smallest and largest full row; they agree exactly when all copies are equal.
    unique = (
        _orders(spark, folder)
        .groupBy("order_id")
        .agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
        .filter(F.col("lo").eqNullSafe(F.col("hi")))
        .select("order_id", F.col("lo.total_amount").alias("total_amount"))
    )
    pays = (
        read_table(spark, folder, "payments")
        .filter((F.col("payment_status") == "completed") & F.col("amount").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("amount").alias("paid"))
    )
    out = unique.join(pays, "order_id", "left").select(
        "order_id", "total_amount", F.coalesce(F.col("paid"), F.lit(0.0)).alias("paid")
    )
    return out.withColumn(
        "balanced",
        F.col("total_amount").isNotNull() & (F.abs(F.col("total_amount") - F.col("paid")) <= F.lit(tolerance)),
    )


PAYMENT_ORDER_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
u AS (SELECT order_id, min(total_amount) AS total_amount FROM o GROUP BY order_id HAVING count(*) = 1),
p AS (SELECT order_id, sum(amount) AS paid FROM payments WHERE payment_status = 'completed' AND amount IS NOT NULL
      GROUP BY order_id)
SELECT u.order_id, u.total_amount, coalesce(p.paid, 0.0) AS paid,
       coalesce(u.total_amount IS NOT NULL AND abs(u.total_amount - coalesce(p.paid, 0.0)) <= 0.005, false) AS balanced
FROM u LEFT JOIN p ON u.order_id = p.order_id
"""



CLUSTER_ORDERS_LAYOUT_SQL = "SELECT * FROM purchase_orders"
