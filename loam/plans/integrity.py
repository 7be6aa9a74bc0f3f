"""Integrity jobs of the order system: NULL checks, rules, declared constraints, keys, cascades.

The order system declares keys, foreign keys and CHECK constraints that the
landed tables do not enforce; these jobs report and repair violations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.times import as_timestamp
from loam.operators import quality
from loam.operators.changes import cascade_delete
from loam.operators.relational import first_per_key
from loam.sources.tables import read_table

# Declared constraints of the order system.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"
NAME_MAX = 50
STATUS_MAX = 20
PAYMENT_METHODS = ["Credit Card", "PayPal", "Bank Transfer"]
CASCADE_CREATED_BEFORE = dt.datetime(2019, 3, 1)


def account_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count per account column, in table order, and whether the column passes."""
    return quality.null_counts(read_table(spark, folder, "accounts"))


ACCOUNT_NULL_COUNTS_SQL = """
SELECT column_name, nulls, nulls = 0 AS passed FROM (
  SELECT count(*) FILTER (WHERE user_id IS NULL) AS user_id, count(*) FILTER (WHERE first_name IS NULL) AS first_name,
         count(*) FILTER (WHERE last_name IS NULL) AS last_name, count(*) FILTER (WHERE email IS NULL) AS email,
         count(*) FILTER (WHERE created_at IS NULL) AS created_at, count(*) FILTER (WHERE updated_at IS NULL) AS updated_at
  FROM accounts
) UNPIVOT (nulls FOR column_name IN (user_id, first_name, last_name, email, created_at, updated_at))
"""


def order_rules() -> list:
    """Order validity rules, in reporting order: (name, broken-when predicate)."""
    return [
        ("user_missing", F.col("user_id").isNull()),
        ("quantity_negative", F.col("quantity") < 0),
    ]


def split_valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the rules it breaks, in rule order, and a validity flag."""
    o = read_table(spark, folder, "purchase_orders").select("order_id", "user_id", "quantity")
    return quality.failed_rules(o, order_rules())


def write_split(df: DataFrame, valid_path: str, invalid_path: str) -> None:
    """Write valid and invalid rows to separate outputs."""
    df.filter("valid").write.mode("errorifexists").parquet(valid_path)
    df.filter("not valid").write.mode("errorifexists").parquet(invalid_path)


SPLIT_VALID_ORDERS_SQL = """
SELECT order_id, user_id, quantity,
       list_filter([CASE WHEN user_id IS NULL THEN 'user_missing' END,
                    CASE WHEN quantity < 0 THEN 'quantity_negative' END], lambda x: x IS NOT NULL) AS failed,
       NOT (user_id IS NULL OR coalesce(quantity < 0, false)) AS valid
FROM purchase_orders
"""


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each declared constraint; a NULL passes a check but breaks a required field."""
    a = read_table(spark, folder, "accounts")
    o = read_table(spark, folder, "purchase_orders")
    p = read_table(spark, folder, "payments")
    return quality.rule_violations([
        ("email_format", "accounts", a, ~F.col("email").rlike(EMAIL_PATTERN)),
        ("name_length", "accounts", a,
         (F.length("first_name") > NAME_MAX) | (F.length("last_name") > NAME_MAX)),
        ("quantity_positive", "purchase_orders", o, F.col("quantity") <= 0),
        ("order_required", "purchase_orders", o,
         F.col("user_id").isNull() | F.col("quantity").isNull() | F.col("total_amount").isNull()),
        ("status_length", "purchase_orders", o, F.length("status") > STATUS_MAX),
        ("payment_method_allowed", "payments", p, ~F.col("payment_method").isin(PAYMENT_METHODS)),
        ("payment_order_required", "payments", p, F.col("order_id").isNull()),
    ])


CONSTRAINT_VIOLATIONS_SQL = r"""
SELECT 'email_format' AS rule, 'accounts' AS table_name,
       count(*) FILTER (WHERE NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')) AS violations
FROM accounts
UNION ALL SELECT 'name_length', 'accounts',
       count(*) FILTER (WHERE length(first_name) > 50 OR length(last_name) > 50) FROM accounts
UNION ALL SELECT 'quantity_positive', 'purchase_orders', count(*) FILTER (WHERE quantity <= 0) FROM purchase_orders
UNION ALL SELECT 'order_required', 'purchase_orders',
       count(*) FILTER (WHERE user_id IS NULL OR quantity IS NULL OR total_amount IS NULL) FROM purchase_orders
UNION ALL SELECT 'status_length', 'purchase_orders', count(*) FILTER (WHERE length(status) > 20) FROM purchase_orders
UNION ALL SELECT 'payment_method_allowed', 'payments',
       count(*) FILTER (WHERE payment_method NOT IN ('Credit Card', 'PayPal', 'Bank Transfer')) FROM payments
UNION ALL SELECT 'payment_order_required', 'payments', count(*) FILTER (WHERE order_id IS NULL) FROM payments
"""


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or NULL primary keys of accounts, orders and payments, with their row counts."""
    parts = [
        quality.duplicate_keys(read_table(spark, folder, "accounts"), "user_id", "accounts"),
        quality.duplicate_keys(read_table(spark, folder, "purchase_orders"), "order_id", "purchase_orders"),
        quality.duplicate_keys(read_table(spark, folder, "payments"), "payment_id", "payments"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


DUPLICATE_KEYS_SQL = """
SELECT 'accounts' AS table_name, user_id AS key_value, count(*) AS rows FROM accounts GROUP BY user_id
  HAVING count(*) > 1 OR user_id IS NULL
UNION ALL SELECT 'purchase_orders', order_id, count(*) FROM purchase_orders GROUP BY order_id
  HAVING count(*) > 1 OR order_id IS NULL
UNION ALL SELECT 'payments', payment_id, count(*) FROM payments GROUP BY payment_id
  HAVING count(*) > 1 OR payment_id IS NULL
"""


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Orders naming no account and payments naming no order (NULL keys are not orphans)."""
    a = read_table(spark, folder, "accounts")
    o = read_table(spark, folder, "purchase_orders")
    p = read_table(spark, folder, "payments")
    return quality.orphans(o, "user_id", "order_id", a, "user_id", "purchase_orders").unionByName(
        quality.orphans(p, "order_id", "payment_id", o, "order_id", "payments")
    )


ORPHAN_ROWS_SQL = """
SELECT 'purchase_orders' AS child_table, order_id AS child_id, user_id AS parent_key FROM purchase_orders
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'payments', payment_id, order_id FROM payments
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL)
"""


def cascade_accounts(spark: SparkSession, folder: str, created_before=CASCADE_CREATED_BEFORE):
    """Kept and deleted rows of accounts, their orders and those orders' payments."""
    a = read_table(spark, folder, "accounts")
    o = read_table(spark, folder, "purchase_orders")
    p = read_table(spark, folder, "payments")
    doomed = a.filter(F.col("created_at") < as_timestamp(created_before)).select("user_id")
    return cascade_delete(
        [("accounts", a, "user_id")],
        [("purchase_orders", o, "user_id", "accounts", "user_id"),
         ("payments", p, "order_id", "purchase_orders", "order_id")],
        doomed, "user_id",
    )


def cascade_delete_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept and deleted row counts per table after deleting old accounts with their dependants."""
    parts = [
        flagged.agg(
            F.count_if(~F.col("deleted")).alias("kept_rows"), F.count_if(F.col("deleted")).alias("deleted_rows")
        ).select(F.lit(name).alias("table_name"), "kept_rows", "deleted_rows")
        for name, flagged in cascade_accounts(spark, folder).items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_cascade(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write the three reduced tables under ``out_dir``."""
    for name, flagged in cascade_accounts(spark, folder).items():
        flagged.filter(~F.col("deleted")).drop("deleted").write.mode("errorifexists").parquet(f"{out_dir}/{name}")


CASCADE_DELETE_ACCOUNTS_SQL = """
WITH d AS (SELECT DISTINCT user_id FROM accounts WHERE created_at < TIMESTAMPTZ '2019-03-01 00:00:00+00'),
ro AS (SELECT DISTINCT order_id FROM purchase_orders WHERE user_id IN (SELECT user_id FROM d))
SELECT 'accounts' AS table_name, count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM d) OR user_id IS NULL) AS kept_rows,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM d)) AS deleted_rows FROM accounts
UNION ALL
SELECT 'purchase_orders', count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM d)),
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM d)) FROM purchase_orders
UNION ALL
SELECT 'payments', count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM ro)),
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM ro)) FROM payments
"""


def latest_account_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per user: latest ``updated_at``, ties to the smallest email (NULL last)."""
    a = read_table(spark, folder, "accounts")
    order = F.struct(
        (-F.unix_micros(F.col("updated_at"))).alias("newest"),
        F.col("email").isNull().alias("no_email"),
        F.col("email").alias("email"),
    )
    return first_per_key(a, "user_id", order)


LATEST_ACCOUNT_VERSIONS_SQL = """
SELECT user_id, first_name, last_name, email, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, email ASC NULLS LAST) AS rn
  FROM accounts
) WHERE rn = 1
"""


def merge_accounts(snapshot: DataFrame, writes: DataFrame) -> DataFrame:
    """Merge new account writes into a snapshot by user id; the last write wins."""
    both = snapshot.unionByName(writes.select(*snapshot.columns))
    order = F.struct(
        (-F.unix_micros(F.col("updated_at"))).alias("newest"),
        F.col("email").isNull().alias("no_email"),
        F.col("email").alias("email"),
    )
    return first_per_key(both, "user_id", order)
