"""Declared schemas of the platform's landed tables and a loader for them.

Reading under a declared schema keeps jobs independent of schema inference
and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loam.session import table_path, use_utc

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampType()
LABELS = T.MapType(S, S)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "readings": _schema(("id", L), ("ts", S), ("value", D)),
    "categories": _schema(("id", L), ("category", S)),
    "txn_records": _schema(
        ("id", S), ("name", S), ("amount", S), ("date", S), ("category", S),
        ("status", S), ("country", S), ("value", D), ("is_valid", B),
    ),
    "messages": _schema(
        ("topic", S), ("partition_id", I), ("msg_offset", L), ("key", S), ("value", S), ("ts", TS),
    ),
    "consents": _schema(
        ("user_id", L), ("data", S), ("consent", B), ("created_at", TS), ("encrypted", B),
    ),
    "privacy_requests": _schema(("request_id", L), ("user_id", L), ("kind", S), ("requested_at", TS)),
    "row_changes": _schema(("change_id", L), ("id", S), ("op", S), ("name", S), ("ts", TS)),
    "accounts": _schema(
        ("user_id", S), ("first_name", S), ("last_name", S), ("email", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "purchase_orders": _schema(
        ("order_id", S), ("user_id", S), ("product_id", S), ("status", S), ("quantity", L),
        ("order_date", TS), ("total_amount", D), ("currency", S),
    ),
    "payments": _schema(
        ("payment_id", S), ("order_id", S), ("payment_method", S), ("payment_status", S),
        ("payment_date", TS), ("amount", D),
    ),
    "metric_samples": _schema(("metric", S), ("labels", LABELS), ("ts", TS), ("value", D)),
    "exchange_rates": _schema(("currency", S), ("valid_from", T.DateType()), ("usd_per_unit", D)),
    "people": _schema(("id", L), ("name", S), ("age", I), ("country", S)),
    "scores": _schema(("name", S), ("ts", S), ("score", L)),
    "log_lines": _schema(("ts", TS), ("tag", S), ("log", S)),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a named table from a dataset folder.

    Known tables are read under their declared schema; any other table is read
    with the schema stored in its Parquet footer.
    """
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
