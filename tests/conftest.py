"""Shared fixtures: a local Spark session, dataset folders and a DuckDB reference runner."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from loam.session import use_utc

TABLES = [
    "readings", "categories", "txn_records", "messages", "consents", "privacy_requests", "row_changes",
    "accounts", "purchase_orders", "payments", "metric_samples", "log_lines", "people", "scores", "exchange_rates",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("loam-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    use_utc(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return f"{v:.12g}"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return tuple(sorted((str(k), _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def _local_to_utc(v):
    # PySpark returns timestamps as naive datetimes in the process's local zone.
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.astimezone(dt.timezone.utc)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(_local_to_utc(x)) for x in row) for row in df.collect())


def duck_rows(folder: str, sql: str) -> Counter:
    con = duck(folder)
    rows = con.execute(sql).fetchall()
    return Counter(tuple(_norm(x) for x in row) for row in rows)


def _coarse(row):
    return tuple(f"{float(v):.6g}" if isinstance(v, str) and _is_num(v) else v for v in row)


def _is_num(v: str) -> bool:
    try:
        float(v)
        return v not in ("NaN",) and any(ch.isdigit() for ch in v)
    except ValueError:
        return False


def _close(a, b) -> bool:
    for x, y in zip(a, b):
        if x == y:
            continue
        if isinstance(x, str) and isinstance(y, str) and _is_num(x) and _is_num(y):
            if math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-12):
                continue
        return False
    return True


def assert_same(df, folder: str, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(folder, sql)
    missing, extra = want - got, got - want
    if missing and extra and sum(missing.values()) == sum(extra.values()):
        # Sums in a different order can differ in the last bits: pair the rest up with a relative tolerance.
        left = sorted(missing.elements(), key=lambda r: repr(_coarse(r)))
        right = sorted(extra.elements(), key=lambda r: repr(_coarse(r)))
        if all(_close(a, b) for a, b in zip(left, right)):
            return
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
