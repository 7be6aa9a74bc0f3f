"""Committed states of a table that is kept as many files.

A state is a small JSON object, for example the names of the live files. Each
commit adds a numbered file below ``<table>/_states`` under its final name in one
rename, so readers see the old state or the new one, and a writer that is stopped
before leaves the old one in force. Spark skips folders that start with ``_``. A
table has one writer at a time; a second one fails when it commits.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _store(spark: SparkSession, path: str):
    """The file system of a path, and a function that makes paths for it."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder, in order; none if it is missing."""
    store, path = _store(spark, folder)
    return sorted(s.getPath().getName() for s in store.listStatus(path(folder))) if store.exists(path(folder)) else []


def latest_state(spark: SparkSession, table: str) -> tuple[int, dict]:
    """Number and content of the newest committed state; 0 and an empty one if there is none."""
    numbers = [int(name) for name in names_in(spark, f"{table}/_states") if name.isdigit()]
    if not numbers:
        return 0, {}
    file = f"{table}/_states/{max(numbers):012d}"
    text = "\n".join(r.value for r in spark.read.text(file).collect())
    return max(numbers), json.loads(text)


def commit_state(spark: SparkSession, table: str, after: int, state: dict) -> None:
    """Make ``state`` the one that follows number ``after``, which the writer has built on."""
    final = f"{table}/_states/{after + 1:012d}"
    attempt = f"{table}/_states/_{uuid.uuid4().hex}"
    store, path = _store(spark, table)
    out = store.create(path(attempt), False)
    out.write(bytearray(json.dumps(state).encode()))
    out.close()
    if store.exists(path(final)) or not store.rename(path(attempt), path(final)):
        raise RuntimeError(f"another writer has changed {table}")
