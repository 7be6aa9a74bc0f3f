"""Parquet tables whose rows are removed by rewriting only the files that hold them.

A file table is a folder of runs, each with the Parquet files of one write, and a
committed list of the files that are live. Removing rows reads the columns that
decide, finds the files with such rows through Spark's ``_metadata`` column, and
writes what stays of those files anew. All other files remain as they are.

Replaced files are no longer read, but are not deleted: their names are returned,
and whoever owns the table removes them once no reader uses the old list.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loam.sources.commits import commit_state, latest_state


@dataclass
class Rewrite:
    """Files that a removal replaced, those it wrote instead, and how many it left alone."""

    replaced: list[str]
    written: list[str]
    untouched: int


def _write_run(df: DataFrame, table: str) -> list[str]:
    """Write a run of files; returns their names within the table."""
    run = f"run-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{table}/{run}")
    files = df.sparkSession.read.schema(df.schema).parquet(f"{table}/{run}").inputFiles()
    return sorted(f"{run}/{name.rsplit('/', 1)[1]}" for name in files)


def append_rows(df: DataFrame, table: str) -> list[str]:
    """Add rows to a file table, or create it. Rows sorted by their key keep later removals to few files."""
    number, state = latest_state(df.sparkSession, table)
    files = _write_run(df, table)
    commit_state(df.sparkSession, table, number, {"schema": df.schema.json(), "files": state.get("files", []) + files})
    return files


def live_rows(spark: SparkSession, table: str, files: list[str] | None = None) -> DataFrame:
    """The rows of a file table, or those of some of its files."""
    _, state = latest_state(spark, table)
    if not state:
        raise FileNotFoundError(f"no file table at {table}")
    schema = T.StructType.fromJson(json.loads(state["schema"]))
    names = state["files"] if files is None else files
    return spark.read.schema(schema).parquet(*[f"{table}/{name}" for name in names]) if names else spark.createDataFrame([], schema)


def _rewrite(spark: SparkSession, table: str, doomed: Callable[[DataFrame], DataFrame], kept: Callable[[DataFrame], DataFrame]) -> Rewrite:
    number, state = latest_state(spark, table)
    located = live_rows(spark, table)
    if not state["files"]:
        return Rewrite([], [], 0)
    hits = doomed(located.withColumn("__file", F.substring_index("_metadata.file_path", "/", -2))).select("__file").distinct()
    replaced = sorted(r[0] for r in hits.collect())  # names of files, which the driver lists for every scan
    if not replaced:
        return Rewrite([], [], len(state["files"]))
    written = _write_run(kept(live_rows(spark, table, replaced)), table)
    left = [name for name in state["files"] if name not in set(replaced)]
    commit_state(spark, table, number, {"schema": state["schema"], "files": left + written})
    return Rewrite(replaced, written, len(left))


def delete_keys(spark: SparkSession, table: str, keys: DataFrame, on: str) -> Rewrite:
    """Remove the rows whose key is among ``keys``. Rows without a key stay."""
    wanted = keys.select(on).where(F.col(on).isNotNull()).distinct()
    return _rewrite(spark, table, lambda rows: rows.join(wanted, on, "left_semi"), lambda rows: rows.join(wanted, on, "left_anti"))


def delete_where(spark: SparkSession, table: str, condition: Column) -> Rewrite:
    """Remove the rows that fulfil a condition; where it is NULL, they stay."""
    return _rewrite(spark, table, lambda rows: rows.where(condition), lambda rows: rows.where(~F.coalesce(condition, F.lit(False))))
