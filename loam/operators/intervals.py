"""Joins of rows with what was valid at their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def valid_days(changes: DataFrame, key: str, start: str) -> tuple[DataFrame, Column]:
    """Cut the time that each entry is valid into days, to join on equal days.

    An entry is valid from ``start`` until the next one of its key. Returns the entries
    with ``valid_to`` (NULL for the last one of a key) and one row for each ``valid_day``, and the last of these
    days. The last entry of each key is still valid later on, so rows of later days
    belong to that day.
    """
    last = F.lit(changes.agg(F.max(F.to_date(start))).first()[0]).cast("date")
    until = F.lead(start).over(Window.partitionBy(key).orderBy(start))
    ranges = changes.where(F.col(start).isNotNull()).withColumn("valid_to", until)
    days = F.sequence(F.to_date(start), F.coalesce(F.to_date("valid_to"), last))
    return ranges.withColumn("valid_day", F.explode(days)), last


def join_valid(rows: DataFrame, changes: DataFrame, key: str, at: Column, start: str) -> DataFrame:
    """Left join of rows with the entry of ``changes`` that is valid for their ``key`` at the time ``at``.

    Rows meet only the entries of their own day, however many there are in all. Adds the
    columns of ``changes`` but ``key``; they are NULL where nothing is valid. Of entries
    with the same key and start, one counts.
    """
    ranges, last = valid_days(changes.dropDuplicates([key, start]), key, start)
    found = ranges.withColumnRenamed(key, "__key")
    timed = rows.withColumns({"__at": at, "__day": F.least(F.to_date(at), last)})
    valid = (F.col("__at") >= F.col(start)) & (F.col("valid_to").isNull() | (F.col("__at") < F.col("valid_to")))
    joined = timed.join(found, (timed[key] == found["__key"]) & (F.col("__day") == F.col("valid_day")) & valid, "left")
    return joined.drop("__key", "__at", "__day", "valid_day", "valid_to")
