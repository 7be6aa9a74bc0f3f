"""Window operators: running totals and positions within a key's history.

A plain ``Window.partitionBy(key)`` puts every row of one key into one task,
so a key holding a third of the table would hold a third of the work. The
operators here avoid that: daily running maxima are computed from per-day
partial sums, and positions are numbered over a range-partitioned sort that
splits a hot key across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loam.session import partitions_for, shared_dir


def running_sum(df: DataFrame, key: str, order: str, value: str, out: str = "running_sum") -> DataFrame:
    """Cumulative sum of ``value`` per ``key`` in ``order``, NULL order values first.

    The frame is the default RANGE frame, so rows tied on ``order`` share one
    total. This is the direct form; it keeps each key in one task, so use
    :func:`daily_running_peak` when only per-day maxima are needed over
    skewed keys.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_first())
    return df.withColumn(out, F.sum(value).over(w))


def daily_running_peak(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Per (key, UTC day): row count, value total and the highest running total.

    Values must be positive, so a key's running total only grows and its peak
    within a day is the total of all its rows up to the end of that day,
    including rows without a time, which sort first. The rows are first
    reduced to one per (key, day) with map-side partial aggregation, so a hot
    key costs no more than a quiet one; the cumulative window then runs over
    at most one row per day and key. Rows without a time are counted in the
    peaks but get no day row of their own.
    """
    per_day = (
        df.withColumn("day", F.to_date(F.col(time)))
        .groupBy(key, "day")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("total"))
    )
    w = (
        Window.partitionBy(key)
        .orderBy(F.col("day").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_day.withColumn("peak", F.sum("total").over(w)).filter(F.col("day").isNotNull())


def positions_within(
    df: DataFrame,
    key: str,
    order: Column,
    out: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Number each key's rows 1, 2, 3 ... in ``order`` (NULLs first), ties in any order.

    The rows are range-partitioned on (key, order, row id), which lets Spark
    split a hot key over several tasks, and sorted within each partition.
    There, ``monotonically_increasing_id`` grows by one per row, so a row's
    position inside its (partition, key) run is its id minus the run's first
    id. The runs' sizes, one row per (partition, key), give each run the count
    of the same key's rows in earlier partitions. That small table is joined
    back; adaptive execution broadcasts it when its measured size allows.

    The numbered rows are checkpointed to the shared checkpoint folder first:
    the run sizes and the rows must come from one and the same range split,
    and a reliable checkpoint also survives the loss of an executor. ``key``
    must not be NULL.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or partitions_for(df)
    sort_key = F.col("__order").asc_nulls_first()
    ranged = (
        df.withColumn("__order", order)
        .withColumn("__rowid", F.monotonically_increasing_id())
        .repartitionByRange(n, F.col(key).asc_nulls_first(), sort_key, F.col("__rowid"))
        .sortWithinPartitions(F.col(key).asc_nulls_first(), sort_key, F.col("__rowid"))
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    runs = ranged.groupBy("__part", key).agg(
        F.count(F.lit(1)).alias("__rows"), F.min("__seq").alias("__first")
    )
    before = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__offset", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
    return (
        ranged.join(runs.select("__part", key, "__first", "__offset"), ["__part", key], "inner")
        .withColumn(out, (F.col("__offset") + F.col("__seq") - F.col("__first") + 1))
        .drop("__order", "__rowid", "__part", "__seq", "__first", "__offset")
    )


def neighbours_bucketed(df: DataFrame, key: list[str], time: str, carry: list[str], bucket_seconds: int,
                        tiebreak: list[str] | None = None) -> DataFrame:
    """Adds the previous and next row of the same key in time order, without a per-key window.

    Adds ``ts_us`` (the row's time in microseconds), ``prev_us``/``next_us``
    and ``prev_<c>``/``next_<c>`` for each carried column. Rows are ranked
    within (key, time bucket), so a window never holds more than one bucket of
    one key, however large the key. The first and last row of each bucket get
    their outside neighbours from a per-bucket table of edge rows (one row per
    key and bucket), whose own window runs over buckets, not rows.
    """
    order = [F.col(time)] + [F.col(c) for c in (tiebreak or [])]
    t_us = F.unix_micros(F.col(time))
    b = F.floor(t_us / F.lit(float(bucket_seconds) * 1_000_000)).cast("long")
    inner_w = Window.partitionBy(*key, "__b").orderBy(*order)
    inner = df.withColumn("ts_us", t_us).withColumn("__b", b)
    inner = inner.withColumn("prev_us", F.lag("ts_us").over(inner_w)).withColumn("next_us", F.lead("ts_us").over(inner_w))
    for c in carry:
        inner = inner.withColumn(f"prev_{c}", F.lag(c).over(inner_w)).withColumn(f"next_{c}", F.lead(c).over(inner_w))
    point = F.struct(F.col("ts_us").alias("t"), *[F.col(c).alias(c) for c in (tiebreak or [])],
                     *[F.col(c).alias(f"v_{c}") for c in carry])
    edges = inner.groupBy(*key, "__b").agg(F.min(point).alias("__first"), F.max(point).alias("__last"))
    ew = Window.partitionBy(*key).orderBy("__b")
    edges = edges.select(*key, "__b", F.lag("__last").over(ew).alias("__before"),
                         F.lead("__first").over(ew).alias("__after"))
    joined = inner.join(edges, [*key, "__b"], "left")
    first_in_bucket = F.col("prev_us").isNull()
    last_in_bucket = F.col("next_us").isNull()
    cols = [F.col(c) for c in df.columns] + [
        F.col("ts_us"),
        F.when(first_in_bucket, F.col("__before.t")).otherwise(F.col("prev_us")).alias("prev_us"),
        F.when(last_in_bucket, F.col("__after.t")).otherwise(F.col("next_us")).alias("next_us"),
    ]
    for c in carry:
        cols.append(F.when(first_in_bucket, F.col(f"__before.v_{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}"))
        cols.append(F.when(last_in_bucket, F.col(f"__after.v_{c}")).otherwise(F.col(f"next_{c}")).alias(f"next_{c}"))
    return joined.select(*cols)


def neighbours_within(df: DataFrame, key: list[str], time: str, carry: list[str], reach_seconds: int,
                      tiebreak: list[str] | None = None, bucket_seconds: int = 3600) -> DataFrame:
    """Adds the previous and next row of the same key, found if at most ``reach_seconds`` away.

    Same columns as :func:`neighbours_bucketed`, but from one read of the input
    and one window: rows near the edge of a time bucket are also copied into
    the bucket beyond it, where they only serve as neighbours. A neighbour
    farther away may be missing.
    """
    bucket = lambda t: F.floor(t / F.lit(float(bucket_seconds) * 1_000_000)).cast("long")
    t, reach = F.col("ts_us"), reach_seconds * 1_000_000
    copies = df.withColumn("ts_us", F.unix_micros(F.col(time))).select("*", F.explode(F.sequence(bucket(t - reach), bucket(t + reach))).alias("__b"))
    w = Window.partitionBy(*key, "__b").orderBy(F.col(time), *[F.col(c) for c in (tiebreak or [])])
    found = {f"{side}_{name}": step(c).over(w) for c, name in [("ts_us", "us"), *[(c, c) for c in carry]]
             for side, step in [("prev", F.lag), ("next", F.lead)]}
    return copies.withColumns(found).where(F.col("__b") == bucket(t)).drop("__b")
