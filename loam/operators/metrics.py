"""Time-series operators over scraped samples ``(metric, labels, ts, value)``.

Series are a metric name plus its set of label pairs. Evaluation happens on a
fixed grid of steps; a step ``t`` looks back over ``(t - range, t]``.

Sliding ranges are computed without per-step scans: every sample (or
consecutive pair of samples) covers a contiguous run of steps, found with
``lag``/``lead`` over the series, and is exploded onto exactly those steps.
Range functions then reduce with ordinary partially aggregated group-bys.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loam.functions.times import as_timestamp
from loam.operators.windows import neighbours_bucketed, neighbours_within

MICROS = 1_000_000


@dataclass(frozen=True)
class Grid:
    """Evaluation steps ``start, start + step, ...`` up to ``end`` inclusive (UTC)."""

    start: dt.datetime
    end: dt.datetime
    step_seconds: int

    @property
    def start_us(self) -> int:
        return int(self.start.replace(tzinfo=dt.timezone.utc).timestamp()) * MICROS

    @property
    def step_us(self) -> int:
        return self.step_seconds * MICROS

    @property
    def last_index(self) -> int:
        return int((self.end - self.start).total_seconds()) // self.step_seconds

    def sees(self, range_seconds: int) -> Column:
        """Whether any step that looks back ``range_seconds`` can see a sample, by its ``ts``."""
        return (F.col("ts") > as_timestamp(self.start - dt.timedelta(seconds=range_seconds))) & (F.col("ts") <= as_timestamp(self.end))

    def step_at(self, k: Column) -> Column:
        """Timestamp of step index ``k``."""
        return F.timestamp_micros(F.lit(self.start_us) + k.cast("long") * F.lit(self.step_us))

    def first_at_or_after(self, ts_us: Column) -> Column:
        """Index of the first step at or after an instant (microseconds)."""
        return F.ceil((ts_us - F.lit(self.start_us)) / F.lit(float(self.step_us))).cast("long")

    def indices(self, lo_us: Column, hi_us: Column) -> Column:
        """Step indices with lo <= t < hi, clipped to the grid (an empty array when none)."""
        lo = F.greatest(self.first_at_or_after(lo_us), F.lit(0))
        hi = F.least(self.first_at_or_after(hi_us) - 1, F.lit(self.last_index))
        return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def series_key(labels: Column) -> Column:
    """A canonical text key of a label set (map order does not matter)."""
    return F.to_json(F.array_sort(F.map_entries(labels)))


def distinct_samples(df: DataFrame) -> DataFrame:
    """Samples with identical repeats once (maps cannot be compared directly, so by label-set key)."""
    keyed = df.withColumn("__skey", series_key(F.col("labels")))
    return keyed.dropDuplicates(["metric", "__skey", "ts", "value"]).drop("__skey")


def samples(df: DataFrame, metrics: list[str] | None = None, where: Column | None = None) -> DataFrame:
    """Selected samples with NaN (stale markers) dropped and identical repeats once.

    Adds ``skey``, the label-set key that identifies a series within a metric.
    """
    out = df
    if metrics:
        out = out.filter(F.col("metric").isin(metrics))
    if where is not None:
        out = out.filter(where)
    out = out.filter(~F.isnan("value")).withColumn("skey", series_key(F.col("labels")))
    return out.dropDuplicates(["metric", "skey", "ts", "value"])


def with_neighbours(s: DataFrame, reach_seconds: int | None = None) -> DataFrame:
    """Adds the previous and next sample of the same series (by time) and microsecond times.

    With ``reach_seconds``, only neighbours that close are sure to be found,
    which takes a single window; without it, neighbours are found at any
    distance. Either way windows run over time buckets, never a whole series.
    """
    if "prev_us" in s.columns:
        return s
    if reach_seconds is None:
        out = neighbours_bucketed(s, ["metric", "skey"], "ts", ["value"], 300, tiebreak=["value"])
    else:
        out = neighbours_within(s, ["metric", "skey"], "ts", ["value"], reach_seconds, tiebreak=["value"])
    return out.drop("next_value")


def series_table(s: DataFrame, path: str, reach_seconds: int) -> DataFrame:
    """Write samples with their neighbours once, partitioned by metric, and read them back.

    ``reach_seconds`` is the longest range that will be evaluated over them.

    Jobs that evaluate many expressions over the same samples (alert rules)
    then share one scan, one series window and one shuffle; each expression
    reads only its metric's partition.
    """
    prepared = with_neighbours(s, reach_seconds)
    prepared.write.mode("errorifexists").partitionBy("metric").parquet(path)
    return s.sparkSession.read.schema(prepared.schema).parquet(path)


def instant(s: DataFrame, grid: Grid, lookback_seconds: int = 300) -> DataFrame:
    """The latest sample of each series at each step within the lookback.

    A sample is the latest at steps in [ts, min(next sample, ts + lookback)),
    so each sample is exploded onto those steps and no aggregation is needed.
    Returns metric, labels, skey, step, sample_ts, value.
    """
    n = with_neighbours(s, lookback_seconds)
    until = F.least(F.coalesce(F.col("next_us"), F.lit(2 ** 62)), F.col("ts_us") + lookback_seconds * MICROS)
    return n.select(
        "metric", "labels", "skey", F.col("ts").alias("sample_ts"), "value",
        F.explode(grid.indices(F.col("ts_us"), until)).alias("k"),
    ).select("metric", "labels", "skey", grid.step_at(F.col("k")).alias("step"), "sample_ts", "value")


def _pairs(s: DataFrame, range_seconds: int) -> DataFrame:
    n = with_neighbours(s, range_seconds)
    reset = F.col("value") < F.col("prev_value")
    return n.filter(F.col("prev_us").isNotNull()).withColumn(
        "delta", F.when(reset, F.col("value")).otherwise(F.col("value") - F.col("prev_value"))
    )


def range_pairs(s: DataFrame, grid: Grid, range_seconds: int = 300) -> DataFrame:
    """Consecutive sample pairs exploded onto the steps whose range holds both samples.

    Both are in (t - range, t] exactly for t in [ts, prev_ts + range).
    """
    p = _pairs(s, range_seconds)
    return p.select(
        "metric", "labels", "skey", "delta", "prev_us", "ts_us", "value", "prev_value",
        F.explode(grid.indices(F.col("ts_us"), F.col("prev_us") + range_seconds * MICROS)).alias("k"),
    )


def increase(s: DataFrame, grid: Grid, range_seconds: int = 300) -> DataFrame:
    """Reset-aware counter growth per series and step (a drop counts the new value in full).

    Also returns the first and last sample times in the range; steps with
    fewer than two samples have no row. No extrapolation to range edges.
    """
    p = range_pairs(s, grid, range_seconds)
    agg = p.groupBy("metric", "skey", "k").agg(
        F.first("labels").alias("labels"),
        F.sum("delta").alias("increase"),
        F.min("prev_us").alias("first_us"),
        F.max("ts_us").alias("last_us"),
    )
    return agg.select("metric", "labels", "skey", grid.step_at(F.col("k")).alias("step"), "increase",
                      "first_us", "last_us")


def rate(s: DataFrame, grid: Grid, range_seconds: int = 300) -> DataFrame:
    """Per-second growth: the increase divided by the seconds from first to last sample."""
    inc = increase(s, grid, range_seconds)
    secs = (F.col("last_us") - F.col("first_us")) / float(MICROS)
    return inc.withColumn("rate", F.try_divide(F.col("increase"), secs)).drop("first_us", "last_us")


def irate(s: DataFrame, grid: Grid, range_seconds: int = 300) -> DataFrame:
    """Per-second growth between the last two samples in each range (reset-aware).

    The pair (previous, last) is the last pair at steps in
    [ts, min(next sample, prev_ts + range)).
    """
    p = _pairs(s, range_seconds)
    until = F.least(F.coalesce(F.col("next_us"), F.lit(2 ** 62)), F.col("prev_us") + range_seconds * MICROS)
    secs = (F.col("ts_us") - F.col("prev_us")) / float(MICROS)
    return p.select(
        "metric", "labels", "skey", F.try_divide(F.col("delta"), secs).alias("irate"),
        F.explode(grid.indices(F.col("ts_us"), until)).alias("k"),
    ).select("metric", "labels", "skey", grid.step_at(F.col("k")).alias("step"), "irate")


def changes(s: DataFrame, grid: Grid, range_seconds: int = 300) -> DataFrame:
    """How often the value changed between consecutive samples in each range.

    Every step with at least one sample has a row (a single sample gives 0).
    """
    n = with_neighbours(s, range_seconds)
    present = n.select(
        "metric", "labels", "skey", F.lit(0).alias("changed"),
        F.explode(grid.indices(F.col("ts_us"), F.col("ts_us") + range_seconds * MICROS)).alias("k"),
    )
    pairs = range_pairs(n, grid, range_seconds).select(
        "metric", "labels", "skey", (F.col("value") != F.col("prev_value")).cast("int").alias("changed"), "k"
    )
    both = present.unionByName(pairs)
    agg = both.groupBy("metric", "skey", "k").agg(
        F.first("labels").alias("labels"), F.sum("changed").cast("long").alias("changes")
    )
    return agg.select("metric", "labels", "skey", grid.step_at(F.col("k")).alias("step"), "changes")


def by_labels(df: DataFrame, value: str, keep: list[str], how: str = "sum") -> DataFrame:
    """Aggregate a per-series value per step over the chosen labels (``sum``, ``avg``, ``count``).

    Returns step, labels (only the kept labels), the aggregate as ``value``
    and the number of series.
    """
    fn = {"sum": F.sum, "avg": F.avg, "count": F.count, "max": F.max, "min": F.min}[how]
    keys = [F.col("labels")[k].alias(f"__l{i}") for i, k in enumerate(keep)]
    grouped = df.groupBy("step", *keys).agg(fn(value).cast("double").alias("value"),
                                             F.count(F.lit(1)).alias("series"))
    if keep:
        labels = F.map_from_arrays(
            F.array(*[F.lit(k) for k in keep]), F.array(*[F.col(f"__l{i}") for i in range(len(keep))])
        )
        labels = F.map_filter(labels, lambda k, v: v.isNotNull())
    else:
        labels = F.create_map().cast("map<string,string>")
    return grouped.select("step", labels.alias("labels"), "value", "series")


def combine(left: DataFrame, right: DataFrame, lvalue: str, rvalue: str, op: str) -> DataFrame:
    """Arithmetic of two per-series values matched on step and identical label sets.

    Division by zero gives no row. Returns step, labels, skey, value.
    """
    a = left.select("step", "skey", "labels", F.col(lvalue).alias("__a"))
    b = right.select("step", "skey", F.col(rvalue).alias("__b"))
    j = a.join(b, ["step", "skey"], "inner")
    expr = {
        "/": F.try_divide(F.col("__a"), F.col("__b")),
        "+": F.col("__a") + F.col("__b"),
        "-": F.col("__a") - F.col("__b"),
        "*": F.col("__a") * F.col("__b"),
    }[op]
    return j.select("step", "labels", "skey", expr.alias("value")).filter(F.col("value").isNotNull())


def label_key(df: DataFrame) -> DataFrame:
    """Adds ``skey`` for a frame that has ``labels``."""
    return df.withColumn("skey", series_key(F.col("labels")))


def histogram_quantile(buckets: DataFrame, q: float, bound_col: str = "le", value_col: str = "value") -> DataFrame:
    """Quantile per step from cumulative buckets, interpolated linearly inside the bucket.

    ``buckets`` holds (step, le text, cumulative value). The first bucket whose
    value reaches ``q * total`` (total = the '+Inf' bucket) is chosen; the
    previous bound is 0 for the first bucket; the '+Inf' bucket yields the
    largest finite bound. No row when the total is 0 or missing. Each window
    holds one step's buckets only.
    """
    b = buckets.withColumn(
        "bound", F.when(F.col(bound_col) == "+Inf", F.lit(float("inf"))).otherwise(F.col(bound_col).try_cast("double"))
    ).filter(F.col("bound").isNotNull())
    w = Window.partitionBy("step").orderBy("bound")
    whole = Window.partitionBy("step")
    b = (
        b.withColumn("total", F.max(F.when(F.col("bound") == float("inf"), F.col(value_col))).over(whole))
        .withColumn("max_finite", F.max(F.when(F.col("bound") < float("inf"), F.col("bound"))).over(whole))
        .withColumn("prev_bound", F.coalesce(F.lag("bound").over(w), F.lit(0.0)))
        .withColumn("prev_value", F.coalesce(F.lag(value_col).over(w), F.lit(0.0)))
        .filter(F.col("total").isNotNull() & (F.col("total") > 0))
        .withColumn("target", F.col("total") * q)
        .filter(F.col(value_col) >= F.col("target"))
    )
    first = b.groupBy("step").agg(
        F.min_by(F.struct("bound", "prev_bound", "prev_value", value_col, "target", "max_finite"), F.col("bound"))
        .alias("c")
    )
    c = lambda name: F.col(f"c.{name}")
    value = F.when(c("bound") == float("inf"), c("max_finite")).otherwise(
        c("prev_bound") + (c("bound") - c("prev_bound"))
        * F.try_divide(c("target") - c("prev_value"), c(value_col) - c("prev_value"))
    )
    return first.select("step", value.alias("quantile"))


def alert_states(values: DataFrame, condition: Column, grid: Grid, hold_seconds: int, rule: str,
                 severity: str) -> DataFrame:
    """Pending and firing states of an alert condition per target and step.

    ``values`` holds (step, labels, value) per target. A run is a sequence of
    consecutive grid steps where the condition holds; a missing step or a
    false condition ends it. A step fires once its run started at least
    ``hold_seconds`` earlier, otherwise it is pending. Runs are numbered
    with the gaps-and-islands difference of step index and row number per
    target, a window whose size is bounded by the number of steps.
    """
    held = values.filter(F.coalesce(condition, F.lit(False))).withColumn("tkey", series_key(F.col("labels")))
    k = ((F.unix_micros("step") - F.lit(grid.start_us)) / F.lit(grid.step_us)).cast("long")
    held = held.withColumn("k", k)
    w = Window.partitionBy("tkey").orderBy("k")
    held = held.withColumn("run", F.col("k") - F.row_number().over(w))
    run_w = Window.partitionBy("tkey", "run")
    held = held.withColumn("run_start_k", F.min("k").over(run_w))
    firing = (F.col("k") - F.col("run_start_k")) * grid.step_seconds >= hold_seconds
    return held.select(
        F.lit(rule).alias("rule"), "labels", "step", "value",
        F.when(firing, "firing").otherwise("pending").alias("state"), F.lit(severity).alias("severity"),
    )
