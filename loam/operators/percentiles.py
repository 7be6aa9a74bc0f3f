"""Exact percentiles of groups, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Per group, the smallest value that at least so many percent of the group's values do not exceed.

    ``percents`` maps result columns to percentages. Values are first counted by their whole
    part; running totals of these counts show which whole part holds each percentile, and
    only the values in those are put in order. Values must be numbers; NULLs are left out.
    """
    slotted = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("__value"), F.floor(value).alias("__slot"))
    group = Window.partitionBy(*keys)
    slots = slotted.groupBy(*keys, "__slot").agg(F.count("*").alias("__n"))
    placed = slots.withColumns({"__upto": F.sum("__n").over(group.orderBy("__slot")), "__all": F.sum("__n").over(group)})
    before = F.col("__upto") - F.col("__n")
    held = [F.when((F.col("__upto") * 100 >= F.col("__all") * p) & (before * 100 < F.col("__all") * p), F.lit(p)) for p in set(percents.values())]
    wanted = placed.select(*keys, "__slot", "__all", before.alias("__before"), F.explode(F.array_compact(F.array(*held))).alias("__percent"))
    counts = slotted.groupBy(*keys, "__slot", "__value").agg(F.count("*").alias("__n")).join(wanted, [*keys, "__slot"])
    upto = F.col("__before") + F.sum("__n").over(Window.partitionBy(*keys, "__percent").orderBy("__value"))
    reached = counts.withColumn("__reached", upto * 100 >= F.col("__all") * F.col("__percent")).where("__reached")
    return reached.groupBy(*keys).agg(*[F.min(F.when(F.col("__percent") == p, F.col("__value"))).alias(name) for name, p in percents.items()])
