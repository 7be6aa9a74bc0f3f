"""Lengths of chains in tables whose rows name their parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.session import fresh_path


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_path(df.sparkSession, "chains")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def chain_lengths(nodes: DataFrame, group: str, node: str, parent: str) -> DataFrame:
    """How many nodes lie between each node and the start of its chain, both included.

    ``nodes`` has one row per ``group`` and ``node``; a ``parent`` is looked up within the
    group. Adds ``has_parent`` and ``length``, which is NULL for nodes on or below a loop.
    In each round a node skips to the one that its current ancestor has reached, so that
    a chain of a million nodes takes twenty rounds.
    """
    parents = nodes.select(group, F.col(node).alias(parent), F.lit(True).alias("has_parent"))
    known = nodes.where(F.col(parent).isNotNull()).join(parents, [group, parent], "left")
    linked = known.unionByName(nodes.where(F.col(parent).isNull()).withColumn("has_parent", F.lit(False))).fillna(False, "has_parent")
    linked = _stored(linked)
    state = linked.select(group, node, F.when(F.col("has_parent"), F.col(parent)).alias("__up"), F.lit(1).cast("long").alias("length"))
    open_before, still_open = None, state.where("__up IS NOT NULL").count()
    # If a round ends no chain, none is left: a longer one would have had a node that ended now.
    while still_open and still_open != open_before:
        reached = state.select(group, F.col(node).alias("__up"), F.col("__up").alias("__next"), F.col("length").alias("__more"))
        moved = state.where("__up IS NOT NULL").join(reached, [group, "__up"])
        moved = moved.select(group, node, F.col("__next").alias("__up"), (F.col("length") + F.col("__more")).alias("length"))
        state = _stored(state.where("__up IS NULL").unionByName(moved))
        open_before, still_open = still_open, state.where("__up IS NOT NULL").count()
    return linked.join(state.select(group, node, F.when(F.col("__up").isNull(), F.col("length")).alias("length")), [group, node])
