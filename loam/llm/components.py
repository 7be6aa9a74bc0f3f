"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.llm.corpus import written


def _state(links: DataFrame) -> tuple:
    """A digest of the links that doesn't depend on their order."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of the links (``a``, ``b``).

    Alternates two steps until nothing changes: hang each node's larger neighbours on
    its smallest one, then its smaller neighbours and itself. Every step is a minimum
    per node and a join, links never grow in number, and long chains shorten by a
    constant factor per round. Links may repeat and run in either direction.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        pairs = _both_ways(links)
        lowest = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        links = pairs.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        hung = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b")))
        links = written(hung.where("a != b").distinct(), "links")
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
