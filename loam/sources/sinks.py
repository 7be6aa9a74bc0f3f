"""Sinks: Parquet, CSV, JSON lines and text, plus layouts that help later scans.

Every writer takes the destination as an argument and never writes over the
table it reads. Writers refuse an existing destination unless the caller
asks for another mode (``overwrite`` replaces what is there, ``append`` adds).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loam.session import partitions_for, require_path


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    files: int | None = None,
    compression: str | None = None,
) -> None:
    """Write Parquet, optionally in ``files`` files, partitioned or compressed."""
    if files:
        df = df.repartition(files)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def write_files(df: DataFrame, path: str, fmt: str, files: int | None = None, mode: str = "errorifexists") -> int:
    """Write in a named format, in a set number of files, then verify and count.

    The row count comes from an ``Observation`` filled while the data is
    written, so the report needs no second pass over the output.
    """
    obs = Observation("written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if files:
        observed = observed.repartition(files)
    writer = observed.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    require_path(df.sparkSession, path)
    return int(obs.get["rows"])


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Header CSV; one file only when asked, since that funnels all rows through one task."""
    if single_file:
        df = df.coalesce(1)
    df.write.mode(mode).option("header", True).csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON lines, one object per row, NULL fields left out."""
    df.write.mode(mode).json(path)


def write_text_lines(df: DataFrame, line: Column, path: str, mode: str = "errorifexists") -> None:
    """One text line per row from a string expression."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_sharded(df: DataFrame, key: str, path: str, shards: int = 100, mode: str = "errorifexists",
                  spread_per_shard: int = 8) -> DataFrame:
    """Spread rows over ``shards`` folders by a hash of ``key``; return the table with ``shard``.

    The shard is ``pmod(xxhash64(key), shards)``: a fixed function of the key
    alone, so every row of a key lands in one folder on every run. Rows are
    spread over (shard, spread) before writing, so a key with a great many
    copies is written by several tasks instead of one.
    """
    out = df.withColumn("shard", F.pmod(F.xxhash64(F.col(key)), F.lit(shards)).cast("int"))
    spread = F.pmod(F.monotonically_increasing_id(), F.lit(spread_per_shard))
    out.repartition(partitions_for(df), F.col("shard"), spread).write.mode(mode).partitionBy("shard").parquet(path)
    return out


def write_clustered(df: DataFrame, cols: list[str], path: str, files: int | None = None,
                    mode: str = "errorifexists") -> None:
    """Sorted layout: files cover disjoint ranges of the first column, each sorted by ``cols``.

    Parquet keeps min/max statistics per file and row group, so a scan
    filtered on these columns skips everything outside its range. Disjoint
    ranges mean all rows of one first-column value share a file, so a very
    frequent value makes one large file.
    """
    n = files or partitions_for(df)
    order = [F.col(c).asc_nulls_first() for c in cols]
    (
        df.repartitionByRange(n, order[0])
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .parquet(path)
    )
