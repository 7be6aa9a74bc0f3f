"""Session settings and shared-folder helpers.

Every job in the library runs on a session it is given. The helpers here pin
the few settings whose defaults would change results (the session time zone)
and hand out fresh folders for written intermediate tables, streaming
checkpoints and job outputs under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"

#: All tables store instants in UTC, and every day, minute and window boundary is a UTC
#: boundary. Of a key that a JSON object repeats, the last value counts, at every level.
PINNED = {"spark.sql.session.timeZone": UTC, "spark.sql.variant.allowDuplicateKeys": "true"}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the settings on which results depend: the time zone, and how repeated JSON keys are read."""
    for name, value in PINNED.items():
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` (or the checkpoint folder already
    set on the context). Only when neither is set, as in a local session, a
    fresh folder is created and registered so later calls agree.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not path and context is not None:
        path = context.getCheckpointDir()
    if not path and context is not None and not context.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    if not path:
        path = tempfile.mkdtemp(prefix="loam-")
        spark.conf.set("spark.checkpoint.dir", path)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run's output."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so remote stores work too."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def require_path(spark: SparkSession, path: str) -> None:
    """Fail when a written destination is missing."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"expected output is missing: {path}")


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a dataset folder."""
    return os.path.join(folder, f"{name}.parquet")


TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def partitions_for(df, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """A partition count that gives about ``target_bytes`` per partition.

    The size is the optimizer's estimate for the plan (file sizes for a
    scan), and the count never falls below the session's shuffle partitions,
    so small inputs keep the configured parallelism and large ones are not
    squeezed into a fixed number of huge partitions.
    """
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return floor
    return max(floor, -(-size // target_bytes))


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the files under a folder (a metadata call to the file system)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(jpath).getLength())


def scale_settings(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, expansion: float = 3.0) -> dict[str, str]:
    """Settings that keep scan and shuffle partitions near ``target_bytes`` for an input size.

    Compressed Parquet grows when decoded, so the shuffle partition count
    allows for ``expansion``; adaptive execution then coalesces small
    partitions and splits skewed ones at run time.
    """
    partitions = max(200, -(-int(input_bytes * expansion) // target_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": UTC,
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set session options (runtime SQL settings only)."""
    for key, value in settings.items():
        spark.conf.set(key, value)
