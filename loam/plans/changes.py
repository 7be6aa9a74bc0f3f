"""Keyed-store jobs over the ``row_changes`` log: replay, batches, expiry and dumps.

The store is the replay of the log; a batch job splits the log at a cutoff,
treats the earlier part as the current store and the later changes of one
kind as the incoming batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.times import as_timestamp
from loam.operators import changes as ch
from loam.session import fresh_path
from loam.sources.tables import read_table

BATCH_CUTOFF = dt.datetime(2024, 2, 1)
NEXT_CUTOFF = dt.datetime(2024, 3, 1)
EXPIRY_AS_OF = dt.datetime(2024, 3, 31)
RETENTION_DAYS = 30


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "row_changes")


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed store after replaying the whole change log: one row per live key."""
    return ch.replay_changes(_log(spark, folder))


def write_snapshot(store: DataFrame, path: str) -> DataFrame:
    """Write the store as a snapshot table at a new path and return it read back."""
    store.write.mode("errorifexists").parquet(path)
    return store.sparkSession.read.schema(store.schema).parquet(path)


APPLY_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT change_id, id, lower(trim(op)) AS op, name, ts FROM row_changes),
life AS (SELECT id, arg_max(op, (ts, change_id)) AS last_life FROM c WHERE op IN ('insert', 'delete') GROUP BY id),
w AS (SELECT id, arg_max_null(name, (ts, change_id)) AS name, arg_max(ts, (ts, change_id)) AS ts
      FROM c WHERE op IN ('insert', 'update') GROUP BY id)
SELECT w.id, w.name, w.ts FROM w JOIN life ON w.id = life.id WHERE life.last_life = 'insert'
"""


def _split(spark: SparkSession, folder: str, kind: str, cutoff=BATCH_CUTOFF) -> tuple[DataFrame, DataFrame]:
    log = _log(spark, folder)
    t = as_timestamp(cutoff)
    store = ch.replay_changes(log.filter(F.col("ts") < t))
    batch = ch.batch_of(log.filter(F.col("ts") >= t), kind)
    return store, batch


def insert_new_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per insert of the batch: accepted unless its key is live or inserted earlier in the batch."""
    store, batch = _split(spark, folder, "insert")
    return ch.insert_outcomes(store, batch).select("change_id", "id", "accepted")


def update_existing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per update of the batch: whether its key is live in the store (so it changed a record)."""
    store, batch = _split(spark, folder, "update")
    return ch.key_outcomes(store, batch, "updated").select("change_id", "id", "updated")


def delete_by_key_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per delete of the batch: whether its key existed in the store."""
    store, batch = _split(spark, folder, "delete")
    return ch.key_outcomes(store, batch, "existed").select("change_id", "id", "existed")


def run_batch_changes(spark: SparkSession, folder: str, out_dir: str) -> dict[str, int]:
    """Apply the insert, update and delete batches to the store, each written as a new snapshot."""
    counts = {}
    store, inserts = _split(spark, folder, "insert")
    counts["inserted"] = write_snapshot(ch.apply_inserts(store, ch.insert_outcomes(store, inserts)),
                                        f"{out_dir}/after_inserts").count()
    store, updates = _split(spark, folder, "update")
    counts["updated"] = write_snapshot(ch.apply_updates(store, updates), f"{out_dir}/after_updates").count()
    store, deletes = _split(spark, folder, "delete")
    counts["deleted"] = write_snapshot(ch.apply_deletes(store, deletes), f"{out_dir}/after_deletes").count()
    return counts


_STORE_SQL = """
c AS (SELECT DISTINCT change_id, id, lower(trim(op)) AS op, name, ts FROM row_changes),
old AS (SELECT * FROM c WHERE ts < TIMESTAMPTZ '2024-02-01 00:00:00+00'),
life AS (SELECT id, arg_max(op, (ts, change_id)) AS last_life FROM old WHERE op IN ('insert', 'delete') GROUP BY id),
store AS (SELECT id FROM life WHERE last_life = 'insert'),
batch AS (SELECT * FROM c WHERE ts >= TIMESTAMPTZ '2024-02-01 00:00:00+00')
"""

INSERT_NEW_CHANGES_SQL = f"""
WITH {_STORE_SQL},
ins AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, change_id) AS rn FROM batch WHERE op = 'insert')
SELECT change_id, id, rn = 1 AND id NOT IN (SELECT id FROM store) AS accepted FROM ins
"""

UPDATE_EXISTING_CHANGES_SQL = f"""
WITH {_STORE_SQL}
SELECT change_id, id, id IN (SELECT id FROM store) AS updated FROM batch WHERE op = 'update'
"""

DELETE_BY_KEY_CHANGES_SQL = f"""
WITH {_STORE_SQL}
SELECT change_id, id, id IN (SELECT id FROM store) AS existed FROM batch WHERE op = 'delete'
"""


def expire_old_changes(spark: SparkSession, folder: str, as_of=EXPIRY_AS_OF, days: int = RETENTION_DAYS) -> DataFrame:
    """Change-log rows inside the retention window (at or after as_of minus ``days``)."""
    cutoff = as_timestamp(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return ch.expire_before(_log(spark, folder), "ts", cutoff)


EXPIRE_OLD_CHANGES_SQL = "SELECT * FROM row_changes WHERE ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00'"


def write_by_day(df: DataFrame, time: str, path: str) -> None:
    """Store a log partitioned by UTC day, so expiry can skip or drop whole days."""
    df.withColumn("day", F.to_date(F.col(time))).write.mode("errorifexists").partitionBy("day").parquet(path)


def expire_stored_log(spark: SparkSession, path: str, new_path: str, time: str, as_of=EXPIRY_AS_OF,
                      days: int = RETENTION_DAYS) -> DataFrame:
    """Rewrite a day-partitioned log without expired rows.

    The cutoff is applied on the partition column first, so whole expired
    days are pruned from the scan; only the boundary day is filtered row by
    row. The result goes to a new path, never over the input.
    """
    cutoff = as_timestamp(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    stored = spark.read.parquet(path)
    kept = stored.filter(F.col("day") >= F.to_date(cutoff)).filter(F.col(time) >= cutoff)
    kept.write.mode("errorifexists").partitionBy("day").parquet(new_path)
    return spark.read.parquet(new_path)


def keyed_rows_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Each live row of the store as 'id | name | epoch millis'."""
    store = ch.replay_changes(_log(spark, folder))
    line = F.concat_ws(
        " | ", F.col("id"), F.coalesce(F.col("name"), F.lit("null")), F.unix_millis(F.col("ts")).cast("string")
    )
    return store.select(line.alias("line"))


KEYED_ROWS_DUMP_SQL = f"""
WITH s AS ({APPLY_CHANGES_SQL})
SELECT id || ' | ' || coalesce(name, 'null') || ' | ' || CAST(epoch_us(ts) // 1000 AS VARCHAR) AS line FROM s
"""


def snapshot_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the log and write the state as a snapshot table at a fresh path."""
    return write_snapshot(apply_changes(spark, folder), fresh_path(spark, "keyed-store"))


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version each stored record has had, to read the store as of any past time."""
    return ch.record_versions(_log(spark, folder))


RECORD_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT change_id, id, lower(trim(op)) AS op, name, ts FROM row_changes),
l AS (SELECT *, coalesce(last_value(CASE WHEN op IN ('insert', 'delete') THEN op END IGNORE NULLS)
                OVER (PARTITION BY id ORDER BY ts, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 'insert', false) AS live FROM c),
e AS (SELECT *, op <> 'delete' AS starts FROM l WHERE op = 'insert' OR (live AND op IN ('update', 'delete'))),
v AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY id ORDER BY ts, change_id) AS version,
             lead(ts) OVER (PARTITION BY id ORDER BY ts, change_id) AS valid_to FROM e)
SELECT id, CAST(version AS BIGINT) AS version, name, ts AS valid_from, valid_to FROM v WHERE starts
"""


def snapshot_changes(spark: SparkSession, folder: str, old=BATCH_CUTOFF, new=NEXT_CUTOFF) -> DataFrame:
    """The changes between the store's snapshots of two times, derived from the snapshots alone."""
    snapshots = [write_snapshot(ch.replay_changes(_log(spark, folder).where(F.col("ts") < as_timestamp(t))), fresh_path(spark, "snapshot")) for t in (old, new)]
    return ch.compare_snapshots(*snapshots, "id")


def _snapshot_sql(before: str) -> str:
    return APPLY_CHANGES_SQL.replace("FROM row_changes)", f"FROM row_changes WHERE ts < TIMESTAMPTZ '{before} 00:00:00+00')")


SNAPSHOT_CHANGES_SQL = f"""
WITH o AS ({_snapshot_sql('2024-02-01')}), n AS ({_snapshot_sql('2024-03-01')}),
d AS (SELECT coalesce(n.id, o.id) AS id, CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS op, n.name, n.ts,
             list_filter([CASE WHEN n.name IS DISTINCT FROM o.name THEN 'name' END, CASE WHEN n.ts IS DISTINCT FROM o.ts THEN 'ts' END],
                         lambda x: x IS NOT NULL) AS changed
      FROM n FULL JOIN o ON n.id = o.id)
SELECT id, op, name, ts, CASE WHEN op = 'update' THEN changed END AS changed FROM d WHERE len(changed) > 0 OR op <> 'update'
"""
