"""Keyed table changes: replay a change log, apply insert/update/delete batches, expire, cascade.

A keyed store is a snapshot table plus a table of change requests; each
operator returns the next snapshot (or a per-request outcome) as a join or
an aggregate, never as a per-key loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loam.functions.text import strip_blanks


def normalized_op(c="op") -> Column:
    """Change kind, trimmed and lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(strip_blanks(col))


def replay_changes(changes: DataFrame, key: str = "id", value: str = "name", time: str = "ts",
                   seq: str = "change_id") -> DataFrame:
    """Final state after replaying a change log per key in (time, seq) order.

    insert makes a key live with its value (replacing a live one), update
    changes the value of a live key only, delete removes the key. Hence a key
    is live exactly when its last insert-or-delete is an insert, and then its
    value and time are those of its last insert-or-update (which comes at or
    after that insert, with no delete in between). Both are ``max_by``
    aggregates, so the replay is a partially aggregated group-by: repeated
    deliveries of a change cannot change it and a busy key costs no more
    than a quiet one. Returns (key, value, time) per live key.
    """
    op = normalized_op("op")
    order = F.struct(F.col(time), F.col(seq))
    life = F.when(op.isin("insert", "delete"), order)
    write = F.when(op.isin("insert", "update"), order)
    state = changes.groupBy(key).agg(
        F.max_by(op, life).alias("__last_life"),
        F.max_by(F.struct(F.col(value).alias("v"), F.col(time).alias("t")), write).alias("__last_write"),
    )
    return state.filter(F.col("__last_life") == "insert").select(
        key, F.col("__last_write.v").alias(value), F.col("__last_write.t").alias(time)
    )


def batch_of(changes: DataFrame, kind: str, seq: str = "change_id") -> DataFrame:
    """The changes of one kind, each change id once."""
    return changes.filter(normalized_op("op") == kind).dropDuplicates([seq])


def insert_outcomes(store: DataFrame, inserts: DataFrame, key: str = "id", time: str = "ts",
                    seq: str = "change_id") -> DataFrame:
    """Per insert: accepted when its key is not live and no earlier insert of the batch has it.

    The first insert per key is found with a partially aggregated ``min``
    over (time, seq), then joined back, so a key with many inserts is never
    gathered into one window.
    """
    first = inserts.groupBy(key).agg(F.min(F.struct(F.col(time), F.col(seq))).alias("__first"))
    live = store.select(key).distinct().withColumn("__live", F.lit(True))
    out = inserts.join(first, key, "left").join(live, key, "left")
    accepted = (F.struct(F.col(time), F.col(seq)) == F.col("__first")) & F.col("__live").isNull()
    return out.withColumn("accepted", accepted).drop("__first", "__live")


def key_outcomes(store: DataFrame, batch: DataFrame, flag: str, key: str = "id") -> DataFrame:
    """Per request: ``flag`` is whether its key is live in the store (a left join on distinct keys)."""
    live = store.select(key).distinct().withColumn(flag, F.lit(True))
    return batch.join(live, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def apply_inserts(store: DataFrame, outcomes: DataFrame, key: str = "id", value: str = "name",
                  time: str = "ts") -> DataFrame:
    """The store with the accepted inserts appended."""
    added = outcomes.filter("accepted").select(key, value, time)
    return store.select(key, value, time).unionByName(added)


def apply_updates(store: DataFrame, updates: DataFrame, key: str = "id", value: str = "name",
                  time: str = "ts", seq: str = "change_id") -> DataFrame:
    """The store with each live key's last update (by time, seq) applied; other keys unchanged."""
    last = updates.groupBy(key).agg(
        F.max_by(F.struct(F.col(value).alias("v"), F.col(time).alias("t")), F.struct(F.col(time), F.col(seq)))
        .alias("__u")
    )
    joined = store.join(last, key, "left")
    return joined.select(
        key,
        F.when(F.col("__u").isNotNull(), F.col("__u.v")).otherwise(F.col(value)).alias(value),
        F.when(F.col("__u").isNotNull(), F.col("__u.t")).otherwise(F.col(time)).alias(time),
    )


def apply_deletes(store: DataFrame, deletes: DataFrame, key: str = "id") -> DataFrame:
    """The store without the deleted keys (an anti join)."""
    return store.join(deletes.select(key).distinct(), key, "left_anti")


def expire_before(df: DataFrame, time: str, cutoff: Column) -> DataFrame:
    """Rows with ``time`` at or after the cutoff; NULL times are expired too."""
    return df.filter(F.col(time) >= cutoff)


def cascade_delete(parents: list[tuple[str, DataFrame, str]], links: list[tuple[str, DataFrame, str, str, str]],
                   doomed: DataFrame, root_key: str) -> dict[str, DataFrame]:
    """Delete parents and, level by level, their descendants; returns each table with a ``deleted`` flag.

    ``parents`` is [(table name, table, key column)] for the root table;
    ``links`` is [(table name, table, foreign key, parent table name, parent key)]
    in dependency order. ``doomed`` holds the root keys to delete (column
    ``root_key``). Each table is left-joined once to the distinct deleted keys
    of its parent level; rows with a NULL key never match, so they are kept.
    Kept rows are ``filter(~deleted)``, removed rows ``filter(deleted)``.
    """
    out: dict[str, DataFrame] = {}
    for name, table, key in parents:
        keys = doomed.select(F.col(root_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
        out[name] = _flag(table, keys, key)
    for name, table, fk, parent, pk in links:
        keys = out[parent].filter("deleted").select(F.col(pk).alias(fk)).filter(F.col(fk).isNotNull()).distinct()
        out[name] = _flag(table, keys, fk)
    return out


def _flag(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    # Rows without a key can never match; they bypass the join instead of all hashing to one task.
    marked = keys.withColumn("__hit", F.lit(True))
    keyed = table.filter(F.col(key).isNotNull()).join(marked, key, "left")
    flagged = keyed.select(*table.columns, F.coalesce(F.col("__hit"), F.lit(False)).alias("deleted"))
    unkeyed = table.filter(F.col(key).isNull()).select(*table.columns, F.lit(False).alias("deleted"))
    return flagged.unionByName(unkeyed)


def record_versions(changes: DataFrame, key: str = "id", value: str = "name", time: str = "ts", seq: str = "change_id") -> DataFrame:
    """Every version of each record with the period in which it was valid, ``valid_to`` NULL for current ones.

    Replays the log per key in (time, seq) order by the rules of :func:`replay_changes`:
    inserts, and updates of live keys, start a version; the next version or a delete ends it.
    Changes of one key stream through a single window order, and none is held in memory.
    """
    in_order = Window.partitionBy(key).orderBy(time, seq)
    log = changes.dropDuplicates([seq]).withColumn("op", normalized_op("op"))
    life = F.last(F.when(F.col("op").isin("insert", "delete"), F.col("op")), ignorenulls=True)
    before = life.over(in_order.rowsBetween(Window.unboundedPreceding, -1)).eqNullSafe("insert")
    starts = (F.col("op") == "insert") | ((F.col("op") == "update") & before)
    events = log.withColumns({"__starts": starts, "__ends": (F.col("op") == "delete") & before}).where("__starts OR __ends")
    versions = events.withColumns({"version": F.count_if("__starts").over(in_order), "valid_to": F.lead(time).over(in_order)})
    return versions.where("__starts").select(key, "version", value, F.col(time).alias("valid_from"), "valid_to")


def compare_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The inserts, updates and deletes that turn one snapshot of a keyed table into another.

    Both snapshots have the same columns and one row per key. Returns the key, ``op``, the
    new values (NULL for a delete), and ``changed``, the names of the columns that an update
    changes. One aggregate by key pairs the rows, so that a NULL key is compared too.
    """
    columns = [c for c in new.columns if c != key]
    row = F.struct(*columns)
    sides = old.select(key, row.alias("old"), F.lit(None).cast(new.select(row).schema[0].dataType).alias("new")).unionByName(
        new.select(key, F.lit(None).cast(old.select(row).schema[0].dataType).alias("old"), row.alias("new")))
    pairs = sides.groupBy(key).agg(*[F.first(c, ignorenulls=True).alias(c) for c in ["old", "new"]])
    differ = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    op = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    found = pairs.select(key, op.alias("op"), *[F.col(f"new.{c}").alias(c) for c in columns], F.when(op == "update", differ).alias("changed"))
    return found.where("op <> 'update' OR size(changed) > 0")
