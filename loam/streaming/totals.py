"""Event totals whose state stays small however long the stream runs.

Each batch appends only what it adds to the totals, and the current totals are the
sums of these increments. Late events therefore always count, in whatever window
they belong to, and no window has to stay in the state store for them. The state
holds nothing but the positions of recent records, to recognise repeated deliveries;
a timer removes those of a window some time after the stream has passed it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from loam.operators.logs import parsed_objects
from loam.plans.events import event_fields
from loam.streaming.runner import batch_path, merge_batches, merged_rows, run_available

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
MINUTE_MS = 60_000

#: Parts into which the events of one window and action are split, so that a busy one is shared by several tasks.
SLICES = 8


class NewEvents(StatefulProcessor):
    """Per minute, action and slice, adds up the records of a batch that were not delivered before."""

    def __init__(self, patience_ms: int):
        self.patience_ms = patience_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", "positions array<bigint>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = set(self.seen.get()[0]) if self.seen.exists() else set()
        records = pd.concat(rows).drop_duplicates("position")
        records = records[~records["position"].isin(known)]
        self.seen.update(([*known, *records["position"].tolist()],))
        passed = max(int(key[0]) + MINUTE_MS, timerValues.getCurrentWatermarkInMs())
        self.handle.registerTimer(passed + self.patience_ms)
        if len(records):
            amounts = records["amount"].dropna()
            yield pd.DataFrame({"minute": [key[0]], "action": [key[1]], "events": [len(records)], "total_amount": [amounts.sum() if len(amounts) else None]})

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.seen.clear()
        return iter(())

    def close(self) -> None:
        pass


def event_increments(messages: DataFrame, disorder: str = "5 seconds", patience_minutes: int = 60) -> DataFrame:
    """What each batch adds to the events and amounts per minute (milliseconds since 1970) and action.

    A repeated delivery is recognised until ``patience_minutes`` after the stream has
    passed its window or, for late events, their first arrival.
    """
    events = parsed_objects(messages, "value", event_fields("value"), "e").where("e.event_time IS NOT NULL")
    timed = events.select("topic", "partition_id", "msg_offset", "e.action", "e.amount", "e.event_time").withWatermark("event_time", disorder)
    position = F.xxhash64("topic", "partition_id", "msg_offset")
    minute = F.unix_millis("event_time") - F.pmod(F.unix_millis("event_time"), F.lit(MINUTE_MS))
    # Without the time column itself, Spark keeps events that are behind the watermark.
    keyed = timed.select(minute.alias("minute"), "action", "amount", position.alias("position")).withColumn("slice", F.pmod("position", F.lit(SLICES)))
    return keyed.groupBy("minute", "action", "slice").transformWithStateInPandas(
        NewEvents(patience_minutes * MINUTE_MS), "minute long, action string, events long, total_amount double", "append", "eventTime")


def _added_up(increments: DataFrame) -> DataFrame:
    return increments.groupBy("minute", "action").agg(F.sum("events").alias("events"), F.sum("total_amount").alias("total_amount"), F.max("batch").alias("batch"))


def run_event_increments(messages: DataFrame, table: str, checkpoint: str, every: str | None = None,
                         merge_every: int = 20, patience_minutes: int = 60) -> StreamingQuery | None:
    """Append each batch's increments to a table, to be read with :func:`current_totals`.

    After every ``merge_every`` batches, the earlier ones are added up, if that is worth it.
    """
    spark = messages.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(table, batch_id))
        if batch_id % merge_every == merge_every - 1:
            merge_batches(batch.sparkSession, table, _added_up, before=batch_id)  # this one may still be written again

    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # timers need it; a query keeps the provider it started with
    try:
        return run_available(event_increments(messages, patience_minutes=patience_minutes), checkpoint, "append", batch=write, every=every)
    finally:
        spark.conf.set(PROVIDER, before)


def current_totals(spark: SparkSession, table: str) -> DataFrame:
    """Events and total amount per action and minute, as of the last batch."""
    return merged_rows(spark, table, _added_up).select(F.timestamp_millis("minute").alias("window_start"), "action", "events", "total_amount")
