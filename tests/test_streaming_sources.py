"""Streaming jobs, landed-file ingestion, JDBC and file manifests on small inputs built here."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from loam.operators.changes import replay_changes
from loam.sources import files as fs
from loam.sources.sinks import write_files
from loam.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def _messages(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["messages"])


def _land(df, path, parts):
    for i, part in enumerate(parts):
        df.filter(F.col("msg_offset").isin(part)).coalesce(1).write.parquet(f"{path}/f{i}")


def _chat(spark):
    # Made-up chat lines for the test: repeats, empty, blank and NULL values, a late record.
    rows = [
        ("chat-lines", 0, 0, None, "Hello  world ", T0),
        ("chat-lines", 0, 1, None, "hello World", T0 + dt.timedelta(seconds=12)),
        ("chat-lines", 0, 1, None, "hello World", T0 + dt.timedelta(seconds=12)),
        ("chat-lines", 0, 2, None, "", T0 + dt.timedelta(seconds=20)),
        ("chat-lines", 0, 3, None, "   ", T0 + dt.timedelta(seconds=25)),
        ("chat-lines", 0, 4, None, None, T0 + dt.timedelta(seconds=26)),
        ("chat-lines", 0, 5, None, "Straße café", T0 + dt.timedelta(seconds=40)),
        ("chat-lines", 0, 6, None, "late hello", T0 + dt.timedelta(seconds=5)),
    ]
    return _messages(spark, rows)


def test_csv_sources_and_counted_writes(spark, tmp_path):
    path = str(tmp_path / "in.csv")
    with open(path, "w") as fh:
        fh.write("id;amount;name\n1;2.5;a\n2;x;b\n")
    inferred = fs.scan_csv_inferred(spark, path, sep=";", columns=["id", "amount"])
    assert inferred.columns == ["id", "amount"]
    comma = str(tmp_path / "c.csv")
    with open(comma, "w") as fh:
        fh.write("id,amount\n1,2.5\n")
    strings = fs.scan_csv_strings(spark, comma)
    assert dict(strings.dtypes)["id"] == "string"
    n = write_files(spark.range(7), str(tmp_path / "out"), "csv", files=2)
    assert n == 7 and len([p for p in os.listdir(tmp_path / "out") if p.endswith(".csv")]) == 2


def test_json_corrupt_rows_are_kept(spark, tmp_path):
    # Made-up JSON lines for the test, one of them cut off.
    (tmp_path / "j").mkdir()
    (tmp_path / "j" / "a.json").write_text('{"a": 1}\n{"a": 2\n{"a": 3}\n')
    from pyspark.sql import types as T
    df = fs.scan_json(spark, str(tmp_path / "j"), T.StructType([T.StructField("a", T.LongType())]))
    good, bad = fs.split_corrupt(df)
    assert sorted(r.a for r in good.collect()) == [1, 3] and bad.count() == 1


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_scan_files_round_trips_formats(spark, tmp_path, fmt):
    df = spark.createDataFrame([(1, "a", 2.5), (2, None, None)], "id int, name string, value double")
    path = str(tmp_path / fmt)
    writer = df.write.format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    back = fs.scan_files(spark, path, fmt, schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_incremental_scan_keeps_mark_without_new_rows(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "id int, t timestamp")
    mark = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    fresh, nxt = fs.scan_incremental(df, "t", mark)
    assert fresh.count() == 0 and nxt == mark
    fresh, nxt = fs.scan_incremental(df, "t", dt.datetime(2023, 1, 1))
    assert fresh.count() == 1 and nxt == dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_text_scan_and_lines(spark, tmp_path):
    from loam.sources.sinks import write_text_lines
    df = spark.createDataFrame([("a", 1), ("b", 2)], "w string, n int")
    write_text_lines(df, F.concat_ws("\t", "w", F.col("n").cast("string")), str(tmp_path / "t"))
    assert sorted(r.value for r in fs.scan_text(spark, str(tmp_path / "t")).collect()) == ["a\t1", "b\t2"]
