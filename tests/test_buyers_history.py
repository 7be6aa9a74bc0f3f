"""Buyer reports, endpoint latencies and record histories against reference SQL and small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loam.operators.chains import chain_lengths
from loam.operators.changes import compare_snapshots, record_versions
from loam.operators.percentiles import exact_percentiles
from loam.plans import changes


def test_percentiles_are_values_of_the_data(spark):
    rng = random.Random(1)
    groups = {"few": [1.0, 2.0, 3.0, 4.0], "one": [-0.5], "ties": [7.25] * 30, "many": [rng.uniform(-3, 3) for _ in range(501)]}
    rows = [(g, x) for g, values in groups.items() for x in values] + [("few", None)]
    found = exact_percentiles(spark.createDataFrame(rows, "g string, x double"), ["g"], "x", {"half": 50, "most": 95, "all": 100})
    got = {r.g: (r.half, r.most, r.all) for r in found.collect()}
    want = {g: tuple(sorted(v)[-(-len(v) * p // 100) - 1] for p in (50, 95, 100)) for g, v in groups.items()}
    assert got == want


def test_versions_of_a_deleted_and_returned_record(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    log = [(1, "a", "update", "early", day(1)), (2, "a", "insert", "x", day(2)), (3, "a", "UPDATE ", None, day(3)), (3, "a", "UPDATE ", None, day(3)),
           (4, "a", "delete", None, day(4)), (5, "a", "delete", None, day(5)), (6, "a", "update", "late", day(6)), (7, "a", "insert", "y", day(7))]
    found = record_versions(spark.createDataFrame(log, "change_id long, id string, op string, name string, ts timestamp"))
    got = [(r.version, r.name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.orderBy("version").collect()]
    assert got == [(1, "x", 2, 3), (2, None, 3, 4), (3, "y", 7, None)]


def test_equal_snapshots_have_no_changes(spark):
    old = spark.createDataFrame([("a", 1, None), ("b", 2, "x"), (None, 3, "y")], "id string, n int, t string")
    assert compare_snapshots(old, old, "id").count() == 0
    new = spark.createDataFrame([("a", None, None), ("c", None, None), (None, 3, "z")], "id string, n int, t string")
    got = {r.id: (r.op, r.n, r.t, r.changed) for r in compare_snapshots(old, new, "id").collect()}
    assert got == {"a": ("update", None, None, ["n"]), "b": ("delete", None, None, None), "c": ("insert", None, None, None), None: ("update", 3, "z", ["t"])}


def test_chain_lengths_of_long_chains_and_loops(spark):
    chain = [("g", str(i), str(i - 1) if i else None) for i in range(40)]
    others = [("g", "cut", "gone"), ("h", "0", "39"), ("h", "a", "b"), ("h", "b", "a"), ("h", "below", "b"), ("h", "self", "self")]
    found = chain_lengths(spark.createDataFrame(chain + others, "g string, id string, up string"), "g", "id", "up")
    got = {(r.g, r.id): r.length for r in found.collect()}
    assert got == {("g", str(i)): i + 1 for i in range(40)} | {("g", "cut"): 1, ("h", "0"): 1, ("h", "a"): None, ("h", "b"): None, ("h", "below"): None, ("h", "self"): None}
