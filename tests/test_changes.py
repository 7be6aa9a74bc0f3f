"""Keyed-store jobs: reference SQL plus a brute-force sequential replay."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from loam.operators import changes as ch
from loam.plans import changes as cp
from tests.conftest import assert_same

CASES = [
    (cp.apply_changes, cp.APPLY_CHANGES_SQL),
    (cp.insert_new_changes, cp.INSERT_NEW_CHANGES_SQL),
    (cp.update_existing_changes, cp.UPDATE_EXISTING_CHANGES_SQL),
    (cp.delete_by_key_changes, cp.DELETE_BY_KEY_CHANGES_SQL),
    (cp.expire_old_changes, cp.EXPIRE_OLD_CHANGES_SQL),
    (cp.keyed_rows_dump, cp.KEYED_ROWS_DUMP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def brute_force_replay(rows):
    seen, state = set(), {}
    for r in sorted(rows, key=lambda r: (r.ts, r.change_id)):
        if r.change_id in seen:
            continue
        seen.add(r.change_id)
        op = (r.op or "").strip().lower()
        if op == "insert":
            state[r.id] = (r.name, r.ts)
        elif op == "update" and r.id in state:
            state[r.id] = (r.name, r.ts)
        elif op == "delete":
            state.pop(r.id, None)
    return {k: v for k, v in state.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_equals_sequential_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    log = cp.read_table(spark, folder, "row_changes")
    want = brute_force_replay(log.collect())
    got = {r.id: (r.name, r.ts) for r in cp.apply_changes(spark, folder).collect()}
    assert got == want


def test_replay_edge_cases(spark):
    t = lambda m: dt.datetime(2024, 1, 1, 0, m)
    # Made-up change log for the test.
    rows = [
        Row(change_id=1, id="a", op="update", name="x", ts=t(0)),   # update before insert: ignored
        Row(change_id=2, id="a", op="INSERT ", name="b", ts=t(1)),
        Row(change_id=3, id="a", op="update", name="c", ts=t(2)),
        Row(change_id=3, id="a", op="update", name="c", ts=t(2)),   # delivered twice
        Row(change_id=4, id="b", op="insert", name="q", ts=t(1)),
        Row(change_id=5, id="b", op="delete", name=None, ts=t(2)),
        Row(change_id=6, id="b", op="update", name="z", ts=t(3)),   # update after delete: ignored
        Row(change_id=8, id="c", op="insert", name="late", ts=t(5)),
        Row(change_id=7, id="c", op="insert", name="early", ts=t(4)),
    ]
    df = spark.createDataFrame(rows, "change_id long, id string, op string, name string, ts timestamp")
    got = {r.id: r.name for r in ch.replay_changes(df).collect()}
    assert got == {"a": "c", "c": "late"}


def test_batch_snapshots_written(spark, odd, tmp_path):
    counts = cp.run_batch_changes(spark, odd, str(tmp_path))
    assert set(counts) == {"inserted", "updated", "deleted"}


def test_day_partitioned_expiry(spark, odd, tmp_path):
    log = cp.read_table(spark, odd, "row_changes")
    cp.write_by_day(log, "ts", str(tmp_path / "log"))
    kept = cp.expire_stored_log(spark, str(tmp_path / "log"), str(tmp_path / "kept"), "ts")
    assert kept.drop("day").exceptAll(cp.expire_old_changes(spark, odd)).count() == 0
    assert kept.count() == cp.expire_old_changes(spark, odd).count()
