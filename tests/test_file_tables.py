"""Removing rows file by file, and merging the update folders of streams."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loam.plans import privacy
from loam.session import fresh_path
from loam.sources import file_tables
from loam.sources.commits import commit_state
from loam.sources.tables import read_table

from .conftest import assert_same


def digests(table):
    return {str(p.relative_to(table)): hashlib.sha256(p.read_bytes()).hexdigest() for p in Path(table).glob("run-*/*.parquet")}


def by_user(spark, rows, files=8):
    return spark.createDataFrame(rows, "user_id long, data string").repartitionByRange(files, "user_id")


def test_erasing_one_user_rewrites_one_file(spark, tmp_path):
    table = str(tmp_path / "t")
    file_tables.append_rows(by_user(spark, [(i % 800, f"row {i}") for i in range(2000)]), table)
    before = digests(table)
    done = file_tables.delete_keys(spark, table, spark.createDataFrame([(17,), (17,), (None,), (9999,)], "user_id long"), "user_id")
    assert len(done.replaced) == 1 and done.untouched == len(before) - 1
    assert {name: digests(table)[name] for name in before} == before
    rows = file_tables.live_rows(spark, table)
    assert Counter(r.user_id for r in rows.collect()) == Counter(i % 800 for i in range(2000) if i % 800 != 17)
    read = {"/".join(name.split("/")[-2:]) for name in rows.inputFiles()}
    assert read == set(before) - set(done.replaced) | set(done.written)


def test_rows_without_a_key_stay_and_tables_can_grow_and_run_empty(spark, tmp_path):
    table = str(tmp_path / "t")
    file_tables.append_rows(by_user(spark, [(None, "x"), (1, "a"), (1, "b")], 2), table)
    file_tables.append_rows(by_user(spark, [(2, "c")], 1), table)
    one, unknown = (spark.createDataFrame([(k,)], "user_id long") for k in (1, 5))
    assert file_tables.delete_keys(spark, table, unknown, "user_id").replaced == []
    file_tables.delete_keys(spark, table, one, "user_id")
    assert {tuple(r) for r in file_tables.live_rows(spark, table).collect()} == {(None, "x"), (2, "c")}
    file_tables.delete_where(spark, table, F.col("user_id") == 2)
    assert [tuple(r) for r in file_tables.live_rows(spark, table).collect()] == [(None, "x")]
    file_tables.delete_where(spark, table, F.lit(True))
    assert file_tables.live_rows(spark, table).count() == 0


def test_a_stopped_or_second_writer_changes_nothing(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    file_tables.append_rows(by_user(spark, [(1, "a"), (2, "b")], 1), table)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(file_tables, "commit_state", stopped)
        with pytest.raises(KeyboardInterrupt):
            file_tables.delete_where(spark, table, F.col("user_id") == 1)
    assert file_tables.live_rows(spark, table).count() == 2
    with pytest.raises(RuntimeError, match="another writer"):
        commit_state(spark, table, 0, {})
    assert file_tables.live_rows(spark, table).count() == 2


def test_erasure_and_retention_equal_the_full_rewrite(spark, odd):
    requests, stores = read_table(spark, odd, "privacy_requests"), [fresh_path(spark, "store") for _ in range(2)]
    for store in stores:
        file_tables.append_rows(read_table(spark, odd, "consents").repartitionByRange(20, "created_at"), store)
    audit = fresh_path(spark, "audit")
    done = privacy.erase_from_files(spark, requests, stores[:1], audit)
    assert done[stores[0]].replaced
    assert_same(file_tables.live_rows(spark, stores[0]), odd, privacy.SUBJECT_ERASURE_SQL)
    assert spark.read.parquet(audit).count() == privacy.erasure_users(requests).count()
    assert privacy.purge_files(spark, stores[1]).untouched
    assert_same(file_tables.live_rows(spark, stores[1]), odd, privacy.RETENTION_PURGE_SQL)
