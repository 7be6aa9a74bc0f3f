"""The writing steps of the jobs: destinations exist, layouts and counts are right, inputs stay untouched."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loam.plans import changes, meters, orders, privacy, text, transactions
from loam.sources.tables import read_table


def _files(path, suffix):
    out = []
    for root, _, names in os.walk(path):
        out += [os.path.join(root, n) for n in names if n.endswith(suffix)]
    return out


def test_daily_report_written_twice_partitioned(spark, odd, tmp_path):
    report = meters.daily_category_metrics(spark, odd)
    dests = [str(tmp_path / "a"), str(tmp_path / "b")]
    rows = meters.write_daily_category_report(report, dests)
    for d in dests:
        back = spark.read.parquet(d)
        assert back.count() == rows
        assert any(n.startswith("window_date=") for n in os.listdir(d))


def test_statistics_saved_as_csv(spark, odd, tmp_path):
    meters.save_statistics_csv(meters.describe_reading_values(spark, odd), str(tmp_path / "s"))
    back = spark.read.option("header", True).csv(str(tmp_path / "s"))
    assert back.columns == ["count", "mean", "stddev", "min", "max"] and back.count() == 1


def _csv(df, path):
    # Blanks at the ends of values are data here, so the writer must keep them.
    (df.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def test_yearly_report_from_text_csv(spark, odd, tmp_path):
    src = str(tmp_path / "in")
    _csv(read_table(spark, odd, "txn_records"), src)
    out = transactions.run_yearly_report(spark, src, str(tmp_path / "out"))
    assert out.agg(F.sum("transaction_count")).first()[0] == \
        transactions.yearly_category_transactions(spark, odd).agg(F.sum("transaction_count")).first()[0]


def test_staged_totals_write_every_stage(spark, odd, tmp_path):
    src = str(tmp_path / "in")
    _csv(read_table(spark, odd, "txn_records").select("id", "value", "category"), src)
    totals = transactions.run_staged_totals(spark, src, str(tmp_path / "out"))
    assert {"cleaned", "deduped", "totals", "transformed"} <= set(os.listdir(tmp_path / "out"))
    as_read = spark.read.option("header", True).option("inferSchema", True).csv(src)
    assert totals.count() == transactions.staged_totals(as_read)["totals"].count()


def test_full_run_writes_both_reports(spark, odd, tmp_path):
    counts = transactions.run_full_etl(spark, odd, str(tmp_path))
    assert set(counts) == {"yearly_transactions", "daily_category"} and all(v > 0 for v in counts.values())


def test_load_totals_observed_while_writing(spark, odd, tmp_path):
    got = orders.write_with_totals(read_table(spark, odd, "purchase_orders"), str(tmp_path / "o"), "total_amount")
    want = orders.order_table_totals(spark, odd).first()
    assert got["rows"] == want["rows"] and abs(got["total_amount"] - want["total_amount"]) < 1e-6


def test_features_exported_and_snapshots_written(spark, odd, tmp_path):
    orders.export_features(orders.feature_prep(spark, odd), str(tmp_path / "f"))
    assert _files(str(tmp_path / "f"), ".csv")
    snap = changes.write_snapshot(changes.apply_changes(spark, odd), str(tmp_path / "snap"))
    assert snap.count() == changes.apply_changes(spark, odd).count()
    with pytest.raises(Exception):
        changes.write_snapshot(changes.apply_changes(spark, odd), str(tmp_path / "snap"))


def test_retention_rewrite_and_audit_append(spark, odd, tmp_path):
    kept = privacy.run_retention_purge(spark, odd, str(tmp_path / "c"))
    assert kept == privacy.retention_purge(spark, odd).count()
    digests = privacy.audit_log_digest(spark, odd)
    privacy.append_audit_log(digests, str(tmp_path / "audit"))
    privacy.append_audit_log(digests, str(tmp_path / "audit"), key=privacy.DEMO_STORE_KEY)
    back = spark.read.parquet(str(tmp_path / "audit"))
    assert back.count() == 2 * digests.count()
    assert any(n.startswith("date=") for n in os.listdir(tmp_path / "audit"))
