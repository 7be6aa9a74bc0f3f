"""Order-system jobs against reference SQL, laws and the prepared-feature invariants."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from loam.plans import orders as od
from tests.conftest import assert_same

CASES = [
    (od.profile_order_columns, od.PROFILE_ORDER_COLUMNS_SQL),
    (od.sparse_columns_report, od.SPARSE_COLUMNS_REPORT_SQL),
    (od.impute_order_numbers, od.IMPUTE_ORDER_NUMBERS_SQL),
    (od.impute_order_categories, od.IMPUTE_ORDER_CATEGORIES_SQL),
    (od.zscore_filter_orders, od.ZSCORE_FILTER_ORDERS_SQL),
    (od.standardize_order_numbers, od.STANDARDIZE_ORDER_NUMBERS_SQL),
    (od.minmax_order_numbers, od.MINMAX_ORDER_NUMBERS_SQL),
    (od.label_encode_currency, od.LABEL_ENCODE_CURRENCY_SQL),
    (od.sparse_order_features, od.SPARSE_ORDER_FEATURES_SQL),
    (od.correlated_order_columns, od.CORRELATED_ORDER_COLUMNS_SQL),
    (od.order_row_arithmetic, od.ORDER_ROW_ARITHMETIC_SQL),
    (od.order_table_totals, od.ORDER_TABLE_TOTALS_SQL),
    (od.complete_orders, od.COMPLETE_ORDERS_SQL),
    (od.integer_mean_quantity, od.INTEGER_MEAN_QUANTITY_SQL),
    (od.paginate_orders, od.PAGINATE_ORDERS_SQL),
    (od.orders_by_owner, od.ORDERS_BY_OWNER_SQL),
    (od.user_order_summary, od.USER_ORDER_SUMMARY_SQL),
    (od.lookup_account_keys, od.LOOKUP_ACCOUNT_KEYS_SQL),
    (od.incremental_order_load, od.INCREMENTAL_ORDER_LOAD_SQL),
    (od.payment_order_reconciliation, od.PAYMENT_ORDER_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_orders_as_json_round_trip(spark, odd):
    src = od.read_table(spark, odd, "purchase_orders")
    rows = od.orders_as_json(spark, odd).collect()
    assert len(rows) == src.count()
    dates = {r.order_id: r.order_date for r in src.collect()}
    for r in rows[:200]:
        doc = json.loads(r.json)
        assert doc.get("order_id") == r.order_id
        assert all(v is not None for v in doc.values())
        if "order_date" in doc:
            back = dt.datetime.fromisoformat(doc["order_date"].replace("Z", "+00:00")).replace(tzinfo=None)
            assert back == dates[r.order_id]


def test_shards_are_a_function_of_the_key(spark, odd):
    out = od.shard_orders_by_key(spark, odd)
    assert out.count() == od.read_table(spark, odd, "purchase_orders").count()
    assert out.groupBy("order_id").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0
    assert out.filter((F.col("shard") < 0) | (F.col("shard") > 99)).count() == 0


def test_clustered_layout_keeps_rows(spark, odd):
    out = od.cluster_orders_layout(spark, odd)
    src = od.read_table(spark, odd, "purchase_orders")
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    per_file = out.groupBy(F.input_file_name().alias("f")).agg(F.min("user_id").alias("lo"), F.max("user_id").alias("hi"))
    ranges = sorted((r.lo or "", r.hi or "") for r in per_file.collect())
    for (a_lo, a_hi), (b_lo, b_hi) in zip(ranges, ranges[1:]):
        assert a_hi <= b_lo


def test_incremental_load_laws(spark, odd, tmp_path):
    src = od.read_table(spark, odd, "purchase_orders")
    target, state = str(tmp_path / "t"), str(tmp_path / "s")
    first = od.run_incremental_load(spark, src, target, state, "order_date")
    again = od.run_incremental_load(spark, src, target, state, "order_date")
    assert again["rows"] == 0
    assert first["rows"] == od.incremental_order_load(spark, odd).count()


def test_feature_prep_runs_and_encodes(spark, odd):
    out = od.feature_prep(spark, odd)
    cols = out.columns
    assert "status" not in cols and any(c.startswith("status_") for c in cols)
    assert out.count() > 0


def test_onehot_indicators_are_sorted_and_exclusive(spark, odd):
    out = od.onehot_order_status(spark, odd)
    status_cols = [c for c in out.columns if c.startswith("status_")]
    assert [c.split("__")[0] for c in status_cols] == sorted(c.split("__")[0] for c in status_cols)
    assert len({c.lower() for c in out.columns}) == len(out.columns)
    src = od.read_table(spark, odd, "purchase_orders")
    total = out.select(sum(F.col(c) for c in status_cols).alias("n"))
    assert total.filter("n > 1").count() == 0
    assert total.filter("n = 1").count() == src.filter(F.col("status").isNotNull()).count()


def test_prune_sparse_row_sum(spark, odd):
    out = od.prune_sparse_row_sum(spark, odd)
    fractions = dict((r.column_name, r.missing_fraction) for r in od.sparse_columns_report(spark, odd).collect())
    kept = [c for c in out.columns if c != "row_sum"]
    assert "product_id" not in kept
    assert all(fractions[c] <= 0.1 for c in kept)
    bad = out.filter(F.abs(F.col("row_sum") - (F.coalesce(F.col("quantity").cast("double"), F.lit(0.0))
                                                + F.coalesce("total_amount", F.lit(0.0)))) > 1e-9)
    assert bad.count() == 0


def test_full_etl_reports_both_reports(spark, odd):
    from loam.plans import transactions as tx
    out = tx.full_etl_reports(spark, odd)
    kinds = {r.report for r in out.select("report").distinct().collect()}
    assert kinds == {"yearly_transactions", "daily_category"}
    complete = tx.clean_transactions(tx.read_table(spark, odd, "txn_records").na.drop("any")).count()
    assert out.filter("report = 'yearly_transactions'").agg(F.sum("rows")).first()[0] == complete
