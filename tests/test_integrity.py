"""Integrity jobs against reference SQL and edge rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from loam.plans import integrity as ig
from tests.conftest import assert_same

CASES = [
    (ig.account_null_counts, ig.ACCOUNT_NULL_COUNTS_SQL),
    (ig.split_valid_orders, ig.SPLIT_VALID_ORDERS_SQL),
    (ig.constraint_violations, ig.CONSTRAINT_VIOLATIONS_SQL),
    (ig.duplicate_keys, ig.DUPLICATE_KEYS_SQL),
    (ig.orphan_rows, ig.ORPHAN_ROWS_SQL),
    (ig.cascade_delete_accounts, ig.CASCADE_DELETE_ACCOUNTS_SQL),
    (ig.latest_account_versions, ig.LATEST_ACCOUNT_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_split_rules_example(spark):
    from loam.operators.quality import failed_rules
    df = spark.createDataFrame([Row(user_id="a", quantity=29), Row(user_id="b", quantity=-5),
                                Row(user_id=None, quantity=-1), Row(user_id=None, quantity=None)],
                               "user_id string, quantity long")
    got = [(r.failed, r.valid) for r in failed_rules(df, ig.order_rules()).collect()]
    assert got == [([], True), (["quantity_negative"], False), (["user_missing", "quantity_negative"], False),
                   (["user_missing"], False)]


def test_cascade_writes_reduced_tables(spark, odd, tmp_path):
    ig.write_cascade(spark, odd, str(tmp_path))
    counts = {r.table_name: r.kept_rows for r in ig.cascade_delete_accounts(spark, odd).collect()}
    for name, kept in counts.items():
        assert spark.read.parquet(str(tmp_path / name)).count() == kept
