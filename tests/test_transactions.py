"""Transaction-extract jobs against reference SQL, laws and edge rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from loam.plans import transactions as tx
from tests.conftest import assert_same

CASES = [
    (tx.yearly_category_transactions, tx.YEARLY_CATEGORY_TRANSACTIONS_SQL),
    (tx.batch_ingest_valid, tx.BATCH_INGEST_VALID_SQL),
    (tx.staged_category_totals, tx.STAGED_CATEGORY_TOTALS_SQL),
    (tx.cast_txn_fields, tx.CAST_TXN_FIELDS_SQL),
    (tx.normalize_txn_names, tx.NORMALIZE_TXN_NAMES_SQL),
    (tx.redact_names, tx.REDACT_NAMES_SQL),
    (tx.conform_txn_schema, tx.CONFORM_TXN_SCHEMA_SQL),
    (tx.validate_txn_rules, tx.VALIDATE_TXN_RULES_SQL),
    (tx.iqr_filter_transactions, tx.IQR_FILTER_TRANSACTIONS_SQL),
    (tx.quality_intersect_transactions, tx.QUALITY_INTERSECT_TRANSACTIONS_SQL),
    (tx.search_transactions, tx.SEARCH_TRANSACTIONS_SQL),
    (tx.enrich_country_region, tx.ENRICH_COUNTRY_REGION_SQL),
    (tx.full_etl_reports, tx.FULL_ETL_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_approx_iqr_within_allowed_error(spark, sf001):
    exact = tx.iqr_filter_transactions(spark, sf001)
    approx = tx.iqr_filter_transactions_approx(spark, sf001)
    n_exact, n_approx = exact.count(), approx.count()
    assert abs(n_exact - n_approx) <= 0.02 * max(n_exact, 1) + 5


def test_decimal_text_edge_values(spark):
    from loam.functions.numeric import decimal_text
    vals = ["1,234.50", "$45.00", "N/A", "", "1e3", " 12.5 ", "-3", "1d", "Infinity", None]
    df = spark.createDataFrame([(v,) for v in vals], "a string")
    got = [r[0] for r in df.select(decimal_text("a")).collect()]
    assert got == [None, None, None, None, 1000.0, 12.5, -3.0, None, None, None]


def test_staged_totals_laws(spark, odd):
    txn = tx.read_table(spark, odd, "txn_records")
    totals = tx.staged_category_totals(spark, odd)
    ids = txn.filter(F.col("value").isNotNull()).select("id").distinct().count()
    assert totals.agg(F.sum("count")).first()[0] == ids


def test_batch_ingest_writes_both_sides(spark, odd, tmp_path):
    out = tx.run_batch_ingest(spark, f"{odd}/txn_records.parquet", "parquet", str(tmp_path / "t"),
                              str(tmp_path / "q"), files=3)
    total = spark.read.parquet(f"{odd}/txn_records.parquet").count()
    assert out["written"] + out["quarantined"] == total
    assert len([p for p in (tmp_path / "t").iterdir() if p.name.endswith(".parquet")]) <= 3
    with pytest.raises(ValueError):
        tx.scan_files(spark, str(tmp_path / "t"), "xml")


def test_title_case_only_space_starts_word(spark):
    from loam.functions.text import title_case
    df = spark.createDataFrame([Row(a="o'neil mary-JANE"), Row(a="a\tb")])
    assert [r[0] for r in df.select(title_case("a")).collect()] == ["O'neil Mary-jane", "A\tb"]
