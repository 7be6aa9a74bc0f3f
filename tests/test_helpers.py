"""Building blocks on small hand-made fixtures, plus helper operators."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from loam.functions.json import merge_maps, missing_keys
from loam.functions.numeric import age_group, row_product
from loam.functions.times import date_parts
from loam.operators import quality, relational as rel
from loam.operators.udf import apply_row_function
from loam.plans.transactions import region_lookup
from loam.sources.files import generate_records


@pytest.fixture()
def people(spark):
    # Made-up people rows for the test.
    return spark.createDataFrame(
        [Row(name="a", age=29, country="USA"), Row(name="b", age=35, country="Canada"),
         Row(name="c", age=30, country="UK"), Row(name="d", age=25, country="Australia"),
         Row(name="e", age=40, country="Canada")],
        "name string, age int, country string",
    )


def test_sum_and_mean_by_key(spark, people):
    sales = spark.createDataFrame([("a", 1000), ("b", 500), ("a", 200), ("b", 300), ("c", 800)], "name string, amount int")
    assert {r.name: r.total for r in rel.agg_by_key(sales, "name", "amount", "sum", "total").collect()} == \
        {"a": 1200, "b": 800, "c": 800}
    means = {r.country: r.average_age for r in rel.agg_by_key(people.filter("name != 'd'"), "country", "age", "avg",
                                                               "average_age").collect()}
    assert means == {"USA": 29.0, "Canada": 37.5, "UK": 30.0}


def test_inner_join_key_first_and_fill(spark):
    left = spark.createDataFrame([("x", 1), ("y", 2), ("z", 3)], "name string, id int")
    right = spark.createDataFrame([(1, "p"), (2, "q"), (3, "r")], "id int, city string")
    out = rel.join_inner(left, right, "id")
    assert out.columns[0] == "id" and out.count() == 3
    ids = spark.createDataFrame([("a", 1), ("b", None), ("c", 3)], "name string, id int")
    assert [r.id for r in rel.fill_nulls(ids, {"id": 0}).orderBy("name").collect()] == [1, 0, 3]


def test_region_filter_and_age_groups(spark, people):
    out = rel.filter_bound_and_region(people.filter("name != 'e'"), "age", 30, region_lookup(spark), "North America")
    assert [r.name for r in out.collect()] == ["b"]
    got = [r[0] for r in spark.createDataFrame([(29,), (35,), (28,), (45,), (None,)], "a int").select(
        age_group("a")).collect()]
    assert got == ["Junior", "Senior", "Junior", "Senior", None]


def test_null_checks_and_split(spark):
    df = spark.createDataFrame([("a", 29), ("b", -5), ("c", 30), (None, 25)], "name string, age int")
    counts = {r.column_name: r.nulls for r in quality.null_counts(df).collect()}
    assert counts == {"name": 1, "age": 0}
    split = quality.failed_rules(df, [("name_missing", F.col("name").isNull()), ("age_negative", F.col("age") < 0)])
    assert sorted(r.name for r in split.filter("valid").collect()) == ["a", "c"]
    assert split.filter("not valid").count() == 2


def test_projection_and_schema_evolution(spark, people):
    assert rel.project_columns(people, keep=["age", "name"], drop=["age"]).columns == ["name"]
    assert rel.evolve_schema(people, {"country": "nation", "missing": "x"}).columns == ["name", "age", "nation"]


def test_merge_maps_right_wins(spark):
    df = spark.createDataFrame([({"a": "1", "b": "2"}, {"b": "3", "c": "4"})], "l map<string,string>, r map<string,string>")
    assert df.select(merge_maps("l", "r")).first()[0] == {"a": "1", "b": "3", "c": "4"}
    j = spark.createDataFrame([('{"a": null}',), ("[1]",)], "v string")
    assert [r[0] for r in j.select(missing_keys("v", ["a", "b"])).collect()] == [["b"], None]


def test_row_function_column_and_python(spark):
    df = spark.createDataFrame([(1.0, 2.0, "x"), (None, 3.0, "y")], "a double, b double, s string")
    out = apply_row_function(df, "total", lambda rows: rows.fillna(0).sum(axis=1))
    assert [r.total for r in out.collect()] == [3.0, 3.0]
    out2 = apply_row_function(df, "prod", row_product(df, "a", "b"))
    assert [r.prod for r in out2.collect()] == [2.0, None]
    assert row_product(df, "a", "missing") is not None
    assert df.select(row_product(df, "a", "zzz").alias("p")).first().p == 0.0


def test_generated_records_are_exact_and_reproducible(spark):
    a = generate_records(spark, 1003, seed=7)
    b = generate_records(spark, 1003, seed=7)
    assert a.count() == 1003 and a.exceptAll(b).count() == 0
    stats = a.agg(F.min("transaction_amount"), F.max("transaction_amount"), F.countDistinct("id")).first()
    assert stats[0] >= 10.50 and stats[1] <= 1000.99 and stats[2] == 1003
    assert len(a.columns) == 10


def test_date_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date")
    assert tuple(df.select(*date_parts("d")).first()) == (2024, 2, 29)


def test_scale_settings_follow_input_size(spark, sf001):
    from loam.session import folder_bytes, scale_settings
    small = scale_settings(folder_bytes(spark, sf001))
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = scale_settings(100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 * 3 // (128 * 1024 ** 2)
