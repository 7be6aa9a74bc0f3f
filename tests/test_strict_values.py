"""Values that look right at first sight: JSON with something after it, wrong types, a final line break."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from loam.functions.numeric import format_bytes, integer_mean
from loam.functions.text import clean_string, space_tokens
from loam.operators.logs import is_json_object, parse_syslog
from loam.plans.integrity import EMAIL_PATTERN


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "value string").select(column.alias("found")).first().found


def test_only_whole_objects_are_json_objects(spark):
    texts = {'{"a":1}': True, ' {"a":{}} ': True, "{}": True, '{"a":1} xyz': False, '{"a":1}}': False, '{"a":1}]': False, '{"a":1},{"b":2}': False, "[1]": False, "7": False, "": False, '{"a":': False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "value string").select("value", is_json_object("value").alias("ok")).collect()
    assert {r.value: r.ok for r in rows} == texts


def test_a_final_line_break_is_part_of_the_value(spark):
    assert one(spark, " \r", space_tokens("value")) == ["", "\r"]
    assert one(spark, "a \u0085", clean_string("value")) == "a__"
    assert one(spark, "a@b.cc\n", F.col("value").rlike(EMAIL_PATTERN)) is False
    line = parse_syslog(spark.createDataFrame([("Mar  9 21:00:15 host prog[7]: said\nmore\n",)], "log string")).first()
    assert line.message == "said\nmore\n"


def test_numbers(spark):
    assert [r.s for r in spark.createDataFrame([(-2048.0,), (2048.0,)], "v double").select(format_bytes("v").alias("s")).collect()] == ["-2048.00 B", "2.00 KB"]
    big = spark.createDataFrame([(2**53 + 1,), (None,)], "v long")
    assert big.agg(integer_mean("v")).first()[0] == 2**53 + 1
    assert spark.createDataFrame([(-3,), (-4,)], "v long").agg(integer_mean("v")).first()[0] == -3
    assert big.where("v IS NULL").agg(integer_mean("v")).first()[0] is None
