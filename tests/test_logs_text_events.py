"""Log, trace, text-count and JSON-event jobs against reference SQL and Python checks."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F


def _py_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def test_composite_key_example(spark):
    df = spark.createDataFrame([("a,b,c",), ("a,b,",), ("a,b",), ("a,b,,c",)], "log string")
    fields = F.split(F.regexp_replace(F.col("log"), r",+\z", ""), ",", -1)
    got = df.select(fields.alias("f")).filter(F.size("f") >= 3).count()
    assert got == 2


def test_space_tokens_example(spark):
    from loam.functions.text import space_tokens
    df = spark.createDataFrame([(" a  b  ",), ("   ",), ("\t",), ("straße",)], "v string")
    assert [r[0] for r in df.select(space_tokens("v")).collect()] == [["", "A", "", "B"], [], ["\t"], ["STRASSE"]]
