"""Column functions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from loam.functions.numeric import decimal_text, format_bytes, value_band
from loam.functions.text import clean_string, space_tokens, unique_id, whitespace_tokens, word_tokens

ALPHABET = st.sampled_from(list("aZ09_-:. \t\n\r\f,'ßéÉøÅxY  "))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=25), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None)


def py_clean(s):
    return re.sub(r"[^a-z0-9]", "_", s.strip("".join(chr(c) for c in range(0x21))).lower())


def py_space(s):
    if s == "":
        return []
    parts = s.upper().split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_whitespace(s):
    return [t for t in re.split(r"[ \t\n\r\f]+", s) if t]


def py_words(s):
    return [t for t in re.split(r"[^A-Za-z0-9_]+", s.lower()) if t]


@SETTINGS
@given(TEXTS)
def test_text_functions_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", clean_string("s").alias("c"), space_tokens("s").alias("sp"),
                     whitespace_tokens("s").alias("ws"), word_tokens("s").alias("wd")).collect()
    for r in rows:
        assert r.c == py_clean(r.s)
        assert list(r.sp) == py_space(r.s)
        assert list(r.ws) == py_whitespace(r.s)
        assert list(r.wd) == py_words(r.s)


NUMBERISH = st.lists(st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.text(alphabet=st.sampled_from(list("0123456789.eE+-$, ")), max_size=8),
), min_size=1, max_size=60)
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


@SETTINGS
@given(NUMBERISH)
def test_decimal_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", decimal_text("s").alias("v")).collect():
        body = r.s.strip("".join(chr(c) for c in range(0x21)))
        want = float(body) if DECIMAL.fullmatch(body) else None
        if want is not None and math.isinf(want):
            want = r.v
        assert r.v == want


def py_size(v):
    units = ["B", "KB", "MB", "GB", "TB", "PB"]
    i = 0
    while abs(v) >= 1024 and i < len(units) - 1:
        v /= 1024
        i += 1
    return f"{v:.2f} {units[i]}"


@SETTINGS
@given(st.lists(st.floats(min_value=0, max_value=1e18, allow_nan=False), min_size=1, max_size=60))
def test_sizes_and_bands_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", format_bytes("v").alias("t"), value_band("v").alias("b")).collect():
        assert r.t == py_size(r.v)
        assert r.b == ("High" if r.v > 100 else "Medium" if r.v > 50 else "Low")


def test_unique_id_examples(spark):
    df = spark.createDataFrame([(7, "2024-06-15 12:00:00"), (7, "01/01/2024 00:16"), (1, None)], "i long, t string")
    assert [r[0] for r in df.select(unique_id("i", "t")).collect()] == ["7-20240615120000", "7-01/01/20240016", None]
