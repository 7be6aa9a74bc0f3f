"""Skew-safe window operators against plain per-key computations."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from loam.operators.relational import first_per_key, top_k_per_group
from loam.operators.windows import daily_running_peak, neighbours_bucketed, positions_within


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 20)}"
        t = base + dt.timedelta(seconds=rnd.randint(0, 4 * 3600))
        rows.append((key, t, float(rnd.randint(0, 5))))
    return rows


def test_bucketed_neighbours_equal_plain_lag_lead(spark):
    df = spark.createDataFrame(_rows(), "k string, ts timestamp, v double").dropDuplicates(["k", "ts", "v"])
    got = neighbours_bucketed(df, ["k"], "ts", ["v"], 600, tiebreak=["v"]).toPandas()
    pdf = df.toPandas().sort_values(["k", "ts", "v"]).reset_index(drop=True)
    pdf["ts_us"] = pdf["ts"].astype("datetime64[us]").astype("int64")
    pdf["want_prev"] = pdf.groupby("k")["ts_us"].shift(1)
    pdf["want_next"] = pdf.groupby("k")["ts_us"].shift(-1)
    pdf["want_prev_v"] = pdf.groupby("k")["v"].shift(1)
    merged = got.merge(pdf, on=["k", "ts_us", "v"])
    assert len(merged) == len(pdf)
    for a, b in [("prev_us", "want_prev"), ("next_us", "want_next"), ("prev_v", "want_prev_v")]:
        left, right = merged[a].astype("float64"), merged[b].astype("float64")
        assert ((left == right) | (left.isna() & right.isna())).all(), a


def test_positions_split_hot_key(spark):
    df = spark.createDataFrame(_rows(), "k string, ts timestamp, v double")
    out = positions_within(df, "k", F.col("ts"), partitions=7).toPandas()
    for _, g in out.groupby("k"):
        g = g.sort_values("position")
        assert list(g["position"]) == list(range(1, len(g) + 1))
        assert g["ts"].is_monotonic_increasing


def test_daily_peak_matches_running_sum(spark):
    rows = [(k, t, v + 1.0) for k, t, v in _rows(800)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    peaks = {(r.k, r.day): r.peak for r in daily_running_peak(df, "k", "ts", "v").collect()}
    pdf = pd.DataFrame(rows, columns=["k", "ts", "v"]).sort_values(["k", "ts"])
    pdf["day"] = pdf["ts"].dt.date
    pdf["run"] = pdf.groupby("k")["v"].cumsum()
    want = pdf.groupby(["k", "day"])["run"].max().to_dict()
    assert peaks.keys() == want.keys()
    assert all(abs(peaks[x] - want[x]) < 1e-6 for x in want)


def test_first_per_key_and_salted_top_k(spark):
    df = spark.createDataFrame(_rows(), "k string, ts timestamp, v double")
    firsts = {r.k: r.ts for r in first_per_key(df, "k", F.struct(F.col("ts"), F.col("v"))).collect()}
    want = df.groupBy("k").agg(F.min("ts").alias("m")).collect()
    assert firsts == {r.k: r.m for r in want}
    top = top_k_per_group(df, ["k"], [F.col("v").desc(), F.col("ts")], 3, salt_on="ts").toPandas()
    plain = top_k_per_group(df, ["k"], [F.col("v").desc(), F.col("ts")], 3).toPandas()
    key = lambda f: sorted(map(tuple, f[["k", "ts", "v"]].astype(str).values.tolist()))
    assert key(top) == key(plain)
