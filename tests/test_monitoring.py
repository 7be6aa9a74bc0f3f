"""Monitoring jobs against reference SQL and hand-made series."""

from __future__ import annotations

import datetime as dt

import pandas as pd

import pytest
from pyspark.sql import functions as F

from loam.operators import metrics as mx
from loam.plans import monitoring as mo
from tests.conftest import assert_same

CASES = [
    (mo.metric_select, mo.METRIC_SELECT_SQL),
    (mo.metric_instant, mo.METRIC_INSTANT_SQL),
    (mo.metric_increase, mo.METRIC_INCREASE_SQL),
    (mo.metric_rate, mo.METRIC_RATE_SQL),
    (mo.metric_irate, mo.METRIC_IRATE_SQL),
    (mo.metric_changes, mo.METRIC_CHANGES_SQL),
    (mo.metric_aggregate, mo.METRIC_AGGREGATE_SQL),
    (mo.metric_relabel, mo.METRIC_RELABEL_SQL),
    (mo.metric_label_values, mo.METRIC_LABEL_VALUES_SQL),
    (mo.metric_panel_summary, mo.METRIC_PANEL_SUMMARY_SQL),
    (mo.format_filesystem_sizes, mo.FORMAT_FILESYSTEM_SIZES_SQL),
    (mo.metric_quantile, mo.METRIC_QUANTILE_SQL),
    (mo.cpu_busy_alerts, mo.CPU_BUSY_ALERTS_SQL),
    (mo.scrape_gaps, mo.SCRAPE_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def _series(spark, values, metric="c", start=dt.datetime(2024, 3, 10, 0, 0, 0), every=15):
    rows = [(metric, {"instance": "a"}, start + dt.timedelta(seconds=every * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")


def test_increase_counts_resets(spark):
    grid = mx.Grid(dt.datetime(2024, 3, 10, 0, 0, 45), dt.datetime(2024, 3, 10, 0, 0, 45), 15)
    inc = mx.increase(mx.samples(_series(spark, [10, 15, 3, 8])), grid, 300).collect()
    assert [r.increase for r in inc] == [13.0]
    rate = mx.rate(mx.samples(_series(spark, [10, 15, 3, 8])), grid, 300).collect()
    assert rate[0].rate == pytest.approx(13.0 / 45)


def test_quantile_example(spark):
    b = spark.createDataFrame([(dt.datetime(2024, 1, 1), "1", 50.0), (dt.datetime(2024, 1, 1), "2", 100.0),
                               (dt.datetime(2024, 1, 1), "+Inf", 100.0)], "step timestamp, le string, value double")
    assert mx.histogram_quantile(b, 0.95).first().quantile == pytest.approx(1.9)


def test_alert_runs_break_on_gaps(spark):
    grid = mx.Grid(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 5), 15)
    t = lambda i: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=15 * i)
    vals = [(t(i), {"instance": "a"}, 90.0) for i in [0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 11]]
    df = spark.createDataFrame(vals, "step timestamp, labels map<string,string>, value double")
    got = {r.step: r.state for r in mx.alert_states(df, F.col("value") > 85, grid, 120, "r", "critical").collect()}
    assert got[t(7)] == "pending" and got[t(8)] == "firing" and got[t(10)] == "pending"


def test_quantile_and_combine_run(spark, sf001):
    q = mo.metric_quantile(spark, sf001)
    assert q.filter(F.col("quantile").isNull()).count() == 0
    c = mo.metric_combine(spark, sf001)
    assert c.count() > 0


def test_filesystem_sizes(spark, sf001):
    rows = mo.format_filesystem_sizes(spark, sf001).collect()
    assert rows and all(r.size_text is None or r.size_text.split(" ")[1] in ("B", "KB", "MB", "GB", "TB", "PB")
                        for r in rows)
    from loam.functions.numeric import format_bytes
    df = spark.createDataFrame([(1023.0,), (1024.0,), (1152.0,), (float("nan"),)], "v double")
    assert [r[0] for r in df.select(format_bytes("v")).collect()] == ["1023.00 B", "1.00 KB", "1.12 KB", None]


def test_all_alert_rules_evaluate(spark, sf001):
    rules = mo.alert_rules(spark, sf001)
    assert len(rules) == 14 and len({r[0] for r in rules}) == 14
    for name, values, cond, hold, severity in rules:
        assert values.count() > 0, name
        assert severity in ("critical", "warning") and hold > 0
    out = mo.metric_alerts(spark, sf001)
    assert set(r.state for r in out.select("state").distinct().collect()) <= {"pending", "firing"}
    held = out.groupBy("rule").count().collect()
    assert len(held) >= 5


def _py_states(rows, hold_steps):
    """Brute-force alert states from (target, step index, value) rows where the condition holds."""
    out = {}
    by_target = {}
    for target, k in rows:
        by_target.setdefault(target, []).append(k)
    for target, ks in by_target.items():
        ks.sort()
        start = None
        prev = None
        for k in ks:
            start = k if prev is None or k != prev + 1 else start
            out[(target, k)] = "firing" if k - start >= hold_steps else "pending"
            prev = k
    return out


def test_cpu_busy_alerts_brute_force(spark, sf001):
    ir = mo.metric_irate(spark, sf001).toPandas()
    ir["instance"] = ir["labels"].apply(lambda m: dict(m)["instance"])
    busy = ir.groupby(["instance", "step"])["irate"].mean().reset_index()
    busy["busy"] = 100 - 100 * busy["irate"]
    held = busy[busy["busy"] > 85]
    start = pd.Timestamp("2024-03-10 00:00:00")
    rows = [(r.instance, int((r.step - start).total_seconds()) // 15) for r in held.itertuples()]
    want = _py_states(rows, 120 // 15)
    got = {(r.instance, int((pd.Timestamp(r.step) - start).total_seconds()) // 15): r.state
           for r in mo.cpu_busy_alerts(spark, sf001).collect()}
    assert got == want


def test_quantile_brute_force(spark, sf001):
    rates = mo._rates(spark, sf001, "http_request_duration_seconds_bucket").toPandas()
    rates["le"] = rates["labels"].apply(lambda m: dict(m)["le"])
    per = rates.groupby(["step", "le"])["rate"].sum().reset_index()
    want = {}
    for step, g in per.groupby("step"):
        g = g.assign(bound=g["le"].map(lambda x: float("inf") if x == "+Inf" else float(x))).sort_values("bound")
        if "+Inf" not in set(g["le"]):
            continue
        total = float(g.loc[g["le"] == "+Inf", "rate"].iloc[0])
        if total <= 0:
            continue
        target, prev_b, prev_v = 0.95 * total, 0.0, 0.0
        finite = g[g["bound"] < float("inf")]["bound"].max()
        for b, v in zip(g["bound"], g["rate"]):
            if v >= target:
                want[pd.Timestamp(step)] = finite if b == float("inf") else prev_b + (b - prev_b) * (target - prev_v) / (v - prev_v)
                break
            prev_b, prev_v = b, v
    got = {pd.Timestamp(r.step): r.quantile for r in mo.metric_quantile(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 * max(1.0, abs(want[k])) for k in want)
