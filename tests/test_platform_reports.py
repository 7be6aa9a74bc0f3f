"""Currency, session, state, call-graph, dashboard and imputation jobs."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from loam.operators.windows import neighbours_within
from loam.plans import monitoring, orders
from tests.conftest import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_product_revenue_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    want = {r[0]: r[1:] for r in duck(folder).execute(orders.PRODUCT_REVENUE_USD_SQL).fetchall()}
    got = {r[0]: tuple(r[1:]) for r in orders.product_revenue_usd(spark, folder).collect()}
    assert got.keys() == want.keys()
    for product, row in got.items():
        assert all(a == b or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9) for a, b in zip(row, want[product], strict=True))


def test_neighbours_are_found_across_bucket_edges(spark):
    seconds = [0, 3590, 3599, 3600, 3605, 7199, 7300, 20000]
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("k", start + dt.timedelta(seconds=s), float(s)) for s in seconds], "k string, ts timestamp, v double")
    got = {r.v: (r.prev_v, r.next_v) for r in neighbours_within(df, ["k"], "ts", ["v"], 300).collect()}
    assert len(got) == len(seconds)
    for before, after in zip(seconds, seconds[1:]):
        if after - before <= 300:
            assert got[after][0] == before and got[before][1] == after


def test_metric_scans_are_bounded_in_time(spark, odd):
    plan = monitoring.metric_increase(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(ts," in plan and "LessThanOrEqual(ts," in plan
