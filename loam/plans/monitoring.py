"""Monitoring jobs over ``metric_samples``: selections, range functions, histograms and alerts.

The monitoring configuration's queries and alert rules are built here as
DataFrame computations on a fixed evaluation grid (every 15 s over the
scraped period) rather than parsed from a query language.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loam.functions.numeric import format_bytes, threshold_band
from loam.functions.times import as_timestamp
from loam.operators import metrics as mx
from loam.operators.logs import parse_syslog
from loam.session import fresh_path
from loam.sources.tables import read_table

START = dt.datetime(2024, 3, 10, 0, 0, 0)
END = dt.datetime(2024, 3, 10, 2, 0, 0)
GRID = mx.Grid(START, END, 15)
MINUTE_GRID = mx.Grid(START, END, 60)
RANGE = 300
# Dashboard colour bands of CPU temperature: lower bound -> colour; below the first is green.
TEMPERATURE_BANDS = [(70.0, "orange"), (90.0, "red")]


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_samples")


def _seen(spark: SparkSession, folder: str) -> DataFrame:
    """The samples that the steps of the evaluated two hours look back on."""
    return _samples(spark, folder).where(GRID.sees(RANGE))


def metric_select(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of http_requests_total with job 'app' and a 5xx status (whole-value regex)."""
    s = _samples(spark, folder)
    job = F.coalesce(F.col("labels")["job"], F.lit(""))
    status = F.coalesce(F.col("labels")["status"], F.lit(""))
    picked = s.filter((F.col("metric") == "http_requests_total") & (job == "app") & status.rlike(r"^(5..)\z"))
    return mx.distinct_samples(picked)


METRIC_SELECT_SQL = """
SELECT DISTINCT * FROM metric_samples
WHERE metric = 'http_requests_total' AND coalesce(labels['job'], '') = 'app'
  AND regexp_full_match(coalesce(labels['status'], ''), '5..')
"""


def metric_instant(spark: SparkSession, folder: str) -> DataFrame:
    """The latest sample of every series at each minute, looking back five minutes."""
    inst = mx.instant(mx.samples(_seen(spark, folder)), MINUTE_GRID, RANGE)
    return inst.select("step", "metric", "labels", "sample_ts", "value")


def _steps_sql(step_seconds: int) -> str:
    return (f"SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-10 00:00:00+00', "
            f"TIMESTAMPTZ '2024-03-10 02:00:00+00', INTERVAL {step_seconds} SECOND)) AS step")


def _clean_sql(where: str) -> str:
    return (f"SELECT DISTINCT metric, labels, ts, value FROM metric_samples "
            f"WHERE lower(CAST(value AS VARCHAR)) <> 'nan' AND {where}")


METRIC_INSTANT_SQL = f"""
WITH s AS ({_clean_sql('true')}), g AS ({_steps_sql(60)}),
r AS (SELECT g.step, s.*, row_number() OVER (PARTITION BY g.step, s.metric, s.labels ORDER BY s.ts DESC, s.value DESC) AS rn
      FROM g JOIN s ON s.ts > g.step - INTERVAL 5 MINUTE AND s.ts <= g.step)
SELECT step, metric, labels, ts AS sample_ts, value FROM r WHERE rn = 1
"""


def metric_increase(spark: SparkSession, folder: str) -> DataFrame:
    """Reset-aware growth of HTTP request counters per series over five minutes, every 15 s."""
    inc = mx.increase(mx.samples(_seen(spark, folder), ["http_requests_total"]), GRID, RANGE)
    return inc.select("step", "labels", "increase")


def _pairs_sql(where: str, step_seconds: int = 15) -> str:
    return f"""
s AS ({_clean_sql(where)}),
p AS (SELECT metric, labels, ts, value, lag(ts) OVER w AS pts, lag(value) OVER w AS pv
      FROM s WINDOW w AS (PARTITION BY metric, labels ORDER BY ts, value)),
g AS ({_steps_sql(step_seconds)}),
j AS (SELECT g.step, p.* FROM g JOIN p ON p.pts IS NOT NULL AND p.pts > g.step - INTERVAL 5 MINUTE AND p.ts <= g.step)
"""


METRIC_INCREASE_SQL = f"""
WITH {_pairs_sql("metric = 'http_requests_total'")}
SELECT step, labels, sum(CASE WHEN value < pv THEN value ELSE value - pv END) AS increase FROM j GROUP BY step, labels
"""


def metric_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second growth of disk I/O time per series over five-minute ranges."""
    r = mx.rate(mx.samples(_seen(spark, folder), ["node_disk_io_time_seconds_total"]), GRID, RANGE)
    return r.select("step", "labels", "rate")


METRIC_RATE_SQL = f"""
WITH {_pairs_sql("metric = 'node_disk_io_time_seconds_total'")}
SELECT step, labels, sum(CASE WHEN value < pv THEN value ELSE value - pv END)
                     / (epoch_us(max(ts)) - epoch_us(min(pts))) * 1e6 AS rate
FROM j GROUP BY step, labels
"""


def idle_cpu(spark: SparkSession, folder: str) -> DataFrame:
    """Idle-mode CPU counters."""
    return mx.samples(_seen(spark, folder), ["node_cpu_seconds_total"], F.col("labels")["mode"] == "idle")


def metric_irate(spark: SparkSession, folder: str) -> DataFrame:
    """Instant per-second growth of idle CPU time from the last two samples in each range."""
    return mx.irate(idle_cpu(spark, folder), GRID, RANGE).select("step", "labels", "irate")


METRIC_IRATE_SQL = f"""
WITH {_pairs_sql("metric = 'node_cpu_seconds_total' AND labels['mode'] = 'idle'")},
r AS (SELECT *, row_number() OVER (PARTITION BY step, labels ORDER BY ts DESC) AS rn FROM j)
SELECT step, labels, (CASE WHEN value < pv THEN value ELSE value - pv END) / (epoch_us(ts) - epoch_us(pts)) * 1e6 AS irate
FROM r WHERE rn = 1
"""


def metric_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How often each target's up/down state changed in the last five minutes, every 15 s."""
    ch = mx.changes(mx.samples(_seen(spark, folder), ["up"]), GRID, RANGE)
    return ch.select("step", "labels", "changes")


METRIC_CHANGES_SQL = f"""
WITH {_pairs_sql("metric = 'up'")},
present AS (SELECT DISTINCT g.step, s.labels FROM g JOIN s ON s.ts > g.step - INTERVAL 5 MINUTE AND s.ts <= g.step),
c AS (SELECT step, labels, count(*) FILTER (WHERE value <> pv) AS n FROM j GROUP BY step, labels)
SELECT present.step, present.labels, coalesce(c.n, 0) AS changes
FROM present LEFT JOIN c ON present.step = c.step AND present.labels = c.labels
"""


def metric_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Total, series count and mean of the latest queue lengths per job at each step."""
    inst = mx.instant(mx.samples(_seen(spark, folder), ["queue_length"]), GRID, RANGE)
    agg = inst.groupBy("step", F.col("labels")["job"].alias("job")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("series")
    )
    return agg.withColumn("average", F.col("total") / F.col("series"))


METRIC_AGGREGATE_SQL = f"""
WITH s AS ({_clean_sql("metric = 'queue_length'")}), g AS ({_steps_sql(15)}),
r AS (SELECT g.step, s.*, row_number() OVER (PARTITION BY g.step, s.labels ORDER BY s.ts DESC, s.value DESC) AS rn
      FROM g JOIN s ON s.ts > g.step - INTERVAL 5 MINUTE AND s.ts <= g.step)
SELECT step, labels['job'] AS job, sum(value) AS total, count(*) AS series, sum(value) / count(*) AS average
FROM r WHERE rn = 1 GROUP BY step, labels['job']
"""


def _rates(spark: SparkSession, folder: str, metric: str, range_seconds: int = RANGE) -> DataFrame:
    return mx.rate(mx.samples(_seen(spark, folder), [metric]), GRID, range_seconds)


def metric_combine(spark: SparkSession, folder: str) -> DataFrame:
    """Mean HTTP response time per target: duration-sum rate over request-count rate."""
    total = _rates(spark, folder, "http_request_duration_seconds_sum")
    count = _rates(spark, folder, "http_request_duration_seconds_count")
    return mx.combine(total, count, "rate", "rate", "/").select("step", "labels", F.col("value").alias("mean_seconds"))


def metric_quantile(spark: SparkSession, folder: str, q: float = 0.95) -> DataFrame:
    """The 95th-percentile request duration per step from bucket rates summed over all series."""
    rates = _rates(spark, folder, "http_request_duration_seconds_bucket")
    per_le = rates.groupBy("step", F.col("labels")["le"].alias("le")).agg(F.sum("rate").alias("value"))
    return mx.histogram_quantile(per_le, q)


def metric_relabel(spark: SparkSession, folder: str) -> DataFrame:
    """Keep node and app jobs, drop thermal series, and derive a host label from the instance."""
    s = _samples(spark, folder)
    kept = s.filter(F.coalesce(F.col("labels")["job"], F.lit("")).rlike(r"^(node|app)\z")).filter(
        ~F.col("metric").rlike(r"^(node_thermal_.*)\z")
    )
    pattern = r"^([^:]+):[0-9]+\z"
    instance = F.coalesce(F.col("labels")["instance"], F.lit(""))
    with_host = F.map_concat(
        F.map_filter(F.col("labels"), lambda k, v: k != "host"),
        F.create_map(F.lit("host"), F.regexp_extract(instance, pattern, 1)),
    )
    return kept.withColumn("labels", F.when(instance.rlike(pattern), with_host).otherwise(F.col("labels")))


METRIC_RELABEL_SQL = r"""
SELECT metric,
       CASE WHEN regexp_full_match(coalesce(labels['instance'], ''), '([^:]+):[0-9]+')
            THEN map_concat(map_from_entries(list_filter(map_entries(labels), lambda e: e.key <> 'host')),
                            MAP {'host': regexp_extract(labels['instance'], '^([^:]+):[0-9]+$', 1)})
            ELSE labels END AS labels,
       ts, value
FROM metric_samples
WHERE regexp_full_match(coalesce(labels['job'], ''), '(node|app)') AND NOT regexp_full_match(metric, 'node_thermal_.*')
"""


def metric_label_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct instance labels of up series."""
    s = _samples(spark, folder).filter(F.col("metric") == "up")
    return s.select(F.col("labels")["instance"].alias("instance")).filter(F.col("instance").isNotNull()).distinct()


METRIC_LABEL_VALUES_SQL = "SELECT DISTINCT labels['instance'] AS instance FROM metric_samples WHERE metric = 'up' AND labels['instance'] IS NOT NULL"


def metric_panel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean CPU temperature per instance over the dashboard range, with its colour band."""
    s = mx.samples(
        _samples(spark, folder), ["node_thermal_zone_temp"],
        (F.col("labels")["zone"] == "cpu") & F.col("ts").between(as_timestamp(START), as_timestamp(END)),
    )
    per = s.groupBy(F.col("labels")["instance"].alias("instance")).agg(F.avg("value").alias("mean"))
    return per.withColumn("band", threshold_band("mean", TEMPERATURE_BANDS, "green"))


METRIC_PANEL_SUMMARY_SQL = f"""
WITH s AS ({_clean_sql("metric = 'node_thermal_zone_temp' AND labels['zone'] = 'cpu' AND ts BETWEEN TIMESTAMPTZ '2024-03-10 00:00:00+00' AND TIMESTAMPTZ '2024-03-10 02:00:00+00'")})
SELECT labels['instance'] AS instance, avg(value) AS mean,
       CASE WHEN avg(value) >= 90 THEN 'red' WHEN avg(value) >= 70 THEN 'orange' ELSE 'green' END AS band
FROM s GROUP BY 1
"""


def format_filesystem_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Filesystem size and free-space samples with human-readable sizes."""
    s = _samples(spark, folder).filter(
        F.col("metric").isin("node_filesystem_size_bytes", "node_filesystem_avail_bytes")
    )
    return s.withColumn("size_text", format_bytes("value"))


def cpu_busy_from(prepared: DataFrame) -> DataFrame:
    """Per instance and step: 100 minus 100 times the mean idle-CPU irate."""
    idle = prepared.filter((F.col("metric") == "node_cpu_seconds_total") & (F.col("labels")["mode"] == "idle"))
    ir = mx.irate(idle, GRID, RANGE)
    agg = mx.by_labels(ir, "irate", ["instance"], "avg")
    return agg.select("step", "labels", (100 - 100 * F.col("value")).alias("value"))


def cpu_busy(spark: SparkSession, folder: str) -> DataFrame:
    """CPU busy percentage per instance and step."""
    return cpu_busy_from(idle_cpu(spark, folder))


def cpu_busy_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """CPU-busy alert states per instance: pending above 85%, firing after two minutes."""
    states = mx.alert_states(cpu_busy(spark, folder), F.col("value") > 85, GRID, 120, "HighCPUUsage", "critical")
    return states.select("step", F.col("labels")["instance"].alias("instance"), F.col("value").alias("busy"),
                         "state", "severity")


def _ratio(a: DataFrame, b: DataFrame, av: str, bv: str) -> DataFrame:
    return mx.combine(a, b, av, bv, "/").select("step", "labels", "value")


# Metrics read by the alert rules.
ALERT_METRICS = [
    "node_cpu_seconds_total", "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes",
    "node_filesystem_avail_bytes", "node_filesystem_size_bytes", "node_disk_io_time_seconds_total",
    "node_network_receive_bytes_total", "node_network_transmit_bytes_total", "up", "node_load1",
    "process_resident_memory_bytes", "http_request_duration_seconds_sum", "http_request_duration_seconds_count",
    "http_requests_total", "db_query_duration_seconds_sum", "db_query_duration_seconds_count",
    "cache_misses_total", "cache_requests_total", "queue_length", "kube_pod_container_status_restarts_total",
]


def alert_rules(spark: SparkSession, folder: str) -> list[tuple[str, DataFrame, object, int, str]]:
    """The fourteen alert rules as (name, values per target and step, condition, hold seconds, severity).

    The samples of every metric the rules read are prepared once (NaN and
    repeats dropped, neighbours attached) into a table partitioned by metric.
    Binary operations match series on identical label sets. Where the two
    sides of a rule share no labels (error share, load per CPU), both sides
    are first aggregated per instance.
    """
    src = mx.series_table(mx.samples(_seen(spark, folder), ALERT_METRICS), fresh_path(spark, "alert-series"), RANGE)

    def pick(metric, where=None):
        out = src.filter(F.col("metric") == metric)
        return out.filter(where) if where is not None else out

    def inst(metric, where=None):
        return mx.instant(pick(metric, where), GRID, RANGE)

    def rate_of(metric, range_seconds=RANGE):
        return mx.rate(pick(metric), GRID, range_seconds)

    v = F.col("value")
    mem = _ratio(inst("node_memory_MemAvailable_bytes"), inst("node_memory_MemTotal_bytes"), "value", "value")
    root = F.col("labels")["mountpoint"] == "/"
    disk = _ratio(inst("node_filesystem_avail_bytes", root), inst("node_filesystem_size_bytes", root), "value", "value")
    io = rate_of("node_disk_io_time_seconds_total").select("step", "labels", F.col("rate").alias("value"))
    net = mx.combine(rate_of("node_network_receive_bytes_total", 60),
                     rate_of("node_network_transmit_bytes_total", 60), "rate", "rate", "+")
    net = mx.by_labels(net, "value", ["instance"], "sum").select("step", "labels", "value")
    up = inst("up").select("step", "labels", "value")
    system_cpus = mx.by_labels(inst("node_cpu_seconds_total", F.col("labels")["mode"] == "system"),
                               "value", ["instance"], "count").select("step", "labels", (F.col("series") * 1.5).alias("value"))
    load = mx.by_labels(inst("node_load1"), "value", ["instance"], "max").select("step", "labels", "value")
    load_pair = mx.label_key(load).alias("l").join(mx.label_key(system_cpus).alias("c"), ["step", "skey"]).select(
        "step", F.col("l.labels").alias("labels"), F.col("l.value").alias("value"), F.col("c.value").alias("limit"))
    app_mem = inst("process_resident_memory_bytes", F.col("labels")["job"] == "app").select("step", "labels", "value")
    resp = _ratio(rate_of("http_request_duration_seconds_sum"), rate_of("http_request_duration_seconds_count"),
                  "rate", "rate")
    requests = mx.increase(pick("http_requests_total"), GRID, RANGE)
    errors = mx.by_labels(requests.filter(F.col("labels")["status"].rlike(r"^(5..)\z")), "increase", ["instance"], "sum")
    all_req = mx.by_labels(requests, "increase", ["instance"], "sum")
    err_share = _ratio(mx.label_key(errors), mx.label_key(all_req), "value", "value")
    db = _ratio(rate_of("db_query_duration_seconds_sum"), rate_of("db_query_duration_seconds_count"), "rate", "rate")
    cache = _ratio(rate_of("cache_misses_total"), rate_of("cache_requests_total"), "rate", "rate")
    queue = mx.by_labels(inst("queue_length", F.col("labels")["job"] == "queue"), "value", [], "sum").select(
        "step", "labels", "value")
    restarts = mx.increase(pick("kube_pod_container_status_restarts_total"), GRID, RANGE).select(
        "step", "labels", F.col("increase").alias("value"))
    return [
        ("HighCPUUsage", cpu_busy_from(src), v > 85, 120, "critical"),
        ("HighMemoryUsage", mem, v < 0.15, 300, "warning"),
        ("DiskSpaceLow", disk, v < 0.10, 600, "critical"),
        ("HighDiskIO", io, v > 0.80, 300, "warning"),
        ("HighNetworkTraffic", net, v > 1e9, 60, "critical"),
        ("InstanceDown", up, v == 0, 300, "critical"),
        ("HighLoadAverage", load_pair, v > F.col("limit"), 300, "warning"),
        ("AppMemoryUsageHigh", app_mem, v > 500_000_000, 180, "warning"),
        ("AppResponseTimeHigh", resp, v > 1, 120, "critical"),
        ("AppErrorRateHigh", err_share, v > 0.05, 300, "critical"),
        ("DatabaseQueryTimeHigh", db, v > 2, 180, "critical"),
        ("CacheMissRateHigh", cache, v > 0.2, 300, "warning"),
        ("QueueLengthHigh", queue, v > 100, 600, "warning"),
        ("ContainerRestarting", restarts, v > 5, 300, "critical"),
    ]


def metric_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Pending and firing states of all fourteen alert rules per target and step."""
    parts = [
        mx.alert_states(values.select("step", "labels", "value", *([c for c in ["limit"] if c in values.columns])),
                        cond, GRID, hold, name, severity)
        for name, values, cond, hold, severity in alert_rules(spark, folder)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


METRIC_COMBINE_SQL = f"""
WITH {_pairs_sql("metric IN ('http_request_duration_seconds_sum', 'http_request_duration_seconds_count')")},
r AS (SELECT step, metric, labels, sum(CASE WHEN value < pv THEN value ELSE value - pv END)
                                   / (epoch_us(max(ts)) - epoch_us(min(pts))) * 1e6 AS rate
      FROM j GROUP BY step, metric, labels)
SELECT a.step, a.labels, a.rate / b.rate AS mean_seconds
FROM r a JOIN r b ON a.step = b.step AND a.labels = b.labels
WHERE a.metric = 'http_request_duration_seconds_sum' AND b.metric = 'http_request_duration_seconds_count' AND b.rate <> 0
"""


FORMAT_FILESYSTEM_SIZES_SQL = """
WITH e AS (
  SELECT *, CASE WHEN (lower(CAST(value AS VARCHAR)) = 'nan') THEN NULL
                 WHEN abs(value) >= pow(1024, 5) THEN 5 WHEN abs(value) >= pow(1024, 4) THEN 4
                 WHEN abs(value) >= pow(1024, 3) THEN 3 WHEN abs(value) >= pow(1024, 2) THEN 2
                 WHEN abs(value) >= 1024 THEN 1 ELSE 0 END AS ex
  FROM metric_samples WHERE metric IN ('node_filesystem_size_bytes', 'node_filesystem_avail_bytes')
)
SELECT metric, labels, ts, value,
       CASE WHEN ex IS NULL THEN NULL
            ELSE printf('%.2f', value / pow(1024, ex)) || ' ' || (['B', 'KB', 'MB', 'GB', 'TB', 'PB'])[ex + 1] END AS size_text
FROM e
"""


METRIC_QUANTILE_SQL = f"""
WITH {_pairs_sql("metric = 'http_request_duration_seconds_bucket'")},
r AS (SELECT step, labels, sum(CASE WHEN value < pv THEN value ELSE value - pv END)
                           / (epoch_us(max(ts)) - epoch_us(min(pts))) * 1e6 AS rate
      FROM j GROUP BY step, labels),
b AS (SELECT step, labels['le'] AS le,
             CASE WHEN labels['le'] = '+Inf' THEN 'inf'::DOUBLE ELSE TRY_CAST(labels['le'] AS DOUBLE) END AS bound,
             sum(rate) AS v
      FROM r GROUP BY 1, 2, 3),
t AS (SELECT step, max(v) FILTER (WHERE le = '+Inf') AS total,
             max(bound) FILTER (WHERE bound < 'inf'::DOUBLE) AS max_finite FROM b WHERE bound IS NOT NULL GROUP BY step),
o AS (SELECT b.step, b.bound, b.v, t.total, t.max_finite,
             coalesce(lag(b.bound) OVER w, 0) AS pb, coalesce(lag(b.v) OVER w, 0) AS pv
      FROM b JOIN t ON b.step = t.step WHERE b.bound IS NOT NULL
      WINDOW w AS (PARTITION BY b.step ORDER BY b.bound)),
f AS (SELECT *, row_number() OVER (PARTITION BY step ORDER BY bound) AS rn FROM o WHERE total > 0 AND v >= 0.95 * total)
SELECT step, CASE WHEN bound = 'inf'::DOUBLE THEN max_finite
                  ELSE pb + (bound - pb) * (0.95 * total - pv) / (v - pv) END AS quantile
FROM f WHERE rn = 1
"""


CPU_BUSY_ALERTS_SQL = f"""
WITH {_pairs_sql("metric = 'node_cpu_seconds_total' AND labels['mode'] = 'idle'")},
l AS (SELECT *, row_number() OVER (PARTITION BY step, labels ORDER BY ts DESC) AS rn FROM j),
r AS (SELECT step, labels, (CASE WHEN value < pv THEN value ELSE value - pv END)
                           / (epoch_us(ts) - epoch_us(pts)) * 1e6 AS irate FROM l WHERE rn = 1),
b AS (SELECT step, labels['instance'] AS instance, 100 - 100 * avg(irate) AS busy FROM r GROUP BY 1, 2),
h AS (SELECT *, (epoch_us(step) - epoch_us(TIMESTAMPTZ '2024-03-10 00:00:00+00')) // 15000000 AS k FROM b WHERE busy > 85),
isl AS (SELECT *, k - row_number() OVER (PARTITION BY instance ORDER BY k) AS grp FROM h),
runs AS (SELECT *, min(k) OVER (PARTITION BY instance, grp) AS k0 FROM isl)
SELECT step, instance, busy, CASE WHEN (k - k0) * 15 >= 120 THEN 'firing' ELSE 'pending' END AS state,
       'critical' AS severity
FROM runs
"""



SCRAPE_INTERVAL = 15


def scrape_gaps(spark: SparkSession, folder: str, factor: float = 2.0) -> DataFrame:
    """Missed scrapes: per up series, each pause between consecutive samples longer than twice the interval.

    Samples are the ``up`` series (NaN and repeats dropped); a gap is reported
    with its start (last sample before), end (first sample after) and the
    number of scrapes missed. Neighbours come from the bucketed series
    operator, so a long series is never gathered in one task.
    """
    s = mx.with_neighbours(mx.samples(_samples(spark, folder), ["up"]))
    gap_us = F.col("ts_us") - F.col("prev_us")
    gaps = s.filter(F.col("prev_us").isNotNull() & (gap_us > F.lit(factor * SCRAPE_INTERVAL * 1_000_000)))
    return gaps.select(
        F.col("labels")["instance"].alias("instance"),
        F.timestamp_micros("prev_us").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        (F.round(gap_us / F.lit(SCRAPE_INTERVAL * 1_000_000)) - 1).cast("long").alias("missed_scrapes"),
    )


SCRAPE_GAPS_SQL = """
WITH s AS (SELECT DISTINCT metric, labels, ts, value FROM metric_samples
           WHERE metric = 'up' AND lower(CAST(value AS VARCHAR)) <> 'nan'),
p AS (SELECT labels, ts, lag(ts) OVER (PARTITION BY labels ORDER BY ts, value) AS pts FROM s)
SELECT labels['instance'] AS instance, pts AS gap_start, ts AS gap_end,
       CAST(round((epoch_us(ts) - epoch_us(pts)) / 15000000.0) - 1 AS BIGINT) AS missed_scrapes
FROM p WHERE pts IS NOT NULL AND epoch_us(ts) - epoch_us(pts) > 30000000
"""


def server_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every panel of the server overview at each step: CPU, memory, disk, network, temperature and latency."""

    def latest(metric, where=None):
        return mx.instant(mx.samples(_seen(spark, folder), [metric], where), GRID, RANGE)

    def growth(metric):
        return _rates(spark, folder, metric).withColumnRenamed("rate", "value")

    used = lambda free: (100 - 100 * free).alias("value")
    idle = mx.by_labels(mx.rate(idle_cpu(spark, folder), GRID, RANGE), "rate", ["instance"], "avg")
    free = _ratio(latest("node_memory_MemAvailable_bytes"), latest("node_memory_MemTotal_bytes"), "value", "value")
    no_labels = F.create_map().cast("map<string,string>").alias("labels")
    panels = {
        "cpu_usage": idle.select("step", "labels", used(F.col("value"))),
        "memory_usage": free.select("step", "labels", used(F.col("value"))),
        "disk_io": growth("node_disk_io_time_seconds_total"),
        "network_receive": growth("node_network_receive_bytes_total"),
        "network_transmit": growth("node_network_transmit_bytes_total"),
        "temperature": mx.by_labels(latest("node_thermal_zone_temp", F.col("labels")["zone"] == "cpu"), "value", [], "avg"),
        "request_latency": metric_quantile(spark, folder).select("step", no_labels, F.col("quantile").alias("value")),
    }
    rows = [df.where("value IS NOT NULL").select(F.lit(name).alias("panel"), "step", "labels", "value") for name, df in panels.items()]
    return reduce(DataFrame.unionAll, rows)


def _rates_sql(where: str) -> str:
    return f"""WITH {_pairs_sql(where)}
SELECT metric, step, labels, sum(CASE WHEN value < pv THEN value ELSE value - pv END)
                             / (epoch_us(max(ts)) - epoch_us(min(pts))) * 1e6 AS value
FROM j GROUP BY ALL"""


_PLAIN_RATES = ["node_disk_io_time_seconds_total", "node_network_receive_bytes_total", "node_network_transmit_bytes_total"]

SERVER_DASHBOARD_SQL = f"""
WITH idle AS ({_rates_sql("metric = 'node_cpu_seconds_total' AND labels['mode'] = 'idle'")}),
plain AS ({_rates_sql(f"metric IN {tuple(_PLAIN_RATES)}")}),
latency AS ({METRIC_QUANTILE_SQL}),
c AS ({_clean_sql("metric IN ('node_memory_MemAvailable_bytes', 'node_memory_MemTotal_bytes') OR metric = 'node_thermal_zone_temp' AND labels['zone'] = 'cpu'")}),
r AS (SELECT g.step, c.*, row_number() OVER (PARTITION BY g.step, metric, labels ORDER BY ts DESC, value DESC) AS rn
      FROM ({_steps_sql(15)}) g JOIN c ON c.ts > g.step - INTERVAL 5 MINUTE AND c.ts <= g.step),
l AS (SELECT * FROM r WHERE rn = 1)
SELECT 'cpu_usage' AS panel, step, MAP {{'instance': labels['instance']}} AS labels, 100 - 100 * avg(value) AS value FROM idle GROUP BY 2, 3
UNION ALL SELECT 'memory_usage', a.step, a.labels, 100 - 100 * a.value / t.value FROM l a JOIN l t ON a.step = t.step AND a.labels = t.labels
  WHERE a.metric = 'node_memory_MemAvailable_bytes' AND t.metric = 'node_memory_MemTotal_bytes' AND t.value <> 0
UNION ALL SELECT CASE metric WHEN '{_PLAIN_RATES[0]}' THEN 'disk_io' WHEN '{_PLAIN_RATES[1]}' THEN 'network_receive' ELSE 'network_transmit' END,
  step, labels, value FROM plain
UNION ALL SELECT 'temperature', step, MAP {{}}, avg(value) FROM l WHERE metric = 'node_thermal_zone_temp' GROUP BY step
UNION ALL SELECT 'request_latency', step, MAP {{}}, quantile FROM latency
"""


def outages(up: DataFrame) -> DataFrame:
    """Longest runs of samples with value 0 per series: ``labels``, ``skey``, ``started_at`` and ``ended_at``, NULL if still on."""
    lowest = up.groupBy("skey", "ts").agg(F.first("labels").alias("labels"), F.min("value").alias("value"))
    in_order = Window.partitionBy("skey").orderBy("ts")
    down = F.col("value") == 0
    turns = lowest.select("skey", "labels", "ts", down.alias("down"), F.coalesce(F.lag(down).over(in_order), F.lit(False)).alias("was_down")).where("down <> was_down")
    return turns.withColumn("ended_at", F.lead("ts").over(in_order)).where("down").select("labels", "skey", F.col("ts").alias("started_at"), "ended_at")


def outage_context(spark: SparkSession, folder: str) -> DataFrame:
    """Per outage of a monitored host, the last line that the host logged before it, and how many it logged meanwhile.

    The starts and ends of outages are put among the log lines of their host. One pass in
    order of time then knows, at each of them, the line before it and the number of lines
    so far, so that no outage is compared with all lines.
    """
    found = outages(mx.samples(_samples(spark, folder), ["up"])).withColumn("host", F.substring_index(F.col("labels")["instance"], ":", 1))
    syslog = read_table(spark, folder, "log_lines").where("tag = 'system.syslog'").select("ts", "log").distinct()
    lines = parse_syslog(syslog.withColumnRenamed("ts", "at")).join(found.select("host").distinct(), "host", "left_semi")
    # At equal times, a mark comes before the lines; the end of an outage that is still on comes after all.
    marks = F.explode(F.array(F.struct(F.lit(True).alias("is_start"), F.col("started_at").alias("at")), F.struct(F.lit(False).alias("is_start"), F.col("ended_at").alias("at"))))
    marked = found.select("host", "skey", "labels", "started_at", "ended_at", marks.alias("mark")).select("*", "mark.*").drop("mark")
    both = marked.unionByName(lines.select("host", "at", "log"), allowMissingColumns=True)
    in_order = Window.partitionBy("host").orderBy(F.asc_nulls_last("at"), F.asc_nulls_first("log")).rowsBetween(Window.unboundedPreceding, 0)
    seen = both.withColumns({"last_line": F.last("log", ignorenulls=True).over(in_order), "lines": F.count("log").over(in_order)}).where("skey IS NOT NULL")
    per_outage = seen.groupBy("skey", "started_at").agg(
        F.first("labels").alias("labels"), F.first("ended_at").alias("ended_at"), F.max(F.when(F.col("is_start"), F.col("last_line"))).alias("last_line"),
        (F.max("lines") - F.min("lines")).alias("lines_during"))
    return per_outage.select("labels", "started_at", "ended_at", "last_line", "lines_during")


OUTAGE_CONTEXT_SQL = r"""
WITH u AS (SELECT labels, ts, min(value) AS v FROM metric_samples WHERE metric = 'up' AND lower(CAST(value AS VARCHAR)) <> 'nan' GROUP BY 1, 2),
t AS (SELECT labels, ts, v = 0 AS down, coalesce(lag(v = 0) OVER (PARTITION BY labels ORDER BY ts), false) AS was_down FROM u),
c AS (SELECT labels, ts, down, lead(ts) OVER (PARTITION BY labels ORDER BY ts) AS ended_at FROM t WHERE down <> was_down),
o AS (SELECT labels, ts AS started_at, ended_at, split_part(labels['instance'], ':', 1) AS host FROM c WHERE down),
l AS (SELECT DISTINCT ts, log, regexp_extract(log, '^[A-Z][a-z]{2} +[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} (\S+) [^\s\[:]+(\[[0-9]+\])?: ', 1) AS host
      FROM log_lines WHERE tag = 'system.syslog')
SELECT o.labels, started_at, ended_at, arg_max(log, (l.ts, log)) FILTER (WHERE l.ts < started_at) AS last_line,
       count(*) FILTER (WHERE l.ts >= started_at AND (ended_at IS NULL OR l.ts < ended_at)) AS lines_during
FROM o LEFT JOIN l ON o.host = l.host GROUP BY 1, 2, 3
"""
