"""Log and trace operators: JSON and syslog parsing, secret filtering, routing, sampling.

Collected records are ``(ts, tag, log)``; application records are JSON
objects, system records syslog lines without a year.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam.operators.relational import top_k_per_group

# Fields of an application log record.
APP_RECORD = (
    "level variant, service variant, msg string, trace_id string, span_id string, parent_id string, "
    "duration_ms double, path string"
)
# 'Mon D HH:mm:ss host program[pid]: message', the day padded to two places by a space.
SYSLOG_LINE = r"(?s)^([A-Z][a-z]{2}) +([0-9]{1,2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) (\S+) ([^\s\[:]+)(?:\[([0-9]+)\])?: (.*)\z"


def is_json_object(c) -> Column:
    """Whether text is a valid JSON object (not an array, scalar, cut-off or empty text)."""
    col = F.col(c) if isinstance(c, str) else c
    # The parser stops at the end of the first value; as the only member and the only
    # element of a larger value, a text with anything after it no longer parses as such.
    opens = col.rlike(r"^[ \t\r\n]*\{")
    only_member = F.json_object_keys(F.concat(F.lit('{"v":'), col, F.lit("}"))) == F.array(F.lit("v"))
    only_element = F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1
    return F.coalesce(opens & only_member & only_element, F.lit(False))


def parsed_objects(df: DataFrame, column: str, fields: Column, name: str) -> DataFrame:
    """Rows whose text is a valid JSON object, with ``fields`` of it as column ``name``.

    The generator has Spark check and parse each text once, however often later steps
    filter on its fields.
    """
    return df.select("*", F.explode(F.when(is_json_object(column), F.array(fields))).alias(name))


def text_only(member: Column) -> Column:
    """A JSON member (a variant) as text if it is a string, else NULL."""
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))


def last_members(c, kind: str) -> Column:
    """Top-level members of a JSON object as a map of ``kind``; of a repeated key, the last one."""
    entries = F.map_entries(F.from_json(F.col(c) if isinstance(c, str) else c, kind))
    later = lambda e, i: F.exists(F.slice(entries, i + 2, F.size(entries)), lambda other: other["key"] == e["key"])
    return F.map_from_entries(F.filter(entries, lambda e, i: ~later(e, i)))


def app_fields(df: DataFrame, column: str = "log") -> DataFrame:
    """Adds ``rec``: the parsed application fields when the text is a JSON object, else NULL."""
    parsed = F.from_json(F.col(column), APP_RECORD)
    parsed = parsed.withField("level", text_only(parsed["level"])).withField("service", text_only(parsed["service"]))
    return df.select("*", F.explode(F.array(F.when(is_json_object(column), parsed))).alias("rec"))  # parses once a row


def parse_json_prefixed(df: DataFrame, column: str = "log", prefix: str = "parsed.", env: str = "production") -> DataFrame:
    """Adds ``env`` and ``parsed``: top-level JSON members under prefixed keys, as text.

    Strings lose their quotes; numbers, booleans, objects and arrays become
    compact JSON text; JSON null becomes NULL. Non-objects give NULL.
    """
    members = last_members(column, "map<string,string>")
    prefixed = F.transform_keys(members, lambda k, v: F.concat(F.lit(prefix), k))
    return df.withColumn("env", F.lit(env)).withColumn(
        "parsed", F.when(is_json_object(column), prefixed)
    )


def drop_containing(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose column does not contain ``text`` (case-sensitive); NULL text is kept."""
    return df.filter(~F.coalesce(F.col(column).contains(text), F.lit(False)))


def parse_syslog(df: DataFrame, column: str = "log", year: int = 2024) -> DataFrame:
    """Adds event_time (UTC, with the supplied year), host, program, pid and message.

    A line not of the syslog form gives NULL in all five columns.
    """
    c = F.col(column)
    ok = c.rlike(SYSLOG_LINE)
    part = lambda i: F.when(ok, F.regexp_extract(c, SYSLOG_LINE, i))
    stamp = F.concat_ws(" ", F.lit(str(year)), part(1), part(2), part(3))
    pid = part(6)
    return df.select(
        "*",
        F.try_to_timestamp(stamp, F.lit("yyyy MMM d HH:mm:ss")).alias("event_time"),
        part(4).alias("host"),
        part(5).alias("program"),
        F.when(pid != "", pid.try_cast("int")).alias("pid"),
        part(7).alias("message"),
    )


def route_records(df: DataFrame, routes: list[tuple[str, str, str]]) -> DataFrame:
    """One output row per matching (record, route), from a single scan.

    ``routes`` holds (tag prefix, route name, destination template); the
    template may use ``{tag}`` and ``{date}`` (UTC yyyyMMdd). Unmatched and
    NULL tags are not routed.
    """
    fields = {"{tag}": F.col("tag"), "{date}": F.date_format("ts", "yyyyMMdd")}

    def route(name: str, template: str) -> Column:
        pieces = re.split(r"(\{tag\}|\{date\})", template)
        return F.struct(F.lit(name).alias("route"), F.concat(*[fields.get(p, F.lit(p)) for p in pieces]).alias("destination"))

    matches = [(F.col("tag").startswith(prefix), route(name, template)) for prefix, name, template in routes]
    routed = df.filter(reduce(or_, [fits for fits, _ in matches]))
    found = F.array_compact(F.array(*[F.when(fits, target) for fits, target in matches]))
    return routed.select("ts", "tag", F.inline(found), F.to_date("ts").alias("date"))


def unit_fraction(c) -> Column:
    """A fixed pseudo-random number in [0, 1) from a value's 64-bit hash."""
    col = F.col(c) if isinstance(c, str) else c
    return F.pmod(F.xxhash64(col), F.lit(1 << 30)).cast("double") / float(1 << 30)


def sample_traces(spans: DataFrame, rates: dict[str, float], default_rate: float) -> DataFrame:
    """Records of the traces kept by per-service probabilistic sampling.

    A trace's service is the service of its root record (no parent). The
    keep decision is a fixed function of the trace id alone, so all records
    of a trace survive or go together; traces without a root are dropped.
    The rate table is as small as the service list, so it is inlined.
    """
    rate = F.lit(default_rate)
    for service, r in rates.items():
        rate = F.when(F.col("root_service") == service, F.lit(r)).otherwise(rate)
    roots = (
        spans.filter(F.col("parent_id").isNull() & F.col("trace_id").isNotNull())
        .groupBy("trace_id")
        .agg(F.min("service").alias("root_service"))
    )
    kept = roots.filter(unit_fraction("trace_id") < rate).select("trace_id")
    return spans.join(kept, "trace_id", "left_semi")


def rate_limit_roots(roots: DataFrame, per_second: int) -> DataFrame:
    """Per (service, second): distinct root traces and how many are admitted (at most ``per_second``)."""
    per = roots.groupBy("service", F.date_trunc("second", "ts").alias("second")).agg(
        F.countDistinct("trace_id").alias("traces")
    )
    return per.withColumn("kept", F.least(F.col("traces"), F.lit(per_second)).cast("long"))


def admitted_traces(roots: DataFrame, per_second: int) -> DataFrame:
    """The trace ids admitted: the first ``per_second`` per (service, second) by trace id.

    The ranking runs in two salted rounds, so even a burst second does not
    gather its roots in one task.
    """
    firsts = roots.groupBy("service", F.date_trunc("second", "ts").alias("second"), "trace_id").agg(
        F.min("ts").alias("ts")
    )
    top = top_k_per_group(firsts, ["service", "second"], [F.col("trace_id")], per_second, salt_on="trace_id")
    return top.select("trace_id")
