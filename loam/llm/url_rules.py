"""Allow and block rules for URLs, looked up by hash prefixes.

A rule names a host and the start of a path and covers all subdomains. Every URL is
expanded into the expressions that a rule for it could have: each suffix of its host
with each start of its path. They meet the rules on a short prefix of their digests;
full digests then confirm the match, and the longest rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest on which URLs and rules are joined.
PREFIX_DIGITS = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")), F.coalesce(path, F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits
    if the URL's host is its host or a subdomain and the path starts with its path. The
    longest rule wins, then the one with the longer host; a rule listed with both
    verdicts blocks. Pages without a fitting rule, a URL or a host get no rule and the
    verdict ``otherwise``. Repeated rows stay; columns with the names of results are replaced.
    """
    rules = (
        rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
        .select(F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
        .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))  # block comes after allow
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .withColumn("rule_digest", _digest(F.col("rule")))
    )
    # Nothing longer than the longest rule can match: these three numbers bound the expressions of a URL.
    slashed = F.col("rule_path").endswith("/")
    labels, depth, lengths = rules.agg(
        F.max(F.size(F.split("rule_host", "\\."))),
        F.max(F.when(slashed, F.size(F.split("rule_path", "/")) - 1)),
        F.collect_set(F.when(~slashed, F.length("rule_path"))),
    ).first()

    host, path = url_parts(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    parts, folders = F.split("host", "\\."), F.slice(F.split("path", "/"), 1, depth or 1)
    count = F.size("parts")
    hosts = F.transform(F.sequence(F.greatest(F.lit(1), count + 1 - (labels or 1)), count), lambda i: F.array_join(F.slice("parts", i, count), "."))
    whole = F.transform(F.sequence(F.lit(1), F.size("folders")), lambda i: F.concat(F.array_join(F.slice("folders", 1, i), "/"), F.lit("/")))
    starts = [F.filter(whole, lambda start: F.startswith(F.col("path"), start))]
    starts += [F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(lengths)])] if lengths else []
    expressions = (
        pages.where("host != ''").select("host", "path").distinct()
        .withColumns({"parts": parts, "folders": folders})
        .select("host", "path", hosts.alias("hosts"), F.array_compact(F.concat(*starts)).alias("starts"))
        .select("host", "path", "starts", F.explode("hosts").alias("suffix"))
        .select("host", "path", F.explode("starts").alias("start"), "suffix")
        .select("host", "path", _digest(F.concat("suffix", "start")).alias("digest"))
    )
    short = lambda name: F.substring(name, 1, PREFIX_DIGITS)
    near = expressions.join(rules, short("digest") == short("rule_digest"))
    longest = F.struct(F.length("rule").alias("length"), F.length("rule_host").alias("host_length"), "rule", "verdict")
    # Rules that share only the prefix of the digest count for nothing.
    best = near.groupBy("host", "path").agg(F.max(F.when(F.col("digest") == F.col("rule_digest"), longest)).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        *pages.columns, F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )
