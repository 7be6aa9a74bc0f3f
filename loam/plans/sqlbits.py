"""Fragments of reference SQL (DuckDB dialect) shared by the jobs' reference queries.

Each fragment spells out, in plain SQL, the same rule as the matching Column
function, so a job's result can be checked against an independent engine.
"""

from __future__ import annotations

STRIP = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip_sql(c: str) -> str:
    """Text without characters U+0000 to U+0020 at either end."""
    return STRIP.format(c=c)


def decimal_sql(c: str) -> str:
    """Trimmed plain decimal text as DOUBLE, else NULL."""
    s = strip_sql(c)
    return f"(CASE WHEN regexp_full_match({s}, '{DECIMAL}') THEN TRY_CAST({s} AS DOUBLE) END)"


def strict_ts_sql(c: str) -> str:
    """'yyyy-MM-dd HH:mm:ss' text as TIMESTAMP, else NULL."""
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)")


def strict_date_sql(c: str) -> str:
    """'yyyy-MM-dd' text as DATE, else NULL."""
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)")


def utc(c: str) -> str:
    """A TIMESTAMPTZ as a naive UTC TIMESTAMP, whatever the session zone."""
    return f"({c} AT TIME ZONE 'UTC')"
