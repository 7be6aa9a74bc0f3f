"""Time column functions: strict parsing, date parts and fixed-step grids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict shapes checked before parsing, so surrounding blanks or short fields never parse.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c, fmt: str = TIMESTAMP_FORMAT, shape: str | None = TIMESTAMP_SHAPE) -> Column:
    """Text to timestamp under ``fmt`` in the session zone; anything else gives NULL.

    Impossible dates give NULL (the parser resolves strictly) and, with the
    default shape, so do surrounding blanks and other layouts.
    """
    col = _col(c)
    parsed = F.try_to_timestamp(col, F.lit(fmt))
    return F.when(col.rlike(shape), parsed) if shape else parsed


def parse_date(c, fmt: str = DATE_FORMAT, shape: str | None = DATE_SHAPE) -> Column:
    """Text to date under ``fmt``; impossible dates and other layouts give NULL."""
    col = _col(c)
    parsed = F.to_date(F.try_to_timestamp(col, F.lit(fmt)))
    return F.when(col.rlike(shape), parsed) if shape else parsed


def date_parts(c) -> list[Column]:
    """Year, month and day of a date or timestamp, as three named columns."""
    col = _col(c)
    return [F.year(col).alias("year"), F.month(col).alias("month"), F.dayofmonth(col).alias("day")]


def as_timestamp(value) -> Column:
    """A literal instant from a datetime (naive values are read as UTC) or 'yyyy-MM-dd HH:mm:ss' UTC text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def utc_from_micros(micros: int) -> dt.datetime:
    """An aware UTC datetime from microseconds since the epoch."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def epoch_millis(c) -> Column:
    """Whole milliseconds since the epoch (microseconds truncated)."""
    return F.unix_millis(_col(c))
