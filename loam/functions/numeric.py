"""Numeric column functions: tolerant parsing, bands, sizes and row arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loam.functions.text import strip_blanks

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Size units of the base-1024 formatter, smallest first.
SIZE_UNITS = ["B", "KB", "MB", "GB", "TB", "PB"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c) -> Column:
    """Read text as a double when, stripped of blanks, it is a plain decimal number.

    Thousands separators, currency signs, words and empty text give NULL, and
    so does anything Java's parser accepts beyond that (such as '1d' or
    'Infinity'). The job never fails on bad text.
    """
    body = strip_blanks(c)
    return F.when(body.rlike(DECIMAL_TEXT), body.try_cast("double"))


def nan_to_null(c) -> Column:
    """NULL for NaN; other values unchanged."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def value_band(c, high: float = 100.0, medium: float = 50.0) -> Column:
    """'High' above ``high``, 'Medium' above ``medium``, else 'Low'; NULL and NaN give NULL."""
    col = _col(c)
    return (
        F.when(col.isNull() | F.isnan(col), F.lit(None).cast("string"))
        .when(col > high, "High")
        .when(col > medium, "Medium")
        .otherwise("Low")
    )


def age_group(c, bound: float = 30, at_or_above: str = "Senior", below: str = "Junior") -> Column:
    """Inclusive two-way band: ``at_or_above`` from ``bound`` up, else ``below``; NULL stays NULL."""
    col = _col(c)
    return F.when(col.isNull(), F.lit(None).cast("string")).when(col >= bound, at_or_above).otherwise(below)


def row_product(df, a: str, b: str) -> Column:
    """``a * b`` when both columns exist in the frame, else the constant 0.0."""
    if a in df.columns and b in df.columns:
        return (F.col(a) * F.col(b)).cast("double")
    return F.lit(0.0)


def threshold_band(c, bands: list[tuple[float, str]], below: str) -> Column:
    """Colour band by ascending lower bounds: ``below`` under the first bound.

    ``bands`` is a list of (lower bound, label); a value takes the label of the
    highest bound it reaches. NULL and NaN give NULL.
    """
    col = _col(c)
    expr = F.when(col.isNull() | F.isnan(col), F.lit(None).cast("string"))
    for bound, label in sorted(bands, reverse=True):
        expr = expr.when(col >= bound, label)
    return expr.otherwise(below)


def format_bytes(c) -> Column:
    """Human-readable base-1024 size with exactly two decimals, e.g. '1.12 KB'.

    The value is divided by 1024 while it is at least 1024, up to PB; negative values stay in bytes. Rounding
    is to the nearest of the exact binary value with exact ties to even,
    which ``format_number`` (Java's DecimalFormat) provides; its thousands
    separators are removed. NULL and NaN give NULL.
    """
    col = _col(c).cast("double")
    exponent = F.lit(0)
    for power in range(1, len(SIZE_UNITS)):
        exponent = F.when(col >= float(1024 ** power), F.lit(power)).otherwise(exponent)
    scaled = col / F.pow(F.lit(1024.0), exponent)
    unit = F.element_at(F.array(*[F.lit(u) for u in SIZE_UNITS]), exponent + 1)
    text = F.regexp_replace(F.format_number(scaled, 2), ",", "")
    return F.when(col.isNotNull() & ~F.isnan(col), F.concat(text, F.lit(" "), unit))


def null_safe_sum(*cols) -> Column:
    """Sum of the columns with NULL parts skipped; 0 when all are NULL."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(_col(c).cast("double"), F.lit(0.0))
    return total


def integer_mean(c) -> Column:
    """Aggregate: integer sum of non-NULL values divided by their count, truncated toward zero."""
    col = _col(c).cast("long")
    return F.call_function("div", F.sum(col), F.nullif(F.count(col), F.lit(0)))
