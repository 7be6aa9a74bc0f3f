"""Relational building blocks: fills, filters, lookups, dedup and small reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Keep the named columns (in that order) and/or drop others; unknown drops are ignored."""
    out = df.select(*keep) if keep else df
    return out.drop(*(drop or []))


def evolve_schema(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename old columns to their new names; a mapping whose old column is absent does nothing."""
    present = {old: new for old, new in renames.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def join_inner(df: DataFrame, other: DataFrame, key: str | list[str]) -> DataFrame:
    """Inner equi-join with the key columns first."""
    return df.join(other, on=key, how="inner")


def sort_rows(df: DataFrame, cols: list[str], descending: list[bool] | None = None) -> DataFrame:
    """Multi-column sort, ascending with NULLs first unless a column is marked descending."""
    descending = descending or [False] * len(cols)
    return df.orderBy(*[F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_first()
                        for c, d in zip(cols, descending)])


def agg_by_key(df: DataFrame, key: str | list[str], value: str, how: str, out: str) -> DataFrame:
    """Grouped sum, mean, count, min or max of one column."""
    fn = {"sum": F.sum, "avg": F.avg, "count": F.count, "min": F.min, "max": F.max}[how]
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(fn(value).alias(out))


def filter_bound_and_region(df: DataFrame, column: str, bound: float, places: DataFrame, region: str,
                            place_col: str = "country") -> DataFrame:
    """Rows with ``column`` at or above ``bound`` whose place belongs to ``region``.

    ``places`` maps places to regions; the membership test is a semi join,
    so a place listed twice never multiplies rows.
    """
    members = places.filter(F.col("region") == F.lit(region)).select(place_col)
    return df.filter(F.col(column) >= F.lit(bound)).join(members, place_col, "left_semi")


def fill_nulls(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULLs per column; NaN in floating columns counts as NULL."""
    types = dict(df.dtypes)
    cols = []
    for name in df.columns:
        if name in values:
            c = F.col(name)
            if types[name] in ("double", "float"):
                c = F.when(~F.isnan(c), c)
            cols.append(F.coalesce(c, F.lit(values[name])).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def nan_as_null(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every floating column."""
    types = dict(df.dtypes)
    return df.select(
        *[
            F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if types[c] in ("double", "float") else F.col(c)
            for c in df.columns
        ]
    )


def left_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left outer equi-join on ``key``; repeated lookup keys multiply rows.

    Spark picks the strategy: a broadcast hash join when the lookup's measured
    size is under the broadcast threshold, a sort-merge join otherwise.
    """
    return df.join(lookup, on=key, how="left")


def keep_matching(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows whose key appears in ``keys`` (a semi join: no row is multiplied)."""
    return df.join(keys, on=on, how="left_semi")


def drop_matching(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows whose key does not appear in ``keys`` (an anti join)."""
    return df.join(keys, on=on, how="left_anti")


def first_per_key(df: DataFrame, key: str | list[str], order: Column) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value (a struct sorts field by field).

    This is a ``min`` aggregate over (order, row), so Spark combines rows
    map-side before the shuffle and a key with many rows never gathers them
    in one task, unlike a ranking window.
    """
    keys = [key] if isinstance(key, str) else key
    row = F.struct(*[F.col(c) for c in df.columns]).alias("__row")
    picked = df.groupBy(*keys).agg(F.min(F.struct(order.alias("__o"), row)).alias("__m"))
    return picked.select("__m.__row.*")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, salt_on: str | None = None,
                    buckets: int = 16) -> DataFrame:
    """The first ``k`` rows of each group in ``order``.

    Two ranking rounds keep a crowded group from landing in one task: rows
    are first ranked within (group, salt bucket), keeping k candidates per
    bucket, and only those candidates are ranked per group. ``salt_on`` names
    the column hashed into buckets (any column spreading the group's rows).
    """
    if salt_on is None:
        w = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") <= k).drop("__rank")
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(F.col(salt_on)), F.lit(buckets)))
    first = Window.partitionBy(*group, "__salt").orderBy(*order)
    candidates = salted.withColumn("__r", F.row_number().over(first)).filter(F.col("__r") <= k).drop("__r", "__salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn("__rank", F.row_number().over(final)).filter(F.col("__rank") <= k).drop("__rank")


def dedup_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One arbitrary row per key, with map-side partial aggregation."""
    keys = [key] if isinstance(key, str) else key
    return df.dropDuplicates(keys)


def quality_intersect(df: DataFrame, checks: list[Column]) -> DataFrame:
    """Distinct rows passing every check: ``filter(a).intersect(filter(b))`` in one scan."""
    cond = F.lit(True)
    for c in checks:
        cond = cond & F.coalesce(c, F.lit(False))
    return df.filter(cond).distinct()


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Typed count, mean, sample deviation, min and max of one column (NaN as NULL)."""
    c = F.col(column)
    c = F.when(~F.isnan(c), c)
    return df.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def table_totals(df: DataFrame, column: str) -> DataFrame:
    """One row: row count and grand total of a column (NULL when it has no value)."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(column).alias(column))


def paginate(df: DataFrame, order: list[Column], page: int, size: int) -> DataFrame:
    """One 1-based page of a totally ordered table, with its 1-based row number.

    ``offset`` and ``limit`` over a global sort run as a top-k per partition
    followed by a final merge, so only ``page * size`` rows per task move.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    first = (page - 1) * size
    top = df.orderBy(*order).limit(first + size)
    w = Window.orderBy(*order)
    return (
        top.withColumn("row_number", F.row_number().over(w).cast("long"))
        .filter(F.col("row_number") > first)
    )


def schema_roles(schema: T.StructType) -> dict[str, str]:
    """Role of each column: numeric (integer and floating), categorical (text) or other."""
    roles = {}
    for f in schema.fields:
        if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                                   T.DoubleType, T.DecimalType)):
            roles[f.name] = "numeric"
        elif isinstance(f.dataType, T.StringType):
            roles[f.name] = "categorical"
        else:
            roles[f.name] = "other"
    return roles


def missing_cells(df: DataFrame) -> DataFrame:
    """One row per column: its NULL count (NaN counts for floating columns), plus the row count.

    All counts come from a single aggregate pass, then unpivot to one row per
    column in table order.
    """
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        miss = F.col(c).isNull()
        if types[c] in ("double", "float"):
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.count_if(miss).alias(f"m{i}"))
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return df.agg(*aggs).select(F.col("__rows").alias("rows"), stacked)
