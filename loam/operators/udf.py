"""The one place where callers pass their own code: columns computed by their functions."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_row_function(df: DataFrame, name: str, fn: Column | Callable[[pd.DataFrame], pd.Series],
                       columns: list[str] | None = None) -> DataFrame:
    """Append a double column computed from each row.

    A ``Column`` expression is used as is and stays inside generated code.
    A Python function receives Arrow batches as pandas frames of ``columns``
    (default: the numeric columns) and returns one value per row; it runs in
    a vectorized pandas UDF, never row by row.
    """
    if isinstance(fn, Column):
        return df.withColumn(name, fn.cast("double"))
    if columns is None:
        numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
        columns = [c for c, t in df.dtypes if t in numeric or t.startswith("decimal")]

    @F.pandas_udf("double")
    def computed(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(fn(rows), index=rows.index).astype("float64")

    return df.withColumn(name, computed(F.struct(*[F.col(c) for c in columns])))


def map_rows(df: DataFrame, **functions: Callable[[dict], float | None]) -> DataFrame:
    """Append double columns, each computed by a Python function of the whole row.

    A function takes a dict of every column by name (NULL is ``None``) and
    returns a number or ``None``. Rows reach Python in Arrow batches.
    """

    def column(fn: Callable[[dict], float | None]) -> Column:
        @F.arrow_udf("double")
        def computed(rows: pa.Array) -> pa.Array:
            return pa.array([fn(row) for row in rows.to_pylist()], pa.float64())

        return computed(F.struct(*[F.col(f"`{c}`") for c in df.columns]))

    return df.withColumns({name: column(fn) for name, fn in functions.items()})
