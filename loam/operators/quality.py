"""Validation and integrity checks: schema conformance, rules, keys and constraints.

Each check is one aggregate pass (or one join for foreign keys) that returns
a small report table; offending rows can be listed with the same predicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loam.functions.numeric import decimal_text


def _readable_as(c: Column, target: T.DataType) -> Column:
    """Whether non-NULL text can be read as the target type."""
    if isinstance(target, (T.DoubleType, T.FloatType)):
        return decimal_text(c).isNotNull()
    if isinstance(target, T.StringType):
        return F.lit(True)
    return c.try_cast(target).isNotNull()


def conform_schema(df: DataFrame, expected: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Per column of the expected or actual schema: types, agreement, bad values and NULL violations.

    A configured old name is renamed first when present. ``matches`` needs
    the same position and type; ``bad_values`` counts non-NULL values that
    cannot be read as the expected type (0 when types agree or the column is
    missing); ``null_violations`` counts NULLs in a column declared not null.
    All counts come from one aggregate pass.
    """
    if renames:
        df = df.withColumnsRenamed({old: new for old, new in renames.items() if old in df.columns})
    actual = {f.name: (i, f.dataType) for i, f in enumerate(df.schema.fields)}
    wanted = {f.name: (i, f.dataType, f.nullable) for i, f in enumerate(expected.fields)}
    names = [f.name for f in expected.fields] + [f.name for f in df.schema.fields if f.name not in wanted]
    aggs, rows = [], []
    for k, name in enumerate(names):
        exp, act = wanted.get(name), actual.get(name)
        bad = F.lit(0).cast("long")
        nulls = F.lit(0).cast("long")
        if exp and act and exp[1] != act[1]:
            c = F.col(name)
            bad = F.count_if(c.isNotNull() & ~_readable_as(c, exp[1]))
        if exp and act and not exp[2]:
            nulls = F.count_if(F.col(name).isNull())
        aggs += [bad.alias(f"b{k}"), nulls.alias(f"n{k}")]
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(exp[1].simpleString() if exp else None).cast("string").alias("expected_type"),
                F.lit(act[1].simpleString() if act else None).cast("string").alias("actual_type"),
                F.lit(bool(exp and act and exp[0] == act[0] and exp[1] == act[1])).alias("matches"),
                F.col(f"b{k}").cast("long").alias("bad_values"),
                F.col(f"n{k}").cast("long").alias("null_violations"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def count_violations(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per rule with its violation count and pass flag; a NULL predicate is no violation."""
    aggs = [F.count_if(F.coalesce(pred, F.lit(False))).alias(f"r{i}") for i, (_, pred) in enumerate(rules)]
    rows = [
        F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("violations"), (F.col(f"r{i}") == 0).alias("passed"))
        for i, (name, _) in enumerate(rules)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column in table order: NULL count and whether it is zero."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), (F.col(f"n{i}") == 0).alias("passed"))
        for i, c in enumerate(df.columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def failed_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Adds ``failed`` (broken rule names in rule order) and ``valid`` (none broken)."""
    names = F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules])
    failed = F.filter(names, lambda x: x.isNotNull())
    return df.withColumn("failed", failed).withColumn("valid", F.size("failed") == 0)


def rule_violations(checks: list[tuple[str, str, DataFrame, Column]]) -> DataFrame:
    """Violation counts of named rules over possibly different tables.

    ``checks`` holds (rule, table name, table, violation predicate); each
    table is scanned once for all of its rules.
    """
    by_table: dict[str, list[tuple[str, DataFrame, Column]]] = {}
    for rule, table, df, pred in checks:
        by_table.setdefault(table, []).append((rule, df, pred))
    parts = []
    for table, items in by_table.items():
        df = items[0][1]
        aggs = [F.count_if(F.coalesce(pred, F.lit(False))).alias(f"r{i}") for i, (_, _, pred) in enumerate(items)]
        rows = [
            F.struct(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.col(f"r{i}").alias("violations"))
            for i, (rule, _, _) in enumerate(items)
        ]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """Keys occurring in more than one row, plus one row for NULL keys if any.

    Grouping uses map-side partial counts, so a repeated hot key is counted
    without gathering its rows.
    """
    counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("key_value").isNull() | (F.col("rows") > 1)).select(
        F.lit(table).alias("table_name"), "key_value", "rows"
    )


def orphans(child: DataFrame, child_key: str, child_id: str, parent: DataFrame, parent_key: str,
            table: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row (an anti join on distinct parent keys)."""
    parents = parent.select(F.col(parent_key).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    kids = child.filter(F.col(child_key).isNotNull())
    missing = kids.join(parents, kids[child_key] == parents["__k"], "left_anti")
    return missing.select(
        F.lit(table).alias("child_table"), F.col(child_id).alias("child_id"), F.col(child_key).alias("parent_key")
    )
