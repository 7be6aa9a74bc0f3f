"""File sources: named formats, CSV variants, JSON with corrupt records, text.

Paths may be local, HDFS or object-store URIs; only the scheme differs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loam.functions.numeric import decimal_text

FORMATS = ("parquet", "csv", "json", "orc", "text", "avro")


def scan_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None,
               **options) -> DataFrame:
    """Load a path in a named format; an unknown format raises ``ValueError``.

    CSV defaults to a header row.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format: {fmt}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", options.pop("header", True))
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


#: How CSV files are written and read so that every text survives: blanks, quotes, commas and line breaks.
CSV_TEXT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Header CSV under a declared schema.

    An empty field, or one that can't be read as its type, gets its column's
    default (NULL if it has none); the row's other fields are untouched.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    raw = spark.read.schema(texts).options(**CSV_TEXT, multiLine=True).csv(path)

    def typed(f: T.StructField) -> Column:
        field = F.nullif(F.col(f"`{f.name}`"), F.lit(""))
        value = decimal_text(field) if isinstance(f.dataType, T.DoubleType) else field.try_cast(f.dataType)
        return F.coalesce(value, F.lit((defaults or {}).get(f.name)).cast(f.dataType)).alias(f.name)

    return raw.select(*[typed(f) for f in schema])


def scan_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column read as text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",", columns: list[str] | None = None) -> DataFrame:
    """Header CSV with inferred types, a delimiter and an optional column subset."""
    df = spark.read.option("header", True).option("inferSchema", True).option("sep", sep).csv(path)
    return df.select(*columns) if columns else df


def scan_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Parquet scan; a column subset is pruned at the reader."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def scan_json(spark: SparkSession, path: str, schema: T.StructType | str, multiline: bool = False,
              corrupt_column: str = "_corrupt_record") -> DataFrame:
    """JSON documents or JSON lines under a schema, malformed input kept in a corrupt-record column.

    Use :func:`split_corrupt` to separate good from bad rows: Spark refuses
    queries over a raw scan that reference only the corrupt-record column, so
    both sides keep every column.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    full = T.StructType(list(schema.fields) + [T.StructField(corrupt_column, T.StringType(), True)])
    df = (
        spark.read.schema(full)
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt_column)
        .json(path)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )
    return df


def split_corrupt(df: DataFrame, corrupt_column: str = "_corrupt_record") -> tuple[DataFrame, DataFrame]:
    """(good rows without the corrupt column, bad rows with every column).

    Both predicates also read the first data column, so the scan never
    references the corrupt-record column alone and needs no cached copy.
    """
    data_col = next(c for c in df.columns if c != corrupt_column)
    touch = F.coalesce(F.length(F.col(data_col).cast("string")), F.lit(0)) >= 0
    bad = F.col(corrupt_column).isNotNull() & touch
    good = F.col(corrupt_column).isNull() & touch
    return df.filter(good).drop(corrupt_column), df.filter(bad)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in a ``value`` column."""
    return spark.read.text(path)


def newer_than(df: DataFrame, time_col: str, mark) -> DataFrame:
    """Rows strictly newer than ``mark``.

    The filter is a plain comparison, so it reaches the Parquet scan as a
    pushed filter and skips row groups older than the mark.
    """
    from loam.functions.times import as_timestamp

    return df.filter(F.col(time_col) > as_timestamp(mark))


def scan_incremental(df: DataFrame, time_col: str, mark) -> tuple[DataFrame, object]:
    """Rows strictly newer than ``mark`` and the next mark (largest time read, else ``mark``)."""
    from loam.functions.times import utc_from_micros

    fresh = newer_than(df, time_col, mark)
    row = fresh.agg(F.unix_micros(F.max(time_col)).alias("m")).first()
    return fresh, (utc_from_micros(row["m"]) if row and row["m"] is not None else mark)


# Syllables of generated names; every field of a generated row comes from a hash of (seed, row number).
NAME_SYLLABLES = ["ka", "lo", "mi", "ra", "ven", "tor", "sel", "an", "qu", "dax"]
STREETS = ["Main St", "Oak Ave", "Pine Rd", "Lake Dr", "Hill Way"]


def generate_records(spark: SparkSession, rows: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """Exactly ``rows`` synthetic person records, reproducible from the seed.

    The rows come from ``spark.range`` spread over the cluster; every field is
    an expression of a hash of (seed, id), so no driver loop produces data and
    reruns give the same table.
    """
    base = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    h = lambda salt: F.abs(F.xxhash64(F.lit(seed), F.lit(salt), F.col("id")))
    syl = F.array(*[F.lit(x) for x in NAME_SYLLABLES])
    street = F.array(*[F.lit(x) for x in STREETS])
    pick = lambda arr, salt, n: F.element_at(arr, (h(salt) % n + 1).cast("int"))
    first = F.initcap(F.concat(pick(syl, "f1", len(NAME_SYLLABLES)), pick(syl, "f2", len(NAME_SYLLABLES))))
    last = F.initcap(F.concat(pick(syl, "l1", len(NAME_SYLLABLES)), pick(syl, "l2", len(NAME_SYLLABLES))))
    created = F.timestamp_seconds(F.lit(1_577_836_800) + h("created") % (4 * 365 * 86400))
    return base.select(
        F.substring(F.sha2(F.concat_ws("-", F.lit(str(seed)), F.col("id").cast("string")), 256), 1, 32).alias("id"),
        F.concat_ws(" ", first, last).alias("name"),
        F.lower(F.concat(first, F.lit("."), last, F.lit("@mail.example"))).alias("email"),
        F.format_string("+00 %03d %04d", h("p1") % 1000, h("p2") % 10000).alias("phone_number"),
        F.format_string("%d %s", h("a") % 999 + 1, pick(street, "s", len(STREETS))).alias("address"),
        F.date_format(F.date_sub(F.lit("2005-01-01").cast("date"), (h("dob") % 20000).cast("int")), "yyyy-MM-dd")
        .alias("date_of_birth"),
        F.date_format(created, "yyyy-MM-dd HH:mm:ss").alias("created_at"),
        F.date_format(created + F.make_interval(days=(h("upd") % 365).cast("int")), "yyyy-MM-dd HH:mm:ss")
        .alias("updated_at"),
        F.when(h("st") % 2 == 0, "active").otherwise("inactive").alias("status"),
        (F.lit(10.50) + (h("amt") % 99050) / 100.0).alias("transaction_amount"),
    )
