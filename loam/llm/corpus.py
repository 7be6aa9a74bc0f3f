"""What the corpus operations share: reading tables, word rules and written intermediate results."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.session import fresh_path, table_path, use_utc

#: Columns of the documents table and their types.
DOCUMENT_COLUMNS = {"doc_id": "long", "text": "string", "lang": "string", "source": "string", "n_chars": "long"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a corpus folder."""
    return use_utc(spark).read.parquet(table_path(folder, name))


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Compute a table once: write it to the shared folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that
    did it, and Spark knows its true size when it plans a join.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    pure = F.octet_length(text) == F.length(text)
    return F.when(pure, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The words of a text, split at blanks, tabs and line breaks; none for NULL."""
    return F.coalesce(F.array_remove(F.split(text, "[ \\t-\\r]+"), ""), F.array().cast("array<string>"))


def row_key(docs: DataFrame) -> DataFrame:
    """Add ``id_key`` and ``text_key``, 64-bit hashes that together name a document row and are never NULL.

    Rows that share both hold the same text under the same id, so whatever is derived
    from one holds for the other.
    """
    return docs.withColumns({"id_key": F.xxhash64("doc_id"), "text_key": F.xxhash64("text")})


def join_rows(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join documents with what was found for their rows, named by the keys of :func:`row_key`.

    The keys get names of their own, so that all columns of the documents keep their values.
    """
    keys = {"id_key": "__id_key", "text_key": "__text_key"}
    keyed = docs.withColumns({"__id_key": F.xxhash64("doc_id"), "__text_key": F.xxhash64("text")})
    return keyed.join(found.withColumnsRenamed(keys), list(keys.values()), how)


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document belongs to the part (one in ``parts``) that models never learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == 0
