"""Word and token counts over chat messages, as batch jobs.

Counting is a grouped aggregate with map-side partial counts, so the skewed
vocabulary (a few very frequent words) is combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.text import space_tokens, whitespace_tokens
from loam.sources.tables import read_table

CHAT_TOPIC = "chat-lines"
# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
JAVA_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def chat_lines(spark: SparkSession, folder: str, once: bool = False) -> DataFrame:
    """Chat message rows; with ``once`` a record delivered twice counts once."""
    m = read_table(spark, folder, "messages").filter(F.col("topic") == CHAT_TOPIC)
    return m.dropDuplicates(["topic", "partition_id", "msg_offset"]) if once else m


def count_tokens(df: DataFrame, tokens: Column) -> DataFrame:
    """One row per distinct token with its number of occurrences."""
    return df.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive counts of whitespace-separated tokens over all chat lines."""
    return count_tokens(chat_lines(spark, folder), whitespace_tokens("value"))


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write 'word<TAB>count' text lines."""
    counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value")).write.mode(
        "errorifexists").text(path)


WORD_COUNT_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word
           FROM messages WHERE topic = 'chat-lines' AND value IS NOT NULL)
SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY word
"""


def long_word_count(spark: SparkSession, folder: str, min_length: int = 6) -> DataFrame:
    """Counts of whitespace-separated tokens longer than five code points."""
    tokens = F.filter(F.split(F.col("value"), JAVA_WHITESPACE_RUN, -1), lambda t: F.length(t) >= min_length)
    return count_tokens(chat_lines(spark, folder), tokens)


LONG_WORD_COUNT_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+')) AS word
           FROM messages WHERE topic = 'chat-lines' AND value IS NOT NULL)
SELECT word, count(*) AS count FROM t WHERE length(word) > 5 GROUP BY word
"""


def top_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent upper-cased space-split words occurring more than once.

    Ties at the k-th place go to the smaller word, so reruns agree. The final
    ``orderBy().limit()`` is a top-k: each task keeps only its k best rows.
    """
    lines = chat_lines(spark, folder, once=True).filter(F.length("value") > 0)
    counts = count_tokens(lines, space_tokens("value")).filter(F.col("count") > 1)
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)


TOP_WORDS_SQL = r"""
WITH m AS (SELECT DISTINCT ON (topic, partition_id, msg_offset) value FROM messages WHERE topic = 'chat-lines'),
b AS (SELECT regexp_replace(replace(upper(value), 'ẞ', 'SS'), ' +$', '') AS body FROM m WHERE value IS NOT NULL AND value <> ''),
t AS (SELECT unnest(string_split(body, ' ')) AS word FROM b WHERE body <> ''),
c AS (SELECT word, count(*) AS count FROM t GROUP BY word HAVING count(*) > 1)
SELECT word, count FROM c ORDER BY count DESC, word ASC LIMIT 10
"""
