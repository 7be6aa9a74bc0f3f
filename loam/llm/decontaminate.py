"""Find benchmark passages in documents by winnowing.

Of the hashes of consecutive k-grams in every sliding window the smallest is kept as a
fingerprint. A window of text has the same fingerprint wherever it stands, so any
passage of ``span`` words that a document shares with the benchmark shares one too.
Documents without a shared fingerprint are done; in the others, hits are extended to the
whole window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.corpus import join_rows, lower_ascii, read_table, row_key, written

#: Words of a shared passage that is always found.
SPAN = 10
#: Words of the hashed runs among which a window's fingerprint is chosen.
GRAM = 5


def item_words(text: Column) -> Column:
    """Lower-cased words of letters, digits and characters outside ASCII; none for NULL."""
    split = F.split(lower_ascii(text), "[\\x00-/:-`{-\\x7F]+")
    return F.coalesce(F.array_remove(split, ""), F.array().cast("array<string>"))


def _places(count: Column, size: int) -> Column:
    """Positions at which ``size`` of ``count`` things in a row start, from 1."""
    return F.when(count >= size, F.sequence(F.lit(1), count - size + 1)).otherwise(F.array().cast("array<int>"))


def _gram_hashes(words: str) -> Column:
    return F.transform(_places(F.size(words), GRAM), lambda i: F.xxhash64(F.slice(words, i, GRAM)))


def _winnowed(grams: str) -> Column:
    """The smallest k-gram hash of every window of ``SPAN`` words."""
    size = SPAN - GRAM + 1
    return F.transform(_places(F.size(grams), size), lambda i: F.array_min(F.slice(grams, i, size)))


def _short_windows(size: int) -> Column:
    """All runs of ``size`` of the ``words`` of a row, each marked by its own hash."""
    def window(i: Column) -> Column:
        value = F.xxhash64(F.slice("words", i, size))
        return F.struct((i - 1).alias("at"), F.lit(size).alias("size"), value.alias("mark"), value.alias("window"))

    return F.transform(_places(F.size("words"), size), window)


def _windows(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """Every window of rows with ``words``: ``at`` (its first word), ``size``, ``mark`` and ``window``, a hash of all its words.

    ``sizes`` lists the lengths of windows shorter than ``SPAN`` to add; their mark is their hash.
    """
    keep = [c for c in rows.columns if c != "words"]
    marked = rows.withColumn("grams", _gram_hashes("words")).withColumn("marks", _winnowed("grams"))
    full = F.transform("marks", lambda mark, i: F.struct(i.alias("at"), F.lit(SPAN).alias("size"), mark.alias("mark"), F.xxhash64(F.slice("words", i + 1, SPAN)).alias("window")))

    return marked.select(*keep, F.inline(F.concat(full, *map(_short_windows, sizes))))


def find_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Occurrences of benchmark items (``item_id``, ``text``) in documents (``doc_id``, ``text``).

    An item occurs where ten of its words in a row do, or all of them if it has fewer.
    Returns per document row ``doc_id``, ``id_key``, ``text_key``, ``n_words``, ``n_hit``
    (words within an occurrence) and ``items``, the ids of the items found, as sorted
    texts. Empty texts and items have no words and match nothing; an item without an id
    counts as a hit but isn't listed.
    """
    benchmark = items.select("item_id", item_words(F.col("text")).alias("words")).withColumn("length", F.size("words"))
    sizes = [r[0] for r in benchmark.where(f"length BETWEEN 1 AND {SPAN - 1}").select("length").distinct().collect()]  # nine at most
    short = _windows(benchmark.where(F.col("length") < SPAN), sizes).where("size = length")
    wanted = _windows(benchmark.where(F.col("length") >= SPAN), []).union(short)
    wanted = written(wanted.select("item_id", "size", "mark", "window").distinct(), "benchmark-windows")

    split = row_key(docs.select("doc_id", "text")).withColumn("words", item_words(F.col("text"))).drop("text")
    marks = [F.transform("winnowed", lambda m: F.struct(F.lit(SPAN).alias("size"), m.alias("mark")))]
    marks += [F.transform(_short_windows(n), lambda w: F.struct(w["size"], w["mark"])) for n in sizes]
    prints = split.withColumn("grams", _gram_hashes("words")).withColumn("winnowed", F.array_distinct(_winnowed("grams")))
    prints = written(prints.select("doc_id", "id_key", "text_key", F.size("words").cast("long").alias("n_words"), F.concat(*marks).alias("marks")), "document-fingerprints")

    keys = ["id_key", "text_key"]
    shared = prints.select(*keys, F.inline("marks")).join(wanted.select("size", "mark").distinct(), ["size", "mark"], "left_semi")
    suspects = written(shared.select(*keys).distinct(), "suspects")
    texts = row_key(docs.select("doc_id", "text")).join(suspects, keys, "left_semi").select(*keys, item_words(F.col("text")).alias("words"))
    hits = _windows(texts, sizes).join(wanted, ["size", "mark", "window"])
    found = hits.groupBy(*keys).agg(
        F.sort_array(F.collect_set(F.struct("at", "size"))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, s: F.struct(
            F.greatest(done["end"], s["at"] + s["size"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), s["at"] + s["size"] - F.greatest(s["at"], done["end"]))).alias("n"),
        ),
        lambda done: done["n"],
    )
    return prints.drop("marks").join(found.select(*keys, covered.cast("long").alias("n_hit"), "items"), keys, "left").withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", F.array().cast("array<string>")),
    })


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark passages, and a digest of the items found."""
    found = find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    hit = find_benchmark(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0").select("id_key", "text_key")
    return join_rows(docs, written(hit.distinct(), "contaminated"), "left_anti").select(docs.columns)
