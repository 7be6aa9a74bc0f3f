"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Every rule rejects documents above a cutoff of one signal. Per stratum (language) and
signal, cutoffs are tried from the mildest on against labelled good documents that
play no other part. A cutoff holds if an exact binomial test shows that it rejects no
more than the allowed share of them; the first that fails ends the series. The error
level is divided by the number of series, so all chosen cutoffs hold together with the
stated confidence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.corpus import read_table, words, written

#: Signals and their cutoffs, from the mildest on.
CUTOFFS = {
    "symbols_per_word": [4, 3, 2.5, 2, 1.5, 1, 0.75, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05],
    "repeated_line_share": [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "repeated_word_share": [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "letters_per_word": [20, 15, 12, 10, 9, 8, 7, 6],
}
WINDOW = 5


def measure(docs: DataFrame) -> DataFrame:
    """Add what the rules look at to documents with a ``text``, which is dropped.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (markup
    characters), ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one) and
    ``n_repeat_words`` (words in runs of five that occur twice or more). All are 0 for
    NULL and empty texts.
    """
    text = F.coalesce("text", F.lit(""))
    word_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    first = docs.withColumns({
        "__words": words(F.col("text")),
        "__lines": word_lines,
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
    }).drop("text")
    count = F.size("__words")
    runs = F.when(count >= WINDOW, F.transform(F.sequence(F.lit(1), count - WINDOW + 1), lambda i: F.xxhash64(F.slice("__words", i, WINDOW))))
    second = first.withColumns({
        "n_words": count.cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__runs": F.coalesce(runs, F.array().cast("array<bigint>")),
    }).drop("__words", "__lines")
    # Equal runs stand side by side once sorted; most texts have none and skip the sort.
    placed = F.sort_array(F.transform("__runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    third = second.withColumn("__sorted", F.when(F.size(F.array_distinct("__runs")) < F.size("__runs"), placed)).drop("__runs")

    def repeated(item: Column, i: Column) -> Column:
        beside = (F.get("__sorted", i - 1)["run"] == item["run"]) | (F.get("__sorted", i + 1)["run"] == item["run"])
        return F.when(beside, item["at"])

    fourth = third.withColumn("__starts", F.sort_array(F.array_compact(F.transform("__sorted", repeated)))).drop("__sorted")
    covered = F.aggregate(
        "__starts",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, at: F.struct((at + WINDOW).alias("end"), (done["n"] + at + WINDOW - F.greatest(at, done["end"])).alias("n")),
        lambda done: done["n"],
    )
    return fourth.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("__starts")


def signals() -> dict[str, Column]:
    """The signals of measured documents, by name; higher is worse."""
    per = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
        "letters_per_word": per("word_chars", "n_words"),
    }


def _log_factorial(n: Column) -> Column:
    """ln n!: from the product up to 20, from Stirling's series (exact to 12 digits) above."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` of ``n`` successes of chance ``p``; 1 where ``k`` is over the mean.

    Terms fall off below ``k``; those over 40 standard deviations away are under any double.
    """
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p))
    reach = F.least(k, F.ceil(40 * F.sqrt(n * p * (1 - p)) + 40)).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(done: Column, i: Column) -> Column:
        term = done["term"] * (k - i + 1) * (1 - p) / ((n - k + i) * p)
        return F.struct(term.alias("term"), (done["sum"] + term).alias("sum"))

    below = F.aggregate(F.when(reach > 0, F.sequence(F.lit(1), reach)).otherwise(F.array().cast("array<int>")), start, add, lambda done: done["sum"])
    return F.when(k > n * p, F.lit(1.0)).otherwise(top * below)


def choose_cutoffs(good: DataFrame, max_rejected: float, confidence: float) -> DataFrame:
    """The strictest cutoff that holds, per ``stratum`` and ``signal``, from measured good documents.

    A document with any signal over its cutoff is rejected. Of all good documents of a
    stratum, at most the share ``max_rejected`` is, for all strata at once with the
    given ``confidence``. Strata with too few labels for a proof get no cutoff.
    """
    allowed = max_rejected / len(CUTOFFS)
    tries = F.array(*[
        F.struct(F.lit(name).alias("signal"), F.lit(step).alias("step"), F.lit(float(cutoff)).alias("cutoff"), (value > cutoff).cast("long").alias("over"))
        for name, value in signals().items()
        for step, cutoff in enumerate(CUTOFFS[name])
    ])
    counts = good.select("stratum", F.inline(tries)).groupBy("stratum", "signal", "step", "cutoff").agg(F.count("*").alias("n"), F.sum("over").alias("k"))
    counts = written(counts, "cutoff-counts")
    series = max(1, counts.select("stratum", "signal").distinct().count())
    tested = counts.withColumn("fails", binomial_tail(F.col("k"), F.col("n"), allowed) > (1 - confidence) / series)
    ends = tested.groupBy("stratum", "signal").agg(F.coalesce(F.min(F.when(F.col("fails"), F.col("step"))), F.lit(1 << 30)).alias("end"))
    held = tested.join(ends, ["stratum", "signal"]).where("step < end")
    return held.groupBy("stratum", "signal").agg(F.min("cutoff").alias("cutoff"))


def judge_quality(measured: DataFrame, labels: DataFrame, max_rejected: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents with a ``doc_id`` and a ``stratum``.

    ``labels`` has ``doc_id`` and ``quality``; a document counts as good if all its labels
    are 1. Texts of fewer than ten words or with over a fifth of repeated words fail
    outright; the others are kept unless a signal is over the cutoff of their stratum.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    chosen = choose_cutoffs(measured.where(~failed).join(good, "doc_id", "left_semi"), max_rejected, confidence)
    limits = chosen.groupBy("stratum").agg(*[F.min(F.when(F.col("signal") == name, F.col("cutoff"))).alias(f"max_{name}") for name in CUTOFFS])
    over = F.lit(False)
    for name, value in signals().items():
        over = over | F.coalesce(value > F.col(f"max_{name}"), F.lit(False))
    judged = measured.join(written(limits, "cutoffs"), "stratum", "left")
    return judged.withColumn("kept", ~F.col("base_failed") & ~over).drop(*[f"max_{name}" for name in CUTOFFS])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of every document, with a stratum per language (NULL: its own)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum"))
    judged = judge_quality(written(measure(docs), "measured"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "stratum")
