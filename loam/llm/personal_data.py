"""Find and sanitise personal data and the terms that give it away.

Addresses and numbers are found by their form. Which other terms point to one of them is
estimated from the corpus: a term discloses an entity to the degree that knowing the
term settles whether the entity is mentioned (their pointwise mutual information, as a
share of the entity's own information content). Terms over a threshold are spans too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.corpus import join_rows, read_table, row_key, written

#: Form of each kind, in the order of results. A match starts where a run of its characters
#: does or where the match before it ended, which finds the same spans without rescanning
#: long runs.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"
#: Characters that end a term: everything in ASCII but letters.
NO_TERM = r"\x00-@\[-`{-\x7F"
#: A term that is a whole word, not a part of an entity.
WORD = rf"(?<!\S)[^{NO_TERM}]{{3,}}(?=[.,;:!?)]*(?:\s|$))"

#: Standard errors by which a share found in few texts may be too high (one-sided, 95 %).
DOUBT = 1.645
#: A stretch of text that ends where a term does or between terms.
STRETCH = rf"(?s).{{1,200}}[^{NO_TERM}]*+"
#: Disclosing terms up to this number are sent to every executor, so that texts are searched where they are read.
SENT_TERMS = 1_000_000

#: Characters of a text that are searched for a place in it.
PAGE = 1000

#: Items that :func:`in_order` collects at a time.
BLOCK = 128

FOUND = "array<struct<start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of a value pass the Luhn check."""
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """What a match must fulfil beside its form."""
    if kind == "ip":
        return value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(13, 19), _luhn(value)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def in_order(items: Column, place: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array with a position that starts at 0; returns an array of type ``kind``.

    ``place`` takes the position and an item and gives the next position and what becomes
    of the item. Results are collected in blocks: a single growing array would be copied
    once for each item, which takes very long for texts with very many matches.
    """
    cut = lambda whole: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(whole) - 1, F.lit(0)) / BLOCK).cast("int")), lambda i: F.slice(whole, i * BLOCK + 1, BLOCK))
    blocks = F.element_at(F.transform(F.array(items), cut), 1)  # the outer array has the items worked out once

    def step(done: Column, item: Column) -> Column:
        at, found = place(done["at"], item)
        return F.struct(at.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    def block(done: Column, some: Column) -> Column:
        start = F.struct(done["at"].alias("at"), F.array().cast(kind).alias("found"))
        return F.aggregate(some, start, step, lambda part: F.struct(part["at"].alias("at"), F.concat(done["found"], F.array(part["found"])).alias("found")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("found"))
    return F.aggregate(blocks, start, block, lambda done: F.flatten(done["found"]))


def find_spans(text: Column, form: Column) -> Column:
    """All matches of a pattern: ``start``, ``end`` (exclusive, in code points) and ``value``."""
    values = F.regexp_extract_all(text, form, F.lit(0))
    between = F.slice(F.split(text, form), 1, F.size(values))

    def place(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return end, F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))

    return in_order(F.arrays_zip(between.alias("gap"), values.alias("value")), place, FOUND)


def find_entities(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``id_key``, ``text_key`` and ``spans`` of documents: order, start, end, kind and value. Those with spans have their ``words``."""
    rows = row_key(docs.select("doc_id", "text")).withColumn("text", F.coalesce("text", F.lit("")))
    for kind, form in FORMS.items():
        rows = rows.withColumn(kind, F.when(F.col("text").rlike(form), find_spans(F.col("text"), F.lit(form))).otherwise(F.array().cast(FOUND)))

    def spans(order: int, kind: str) -> Column:
        kept = F.filter(kind, lambda s: valid(kind, s["value"]))

        return F.transform(kept, lambda s: F.struct(
            F.lit(order).alias("order"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value"),
        ))

    rows = rows.withColumn("spans", F.concat(*[spans(i, kind) for i, kind in enumerate(FORMS)]))
    words = F.when(F.size("spans") > 0, F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))))
    return rows.select("doc_id", "id_key", "text_key", "spans", words.alias("words"))


def terms(text: Column) -> Column:
    """Distinct lower-cased terms of a text."""
    return F.array_distinct(F.filter(F.split(F.lower(text), f"[{NO_TERM}]+"), lambda t: F.length(t) >= 3))


def term_counts(docs: DataFrame) -> DataFrame:
    """``term`` and ``n_term``, the number of documents that hold it, of all terms of a corpus."""
    return docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))


def disclosing_terms(docs: DataFrame, entities: DataFrame, threshold: float) -> DataFrame:
    """Terms that disclose an entity of the same documents to at least ``threshold`` (0 to 1).

    The disclosure is 1 - log p(entity | term) / log p(entity), from the number of
    documents that hold them. For p(entity | term) stands the lower end of its Wilson
    interval. Only different texts are evidence there, and the first one merely suggests
    the pair, so that a single text and its copies prove nothing. Returns each ``term`` once.
    """
    values = F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))
    held = entities.where(F.size("spans") > 0).select("text_key", values.alias("entities"), "words")
    held = held.groupBy("text_key").agg(F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("words").alias("words"))
    held = held.select("copies", "words", F.explode("entities").alias("entity"))
    related = held.select("copies", "entity", F.explode("words").alias("term")).groupBy("entity", "term")
    related = related.agg(F.sum("copies").alias("both"), (F.count("*") - 1).alias("proofs")).where("proofs > 0")
    holders = held.groupBy("entity").agg(F.sum("copies").alias("n_entity"))
    total = F.lit(max(2, docs.count()))
    rate, proofs = F.col("both") / F.col("n_term"), F.col("proofs")
    least = (proofs + DOUBT**2 / 2 - DOUBT * F.sqrt(proofs * (1 - rate) + DOUBT**2 / 4)) / (proofs / rate + DOUBT**2)
    share = 1 - F.log(least) / F.log(F.col("n_entity") / (total + 1))
    telling = related.join(holders, "entity").join(term_counts(docs), "term").where(share >= threshold)
    return written(telling.select("term").distinct(), "disclosing-terms")


def find_terms(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id_key``, ``text_key``, ``start``, ``end`` and ``value`` wherever one of the wanted terms stands in a text.

    Texts are searched by stretches, of which only those that hold a wanted term go on.
    """
    stretches = row_key(docs.select("doc_id", "text")).select("id_key", "text_key", F.explode(find_spans(F.col("text"), F.lit(STRETCH))).alias("part"))
    held = stretches.select("*", F.explode(terms(F.col("part.value"))).alias("term"))
    held = held.join(F.broadcast(wanted) if wanted.count() <= SENT_TERMS else wanted, "term", "left_semi")
    places = F.filter(find_spans(F.col("part.value"), F.lit(f"[^{NO_TERM}]+")), lambda s: F.lower(s["value"]) == F.col("term"))
    found = held.select("id_key", "text_key", F.col("part.start").alias("at"), F.inline(places))
    return found.select("id_key", "text_key", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"), "value")


def find_personal_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Spans of personal data per document row: ``doc_id``, ``id_key``, ``text_key`` and ``spans``.

    Spans are sorted by kind (email, ip, card, phone, term) and start and have ``order``,
    ``start``, ``end``, ``kind`` and ``value``. Terms that disclose an
    entity are spans wherever they stand, except within other spans. Spans of different
    kinds may overlap. NULL and empty texts have none.
    """
    entities = written(find_entities(docs), "entities")
    keys = ["id_key", "text_key"]
    span = F.struct(F.lit(len(FORMS)).alias("order"), "start", "end", F.lit(TERM).alias("kind"), "value")
    found = find_terms(docs, disclosing_terms(docs, entities, threshold))
    found = found.groupBy(*keys).agg(F.sort_array(F.collect_set(span)).alias("terms"))
    joined = entities.select("doc_id", *keys, "spans").join(found, keys, "left")
    apart = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return joined.select("doc_id", *keys, F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", apart)).alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """A text with every span generalised to its kind, such as ``[EMAIL]``; terms are removed.

    Where spans overlap, the one that starts first stands for what it covers and the rest
    of the others is removed.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    end = F.struct(F.length(text).alias("start"), F.length(text).alias("end"), F.lit(TERM).alias("kind"))

    def rewrite(pages: Column) -> Column:
        def put(at: Column, s: Column) -> tuple[Column, Column]:
            first, length = F.floor(at / PAGE).cast("int"), F.greatest(F.lit(0), s["start"] - at)
            near = F.array_join(F.slice(pages, first + 1, F.floor((at + length) / PAGE).cast("int") - first + 1), "")
            name = F.when((s["start"] < at) | (s["kind"] == TERM), F.lit("")).otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
            return F.greatest(at, s["end"]), F.concat(F.substring(near, at - first * PAGE + 1, length), name)

        return F.array_join(in_order(F.concat(ordered, F.array(end)), put, "array<string>"), "")

    # Spark looks for a place in a text from its beginning: short pages keep that short.
    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))
    return F.element_at(F.transform(F.array(pages), rewrite), 1)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of each kind of personal data and where all of it stands."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, FORMS), F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != TERM)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def sanitise_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts generalised or removed."""
    keys = ["id_key", "text_key"]
    found = find_personal_data(docs).where(F.size("spans") > 0).select(*keys, F.col("spans").alias("__spans")).dropDuplicates(keys)
    clean = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(sanitise(F.col("text"), F.col("__spans")))
    return join_rows(docs, written(found, "personal-data"), "left").withColumn("text", clean).select(docs.columns)
