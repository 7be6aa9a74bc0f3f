"""Score texts with a language model learned from the corpus: prediction by partial matching.

The model is a trie of byte strings. A byte is predicted from the longest known context
before it; if it never followed that context, the model escapes to the next shorter one,
where bytes that the longer context would have offered are excluded. Beside it stands a
plain unigram model of words, as a base to compare with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loam.llm.corpus import held_out, lower_ascii, read_table, words, written

#: Bytes of the longest context.
ORDER = 5
#: Symbols are the 256 bytes and the border of a text; each takes nine bits of a code.
BORDER, BITS = 256, 9
#: Words seen at least once in so many are at most this many and are held in memory; others are joined.
RARITY = 1_000_000
#: Byte strings that are evaluated together, on average.
STRINGS = 1_000_000
#: Contexts of two symbols with over one in so many of all strings are split by a third symbol.
HEAVY = 1_000
#: Bytes of text that are scored together, with the values of just the strings in them.
PART = 1 << 24
#: Positions of a text that are coded at a time.
SLICE = 1 << 20


def codes(text: bytes) -> Iterator[np.ndarray]:
    """Every symbol of a text with its ``ORDER`` predecessors, as numbers: the symbol lowest, its context above."""
    symbols = np.full(len(text) + ORDER + 1, BORDER, "i8")
    symbols[ORDER:-1] = np.frombuffer(text, "u1")
    for at in range(0, len(text) + 1, SLICE):
        part = symbols[at : at + SLICE + ORDER]
        found = part[ORDER:].copy()
        for back in range(1, ORDER + 1):
            found |= part[ORDER - back : -back] << (BITS * back)
        yield found


def _low(order: int) -> int:
    """Mask of a symbol with ``order`` predecessors."""
    return (1 << BITS * (order + 1)) - 1


def context_of(code: np.ndarray, order: int = 2) -> np.ndarray:
    """The last ``order`` symbols before the symbol of each string."""
    return code >> BITS & _low(order - 1)


def add_up(code: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, each with the sum of its counts."""
    order = np.argsort(code)
    code = code[order]
    first = np.flatnonzero(np.diff(code, prepend=-1))
    return code[first], np.add.reduceat(n[order], first) if len(first) else n


class StringCounts:
    """Counts codes piece by piece, so that only the distinct ones stay in memory."""

    def __init__(self):
        self.held, self.size, self.counted = [], 0, []

    def add(self, code: np.ndarray) -> None:
        self.held.append(code)
        self.size += len(code)
        if self.size >= 4 * SLICE:
            self._count()

    def _count(self) -> None:
        if self.held:
            self.counted.append(np.unique(np.concatenate(self.held), return_counts=True))
            self.held, self.size = [], 0

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        self._count()
        return add_up(*map(np.concatenate, zip(*self.counted)))


def in_chunks(texts: pa.ChunkedArray) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """The codes of texts, some millions at a time, with the places and sizes of the texts (or pieces of long ones) that they come from."""
    held, places, size = [], [], 0
    for place, text in enumerate(texts):
        for some in codes((text.as_py() or "").encode()):
            held.append(some)
            places.append(place)
            size += len(some)
            if size >= 4 * SLICE:
                yield places, np.array([len(x) for x in held]), np.concatenate(held)
                held, places, size = [], [], 0
    if held:
        yield places, np.array([len(x) for x in held]), np.concatenate(held)


def group_of(code: np.ndarray, heavy: np.ndarray, groups: int) -> np.ndarray:
    """The group that each string is evaluated in, by its last two symbols of context, or three after heavy contexts."""
    context = np.where(np.isin(context_of(code), heavy), context_of(code, 3), context_of(code))
    return ((context.astype("u8") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype("i8") % groups


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Values as consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype("i4")), pa.array(values))


def steps(code: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Ascending codes as lists of the steps between them, which compress well."""
    step = np.diff(code, prepend=0)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    step[starts] = code[starts]
    return lists(step, sizes)


def joined(column: pa.ChunkedArray | pa.Array, summed: bool = False) -> np.ndarray:
    """All lists of a column in one array; ``summed`` turns steps back into codes."""
    parts = [x.values.to_numpy() for x in column]
    return np.concatenate([np.cumsum(x) for x in parts] if summed else parts) if parts else np.zeros(0, "i8")


class ByteModel:
    """The trie as sorted arrays per context length, with all logarithms (base 10) taken beforehand.

    The chance of leaving a context for the next shorter one is that of one more occurrence
    for each kind of symbol seen after it.
    """

    def __init__(self, code: np.ndarray, n: np.ndarray, short: tuple[np.ndarray, ...] | None = None):
        """Strings with their counts.

        Where these are only the strings of some contexts, ``short`` has what they lack: all
        pairs of symbols with their counts, the heavy contexts, and all strings of three
        symbols in those with their counts.
        """
        self.levels = []
        for k in range(ORDER + 1):
            own, own_n = code, n
            if short and k < 2:
                own, own_n = short[:2]
            elif short and k == 2:
                whole = ~np.isin(context_of(code), short[2])
                own, own_n = np.r_[code[whole], short[3]], np.r_[n[whole], short[4]]
            nodes, place = np.unique(own & _low(k), return_inverse=True)
            count = np.bincount(place, own_n, len(nodes))
            context, first, kinds = np.unique(nodes >> BITS, return_index=True, return_counts=True)
            total = np.add.reduceat(count, first) if len(first) else np.zeros(0)
            level = {"nodes": nodes, "count": np.log10(count), "context": context, "kinds": kinds, "raw": count, "n": total}
            size = total + kinds
            level["start"] = level["count"] - np.repeat(np.log10(size), kinds)
            level["leave"] = np.log10(kinds / size)
            if k and len(nodes):
                # What the next shorter context still offers once this one's symbols are excluded.
                shorter = self.levels[k - 1]
                same = np.add.reduceat(shorter["raw"][np.searchsorted(shorter["nodes"], nodes & _low(k - 1))], first)
                parent = np.searchsorted(shorter["context"], context & _low(k - 2) if k > 1 else context * 0)
                left = shorter["kinds"][parent] - kinds
                level["rest"] = np.log10(np.maximum(shorter["n"][parent] - same + left, 1))
                level["pass"] = np.where(left > 0, np.log10(np.maximum(left, 1)) - level["rest"], 0.0)
            self.levels.append(level)
        self.unseen = -np.log10(max(1, BORDER + 1 - len(self.levels[0]["nodes"])))

    def values(self, code: np.ndarray) -> np.ndarray:
        """Log10 probability of the last symbol of each string after the others."""
        total = np.zeros(len(code))
        open_ = np.arange(len(code))  # strings whose last symbol isn't found yet
        entered = np.zeros(len(code), bool)  # whether a longer context was known and escaped from
        rest, leave = np.zeros(len(code)), np.zeros(len(code))
        for k in range(ORDER, -1, -1):
            level = self.levels[k]
            if not len(level["nodes"]):
                continue
            now = code & _low(k)
            at = np.minimum(np.searchsorted(level["nodes"], now), len(level["nodes"]) - 1)
            hit = level["nodes"][at] == now
            total[open_[hit]] += np.where(entered[hit], level["count"][at[hit]] - rest[hit], level["start"][at[hit]])
            code, open_, entered, rest, leave = code[~hit], open_[~hit], entered[~hit], rest[~hit], leave[~hit]
            context = (code & _low(k)) >> BITS
            at = np.minimum(np.searchsorted(level["context"], context), len(level["context"]) - 1)
            known = level["context"][at] == context
            total[open_] += np.where(known, np.where(entered, leave, level["leave"][at]), 0.0)
            entered = entered | known
            if k:
                rest, leave = np.where(known, level["rest"][at], rest), np.where(known, level["pass"][at], leave)
        total[open_] += self.unseen
        return total


def in_parts(docs: DataFrame) -> DataFrame:
    """Documents (``doc_id``, ``text``) with the ``part`` they are scored in.

    Each part has one more row, where ``is_text`` is false, with its distinct strings:
    ``steps`` between their codes, and ``n``, how often each occurs in the documents of
    the part that are ``learned`` from.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, strings, size = None, None, 0
        names = ["doc_id", "text", "part", "is_text", "steps", "n"]
        number_lists = pa.list_(pa.int64())

        def end(schema: pa.Schema) -> pa.RecordBatch:
            # The lowest bit tells strings of learned texts from others.
            code, n = strings.result()
            code, n = add_up(code >> 1, n * (code & 1))
            empty = [pa.nulls(1, schema.field(c).type) for c in names[:2]]
            return pa.RecordBatch.from_arrays([*empty, pa.array([part]), pa.array([False]), steps(code, np.array([len(code)])), lists(n, np.array([len(n)]))], names)

        for batch in batches:
            parts = []
            for text, learned, row in zip(batch.column("text"), batch.column("learned").to_pylist(), batch.column("part").to_pylist()):
                if strings is None or size >= PART:
                    if strings is not None:
                        yield end(batch.schema)
                    part, strings, size = row, StringCounts(), 0
                for found in codes((text.as_py() or "").encode()):
                    strings.add(found << 1 | bool(learned))
                    size += len(found)
                parts.append(part)
            rows = len(parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(parts, pa.int64()), pa.array([True] * rows, pa.bool_()), pa.nulls(rows, number_lists), pa.nulls(rows, number_lists)], names
            )
        if strings is not None:
            yield end(batch.schema)

    rows = docs.select("doc_id", "text", "learned", F.monotonically_increasing_id().alias("part"))
    added = T._parse_datatype_string("part long, is_text boolean, steps array<long>, n array<long>")
    return rows.mapInArrow(split, T.StructType([*docs.select("doc_id", "text").schema, *added]))


def tally(strings: DataFrame, name: Callable[[np.ndarray], np.ndarray], within: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Sums over all strings by a short name that their codes map to: the names, the counts ``n``, the numbers of strings.

    ``within`` limits them to strings in some contexts. The names must be few.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for steps_, n in zip(batch.column("steps"), batch.column("n")):
                code, n = np.cumsum(steps_.values.to_numpy()), n.values.to_numpy()
                if within is not None:
                    inside = np.isin(context_of(code), within)
                    code, n = code[inside], n[inside]
                names, place = np.unique(name(code), return_inverse=True)
                sums = [np.bincount(place, x, len(names)).astype("i8") for x in (n, np.ones(len(n)))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names, *sums)], ["name", "n", "strings"])

    found = strings.select("steps", "n").mapInArrow(count, "name long, n long, strings long")
    sums = found.groupBy("name").agg(F.sum("n").alias("n"), F.sum("strings").alias("strings")).toArrow()
    return tuple(sums[c].to_numpy() for c in ("name", "n", "strings"))


def string_values(strings: DataFrame) -> tuple[DataFrame, np.ndarray, int]:
    """Log10 probabilities of the strings of each part, as ``in_part``, ``group`` and ``value``.

    A row lists the values of the strings of one group, by ascending code; the heavy
    contexts and the number of groups, which :func:`group_of` needs, are returned too.

    Each string goes once to the task of its context, which sums its counts over all parts,
    and comes back with its value. Strings whose contexts end in the same two symbols are
    evaluated together, as all longer contexts of a string are among them; very frequent
    contexts are split by a third symbol. Counts of shorter strings are sent to all tasks.
    """
    pairs, pairs_n, _ = tally(strings, lambda code: code & _low(1))  # at most 257 * 257
    contexts, _, size = tally(strings, context_of)  # at most 257 * 257
    heavy = contexts[size * HEAVY > size.sum()]  # under HEAVY
    triples, triples_n, _ = tally(strings, lambda code: code & _low(2), heavy)  # under HEAVY * 257
    groups = int(size.sum()) // STRINGS + 1
    short = (pairs[pairs_n > 0], pairs_n[pairs_n > 0], heavy, triples[triples_n > 0], triples_n[triples_n > 0])
    shared = strings.sparkSession.sparkContext.broadcast(short)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, steps_, n in zip(batch.column("part"), batch.column("steps"), batch.column("n")):
                code = np.cumsum(steps_.values.to_numpy())
                group = group_of(code, shared.value[2], groups)
                order = np.argsort(group, kind="stable")
                present, sizes = np.unique(group, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(present), pa.array(np.full(len(present), part.as_py())), steps(code[order], sizes), lists(n.values.to_numpy()[order], sizes)],
                    ["group", "in_part", "steps", "n"],
                )

    def evaluate(rows: pa.Table) -> pa.Table:
        code = joined(rows["steps"], summed=True)
        own, n = add_up(code, joined(rows["n"]))
        model = ByteModel(own[n > 0], n[n > 0], shared.value)
        value = np.concatenate([model.values(own[at : at + SLICE]) for at in range(0, len(own), SLICE)])
        sizes = np.array([len(x) for x in rows["steps"]])
        return pa.Table.from_arrays([rows["in_part"], rows["group"], lists(value[np.searchsorted(own, code)], sizes)], ["in_part", "group", "value"])

    sent = strings.select("part", "steps", "n").mapInArrow(send, "group long, in_part long, steps array<long>, n array<long>")
    return sent.groupBy("group").applyInArrow(evaluate, "in_part long, group long, value array<double>"), heavy, groups


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Scores of documents (``doc_id``, ``text``) under models of the training texts, those where ``learned`` holds.

    Returns one row per document: ``doc_id``, ``n_tokens`` (lower-cased words and one end),
    ``n_known`` (those that occur in training), ``train_tokens``, ``base_score`` (unigram
    model, add 0.1) and ``score`` (byte model), both log10 probabilities. NULL counts as an
    empty text, which still has its end. Without training texts all symbols are equally likely.
    """
    texts = docs.where(learned).select(F.coalesce("text", F.lit("")).alias("text"))
    vocabulary = written(texts.select(F.explode(words(lower_ascii(F.col("text")))).alias("word")).groupBy("word").agg(F.count("*").alias("n")), "vocabulary")
    ends = texts.count()
    n_words, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = n_words + ends, kinds + (ends > 0)
    common = F.col("n") * RARITY >= total
    frequent = vocabulary.where(common).toArrow()  # at most RARITY rows
    known = {w.encode(): float(x) for w, x in zip(frequent["word"].to_pylist(), np.log10(frequent["n"].to_numpy() + 0.1))}
    shared = docs.sparkSession.sparkContext.broadcast(known)
    parts = written(in_parts(docs.select("doc_id", "text", learned.alias("learned"))), "text-parts", compression="zstd")
    values, heavy, groups = string_values(parts.where("NOT is_text"))
    end_score = float(np.log10(ends + 0.1))

    def score(rows: pa.Table, strings: pa.Table) -> pa.Table:
        common_words = shared.value
        chunks = []
        for places, sizes, some in in_chunks(rows["text"]):
            own, at = np.unique(some, return_inverse=True)
            chunks.append((places, sizes, own, at.astype("i4")))
        code = np.unique(np.concatenate([own for _, _, own, _ in chunks]))
        value = np.empty(len(code))
        value[np.argsort(group_of(code, heavy, groups), kind="stable")] = joined(strings.sort_by("group")["value"])
        likely = np.zeros(rows.num_rows)
        for places, sizes, own, at in chunks:
            each = value[np.searchsorted(code, own)][at]
            np.add.at(likely, places, np.add.reduceat(each, np.cumsum(sizes) - sizes))
        found_rows = []
        for text in rows["text"]:
            data = (text.as_py() or "").encode()
            tokens = data.lower().split()
            found = [common_words.get(t) for t in tokens]
            rare = [xxhash.xxh64_intdigest(t, 42) for t, x in zip(tokens, found) if x is None]
            found_rows.append((len(tokens) + 1, sum(x for x in found if x is not None), np.array(rare, "u8").view("i8")))
        count, base, rare = zip(*found_rows)
        columns = [rows["doc_id"], pa.array(count, pa.int64()), pa.array(base, pa.float64()), pa.array(rare, pa.list_(pa.int64())), pa.array(likely, pa.float64())]
        return pa.Table.from_arrays(columns, ["doc_id", "n_tokens", "base", "rare", "score"])

    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("n_tokens long, base double, rare array<long>, score double")])
    scored = parts.where("is_text").select("part", "doc_id", "text").groupBy("part").cogroup(values.groupBy("in_part")).applyInArrow(score, schema)
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    others = vocabulary.where(~common).select(F.xxhash64("word").alias("word"), F.log10(F.col("n") + 0.1).alias("value"))
    seen = scored.select("row", F.explode("rare").alias("word")).join(others, "word").groupBy("row").agg(F.count("*").alias("seen"), F.sum("value").alias("seen_base"))
    seen_count, unseen = F.coalesce("seen", F.lit(0)), F.size("rare") - F.coalesce("seen", F.lit(0))
    scale = float(np.log10(total + 0.1 * (kinds + 1)))
    return scored.join(seen, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_tokens") - 1 - F.size("rare") + seen_count + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("seen_base", F.lit(0.0)) - unseen + end_score - F.col("n_tokens") * scale).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under models of nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 10)
    return score_texts(docs, ~out).withColumn("held_out", out)
