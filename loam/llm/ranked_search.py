"""Ranked lexical search with the best position algorithm.

Every search term has an impact list: the documents that hold it, by falling
contribution to a score. A search reads its lists from the top, side by side,
and looks up the full score of each document it meets by direct access to the
other lists. Each list keeps its best position, the end of the stretch from the
top whose documents have all been met, by reading or by direct access. No other
document can score more than the lists' next entries together, so the search
stops as soon as that sum is strictly below the score of the k-th document.

The documents are indexed in blocks that fit into a worker's memory. A block
starts with the best documents of the blocks before it, so later blocks can
often be left after a few entries. Spark then merges the blocks' results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loam.llm.corpus import lower_ascii, read_table, written

#: Bytes as they stand in terms: letters lower-cased, everything in ASCII but letters and digits a blank.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(128)).lower() + bytes(range(128, 256))

#: Terms of searches that are held in memory at once, summed over the searches.
TERMS_AT_ONCE = 500_000

#: Entries of all impact lists of one block of documents.
BLOCK_ENTRIES = 4_000_000

COUNTS = "doc_id long, n long, terms array<int>, counts array<int>"


def terms(text: Column) -> Column:
    """The terms of a text in SQL: runs of letters, digits and characters beyond ASCII, A-Z lower-cased; none for NULL."""
    found = F.split(lower_ascii(text), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(found, ""), F.array().cast("array<string>"))


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document ``n``, its number of terms, and how often it holds each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, found, times = [], [0], [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode().translate(TERM_BYTES).split()
                known = Counter(map(vocabulary.get, words))
                known.pop(None, None)
                sizes.append(len(words))
                found.extend(known)
                times.extend(known.values())
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, COUNTS)


@dataclass
class ImpactList:
    """Documents of one term, by falling impact, and the way back from a document to its position."""

    docs: np.ndarray
    impacts: np.ndarray
    sorted_docs: np.ndarray
    positions: np.ndarray

    @staticmethod
    def of(docs: np.ndarray, impacts: np.ndarray) -> ImpactList:
        """``docs`` must ascend."""
        order = np.argsort(-impacts, kind="stable")
        positions = np.empty(len(order), "i8")
        positions[order] = np.arange(len(order))
        return ImpactList(docs[order], np.append(impacts[order], 0), docs, positions)

    def find(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the documents are in the list, and the positions of those."""
        at = np.minimum(np.searchsorted(self.sorted_docs, docs), len(self.sorted_docs) - 1)
        held = self.sorted_docs[at] == docs
        return held, self.positions[at[held]]


def best_positions(lists: list[tuple[int, ImpactList]], size: int, k: int, known: np.ndarray, step: int = 64) -> tuple[np.ndarray, np.ndarray, int]:
    """Search weighted impact lists over ``size`` documents.

    ``known`` holds scores of documents found elsewhere, which compete for the
    ``k`` places. Returns the documents met, their scores and the number of entries
    read from the top of each list. Every document whose score is above 0 and among
    the best ``k`` of all, ties included, is met.
    """
    met, docs, scores, best = np.zeros(size, bool), [], [], known
    seen = [np.zeros(len(one.docs) + 1, bool) for _, one in lists]  # the last entry is never seen: it ends the stretch
    reached, read = [0] * len(lists), 0
    while True:
        fresh = np.unique(np.concatenate([one.docs[read : read + step] for _, one in lists]))
        fresh = fresh[~met[fresh]]
        met[fresh] = True
        score, bound = np.zeros(len(fresh), "i8"), 0
        for i, (weight, one) in enumerate(lists):
            held, positions = one.find(fresh)
            score[held] += weight * one.impacts[positions]
            seen[i][positions] = True
            reached[i] += int(np.argmin(seen[i][reached[i] :]))
            bound += weight * int(one.impacts[reached[i]])
        docs.append(fresh)
        scores.append(score)
        best = np.concatenate([best, score])
        best = np.partition(best, len(best) - k)[-k:] if len(best) > k else best
        read, step = read + step, 2 * step
        if not bound or len(best) == k and bound < best.min():
            return np.concatenate(docs), np.concatenate(scores), read


def search_blocks(counted: DataFrame, searches: dict[int, list[int]], weights: dict[int, int], n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best ``k`` documents of every part of the table for each search: ``search``, ``doc_id``, ``score``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {s: (np.empty(0, "i8"), np.empty(0, bool), np.empty(0, "i8")) for s in searches}  # ids, whether NULL, scores
        for block in _blocks(batches):
            _search_block(block, found)
        for s, (ids, missing, scores) in found.items():
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), s, "i4")), pa.array(ids, mask=missing), pa.array(scores)], ["search", "doc_id", "score"])

    def _search_block(block: pa.Table, found: dict) -> None:
        doc_ids, n = block.column("doc_id"), block.column("n").to_numpy()
        ids, missing = doc_ids.fill_null(0).to_numpy(), doc_ids.is_null().to_numpy()
        lengths = 10 + 90 * n * n_docs // n_terms
        term, count = (block.column(c).combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
        doc = np.repeat(np.arange(len(n)), block.column("terms").combine_chunks().value_lengths().to_numpy())
        count = count.astype("i8")
        impact = 1_000_000_000 * count // (1000 * count + 8 * lengths[doc])
        order = np.argsort(term, kind="stable")
        term, doc, impact = term[order], doc[order], impact[order]
        names, starts = np.unique(term, return_index=True)
        index = {int(t): ImpactList.of(doc[a:b], impact[a:b]) for t, a, b in zip(names, starts, [*starts[1:], len(term)])}
        for s, wanted in searches.items():
            lists = [(weights[t], index[t]) for t in wanted if t in index and weights[t]]
            if not lists:
                continue
            old_ids, old_missing, old_scores = found[s]
            docs, scores, _ = best_positions(lists, len(n), k, old_scores)
            merged = np.append(old_ids, ids[docs]), np.append(old_missing, missing[docs]), np.append(old_scores, scores)
            top = np.lexsort((merged[0], merged[1], -merged[2]))[:k]
            top = top[merged[2][top] > 0]
            found[s] = tuple(x[top] for x in merged)

    return counted.mapInArrow(search, "search int, doc_id long, score long")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, entries = [], 0
    for batch in batches:
        held.append(batch)
        entries += len(batch.column("terms").flatten())
        if entries >= BLOCK_ENTRIES:
            yield pa.Table.from_batches(held)
            held, entries = [], 0
    if entries:
        yield pa.Table.from_batches(held)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item, ranked from 1.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored. Whole texts count. A score adds, for each distinct term of
    the item, the term's weight times an impact that grows with its count and falls
    with the document's length. Equal scores are ordered by ``doc_id``, a NULL id last.
    Every document row competes on its own, repeated rows too. Rows of items that
    share an id, also NULL, count as one item. NULL, empty and term-free texts and
    items find nothing and are never found; empty tables give an empty result.

    Items are searched in groups whose terms fit into memory, each over all documents.
    """
    spark = docs.sparkSession
    wanted = written(items.select("item_id", F.explode(terms(F.col("text"))).alias("term")).distinct(), "search-terms")
    groups = -(-wanted.count() // TERMS_AT_ONCE)
    results = []
    for group in range(groups):
        part = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow()
        names = {}
        vocabulary = {}
        searches: dict[int, list[int]] = {}
        for item, term in zip(part.column("item_id").to_pylist(), part.column("term").to_pylist()):
            searches.setdefault(names.setdefault(item, len(names)), []).append(vocabulary.setdefault(term.encode(), len(vocabulary)))
        counted = written(count_terms(docs, vocabulary).where("n > 0"), "term-counts")
        n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        held_by = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row per term of the group
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by.get(t, 0) + 1))) for t in range(len(vocabulary))}
        found = search_blocks(counted, searches, weights, n_docs, n_terms, k)
        named = spark.createDataFrame([(n, i) for i, n in names.items()], f"search int, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(written(_merged(found, k).join(F.broadcast(named), "search").select("item_id", "rank", "doc_id", "score"), "best-documents"))
    if not results:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def _merged(found: DataFrame, k: int) -> DataFrame:
    """Rank the parts' results: first within slices of a search, then over what the slices keep."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    sliced = found.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    first = sliced.withColumn("rank", F.row_number().over(Window.partitionBy("search", "slice").orderBy(*order))).where(F.col("rank") <= k)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("search").orderBy(*order))).where(F.col("rank") <= k)


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
