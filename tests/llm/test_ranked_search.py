"""Ranked search against scoring every document, on the odd tables and on rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from loam.llm import ranked_search
from loam.llm.corpus import read_table


def split_terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def every_score(docs, items, k=10):
    """(item, rank, document, score), by scoring each item against each document."""
    docs = [(doc_id, Counter(found), len(found)) for doc_id, text in docs if (found := split_terms(text))]
    n_docs, n_terms = len(docs), sum(n for _, _, n in docs)
    held_by = Counter(term for _, counts, _ in docs for term in counts)
    searches = {}
    for item_id, text in items:
        searches.setdefault(item_id, set()).update(split_terms(text))
    for item_id, wanted in searches.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1))) for t in wanted}
        scores = []
        for doc_id, counts, n in docs:
            length = 100 - 90 + 90 * n * n_docs // n_terms
            score = sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 8 * length)) for t in wanted if counts[t])
            scores.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, missing, doc_id) in enumerate(sorted(s for s in scores if s[0])[:k], 1):
            yield item_id, rank, None if missing else doc_id, -score


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_odd_tables_match_scoring_everything(spark, odd):
    docs = read_table(spark, odd, "documents").select("doc_id", "text").collect()
    items = read_table(spark, odd, "benchmark").select("item_id", "text").collect()
    found = ranked_search.benchmark_documents(spark, odd)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(found) == Counter(every_score(docs, items))


def test_small_blocks_groups_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 20)
    rng = random.Random(1)
    vocabulary = ["été", "the", "of", "a1", "日本", *(f"w{i}" for i in range(30))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(12))) for _ in range(200)]
    docs = [*enumerate([*texts, *texts[:40], None, "", "-- !", "The-OF_été", "w1 " * 300_000]), (7, "the of"), (7, "the of"), (None, "w3 w4")]
    items = [(i, text) for i, text in enumerate(texts[:15])] + [(3, "w9 w9 W8"), (None, "w3"), (99, None), (98, " . "), (97, "unknown")]
    docs_frame = spark.createDataFrame([(a, b, "x", 1) for a, b in docs], "doc_id long, text string, terms string, n int").repartition(5)
    items_frame = spark.createDataFrame([(a, b, 0) for a, b in items], "item_id long, text string, rank int")
    assert rows(ranked_search.best_documents(docs_frame, items_frame, k=4)) == Counter(every_score(docs, items, k=4))


def test_empty_tables_give_an_empty_result(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    for one, other in [(docs.limit(0), items), (docs, items.limit(0))]:
        found = ranked_search.best_documents(one, other)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert found.count() == 0


def test_search_stops_early_but_meets_every_tied_document():
    rng = np.random.default_rng(2)
    size = 20_000
    lists, total = [], np.zeros(size, "i8")
    for weight in (3, 2):
        impacts = rng.zipf(1.6, size).clip(max=5000).astype("i8")
        total += weight * impacts
        lists.append((weight, ranked_search.ImpactList.of(np.arange(size), impacts)))
    docs, scores, read = ranked_search.best_positions(lists, size, 10, np.empty(0, "i8"))
    assert read < size // 4
    assert (scores == total[docs]).all()
    assert set(np.flatnonzero(total >= np.sort(total)[-10])) <= set(docs)
