"""Mixing sources: targets against repeated sharing, limits, and the text of the blocks."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loam.llm import source_mix
from loam.llm.corpus import read_table

DOCS = "doc_id long, text string, source string, size int, start string"


def shared_out(sizes, share, most, weights):
    """Targets by sharing, cutting at the limit and sharing the excess again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full = set()
    while len(full) < len(names):
        left = share * sum(sizes.values()) - sum(most * sizes[name] for name in full)
        unit = left / sum(weight[name] for name in names if name not in full)
        over = {name for name in names if name not in full and weight[name] * unit > most * sizes[name]}
        if not over:
            break
        full |= over
    return {name: most * sizes[name] if name in full else weight[name] * unit for name in names}


def test_odd_tables_come_near_their_targets(spark, odd):
    found = source_mix.document_mix(spark, odd)
    assert found.columns == ["doc_id", "size", "source_size", "target", "taken"]
    rows = found.collect()
    texts = read_table(spark, odd, "documents").select("doc_id", "text", "source").collect()
    words = [(r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")), r.source) for r in texts]
    sizes = Counter()
    for _, size, source in words:
        sizes[source] += size
    targets = shared_out(sizes, 1.5, 2, [3, 1, 2])
    assert Counter((r.doc_id, r.size, r.source_size, round(r.target, 3)) for r in rows) == Counter((doc_id, size, sizes[source], round(targets[source], 3)) for doc_id, size, source in words)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(words - target) < 64 + 0.01 * target for (_, target), words in taken.items())
    again = source_mix.document_mix(spark, odd).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10, "c": 10}, {"a": 1, "b": 1000, "c": 0, None: 50, "d": 3}, {"a": 0}, {"x": 5}, {f"s{i}": i * i for i in range(50)}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in source_mix.source_targets(table, [3, 1, 2], 1.5, 2).collect()}
    want = shared_out(sizes, 1.5, 2, [3, 1, 2])
    assert got == pytest.approx(want)


def test_blocks_hold_their_words(spark):
    texts = [" ".join(f"s{i}w{j}" for j in range(i % 37)) for i in range(300)]
    rows = [(i, text, f"s{i % 5 // 2}" if i % 5 else None, 0, "") for i, text in enumerate(texts)]
    rows += [(1, texts[1], "s0", 0, ""), (None, None, "s1", 0, ""), (None, "no id", "empty", 0, ""), (9, " \n ", "blank", 0, ""), (8, "long " * 200_000, "s1", 0, "")]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    layout, taken = source_mix.mix(docs, [1], share=1.2, most=2, block_words=50, shard_blocks=1000)
    blocks = source_mix.mixed_blocks(taken, docs).withColumn("n", F.size(F.split("text", " "))).collect()
    pieces = taken.groupBy("shard", "slot").agg(F.sum("n_words").alias("n")).collect()
    assert Counter((r.shard, r.slot, r.n) for r in blocks) == Counter(map(tuple, pieces))
    assert sum(r.n != 50 for r in blocks) <= 2 * layout.select("number").distinct().count()
    assert layout.count() == len(rows)
    assert max(r.shard for r in blocks) >= 3
    uses = taken.groupBy("number", "start", "first").count().agg(F.max("count")).first()[0]
    assert uses <= 2


def test_permutation_meets_every_number_once(spark):
    numbers = spark.range(1000).select(F.col("id").alias("at"), F.lit(1000).cast("long").alias("n"), (F.col("id") * 0).alias("key"))
    got = [r["at"] for r in source_mix.permute(numbers, "at", "n", "key").collect()]
    assert sorted(got) == list(range(1000))
    assert sum(a + 1 == b for a, b in zip(got, got[1:])) < 20


def test_empty_table(spark):
    layout, taken = source_mix.mix(spark.createDataFrame([], DOCS), [1], share=1.5, most=2, block_words=64)
    assert layout.count() == taken.count() == 0
