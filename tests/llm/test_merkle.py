"""Merkle manifests against a plain tree, on the odd tables and on rows made up here."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import pytest

from loam.llm import merkle
from loam.llm.corpus import read_table


def joined_digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(row):
    return joined_digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(nodes):
    tree = [nodes]
    while len(tree[-1]) > 1:
        below = tree[-1]
        tree.append([joined_digest(*below[i : i + 8]) for i in range(0, len(below), 8)])
    return tree


def siblings(tree, at):
    for nodes in tree[:-1]:
        first = at // 8 * 8
        yield nodes[first:at], nodes[at + 1 : first + 8]
        at //= 8


def plain_proofs(rows):
    """Rows are (doc_id, source, lang, n_chars, text)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    for members in groups.values():
        members.sort(key=lambda row: (row[0] is not None, row[0] or 0, row_digest(row)))
    trees = {lang: levels([row_digest(row) for row in groups[lang]]) for lang in names}
    top = levels([trees[lang][-1][0] for lang in names])
    for number, lang in enumerate(names):
        for at, row in enumerate(groups[lang]):
            path = [*siblings(trees[lang], at), *siblings(top, number)]
            folded = row_digest(row)
            if row[0] is not None and row[4] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                folded = row_digest((*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4])))
            for before, after in path:
                folded = joined_digest(*before, folded, *after)
            proof = joined_digest(*(digest for before, after in path for digest in [*before, *after]))
            yield row[0], row_digest(row), trees[lang][-1][0], top[-1][0], proof, folded, folded == top[-1][0]


def sealed(spark, rows, folder):
    """Proofs of a documents table with these rows and columns whose names the operator uses itself."""
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, source string, lang string, n_chars long, text string, path string, position int")
    frame.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return Counter(map(tuple, merkle.document_proofs(spark, str(folder)).collect()))


def test_odd_tables_match_a_plain_tree(spark, odd):
    found = merkle.document_proofs(spark, odd)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    rows = read_table(spark, odd, "documents").select(*merkle.SEALED).collect()
    assert Counter(map(tuple, found.collect())) == Counter(plain_proofs(rows))


@pytest.mark.parametrize("count", [1, 2, 8, 9, 65])
def test_trees_of_few_rows(spark, tmp_path, count):
    rows = [(i, "s", "en", None, f"Text {i}") for i in range(count)]
    assert sealed(spark, rows, tmp_path) == Counter(plain_proofs(rows))


def test_many_groups_repeats_and_missing_values(spark, tmp_path):
    rows = [(i % 40, None, f"l{i % 11}" if i % 11 else None, i, "Same" * (i % 3)) for i in range(200)]
    rows += [(5, "s", "l1", 1, "Copy")] * 80 + [(None, None, None, None, None)] * 3 + [(6, "s", "", 2, "É" * 1_000_000)]
    assert sealed(spark, rows, tmp_path) == Counter(plain_proofs(rows))


def test_empty_table(spark, tmp_path):
    assert not sealed(spark, [], tmp_path)


def test_single_requests_find_their_proofs(spark):
    leaves = spark.createDataFrame([(f"{i:02o}", joined_digest(str(i))) for i in range(64)], "path string, digest string")
    tables = merkle.build(leaves)
    root = tables[0].first().digest
    found = merkle.prove(leaves.where("path IN ('00', '37')"), tables)
    assert [r.root for r in found.select(merkle.fold(found["digest"], found["segments"]).alias("root")).collect()] == [root, root]
    assert merkle.prove(spark.createDataFrame([("99",)], "path string"), tables).count() == 0
