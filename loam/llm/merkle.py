"""Merkle manifests of datasets: a root digest for all rows and a short proof for each.

Every row has a digest, and every run of up to eight neighbours the digest of
their digests, level by level up to the root. A row's place in the tree is its
path: the octal digits that lead from the root down to it. The nodes are stored
by content, each digest with its children, so equal parts are stored once.

Proofs are found from the top: requests descend from the root by the digits of
their paths. Requests with the same path so far travel as one row. Each step
keeps the children that were not taken; in reverse, these segments are what it
takes to compute the root from the row's own digest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loam.llm.corpus import lower_ascii, read_table, written
from loam.operators.windows import positions_within

#: Columns of a document that its digest covers, in order.
SEALED = ("doc_id", "source", "lang", "n_chars", "text")

SEGMENTS = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values. Lengths and a sign for NULL keep values apart."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _octal(number: Column, digits: Column) -> Column:
    return F.lpad(F.conv(number.cast("string"), 10, 8), digits, "0")


def _levels(count: Column) -> Column:
    """Levels that a tree of runs of eight needs above so many nodes."""
    return F.when(count > 1, F.length(F.conv((count - 1).cast("string"), 10, 8))).otherwise(0)


def tree_paths(rows: DataFrame, group: str, order: Column) -> DataFrame:
    """Adds ``path``, a row's octal digits from the root, and ``top``, those of its group.

    Each group has a tree of its own, in ``order``; the groups' roots, ordered by
    ``group`` with NULL first, are the lowest nodes of the tree above. Groups are
    numbered over many tasks, so one may hold most rows.
    """
    named = rows.withColumn("group_key", F.coalesce(F.concat(F.lit("="), group), F.lit("")))
    placed = written(positions_within(named, "group_key", order), "positions")
    groups = placed.groupBy("group_key").agg(F.max("position").alias("rows"))
    number = F.row_number().over(Window.orderBy("group_key")) - 1  # one row per group
    total = F.count("*").over(Window.partitionBy())
    tops = groups.select("group_key", "rows", _octal(number, _levels(total)).alias("top"))
    path = F.concat("top", _octal(F.col("position") - 1, _levels(F.col("rows"))))
    return placed.join(written(tops, "groups"), "group_key").withColumn("path", path).drop("group_key", "position", "rows")


def build(leaves: DataFrame) -> list[DataFrame]:
    """The nodes above the leaves (``path``, ``digest``), one table for each length of path, the root's first.

    Each has ``path``, ``digest`` and ``children``, the digests below in order.
    """
    deepest = leaves.agg(F.max(F.length("path"))).first()[0] or 0
    tables: list[DataFrame] = []
    for depth in range(deepest, 0, -1):
        nodes = leaves.where(F.length("path") == depth).select("path", "digest")
        if tables:
            nodes = nodes.union(tables[-1].select("path", "digest"))
        above = nodes.groupBy(F.substring("path", 1, depth - 1).alias("path")).agg(F.array_sort(F.collect_list(F.struct("path", "digest"))).alias("below"))
        children = F.col("below.digest")
        tables.append(written(above.select("path", F.sha2(F.concat_ws("", children), 256).alias("digest"), children.alias("children")), "nodes"))
    return tables[::-1]


def prove(requests: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Adds ``segments`` to requests, rows with the ``path`` of a leaf.

    A segment holds the digests before and after the node at one level, joined; the
    first segment is that of the leaf itself. A path that is not in the tree has no result.
    """
    requests = requests.withColumns({"parent": F.expr("substring(path, 1, length(path) - 1)"), "digit": F.expr("int(right(path, 1))")})
    proven = [requests.where("path = ''").select("*", F.array().cast(SEGMENTS).alias("segments"))]
    at = tables[0].select("path", "digest", F.array().cast(SEGMENTS).alias("segments")) if tables else None
    for depth, nodes in enumerate(tables):
        store = nodes.select("digest", "children").dropDuplicates(["digest"])
        opened = written(at.join(store, "digest").select(F.col("path").alias("parent"), "segments", "children"), "descent")

        def taken(digit: Column) -> Column:
            side = lambda start, length: F.concat_ws("", F.slice("children", start, length))
            segment = F.struct(side(F.lit(1), digit).alias("before"), side(digit + 2, F.lit(8)).alias("after"))
            return F.concat(F.array(segment), F.col("segments"))

        here = requests.where(F.length("path") == depth + 1)
        proven.append(here.join(opened, "parent").select(*requests.columns, taken(F.col("digit")).alias("segments")))
        deeper = requests.where(F.length("path") > depth + 1).select(F.substring("parent", 1, depth + 1).alias("path")).distinct()
        below = opened.select("parent", "segments", "children", F.posexplode("children").alias("digit", "digest"))
        at = below.select(F.concat("parent", "digit").alias("path"), "digest", taken(F.col("digit")).alias("segments")).join(deeper, "path", "left_semi")
    return reduce(DataFrame.union, proven).drop("parent", "digit")


def fold(digest: Column, segments: Column) -> Column:
    """The root that a row's digest and its segments lead to."""
    return F.aggregate(segments, digest, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Seal all documents, prove each against the root and show that altered texts fail.

    Documents form a tree per language, in the order of their ids; NULL comes first, and
    rows with the same id are ordered by their digests. In a third of the documents, chosen
    by a checksum of the id, A-Z in the text are lower-cased after sealing. ``folded_root``
    is computed from the row as it is then, and ``verified`` tells whether it is the root.
    An empty table has no proofs.
    """
    docs = read_table(spark, folder, "documents")
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    now = F.when(altered, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    sealed = row_digest(*[F.col(c) for c in SEALED])
    rows = written(docs.select("doc_id", "lang", sealed.alias("digest"), row_digest(*[F.col(c) for c in SEALED[:-1]], now).alias("found")), "row-digests")
    leaves = written(tree_paths(rows, "lang", F.struct("doc_id", "digest")), "leaves")
    tables = build(leaves)
    nodes = reduce(DataFrame.union, [t.select("path", "digest") for t in tables], leaves.where("path = top").select("path", "digest"))
    subroots = nodes.join(leaves.select(F.col("top").alias("path")).distinct(), "path").select(F.col("path").alias("top"), F.col("digest").alias("subroot"))
    root = nodes.where("path = ''").agg(F.max("digest")).first()[0]
    proofs = prove(leaves.join(written(subroots, "subroots"), "top"), tables)
    siblings = F.concat_ws("", F.transform("segments", lambda s: F.concat(s["before"], s["after"])))
    return proofs.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root).cast("string").alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.col("found"), F.col("segments")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
