"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint holds one bit per position: the majority over the hashes of all
word shingles. Documents whose fingerprints differ in few bits are linked.

The index has one table per segment of the fingerprint, keyed by the segment's
value. Two fingerprints that differ in at most ``max_bits`` bits differ in few
bits of some segment, so it is enough to look up the small Hamming ball around
each segment's value and then compare whole fingerprints. Where very many
fingerprints share a segment, they are linked through common neighbours instead
of being compared with one another.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.components import components
from loam.llm.corpus import join_rows, read_table, row_key, written

SEED = 42


def fingerprint(data: bytes, shingle: int) -> int:
    """SimHash of a text: bit set if set in over half of the hashes of its word shingles."""
    words = data.lower().split()  # bytes: A-Z only, ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    blanks = np.flatnonzero(np.frombuffer(line, "u1") == 32)
    starts, ends = [0, *(blanks + 1).tolist()], [*blanks.tolist(), len(line)]
    size = min(shingle, len(words))
    digest, counts, total = xxhash.xxh64_intdigest, np.zeros(64, "i8"), len(words) - size + 1
    for at in range(0, total, 65536):
        some = zip(starts[at : at + 65536], ends[at + size - 1 : at + size - 1 + 65536])
        hashes = np.array([digest(line[a:b], SEED) for a, b in some], "<u8")
        counts += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprints of a text column as signed 64-bit integers; 0 for texts without words."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint((t.as_py() or "").encode(), shingle) for t in texts], pa.int64())

    return simhash(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _segments(max_bits: int) -> list[tuple[int, list[int]]]:
    """Per table: the mask of its segment and the bit flips to look up.

    With m segments whose radii add up to ``max_bits`` + 1 - m, fingerprints within
    ``max_bits`` bits are within the radius of at least one segment. The number of
    segments is chosen so that no radius is over 1.
    """
    count = (max_bits + 2) // 2
    cuts = [64 * i // count for i in range(count + 1)]
    near = max_bits + 1 - count
    return [
        (sum(1 << b for b in range(low, high)), [0, *(1 << b for b in range(low, high) if i < near)])
        for i, (low, high) in enumerate(zip(cuts, cuts[1:]))
    ]


def links(prints: DataFrame, max_bits: int, crowd: int = 1000) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``fp`` at ``max_bits`` or fewer differing bits.

    Every link joins fingerprints that close, and each such pair is connected directly
    or through others. ``crowd`` is the number of fingerprints with the same segment
    from which on they are linked through common neighbours: the work then stays in
    proportion to their number.
    """
    fp, segments = F.col("fp"), _segments(max_bits)

    def entries(flips: bool) -> DataFrame:
        keys = [
            F.struct(F.lit(table).alias("segment"), fp.bitwiseAND(F.lit(_signed(mask))).bitwiseXOR(F.lit(_signed(flip))).alias("value"))
            for table, (mask, near) in enumerate(segments)
            for flip in (near if flips else [0])
        ]
        return prints.select("fp", F.inline(F.array(*keys)))

    crowded = written(entries(False).groupBy("segment", "value").count().where(F.col("count") > crowd).drop("count"), "crowded")
    found, lookups = entries(False).withColumnRenamed("fp", "other"), entries(True)
    if crowded.isEmpty():
        dense = None
    else:
        found = found.join(crowded, ["segment", "value"], "left_anti")
        dense = lookups.join(crowded, ["segment", "value"], "left_semi").select("fp").distinct()
    close = F.bit_count(fp.bitwiseXOR(F.col("other"))) <= max_bits
    same = (found["segment"] == lookups["segment"]) & (found["value"] == lookups["value"])
    # Spark takes the lookups for as small as the fingerprints they come from, of which each makes
    # dozens. The hint keeps them from being broadcast through the driver.
    pairs = found.join(lookups.hint("merge"), same & (F.col("other") < fp) & close).select(fp.alias("a"), F.col("other").alias("b"))
    return pairs if dense is None else pairs.union(_neighbour_links(dense, max_bits))


def _neighbour_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Connect fingerprints through the values between them.

    Two fingerprints within ``max_bits`` bits have a value between them that is within
    half of that of one (its core) and the other half of the other. All fingerprints
    around a value are within ``max_bits`` of its core, so linking them to the core's
    smallest is enough. A value has only as many neighbours as there are ways to flip
    so few bits, whatever the size of the table.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [(len(bits), sum(1 << b for b in bits)) for n in range(far + 1) for bits in combinations(range(64), n)]
    steps = F.array(*[F.struct(F.lit(n <= near).alias("core"), F.lit(_signed(flip)).alias("flip")) for n, flip in flips])
    around = prints.select("fp", F.inline(steps)).select("fp", "core", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
    middle = around.groupBy("value").agg(F.min(F.when(F.col("core"), F.col("fp"))).alias("b"), F.collect_set("fp").alias("near"))
    return middle.where("b IS NOT NULL AND size(near) > 1").select(F.explode("near").alias("a"), "b").where("a != b")


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_bits`` bits.

    Returns per row ``doc_id``, ``id_key``, ``text_key``, ``fp`` (the fingerprint as a
    signed integer), ``component_id`` (the smallest ``doc_id`` of its group) and
    ``stays``, true for that document. NULL and empty texts have fingerprint 0 and are
    grouped like others. Rows without an id never lend it to a group that has one.
    """
    prints = row_key(docs.select("doc_id", "text")).select("doc_id", "id_key", "text_key", fingerprints(F.col("text"), shingle).alias("fp"))
    prints = written(prints, "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")
    firsts = written(prints.groupBy("fp").agg(F.min(order).alias("first")), "distinct-fingerprints")
    roots = written(components(links(firsts.select("fp"), max_bits)), "components")
    # Spark judges the roots by their file, but a lookup table of them by node can take over ten times
    # that in memory. The hint keeps the driver from building it.
    members = roots.hint("merge").join(firsts, F.col("node") == F.col("fp"))
    groups = members.groupBy("root").agg(F.min("first").alias("group_first"))
    linked = roots.join(groups, "root").select(F.col("node").alias("fp"), "group_first")
    labels = firsts.join(linked, "fp", "left").select("fp", F.coalesce("group_first", "first").alias("first"))
    return prints.join(labels, "fp", "left").select(
        "doc_id", "id_key", "text_key", "fp",
        F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))).alias("stays"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint of three-word shingles and its group at two or fewer differing bits."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without near-duplicates of a document with a smaller id. Identical rows count as one."""
    stays = near_duplicates(docs, shingle=3, max_bits=2).where("stays").select("id_key", "text_key")
    return join_rows(docs, stays, "left_semi").dropDuplicates(["__id_key", "__text_key"]).select(docs.columns)
