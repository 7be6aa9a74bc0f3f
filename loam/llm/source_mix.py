"""Mixing sources to target weights, in blocks of equal length.

The words of each source are packed end to end into blocks. The mix is written as
shards; how many blocks a shard takes from each source is a multinomial draw. The
n-th block that the mix takes from a source is found through a pseudorandom
permutation of the source's block numbers, a new one for each pass over the
source, so no list of blocks is ever shuffled or held in memory. Blocks and slots
are then joined by source and block number.

All draws are hashes of a seed and a position: the same table gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loam.llm.corpus import read_table, row_key, words, written
from loam.session import partitions_for

#: Rounds of the permutation. Each one swaps about half of the numbers in pairs.
ROUNDS = 16

#: Slots that one task permutes, about.
SLOTS_PER_TASK = 1_000_000

#: Parts into which the range of draws is cut, so that a draw meets only the sources near it.
CELLS = 4096


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source``, ``number``, ``source_size``, ``target``.

    Sources, ordered by name with NULL last, get the weights in turn and divide
    ``share`` times all words by weight. No target is over ``most`` times its source's
    size; what is left is divided among the others in the same way. ``sizes`` has
    ``source`` and ``size``.
    """
    everything, by_room = Window.partitionBy(), Window.orderBy("room", "number")  # one row per source
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weighted = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("number") % len(weights) + 1))
    limited = weighted.withColumns({"most": most * F.col("source_size"), "room": most * F.col("source_size") / F.col("weight")})
    # In order of room, a source is full if its share of what the fuller ones leave is no less than its limit.
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = limited.withColumn("level", left / open_weight)
    full = F.col("room") <= F.col("level")
    common = F.min(F.when(~full, F.struct("room", "number", "level"))).over(everything)["level"]
    return level.select("source", "number", "source_size", F.when(full, F.col("most")).otherwise(F.col("weight") * common).alias("target"))


def pack(docs: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Lay out each source's documents end to end in a pseudorandom order.

    Adds ``number``, that of the source, and ``start``, the words before the document.
    The running sums are computed over ranges of the order, so a source may hold most rows.
    """
    order = ["number", "turn", "id_key", "text_key", "row"]
    numbered = docs.join(targets.select("source", "number"), docs["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    turned = numbered.withColumns({"turn": F.xxhash64("id_key", "text_key", F.lit(seed)), "row": F.monotonically_increasing_id()})
    ranged = turned.repartitionByRange(partitions_for(docs), *order).withColumn("part", F.spark_partition_id())
    placed = written(ranged, "packed")
    runs = placed.groupBy("number", "part").agg(F.sum("size").alias("run"))
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = runs.select("number", "part", F.coalesce(F.sum("run").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("number", "part").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("size").over(within), F.lit(0))
    return placed.join(bases, ["number", "part"]).withColumn("start", start).drop("part", "turn", "row")


def permute(rows: DataFrame, index: str, size: str, *key: str) -> DataFrame:
    """Replace ``index`` by its place in a pseudorandom permutation of 0 to ``size`` - 1, one for each key.

    Every round pairs each number with another by reflection at a random point, and
    a hash of the pair decides whether the two change places.
    """
    rows = rows.withColumn("__key", F.xxhash64(*key))
    for i in range(ROUNDS):
        point = F.pmod(F.xxhash64("__key", F.lit(i)), F.col(size))
        rows = rows.withColumn("__other", F.pmod(point - F.col(index), F.col(size)))
        swap = F.xxhash64(F.greatest(index, "__other"), "__key", F.lit(i)) % 2 == 0
        rows = rows.withColumn(index, F.when(swap, F.col("__other")).otherwise(F.col(index)))
    return rows.drop("__key", "__other")


def draw_slots(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Draw each shard's number of blocks by source, and name the slots: ``shard``, ``number``, ``turn``.

    ``quotas`` has ``number`` and ``quota``, the blocks to take from a source. A shard's
    counts are a multinomial draw with the quotas as weights. The draws of a source add
    up to nearly its quota; their running sum is scaled to end exactly there. ``turn``
    counts a source's slots over all shards.
    """
    spark = quotas.sparkSession
    running = Window.orderBy("number")  # one row per source
    ends = quotas.where("quota > 0").withColumn("high", F.sum("quota").over(running))
    bounds = written(ends.withColumn("low", F.col("high") - F.col("quota")), "draw-bounds")
    total = bounds.agg(F.max("high")).first()[0] or 0
    width = max(1, -(-total // CELLS))
    cells = bounds.select("number", "low", "high", F.explode(F.sequence(F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width))).alias("cell"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.lit("draw"), F.col("id")), F.lit(total))
    draws = spark.range(total).select(F.floor(F.col("id") / shard_blocks).alias("shard"), draw.alias("draw")).withColumn("cell", F.floor(F.col("draw") / width))
    hits = draws.join(cells, "cell").where("draw >= low AND draw < high").select("shard", "number")
    last = -(-total // shard_blocks)
    once = bounds.select(F.pmod(F.xxhash64(F.lit(seed), "number"), F.lit(max(1, last))).alias("shard"), "number")  # no source is missed by chance
    counts = hits.union(once).groupBy("shard", "number").count()
    upto = Window.partitionBy("number").orderBy("shard")  # one row per shard
    drawn = counts.withColumns({"sum": F.sum("count").over(upto), "all": F.sum("count").over(Window.partitionBy("number"))}).join(bounds, "number")
    scaled = lambda n: F.expr(f"({n}) * quota div all")
    spans = drawn.select("shard", "number", scaled("sum - count").alias("first"), scaled("sum").alias("end")).where("end > first")
    spans = spans.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SLOTS_PER_TASK))
    return spans.select("shard", "number", F.explode(F.sequence("first", F.col("end") - 1)).alias("turn"))


def mix(docs: DataFrame, weights: list[float], share: float, most: int, block_words: int, shard_blocks: int = 65536, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Mix documents by source to target weights. Returns the documents and the mix.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. See
    :func:`source_targets` for ``weights``, ``share`` and ``most``. Sizes count the words
    of whole texts, NULL and empty texts have none and are never taken.

    The documents are rows of ``doc_id``, ``id_key``, ``text_key``, ``size``, ``source``,
    ``number`` (of the source), ``start`` (words of the source before it),
    ``source_size`` and ``target``; repeated rows stay apart.
    The mix holds a row for each piece of a document in a block: ``shard``, ``slot`` (its
    order in the shard), ``number``, ``start`` and the keys of the document, ``first`` (the piece's first
    word in the document, from 0) and ``n_words``. Blocks have ``block_words`` words, but the
    last one of each source may have fewer. No block is taken more than ``most`` times.
    An empty table gives an empty mix.
    """
    sized = written(row_key(docs.select("doc_id", "text", "source")).select("doc_id", "id_key", "text_key", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "sizes")
    targets = written(source_targets(sized, weights, share, most), "targets")
    packed = written(pack(sized, targets, seed), "layout")
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.when(F.col("source_size") > 0, F.least(most * blocks, F.round(F.col("target") * blocks / F.col("source_size")).cast("long"))).otherwise(0)
    quotas = targets.select("number", blocks.alias("blocks"), quota.alias("quota"))
    slots = draw_slots(quotas, shard_blocks, seed).join(quotas.drop("quota"), "number")
    turn, count, slot = F.col("turn"), F.col("blocks"), F.xxhash64(F.lit(seed), "number", "turn")
    passes = slots.select("shard", slot.alias("slot"), "number", "blocks", (turn % count).alias("block"), F.floor(turn / count).alias("pass"))
    # Written, as pushing a join's conditions down through the rounds would double them with each one.
    wanted = written(permute(passes.withColumn("seed", F.lit(seed)), "block", "blocks", "seed", "number", "pass").select("shard", "slot", "number", "block"), "slots")
    first, end = F.col("start"), F.col("start") + F.col("size")
    pieces = packed.where("size > 0").select(
        "number", "id_key", "text_key", "start", "size",
        F.explode(F.sequence(F.floor(first / block_words), F.floor((end - 1) / block_words))).alias("block"),
    )
    low, high = F.greatest(F.col("block") * block_words, first), F.least((F.col("block") + 1) * block_words, end)
    pieces = pieces.select("number", "block", "id_key", "text_key", "start", (low - first).alias("first"), (high - low).alias("n_words"))
    taken = wanted.join(pieces, ["number", "block"]).drop("block")
    return packed.join(targets.drop("source"), "number"), taken


def mixed_blocks(taken: DataFrame, docs: DataFrame) -> DataFrame:
    """The text of each block of a mix: ``shard``, ``slot``, ``text`` with single blanks between words."""
    texts = row_key(docs.select("doc_id", "text")).dropDuplicates(["id_key", "text_key"]).select("id_key", "text_key", words(F.col("text")).alias("words"))
    piece = F.array_join(F.slice("words", F.col("first").cast("int") + 1, F.col("n_words").cast("int")), " ")
    pieces = taken.join(texts, ["id_key", "text_key"]).select("shard", "slot", F.struct(F.col("start") + F.col("first"), piece.alias("text")).alias("piece"))
    return pieces.groupBy("shard", "slot").agg(F.array_join(F.array_sort(F.collect_list("piece"))["text"], " ").alias("text"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of half as many words again takes, with weights 3, 1 and 2 in turn.

    Blocks are short, so that small sources come near their targets too.
    """
    docs, taken = mix(read_table(spark, folder, "documents"), weights=[3, 1, 2], share=1.5, most=2, block_words=64)
    uses = taken.groupBy("number", "start").agg(F.sum("n_words").alias("taken"))
    read = docs.join(uses, ["number", "start"], "left")
    amount = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0)
    return read.select("doc_id", "size", "source_size", "target", amount.cast("long").alias("taken"))
