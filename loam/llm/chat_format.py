"""Chat transcripts as training text.

A message is a list of typed parts. Flattening turns text parts into text and each
image, audio or document part into a placeholder at its place, and records what the
placeholder refers to and how many tokens it expands to. Turns are then marked with
control strings. The same strings inside a text are escaped, so a message can't forge
a turn, and the transcript can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Stands for a line break inside a role, which ends at the first line break.
ROLE_BREAK = "<|line|>"
#: Tokens per unit of an attachment: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
#: Types that can stand in a placeholder as they are.
PLAIN_TYPE = r"^(?!(?:im_start|im_end|line)\z)[A-Za-z0-9_-]+\z"
PART_TYPE = "array<struct<type:string,text:string,ref:string,units:bigint>>"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more into those that have some: no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """A plain text as a message of one text part; NULL counts as empty."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units"))
    return F.array(part).cast(PART_TYPE)


def flatten(parts: Column) -> Column:
    """The text of a message, with a placeholder such as ``<|image|>`` for every other part.

    Neighbouring texts are joined before they are escaped, so that no control string
    arises between them. A type that could be taken for a control string, such as ``line``,
    is marked: ``<|other:line|>``.
    """
    def visit(done: Column, part: Column) -> Column:
        kind = F.coalesce(part["type"], F.lit("text"))
        name = F.when(kind.rlike(PLAIN_TYPE), kind).otherwise(F.concat(F.lit("other:"), escape(kind)))
        text = F.concat(done["text"], F.coalesce(part["text"], F.lit("")))
        return F.when(kind == "text", F.struct(done["before"].alias("before"), text.alias("text"))).otherwise(F.struct(
            F.concat(done["before"], escape(done["text"]), F.lit("<|"), name, F.lit("|>")).alias("before"), F.lit("").alias("text")))

    start = F.struct(F.lit("").alias("before"), F.lit("").alias("text"))
    flat = F.aggregate(parts, start, visit, lambda done: F.concat(done["before"], escape(done["text"])))
    return F.coalesce(flat, F.lit(""))


def attachments(parts: Column) -> Column:
    """``type``, ``ref`` and ``tokens`` of every part but texts, in the order of their placeholders."""
    rates = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    others = F.filter(F.coalesce(parts, F.array().cast(PART_TYPE)), lambda part: part["type"] != "text")
    return F.transform(others, lambda part: F.struct(
        part["type"].alias("type"),
        part["ref"].alias("ref"),
        (F.coalesce(part["units"], F.lit(1)) * F.coalesce(F.element_at(rates, part["type"]), F.lit(1))).alias("tokens"),
    ))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One transcript per ``conv_id`` of messages (``conv_id``, ``turn``, ``role``, ``parts``).

    Returns ``formatted``, ``loss_spans`` (``start`` and ``end`` of each assistant text
    in code points, end exclusive: what a model is trained to say), ``attachments`` and
    ``attachment_tokens``. Equal turn numbers are ordered by role and text; NULL roles
    count as empty, NULL conversation ids as one conversation. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    rows = messages.select(
        "conv_id", "turn", role.alias("role"), flatten(F.col("parts")).alias("body"), attachments(F.col("parts")).alias("attached"),
    ).withColumn("head", F.concat(F.lit(START), F.replace(escape("role"), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n")))
    length = F.length("head") + F.length("body") + len(END)
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumns({"place": F.count("*").over(ordered), "stop": F.sum(length).over(ordered) - len(END)})
    piece = F.struct(
        "place", F.concat("head", "body", F.lit(END)).alias("text"), "attached", (F.col("role") == "assistant").alias("learned"),
        (F.col("stop") - F.length("body")).alias("start"), F.col("stop").alias("end"),
    )
    turns = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    return turns.select(
        "conv_id",
        F.array_join("turns.text", "").alias("formatted"),
        spans.alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
        F.aggregate(F.flatten("turns.attached"), F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """``role`` and ``text`` of every turn of a transcript, with the original texts; placeholders stay."""
    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substring(turn, F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(END))
        return F.struct(unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30), read)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The original text under the loss mask, span after span."""
    said = F.transform(loss_spans, lambda span: unescape(F.substring(formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))))
    return F.array_join(said, "")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format plain text messages (``conv_id``, ``turn``, ``role``, ``text``) and describe what reads back from each transcript.

    Digests cover role and text of all turns, and the text that a model learns to say.
    """
    made = format_conversations(messages.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    turns, learned = read_turns(F.col("formatted")), read_learned(F.col("formatted"), F.col("loss_spans"))
    read = made.select("conv_id", turns.alias("turns"), learned.alias("learned"), F.length("formatted").alias("size"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("size").cast("long").alias("formatted_chars"),
    )
