"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every byte prefix of a piece has exactly one BPE encoding, and so one last
token. Storing that token for each prefix length encodes a piece in a single
left-to-right pass: the last token of a prefix is the one vocabulary entry
that ends there and stays separate from the last token of the prefix before
it. Appending bytes only extends the stored list, and changing bytes only
recomputes it from the change on, until it agrees with the old list again.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loam.llm.corpus import read_table, tokenizer_file

#: How the .tiktoken rank files expect text to be split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANKS_FILE = "byte_bpe_50k.tiktoken"

#: Texts whose ids are held together.
TEXTS_AT_ONCE = 1000

#: Pieces that one Python worker remembers, besides as many older ones.
REMEMBERED_PIECES = 150_000


class PrefixEncoder:
    """Encodes byte strings with a rank table: single bytes first, then merges in rank order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        self.longest = max(map(len, self.tokens))
        # Finds all tokens in a string of bytes, by the place where they end.
        automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        automaton.make_automaton()
        self.matches = automaton.iter
        self.apart = lru_cache(maxsize=1 << 17)(self.stay_apart)
        # The two tokens whose merge made each token; none for single bytes.
        self.left: list[int | None] = [None] * len(self.tokens)
        self.right: list[int | None] = [None] * len(self.tokens)
        for rank, token in enumerate(self.tokens):
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None and max(a, b) < rank and self.stay_apart(a, b, rank):
                    self.left[rank], self.right[rank] = a, b
                    break

    def stay_apart(self, a: int, b: int, limit: float = float("inf")) -> bool:
        """Whether BPE leaves token ``a`` directly before token ``b`` unmerged.

        Merges are undone latest first. If the tokens then touching at the
        border form a token of lower rank than the merge just undone, BPE would
        have merged across the border instead. Equal ranks merge from the left.
        """
        while True:
            joined = self.ranks.get(self.tokens[a] + self.tokens[b])
            if joined is not None and joined < limit:
                return False
            if a > b:
                limit, part = a, self.right[a]
                if part is None:
                    return True
                a = part
            else:
                limit, part = b + 1, self.left[b]
                if part is None:
                    return True
                b = part

    def extend(self, last: list[int], data: bytes) -> list[int]:
        """Fill in the last token of every prefix of ``data`` that ``last`` doesn't cover yet."""
        known, apart = len(last), self.apart
        last += [None] * (len(data) - known)
        for end, (token, size) in self.matches(data.decode("latin-1"), max(0, known + 1 - self.longest)):
            if last[end] is None and (end + 1 == size or apart(last[end - size], token)):
                last[end] = token
        return last

    def replace(self, last: list[int], data: bytes, start: int, stop: int, new: bytes) -> tuple[list[int], bytes]:
        """The prefix table and bytes after ``data[start:stop]`` has become ``new``.

        Prefixes before the change keep their tokens. After it, the old tokens hold
        again once as many in a row agree as the longest token has bytes.
        """
        changed = data[:start] + new + data[stop:]
        table, shift, agreed = last[:start], len(new) - (stop - start), 0
        while len(table) < len(changed):
            self.extend(table, changed[: len(table) + 1])
            at = len(table) - 1
            agreed = agreed + 1 if at >= start + len(new) and table[at] == last[at - shift] else 0
            if agreed >= self.longest:
                table += last[len(table) - shift:]
        return table, changed

    def walk_back(self, last: list[int]) -> list[int]:
        """The encoding that a prefix table stands for."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self.walk_back(self.extend([], data))


class _Pieces(dict):
    """Packed 32-bit ids of pieces, filled in when first asked for; those not asked for lately are forgotten."""

    def __init__(self, encoder: PrefixEncoder):
        super().__init__()
        self.encoder, self.older = encoder, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = array("i", self.encoder.encode(piece.encode())).tobytes()
        if len(piece) <= 64:
            if len(self) >= REMEMBERED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


def _ranks(rank_lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}


@lru_cache(maxsize=2)
def _loaded(rank_lines: bytes) -> _Pieces:
    return _Pieces(PrefixEncoder(_ranks(rank_lines)))


@lru_cache(maxsize=2)
def _tokens(rank_lines: bytes) -> list[bytes]:
    return list(dict(sorted((rank, token) for token, rank in _ranks(rank_lines).items())).values())


def encode_documents(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Add ``ids array<int>``, the BPE token ids of ``text``, to documents.

    ``rank_lines`` is the content of a rank file: a base64 token and its rank per
    line. NULL and empty texts get an empty array. Other columns and repeated rows
    stay as they are; a column already called ``ids`` is replaced.
    """
    docs = docs.drop("ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, find = _loaded(rank_lines), regex.compile(SPLIT_PATTERN).findall
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            packed = [b"".join(map(pieces.__getitem__, find(t.as_py() or ""))) for t in batch.column("text")]
            offsets = pa.array(np.cumsum([0, *(len(p) // 4 for p in packed)], dtype="i4"))
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(packed), "<i4")))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def token_bytes(ids: Column, rank_lines: bytes) -> Column:
    """The bytes that a column of token ids stands for; NULL gives NULL."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        token, ids = _tokens(rank_lines).__getitem__, lists.values.to_numpy()
        cuts = zip(lists.offsets.to_pylist(), lists.offsets[1:].to_pylist(), lists.is_valid().to_pylist())
        return pa.array([b"".join(map(token, ids[a:b].tolist())) if known else None for a, b, known in cuts], pa.binary())

    return decode(ids)


def _default_ranks() -> bytes:
    with open(tokenizer_file(RANKS_FILE), "rb") as f:
        return f.read()


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, digests of its token ids and of the text decoded from them.

    A NULL text counts as empty and has no ids.
    """
    rank_lines = _default_ranks()
    encoded = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), rank_lines)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(token_bytes(F.col("ids"), rank_lines), 256).alias("decoded_sha256"),
    )


def encode_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the token ids of their texts in ``ids``."""
    return encode_documents(docs, _default_ranks())
