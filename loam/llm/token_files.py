"""Token files: flat unsigned integers with 64-bit document offsets.

A set of token files has three files per partition, numbered in document order:
``.tokens`` holds the ids of its documents end to end, ``.offsets`` the position
of each document's first id in that file and the file's length, ``.docs`` the
document ids. A training job maps the files into memory and finds any document
by one addition: the partition's base, which is the sum of the lengths of all
partitions before it, plus the offset within the partition.
"""

from __future__ import annotations

import os
import string
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loam.llm.corpus import read_table, tokenizer_file, written
from loam.session import fresh_path, partitions_for

TOKENIZER_FILE = "word_bpe_49k.json"

#: Words whose ids one Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

#: Longer words are encoded anew in every batch.
LONG_WORD = 64

#: Texts whose new words are encoded together.
TEXTS_AT_ONCE = 200

#: A control character that stands between words encoded together.
MARK = "\x01"

#: Stands for a missing document id in ``.docs`` files.
NO_ID = np.iinfo(np.int64).min


class _Words(dict):
    """Packed ids of text between blanks, which tokenizers that drop white space encode separately."""

    def __init__(self, tokenizer: Tokenizer, width: str):
        super().__init__()
        self.tokenizer, self.width = tokenizer, width
        mark = self._ids(MARK)
        self.mark = mark[0] if len(mark) == 1 else None
        self.closing, self.tails = self._word_ends()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.width)

    def _word_ends(self) -> tuple[np.ndarray | None, str]:
        """Which ids end a word, if every byte has such an id, and the punctuation that is split from letters before it."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        last = {token: i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if suffix and token.endswith(suffix)}
        if sum(len(token) == len(suffix) + 1 for token in last) < 256:
            return None, ""
        closing = np.zeros(self.tokenizer.get_vocab_size(), bool)
        closing[list(last.values())] = True
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        return closing, "".join(c for c in string.punctuation if c not in special and closing[self._ids(f"a{c}")].tolist() == [True, True])

    def learn(self, words: list[str]) -> None:
        """Encode new words. Letters and the punctuation after them are encoded once each, then put together."""
        stems = {}
        if self.closing is not None:
            stems = {w: stem for w in words if len(w) <= LONG_WORD and (stem := w.rstrip(self.tails)).lower().isalpha()}
        tails = {w[len(stem) :] for w, stem in stems.items()}
        self._learn_marked([w for w in {*words, *tails}.difference(stems) if w not in self])
        self._learn_letters([stem for stem in set(stems.values()) if stem not in self])
        for word, stem in stems.items():
            self[word] = self[stem] + self[word[len(stem) :]]

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters as one text, in which the ids that end a word part them."""
        ids = self._ids(" ".join(words))
        ends = (np.flatnonzero(self.closing[ids]) + 1).tolist() if words else []
        if len(ends) != len(words):  # the tokenizer splits some of them
            self._learn_marked(words)
            return
        data, size = ids.tobytes(), ids.itemsize
        self.update((word, data[start * size : end * size]) for word, start, end in zip(words, [0, *ends], ends))

    def _learn_marked(self, words: list[str]) -> None:
        """Encode words as one text, in which marks stand between them."""
        together = [] if self.mark is None else [w for w in words if MARK not in w]
        if together:
            ids = self._ids(f" {MARK} ".join(together))
            ends, data, size = np.flatnonzero(ids == self.mark).tolist(), ids.tobytes(), ids.itemsize
            for word, start, end in zip(together, [0, *(e + 1 for e in ends)], [*ends, len(ids)], strict=True):
                self[word] = data[start * size : end * size]
        for word in words if self.mark is None else [w for w in words if MARK in w]:
            self[word] = self._ids(word).tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Packed ids of texts. Their new words are encoded in one call; long ones are forgotten afterwards."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        new = [word for word in set().union(*split) if word not in self]
        self.learn(new)
        for words in split:
            yield b"".join(map(self.__getitem__, words))
        for word in new:
            if len(word) > LONG_WORD:
                del self[word]


@lru_cache(maxsize=2)
def _loaded(tokenizer_json: str, width: str) -> _Words:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Words(Tokenizer.from_str(tokenizer_json), width)


def _save(store: fs.FileSystem, path: str, data: np.ndarray) -> None:
    """Write under a name of this attempt, then rename: a repeated task leaves whole files only."""
    attempt = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(attempt) as out:
        out.write(data.tobytes())
    store.move(attempt, path)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Encode ``text`` and write token files in ascending ``doc_id`` order below ``path``.

    ``end_id`` closes every document; NULL and empty texts hold nothing else. Rows
    without an id come first, repeated ids stand in the order of their texts. The
    tokenizer must drop white space. Returns one row per partition: ``part``, the
    ``file`` path without its ending, ``width`` (the numpy type of an id), ``docs``,
    ``tokens`` and ``base``, the number of ids in all partitions before it.
    """
    highest = max(end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1)
    width = "<u2" if highest < 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _loaded(tokenizer_json, width), np.array([end_id], width).tobytes()
        part = TaskContext.get().partitionId()
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder)
        file, size = f"{folder}/part-{part:06d}", np.dtype(width).itemsize
        attempt, lengths, doc_ids = f"{file}.{uuid.uuid4().hex}", [], []
        with store.open_output_stream(attempt) as out:
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    for ids in words.encode([text or "" for text in batch.column("text").slice(at, TEXTS_AT_ONCE).to_pylist()]):
                        out.write(ids + end)
                        lengths.append(len(ids) // size + 1)
                doc_ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy())
        if not lengths:
            store.delete_file(attempt)
            return
        store.move(attempt, f"{file}.tokens")
        offsets = np.cumsum([0, *lengths], dtype="<i8")
        _save(store, f"{file}.offsets", offsets)
        _save(store, f"{file}.docs", np.concatenate(doc_ids).astype("<i8"))
        row = {"part": [part], "file": [file], "width": [width], "docs": [len(lengths)], "tokens": [int(offsets[-1])]}
        yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("file", pa.string()), ("width", pa.string()), ("docs", pa.int64()), ("tokens", pa.int64())]))

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    # The texts' beginnings spread rows that share an id, or have none, over several tasks.
    ordered = rows.repartitionByRange(partitions_for(rows), "doc_id", F.substring("text", 1, 64)).sortWithinPartitions("doc_id", "text")
    files = written(ordered.mapInArrow(write, "part int, file string, width string, docs long, tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it) and ``tokens``.

    ``tokens`` packs the ids as little-endian unsigned 32-bit integers. Files on a
    local or mounted disk are mapped into memory, others are read one at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(path)

        def data(file: str, kind: str) -> np.ndarray:
            if isinstance(store, fs.LocalFileSystem):
                return np.memmap(file, kind, "r")
            with store.open_input_file(file) as source:
                return np.frombuffer(source.read(), kind)

        for batch in batches:
            for row in batch.to_pylist():
                tokens, offsets, doc_ids = (data(f"{row['file']}.{end}", kind) for end, kind in (("tokens", row["width"]), ("offsets", "<i8"), ("docs", "<i8")))
                for at in range(0, len(doc_ids), 1000):
                    ids, cuts = doc_ids[at : at + 1000], offsets[at : at + 1001]
                    packed = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, mask=ids == NO_ID), pa.array(cuts[:-1] + row["base"]), pa.array(packed, pa.binary())],
                        ["doc_id", "start", "tokens"],
                    )

    return files.repartition(max(1, partitions_for(files)), "part").mapInArrow(read, "doc_id long, start long, tokens binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files of all documents and describe each document as read back from them.

    ``start`` is the number of ids before the document, ``n_tokens`` counts its ids
    with the closing one, ``ids_crc32`` is their checksum as 32-bit integers.
    """
    with open(tokenizer_file(TOKENIZER_FILE), encoding="utf-8") as f:
        tokenizer_json = f.read()
    path = fresh_path(spark, "tokens")
    files = write_token_files(read_table(spark, folder, "documents"), path, tokenizer_json, end_id=1)
    return read_token_files(files, path).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"),
    )
