"""Language identification by a linear-chain conditional random field over words.

Every word is labelled with a language. Its affixes, character n-grams and, for
common words, the word itself speak for each language; learned transitions say
how readily a text changes its language from one word to the next. Forward-backward
gives each word's probability of each language, so text that switches languages
is labelled word by word, and a document takes the language most of it is in.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loam.llm.corpus import held_out, read_table

#: Words that are labelled together; longer texts are labelled in runs of this length.
CHAIN = 64
#: Weights are found by a hash of the feature with this many values.
SLOTS = 1 << 18
#: Words at least this frequent in the training passages form the lexicon.
LEXICON_COUNT = 3
#: Longer words, such as sentences in scripts without blanks, are labelled in pieces of so many characters.
LONGEST_WORD = 32
#: Distinct words whose scores a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Result for texts in which no word has a letter.
UNDETERMINED = "und"


def split_words(text: str) -> list[str]:
    """The lower-cased words of a text, long ones in consecutive pieces."""
    words = text.lower().split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [w[at : at + LONGEST_WORD] for w in words for at in range(0, len(w), LONGEST_WORD)]


def word_features(word: str, lexicon: set[str]) -> list[int]:
    """Weight slots of a word: affixes of one to three characters, all trigrams and the lexicon entry."""
    edged = f"^{word}$"
    found = ["<" + word[:n] for n in (1, 2, 3)] + [">" + word[-n:] for n in (1, 2, 3)]
    found += [edged[i : i + 3] for i in range(len(edged) - 2)]
    if word in lexicon:
        found.append("=" + word)
    return [zlib.crc32(f.encode("utf-8", "replace")) % SLOTS for f in found]


def marginals(scores: np.ndarray, real: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label per word, and the expected count of each transition.

    ``scores`` has the label scores of words by chain and position, ``real`` marks the
    positions that hold a word (from the left), ``moves`` has the transition scores.
    """
    weight = np.exp(scores - scores.max(-1, keepdims=True))
    step = np.exp(moves)
    size = scores.shape[1]
    ahead, back = np.empty_like(weight), np.ones_like(weight)
    ahead[:, 0] = weight[:, 0] / weight[:, 0].sum(-1, keepdims=True)
    for t in range(1, size):
        now = (ahead[:, t - 1] @ step) * weight[:, t]
        ahead[:, t] = now / now.sum(-1, keepdims=True)
    for t in range(size - 2, -1, -1):
        now = (weight[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = np.where(real[:, t + 1, None], now / now.sum(-1, keepdims=True), 1)
    chance = ahead * back
    chance /= chance.sum(-1, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (weight * back)[:, 1:, None, :]
    pairs /= pairs.sum((-1, -2), keepdims=True)
    return chance, (pairs * real[:, 1:, None, None]).sum((0, 1))


class LanguageModel:
    """Weights of the field: per feature slot and language, and per transition."""

    def __init__(self, languages: list[str], lexicon: set[str]):
        self.languages, self.lexicon = languages, lexicon
        self.weights = np.zeros((SLOTS, len(languages)), "f4")
        self.moves = np.zeros((len(languages), len(languages)), "f4")

    def scores(self, words: list[str]) -> np.ndarray:
        slots = [word_features(w, self.lexicon) for w in words]
        starts = np.cumsum([0, *map(len, slots[:-1])])
        return np.add.reduceat(self.weights[np.concatenate(slots)], starts, axis=0)

    @classmethod
    def learn(cls, passages: list[tuple[str, list[str]]], rounds: int = 4, rate: float = 0.3) -> LanguageModel:
        """Fit the field to labelled passages by gradient steps on the log-likelihood.

        Chains are made of halves of two different passages, so that changes of
        language occur in them and the transitions can be learned.
        """
        counts = Counter(w for _, words in passages for w in words)
        model = cls(sorted({lang for lang, _ in passages}), {w for w, n in counts.items() if n >= LEXICON_COUNT})
        label = {lang: i for i, lang in enumerate(model.languages)}
        halves = [(label[lang], words[at : at + CHAIN // 2]) for lang, words in passages for at in range(0, len(words), CHAIN // 2)]
        slots = {w: np.array(word_features(w, model.lexicon)) for w in counts}
        random, size = np.random.default_rng(1), len(label)
        past, past_moves = np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6)
        for _ in range(rounds):
            order = random.permutation(len(halves))
            for at in range(0, len(order), 256):
                chains = [[halves[i] for i in order[j : j + 2]] for j in range(at, min(at + 256, len(order)), 2)]
                real, truth = np.zeros((len(chains), CHAIN), bool), np.zeros((len(chains), CHAIN), int)
                words = []
                for row, chain in enumerate(chains):
                    labels = [lang for lang, some in chain for _ in some]
                    real[row, : len(labels)], truth[row, : len(labels)] = True, labels
                    words += [w for _, some in chain for w in some]
                own = [slots[w] for w in words]
                flat, sizes = np.concatenate(own), np.array([len(x) for x in own])
                scores = np.zeros((*real.shape, size), "f4")
                scores[real] = np.add.reduceat(model.weights[flat], np.cumsum(sizes) - sizes, axis=0)
                chance, expected = marginals(scores, real, model.moves)
                slope = np.repeat((np.eye(size, dtype="f4")[truth] - chance)[real], sizes, axis=0)
                used, where = np.unique(flat, return_inverse=True)
                step = np.stack([np.bincount(where, slope[:, k]) for k in range(size)], 1).astype("f4")
                past[used] += step**2
                model.weights[used] += rate * step / np.sqrt(past[used])
                seen = np.zeros_like(expected)
                np.add.at(seen, (truth[:, :-1][real[:, 1:]], truth[:, 1:][real[:, 1:]]), 1)
                past_moves += (seen - expected) ** 2
                model.moves += rate * (seen - expected) / np.sqrt(past_moves)
        return model


class _Labeller:
    """Labels texts with a fitted model and remembers the scores of words."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, {}
        self.table = np.zeros((0, len(model.languages)), "f4")

    def _scores(self, words: list[str]) -> np.ndarray:
        new = list(set(words) - self.rows.keys())
        if len(self.rows) + len(new) > REMEMBERED_WORDS:
            self.rows, self.table, new = {}, self.table[:0], list(set(words))
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.table = np.concatenate([self.table, self.model.scores(new)])
        return self.table[np.fromiter(map(self.rows.__getitem__, words), int, len(words))]

    def totals(self, texts: list[str]) -> np.ndarray:
        """Per text, the summed probabilities of each language over all words with a letter."""
        total = np.zeros((len(texts), len(self.model.languages)))
        words: list[str] = []
        runs: list[tuple[int, int]] = []

        def label() -> None:
            sizes = np.array([n for _, n in runs])
            real = np.arange(CHAIN) < sizes[:, None]
            scores = np.zeros((*real.shape, total.shape[1]), "f4")
            scores[real] = self._scores(words)
            chance, _ = marginals(scores, real, self.model.moves)
            np.add.at(total, [i for i, _ in runs], (chance * real[:, :, None]).sum(1))
            words.clear()
            runs.clear()

        for i, text in enumerate(texts):
            own = [w for w in split_words(text) if w.isalpha() or any(map(str.isalpha, w))]
            for at in range(0, len(own), CHAIN):
                run = own[at : at + CHAIN]
                words += run
                runs.append((i, len(run)))
                if len(words) >= 100_000:
                    label()
        if runs:
            label()
        return total


def learn_languages(docs: DataFrame, per_language: int = 1500) -> LanguageModel | None:
    """Fit a model on labelled documents; None if no document has a text and a language.

    It learns from one passage of up to 64 words of about ``per_language`` documents of
    each language, chosen by a hash of the document id.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    shares = {r["lang"]: min(1.0, per_language / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    start = F.lit(1) + F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.lit(1), F.length("text") - 8 * CHAIN))
    passages = chosen.select("lang", F.substring("text", start.cast("int"), F.lit(8 * CHAIN)).alias("text")).collect()
    cut = [(r["lang"], split_words(r["text"])[1:][:CHAIN] or split_words(r["text"])) for r in passages]
    examples = sorted((lang, words) for lang, words in cut if any(words))
    return LanguageModel.learn(examples) if examples else None


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), the share of the text in that language, to documents.

    Only ``text`` is read. NULL texts and texts without a letter get ``und`` and 0, as
    does every text where there is no model. Other columns and repeated rows stay.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed: SLOTS weights per language

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = _Labeller(shared.value)
        for batch in batches:
            totals = labeller.totals([t.as_py() or "" for t in batch.column("text")])
            sums = totals.sum(1)
            names = np.array([*labeller.model.languages, UNDETERMINED], object)
            best = np.where(sums > 0, totals.argmax(1), len(names) - 1)
            score = np.where(sums > 0, totals.max(1) / np.maximum(sums, 1e-9), 0.0).clip(0, 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"],
            )

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.mapInArrow(label, T.StructType([*docs.schema.fields, *added]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document, learned from four fifths of the documents' own labels."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"), 5)))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language: those without letters, or with no language in at least half of the text, go."""
    model = learn_languages(docs.where(~held_out(F.col("doc_id"), 5)))
    own = {c: f"__own_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    found = identify_language(docs.withColumnsRenamed(own), model).where(f"lang_pred != '{UNDETERMINED}' AND score >= 0.5")
    return found.drop("lang_pred", "score").withColumnsRenamed({name: c for c, name in own.items()}).select(docs.columns)
