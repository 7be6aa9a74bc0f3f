"""Corpus operations against brute-force versions and round trips, on small rows made up here."""

from __future__ import annotations

import base64
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loam.llm import byte_bpe, chat_format, decontaminate, language_id, language_score, personal_data, quality_rules, simhash, token_files, url_rules
from loam.llm.components import components
from loam.llm.corpus import tokenizer_file

DOCS = "doc_id long, text string"
ODD_TEXTS = [None, "", " ", "\n\n", "one", "One one ONE one one one one", "tab\tand\x0bmore", "é É 日本 🙂", "x" * 3000, "a b c d e f g h i j k l"]


def frame(spark, texts, schema=DOCS):
    return spark.createDataFrame(list(enumerate(texts)), schema).repartition(3)


def ranks():
    with open(tokenizer_file(byte_bpe.RANKS_FILE), "rb") as f:
        return f.read()


# Byte-level BPE


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.PrefixEncoder({base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks().splitlines())})


def test_encoding_is_that_of_the_library(spark, encoder):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choices(["a", "th", "ing", " ", "  ", "\n", "é", "日", "🙂", "'s", "9", "="], k=rng.randrange(60))) for _ in range(300)]
    docs = frame(spark, texts).withColumn("ids", F.lit("in the way"))
    got = {r.doc_id: r for r in byte_bpe.encode_documents(docs, ranks()).withColumn("back", byte_bpe.token_bytes(F.col("ids"), ranks())).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode_ordinary(text or "")
        assert bytes(got[i].back) == (text or "").encode()


def test_prefix_tables_can_be_extended_and_edited(encoder):
    rng = random.Random(5)
    for _ in range(100):
        data = "".join(rng.choices("abeinorst -", k=60)).encode()
        table = encoder.extend(encoder.extend([], data[:20]), data)
        assert encoder.walk_back(table) == encoder.encode(data)
        start = rng.randrange(60)
        stop, new = min(60, start + rng.randrange(5)), "".join(rng.choices("aeinst", k=rng.randrange(5))).encode()
        edited, changed = encoder.replace(table, data, start, stop, new)
        assert edited == encoder.extend([], changed)


# Token files


def test_token_files_read_back(spark, tmp_path):
    with open(tokenizer_file(token_files.TOKENIZER_FILE), encoding="utf-8") as f:
        json = f.read()
    rows = [*enumerate(ODD_TEXTS), (3, "again"), (None, "no id"), (-7, "Don't  stop\nnow")]
    files = token_files.write_token_files(spark.createDataFrame(rows, DOCS), str(tmp_path / "tokens"), json, end_id=1)
    got = token_files.read_token_files(files, str(tmp_path / "tokens")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_str(json), 0
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


class _Listening:
    """A tokenizer that keeps the texts it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.heard = tokenizer, []

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode_batch_fast(self, texts, **options):
        self.heard += texts
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_a_word_is_encoded_once_whatever_punctuation_follows():
    tokenizer = _Listening(Tokenizer.from_file(tokenizer_file(token_files.TOKENIZER_FILE)))
    words = token_files._Words(tokenizer, "<u2")
    # Made up: words that the tokenizer splits in unusual places, or that hold one of its special tokens.
    odd = "\u0130stanbul \u0130. e\u0301t\u00e9. U.S. it's. x'' rock'n'roll! 12. \u2167. <|endoftext|>. <|endoftext|> a<. \u00aa! \u4e2d\u6587. a\x01b. ... \ufb01n?"
    texts = ["Haus Haus. Haus, (Haus) Haus!?", f"Haus; {odd}", odd, "\u0130", ""]
    got = [np.frombuffer(ids, "<u2").tolist() for text in texts for ids in words.encode([text])]
    assert got == [tokenizer.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert sum(text.count("Haus") for text in tokenizer.heard) == 2  # alone, and within "(Haus)"


# Near-duplicates


@pytest.mark.parametrize(("max_bits", "crowd"), [(2, 1000), (2, 1), (3, 1000), (3, 1), (0, 1000)])
def test_links_connect_all_close_fingerprints(spark, max_bits, crowd):
    rng = random.Random(max_bits)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            prints.add(value)
            for _ in range(rng.randrange(1, 4)):
                value ^= 1 << rng.randrange(64)
    signed = {simhash._signed(p) for p in prints}
    parent = {p: p for p in signed}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in signed:
        for b in signed:
            if bin((a ^ b) & (1 << 64) - 1).count("1") <= max_bits:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = components(simhash.links(spark.createDataFrame([(p,) for p in signed], "fp long"), max_bits, crowd))
    assert {r.node: r.root for r in found.collect()} == {p: root(p) for p in signed if root(p) != p or sum(root(q) == p for q in signed) > 1}


def test_lookups_around_fingerprints_are_never_broadcast(spark):
    found = simhash.links(spark.range(4).withColumnRenamed("id", "fp"), max_bits=2)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.a, r.b) for r in found.collect()} == {(1, 0), (2, 0), (2, 1), (3, 0), (3, 1), (3, 2)}


def test_lookups_are_joined_by_sorting_beside_crowded_segments(spark):
    found = simhash.links(spark.range(4).withColumnRenamed("id", "fp"), max_bits=2, crowd=2)  # all share their upper half
    steps = found._jdf.queryExecution().executedPlan().toString().splitlines()
    compared = [step for step in steps if "Join" in step and "bit_count" in step]
    assert compared and all("SortMergeJoin" in step for step in compared)
    assert {0, 1, 2, 3} == {node for r in found.collect() for node in (r.a, r.b)}


def test_roots_are_joined_to_their_fingerprints_by_sorting(spark):
    found = simhash.near_duplicates(frame(spark, ["a few words", "a few words", None]), shingle=3, max_bits=2)
    steps = found._jdf.queryExecution().executedPlan().toString().splitlines()
    joined = [step for step in steps if "Join [node#" in step]
    assert joined and all("SortMergeJoin" in step for step in joined)
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(0, 0), (1, 0), (2, 2)]


def test_a_long_chain_is_one_component(spark):
    nodes = random.Random(1).sample(range(1000), 200)
    links = spark.createDataFrame([*zip(nodes, nodes[1:]), (2000, 2001), (2001, 2000), (7000, 7000)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {n: min(nodes) for n in nodes} | {2000: 2000, 2001: 2000}


def test_one_document_of_each_group_stays(spark):
    line = "the same few words stand in both of these texts and they are near copies"
    rows = [(4, line), (2, line), (2, line), (None, line), (9, "something else altogether is written here"), (5, None), (6, ""), (None, "alone")]
    kept = simhash.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCS).withColumn("fp", F.lit(1)), "").collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in kept) == [(-1, "alone"), (2, line), (5, ""), (9, rows[4][1])]


def test_fingerprint_of_shingles():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c a", b"c a b", b"a b c")]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert simhash.fingerprint(b"A b\tc  a B c", 3) & (1 << 64) - 1 == want


# Benchmark passages


def test_benchmark_passages_are_found_exactly(spark):
    rng = random.Random(7)
    say = lambda n: " ".join(rng.choices("abcde", k=n))
    items = [(i, say(rng.randrange(8, 30))) for i in range(8)] + [(8, "Zed!"), (9, "Q r, s"), (9, "q r s t"), (10, None), (None, "nameless x"), (11, "...")]
    texts = ODD_TEXTS + [say(40) + " " + rng.choice(items[:8])[1] + " " + say(9) for _ in range(30)] + ["so zed, q R s t", "nameless X"]
    low = lambda t: re.findall(r"[^\x00-/:-`{-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    windows = defaultdict(set)
    for item, text in items:
        own = low(text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[i : i + size])].add(str(item) if item is not None else None)
    got = {r.doc_id: r for r in decontaminate.find_benchmark(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in enumerate(texts):
        own, hit, found = low(text), set(), set()
        for at in range(len(own)):
            for size in range(1, 11):
                if at + size <= len(own) and (ids := windows.get(tuple(own[at : at + size]))):
                    hit |= set(range(at, at + size))
                    found |= ids
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(own), len(hit), sorted(found - {None}))


# Quality rules


def test_measurements(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choices(["a", "b", "c ", " ", "\n", "# ", "|"], k=150)) for _ in range(100)]
    got = {r.doc_id: r for r in quality_rules.measure(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(own[j : j + 5]) for j in range(len(own) - 4)]
        again = {k for j, run in enumerate(runs) if runs.count(run) > 1 for k in range(j, j + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))


def test_binomial_tail_is_exact(spark):
    cases = [(k, n, 0.05) for n in (0, 1, 7, 25, 400, 3000) for k in (0, 1, 5, 14, 100) if k <= n]
    got = spark.createDataFrame([(k, n) for k, n, _ in cases], "k long, n long").select(quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.05)).collect()
    for (k, n, p), (value,) in zip(cases, got):
        want = 1.0 if k > n * p else sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert math.isclose(value, want, rel_tol=1e-9)


def test_cutoffs_spare_good_documents(spark):
    rng = random.Random(4)
    plain = lambda: " ".join(rng.choice("abcdefghij") * rng.randrange(3, 6) + str(i) for i in range(20))
    rows = [(i, plain()) for i in range(3000)] + [(5000 + i, " ".join(w + "%%%" for w in plain().split())) for i in range(50)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("stratum", F.lit("en"))
    labels = spark.createDataFrame([(i, 1) for i in range(3000)] + [(5000, 0), (5000, 1), (None, 1)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge_quality(quality_rules.measure(docs), labels).where("kept").collect()}
    assert kept <= set(range(3000)) and len(kept) >= 0.98 * 3000  # all others go, and at most the allowed share of these
    few = quality_rules.judge_quality(quality_rules.measure(docs), labels.limit(20))
    assert few.where("NOT kept").count() == 0


# Language scores


def test_byte_model_is_a_distribution(spark):
    texts = ["the cat sat on the mat", "the dog sat on the cat", "", None, "thé"] * 3
    found = np.concatenate([part for text in texts for part in language_score.codes((text or "").encode())])
    model = language_score.ByteModel(*np.unique(found, return_counts=True))
    for before in (b"", b"the ", b"zzz", b"on the c", b"th\xc3"):
        *_, last = language_score.codes(before)
        context = last[-1] >> language_score.BITS << language_score.BITS
        chances = 10 ** model.values(context | np.arange(257))
        assert math.isclose(sum(chances), 1, rel_tol=1e-6)
    score = lambda text: sum(model.values(part).sum() for part in language_score.codes(text))
    assert score(b"the cat sat") > score(b"eht tac tas")


def scores(spark, texts, train):
    """Scores of texts by their place, learned from other texts alone."""
    docs = frame(spark, [*texts, *train])
    return {r.doc_id: r for r in language_score.score_texts(docs, F.col("doc_id") >= len(texts)).collect() if r.doc_id < len(texts)}


@pytest.mark.parametrize("heavy", [1, 10, 1000])  # no context, some or nearly all are split by a third symbol
def test_scores_use_every_string_of_the_training_texts(spark, monkeypatch, heavy):
    monkeypatch.setattr(language_score, "HEAVY", heavy)
    monkeypatch.setattr(language_score, "STRINGS", 20)
    monkeypatch.setattr(language_score, "PART", 50)
    train = ["ab cab " * 1000] * 200 + ["xylophone", "the xylem", "", None]  # rare words among 1.4 million bytes
    texts = ["xylophone", "a xylem cab", "phone the cab", "", None, "日本", "ab " * 40]
    after = defaultdict(lambda: defaultdict(int))
    for text, n in ((t, train.count(t)) for t in dict.fromkeys(train)):
        symbols = [256] * 5 + list((text or "").encode()) + [256]
        for i in range(5, len(symbols)):
            for k in range(6):
                after[tuple(symbols[i - k : i])][symbols[i]] += n

    def chance(before, symbol):
        p, excluded = 1.0, set()
        for k in range(5, -1, -1):
            left = {s: n for s, n in after.get(before[5 - k :], {}).items() if s not in excluded}
            if symbol in left:
                return p * left[symbol] / (sum(left.values()) + len(left))
            if left:
                p *= len(left) / (sum(left.values()) + len(left))
            excluded |= left.keys()
        return p / (257 - len(excluded))

    got = {i: r.score for i, r in scores(spark, texts, train).items()}
    for i, text in enumerate(texts):
        symbols = [256] * 5 + list((text or "").encode()) + [256]
        want = sum(math.log10(chance(tuple(symbols[j - 5 : j]), symbols[j])) for j in range(5, len(symbols)))
        assert math.isclose(got[i], want, rel_tol=1e-9)


def test_unigram_base(spark, monkeypatch):
    monkeypatch.setattr(language_score, "RARITY", 5)  # words under a fifth of all tokens are joined, not held in memory
    texts, train = ["a b new", None, "A a rare"], ["a a b", "a rare", None]
    got = scores(spark, texts, train)
    counts, total = {"a": 3, "b": 1, "rare": 1, "end": 3}, 8
    for i, own in enumerate((["a", "b", "new", "end"], ["end"], ["a", "a", "rare", "end"])):
        want = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.5)) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(got[i].base_score, want, rel_tol=1e-9)


# Language identification


def test_languages_are_told_apart_word_by_word(spark):
    rng = random.Random(6)
    say = {"xx": lambda n: " ".join(rng.choice(["ka", "ko", "ki"]) + rng.choice(["ta", "to"]) for _ in range(n)), "yy": lambda n: " ".join(rng.choice(["str", "bl"]) + rng.choice(["uff", "iff"]) for _ in range(n))}
    rows = [(i, say[lang](40), lang) for i in range(200) for lang in ("xx", "yy")]
    model = language_id.learn_languages(spark.createDataFrame(rows, DOCS + ", lang string"))
    mixed = say["xx"](30) + " " + say["yy"](70)
    texts = [say["xx"](3), say["yy"](500), mixed, None, "", "12 34 !?", "🙂"]
    found = language_id.identify_language(frame(spark, texts).withColumn("score", F.lit("in the way")), model)
    got = [(r.lang_pred, r.score) for r in found.orderBy("doc_id").collect()]
    assert [lang for lang, _ in got] == ["xx", "yy", "yy", "und", "und", "und", "und"]
    assert abs(got[2][1] - 0.7) < 0.05 and got[1][1] > 0.95


def test_texts_without_blanks_are_read_to_the_end():
    rng = random.Random(7)
    say = {"xx": lambda n: [rng.choice(["ka", "ko", "ki"]) + rng.choice(["ta", "to"]) for _ in range(n)], "yy": lambda n: [rng.choice(["str", "bl"]) + rng.choice(["uff", "iff"]) for _ in range(n)]}
    model = language_id.LanguageModel.learn([(lang, say[lang](40)) for _ in range(200) for lang in ("xx", "yy")])
    text = "".join(say["xx"](8) + say["yy"](200) + say["xx"](8))
    total = language_id._Labeller(model).totals([text])[0]
    assert total[1] > 5 * total[0]


def test_no_labels_means_no_language(spark):
    docs = frame(spark, ["some text"]).withColumn("lang", F.lit(None).cast("string"))
    assert language_id.learn_languages(docs) is None
    assert language_id.identify_language(docs, None).first().lang_pred == "und"


# Chat transcripts


def test_transcripts_read_back(spark):
    # Made up: messages that imitate control strings and their escaped forms.
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|", "<<||>", None, "", "end <", "| start", "a\nb"]
    rows = [(1, i, ("user", "assistant", "od\nd<|", None)[i % 4], t) for i, t in enumerate(texts)] + [(None, 0, "assistant", "x"), (1, 3, "user", "tie")]
    made = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", chat_format.text_parts(F.col("text"))))
    got = {r.conv_id: r for r in made.withColumns({"turns": chat_format.read_turns(F.col("formatted")), "learned": chat_format.read_learned(F.col("formatted"), F.col("loss_spans"))}).collect()}
    own = sorted((t, role or "", text or "") for conv, t, role, text in rows if conv == 1)
    assert [(t.role, t.text) for t in got[1].turns] == [(role, text) for _, role, text in own]
    assert got[1].learned == "".join(text for _, role, text in own if role == "assistant")
    assert got[None].learned == "x"


def test_attachments_keep_their_places(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2), ("text", " and ", None, None), ("audio", None, "b.wav", 3), ("video", None, "c", None)]
    made = chat_format.format_conversations(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts {chat_format.PART_TYPE}")).first()
    assert "see <|image|> and <|audio|><|video|><|im_end|>" in made.formatted
    assert [(a.type, a.ref, a.tokens) for a in made.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 75), ("video", "c", 1)]
    assert made.attachment_tokens == 588


# URL rules


def test_longest_rule_decides(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.Example.com", "/en/", "allow"), ("example.com", "/e", "block"), ("org", "", "block"), ("a.org", "/x/", "allow"), ("a.org", "/x/", "block"), (None, "/", "block")]
    urls = [None, "", "no scheme", "http://example.com", "http://EXAMPLE.com/en/1?q", "https://www.example.com/en/", "https://m.www.example.com/en/a/b", "http://example.com/eg", "http://notexample.com/en/", "x://b.a.org/x/y", "x://org", "http://com?/", "http://a.b.c/" + "d/" * 500]
    got = {r.doc_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(frame(spark, urls, "doc_id long, url string").withColumn("rule", F.lit(0)), spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", rest)[0]
        path, host = re.match("[^?#]*", rest[len(host):])[0], host.lower()
        fits = [(len(h + p), len(h), h.lower() + p, v) for h, p, v in rules if h and host and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
        best = max(fits, default=(0, 0, None, "allow"))
        assert got[i] == (host, path, best[2], best[3])


# Personal data


def test_entities_are_found_where_their_form_matches(spark):
    # Made up: addresses and numbers in awkward surroundings.
    rng = random.Random(8)
    bits = ["a@b.cc", "_x@d.ee", "1.2.3.4", ".5.6.7.8", "256.1.1.1", "4111 1111-1111 1111", "4111111111111112", "+1 (456) 555-2186", "+12", " ", "é", "@", ".", "7", "-", "\n", "a"]
    texts = ODD_TEXTS + ["".join(rng.choices(bits, k=12)) for _ in range(400)]
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, value):
        digits = [int(c) for c in re.sub("[^0-9]", "", value)]
        luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in value.split(".")), "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    got = {r.doc_id: r.spans for r in personal_data.find_entities(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = [(kind, m.start(), m.end()) for kind, form in forms.items() for m in re.finditer(form, text or "") if holds(kind, m[0])]
        assert [(s.kind, s.start, s.end) for s in got[i]] == want


def test_terms_that_disclose_an_entity_are_removed(spark):
    # Made up: a name that only ever stands beside one address.
    texts = [f"in letter {i} Kowalski of ann@example.org wrote {i}" for i in range(8)] + ["in letter wrote nobody of note"] * 400 + [None, ""]
    clean = {r.doc_id: r.text for r in personal_data.sanitise_documents(spark, frame(spark, texts), "").collect()}
    assert clean[3] == "in letter 3  of [EMAIL] wrote 3"
    assert [clean[i] for i in range(8, len(texts))] == texts[8:]


def test_disclosing_terms_are_removed_wherever_they_stand(spark):
    # Made up: the name also stands far from the address, and in a text without it.
    far = "so it goes on and on " * 30
    texts = [f"in letter {i} Kowalski of ann@example.org wrote {i} {far}(KOWALSKI's)" for i in range(9)] + [f"{far}é Kowalski, again"] + [f"in letter wrote nobody of note {far}"] * 400
    clean = {r.doc_id: r.text for r in personal_data.sanitise_documents(spark, frame(spark, texts), "").collect()}
    assert clean[3] == f"in letter 3  of [EMAIL] wrote 3 {far}('s)"
    assert clean[9] == f"{far}é , again"


def test_a_name_far_from_the_address_discloses_it(spark):
    # Made up: letters with the name at the head and the address at the foot.
    far = "so it goes on and on " * 30
    texts = [f"Kowalski wrote {i} {far} ann@example.org" for i in range(9)] + [f"nobody wrote {far}"] * 400
    clean = {r.doc_id: r.text for r in personal_data.sanitise_documents(spark, frame(spark, texts), "").collect()}
    assert clean[3] == f" wrote 3 {far} [EMAIL]"


def test_few_letters_disclose_but_copies_of_one_do_not(spark):
    # Made up: one name in three letters, another in six copies of a single one.
    texts = [f"Kowalski wrote {i} to ann@example.org" for i in range(3)] + ["Nowak wrote to bob@example.org"] * 6 + ["nobody wrote"] * 400
    clean = {r.doc_id: r.text for r in personal_data.sanitise_documents(spark, frame(spark, texts), "").collect()}
    assert clean[1] == " wrote 1 to [EMAIL]"
    assert clean[5] == "Nowak wrote to [EMAIL]"


# The whole pipeline


def test_pipeline_over_a_folder_and_over_an_empty_table(spark, odd, tmp_path):
    result = corpus_pipeline.run(spark, odd)
    assert 0 < result.count() < spark.read.parquet(f"{odd}/documents.parquet").count()
    empty = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, odd)
        assert empty.count() == 0


