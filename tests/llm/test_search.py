"""Byte-level tokens, phrases and ranked search, against plain versions over the same rows."""

import base64
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salewise.llm import lexical_search, phrases
from salewise.llm.byte_pairs import WORD, ByteVocabulary, decode_ids, encode_texts
from salewise.llm.lexical_search import search, terms
from salewise.llm.phrases import PhraseIndex, collocations, count_phrases

from .test_texts import documents

# Made up for the tests: empty and odd texts, split characters, rare letters, one long run without spaces.
ODD = [None, "", " ", "naïve café 日本語 \U0001f600\U0001f600", "\U00011f04ՠ x\x00y <|endoftext|>", "a\r\n\t b", "wordwithoutend" * 20_000, "It's 10,000  1's"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return ByteVocabulary(ranks)


@pytest.fixture(scope="module")
def plain_encoder(ranks):
    import tiktoken

    with open(ranks, "rb") as lines:
        known = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=WORD, mergeable_ranks=known, special_tokens={})


def test_tokens_of_every_text_and_back(spark, data_dir, ranks, plain_encoder):
    for source in (documents(spark, *ODD, *ODD[:3]), documents(spark), spark.read.parquet(f"{data_dir}/odd/documents.parquet")):
        texts = defaultdict(list)
        for r in source.collect():
            texts[r.doc_id].append(r.text or "")
        got = decode_ids(encode_texts(source, ranks), ranks).collect()
        assert len(got) == source.count()
        for r in got:
            assert bytes(r.decoded).decode() in texts[r.doc_id]
            assert r.ids == plain_encoder.encode_ordinary(bytes(r.decoded).decode())


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60))
def test_each_token_begins_in_its_character(vocabulary, plain_encoder, text):
    ids, starts = next(vocabulary.encode([text]))
    assert ids.tolist() == plain_encoder.encode_ordinary(text)
    read = 0
    for i, start in zip(ids.tolist(), starts.tolist(), strict=True):
        assert len(text[:start].encode()) <= read < len(text[:start + 1].encode())
        read += len(vocabulary.decode([i]))
    assert [w for n in (1, 5) for run in vocabulary._words(text, n) for w in run] == 2 * vocabulary.word.findall(text)
    middle = len(ids) // 2
    assert vocabulary.decode(ids[:middle].tolist()) + vocabulary.decode(ids[middle:].tolist()) == text.encode()


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrase_index_extends_at_both_ends(longest):
    ids = np.concatenate([[0], np.random.default_rng(longest).integers(0, 7, 2000), [0]])
    index = PhraseIndex(ids, longest)
    for first in (True, False):
        found = index.single
        for n in range(2, longest + 1):
            found = index.extend(found, right=bool(n % 2) == first)
            want = Counter(tuple(ids[k:k + n].tolist()) for k in range(len(ids) - n + 1))
            assert dict(zip(map(tuple, found.words.tolist()), found.n.tolist(), strict=True)) == {w: c for w, c in want.items() if 0 not in w}


def plain_phrases(rows, longest=3):
    n = defaultdict(Counter)
    for r in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = [w for w in re.split("[ \t]", piece) if w]
            for k in range(1, longest + 1):
                n[r.lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    return n


def plain_collocations(rows, least, kept):
    out = []
    for lang, n in plain_phrases(rows).items():
        found = []
        for p, a in n.items():
            if len(p) < 2 or a < least:
                continue
            around = [b for q, b in n.items() if len(q) > len(p) and b >= least and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not around:
                score, k = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        words = sum(c for p, c in n.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, words, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:kept], 1)]
    return sorted(out)


def test_collocations_of_all_documents(spark, data_dir, monkeypatch):
    made_up = documents(spark, *["New York. new\tyork is big, Big is new york", "of the of the of the\nof", None, "", " . ", "x\x00 y\x85z x\x00 y\x85z"] * 3)
    odd = spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(150)
    for source, least, kept in ((made_up, 2, 2000), (odd, 10, 40), (documents(spark), 2, 10)):
        got = sorted(map(tuple, collocations(source, least=least, kept=kept).collect()))
        assert got == plain_collocations(source.collect(), least, kept)
    assert got == []


def test_long_texts_are_cut_without_losing_phrases(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(phrases, "WORDS_PER_SHARD", 7)
    text = "a b a b c d a b, c a b a b c d e a b c c c a b c a b"
    batch = pa.RecordBatch.from_pylist([{"lang": "en", "text": text}, {"lang": "de", "text": text}, {"lang": "en", "text": "a b"}])
    got = Counter()
    for part in phrases._counter(3)([batch]):
        for r in part.to_pylist():
            got[r["lang"], r["phrase"]] += r["n"]
    want = Counter()
    for lang, whole in (("en", text), ("de", text), ("en", "a b")):
        for piece in whole.split(","):
            words = piece.split()
            want.update((lang, " ".join(words[i:i + k])) for k in (1, 2) for i in range(len(words) - k + 1))
            want[lang, ""] += len(words)
    assert got == want


def test_only_frequent_phrases_are_counted(spark):
    rows = {r.phrase: r.n for r in count_phrases(documents(spark, "a b c d. " * 12 + "a b x"), longest=4).collect()}
    assert rows["a b c d"] == 12 and rows["a b"] == 13 and "b x" not in rows and rows[""] == 51


def plain_search(rows, items, best):
    held = [(r.doc_id, Counter(terms(r.text))) for r in rows]
    held = [(i, c) for i, c in held if c]
    total = sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item in items:
        found = []
        for doc, c in held:
            m = 50 + 50 * c.total() * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(item.text)) if c[t])
            if score > 0:
                found.append((-score, doc))
        out += [(item.item_id, i, doc, -s) for i, (s, doc) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [300, 4_000_000])
def test_search_finds_the_best_of_all_documents(spark, data_dir, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "OCCURRENCES_PER_SHARD", shard)
    monkeypatch.setattr(lexical_search, "TERMS_PER_BLOCK", 400)
    items = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").limit(25)
    for source in (spark.read.parquet(f"{data_dir}/odd/documents.parquet"), documents(spark)):
        assert sorted(map(tuple, search(source, items).collect())) == plain_search(source.collect(), items.collect(), 50)


def test_search_with_ties_and_odd_items(spark):
    texts = ["Rare words", "rare", "rare", "RARE", None, "", "naïve—Café x_1", "common"] + ["common"] * 20
    items = spark.createDataFrame([(1, "rare", 0), (2, None, 0), (3, "", 0), (4, "nothing", 0), (5, "x 1 rare-rare", 0), (6, "common", 0)],
                                  "item_id int, text string, score int")
    got = sorted(map(tuple, search(documents(spark, *texts), items, best=3).collect()))
    assert got == plain_search(documents(spark, *texts).collect(), items.collect(), 3)
    assert [r[2] for r in got if r[0] == 1] == [1, 2, 3]
    assert search(documents(spark, "a"), items.limit(0)).isEmpty()


def test_terms_are_runs_of_letters_and_digits():
    text = "".join(map(chr, range(1, 0x2100))) + " É"
    wanted = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    assert [t.decode() for t in terms(text)] == wanted
