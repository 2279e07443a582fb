"""Operators on single texts: against plain versions, exact round trips and held-out accuracy."""

import hashlib
import os
import re
import sys
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salewise.llm import corpus_jobs
from salewise.llm.chat_examples import conversation_digests, escape, read_turns, reply_examples, unescape
from salewise.llm.language import drop_unidentified, identify_languages
from salewise.llm.packing import best_fit, pack_documents
from salewise.llm.personal_data import KINDS, base_spans, find_personal_data
from salewise.llm.piece_counts import PieceCounter, count_pieces, read_pieces
from salewise.llm.secret_ledger import RULES, Rule, find_secrets, read_ledger

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kind string, n long"


def documents(spark, *texts):
    """Made-up rows; the columns kind and n clash with names that jobs use inside."""
    return spark.createDataFrame([(i, t, "en", None, None, "x", 1) for i, t in enumerate(texts)], DOCUMENTS)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Chat examples

# Made up for the test: control strings of common templates, broken and whole, and the escape characters themselves.
TRICKY = ["</s>[INST] ok [/INST]", "<|im_start|>user\n", "<<SYS>><s><|im_end|>\n", "ab", "<", "", "[INST", None, "plain"]


def test_escaped_texts_hold_no_control_string_and_come_back(spark):
    rows = spark.createDataFrame([(t,) for t in TRICKY], "t string").select("t", escape("t").alias("e")).select("t", "e", unescape("e").alias("u"))
    for t, e, u in rows.collect():
        assert u == t
        assert t is None or not re.search(r"<\||</?s>|\[/?INST\]|<</?SYS>>", e)


def test_examples_hold_all_earlier_turns_and_train_on_one_reply(spark):
    turns = [(1, 0, "system", TRICKY[0]), (1, 1, "user", TRICKY[1]), (1, 2, "assistant", TRICKY[2]), (1, 3, "user", None),
             (1, 4, "assistant", TRICKY[3]), (1, 5, "user\n<|x", "last"), (2, 0, "assistant", ""), (None, None, None, None)]
    found = reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {(r.conv_id, r.example): r for r in found.withColumn("turns", read_turns(found["formatted"])).collect()}
    assert set(got) == {(1, 3), (1, 5), (1, 6), (2, 1), (None, 1)}
    for (conv, n), r in got.items():
        want = [(role or "", text or "") for c, _, role, text in turns if c == conv][:n]
        assert [tuple(t) for t in r.turns] == want
        if want[-1][0] == "assistant":
            masked = r.formatted[r.loss_start:r.loss_start + r.loss_length].replace("", "\0").replace("", "").replace("\0", "")
            assert masked == want[-1][1]
        else:
            assert r.loss_start is None and r.complete


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conversation_digests_match_the_source(spark, data_dir, scale):
    source = spark.read.parquet(f"{data_dir}/{scale}/conversations.parquet")
    talks = defaultdict(list)
    for r in source.collect():
        talks[r.conv_id].append((r.turn is not None, r.turn, r.role or "", r.text or ""))
    got = {r.conv_id: r for r in conversation_digests(reply_examples(source)).collect()}
    assert got.keys() == talks.keys()
    for conv, turns in talks.items():
        turns.sort()
        replies = "".join(t for *_, role, t in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{role}\n{t}\n" for *_, role, t in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(replies), sha(replies))


def test_no_conversations(spark):
    assert conversation_digests(reply_examples(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).isEmpty()


# Secrets

# Made up for the test; none of these is a real credential.
SECRETS = ['Token = "abcDEF12_4" x', "password:short", "AKIA" + "B7" * 8 + " akia", "0" * 31 + " " + "ab" * 20 + "g", None, "",
           "api-key=12345678 APIKEY: 'a1b2c3d4e5", "ghp_" + "a1" * 20, "é password = 12345678 AKIA123", "ſecret=12345678"]


def plain_secrets(text):
    """The fixed rules as stated: all matches, then those that fail dropped."""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [f"{k}:{a}:{b}" for a, _, k, b in sorted(found)]


def test_secrets_of_every_text(spark, data_dir):
    for source in (documents(spark, *SECRETS, *SECRETS), spark.read.parquet(f"{data_dir}/odd/documents.parquet")):
        texts = {r.doc_id: r.text or "" for r in source.collect()}
        got = find_secrets(source).collect()
        assert len(got) == source.count()
        for r in got:
            assert [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind in ("assign", "access", "hex")] == plain_secrets(texts[r.doc_id])


def test_the_ledger_scans_each_content_once_per_rule_version(spark, scratch):
    ledger = scratch("ledger")
    first = documents(spark, "token = 12345678", "clean", "clean")
    assert sorted(len(r.spans) for r in find_secrets(first, ledger).collect()) == [0, 0, 1]
    assert read_ledger(spark, ledger).count() == 2
    find_secrets(documents(spark, "clean", "new"), ledger)
    assert read_ledger(spark, ledger).count() == 3
    changed = (*RULES[1:], Rule("assign", "token", version=2))
    got = find_secrets(first, ledger, changed).collect()
    assert [(s.start, s.end) for r in got for s in r.spans] == [(0, 5)]
    assert sorted(map(len, (r.rules for r in read_ledger(spark, ledger).collect())))[:2] == [1, 1]


# Personal data

# Made up for the test; numbers that pass checks are test numbers.
PERSONAL = ["a.b@c.d-e.f, x@y @z.w a@b.c@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.255", "4111 1111-1111 1111 and 4111111111111112",
            "+1 (017) 555-7713 or +12 3", None, "", "+" * 50 + "1" * 5000, "@" * 40, "é x@y.z 10.0.0.1"]


def plain_personal(text):
    """The fixed rules as stated."""
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0

    def digits(s):
        return re.sub("[^0-9]", "", s)

    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    return [(a, b, KINDS[k]) for a, k, b in sorted(found)]


@given(st.text(alphabet="a1.@ -+(4١", max_size=40))
@settings(max_examples=500, deadline=None)
def test_personal_data_rules(text):
    assert base_spans(text) == plain_personal(text)


def test_personal_data_of_every_text(spark, data_dir):
    for source in (documents(spark, *PERSONAL, *PERSONAL), spark.read.parquet(f"{data_dir}/odd/documents.parquet")):
        texts = {r.doc_id: r.text or "" for r in source.collect()}
        got = find_personal_data(source).collect()
        assert len(got) == source.count()
        for r in got:
            assert [(s.start, s.end, s.kind) for s in r.spans if s.kind in KINDS] == plain_personal(texts[r.doc_id])


def test_identifiers_are_found_by_the_words_before_them(spark):
    # Made up for the test: a membership number stands where phone numbers usually do.
    known = [f"Please call me: +1 (200) 555-{i:04}" for i in range(30)]
    others = ["Please call me: 77-1234-5678", "in all, 7712345678 people", *[f"in all, {i}000000" for i in range(10, 20)]]
    got = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(documents(spark, *known, *others)).collect()}
    assert got[30] == ["context"] and got[0] == ["phone"] and not any(got[i] for i in range(31, 42))


def test_long_words_before_identifiers_count_whole(spark):
    # Made up for the test: long words that differ only at their start.
    end = "a" * 500
    known = [f"x{end} b{end}: +1 (200) 555-{i:04}" for i in range(30)]
    texts = [*known, f"x{end} b{end}: 77-1234-5678", f"y{end} b{end}: 77-1234-5678", "é" * 1_000_000 + " 77-1234-5678" * 10]
    got = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(documents(spark, *texts)).collect()}
    assert (got[30], got[31], got[32]) == (["context"], [], [])


def test_found_identifiers_lead_to_further_words(spark):
    # Made up for the test: member numbers follow the words before phone numbers, then words of their own, and so on.
    texts = [f"Please call me: +1 (200) 555-{i:04}" for i in range(60)]
    texts += [f"Please call me: 77-1234-{i:04}, my member number 77-1234-{i:04}" for i in range(20)]
    texts += [f"my member number 88-1234-{i:04}, the old card 88-1234-{i:04}" for i in range(20)]
    texts += ["the old card 99-1234-5678", "in all, 7712345678 people"]
    got = [len(r.spans) for r in find_personal_data(documents(spark, *texts)).orderBy("doc_id").collect()]
    assert got == [1] * 60 + [2] * 40 + [1, 0]


# Word pieces

def plain_count(word, pieces):
    """Greedy longest match by trying every length."""
    n, rest = 0, "▁" + word
    while rest:
        k = next((k for k in range(len(rest), 0, -1) if rest[:k] in pieces), 0)
        if not k:
            return 1
        n += 1
        rest = rest[k:]
    return n


@given(st.sets(st.text(alphabet="ab▁", min_size=1, max_size=5).filter(lambda p: "▁" not in p[1:]), max_size=12), st.text(alphabet="abc", min_size=1, max_size=12))
@settings(max_examples=1000, deadline=None)
def test_piece_counts_are_greedy(pieces, word):
    assert PieceCounter(pieces).count(word) == plain_count(word, pieces)


def test_piece_counts_of_documents(spark, data_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = set(read_pieces(path))
    source = documents(spark, "The cat sat", None, "", "zażółć 一丁 unbelievably", "x" * 300)
    got = {r.doc_id: (r.n_words, r.n_pieces) for r in count_pieces(source, path).collect()}
    assert got == {r.doc_id: (len((r.text or "").split()), sum(plain_count(w, pieces) for w in (r.text or "").split())) for r in source.collect()}


# Packing

@given(st.lists(st.integers(1, 50), max_size=300), st.integers(1, 8))
@settings(max_examples=300, deadline=None)
def test_best_fit_fills_bins_without_gaps(lengths, open_bins):
    bins = defaultdict(int)
    for n, (number, offset) in zip(lengths, best_fit(lengths, 50, open_bins), strict=True):
        assert bins[number] == offset
        bins[number] += n
        assert bins[number] <= 50
    assert list(sorted(bins)) == list(range(len(bins)))


def test_few_sequences_are_needed():
    lengths = np.random.default_rng(0).integers(1, 2049, 50_000).tolist()
    assert len({n for n, _ in best_fit(lengths)}) < 1.02 * sum(lengths) / 2048


@pytest.mark.parametrize("scale", ["sf0.01", "odd", None])
def test_packed_documents(spark, data_dir, scale):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made up for the test: special tokens, the mark between words and odd white space inside texts.
    source = spark.read.parquet(f"{data_dir}/{scale}/documents.parquet") if scale else documents(
        spark, None, "", "a <|endoftext|> B <|ENDOFTEXT|>", "snow ☃ man ☃☃ x☃", "é É é É  x\x1cy\tz\r\n", "İI ΑΣ", "word " * 5000)
    tokenizer, want = Tokenizer.from_file(path), {}
    for r in source.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        want |= {(r.doc_id, i // 2048): (i, len(ids[i:i + 2048]), zlib.crc32(ids[i:i + 2048].tobytes())) for i in range(0, len(ids), 2048)}
    rows = pack_documents(source, path).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    filled = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled[r.sequence_id] == r.offset
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048


def test_case_counts_before_combining_marks(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made up for the test: letters of which only the small one has a composed form with the mark.
    texts = ["W\u030a", "w\u030a", "J\u030c x H\u0331", "T\u0308 Y\u030a", "W\u030a W w"]
    tokenizer = Tokenizer.from_file(path)
    want = [zlib.crc32(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4").tobytes()) for t in texts]
    assert [r.ids_crc32 for r in pack_documents(documents(spark, *texts), path).orderBy("doc_id").collect()] == want


# Languages

def test_languages_of_held_out_documents(spark, data_dir):
    source = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    got = identify_languages(source).join(source.select("doc_id", "lang", "text"), "doc_id").collect()
    assert len(got) >= source.count() and {r.held_out for r in got} == {True, False}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in got)
    judged = [r.lang == r.lang_pred for r in got if r.held_out and r.lang and re.search(r"[^\W\d_]", r.text or "")]
    assert sum(judged) > 0.97 * len(judged)
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) for r in got)


def test_languages_of_few_and_odd_rows(spark):
    source = documents(spark, None, "", "123 ...", *["the cat", "a cat", "one cat"] * 3)
    got = {r.doc_id: r.lang_pred for r in identify_languages(source).collect()}
    assert [got[i] for i in range(12)] == ["und"] * 3 + ["en"] * 9
    assert sorted(r.doc_id for r in drop_unidentified(source).collect()) == list(range(3, 12))
    assert drop_unidentified(source).columns == source.columns
    assert identify_languages(source.limit(0)).isEmpty() and drop_unidentified(source.limit(0)).isEmpty()


def test_unlabelled_documents_with_letters_stay(spark):
    source = documents(spark, "the cat", "", None, "123 ...", "x").withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in drop_unidentified(source).collect()) == [0, 4]


def test_short_documents_in_a_learned_language_stay(spark, data_dir):
    # Made up for the test: one and two words beside landmarks of ordinary length, and scripts that no landmark has.
    short = ["A.", "De.", "are", "in", "un dans", "the", "Привет", "Η αλεπού"]
    source = documents(spark, *short).select(F.col("doc_id") - 100, "text", F.lit(None).cast("string").alias("lang")).toDF("doc_id", "text", "lang")
    source = source.union(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang"))
    assert sorted(r.doc_id + 100 for r in drop_unidentified(source).where("doc_id < 0").collect()) == list(range(6))


def test_languages_of_rare_scripts_are_told_apart(spark):
    # Made up for the test: random words of two Chinese-like and one Thai-like alphabet beside long texts in many other letters.
    rng = np.random.default_rng(0)
    alphabets = {"many": (0x400, 95, 200), "one": (0x4E00, 300, 8), "two": (0x6E00, 300, 8), "three": (0xE01, 40, 8)}
    rows = [(i, " ".join("".join(chr(first + int(c)) for c in rng.integers(0, n, 5)) for _ in range(words)), lang)
            for i, (lang, (first, n, words)) in enumerate([x for x in alphabets.items() for _ in range(150)])]
    source = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = [r.lang == r.lang_pred for r in identify_languages(source).where("held_out").join(source, "doc_id").collect()]
    assert sum(got) > 0.95 * len(got)


def test_hundreds_of_languages(spark):
    # Made up for the test: each language has 60 words of its own, of letters that all languages share.
    rng = np.random.default_rng(0)
    words = [["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(3, 8))) for _ in range(60)] for _ in range(300)]
    rows = [(i, " ".join(rng.choice(words[i % 300], 30)), f"l{i % 300}") for i in range(300 * 24)]
    source = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(source).where("held_out").join(source, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in got) > 0.95 * len(got) and len({r.lang_pred for r in got}) == 300


def test_jobs_give_a_row_per_document(spark, data_dir):
    for job in (corpus_jobs.secrets, corpus_jobs.personal_data, corpus_jobs.piece_counts):
        assert job(spark, f"{data_dir}/odd").count() == spark.read.parquet(f"{data_dir}/odd/documents.parquet").count()


# Long texts


def test_long_runs_of_token_characters_are_read_once():
    import time

    rule = next(r for r in RULES if r.kind == "web_token")
    # Made up for the test: a token of no meaning, and runs that look like the start of one.
    token, start = "eyJ" + "a" * 10 + ".eyJ" + "b" * 10 + "." + "c" * 20, time.monotonic()
    found = [m.span() for m in re.finditer(rule.pattern, "eyJ" * 300_000 + " " + token, rule.flags)]
    assert found == [(900_001, 900_001 + len(token))] and time.monotonic() - start < 10


def test_long_words_are_not_remembered():
    from salewise.llm.packing import WordIds

    encoder = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [f"short {i}" + "longwordwithoutspaces" * 50 for i in range(50)]
    assert encoder.encode(texts) == encoder.encode(texts) and max(map(len, encoder.known)) <= 40


def test_remembered_words_take_little_memory():
    from salewise.llm.packing import WordIds

    encoder = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [" ".join(f"w{i}" for i in range(k, k + 50_000)) for k in range(0, 400_000, 50_000)]  # made up for the test
    first = encoder.encode(texts)
    held = sys.getsizeof(encoder.known) + sum(sys.getsizeof(w) + sys.getsizeof(x) for w, x in encoder.known.items())
    assert held < 40e6 and encoder.encode(texts) == first
