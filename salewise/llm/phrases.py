"""Collocations: phrases that occur far more often than their parts suggest."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salewise.sources.scratch import stage

LONGEST = 3
LEAST = 10
KEPT = 2000
HELD_PERCENT = 50
UNKNOWN = "und"
WORDS_PER_SHARD = 1_000_000  # a shard has at most twice as many; the third power of that fits in 64 bits
FILTER_BITS = 27
PARTS_PER_LANGUAGE = 64
COUNTS = "lang string, phrase string, size int, n long"

BORDER = 0  # the id of what separates pieces
_MARK = b"."
_SPLIT = bytes(ord(".") if chr(b) in ".,;:!?\n\v\f\r" else ord(" ") if b == 9 else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def split_words(text: str | None) -> list[bytes]:
    """Words of a text, A to Z in lower case, with a mark wherever a piece ends."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower().translate(_SPLIT)
    return [*raw.replace(_MARK, b" . ").split(), _MARK]


def _order(key: np.ndarray) -> np.ndarray:
    """A stable argsort of small numbers: sorting the numbers with their places is much faster."""
    return np.sort(key * len(key) + np.arange(len(key))) % max(1, len(key))


@dataclass
class Phrases:
    """Phrases of equal length: their words, how often they occur, and their first rows in both indexes."""

    words: np.ndarray
    n: np.ndarray
    first: tuple[np.ndarray, np.ndarray]

    def where(self, keep: np.ndarray) -> Phrases:
        return Phrases(self.words[keep], self.n[keep], (self.first[0][keep], self.first[1][keep]))


class PhraseIndex:
    """An FM-index of word ids that extends phrases at either end.

    Index 0 has the positions sorted by the words from there on, index 1 by the words up to there,
    read backwards. A phrase is a run of rows in both. ``beyond`` is the Burrows-Wheeler transform:
    for each row of index 0 the word before it, of index 1 the word after it. Sorting by ``longest
    - 1`` words is enough to count phrases of ``longest`` words.
    """

    def __init__(self, ids: np.ndarray, longest: int = LONGEST):
        self.symbols = int(ids.max()) + 1
        self.beyond, self.rows = [], []
        for text in (ids, ids[::-1]):
            rank, rows = text, _order(text)
            for _ in range(longest - 2):
                key = text * len(ids) + np.append(rank[1:], BORDER)
                rows = np.argsort(key)
                rank = np.empty(len(ids), np.int64)
                rank[rows] = np.cumsum(np.diff(key[rows], prepend=-1) > 0) - 1
            self.beyond.append(text[rows - 1])
            # Where the row of a phrase goes when the word beyond it is added in front.
            to = np.empty(len(ids), np.int64)
            to[_order(self.beyond[-1])] = np.arange(len(ids))
            self.rows.append(to)
        words, n = np.unique(ids, return_counts=True)
        first = np.cumsum(n) - n
        self.single = Phrases(words[:, None], n, (first, first)).where(words != BORDER)

    def extend(self, phrases: Phrases, right: bool) -> Phrases:
        """All phrases that add one word before each of ``phrases``, or after it."""
        starts = np.cumsum(phrases.n) - phrases.n
        owner = np.repeat(np.arange(len(phrases.n)), phrases.n)
        rows = np.arange(len(owner)) + np.repeat(phrases.first[right] - starts, phrases.n)
        key = owner * self.symbols + self.beyond[right][rows]
        order = _order(key)
        key = key[order]
        at = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
        owner, word = np.divmod(key[at], self.symbols)
        this = self.rows[right][rows[order[at]]]
        other = phrases.first[not right][owner] + at - starts[owner]  # smaller words come first there
        old = phrases.words[owner]
        words = np.column_stack([old, word] if right else [word, old])
        n = np.diff(np.append(at, len(key)))
        return Phrases(words, n, (other, this) if right else (this, other)).where(word != BORDER)


def _slots(lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Two places in the filter for each pair of word hashes."""
    code = ((first ^ np.uint64(xxhash.xxh3_64_intdigest(lang))) * _MIX[0] ^ (first >> np.uint64(31))) + second * _MIX[1]
    code = (code ^ (code >> np.uint64(32))) * _MIX[0]
    return np.stack([code >> np.uint64(64 - FILTER_BITS), (code * _MIX[1]) >> np.uint64(64 - FILTER_BITS)])


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _shards(batches: Iterable[pa.RecordBatch], overlap: int) -> Iterator[tuple[str, list[bytes], int]]:
    """Words of one language at a time, about ``WORDS_PER_SHARD``, with 1 or -1 for how they count.

    A text that is longer is cut. The words before a cut are read again after it, so that no phrase
    is lost, and then taken off once.
    """
    waiting, size = defaultdict(list), 0
    for b in batches:
        for lang, text in zip(b.column("lang").to_pylist(), b.column("text"), strict=True):
            words = split_words(text.as_py())
            for at in range(0, len(words), WORDS_PER_SHARD):
                part = words[at:at + WORDS_PER_SHARD]
                if at:
                    before = words[at - overlap:at]
                    yield lang, before, -1
                    part = [_MARK, *before, *part]
                waiting[lang] += part
                size += len(part)
                if size >= WORDS_PER_SHARD:
                    yield from ((k, w, 1) for k, w in waiting.items())
                    waiting, size = defaultdict(list), 0
    yield from ((k, w, 1) for k, w in waiting.items())


def _counter(longest: int, frequent=None):
    """Counts phrases of up to two words in each shard; with the filter ``frequent``, longer ones.

    The phrase of no words occurs once for each word.
    """
    def rows(lang: str, words: pa.Array, sign: int, phrases: Phrases) -> pa.RecordBatch:
        parts = [words.take(pa.array(column)) for column in phrases.words.T]
        text = pc.binary_join_element_wise(*parts, pa.scalar(b" ", words.type)) if len(parts) > 1 else parts[0]
        n = len(text)
        return pa.RecordBatch.from_arrays([pa.array([lang] * n, pa.string()), text.cast(pa.string()), pa.array(np.full(n, len(parts), np.int32)),
                                           pa.array(sign * phrases.n)], ["lang", "phrase", "size", "n"])

    def count_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if frequent is None else np.frombuffer(frequent.value, np.uint8)
        for lang, tokens, sign in _shards(batches, longest - 1):
            numbers = defaultdict(count(1).__next__, {_MARK: BORDER})
            ids = np.fromiter(map(numbers.__getitem__, [*tokens, _MARK]), np.int64, len(tokens) + 1)
            if len(numbers) == 1:
                continue
            words, index = pa.array(numbers, pa.binary()), PhraseIndex(ids, 2 if known is None else longest)
            pairs = index.extend(index.single, right=True)
            if known is None:
                single = rows(lang, words, sign, index.single)
                yield pa.RecordBatch.from_pylist([{"lang": lang, "phrase": "", "size": 0, "n": sign * int(index.single.n.sum())}], single.schema)
                yield single
                yield rows(lang, words, sign, pairs)
                continue
            hashes = _hashes(list(numbers))

            def may_be_frequent(pair: np.ndarray) -> np.ndarray:
                slots = _slots(lang, hashes[pair[:, 0]], hashes[pair[:, 1]])
                return (known[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).all(0)

            phrases = pairs.where(may_be_frequent(pairs.words))
            for _ in range(longest - 2):
                phrases = index.extend(phrases, right=False)
                phrases = phrases.where(may_be_frequent(phrases.words[:, :2]))
                yield rows(lang, words, sign, phrases)

    return count_phrases


def _filter_of(pairs: DataFrame) -> bytes:
    """A bit table of ``2 ** FILTER_BITS`` bits, whatever their number, that has all of ``pairs`` (and a few others)."""
    def slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            by_lang = defaultdict(list)
            for lang, phrase in zip(b.column("lang").to_pylist(), b.column("phrase").to_pylist(), strict=True):
                by_lang[lang] += phrase.encode().split(b" ")
            for lang, words in by_lang.items():
                found = _slots(lang, *_hashes(words).reshape(-1, 2).T)
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel().astype(np.int64))], ["slot"])

    words = pairs.mapInArrow(slots, "slot long").groupBy(F.shiftright("slot", 3).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(slot & 7 as int))")).alias("bits"))
    table, found = np.zeros(1 << (FILTER_BITS - 3), np.uint8), words.toArrow()
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table.tobytes()


def count_phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang, phrase, size, n``: all phrases of up to ``longest`` words that occur ``least`` times in a language.

    The empty phrase has the number of all words. Every shard of documents has an index of its
    own, and the counts of all shards are summed. A long phrase is frequent only if all pairs of
    words in it are, so the second reading of the texts follows frequent pairs alone.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")

    def summed(found: DataFrame) -> DataFrame:
        # Each shard has counted its phrases, so hardly any two rows of a task would meet before the shuffle.
        return found.repartition("lang", "phrase").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(
            (F.col("n") >= least) | (F.col("size") == 0))

    short = stage(summed(texts.mapInArrow(_counter(longest), COUNTS)), "phrases")
    if longest < 3:
        return short
    frequent = spark.sparkContext.broadcast(_filter_of(short.where("size = 2")))
    return short.unionByName(stage(summed(texts.mapInArrow(_counter(longest, frequent), COUNTS)), "phrases"))


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, kept: int = KEPT,
                 held_percent: int = HELD_PERCENT) -> DataFrame:
    """The ``kept`` strongest phrases of two to ``longest`` words of every language.

    A phrase that occurs a times scores a * a / (l * r) in millionths, where l and r are the counts
    of its two parts, at the cut that gives least. Phrases below ``least`` occurrences are left out,
    and so is one if a longer phrase around it has at least ``held_percent`` % of its occurrences.
    Phrases don't reach over punctuation or line ends.

    Returns ``lang, rank, phrase, a, l, r, n, score``; n is the number of words of the language. A null
    language is called "und", null texts have no words, repeated rows count again, an empty
    table gives no row, and other columns are ignored.
    """
    counted = count_phrases(documents, longest, least)
    words = F.split("phrase", " ")
    phrases = counted.where("size > 1").withColumn("words", words)

    def part(start, length) -> F.Column:
        return F.array_join(F.slice("words", start, length), " ")

    def counts(name: str, n: str) -> DataFrame:
        return counted.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))

    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("first"),
        part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    wide = "cast({} as decimal(18, 0))".format
    score = F.expr(f"({wide('a')} * {wide('a')} * 1000000BD) div ({wide('l')} * {wide('r')})")
    scored = (cuts.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    inside = phrases.where("size > 2").select(
        "lang", "n", "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("length")).select(
        "lang", "n", "words", "length", F.explode(F.expr("sequence(1, size - length + 1)")).alias("start")).groupBy(
        "lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("around"))
    free = scored.join(inside, ["lang", "phrase"], "left").where(f"around is null or 100 * around < {held_percent} * a")

    # The best of a language are among the best of its parts, so no task ranks all of its phrases.
    best, order = free.withColumn("part", F.pmod(F.hash("phrase"), F.lit(PARTS_PER_LANGUAGE))), [F.desc("cut.score"), F.desc("a"), "phrase"]
    for group in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= kept)
    totals = counted.where("size = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
