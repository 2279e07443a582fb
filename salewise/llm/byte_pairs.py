"""Byte-level BPE: token ids of whole texts with their places, and texts from ids."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHARS_AT_ONCE = 1_000_000
KNOWN_SIZE = 12_000_000  # characters of remembered words, counting WORD_SIZE more for each
WORD_SIZE = 20
IDS = pa.list_(pa.int32())


class ByteVocabulary:
    """A vocabulary of byte strings with ranks, which are their ids; of two possible merges the lower rank comes first.

    The tokenizers library works on characters, so every byte is written as one printable character.
    Any two known strings that join to a known one may merge, at the rank of the joined one.
    Words are split here, as the library's own classes of letters are those of an older Unicode.
    """

    def __init__(self, path: str, word: str = WORD):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
        self.bytes_of = {r: t for t, r in self.ranks.items()}
        self.word, self.known, self.size = regex.compile(word), {}, 0

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer, models, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core already
        # Printable characters of Latin-1 stand for themselves, other bytes for characters from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        characters = {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}

        def written(raw: bytes) -> str:
            return "".join(map(characters.__getitem__, raw))

        merges = [(written(t[:k]), written(t[k:])) for t in sorted(self.ranks, key=self.ranks.get)
                  for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        tokenizer = Tokenizer(models.BPE(vocab={written(t): r for t, r in self.ranks.items()}, merges=merges))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        return tokenizer

    def _words(self, text: str, chars: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
        """The words of a text, in runs. Only the last word of a run depends on what follows, so it is read again."""
        at, size = 0, chars
        while at < len(text):
            words = self.word.findall(text, at, at + size)
            if at + size < len(text):
                if len(words) == 1:
                    size *= 2
                    continue
                words.pop()
            yield words
            at, size = at + sum(map(len, words)), chars

    def _learn(self, new: list[str]) -> None:
        """Remember for each token of a word its id and the character that it begins in, as pairs of 32-bit integers."""
        found = self.tokenizer.encode_batch(new, add_special_tokens=False)
        ids, offsets = [x.ids for x in found], [x.offsets for x in found]
        pairs = np.array([list(chain.from_iterable(ids)), [a for a, _ in chain.from_iterable(offsets)]], np.int32).T.tobytes()
        ends = list(accumulate((8 * len(x) for x in ids), initial=0))
        self.known.update(zip(new, [pairs[a:b] for a, b in pairwise(ends)], strict=True))
        self.size += sum(map(len, new)) + WORD_SIZE * len(new)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids, and for each id the place of the character that it begins in.

        Several ids may share one character; they then have the same place.
        """
        for text in texts:
            tokens, at = [np.empty((0, 2), np.int32)], 0
            for words in self._words(text):
                if new := [w for w in set(words) if w not in self.known]:
                    self._learn(new)
                found = list(map(self.known.__getitem__, words))
                lengths = np.fromiter(map(len, words), np.int32, len(words))
                part = np.frombuffer(bytearray().join(found), np.int32).reshape(-1, 2)
                part[:, 1] += np.repeat(at + np.cumsum(lengths, dtype=np.int32) - lengths, np.fromiter(map(len, found), np.int32, len(found)) // 8)
                tokens.append(part)
                at += int(lengths.sum())
                if self.size > KNOWN_SIZE:  # common words soon come back
                    self.known, self.size = {}, 0
            yield tuple(np.concatenate(tokens).T)

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes behind ids. Whole texts give whole characters; a run of ids may begin or end within one."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> ByteVocabulary:
    """One per Python worker, which Spark uses for many tasks."""
    return ByteVocabulary(path)


def _runs(sizes: Iterable[int], most: int = 2_000_000) -> Iterator[slice]:
    """Consecutive rows of a total size of about ``most``."""
    first = total = last = 0
    for last, n in enumerate(sizes, 1):
        total += n
        if total >= most:
            yield slice(first, last)
            first, total = last, 0
    if first < last:
        yield slice(first, last)


def encode_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids, starts`` for every whole text: token ids and the character that each begins in.

    Null and empty texts have no ids. Repeated rows are each returned, an empty table gives none,
    and other columns are ignored. Control strings of any model are ordinary text.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks_path)
        for b in batches:
            texts = [t or "" for t in b.column("text").to_pylist()]
            for rows in _runs(map(len, texts)):
                found = vocabulary.encode(texts[rows])
                yield pa.RecordBatch.from_arrays([b.column("doc_id")[rows], *[pa.array(x, IDS) for x in zip(*found, strict=True)]],
                                                 ["doc_id", "ids", "starts"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, starts array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded`` to rows with ``ids``: the bytes that they stand for, null for null.

    Ids of a part of a text, such as one training sequence, may cut a character at either end.
    Its bytes are kept, so that parts put together again give the text; ``make_valid_utf8`` of
    the bytes as a string shows what is incomplete as U+FFFD.
    """
    kept = [f for f in encoded.schema if f.name != "decoded"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", decoded binary"

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks_path)
        for b in batches:
            for rows in _runs([len(x) if x.is_valid else 0 for x in b.column("ids")]):
                part = b.slice(rows.start, rows.stop - rows.start)
                texts = [vocabulary.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    return encoded.select(*[f.name for f in kept]).mapInArrow(decode, schema)
