"""How many word pieces texts have, by greedy longest match in linear time."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

WORD_START = "▁"
KNOWN_WORDS = 800_000
LONGEST_KNOWN = 40  # characters


class PieceCounter:
    """Counts the pieces that greedy longest match cuts a word into, reading each character once.

    ``pieces`` that begin a word start with ``▁``; the others continue one. Each node of their
    trie stands for what has been read since the last piece that is final. Where the trie has no
    way on, the node's failure link leads to the rest that stays unread when the longest piece,
    and those that must follow it, have been cut off; ``popped`` has their number, so no piece is
    ever built. A word that the pieces don't cover counts as one.
    """

    def __init__(self, pieces: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]  # 0: inside a word, 1: at its start
        self.fail, self.popped = [-1, -1], [0, 0]
        final = [False, False]
        for piece in pieces:
            node, rest = (1, piece[1:]) if piece.startswith(WORD_START) else (0, piece)
            for c in rest:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.fail.append(-1)
                    self.popped.append(0)
                    final.append(False)
                node = self.children[node][c]
            if rest:
                final[node] = True
            else:  # a piece of its own for the start of a word
                self.fail[1], self.popped[1] = 0, 1
        queue = deque([0, 1])
        while queue:
            node = queue.popleft()
            for c, child in self.children[node].items():
                if final[child]:
                    self.fail[child], self.popped[child] = 0, 1
                else:
                    at, n = self.fail[node], self.popped[node]
                    while at >= 0 and c not in self.children[at]:
                        n += self.popped[at]
                        at = self.fail[at]
                    if at >= 0:
                        self.fail[child], self.popped[child] = self.children[at][c], n
                queue.append(child)

    def count(self, word: str) -> int:
        node, n = 1, 0
        for c in word:
            while (after := self.children[node].get(c)) is None:
                if self.fail[node] < 0:
                    return 1
                n += self.popped[node]
                node = self.fail[node]
            node = after
        while node > 1:
            if self.fail[node] < 0:
                return 1
            n += self.popped[node]
            node = self.fail[node]
        return n


def read_pieces(path: str) -> list[str]:
    """The ordinary pieces of a sentencepiece vocabulary file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


@lru_cache(maxsize=1)
def _counter(path: str) -> tuple[PieceCounter, dict[str, int]]:
    """The automaton and the counts of words met, one per Python worker."""
    return PieceCounter(read_pieces(path)), {}


def count_pieces(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_words, n_pieces`` for every whole text of ``documents``.

    Words are what white space separates. Null and empty texts have none; repeated rows are each
    returned. Up to ``KNOWN_WORDS`` counts of short words are remembered per worker; other words are counted again.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = _counter(vocabulary_path)
        for b in batches:
            words, pieces = [], []
            for text in b.column("text").to_pylist():
                split = (text or "").split()
                counts = list(map(known.get, split))
                if None in counts:
                    for i, n in enumerate(counts):
                        if n is None:
                            counts[i] = known.get(split[i]) or counter.count(split[i])
                            if len(known) < KNOWN_WORDS and len(split[i]) <= LONGEST_KNOWN:
                                known[split[i]] = counts[i]
                words.append(len(split))
                pieces.append(sum(counts))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(words, pa.int64()), pa.array(pieces, pa.int64())],
                                             ["doc_id", "n_words", "n_pieces"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_pieces long")
