"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salewise.sources.scratch import stage

SEQUENCE_LENGTH = 2048
OPEN_SEQUENCES = 1024
PIECES_PER_TASK = 50_000
KNOWN_WORDS = 200_000  # about 30 MB, which a Python worker holds through all later steps
LONGEST_KNOWN = 40  # bytes; in a text without spaces, a "word" may be a whole paragraph
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


class WordIds:
    """Token ids of texts, remembering the ids of words.

    For tokenizers that split at white space, drop it and ignore the case of letters: a text's
    ids are then those of its words in turn. The short words seen first are kept, up to ``limit``.
    """

    MARK = " ☃ "

    def __init__(self, path: str, limit: int = KNOWN_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer, self.limit, self.known = Tokenizer.from_file(path), limit, {}
        self.mark = self._encode([self.MARK])[0]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4") for x in found]

    def _of_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encodes words a few thousand at once, with a mark between them."""
        out = {}
        for i in range(0, len(words), 2000):
            some = words[i:i + 2000]
            ids = self._encode([self.MARK.join([w.decode() for w in some])])[0]
            n = len(self.mark)
            at = np.flatnonzero(ids[:len(ids) - n + 1] == self.mark[0])
            for k in range(1, n):
                at = at[ids[at + k] == self.mark[k]]
            if len(at) != len(some) - 1:  # a word holds the mark itself
                out.update((w, x.tobytes()) for w, x in zip(some, self._encode([w.decode() for w in some]), strict=True))
                continue
            raw, ends = ids.tobytes(), [*(4 * at).tolist(), 4 * len(ids)]
            starts = [0, *(4 * (at + n)).tolist()]
            out.update(zip(some, [raw[a:b] for a, b in zip(starts, ends, strict=True)], strict=True))
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        out, missing, waiting = [], set(), []
        for k, text in enumerate(texts):
            if "<|" in text:  # special tokens are found in texts as written, so case counts
                out.append(self._encode([text])[0].tobytes())
                continue
            raw = text.encode()
            # Lead bytes of combining marks: some compose with a small letter only, so the tokenizer must see the case.
            words = (raw if b"\xcc" in raw or b"\xcd" in raw else raw.lower()).replace(b"\n", b" ").split(b" ")
            ids = list(map(self.known.get, words))
            if None in ids:
                at = [i for i, x in enumerate(ids) if x is None]
                missing.update([words[i] for i in at])
                waiting.append((k, ids, words, at))
                out.append(b"")
            else:
                out.append(b"".join(ids))
        new = self._of_words(list(missing))
        for k, ids, words, at in waiting:
            for i in at:
                ids[i] = new[words[i]]
            out[k] = b"".join(ids)
        short = ((w, x) for w, x in new.items() if len(w) <= LONGEST_KNOWN)
        self.known.update(islice(short, self.limit - len(self.known)))
        return out


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    """One per Python worker, which Spark uses for many tasks."""
    return WordIds(path)


def _slices(texts: list[str], chars: int = 2_000_000) -> Iterator[slice]:
    """Consecutive runs of texts with about so many characters."""
    first = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= chars:
            yield slice(first, i + 1)
            first, size = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def token_pieces(documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, end_id: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those above ``length`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, ids``. ``ids`` are
    the piece's little-endian 32-bit ids, or null without ``keep_ids``. A null text counts as
    empty: one piece with the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_ids(tokenizer_path)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for part in _slices(texts):
                rows = []
                for doc_id, raw in zip(doc_ids[part], encoder.encode(texts[part]), strict=True):
                    raw += end
                    for piece, at in enumerate(range(0, len(raw), 4 * length)):
                        ids = raw[at:at + 4 * length]
                        rows.append((doc_id, piece, at // 4, len(ids) // 4, zlib.crc32(ids), ids if keep_ids else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(lengths: Iterable[int], size: int = SEQUENCE_LENGTH, open_bins: int = OPEN_SEQUENCES) -> Iterator[tuple[int, int]]:
    """Bin number and offset for each length in turn; lengths lie between 1 and ``size``.

    An item goes to the open bin that it fills best. At most ``open_bins`` bins are open: when
    one more is needed, the fullest closes. ``free`` has bit f set if an open bin has f left,
    so the best bin is the lowest set bit from the item's length up.
    """
    by_free: dict[int, list[int]] = {}
    free = opened = total = 0
    for n in lengths:
        if fits := free >> n:
            left = n + (fits & -fits).bit_length() - 1
            bins = by_free[left]
            number = bins.pop()
            if not bins:
                free ^= 1 << left
            opened -= 1
        else:
            left, number, total = size, total, total + 1
        yield number, size - left
        if left == n:
            continue
        if opened == open_bins:
            fullest = (free & -free).bit_length() - 1
            if fullest > left - n:
                continue  # this one is the fullest
            by_free[fullest].pop()
            if not by_free[fullest]:
                free ^= 1 << fullest
            opened -= 1
        by_free.setdefault(left - n, []).append(number)
        free |= 1 << (left - n)
        opened += 1


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH, open_sequences: int = OPEN_SEQUENCES,
         pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Give every piece (a row with ``length``) its ``sequence_id`` and ``offset``.

    Pieces are dealt evenly to tasks of about ``pieces_per_task``, in an order without meaning,
    and each task packs its own. ``sequence_id`` is unique; offsets in a sequence have no gaps.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, waiting = TaskContext.get().partitionId() << 40, []

        def lengths() -> Iterator[int]:
            for batch in filter(len, batches):
                waiting.append(batch)
                yield from batch.column("length").to_pylist()

        numbers, offsets = [], []
        for number, offset in best_fit(lengths(), length, open_sequences):
            numbers.append(task + number)
            offsets.append(offset)
            if len(numbers) == len(waiting[0]):
                batch = waiting.pop(0)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64())],
                                                 [*batch.schema.names, "sequence_id", "offset"])
                numbers, offsets = [], []

    tasks = max(1, -(-pieces.count() // pieces_per_task))
    return pieces.repartition(tasks).sortWithinPartitions(F.xxhash64("doc_id", "piece")).mapInArrow(place, schema)


def pack_documents(documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Returns one row per piece of a document: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. Only documents above ``length`` are cut. Null and empty texts take
    one token, repeated rows take their room again, and an empty table gives no row. Other
    columns are ignored.
    """
    return pack(stage(token_pieces(documents, tokenizer_path, length).drop("ids"), "pieces"), length)
