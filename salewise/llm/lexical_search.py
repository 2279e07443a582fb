"""Ranked search for the documents that share the most telling terms with a query."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

BEST = 50
TERMS_PER_BLOCK = 200_000  # of queries answered in one pass
OCCURRENCES_PER_SHARD = 4_000_000

# ASCII letters and digits make up terms, as do all characters beyond ASCII; A to Z count as lower case.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def weight(documents: int, holding: int) -> int:
    """How telling a term is, in thousandths, if so many of all documents hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class ImpactLists:
    """The documents of one shard that hold a term, by falling impact, for each term.

    An impact is what the term adds to a document's score. A document is also found directly: its
    entry in a term's list comes from a binary search.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, lengths: np.ndarray, weights: np.ndarray, documents: int, total: int):
        """``term`` and ``doc`` hold one entry per occurrence, ``lengths`` the number of terms of each document."""
        self.size = len(lengths)
        self.entries, times = np.unique(term.astype(np.int64) * self.size + doc, return_counts=True)
        of, self.doc = np.divmod(self.entries, self.size)
        long = 50 + 50 * lengths.astype(np.int64) * documents // max(total, 1)
        self.impact = weights[of] * (1_000_000_000 * times // (1000 * times + 20 * long[self.doc]))
        self.starts = np.searchsorted(of, np.arange(len(weights) + 1))
        self.ranked = np.lexsort((-self.impact, of))
        self.place = np.empty(len(of), np.int64)
        self.place[self.ranked] = np.arange(len(of)) - self.starts[of[self.ranked]]

    def best(self, wanted: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of at least ``least``; all that may be among the ``k`` best for the terms ``wanted``.

        The lists are read from the top, side by side. Each document met is looked up in all
        lists, which marks its places there as seen. No document left can have more in a list
        than the first place not seen, which is often far below the last one read. Reading
        stops when the sum of these is below the k-th best score; an equal one might still tie.
        """
        lists = [(t, self.starts[t], self.starts[t + 1]) for t in wanted if self.starts[t] < self.starts[t + 1]]
        seen = [np.zeros(end - start + 1, bool) for _, start, end in lists]  # the last one ends every run
        unseen, met = [0] * len(lists), np.zeros(self.size, bool)
        found, scores, read, step = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0, 2 * k
        while lists:
            new = np.unique(np.concatenate([self.doc[self.ranked[start + read:min(end, start + read + step)]] for _, start, end in lists]))
            new = new[~met[new]]
            met[new] = True
            score, bound = np.zeros(len(new), np.int64), 0
            for i, (t, start, end) in enumerate(lists):
                at = start + np.searchsorted(self.entries[start:end], t * self.size + new)
                here = at < end
                here[here] = self.entries[at[here]] == t * self.size + new[here]
                score[here] += self.impact[at[here]]
                seen[i][self.place[at[here]]] = True
                unseen[i] += int(np.argmin(seen[i][unseen[i]:]))
                bound += int(self.impact[self.ranked[start + unseen[i]]]) if start + unseen[i] < end else 0
            found.append(new)
            scores.append(score)
            every = np.concatenate(scores)
            if len(every) >= k:
                least = max(least, int(np.partition(every, len(every) - k)[len(every) - k]))
            if bound < least:
                break
            read, step = read + step, 2 * step
        docs, every = np.concatenate(found), np.concatenate(scores)
        return docs[every >= least], every[every >= least]


def _blocks(items: DataFrame) -> Iterator[list[tuple[Row, list[bytes]]]]:
    """Queries with their different terms, in blocks of bounded size."""
    block, size = [], 0
    for item in items.toLocalIterator():
        block.append((item, sorted(set(terms(item.text)))))
        size += len(block[-1][1]) + 1
        if size >= TERMS_PER_BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _statistics(documents: DataFrame, numbers: dict[bytes, int]) -> dict[int, int]:
    """Documents that hold each numbered term; under -1 all that have any term, under -2 their terms."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(numbers) + 2, np.int64)
        for b in batches:
            for text in b.column("text"):
                words = terms(text.as_py())
                n[[-1, -2]] += bool(words), len(words)
                n[[i for i in map(numbers.get, set(words)) if i is not None]] += 1
        place = np.arange(len(n))
        place[[-1, -2]] = -1, -2
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(n)], ["term", "n"])

    counted = documents.select("text").mapInArrow(count, "term long, n long").where("n > 0")
    return {r.term: r.n for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}


def search(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for every row of ``items`` (``item_id, text``), from all ``documents``.

    A term's weight falls with the number of documents that hold it, and its part of a score
    rises with its occurrences and falls with the document's length. Returns ``item_id, rank,
    doc_id, score`` for scores above 0; equal scores rank by ``doc_id``, null last. Null texts
    have no terms. Repeated documents are ranked one by one, repeated items are each answered, and
    an empty table on either side gives no row. Other columns are ignored.

    Documents are searched in shards with impact lists of their own, and the best of all shards are
    ranked together. Items are answered in blocks, each in one pass over all documents.
    """
    spark, id_type = documents.sparkSession, items.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for block in _blocks(items.select("item_id", "text")):
        numbers = {t: i for i, t in enumerate(sorted({t for _, own in block for t in own}))}
        known = _statistics(documents, numbers)
        weights = np.array([weight(known.get(-1, 0), known.get(i, 0)) for i in range(len(numbers))], np.int64)
        wanted = [np.array([numbers[t] for t in own], np.int64) for _, own in block]
        found = documents.select("doc_id", "text").mapInArrow(
            _searcher(numbers, weights, wanted, known.get(-1, 0), known.get(-2, 0), best), "item int, doc_id long, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        names = spark.createDataFrame([(i, item.item_id) for i, (item, _) in enumerate(block)], f"item int, item_id {id_type}")
        out = out.unionByName(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return out


def _searcher(numbers: dict[bytes, int], weights: np.ndarray, wanted: list[np.ndarray], documents: int, total: int, best: int):
    last = np.iinfo(np.int64).max  # stands for a null id

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(wanted)  # scores and ids
        for ids, lengths, term, doc in shards(batches):
            lists = ImpactLists(term, doc, lengths, weights, documents, total)
            for i, own in enumerate(wanted):
                scores, names = top[i]
                docs, new = lists.best(own, best, max(1, int(scores[-1])) if len(scores) == best else 1)
                scores, names = np.concatenate([scores, new]), np.concatenate([names, ids[docs]])
                first = np.lexsort((names, -scores))[:best]
                top[i] = scores[first], names[first]
        names = np.concatenate([x for _, x in top])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(top), dtype=np.int32), [len(x) for x, _ in top])),
             pa.array(names, mask=names == last), pa.array(np.concatenate([x for x, _ in top]))], ["item", "doc_id", "score"])

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        ids, lengths, held = [], [], []
        size = 0
        for b in batches:
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text"), strict=True):
                words = terms(text.as_py())
                held.append(np.array([i for i in map(numbers.get, words) if i is not None], np.int32))
                ids.append(last if doc_id is None else doc_id)
                lengths.append(len(words))
                size += len(held[-1]) + 1
                if size >= OCCURRENCES_PER_SHARD:
                    yield packed(ids, lengths, held)
                    ids, lengths, held, size = [], [], [], 0
        if ids:
            yield packed(ids, lengths, held)

    def packed(ids: list[int], lengths: list[int], held: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        doc = np.repeat(np.arange(len(held)), [len(x) for x in held])
        return np.array(ids, np.int64), np.array(lengths, np.int64), np.concatenate(held), doc

    return search_shards
