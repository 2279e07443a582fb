"""Documents whose sets of word shingles overlap almost fully, found with inverted lists."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salewise.llm.blocks import deal_blocks
from salewise.llm.exact_copies import once_each
from salewise.operators.components import connected_components
from salewise.sources.scratch import stage

WIDTH = 5
PERCENT = 80
SIZE_STEP = 1.5  # between the classes of set sizes
BAND_WIDTH = 6
BAND_RISK = 1e-9
SMALL_SET = 16
SHINGLES_PER_BLOCK = 1_500_000
PROBE_WEIGHT = 0.01

_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of ``width`` words.

    A to Z count as lower case; ASCII white space separates words. A text with fewer words is one
    shingle, a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:len(hashes) - width + 1 + k]) * _MIX[0]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * _MIX[1])


def part_keys(s: np.ndarray, percent: int) -> np.ndarray:
    """Keys of parts of the set ``s`` (sorted hashes); two different sets that link have one in common.

    Sets that link differ in a bounded number of shingles. Cut by hash into more parts than that, they
    have parts without a difference. The number of parts depends on the larger set, so a set has
    keys for its own class of sizes and, near the border, for the next. Shared passages and common
    phrases alone don't make a part equal: its shingles come from all over the text.
    """
    keys = []
    sizes = np.ceil(SIZE_STEP ** np.arange(120))
    for k in range(np.searchsorted(sizes, len(s)), np.searchsorted(sizes, len(s) * 100 // percent) + 1):
        different = int(2 * sizes[k] * (100 - percent) / (100 + percent))
        if not different:
            continue  # only equal sets link
        parts = different + 2 + different // 12
        part = ((s >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums, index = np.add.reduceat(s * _MIX[0] ^ (s >> np.uint64(31)), first), part[first]
        if len(first) <= different:  # all equal parts may be empty ones
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), index)
            sums, index = np.concatenate([sums, np.zeros(len(empty), np.uint64)]), np.concatenate([index, empty])
        keys.append((sums ^ (sums >> np.uint64(32))) * _MIX[1] + (index + np.uint64(1000 * (k + 1) ** 2)) * _MIX[0])
    return np.concatenate([np.empty(0, np.uint64), *keys])


def band_keys(s: np.ndarray, percent: int) -> np.ndarray:
    """Fewer keys than :func:`part_keys`, one of which two sets that link share almost surely.

    Each key stands for the ``BAND_WIDTH`` smallest shingles in an order of its own. There are enough
    that a link at the very threshold is missed less than once in ``1 / BAND_RISK`` times. Small sets
    have part keys.
    """
    keys = []
    if len(s) * percent <= SMALL_SET * 100:
        keys.append(part_keys(s, percent))
    if len(s) >= SMALL_SET:
        bands = int(np.ceil(np.log(BAND_RISK) / np.log(1 - (percent / 100) ** BAND_WIDTH)))
        seeds = np.arange(1, bands + 1, dtype=np.uint64)[:, None] * _MIX[1]
        step = max(1, 1_000_000 // len(s))
        for i in range(0, bands, step):
            x = (s ^ seeds[i:i + step]) * _MIX[0]
            x ^= x >> np.uint64(32)
            x *= _MIX[1]
            smallest = np.partition(x, BAND_WIDTH, axis=1)[:, :BAND_WIDTH]
            keys.append(((smallest ^ (smallest >> np.uint64(29))) * _MIX[0]).sum(1, dtype=np.uint64) ^ seeds[i:i + step, 0])
    return np.concatenate([np.empty(0, np.uint64), *keys])


def _signatures(documents: DataFrame, width: int, percent: int, keys: Callable[[np.ndarray, int], np.ndarray]) -> DataFrame:
    """Per document: size and key of its set, and the keys that sets which link have in common."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [shingles(t, width) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([keys(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "parts"])

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, parts array<long>")


def overlapping(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of ``sets`` (sorted, not empty) with intersection >= ``percent`` % of the union, enough to connect all.

    Each set looks for smaller ones that share at least T of its shingles (DivideSkip). Its longest
    inverted lists, fewer than T, are put aside; the others are merged, and what occurs in them often
    enough is looked up in the long ones by binary search, until it can't reach T any more. Sets
    that are connected already are skipped.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    entries = tokens.astype(np.int64) * len(sets) + np.repeat(np.arange(len(sets)), sizes)
    by_token = np.argsort(entries, kind="stable")
    lists = entries[by_token]  # all inverted lists, one after another
    docs = lists % len(sets)
    place = np.empty(len(entries), np.int64)
    place[by_token] = np.arange(len(entries))
    list_start = np.searchsorted(lists, tokens.astype(np.int64) * len(sets))
    root = np.arange(len(sets))

    for q in range(1, len(sets)):
        own = slice(starts[q], starts[q + 1])
        size, low = int(sizes[q]), list_start[own]
        lengths = place[own] - low  # entries of smaller sets
        need = (percent * size + 99) // 100
        used = lengths > 0
        if used.sum() < need:
            continue
        low, lengths, mine = low[used], lengths[used], tokens[own][used]
        by_length = np.argsort(lengths, kind="stable")
        long = min(need - 1, int(need / (PROBE_WEIGHT * np.log2(lengths.max() + 1) + 1)))
        short, aside = by_length[:len(by_length) - long], by_length[len(by_length) - long:]
        runs = lengths[short]
        merged = docs[np.repeat(low[short] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())]
        found, shared = np.unique(merged, return_counts=True)
        ok = (shared >= need - long) & (100 * sizes[found] >= percent * size) & (root[found] != root[q])
        found, shared = found[ok], shared[ok]
        for i in range(0, long, 16):
            if not len(found):
                break
            wanted = mine[aside[i:i + 16]].astype(np.int64)[:, None] * len(sets) + found
            at = np.minimum(np.searchsorted(lists, wanted), len(lists) - 1)
            shared = shared + (lists[at] == wanted).sum(0)
            ok = shared + max(0, long - i - 16) >= need
            found, shared = found[ok], shared[ok]
        for other in found[100 * shared >= percent * (size + sizes[found] - shared)]:
            if root[other] != root[q]:
                yield order[q], order[other]
                root[root == root[other]] = root[q]


def join_similar(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT,
                 keys: Callable[[np.ndarray, int], np.ndarray] = part_keys) -> DataFrame:
    """Group documents by the similarity of their sets of word shingles.

    Two documents link if their sets' intersection is at least ``percent`` % of the union; with
    :func:`part_keys`, no link is missed. Returns one row per document: ``doc_id, n_shingles,
    component_id``, the smallest ``doc_id`` reachable by links, itself included. Null texts and
    texts without words have no shingles and link with nothing. Repeated rows are each returned;
    an empty table gives none; other columns are ignored.

    Equal sets count as one. Sets that might link, because a part of them is equal (see
    ``keys``), are put together with their texts and compared there (see
    :func:`overlapping`). A large group of them is cut into pieces that meet pair by pair.
    """
    signed = stage(_signatures(documents, width, percent, keys), "signatures")
    sets = signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("parts").alias("parts"))
    sets = stage(sets, "sets")

    # Only ids and keys go through this window; a long run of equal keys is spilled, not held.
    first = F.min("id").over(Window.partitionBy("part"))
    maybe = sets.select("id", F.explode("parts").alias("part")).select(
        F.col("id").alias("a"), first.alias("b")).where("a <> b")
    candidates = connected_components(maybe).withColumnRenamed("node", "id")

    members = stage(candidates.join(sets.select("id", "n_shingles"), "id"), "candidates")
    blocks = deal_blocks(members, ["component"], "n_shingles", SHINGLES_PER_BLOCK).select("id", "block")
    texts = documents.select(F.col("doc_id").alias("id"), "text").join(blocks.hint("merge"), "id")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("id")
        ids = block["id"].to_numpy()
        pairs = list(overlapping([shingles(t, width) for t in block["text"]], percent))
        return pd.DataFrame({"a": [ids[i] for i, _ in pairs], "b": [ids[j] for _, j in pairs]}, dtype="int64")

    links = texts.groupBy("block").applyInPandas(compare, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "id")
    named = sets.join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    return signed.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one of each group of similar ones: that with the smallest ``doc_id``.

    Of repeated rows with that id, one stays. Documents without an id all stay.
    Uses :func:`band_keys`: at a low ``percent`` parts have few shingles, so that many documents
    with a shared passage would have to be compared.
    """
    groups = stage(join_similar(documents, width, percent, band_keys).select("doc_id", "component_id"), "similar")
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1")
    return once_each(documents.join(dropped.hint("merge"), "doc_id", "left_anti").select(documents.columns), repeated)
