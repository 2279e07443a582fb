"""Near-duplicate embeddings, found by hashing to the points of the E8 lattice."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salewise.llm.blocks import deal_blocks
from salewise.operators.components import connected_components
from salewise.sources.scratch import stage

LEAST_COSINE = 0.98
TABLES = 12
CELL_REACH = 0.45  # how far apart two vectors at the threshold lie after projection; lattice points are 1.41 apart
VECTORS_PER_BLOCK = 4000


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The E8 lattice points around each row of ``x`` (n, 8): an array (n, 4, 8) of doubled coordinates.

    E8 is all integer points with an even sum, and the same moved by one half. Of either kind, the
    nearest point comes first, then one of the next nearest: a row's own cell and neighbouring ones.
    """
    points = []
    for moved in (0.0, 0.5):
        near = np.round(x - moved)
        rest = x - moved - near
        step = np.where(rest >= 0, 1.0, -1.0)
        order = np.argsort(-np.abs(rest), axis=1, kind="stable")
        odd = near.sum(1) % 2 == 1
        rows = np.arange(len(x))
        first, second, third = near.copy(), near.copy(), None
        # To mend an odd sum, the coordinate nearest to its border goes over it; the next best point
        # takes the second nearest instead. An even sum is best as it is, and next best with both.
        first[rows[odd], order[odd, 0]] += step[rows[odd], order[odd, 0]]
        second[rows, order[:, 1]] += step[rows, order[:, 1]]
        second[rows[~odd], order[~odd, 0]] += step[rows[~odd], order[~odd, 0]]
        points += [2 * (first + moved), 2 * (second + moved)]
    return np.stack(points, 1).astype(np.int8)


def cells(unit: np.ndarray, tables: int = TABLES, least_cosine: float = LEAST_COSINE) -> np.ndarray:
    """Hashes of the cells of each row of ``unit`` (vectors of length 1): (n, 4 * tables), the same on every machine."""
    dims = unit.shape[1]
    used = min(8, dims)
    apart = np.sqrt(2 - 2 * least_cosine) * np.sqrt(used / dims)
    found = np.empty((len(unit), 4 * tables), np.int64)
    for t in range(tables):
        directions, _ = np.linalg.qr(np.random.default_rng(t).standard_normal((dims, used)))
        projected = np.zeros((len(unit), 8))
        projected[:, :used] = unit @ directions * (CELL_REACH / apart) + np.random.default_rng(-t - 1 & 0xFFFF).random(used)
        for k, points in enumerate(np.moveaxis(nearest_points(projected), 1, 0)):
            found[:, 4 * t + k] = [xxhash.xxh3_64_intdigest(p.tobytes(), seed=t) >> 1 for p in points]
    return found


def _hashed(vectors: DataFrame, tables: int, least_cosine: float) -> DataFrame:
    def hash_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = b.column("embedding").to_pylist()
            keys, near = [None] * len(rows), [None] * len(rows)
            by_size: dict[int, list[int]] = {}
            for i, (row, label) in enumerate(zip(rows, b.column("label").to_pylist(), strict=True)):
                if row and label is not None and None not in row:
                    by_size.setdefault(len(row), []).append(i)
            for at in by_size.values():
                x = np.array([rows[i] for i in at], float)
                largest = np.abs(x).max(1)
                fine = np.isfinite(largest) & (largest > 0)
                at, x = np.array(at)[fine], x[fine] / largest[fine, None]
                unit = x / np.linalg.norm(x, axis=1, keepdims=True)
                for i, u, c in zip(at, unit, cells(unit, tables, least_cosine), strict=True):
                    keys[i], near[i] = xxhash.xxh3_128_digest((u + 0.0).tobytes()), sorted(set(c.tolist()))
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), pa.array(b.column("label"), pa.int64()), b.column("embedding"),
                                              pa.array(keys, pa.binary()), pa.array(near, pa.list_(pa.int64()))],
                                             ["vec_id", "label", "embedding", "vector_key", "cells"])

    return vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(
        hash_rows, "vec_id long, label long, embedding array<double>, vector_key binary, cells array<long>")


def _linked_pairs(unit: np.ndarray, part: np.ndarray, left: int, right: int, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``unit``, one of part ``left`` and one of ``right``, that link."""
    one, two = np.flatnonzero(part == left), np.flatnonzero(part == right)
    firsts, seconds = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for i in range(0, len(one), 1000):
        a, b = np.nonzero(unit[one[i:i + 1000]] @ unit[two].T >= least_cosine)
        a, b = one[i:i + 1000][a], two[b]
        keep = a < b if left == right else slice(None)
        firsts.append(a[keep])
        seconds.append(b[keep])
    return np.concatenate(firsts), np.concatenate(seconds)


def _first_shared(cells_of: np.ndarray, here: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether ``here`` is the first cell that the vectors ``a`` and ``b`` share (``cells_of``: padded with -1)."""
    new = np.ones(len(a), bool)
    for i in range(0, len(a), 20_000):
        some = slice(i, i + 20_000)
        for k in range(cells_of.shape[1]):
            mine = cells_of[a[some], k]
            new[some] &= ~((mine < here) & (mine >= 0) & (cells_of[b[some]] == mine[:, None]).any(1))
    return new


def _connect(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that it reaches over the links ``a``-``b``."""
    label = np.arange(n)
    while len(a):
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            break
    return label


def link_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, tables: int = TABLES) -> DataFrame:
    """Link the vectors of a label whose cosine is at least ``least_cosine``.

    ``vectors`` has ``vec_id, embedding, label``. Returns one row per vector: ``vec_id, n_links``
    (other vectors linked directly), ``component_id`` (smallest ``vec_id`` reachable by links,
    itself included) and ``kept`` (``vec_id`` is its ``component_id``). Vectors that are null, empty
    or zero, or hold null or non-finite components, and those without label link with nothing.
    Vectors of different lengths never link. Repeated rows count as vectors of their own.

    Each vector is hashed to the lattice cells around its random projections. Vectors that share a
    cell are compared exactly, in blocks; of a pair that shares several cells, the first counts.
    So no link is wrong, and one is missed only if the pair shares no cell in any table. Equal
    directions are compared once. Only counts and a spanning forest leave a block, never all pairs.
    """
    hashed = stage(_hashed(vectors, tables, least_cosine), "vectors")
    key = ["label", "vector_key"]
    distinct = stage(hashed.where("vector_key is not null").groupBy(*key).agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"),
        F.first("cells").alias("cells"), F.size(F.first("embedding")).alias("dims")), "directions")
    placed = distinct.select("label", "dims", F.explode("cells").alias("cell"), "id", F.lit(1).alias("one"))
    dealt = deal_blocks(placed, ["label", "dims", "cell"], "one", VECTORS_PER_BLOCK).select("id", "label", "dims", "cell", "block", "part", "left", "right")
    rows = dealt.join(distinct.select("id", "copies", "embedding", "cells"), "id")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")]
        ids, copies, part = (block[c].to_numpy() for c in ("id", "copies", "part"))
        vectors, of = block["embedding"].to_numpy(), block["cells"].to_numpy()
        for (_, _, cell, left, right), at in block.groupby(["label", "dims", "cell", "left", "right"], sort=False).indices.items():
            if len(at) < 2:
                continue
            x = np.stack(vectors[at])
            x = x / np.abs(x).max(1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            a, b = _linked_pairs(x, part[at], left, right, least_cosine)
            if not len(a):
                continue
            width = max(map(len, of[at]))
            new = _first_shared(np.stack([np.pad(c, (0, width - len(c)), constant_values=-1) for c in of[at]]), cell, a, b)
            links = np.bincount(a[new], copies[at[b[new]]], len(at)) + np.bincount(b[new], copies[at[a[new]]], len(at))
            root = _connect(len(at), a, b)
            touched = np.flatnonzero((links > 0) | (root != np.arange(len(at))))
            out.append(pd.DataFrame({"id": ids[at[touched]], "links": links[touched].astype("int64"), "root": ids[at[root[touched]]]}))
        return pd.concat(out)

    found = stage(rows.groupBy("block").applyInPandas(compare, "id long, links long, root long"), "links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    counted = distinct.select(*key, "id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left")
    named = counted.select(*key, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return hashed.select("vec_id", *key).join(named, key, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
