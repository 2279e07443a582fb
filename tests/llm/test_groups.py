"""Operators that relate documents to each other, against brute force over the same rows."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salewise.llm.exact_copies import CopyIndex, drop_copies, mark_copies, sha256
from salewise.llm.mixing import mix, rake, sample_mixture, topic
from salewise.llm.near_vectors import cells, link_vectors, nearest_points
from salewise.llm.shingle_join import band_keys, drop_similar, join_similar, overlapping, part_keys
from salewise.operators.components import connected_components

from .test_texts import DOCUMENTS, documents, sha


def components(nodes, links):
    """Smallest reachable node of each of ``nodes``, by union-find."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = np.random.default_rng(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    edges += [(int(a), int(b)) for a, b in rng.integers(300, 400, (70, 2))]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    linked = [(a, b) for a, b in edges if a != b]
    assert got == components({n for e in linked for n in e}, linked)
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


@pytest.mark.parametrize("digest", [sha256, lambda text: F.unhex(F.hex(F.length(text) % 7))], ids=["sha256", "clashing"])
def test_copies(spark, data_dir, digest):
    for source in (documents(spark, "a", None, "", "b", "a", " a", "a" * 100_000), spark.read.parquet(f"{data_dir}/odd/documents.parquet")):
        same = defaultdict(list)
        for r in source.collect():
            same[r.text or ""].append(r.doc_id)
        n = 5 if digest is sha256 else 4  # the last column is the digest
        want = sorted((i, max(ids), len(ids), i == max(ids), sha(t))[:n] for t, ids in same.items() for i in ids)
        assert sorted(tuple(r)[:n] for r in mark_copies(source, digest).collect()) == want


def test_known_texts_are_remembered_between_runs(spark, scratch):
    index = CopyIndex(spark, scratch("copies"), files_per_batch=1)
    for ids in ([1, 2, 3], [3, 4], [9, 2]):
        index.add(spark.createDataFrame([(10 * i, bytes([i]), "") for i in ids], "doc_id long, digest binary, held_in string"))
    assert {r.digest[0]: (r.n, r.latest.doc_id) for r in index.digests().collect()} == {1: (1, 10), 2: (2, 20), 3: (2, 30), 4: (1, 40), 9: (1, 90)}


def plain_sets(rows, width):
    out = {}
    for r in rows:
        words = [w for w in (r.text or "").encode().lower().split() if w]
        out[r.doc_id] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    return out


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_similar_documents(spark, data_dir, width, percent):
    # Made up for the test: a long text with ever more words changed, and short and empty ones.
    base = [f"w{i}" for i in range(400)]
    changed = [" ".join("x" if i in set(range(0, 20 * k, 20)) else w for i, w in enumerate(base)) for k in range(12)]
    for source in (documents(spark, *changed, "One two", "one TWO", "one", None, "", " \n", "one two three"),
                   spark.read.parquet(f"{data_dir}/odd/documents.parquet")):
        rows = source.collect()
        sets = plain_sets(rows, width)
        links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * min(len(sets[a]), len(sets[b])) >= percent * max(len(sets[a]), len(sets[b]))
                 and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        want = components(sets, links)
        got = join_similar(source, width, percent).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}


@pytest.mark.parametrize("seed", range(5))
def test_overlap_search_misses_no_link(seed):
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 1 << 40, 80).astype(np.uint64)
    sets = [np.unique(np.concatenate([rng.permutation(base)[:rng.integers(60, 81)], rng.integers(0, 1 << 40, rng.integers(0, 12)).astype(np.uint64)])) for _ in range(120)]
    sets += [np.unique(rng.integers(0, 30, rng.integers(1, 8)).astype(np.uint64)) for _ in range(60)]
    links = [(i, j) for i, j in combinations(range(len(sets)), 2)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))]
    found = list(overlapping(sets, 85))
    assert {tuple(sorted(p)) for p in found} <= set(links)
    assert components(range(len(sets)), found) == components(range(len(sets)), links)


@pytest.mark.parametrize("keys", [part_keys, band_keys])
@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_key(percent, keys):
    rng = np.random.default_rng(percent)
    for n in [*range(2, 60), *range(60, 900, 17)] * 5:
        s = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2))
        most = n * (100 - percent) // 100  # as many missing as a link allows
        other = np.sort(rng.permutation(s)[most:])
        replaced = np.unique(np.concatenate([rng.permutation(s)[most // 2:], rng.integers(0, 1 << 63, most // 2).astype(np.uint64)]))
        for t in (other, replaced):
            both = len(np.intersect1d(s, t))
            if 0 < len(t) and both < max(len(s), len(t)) and 100 * both >= percent * (len(s) + len(t) - both):
                assert len(np.intersect1d(keys(s, percent), keys(t, percent)))


def test_lattice_points_are_nearest():
    x = np.random.default_rng(0).normal(0, 1.5, (300, 8))
    points = nearest_points(x) / 2
    for p in np.moveaxis(points, 1, 0):
        assert (p.sum(1) % 2 == 0).all() and ((p * 2) % 2 == (p[:, :1] * 2) % 2).all()
    nearest = np.linalg.norm(points[:, [0, 2]] - x[:, None], axis=2).min(1)
    moves = [np.array(m) for m in {tuple(s * (np.arange(8) == i) + t * (np.arange(8) == j)) for i, j in combinations(range(8), 2) for s in (-1, 1) for t in (-1, 1)}]
    for p in (points[:, 0], points[:, 2]):
        for m in moves:
            assert (np.linalg.norm(p + m - x, axis=1) >= nearest - 1e-9).all()


def test_vector_links(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 64))
    # Made up for the test: groups around common directions, with odd vectors between.
    near = [(base[i % 40] + rng.normal(0, rng.choice([0.05, 0.1, 0.14]), 64)).tolist() for i in range(600)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] * 64, [None] * 64, near[0], [2 * v for v in near[0]], [1.0, 0.0], [1.0, 0.01]]
    rows = [(i, v, i % 3 if i % 50 else None) for i, v in enumerate(near)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows)
    true = 0
    good = [(i, np.array(v, float) / np.linalg.norm(v), label) for i, v, label in rows
            if v and None not in v and np.isfinite(v).all() and any(v) and label is not None]
    links = defaultdict(int)
    for (i, v, a), (j, w, b) in combinations(good, 2):
        if a == b and len(v) == len(w) and v @ w >= 0.98:
            links[i] += 1
            links[j] += 1
            true += 2
    assert all(r.n_links <= links[i] for i, r in got.items())
    assert sum(r.n_links for r in got.values()) >= 0.97 * true > 0
    assert all(r.kept == (r.component_id == i) and (r.n_links > 0 or r.kept) for i, r in got.items())
    assert cells(np.eye(64)[:2]).shape == (2, 48)


def test_raking_meets_all_margins(spark):
    rows = [(f"s{i % 5}", f"l{i % 3}", 10.0 * i + 1) for i in range(15)] + [(None, "l0", 50.0)]
    frame = spark.createDataFrame(rows, "source string, lang string, tokens double")
    targets = {c: frame.select(c).distinct().withColumn("share", F.lit(1 / n)) for c, n in (("source", 6), ("lang", 3))}
    fitted = rake(frame, targets, tolerance=1e-4)
    for c, n in (("source", 6), ("lang", 3)):
        assert all(abs(r.share - 1 / n) < 1e-3 for r in fitted.groupBy(c).agg(F.sum("fitted").alias("share")).collect())


def test_mixture_lifts_small_sources(spark, data_dir):
    source = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    rows = mix(source).collect()
    assert len(rows) == source.count() and all(0 < r.probability <= 1 for r in rows)
    assert 0.6 < sum(r.tokens for r in rows if r.kept) / sum(r.tokens for r in rows) < 0.9
    assert all(r.kept for r in mix(documents(spark, None, "")).collect())


def test_the_sample_has_the_target_shares(spark, data_dir):
    # Made up for the test: beside a hot source, one with a thousandth of the tokens.
    small = [(i, "one two three four", "en" if i % 3 else "es", "small" if i % 1000 == 0 else "hot", 1, "x", 1) for i in range(30_000)]
    for source in (spark.createDataFrame(small, DOCUMENTS), spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")):
        tokens = F.size(F.expr(r"regexp_extract_all(text, '\\S+', 0)"))
        sample = sample_mixture(source)
        assert sample.columns == source.columns
        for column in (F.col("source"), F.col("lang"), topic(F.col("text"))):
            have, got = ({r[0]: r[1] for r in d.groupBy(column).agg(F.sum(tokens)).collect()} for d in (source, sample))
            raised = {k: n ** 0.7 for k, n in have.items()}
            for k, x in raised.items():
                assert got[k] / sum(got.values()) == pytest.approx(x / sum(raised.values()), rel=0.1)
            assert sum(got.values()) == pytest.approx(0.75 * sum(have.values()), rel=0.03)
        copies = {r.doc_id: r.copies for r in mix(source).where("kept").collect()}
        assert copies == {r.doc_id: r["count"] for r in sample.groupBy("doc_id").count().collect()}


def test_stages_keep_columns_and_take_odd_rows(spark, scratch):
    source = documents(spark, *["the cat sat on the mat and ran", "a dog and a cat", None, "", "a dog and a cat"] * 3)
    for rows in (source, source.limit(0)):
        docs = rows
        for _, step in corpus_pipeline.STAGES[:-1]:
            path = scratch("stage")
            step(spark, docs, "").write.parquet(path)
            docs = spark.read.parquet(path)
            assert docs.columns == source.columns
        assert docs.count() == (2 if rows is source else 0) or docs.count() <= 2
        corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()


def test_dropping_leaves_one_of_each_group(spark):
    text = "one two three four five six seven eight nine ten " * 3
    source = spark.createDataFrame([(i, t, "en", "s", 1, "x", 1) for i, t in enumerate([text, text + "end", "else", text])], DOCUMENTS)
    assert sorted(r.doc_id for r in drop_copies(source).collect()) == [1, 2, 3]
    assert sorted(r.doc_id for r in drop_similar(source).collect()) == [0, 2]


def test_one_of_repeated_rows_stays(spark):
    text = "one two three four five six seven eight nine ten " * 3
    rows = [(4, text), (4, text), (4, text), (2, text), (4, "another text"), (7, None), (7, ""), (None, "no id"), (None, "no id"), (8, "single")]
    source = spark.createDataFrame([(i, t, "en", "s", 1, "x", 1) for i, t in rows], DOCUMENTS)
    kept = drop_copies(source)
    assert kept.columns == source.columns
    got = [(r.doc_id, r.text or "") for r in kept.collect()]
    assert sorted(got, key=repr) == sorted([(4, text), (4, "another text"), (7, ""), (None, "no id"), (8, "single")], key=repr)
    similar = drop_similar(source.where("doc_id <> 4 or text not like 'another%'"))
    assert [r.doc_id for r in similar.where("text like 'one two%'").collect()] == [2]
    assert sorted(r.doc_id for r in drop_similar(source.where("text like 'one two%' and doc_id = 4")).collect()) == [4]
