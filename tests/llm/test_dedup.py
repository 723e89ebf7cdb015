"""Deduplication of texts, lines and vectors against comparisons of all pairs."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadrangle.llm import embedding_dedup, exact_dedup, near_dedup
from quadrangle.llm.components import connected_components


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def smallest_reachable(ids, linked):
    """For each id the smallest one that chains of links lead to."""
    found = list(ids)
    while True:
        now = [min([found[i], *(found[j] for j in range(len(ids)) if linked[i][j])]) for i in range(len(ids))]
        if now == found:
            return found
        found = now


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (300, 200)]
    got = dict(rows(connected_components(spark.createDataFrame(edges, "x bigint, y bigint"))))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 300: 200}


@pytest.mark.parametrize("block,digest", [(exact_dedup.BLOCK_BYTES, F.xxhash64),
                                          (16, lambda block: F.length(block).cast("bigint"))])
def test_exact_groups(odd_docs, odd_texts, block, digest):
    """Also with a digest under which almost all blocks clash."""
    same = {}
    for i, text in odd_texts:
        same.setdefault(text or "", []).append(i)
    want = [(i, max(same[t or ""]), len(same[t or ""]), i == max(same[t or ""]),
             hashlib.sha256((t or "").encode()).hexdigest()) for i, t in odd_texts]
    assert rows(exact_dedup.exact_groups(odd_docs, block, digest)) == sorted(want, key=str)


def test_exact_duplicates_drop_repeated_rows(odd_docs, odd_texts, no_docs):
    kept = exact_dedup.drop_exact_duplicates(odd_docs.unionByName(odd_docs))
    assert kept.count() == len({t or "" for _, t in odd_texts}) and kept.columns == odd_docs.columns
    assert exact_dedup.drop_exact_duplicates(no_docs).count() == 0


def shingles(text, n):
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


@pytest.mark.parametrize("size,block", [(2, near_dedup.BLOCK_SHINGLES), (5, near_dedup.BLOCK_SHINGLES), (2, 500)])
def test_near_groups(odd_docs, odd_texts, size, block):
    """Also with families cut into blocks."""
    sets = [shingles(t, size) for _, t in odd_texts]
    linked = [[bool(a) and 100 * len(a & b) >= 80 * len(a | b) for b in sets] for a in sets]
    ids = [i for i, _ in odd_texts]
    found = smallest_reachable(ids, linked)
    want = [(i, len(s), c, i == c) for i, s, c in zip(ids, sets, found)]
    assert rows(near_dedup.near_groups(odd_docs, size, block_shingles=block)) == sorted(want, key=str)


@pytest.mark.parametrize("share", [1.0, 0.2])
def test_links_of_a_family(share):
    """Texts at all distances from one another, of which all or a fifth ask for their neighbours."""
    rng, known = random.Random(3), near_dedup._WordHashes()
    base, sets = [str(rng.randrange(1000)) for _ in range(40)], []
    for _ in range(400):
        text = list(base)
        for _ in range(rng.randrange(20)):
            text[rng.randrange(40)] = str(rng.randrange(1000))
        sets.append(near_dedup.shingle_hashes(" ".join(text), 2, known))
    seeds = np.array([rng.random() < share for _ in sets])
    shingle_sets = [set(s.tolist()) for s in sets]
    linked = np.array([[100 * len(a & b) >= 80 * len(a | b) for b in shingle_sets] for a in shingle_sets])
    linked &= seeds[:, None] | seeds | np.eye(400, dtype=bool)
    links = near_dedup.link_members(sets, np.stack([near_dedup.registers(s) for s in sets]), 80, seeds)
    assert 50 < len(links) < linked.sum() / 2 and all(linked[a, b] for a, b in links)
    got = np.eye(400, dtype=bool)
    for a, b in links:
        got[a, b] = got[b, a] = True
    assert smallest_reachable_of(got) == smallest_reachable_of(linked)


def test_short_unlike_texts_are_hardly_compared():
    rng, known = random.Random(4), near_dedup._WordHashes()
    signs = np.stack([near_dedup.registers(near_dedup.shingle_hashes(
        " ".join(str(rng.randrange(20_000)) for _ in range(6)), 2, known)) for _ in range(5000)])
    mates = near_dedup._BandMates(signs)
    assert sum(len(mates.of(k)) for k in range(5000)) < 3 * 5000  # a text with any mate is also its own


def test_near_duplicates_of_odd_rows(spark, no_docs):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "A b c")],
                                 "doc_id bigint, text string")
    assert rows(near_dedup.drop_near_duplicates(docs)) == [(1, "a b c"), (None, "a b c"), (None, "a b c")]
    assert near_dedup.near_groups(no_docs).count() == 0


def test_signature_estimates_similarity():
    rng = np.random.default_rng(3)
    pool = np.unique(rng.integers(0, 1 << 63, 6000, dtype=np.uint64) * np.uint64(2))
    for size in (40, 400, 4000):
        a, b = np.sort(pool[:size]), np.sort(pool[size // 10:size + size // 10])
        same = (near_dedup.registers(a) == near_dedup.registers(b)).mean()
        assert abs((same - near_dedup.COLLISION) / (1 - near_dedup.COLLISION) - 9 / 11) < 0.13


def test_near_duplicates_keep_all_texts_of_an_id(spark):
    rng = random.Random(6)
    base = [" ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(50)) for _ in range(4)]
    texts = [(1, base[0]), (1, base[1]), (1, base[1]), (2, base[1] + " more"), (3, base[2]), (None, base[2]), (4, base[2]), (5, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id bigint, text string, component_id string")
    got = near_dedup.drop_near_duplicates(docs)
    assert rows(got.select("doc_id", "text")) == sorted([(1, base[0]), (1, base[1]), (3, base[2]), (None, base[2]), (5, None)], key=str)


@pytest.mark.parametrize("block", [embedding_dedup.BLOCK_ROWS, 7])
def test_embedding_groups(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    rng = random.Random(2)
    centers = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(8)]
    vectors = [([x + rng.gauss(0, 0.17) for x in rng.choice(centers)], rng.choice([1, 2, None])) for _ in range(150)]
    vectors += [(None, 1), ([], 1), ([0.0] * 12, 1), ([math.nan] * 12, 1), ([None] + [1.0] * 11, 1),
                ([math.inf] + [1.0] * 11, 1), ([1.0, 2.0], 1), ([2.0, 4.0], 1), (centers[0], 1), (centers[0], 1)]
    table = spark.createDataFrame([(i, v, k, "x") for i, (v, k) in enumerate(vectors)],
                                  "vec_id bigint, embedding array<float>, label int, row string")

    def unit(v):
        v = np.array([math.nan if x is None else x for x in v or []], np.float32).astype(float)
        return v / np.linalg.norm(v) if len(v) and np.isfinite(v).all() and v.any() else None
    units = [unit(v) for v, _ in vectors]
    linked = [[i != j and a is not None and b is not None and len(a) == len(b) and k == m and k is not None
               and float(a @ b) >= 0.93 for j, (b, (_, m)) in enumerate(zip(units, vectors))]
              for i, (a, (_, k)) in enumerate(zip(units, vectors))]
    found = smallest_reachable(range(len(vectors)), linked)
    want = [(i, sum(linked[i]), c, i == c) for i, c in enumerate(found)]
    assert sum(w[1] for w in want) > 200
    assert rows(embedding_dedup.embedding_groups(table)) == sorted(want, key=str)
    assert embedding_dedup.embedding_groups(table.limit(0)).count() == 0


def test_lone_pairs_among_similar_vectors(spark):
    """All vectors resemble each other, and a few pairs just enough to link."""
    rng = np.random.default_rng(7)

    def unit(v):
        return v / np.linalg.norm(v, axis=1, keepdims=True)
    ones = unit(rng.normal(0, 1, (5000, 64)) + 1.9)
    near = unit(ones[:300] + 0.36 * unit(rng.normal(0, 1, (300, 64))))
    vectors = np.concatenate([ones, near]).astype("f4")
    own = unit(vectors.astype(float))
    linked = own @ own.T >= 0.93
    n_links = linked.sum(1) - 1
    assert 100 < n_links.sum() < 2000 and np.median(own @ own[0]) > 0.7
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)],
                                  "vec_id bigint, embedding array<float>, label int")
    got = embedding_dedup.embedding_groups(table).orderBy("vec_id").toPandas()
    assert got.n_links.tolist() == n_links.tolist()
    assert got.component_id.tolist() == smallest_reachable_of(linked)


def smallest_reachable_of(linked):
    """The smallest position that chains of links lead to, for a symmetric matrix of links."""
    found = np.arange(len(linked))
    while True:
        now = np.where(linked, found, len(found)).min(1)
        if (now == found).all():
            return found.tolist()
        found = now
