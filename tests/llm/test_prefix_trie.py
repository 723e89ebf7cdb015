"""The trie of conversation openings against one built node by node."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from quadrangle.llm import prefix_trie as trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string, path string"


def grown(convs):
    """Every node of the trie, from the sequences of turns."""
    members, children, out = defaultdict(list), defaultdict(set), []
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))

    def visit(node):
        saved, leaves = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0), int(not children[node])
        for child in children[node]:
            below = visit(child)
            saved, leaves = saved + below[0], leaves + below[1]
        ends = ",".join(map(str, sorted(c for c in members[node] if len(convs[c]) == len(node))))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return saved, leaves

    if convs:
        visit(())
    return sorted(out, key=str)


def nodes(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def rows_at_once(spark):
    """Sets how many paths a block holds, for one test."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    yield lambda n: spark.conf.set(name, n)
    spark.conf.set(name, before)


@pytest.mark.parametrize("block", [1, 3, 10_000])
def test_nodes(spark, rows_at_once, block, monkeypatch):
    """Also with blocks so small that most nodes reach over several; a third of the conversations are equal."""
    rows_at_once(block)
    monkeypatch.setattr(trie, "END_IDS", 4)
    rng = random.Random(block)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "é中", "made-up answer"]))
    convs = {c: [turn() for _ in range(rng.choice([0, 1, 2, 3, 3, 4]))] for c in rng.sample(range(-50, 900), 90)}
    hot = [turn() for _ in range(2)]
    convs |= {c: hot for c in range(1000, 1045)} | {2000: [("user", "x")] * 300, 2001: [("user", "x")] * 290}
    rows = [(c, i, r, t, "d", "p") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id bigint")
    assert nodes(trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids)) == grown(convs)


def test_nulls_and_repeats(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (2, 5, "user", "first"),
            (None, 1, "user", "nobody's"), (3, 1, "use", "rfirst")]
    df = spark.createDataFrame([(*r, "d", "p") for r in rows], TURNS)
    want = {1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first")], 3: [("use", "rfirst")]}
    assert nodes(trie.prefix_trie(df)) == grown(want)
    assert trie.prefix_trie(df.limit(0)).count() == 0


def test_extents():
    lcp = np.array([0, 2, 1, 3, 3, 0, 5])
    left, right = trie.extents(trie.minima(lcp), np.array([3, 3, 4, 6, 0, 2]), np.array([1, 3, 2, 6, 0, 1]))
    assert left.tolist() == [0, 2, 2, 6, 0, 0] and right.tolist() == [4, 4, 4, 6, 6, 4]
