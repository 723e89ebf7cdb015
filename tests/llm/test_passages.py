"""Benchmark passages in documents, against a search of every window in every text."""

from __future__ import annotations

import random
import re

import pytest

from quadrangle.llm.decontamination import Passages, find_passages, remove_passages

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 5))) for _ in range(n)]


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text, items, window):
    """Number of words, positions in passages, and ids of the items found, window by window."""
    doc, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        own = plain_words(passage)
        size = min(window, len(own))
        for i in range(len(own) - size + 1) if own else []:
            at = [j for j in range(len(doc) - size + 1) if doc[j:j + size] == own[i:i + size]]
            hit.update(j + k for j in at for k in range(size))
            if at and item is not None:
                found.add(str(item))
    return len(doc), hit, sorted(found)


@pytest.fixture(scope="module")
def leaky(spark):
    """Made-up items and documents: short items, repeated ids and passages, no id, no text."""
    rng = random.Random(3)
    passages = [words(rng, n) for n in (14, 6, 30, 10, 11, 3)]
    items = [(i, " ".join(p)) for i, p in enumerate(passages)]
    items += [(1, " ".join(passages[3])), (77, " ".join(passages[2][5:25])), (None, " ".join(words(rng, 12))), (8, None),
              (9, "?!"), items[0], items[0]]
    texts = [None, "", "?! -", "É" * 20, " ".join(words(rng, 9000) + passages[2] + passages[2])]
    for k in range(40):
        own, passage = words(rng, rng.randint(0, 30)), rng.choice(items)[1] or ""
        cut = passage.split()[k % 4:]
        texts.append(", ".join(own) + " " + "\n".join(cut).upper() + " " + " ".join(own[:k % 3]))
    docs = [(i % 43, t, "x", "y") for i, t in enumerate(texts)]
    return (docs, items, spark.createDataFrame(docs, "doc_id bigint, text string, n_words string, items string"),
            spark.createDataFrame(items, "item_id bigint, text string"))


@pytest.mark.parametrize("window,part_words", [(10, 10_000), (4, 10_000), (10, 40)])
def test_every_passage_is_found(leaky, window, part_words):
    docs, items, frame, benchmark = leaky
    got = sorted((r["doc"]["doc_id"], r["doc"]["text"] or "", r["n_words"],
                  [i for s in r["spans"] for i in range(s["first"], s["end"])], r["items"])
                 for r in find_passages(frame, benchmark, window, part_words).collect())
    want = []
    for doc_id, text, *_ in docs:
        n, hit, found = searched(text, items, window)
        want.append((doc_id, text or "", n, sorted(hit), found))
    assert got == sorted(want)


def test_removed_passages(leaky, spark):
    docs, items, frame, benchmark = leaky
    kept = remove_passages(frame, benchmark, most=0.5)
    assert kept.columns == frame.columns
    texts = [(r["doc_id"], r["text"]) for r in kept.collect()]
    want = []
    for doc_id, text, *_ in docs:
        n, hit, _ = searched(text, items, 10)
        if len(hit) <= n / 2:
            want.append((doc_id, [w for i, w in enumerate(plain_words(text)) if i not in hit]))
    assert sorted((i, plain_words(t)) for i, t in texts) == sorted(want)
    clean = [t for _, t, *_ in docs if t and not searched(t, items, 10)[1]]
    assert set(clean) <= {t for _, t in texts}  # texts without passages stay as they were


def test_empty_tables(leaky, spark):
    _, _, frame, benchmark = leaky
    assert find_passages(frame.limit(0), benchmark).count() == 0
    assert find_passages(frame, benchmark.limit(0)).where("size(spans) > 0 OR size(items) > 0").count() == 0


def test_unlike_windows_with_one_hash():
    """With a factor of 1 all orders of the same words share a hash, so another factor is taken."""
    class Weak(Passages):
        def _indexed(self, rows, items):
            if not hasattr(self, "tried"):
                self.tried, self.factor = True, self.factor * 0 + 1
            return super()._indexed(rows, items)

    found = Weak([("a", b"x y"), ("b", b"y x")], 2)
    assert found.find(found.numbered(b"q y x"))[1] == {"b"}
