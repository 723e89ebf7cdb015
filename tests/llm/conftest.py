"""Documents for the corpus tests, all made up here."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id bigint, text string, lang string, part string, row string"


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int, str | None]]:
    """Copies, near copies, NULLs, blanks, one very long text, and repeated rows."""
    rng = random.Random(5)
    base = words(rng, 120)
    texts = [None, "", " \n\t ", "one", "One", "one two", "ONE  two", "é è 中文 ²3", "x" * 30_000,
             " ".join(words(rng, 9_000)), " ".join(base), " ".join(base)]
    for k in range(30):  # near copies, of which some are further than others
        copy = list(base)
        for _ in range(k % 8):
            copy[rng.randrange(len(copy))] = "changed%d" % rng.randrange(50)
        texts.append(" ".join(copy))
    texts += [" ".join(words(rng, 40)) + "\nshared line of six common words\n" + " ".join(words(rng, 5))
              for _ in range(15)]
    return list(enumerate(texts, start=3))


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "p", "r") for i, t in odd_texts], DOCS).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
