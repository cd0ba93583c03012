"""Small documents made up for the tests: copies, near copies, shared lines and passages, and odd rows."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(["the", "on", "ti", "er", "Ou", "né"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    rng = random.Random(5)
    line, passage = " ".join(words(rng, 12)), " ".join(words(rng, 60))
    base = words(rng, 200)
    texts = [" ".join(words(rng, rng.randint(1, 300))) for _ in range(60)]
    texts += [f"{' '.join(words(rng, 30))}\n  {line.upper() if k % 2 and line.isascii() else line}\t\n{' '.join(words(rng, 30))}" for k in range(9)]
    texts += [f"{' '.join(words(rng, 40))} {passage}\n\n{' '.join(words(rng, 20))}" for _ in range(4)]
    for _ in range(8):
        own = list(base)
        own[rng.randrange(200)] = "edit"
        texts.append(" ".join(own))
    texts += [" ".join(base)] * 3 + ["", None, " \t\n", "one", "one two three", "one two  three", "a b " * 120, "12 34 -- 56", "x" * 5000, "é" * 45 + "\n" + "é" * 45]
    found = [(k, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", None]), len(t or "")) for k, t in enumerate(texts)]
    return [*found, found[3], (None, "a row without an id", None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(4).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
