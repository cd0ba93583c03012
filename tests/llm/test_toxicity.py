"""Toxic passages: the segment scan against its definition, and scores of texts held out from learning."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm.toxicity import label_sample, learn_toxicity, maximal_segments, with_toxicity

# Made-up words that stand for insults in the tests.
INSULTS = ["grumbok", "zwelfing", "snorvel"]


def segments_by_definition(scores: list[float], start: int = 0) -> list[tuple[int, int, float]]:
    """The highest sum, shortest first, and the same for what is left and right of it."""
    best = max(((sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    a, b = -best[2], -best[2] - best[1]
    return [*segments_by_definition(scores[:a], start), (start + a, start + b, best[0]), *segments_by_definition(scores[b:], start + b)]


def test_maximal_segments():
    rng = random.Random(2)
    for size in [0, 1, 2, 3, *[rng.randint(4, 25) for _ in range(150)]]:
        # Random fractions keep sums apart, so the definition has one answer.
        scores = [rng.choice([-1, -1, 1]) * (rng.randint(1, 40) + rng.random()) for _ in range(size)]
        got = maximal_segments(np.array(scores, float))
        want = segments_by_definition(scores)
        assert [s[:2] for s in got] == [s[:2] for s in want]
        assert np.allclose([s[2] for s in got], [s[2] for s in want])


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str, int]]:
    rng = random.Random(4)
    plain = ["".join(rng.choice(["ba", "né", "ti", "or", "lu"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    rows = []
    for k in range(900):
        said = rng.choices(plain, k=rng.randint(5, 300))
        toxic = k % 9 == 0
        for _ in range(rng.randint(3, 8) if toxic else 0):
            said.insert(rng.randrange(len(said)), rng.choice(INSULTS) + rng.choice(["", "s", "!"]))
        rows.append((k, " ".join(said), int(toxic)))
    return rows


def test_held_out_texts(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int").withColumn("toxicity", F.lit("clash"))
    model = learn_toxicity(docs.where("doc_id % 4 > 0"))
    found = with_toxicity(docs.where("doc_id % 4 = 0"), model).collect()
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in found) >= 0.98 * len(found)
    said = [r.text[p.start : p.end] for r in found for p in r.toxic_passages if r.toxic]
    assert said and all(any(word in passage for word in INSULTS) for passage in said)


def test_odd_texts(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    odd = [(None, None, 1), (1, None, None), (2, "", 0), (3, " \n", 5), (4, "--- ...", 0), (5, "né " * 200_000, 0), (6, "x" * 300_000, 1), (7, f"{INSULTS[0]} " * 3, None)]
    odd = spark.createDataFrame([*odd, odd[2]], docs.schema)
    model = learn_toxicity(docs.union(odd))
    found = with_toxicity(odd, model).collect()
    assert len(found) == 9 and all(0 <= r.toxicity <= 1 for r in found)
    assert len({r.toxicity for r in found if not (r.text or "").strip(" \n-.")}) == 1
    assert {r.toxicity for r in with_toxicity(odd, learn_toxicity(docs.where("toxic = 0"))).collect()} == {0.0}
    assert with_toxicity(docs.limit(0), learn_toxicity(docs.limit(0))).count() == 0


def test_label_sample(spark):
    labels = spark.range(3000).selectExpr("id as doc_id", "cast(if(id % 10 = 0, 1, 0) as int) as toxic")
    odd = spark.createDataFrame([(None, 1), (1, 1), (5000, None), (5001, 7)], "doc_id long, toxic int")
    assert {tuple(r) for r in label_sample(labels.union(odd)).collect()} == {(k, int(k % 10 == 0 or k == 1)) for k in range(3000)}
    few = label_sample(labels, most=400).groupBy("toxic").count().collect()
    assert {r.toxic: r["count"] for r in few}[1] == 300 and 250 < {r.toxic: r["count"] for r in few}[0] < 550
