"""Hard negatives against a plain search with Python's own integers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm.negatives import ResidueProducts, hard_negatives

VECTORS = "vec_id long, embedding array<float>, label string"


@pytest.mark.parametrize(("size", "largest"), [(1, 1), (3, 7), (64, 256), (64, 1_000_000), (5000, 300), (0, 5)])
def test_products_are_exact(size, largest):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-largest, largest + 1, (n, size)) for n in (7, 9))
    a[0], b[0], b[1] = largest, largest, -largest
    products = ResidueProducts(size, largest)
    got = products.product(products.residues(a), products.residues(b))
    assert (got == a.astype(object) @ b.T.astype(object)).all() if size else not got.any()


def test_products_refuse_what_may_overflow():
    with pytest.raises(ValueError, match="64 bits"):
        ResidueProducts(4, 1 << 31)


def brute_force(rows, positives=5, negatives=3):
    found = set()
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    for anchor, vector, label in whole:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, other) for i, v, other in whole if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 50 * -minus <= 100 * -s[0] <= 95 * -minus]
            found |= {(anchor, positive, k + 1, i, -minus, -s) for k, (s, i, _) in enumerate(inside[:negatives])}
    return found


def test_hard_negatives(spark):
    """Few distinct vectors make many ties; label a holds most rows."""
    rng = np.random.default_rng(1)
    some = (rng.integers(-3, 9, (12, 4)) / 8).astype(np.float32).tolist()
    rows = [(k, some[rng.integers(12)], "aaaab c"[rng.integers(7)]) for k in range(300)]
    rows += [(1000, [0.5], "b"), (1001, [], "b"), (1005, [0.0, 0.0, 0.0, 0.0], "alone")]
    odd = [(None, some[0], "a"), (2000, None, "a"), (2005, some[0], None), (2010, [1.0, None, 1.0, 1.0], "a"), (2015, [1.0, float("nan")], "a"), (2020, [float("inf")], "b")]
    vectors = spark.createDataFrame([*rows, *odd, rows[0], rows[7]], VECTORS).withColumn("rank", F.lit("clash"))
    got = hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()
    want = brute_force(rows)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


def test_few_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0], "a"), (1, [1.0], "a"), (2, [0.75], "b")], VECTORS)
    assert [tuple(r) for r in hard_negatives(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 49152)]
    assert hard_negatives(vectors, F.lit(False)).count() == 0
    assert hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0
