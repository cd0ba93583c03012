"""Exact rounding of ratios and means, and the scalar rules, against Python's decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from ordermart.functions.expressions import (
    count_rate,
    customer_tier,
    line_amounts,
    quintile_score,
    ratio,
    rfm_segment,
)


def exact(num: Decimal, den: Decimal, places: int) -> Decimal | None:
    if den == 0:
        return None
    # Enough digits to make the rounding exact for these magnitudes.
    with localcontext() as ctx:
        ctx.prec = 80
        q = abs(num) / abs(den)
        r = q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return -r if (num < 0) != (den < 0) and r != 0 else r


def test_ratio_rounds_once_and_exactly(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        num = Decimal(rng.randint(-10**10, 10**10)).scaleb(-2)
        den = Decimal(rng.choice([0, rng.randint(1, 10**4), rng.randint(1, 10**11)])).scaleb(-2) * rng.choice([1, -1])
        rows.append((num, den))
    # Ties exactly on the half, where a second rounding would go wrong.
    rows += [(Decimal("1.25"), Decimal("100.00")), (Decimal("-0.05"), Decimal("1000.00")), (Decimal("82494055.32"), Decimal("685650857.20"))]
    df = spark.createDataFrame(rows, "num decimal(22,2), den decimal(22,2)")
    out = df.select("num", "den", *[ratio(F.col("num"), F.col("den"), p, precision=30).alias(f"r{p}") for p in (1, 2, 4, 6)]).collect()
    for r in out:
        for p in (1, 2, 4, 6):
            assert r[f"r{p}"] == exact(r["num"], r["den"], p), (r["num"], r["den"], p)


def test_count_rate_is_zero_without_denominator(spark):
    df = spark.createDataFrame([(1, 3), (2, 0), (None, 4), (5, None), (1, 8), (0, 7)], "a long, b long")
    got = [r[0] for r in df.select(count_rate("a", "b")).collect()]
    assert got == [Decimal("0.3333"), Decimal("0"), None, Decimal("0"), Decimal("0.1250"), Decimal("0")]


def test_line_amounts_round_each_from_unrounded_net(spark):
    # 0.285 net rounds to 0.29 half away from zero; tax applies to the unrounded net.
    df = spark.createDataFrame(
        [(Decimal("0.30"), Decimal("0.05"), Decimal("0.10")), (Decimal("10.00"), Decimal("1.50"), Decimal("0.00")), (None, Decimal("0.1"), Decimal("0.1"))],
        "g decimal(12,2), d decimal(12,2), t decimal(12,2)",
    )
    net, taxed = line_amounts("g", "d", "t")
    got = [tuple(r) for r in df.select(net, taxed).collect()]
    assert got == [(Decimal("0.29"), Decimal("0.31")), (Decimal("-5.00"), Decimal("-5.00")), (None, None)]


def test_tiers_quintiles_and_segments(spark):
    df = spark.createDataFrame(
        [(Decimal("1000000.00"), 0.2, 15), (Decimal("999999.99"), 0.2000001, 13), (Decimal("100000.00"), 0.8, 12),
         (None, 0.0, 5), (Decimal("-3.00"), 1.0, 4)],
        "rev decimal(22,2), p double, s int",
    )
    got = [tuple(r) for r in df.select(customer_tier("rev"), quintile_score("p"), rfm_segment("s")).collect()]
    assert got == [
        ("Platinum", 1, "Champions"),
        ("Gold", 2, "Champions"),
        ("Silver", 4, "Loyal Customers"),
        ("Bronze", 1, "At Risk"),
        ("Bronze", 5, "Lost"),
    ]
