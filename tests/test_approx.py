"""Approximate queries checked against exact answers computed independently with DuckDB."""

from __future__ import annotations

import math

from oracle import duck

from ordermart.plans import analytics


def test_top_suppliers_bounds(spark, sf001):
    got = {r["l_suppkey"]: r for r in analytics.approx_top_suppliers(spark, sf001).collect()}
    counts = dict(duck(sf001).execute("SELECT l_suppkey, count(*) FROM order_lines GROUP BY 1").fetchall())
    total = sum(counts.values())
    for key, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert key in got
        if share < 0.009:
            assert key not in got
    for key, r in got.items():
        assert abs(r["lines_estimate"] - counts[key]) <= 0.001 * total
        assert abs(r["share_estimate"] - r["lines_estimate"] / total) < 1e-12


def _allowed_scores(p: float) -> set[int]:
    def score(x):
        for s, b in enumerate((0.2, 0.4, 0.6, 0.8), start=1):
            if x <= b:
                return s
        return 5

    lo, hi = max(0.0, p - 0.01), min(1.0, p + 0.01)
    allowed = {score(lo), score(hi)}
    for b in (0.2, 0.4, 0.6, 0.8):
        if lo <= b <= hi:
            allowed |= {score(b), score(b + 1e-12)}
    return allowed


def _segment(score: int) -> str:
    for bound, name in ((13, "Champions"), (10, "Loyal Customers"), (7, "Potential Loyalists"), (5, "At Risk")):
        if score >= bound:
            return name
    return "Lost"
