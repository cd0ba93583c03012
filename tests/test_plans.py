"""Plan properties that must hold at any scale: no cartesian or nested-loop joins, no Python evaluation,
and no single-partition exchange over data that grows with the input."""

from __future__ import annotations

import pytest

from ordermart.plans import marts, reports
from ordermart.plans.models import Models

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BUILDERS = {
    "orders_enriched": lambda m: m.orders_enriched,
    "lineitems_enriched": lambda m: m.lineitems_enriched,
    "mart_orders": lambda m: m.mart_orders,
    "mart_customers": lambda m: m.mart_customers,
    "mart_revenue_by_month": lambda m: m.mart_revenue_by_month,
    "revenue_growth": lambda m: reports.revenue_growth(m.mart_revenue_by_month),
    "cohort_retention": lambda m: reports.cohort_retention(m.staged.orders),
    "first_vs_repeat_revenue": lambda m: reports.first_vs_repeat_revenue(m.staged.orders),
    "reorder_intervals": lambda m: reports.reorder_intervals(m.staged.orders),
    "supplier_performance": lambda m: reports.supplier_performance(m.lineitems_enriched),
}


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_no_forbidden_operators_and_no_global_exchange(spark, sf001, name):
    plan = plan_of(BUILDERS[name](Models(spark, sf001)))
    for op in FORBIDDEN:
        assert op not in plan, op
    assert "SinglePartition" not in plan


def test_ranked_outputs_use_only_bounded_global_steps(spark, sf001):
    m = Models(spark, sf001)
    # The only global steps are over per-bucket offset tables, whose rows are buckets, and merges of the cut
    # values.  RFM has both for three measures; its plan shows them for each of four cuts, but runs them once.
    for df, ranked in (
        (marts.mart_customers_rfm(m.mart_customers, "2025-06-30"), 3 * 4 * 2),
        (reports.revenue_concentration(m.mart_customers), 1),
    ):
        plan = plan_of(df)
        for op in FORBIDDEN:
            assert op not in plan, op
        assert plan.count("SinglePartition") == ranked
