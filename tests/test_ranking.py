"""Distributed percent rank and running totals equal the single-partition window functions."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart.operators.ranking import global_running_totals, with_percent_rank


def _data(spark, n=3000, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # Heavy ties: a third of the rows share one value; some NULLs.
        v = None if rng.random() < 0.02 else (7 if rng.random() < 0.33 else rng.randint(-50, 400))
        rows.append((i, v, Decimal(rng.randint(1, 10**6)).scaleb(-2)))
    return spark.createDataFrame(rows, "id long, v long, amount decimal(22,2)")


def test_percent_rank_matches_builtin(spark):
    df = _data(spark)
    for descending in (False, True):
        ours = with_percent_rank(df, "v", "p", descending=descending, buckets=6)
        order = F.col("v").desc_nulls_first() if descending else F.col("v").asc_nulls_first()
        builtin = df.withColumn("p", F.percent_rank().over(Window.orderBy(order)))
        got = {r["id"]: r["p"] for r in ours.collect()}
        want = {r["id"]: r["p"] for r in builtin.collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_percent_rank_of_one_row_is_zero(spark):
    df = spark.createDataFrame([(1, 5)], "id long, v long")
    assert with_percent_rank(df, "v", "p").first()["p"] == 0.0


def test_running_totals_match_builtin(spark):
    df = _data(spark).where(F.col("v").isNotNull())
    ours = global_running_totals(df, order=[("v", True), ("id", False)], value="amount", buckets=5)
    w = Window.orderBy(F.col("v").desc(), F.col("id").asc())
    builtin = df.select(
        "id",
        F.row_number().over(w).alias("position"),
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_total"),
    )
    got = {r["id"]: (r["position"], r["running_total"]) for r in ours.collect()}
    want = {r["id"]: (r["position"], r["running_total"]) for r in builtin.collect()}
    assert got == want
    total = df.agg(F.sum("amount")).first()[0]
    assert {r["grand_total"] for r in ours.select("grand_total").distinct().collect()} == {total}


def test_rfm_plan_has_no_single_partition_exchange_over_customers(spark, sf001):
    from ordermart.plans.models import Models

    plan = Models(spark, sf001).mart_customers_rfm()._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
