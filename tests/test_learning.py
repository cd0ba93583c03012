"""Scoring models reach their held-out bars; clusters are a k-means fixed point; forecasts beat a seasonal naive."""

from __future__ import annotations

import math

import numpy as np
import pytest
from oracle import data_dir
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from ordermart.plans import analytics
from ordermart.plans.models import Models


def held_out_auc(df, key: str, prob: str) -> float:
    held = df.where(F.pmod(F.col(key), F.lit(5)) == 0).withColumn("label", F.col("label").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol=prob, labelCol="label").evaluate(held)


def test_late_delivery_risk(spark, sf001):
    scored = analytics.late_delivery_risk(spark, sf001)
    assert held_out_auc(scored, "l_orderkey", "late_probability") >= 0.90
    assert scored.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    assert scored.groupBy("l_orderkey", "l_linenumber", "loaded_at").count().where("count > 1").count() == 0
    raw = spark.read.parquet(f"{sf001}/order_lines.parquet").where("l_receiptdate IS NOT NULL AND l_commitdate IS NOT NULL")
    assert scored.count() == raw.dropDuplicates(["l_orderkey", "l_linenumber", "loaded_at"]).count()


def test_return_risk(spark, sf001):
    scored = analytics.return_risk(spark, sf001)
    assert held_out_auc(scored, "l_orderkey", "return_probability") >= 0.60
    raw = spark.read.parquet(f"{sf001}/order_lines.parquet").where(F.col("l_returnflag").isin("R", "A"))
    assert scored.count() == raw.dropDuplicates(["l_orderkey", "l_linenumber", "loaded_at"]).count()
    assert scored.where("label = 1").count() == raw.where("l_returnflag = 'R'").dropDuplicates(
        ["l_orderkey", "l_linenumber", "loaded_at"]
    ).count()


@pytest.mark.parametrize("job", [analytics.return_risk, analytics.late_delivery_risk])
def test_line_models_join_their_features_once(spark, sf0001, job):
    """Scoring reads the stored features, not the source tables again."""
    files = job(spark, sf0001).inputFiles()
    assert files and all("/features/" in f for f in files)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_churn_propensity(spark, scale):
    scored = analytics.churn_propensity(spark, data_dir(scale))
    assert held_out_auc(scored, "customer_id", "churn_probability") >= 0.70
    assert scored.groupBy("customer_id").count().where("count > 1").count() == 0


def test_churn_labels(spark, sf001):
    scored = {r["customer_id"]: r["label"] for r in analytics.churn_propensity(spark, sf001).collect()}
    orders = spark.read.parquet(f"{sf001}/order_headers.parquet").where("o_custkey IS NOT NULL")
    before = {r[0] for r in orders.where("o_orderdate < DATE'2025-01-01'").select("o_custkey").distinct().collect()}
    after = {
        r[0]
        for r in orders.where("o_orderdate >= DATE'2025-01-01' AND o_orderdate <= DATE'2025-07-01'")
        .select("o_custkey")
        .distinct()
        .collect()
    }
    assert set(scored) == before
    assert all(scored[c] == (0 if c in after else 1) for c in before)


def test_kmeans_is_a_fixed_point(spark, sf001):
    k = 5
    rows = analytics.customer_kmeans(spark, sf001, k=k).collect()
    assert len({r["customer_id"] for r in rows}) == len(rows) == Models(spark, sf001).mart_customers.count()
    x = np.array(
        [[math.log1p(max(float(r[c]), 0.0)) for c in ("days_since_last_order", "total_orders", "lifetime_revenue")] for r in rows]
    )
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array([r["cluster"] for r in rows])
    assert set(labels) == set(range(k))
    centers = np.array([x[labels == c].mean(axis=0) for c in range(k)])
    nearest = np.argmin(((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() >= 0.98


def test_kmeans_of_customers_too_many_to_broadcast(spark, sf0001):
    """Then the mart comes out of sort-merge joins."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        assert analytics.customer_kmeans(spark, sf0001).count() == Models(spark, sf0001).mart_customers.count()
    finally:
        spark.conf.set(setting, before)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_backtest_beats_seasonal_naive(spark, scale):
    monthly = Models(spark, data_dir(scale)).mart_revenue_by_month
    rows = monthly.groupBy("region_name", "market_segment", "order_month").agg(
        F.sum("gross_revenue").cast("double").alias("y")
    ).collect()
    series: dict = {}
    for r in rows:
        series.setdefault((r[0], r[1]), {})[r[2]] = r[3]
    months = sorted({r[2] for r in rows})
    cut = months[-3]
    forecast = analytics.forecast_revenue(monthly.where(F.col("order_month") < F.lit(cut)), 3).collect()
    ours = naive = total = 0.0
    for f in forecast:
        history = series[(f["region_name"], f["market_segment"])]
        actual = history.get(f["forecast_month"], 0.0)
        last_year = f["forecast_month"].replace(year=f["forecast_month"].year - 1)
        ours += abs(float(f["forecast_revenue"]) - actual)
        naive += abs(history.get(last_year, 0.0) - actual)
        total += actual
    assert ours < naive
