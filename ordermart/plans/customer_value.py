"""Forecast of each customer's order revenue over the coming year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.expressions import as_date, days_between
from ordermart.operators.learning import fit_amounts
from ordermart.sources.io import read_source

YEAR = 365
#: How many days before the forecast the model looks at past years, each as if it were the coming one.
LOOKBACKS = (YEAR, YEAR + 182, 2 * YEAR)
FEATURES = ("orders", "orders_1y", "recency_days")


def _latest_orders(loads: DataFrame) -> DataFrame:
    """(cutoff, customer_id, order_date, price) from the newest load of each order known at each cutoff."""
    newest = loads.groupBy("cutoff", "o_orderkey").agg(F.max_by(F.struct("o_custkey", "o_orderdate", "o_totalprice"), "loaded_at").alias("o"))
    price = F.coalesce(F.col("o.o_totalprice").cast("decimal(22,2)"), F.lit(0).cast("decimal(22,2)"))
    return newest.select("cutoff", F.col("o.o_custkey").alias("customer_id"), F.col("o.o_orderdate").alias("order_date"), price.alias("price"))


def _revenue_after(orders: DataFrame) -> DataFrame:
    """Revenue in the year from each cutoff."""
    due = days_between("cutoff", "order_date").between(0, YEAR - 1)
    return orders.where(due).groupBy("cutoff", "customer_id").agg(F.sum("price").alias("revenue_after"))


def histories(headers: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Per cutoff and customer with an order dated and loaded before it: what was known of them then."""
    moments = F.explode(F.array(*[F.lit(c) for c in cutoffs])).alias("cutoff")
    known = headers.select("*", moments).where("loaded_at < cutoff and o_orderdate < cutoff")
    customers = known.where("o_custkey is not null").select("cutoff", F.col("o_custkey").alias("customer_id")).distinct()
    age, price = days_between("order_date", "cutoff"), F.col("price").cast("double")
    history = _latest_orders(known).groupBy("cutoff", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(age <= YEAR).alias("orders_1y"),
        F.sum(F.when(age <= YEAR, price)).alias("revenue_1y"),
        F.min(age).alias("recency_days"),
    )
    return customers.join(history, ["cutoff", "customer_id"], "left").fillna(0)


def customer_value_forecast(spark: SparkSession, location: str, cutoff: dt.date | str = dt.date(2024, 7, 1)) -> DataFrame:
    """Expected and actual revenue of each known customer in the 365 days from ``cutoff``.

    The model learns from past years that had ended by the cutoff, with what was known when each began, and uses
    nothing that was loaded later.  It shares out what these customers spent in the year before the cutoff: in
    past years, that came within a sixth of what they spent next.
    """
    cutoff = as_date(cutoff)
    headers = read_source(spark, location, "order_headers").select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice", "loaded_at")
    past = [cutoff - dt.timedelta(days=days) for days in LOOKBACKS]
    known = headers.where(F.col("loaded_at") < F.lit(cutoff))
    moments = F.explode(F.array(*[F.lit(c) for c in past])).alias("cutoff")
    examples = histories(known, past).join(_revenue_after(_latest_orders(known.select("*", moments))), ["cutoff", "customer_id"], "left")
    examples = examples.withColumn("revenue_after", F.coalesce("revenue_after", F.lit(0)))
    forecast = fit_amounts(examples, list(FEATURES), "revenue_after", histories(known, [cutoff]), "revenue_1y", "predicted_revenue")
    actual = _revenue_after(_latest_orders(headers.withColumn("cutoff", F.lit(cutoff)))).drop("cutoff")
    return forecast.join(actual, "customer_id", "left").select(
        "customer_id", "predicted_revenue", F.coalesce(F.col("revenue_after"), F.lit(0)).cast("decimal(22,2)").alias("actual_revenue")
    )
