"""How monthly revenue moved after its month was closed.

Every load of an order says what was known from then until its next load.  One pass over the loads of each order
therefore shows both what a month held when it closed and what it holds now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.expressions import month_start
from ordermart.sources.io import read_source


def restated_months(order_headers: DataFrame, close_days: int = 5) -> DataFrame:
    """Orders and revenue of each month as known at its close and now, and the orders that came too late for it.

    A month closes at midnight, ``close_days`` days after the first of the next month.  An order counts in the
    month of its date in the load that is known at the time.  Repeated loads don't matter.
    """
    loads = order_headers.select("o_orderkey", "o_orderdate", "loaded_at", F.coalesce("o_totalprice", F.lit(0).cast("decimal(12,2)")).alias("price"))
    # Dealt out by order once, for both the repeats and the order of loads.
    loads = loads.repartition("o_orderkey").dropDuplicates(["o_orderkey", "loaded_at"])
    order = Window.partitionBy("o_orderkey")
    month = month_start("o_orderdate")
    close = F.date_add(F.add_months(month, 1), close_days).cast("timestamp_ntz")
    loads = loads.select(
        month.alias("order_month"),
        "price",
        (F.min("loaded_at").over(order) >= close).alias("late"),
        F.lead("loaded_at").over(order.orderBy("loaded_at")).alias("next_load"),
        F.col("loaded_at"),
        close.alias("close"),
    )
    current = F.col("next_load").isNull()
    closed = (F.col("loaded_at") < F.col("close")) & (current | (F.col("next_load") >= F.col("close")))
    none = F.lit(0).cast("decimal(22,2)")
    months = loads.where(current | closed).groupBy("order_month").agg(
        F.count_if(closed).alias("closed_orders"),
        F.coalesce(F.sum(F.when(closed, F.col("price"))), none).alias("closed_revenue"),
        F.count_if(current).alias("current_orders"),
        F.coalesce(F.sum(F.when(current, F.col("price"))), none).alias("current_revenue"),
        F.count_if(current & F.col("late")).alias("late_orders"),
    )
    change = (F.col("current_revenue") - F.col("closed_revenue")).cast("decimal(22,2)")
    share = F.when(F.col("closed_revenue") != 0, change.cast("double") / F.col("closed_revenue").cast("double"))
    return months.withColumn("revenue_change", change).withColumn("change_share", share)


def revenue_restatement(spark: SparkSession, location: str, close_days: int = 5) -> DataFrame:
    return restated_months(read_source(spark, location, "order_headers"), close_days)
