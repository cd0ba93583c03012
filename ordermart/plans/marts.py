"""The four marts: orders, customers, RFM scores and monthly revenue."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.expressions import (
    QUINTILE_BOUNDS,
    as_date,
    calendar_buckets,
    customer_tier,
    days_between,
    int_mean,
    mean,
    month_start,
    rfm_segment,
    round_div,
)
from ordermart.operators.aggregates import conditional_counts, distinct_counts, ratio_of_sums
from ordermart.operators.ranking import bucket_bounds_for, rank_score

MART_ORDERS_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_name",
    "market_segment",
    "nation_name",
    "region_name",
    "order_date",
    "order_month",
    "order_quarter",
    "order_year",
    "order_status",
    "order_priority",
    "order_total_price",
    "total_gross_amount",
    "total_net_amount",
    "total_net_amount_with_tax",
    "line_item_count",
    "returned_line_count",
    "late_delivery_count",
    "return_rate",
    "days_to_first_shipment",
    "first_ship_date",
    "last_ship_date",
    "customer_account_balance",
)

CUSTOMER_ATTRIBUTES = (
    "customer_id",
    "customer_name",
    "market_segment",
    "nation_name",
    "region_name",
    "customer_account_balance",
)


def mart_orders(orders_enriched: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One row per enriched order row, plus month, quarter and year of the order date; ``also`` names more columns to keep."""
    month, quarter, year = calendar_buckets("order_date")
    buckets = {"order_month": month, "order_quarter": quarter, "order_year": year}
    return orders_enriched.select(*[buckets[c].alias(c) if c in buckets else F.col(c) for c in (*MART_ORDERS_COLUMNS, *also)])


def mart_customers(orders_enriched: DataFrame) -> DataFrame:
    """Lifetime measures per customer with at least one order, and a revenue tier.

    Customer attributes depend only on ``customer_id`` (repeated account rows
    are copies), so they are grouping keys; this keeps a hash aggregate with a
    map-side combine, which absorbs a customer holding a large share of orders.
    """
    agg = (
        orders_enriched.where(F.col("customer_id").isNotNull())
        .groupBy(*CUSTOMER_ATTRIBUTES)
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("order_total_price").alias("lifetime_revenue"),
            mean("order_total_price", 6).alias("avg_order_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("line_item_count").alias("total_line_items"),
            F.sum("returned_line_count").alias("total_returned_lines"),
            F.sum("late_delivery_count").alias("total_late_deliveries"),
            mean("return_rate", 4, 10).alias("avg_return_rate"),
            int_mean("days_to_first_shipment", 1).alias("avg_days_to_shipment"),
            *conditional_counts(
                {"open_orders": F.col("order_status") == "O", "fulfilled_orders": F.col("order_status") == "F"}
            ),
        )
    )
    return agg.select(
        *CUSTOMER_ATTRIBUTES,
        "total_orders",
        "lifetime_revenue",
        "avg_order_value",
        "first_order_date",
        "last_order_date",
        days_between("first_order_date", "last_order_date").alias("customer_tenure_days"),
        "total_line_items",
        "total_returned_lines",
        "total_late_deliveries",
        "avg_return_rate",
        "avg_days_to_shipment",
        "open_orders",
        "fulfilled_orders",
        customer_tier("lifetime_revenue").alias("customer_tier"),
    )


RFM_COLUMNS = (
    "customer_id",
    "customer_name",
    "market_segment",
    "nation_name",
    "region_name",
    "customer_tier",
    "total_orders",
    "lifetime_revenue",
    "last_order_date",
    "days_since_last_order",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "rfm_score",
    "rfm_segment",
)


def mart_customers_rfm(mart_customers_df: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Recency, frequency and monetary quintile scores and a named segment.

    Each score comes from the percent rank over all customers (ties share it);
    fewer days since the last order, more orders and more revenue score higher.
    ``as_of`` moves ``days_since_last_order`` but never a score.
    """
    as_of = as_date(as_of)
    df = mart_customers_df.withColumn("days_since_last_order", days_between("last_order_date", F.lit(as_of)))
    # Recency ranks on the last order date itself: days since it is a strictly
    # decreasing function of that date, so the order is the same for any as_of.
    ranked = ["last_order_date", "total_orders", "lifetime_revenue"]
    bounds = bucket_bounds_for(mart_customers_df, ranked)
    recency, frequency, monetary = (rank_score(mart_customers_df, c, QUINTILE_BOUNDS, bounds[c]) for c in ranked)
    scored = (
        df.withColumn("recency_score", recency)
        .withColumn("frequency_score", frequency)
        .withColumn("monetary_score", monetary)
        .withColumn("rfm_score", (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).cast("int"))
        .withColumn("rfm_segment", rfm_segment("rfm_score"))
    )
    return scored.select(*RFM_COLUMNS)


MONTHLY_KEYS = ("order_month", "order_year", "market_segment", "region_name", "nation_name")


def _monthly_by_run(keyed: DataFrame, runs: int) -> DataFrame:
    """Monthly sums and distinct counts of each run.

    Rows are summed by the span of runs they belong to.  Orders only ever join the ones seen before, so an order or
    customer counts from the first run that has it in the group.
    """
    summed = {
        "order_total_price": "gross_revenue",
        "total_net_amount": "net_revenue",
        "total_net_amount_with_tax": "net_revenue_with_tax",
        "line_item_count": "total_line_items",
        "returned_line_count": "total_returns",
        "late_delivery_count": "total_late_deliveries",
    }
    priced = F.count("order_total_price").alias("_priced")
    parts = keyed.groupBy(*MONTHLY_KEYS, "since", "until").agg(*[F.sum(c).alias(name) for c, name in summed.items()], priced)
    types = {name: parts.schema[name].dataType for name in summed.values()}
    for c, name in {"order_id": "order_count", "customer_id": "active_customers"}.items():
        first = keyed.where(F.col(c).isNotNull()).groupBy(*MONTHLY_KEYS, c).agg(F.min("since").alias("since"))
        counts = first.groupBy(*MONTHLY_KEYS, "since").agg(F.count(F.lit(1)).alias(name))
        parts = parts.unionByName(counts.withColumn("until", F.lit(runs - 1)), allowMissingColumns=True)
    totals = parts.withColumn("run", F.explode(F.sequence("since", "until"))).groupBy("run", *MONTHLY_KEYS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("order_count", "active_customers", "_priced")],
        *[F.sum(c).cast(t).alias(c) for c, t in types.items()],
    )
    value = round_div(F.col("gross_revenue"), F.col("_priced").cast(T.DecimalType(20, 0)), 6)
    return totals.withColumn("avg_order_value", value.cast(T.DecimalType(38, 6)))


def mart_revenue_by_month(orders_enriched: DataFrame, runs: int | None = None) -> DataFrame:
    """Monthly revenue, orders, customers, returns and lateness per segment and geography.

    With ``runs``, the marts of that many runs, told apart by ``run``: each order row then belongs to the runs from
    ``since`` to ``until``, counted from 0, and an order seen once is seen by all later runs.
    """
    keyed = orders_enriched.withColumn("order_month", month_start("order_date")).withColumn(
        "order_year", F.year("order_date")
    )
    agg = _monthly_by_run(keyed, runs) if runs is not None else keyed.groupBy(*MONTHLY_KEYS).agg(
        *distinct_counts({"order_id": "order_count", "customer_id": "active_customers"}),
        F.sum("order_total_price").alias("gross_revenue"),
        F.sum("total_net_amount").alias("net_revenue"),
        F.sum("total_net_amount_with_tax").alias("net_revenue_with_tax"),
        mean("order_total_price", 6).alias("avg_order_value"),
        F.sum("line_item_count").alias("total_line_items"),
        F.sum("returned_line_count").alias("total_returns"),
        F.sum("late_delivery_count").alias("total_late_deliveries"),
    )
    return agg.select(
        *MONTHLY_KEYS,
        "order_count",
        "active_customers",
        "gross_revenue",
        "net_revenue",
        "net_revenue_with_tax",
        "avg_order_value",
        "total_line_items",
        "total_returns",
        ratio_of_sums("total_returns", "total_line_items").alias("overall_return_rate"),
        "total_late_deliveries",
        ratio_of_sums("total_late_deliveries", "total_line_items").alias("late_delivery_rate"),
        *(["run"] if runs is not None else []),
    )
