"""Enrichment: the order line rollup, enriched orders and enriched line items.

Lines are aggregated to order grain *before* they meet the orders, so the big
join is one row per order on each side.  Nation and region are dimension
tables of fixed size (25 and 5 rows) and are broadcast; customers, parts and
suppliers grow with the data, so their joins are left to the planner and to
adaptive execution, which also splits skewed keys (one customer can hold a
large share of orders, one supplier or part a large share of lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.expressions import count_rate, days_between, unit_price_variance
from ordermart.operators.aggregates import conditional_counts

ROLLUP_MEASURES = (
    "line_item_count",
    "total_gross_amount",
    "total_net_amount",
    "total_net_amount_with_tax",
    "first_ship_date",
    "last_ship_date",
    "returned_line_count",
    "late_delivery_count",
)


def order_line_rollup(lines: DataFrame) -> DataFrame:
    """One row per order id among the staged lines: counts, sums, ship dates.

    Repeated lines count each time; the return count takes exactly ``'R'`` and
    the late count takes ``days_late > 0`` (NULL counts as neither).
    """
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_item_count"),
        F.sum("gross_amount").alias("total_gross_amount"),
        F.sum("net_amount").alias("total_net_amount"),
        F.sum("net_amount_with_tax").alias("total_net_amount_with_tax"),
        F.min("ship_date").alias("first_ship_date"),
        F.max("ship_date").alias("last_ship_date"),
        *conditional_counts(
            {"returned_line_count": F.col("return_flag") == "R", "late_delivery_count": F.col("days_late") > 0}
        ),
    )


def combined_rollups(parts: DataFrame, runs: int) -> DataFrame:
    """Rollups as each of ``runs`` runs sees them, from rollups of the lines that ``first_run`` is the first to see.

    One row per order id and span of runs, ``since`` to ``until``, that see the same lines of it.  The spans of an
    order id cover all runs; measures are NULL where a run sees no line yet.
    """
    added = {"first_ship_date": F.min, "last_ship_date": F.max}
    by_run = Window.partitionBy("order_id").orderBy("first_run")
    so_far = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    combined = parts.select(
        "order_id",
        "first_run",
        F.lead("first_run", 1, runs).over(by_run).alias("_next"),
        (F.lag("first_run").over(by_run).isNull() & (F.col("first_run") > 0)).alias("_starts_later"),
        *[added.get(c, F.sum)(c).over(so_far).cast(parts.schema[c].dataType).alias(c) for c in ROLLUP_MEASURES],
    )
    starts = F.when(F.col("_starts_later"), F.array(F.lit(0), "first_run")).otherwise(F.array("first_run"))
    has_lines = F.col("since") == F.col("first_run")
    return combined.withColumn("since", F.explode(starts)).select(
        "order_id",
        "since",
        (F.when(has_lines, F.col("_next")).otherwise(F.col("first_run")) - 1).alias("until"),
        *[F.when(has_lines, F.col(c)).alias(c) for c in ROLLUP_MEASURES],
    )


def geography(nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Nation with its region name; both are fixed-size dimensions."""
    return nations.select("nation_id", "nation_name", "region_id").join(
        F.broadcast(regions.select("region_id", "region_name")), "region_id", "left"
    ).drop("region_id")


def customer_dimension(customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    geo = geography(nations, regions)
    return customers.select(
        "customer_id",
        "customer_name",
        "market_segment",
        F.col("account_balance").alias("customer_account_balance"),
        "nation_id",
    ).join(F.broadcast(geo), "nation_id", "left").drop("nation_id")


def orders_enriched(
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
    rollup: DataFrame,
    also: Sequence[str] = (),
) -> DataFrame:
    """One row per staged order row (times its matching customer rows), with line measures.

    An order without lines keeps NULL measures but gets a return rate of 0.  ``also`` names further columns to keep,
    of the orders or the rollup.
    """
    cust = customer_dimension(customers, nations, regions)
    joined = (
        orders.select(
            "order_id", "customer_id", "order_status", "order_date", "order_priority", "order_total_price",
            *[c for c in also if c in orders.columns],
        )
        .join(cust, "customer_id", "left")
        .join(rollup, "order_id", "left")
    )
    return joined.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_date",
        "order_priority",
        "order_total_price",
        "customer_name",
        "market_segment",
        "customer_account_balance",
        "nation_name",
        "region_name",
        *ROLLUP_MEASURES,
        days_between("order_date", "first_ship_date").alias("days_to_first_shipment"),
        count_rate("returned_line_count", "line_item_count").alias("return_rate"),
        *also,
    )


LINE_COLUMNS = (
    "order_id",
    "line_number",
    "part_id",
    "supplier_id",
    "quantity",
    "gross_amount",
    "discount_rate",
    "tax_rate",
    "net_amount",
    "net_amount_with_tax",
    "return_flag",
    "line_status",
    "ship_date",
    "commit_date",
    "receipt_date",
    "days_to_receive",
    "days_late",
    "ship_mode",
)


def lineitems_enriched(
    lines: DataFrame,
    parts: DataFrame,
    suppliers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """One row per staged line (times matching part and supplier rows) with part,
    supplier geography and unit price against retail."""
    geo = geography(nations, regions).withColumnRenamed("nation_name", "supplier_nation").withColumnRenamed(
        "region_name", "supplier_region"
    )
    supp = suppliers.select("supplier_id", "supplier_name", "nation_id").join(
        F.broadcast(geo), "nation_id", "left"
    ).drop("nation_id")
    part = parts.select("part_id", "part_name", "brand", "part_type", "retail_price")
    joined = lines.select(*LINE_COLUMNS).join(part, "part_id", "left").join(supp, "supplier_id", "left")
    unit_price, vs_retail = unit_price_variance("gross_amount", "quantity", "retail_price")
    return joined.select(
        *LINE_COLUMNS,
        "part_name",
        "brand",
        "part_type",
        "retail_price",
        unit_price.alias("actual_unit_price"),
        vs_retail.alias("discount_vs_retail"),
        "supplier_name",
        "supplier_nation",
        "supplier_region",
    )

