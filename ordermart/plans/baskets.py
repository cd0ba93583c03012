"""Parts that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.io import read_source


def frequent_pairs(lines: DataFrame, order_col: str, part_col: str, min_orders: int = 5) -> DataFrame:
    """(part_a, part_b, orders_together, orders_a, orders_b, lift) of pairs that at least ``min_orders`` orders hold.

    A pair can't be more frequent than its parts, so rare parts are dropped before any pair is made.  Pairs are made
    by joining the rest with itself on the order; Spark splits the join of very large orders over tasks and counts
    pairs where they arise.  Lines without an order or part are ignored; repeated lines count once.
    """
    held = lines.select(F.col(order_col).alias("order"), F.col(part_col).alias("part")).dropna().distinct()
    orders = lines.agg(F.countDistinct(order_col).alias("all_orders"))
    parts = held.groupBy("part").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    frequent = held.join(parts, "part").repartition("order")
    a, b = (frequent.select("order", F.col("part").alias(f"part_{x}"), F.col("orders").alias(f"orders_{x}")) for x in "ab")
    # The counts belong to the parts and so add no groups.
    pairs = a.join(b, "order").where("part_a < part_b").groupBy("part_a", "part_b", "orders_a", "orders_b").agg(F.count(F.lit(1)).alias("orders_together"))
    lift = F.col("orders_together").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    pairs = pairs.where(F.col("orders_together") >= min_orders).crossJoin(F.broadcast(orders))  # one row
    return pairs.select("part_a", "part_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def parts_bought_together(spark: SparkSession, location: str, min_orders: int = 5) -> DataFrame:
    """Pairs of parts in at least ``min_orders`` orders, with their catalogue names, support and lift."""
    pairs = frequent_pairs(read_source(spark, location, "order_lines"), "l_orderkey", "l_partkey", min_orders)
    names = read_source(spark, location, "catalog_parts").groupBy("p_partkey").agg(F.max("p_name").alias("name"))
    for side in "ab":
        pairs = pairs.join(names.select(F.col("p_partkey").alias(f"part_{side}"), F.col("name").alias(f"name_{side}")), f"part_{side}", "left")
    return pairs.select("part_a", "part_b", "name_a", "name_b", "orders_together", "orders_a", "orders_b", "lift")
