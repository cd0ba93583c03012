"""Approximate dashboards, risk scores, customer clusters and revenue forecasts.

Each job takes ``(spark, location)``.  The approximate jobs trade exactness
for a bounded amount of shuffled state per group; the scoring jobs build
their features with DataFrame joins and aggregates, hold out a fixed part of
the keys from fitting, and score every row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.expressions import as_date, days_between, month_start, rfm_segment, round_div
from ordermart.operators import approx as A
from ordermart.operators.enrich import geography
from ordermart.operators.learning import fit_and_score, kmeans_clusters
from ordermart.operators.ranking import latest_per_key
from ordermart.operators.staging import stage_customers, stage_nations, stage_orders, stage_regions
from ordermart.plans.models import Models, latest_order_date, location_root
from ordermart.sources.io import read_source, store_rows

# ---------------------------------------------------------------- approximate dashboards


def approx_active_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct customers per order month and region."""
    oe = Models(spark, location).orders_enriched.withColumn("order_month", month_start("order_date"))
    est = A.approx_distinct_by_group(oe, ["order_month", "region_name"], "customer_id")
    return est.select("order_month", "region_name", F.col("estimate").alias("active_customers_estimate"))


def approx_delivery_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days to receive per supplier region and ship mode."""
    le = Models(spark, location).lineitems_enriched
    q = A.approx_quantiles_by_group(le, ["supplier_region", "ship_mode"], "days_to_receive", [0.5, 0.9, 0.99])
    return q.select(
        "supplier_region",
        "ship_mode",
        "lines",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
        F.col("_q")[2].cast("int").alias("p99_days"),
    )


def approx_top_suppliers(spark: SparkSession, location: str, min_share: float = 0.01) -> DataFrame:
    """Suppliers carrying at least ``min_share`` of all line loads."""
    lines = read_source(spark, location, "order_lines")
    return A.heavy_hitters(lines, "l_suppkey", min_share).select("l_suppkey", "lines_estimate", "share_estimate")


def approx_rfm_scores(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """RFM scores from approximate quintile cut points: no global sort or window."""
    m = Models(spark, location)
    as_of = as_date(as_of) if as_of is not None else latest_order_date(m.staged.orders)
    mc = m.mart_customers.select("customer_id", "last_order_date", "total_orders", "lifetime_revenue")
    scored = A.approx_quintile_scores(
        mc,
        {"last_order_date": "recency_score", "total_orders": "frequency_score", "lifetime_revenue": "monetary_score"},
    )
    total = (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).cast("int")
    return scored.select(
        "customer_id",
        days_between("last_order_date", F.lit(as_of)).alias("days_since_last_order"),
        "recency_score",
        "frequency_score",
        "monetary_score",
        total.alias("rfm_score"),
        rfm_segment(total).alias("rfm_segment"),
    )


# ---------------------------------------------------------------- risk scores


def _held_out_key(c: str) -> F.Column:
    return F.pmod(F.col(c), F.lit(5)) == 0


def churn_features(orders: DataFrame, customers: DataFrame, geo: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per customer with an order before ``cutoff``: history features and the six-month churn label."""
    c = F.lit(cutoff)
    rows = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    before = rows.where(F.col("order_date") < c)
    price = F.coalesce(F.col("order_total_price"), F.lit(0)).cast("double")
    age = days_between("order_date", c)
    history = before.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("order_date").alias("order_days"),
        F.sum(price).alias("revenue"),
        F.min(age).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        F.count_if(age <= 90).alias("orders_90d"),
        F.count_if(age <= 180).alias("orders_180d"),
        F.count_if(age <= 365).alias("orders_365d"),
        F.sum(F.when(age <= 365, price)).alias("revenue_365d"),
        F.countDistinct(F.year("order_date")).alias("active_years"),
    )
    after = (
        rows.where((F.col("order_date") >= c) & (F.col("order_date") <= F.date_add(c, 181)))
        .select("customer_id")
        .distinct()
        .withColumn("_returned", F.lit(1))
    )
    attrs = (
        customers.select("customer_id", "market_segment", "nation_id")
        .distinct()
        .join(F.broadcast(geo), "nation_id", "left")
        .drop("nation_id")
    )
    return (
        history.join(after, "customer_id", "left")
        .join(attrs, "customer_id", "left")
        .withColumn("label", F.when(F.col("_returned").isNull(), 1).otherwise(0).cast("int"))
        .withColumn("avg_gap_days", F.col("tenure_days") / F.col("orders"))
        .withColumn("avg_order_value", F.col("revenue") / F.col("orders"))
        .drop("_returned")
    )


#: Half years before the cutoff whose outcome is known by then; the model learns from them too.
PAST_HALF_YEARS = 4


def churn_propensity(spark: SparkSession, location: str, cutoff="2025-01-01") -> DataFrame:
    """Probability that a customer places no order in the 181 days from ``cutoff``.

    The model also learns how customers went on from earlier cutoffs; held-out customers stay out of all of them.
    """
    orders = stage_orders(read_source(spark, location, "order_headers"))
    customers = stage_customers(read_source(spark, location, "customer_accounts"))
    geo = geography(stage_nations(read_source(spark, location, "geo_nations")), stage_regions(read_source(spark, location, "geo_regions")))
    cutoffs = [as_date(cutoff) - dt.timedelta(days=182 * k) for k in range(PAST_HALF_YEARS + 1)]
    moments = [churn_features(orders, customers, geo, c).withColumn("past", F.lit(k > 0)) for k, c in enumerate(cutoffs)]
    features = reduce(DataFrame.unionByName, moments)
    scored = fit_and_score(
        features,
        numeric=[
            "orders",
            "order_days",
            "revenue",
            "recency_days",
            "tenure_days",
            "orders_90d",
            "orders_180d",
            "orders_365d",
            "revenue_365d",
            "active_years",
            "avg_gap_days",
            "avg_order_value",
        ],
        categorical=[],
        label="label",
        held_out=_held_out_key("customer_id"),
        out="churn_probability",
        model="logistic",
    )
    return scored.where("not past").select("customer_id", F.col("churn_probability").cast("double"), "label")


def _line_context(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    # Rows sharing a part or supplier key are exact copies, so a distinct over
    # the selected columns leaves one row per key (and stays a hash aggregate).
    parts = (
        read_source(spark, location, "catalog_parts")
        .select("p_partkey", "p_brand", "p_type", "p_size", "p_container", "p_retailprice", "p_mfgr")
        .distinct()
    )
    suppliers = read_source(spark, location, "supply_firms").select("s_suppkey", "s_nationkey", "s_acctbal").distinct()
    orders = latest_per_key(
        read_source(spark, location, "order_headers"), ["o_orderkey"], [F.col("loaded_at").desc()]
    ).select("o_orderkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority", "o_shippriority")
    return parts, suppliers, orders


LINE_INPUTS = (
    "l_orderkey",
    "l_partkey",
    "l_suppkey",
    "l_linenumber",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
    "l_returnflag",
    "l_shipdate",
    "l_commitdate",
    "l_receiptdate",
    "l_shipinstruct",
    "l_shipmode",
    "loaded_at",
)


def _distinct_lines(spark: SparkSession, location: str) -> DataFrame:
    """Distinct line loads, narrowed to the columns the models read.

    Rows equal in order, line number and load time are identical copies, so a
    distinct over these columns keeps one row per load (a hash aggregate that
    does not shuffle the free-text comment).
    """
    return read_source(spark, location, "order_lines").select(*LINE_INPUTS).distinct()


LINE_NUMERIC = [
    "l_quantity_d",
    "l_extendedprice_d",
    "l_discount_d",
    "l_tax_d",
    "commit_minus_ship",
    "ship_month",
    "ship_dow",
    "l_linenumber",
    "p_size",
    "p_retailprice_d",
    "s_acctbal_d",
]
LINE_CATEGORICAL = ["l_shipmode", "l_shipinstruct", "p_brand", "p_container", "s_nationkey"]


def _line_features(lines: DataFrame, parts: DataFrame, suppliers: DataFrame) -> DataFrame:
    return (
        lines.join(parts, lines["l_partkey"] == parts["p_partkey"], "left")
        .join(suppliers, lines["l_suppkey"] == suppliers["s_suppkey"], "left")
        .withColumn("l_quantity_d", F.col("l_quantity").cast("double"))
        .withColumn("l_extendedprice_d", F.col("l_extendedprice").cast("double"))
        .withColumn("l_discount_d", F.col("l_discount").cast("double"))
        .withColumn("l_tax_d", F.col("l_tax").cast("double"))
        .withColumn("commit_minus_ship", days_between("l_shipdate", "l_commitdate").cast("double"))
        .withColumn("ship_month", F.month("l_shipdate").cast("double"))
        .withColumn("ship_dow", F.dayofweek("l_shipdate").cast("double"))
        .withColumn("p_retailprice_d", F.col("p_retailprice").cast("double"))
        .withColumn("s_acctbal_d", F.col("s_acctbal").cast("double"))
    )


def _stored_features(feats: DataFrame, numeric: list[str], categorical: list[str], location: str) -> DataFrame:
    """The lines' keys, labels and features, joined once for all passes of indexing, fitting and scoring."""
    columns = dict.fromkeys(["l_orderkey", "l_linenumber", "loaded_at", "label", *numeric, *categorical])
    return store_rows(feats.select(*columns), f"{location_root(feats.sparkSession, location)}/features")


def return_risk(spark: SparkSession, location: str) -> DataFrame:
    """Probability that a received line is returned, from what is known at shipment."""
    parts, suppliers, orders = _line_context(spark, location)
    lines = _distinct_lines(spark, location).where(F.col("l_returnflag").isin("R", "A"))
    feats = (
        _line_features(lines, parts, suppliers)
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left")
        .withColumn("o_totalprice_d", F.col("o_totalprice").cast("double"))
        .withColumn("ship_after_order", days_between("o_orderdate", "l_shipdate").cast("double"))
        .withColumn("label", (F.col("l_returnflag") == "R").cast("int"))
    )
    numeric = LINE_NUMERIC + ["o_totalprice_d", "ship_after_order", "o_shippriority"]
    categorical = LINE_CATEGORICAL + ["o_orderpriority", "o_orderstatus"]
    scored = fit_and_score(
        _stored_features(feats, numeric, categorical, location),
        numeric=numeric,
        categorical=categorical,
        label="label",
        held_out=_held_out_key("l_orderkey"),
        out="return_probability",
        max_iter=20,
        depths=(2, 5),
    )
    return scored.select("l_orderkey", "l_linenumber", "loaded_at", "return_probability", "label")


def late_delivery_risk(spark: SparkSession, location: str) -> DataFrame:
    """Probability that a shipped line arrives after its commit date, from what is known when it ships."""
    parts, suppliers, _ = _line_context(spark, location)
    lines = _distinct_lines(spark, location).where(F.col("l_receiptdate").isNotNull() & F.col("l_commitdate").isNotNull())
    feats = _line_features(lines, parts, suppliers).withColumn(
        "label", (F.col("l_receiptdate") > F.col("l_commitdate")).cast("int")
    )
    scored = fit_and_score(
        _stored_features(feats, LINE_NUMERIC, LINE_CATEGORICAL, location),
        numeric=LINE_NUMERIC,
        categorical=LINE_CATEGORICAL,
        label="label",
        held_out=_held_out_key("l_orderkey"),
        out="late_probability",
    )
    return scored.select("l_orderkey", "l_linenumber", "loaded_at", "late_probability", "label")


# ---------------------------------------------------------------- clusters and forecasts


def customer_kmeans(spark: SparkSession, location: str, k: int = 5, as_of=None) -> DataFrame:
    """k-means clusters of customers on recency, frequency and monetary value."""
    m = Models(spark, location)
    as_of = as_date(as_of) if as_of is not None else latest_order_date(m.staged.orders)
    customers = m.mart_customers.select(
        "customer_id",
        days_between("last_order_date", F.lit(as_of)).alias("days_since_last_order"),
        "total_orders",
        "lifetime_revenue",
    )
    # Fitting reads its rows in a way that fails on large sort-merge joins, and more than once; so they are stored first.
    customers = store_rows(customers, f"{location_root(spark, location)}/clusters")
    clustered = kmeans_clusters(customers, ["days_since_last_order", "total_orders", "lifetime_revenue"], k)
    return clustered.select(
        "customer_id", F.col("cluster").cast("int"), "days_since_last_order", "total_orders", "lifetime_revenue"
    )


def forecast_revenue(monthly: DataFrame, horizon: int = 3, window: int = 12) -> DataFrame:
    """Next ``horizon`` months of gross revenue per region and segment.

    The forecast is each series' mean monthly revenue over the trailing
    ``window`` calendar months up to the newest month in the data, a month
    without orders counting as zero.  On these per-segment series a trend or
    a seasonal index fitted to a few years adds more noise than signal: in
    backtests the trailing mean had the lowest absolute error.
    """
    keys = ["region_name", "market_segment"]
    series = monthly.groupBy(*keys, "order_month").agg(F.sum("gross_revenue").alias("revenue"))
    last = series.agg(F.max("order_month")).first()[0]
    if last is None:
        return monthly.sparkSession.createDataFrame(
            [], "region_name string, market_segment string, forecast_month date, months_ahead int, forecast_revenue decimal(32,2)"
        )
    first = F.add_months(F.lit(last), 1 - window)
    level = series.groupBy(*keys).agg(
        F.sum(F.when(F.col("order_month") >= first, F.col("revenue"))).alias("_recent")
    )
    total = F.coalesce(F.col("_recent"), F.lit(0)).cast("decimal(32,2)")
    steps = level.select(*keys, total.alias("_recent"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(
        *keys,
        F.add_months(F.lit(last), F.col("step")).alias("forecast_month"),
        F.col("step").cast("int").alias("months_ahead"),
        round_div(F.col("_recent"), F.lit(window).cast("decimal(20,0)"), 2).cast("decimal(32,2)").alias("forecast_revenue"),
    )


def revenue_forecast(spark: SparkSession, location: str, horizon: int = 3) -> DataFrame:
    """Forecast of the next months' gross revenue per region and segment."""
    return forecast_revenue(Models(spark, location).mart_revenue_by_month, horizon)

