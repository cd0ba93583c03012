"""Business reports over the marts, enriched models and staged tables.

Every report is a DataFrame function of the models it reads, plus a job
taking ``(spark, location)`` that builds those models lazily.  Groupings use
hash aggregates with map-side combine, so a customer or supplier that holds a
large share of rows is reduced before the shuffle; whole-table orderings go
through the bucketed running sums in :mod:`ordermart.operators.ranking`
instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.expressions import (
    as_date,
    as_decimal,
    count_rate,
    customer_tier,
    days_between,
    int_mean,
    mean,
    month_start,
    ratio,
)
from ordermart.operators.ranking import global_running_totals
from ordermart.plans.models import Models, latest_order_date
from ordermart.sources.io import read_source

# ---------------------------------------------------------------- customer reports


def top_customers(mart_customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest lifetime revenue (ties by customer id)."""
    ranked = mart_customers.where(F.col("lifetime_revenue").isNotNull()).orderBy(
        F.col("lifetime_revenue").desc(), F.col("customer_id").asc()
    ).limit(n)
    # At most n rows reach this window.
    w = Window.orderBy(F.col("lifetime_revenue").desc(), F.col("customer_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("position"),
        "customer_id",
        "customer_name",
        "lifetime_revenue",
        "customer_tier",
    )


LIST_COLUMNS = ("customer_id", "customer_name", "rfm_segment", "days_since_last_order", "total_orders", "lifetime_revenue")

CHURN_SEGMENTS = ("At Risk", "Lost")
MARKETING_SEGMENTS = ("Champions", "Loyal Customers")


def customers_in_segments(rfm: DataFrame, segments) -> DataFrame:
    return rfm.where(F.col("rfm_segment").isin(*segments)).select(*LIST_COLUMNS)


def customer_value_breakdown(mart_customers: DataFrame) -> DataFrame:
    """Customers and lifetime value by tier, segment and region."""
    return mart_customers.groupBy("customer_tier", "market_segment", "region_name").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_revenue").cast("decimal(32,2)").alias("total_revenue"),
        mean("lifetime_revenue", 2, 32).alias("avg_revenue"),
    )


# CRM rules: (rule as written, action it triggers).
CRM_RULES = (
    ("rfm_segment 'At Risk'", "re-engage"),
    ("rfm_segment 'Lost'", "win back"),
    ("rfm_segment 'Champions'", "reward"),
    ("customer_tier 'Platinum'", "account manager"),
    ("avg_days_to_shipment above 10", "operations review"),
    ("avg_return_rate above 0.3", "quality follow-up"),
)


def customer_actions(mart_customers: DataFrame, rfm: DataFrame) -> DataFrame:
    """One row per customer and CRM rule it meets, with the action."""
    joined = mart_customers.select("customer_id", "customer_tier", "avg_days_to_shipment", "avg_return_rate").join(
        rfm.select("customer_id", "rfm_segment"), "customer_id"
    )
    conditions = (
        F.col("rfm_segment") == "At Risk",
        F.col("rfm_segment") == "Lost",
        F.col("rfm_segment") == "Champions",
        F.col("customer_tier") == "Platinum",
        F.col("avg_days_to_shipment") > 10,
        F.col("avg_return_rate") > F.lit(0.3).cast("decimal(10,4)"),
    )
    hits = F.array_compact(
        F.array(
            *[
                F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(action).alias("action")))
                for cond, (rule, action) in zip(conditions, CRM_RULES)
            ]
        )
    )
    return joined.select("customer_id", F.explode(hits).alias("hit")).select("customer_id", "hit.rule", "hit.action")


def revenue_concentration(mart_customers: DataFrame) -> DataFrame:
    """Pareto view: revenue rank and cumulative share of all revenue down to each customer."""
    positive = mart_customers.where(F.col("lifetime_revenue") > 0).select("customer_id", "lifetime_revenue")
    running = global_running_totals(
        positive, order=[("lifetime_revenue", True), ("customer_id", False)], value="lifetime_revenue"
    )
    return running.select(
        "customer_id",
        F.col("position").cast("bigint").alias("position"),
        "lifetime_revenue",
        F.col("running_total").cast("decimal(32,2)").alias("cumulative_revenue"),
        ratio(F.col("running_total"), F.col("grand_total"), 6).alias("cumulative_share"),
    )


# ---------------------------------------------------------------- monthly reports


def revenue_growth(monthly: DataFrame) -> DataFrame:
    """Month-on-month gross revenue change per region and segment."""
    keys = ["region_name", "market_segment"]
    rev = monthly.groupBy("order_month", *keys).agg(F.sum("gross_revenue").cast("decimal(32,2)").alias("revenue"))
    by_month = Window.partitionBy(*keys).orderBy("order_month")
    follows = F.lag("order_month").over(by_month) == F.add_months("order_month", -1)
    with_previous = rev.withColumn("prev_revenue", F.when(follows, F.lag("revenue").over(by_month)))
    return with_previous.select(
        "order_month",
        *keys,
        "revenue",
        "prev_revenue",
        ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"), 4).alias("growth_rate"),
    )


def return_rate_trend(monthly: DataFrame) -> DataFrame:
    """Return and late rates per month over every group, weighted by lines."""
    agg = monthly.groupBy("order_month").agg(
        F.coalesce(F.sum("total_line_items"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("total_returns"), F.lit(0)).cast("bigint").alias("returns"),
        F.coalesce(F.sum("total_late_deliveries"), F.lit(0)).cast("bigint").alias("late"),
    )
    return agg.select(
        "order_month",
        "lines",
        "returns",
        "late",
        count_rate("returns", "lines").alias("return_rate"),
        count_rate("late", "lines").alias("late_rate"),
    )


def monthly_rate_alerts(monthly: DataFrame, return_bound: float = 0.05, late_bound: float = 0.10) -> DataFrame:
    """Monthly groups whose rounded return or late rate exceeds its bound."""
    ret = F.col("overall_return_rate") > F.lit(return_bound).cast("decimal(10,4)")
    late = F.col("late_delivery_rate") > F.lit(late_bound).cast("decimal(10,4)")
    return monthly.where(ret | late).select(
        "order_month",
        "order_year",
        "market_segment",
        "region_name",
        "nation_name",
        "overall_return_rate",
        "late_delivery_rate",
        ret.alias("return_alert"),
        late.alias("late_alert"),
    )


def nation_revenue_share(monthly: DataFrame) -> DataFrame:
    """Each nation's gross revenue per year and its share of its region's revenue."""
    rev = monthly.groupBy("order_year", "region_name", "nation_name").agg(
        F.coalesce(F.sum("gross_revenue"), F.lit(0)).cast("decimal(32,2)").alias("revenue")
    )
    # One row per year, region and nation: the window partitions are tiny.
    region = Window.partitionBy("order_year", "region_name")
    with_region = rev.withColumn("region_revenue", F.sum("revenue").over(region).cast("decimal(32,2)"))
    return with_region.select(
        "order_year",
        "region_name",
        "nation_name",
        "revenue",
        "region_revenue",
        ratio(F.col("revenue"), F.col("region_revenue"), 4).alias("share"),
    )


def ytd_revenue(monthly: DataFrame) -> DataFrame:
    """Year-to-date gross revenue per region and month, against the same point a year earlier."""
    month = monthly.groupBy("region_name", "order_month").agg(
        F.coalesce(F.sum("gross_revenue"), F.lit(0)).cast("decimal(32,2)").alias("month_revenue")
    )
    ytd_w = Window.partitionBy("region_name", F.year("order_month")).orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ytd = month.withColumn("ytd_revenue", F.sum("month_revenue").over(ytd_w).cast("decimal(32,2)"))
    prior = ytd.select(
        F.col("region_name").alias("_r"),
        F.add_months("order_month", 12).alias("_month"),
        F.col("ytd_revenue").alias("prior_ytd"),
    )
    joined = ytd.join(
        prior, ytd["region_name"].eqNullSafe(prior["_r"]) & (ytd["order_month"] == prior["_month"]), "left"
    )
    return joined.select(
        "region_name",
        "order_month",
        "month_revenue",
        "ytd_revenue",
        "prior_ytd",
        ratio(F.col("ytd_revenue") - F.col("prior_ytd"), F.col("prior_ytd"), 4).alias("ytd_growth"),
    )


# ---------------------------------------------------------------- order reports


def fulfillment_time(mart_orders: DataFrame) -> DataFrame:
    """Days from order to first shipment by region and order year."""
    return (
        mart_orders.where(F.col("days_to_first_shipment").isNotNull())
        .groupBy("region_name", "order_year")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            int_mean("days_to_first_shipment", 1).alias("avg_days"),
            F.min("days_to_first_shipment").alias("min_days"),
            F.max("days_to_first_shipment").alias("max_days"),
        )
    )


AGE_BANDS = ((30, "0-30"), (90, "31-90"), (365, "91-365"))
AGE_BAND_OVER = "over 365"


def open_order_backlog(mart_orders: DataFrame, as_of) -> DataFrame:
    """Open orders and their value by region and age band at ``as_of``."""
    as_of = F.lit(as_date(as_of))
    age = days_between("order_date", as_of)
    band = None
    for bound, name in AGE_BANDS:
        band = F.when(age <= bound, name) if band is None else band.when(age <= bound, name)
    band = band.otherwise(AGE_BAND_OVER)
    return (
        mart_orders.where((F.col("order_status") == "O") & (F.col("order_date") <= as_of))
        .groupBy("region_name", band.alias("age_band"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total_price").alias("open_value"))
    )


def order_total_mismatch(orders: DataFrame, rollup: DataFrame, limit=1.00) -> DataFrame:
    """Staged orders with lines whose header total differs from the taxed line total by more than ``limit``."""
    joined = orders.select("order_id", "loaded_at", "order_total_price").join(
        rollup.select("order_id", F.col("total_net_amount_with_tax").alias("lines_total")), "order_id"
    )
    diff = (F.col("order_total_price") - F.col("lines_total")).cast("decimal(23,2)")
    return joined.select("order_id", "loaded_at", "order_total_price", "lines_total", diff.alias("difference")).where(
        F.col("difference").isNull() | (F.abs(F.col("difference")) > F.lit(limit).cast("decimal(12,2)"))
    )


def first_vs_repeat_revenue(orders: DataFrame) -> DataFrame:
    """Each month's orders and revenue split between customers' first-day orders and repeats."""
    rows = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", "order_date", "order_total_price"
    )
    # A grouped minimum (map-side combined) instead of a window per customer,
    # so one customer holding many orders is not a single task's work.
    firsts = rows.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    tagged = rows.join(firsts, "customer_id").withColumn("_is_first", F.col("order_date") == F.col("_first"))
    price = F.col("order_total_price")
    return tagged.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count_if(F.col("_is_first")).alias("first_orders"),
        F.count_if(~F.col("_is_first")).alias("repeat_orders"),
        F.coalesce(F.sum(F.when(F.col("_is_first"), price)), F.lit(0)).cast("decimal(22,2)").alias("first_revenue"),
        F.coalesce(F.sum(F.when(~F.col("_is_first"), price)), F.lit(0)).cast("decimal(22,2)").alias("repeat_revenue"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order-month cohort active in each later month."""
    active = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + (F.month("month") - F.month("cohort_month"))
    ).cast("int")
    counts = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        count_rate("active_customers", "cohort_size").alias("retention"),
    )


def tier_migration(orders: DataFrame) -> DataFrame:
    """Customers moving between revenue tiers from one year end to the next."""
    rows = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    yearly = rows.groupBy("customer_id", F.year("order_date").alias("year")).agg(
        F.sum("order_total_price").alias("_rev")
    )
    last_year = rows.agg(F.max(F.year("order_date"))).first()[0]
    if last_year is None:
        return orders.sparkSession.createDataFrame([], "year int, from_tier string, to_tier string, customers bigint")
    spans = yearly.groupBy("customer_id").agg(F.min("year").alias("_first"))
    # One row per customer and calendar year from its first order year on.
    years = spans.select("customer_id", "_first", F.explode(F.sequence("_first", F.lit(last_year))).alias("year"))
    filled = years.join(yearly, ["customer_id", "year"], "left")
    by_customer = Window.partitionBy("customer_id").orderBy("year")
    cum = filled.withColumn(
        "_cum", F.sum("_rev").over(by_customer.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    tiers = cum.withColumn("to_tier", customer_tier("_cum")).withColumn(
        "from_tier", F.lag("to_tier").over(by_customer)
    )
    return (
        tiers.where(F.col("year") > F.col("_first"))
        .groupBy(F.col("year").cast("int").alias("year"), "from_tier", "to_tier")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def reorder_intervals(orders: DataFrame) -> DataFrame:
    """Per customer, days between consecutive distinct order dates: mean, shortest, longest."""
    days = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    # Distinct dates bound each customer's window partition by the calendar, not by order volume.
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("_gap", days_between(F.lag("order_date").over(w), F.col("order_date")))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_days"),
            int_mean("_gap", 2).alias("mean_gap"),
            F.min("_gap").alias("min_gap"),
            F.max("_gap").alias("max_gap"),
        )
        .where(F.col("order_days") >= 2)
    )


# ---------------------------------------------------------------- line reports


def supplier_performance(lines_enriched: DataFrame) -> DataFrame:
    """Lines, net revenue, returns, lateness and receipt time per supplier."""
    agg = lines_enriched.groupBy("supplier_id", "supplier_name", "supplier_nation").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_amount").alias("net_revenue"),
        F.count_if(F.col("return_flag") == "R").alias("returned"),
        F.count_if(F.col("days_late") > 0).alias("late"),
        int_mean("days_to_receive", 1).alias("avg_days_to_receive"),
    )
    return agg.select(
        "supplier_id",
        "supplier_name",
        "supplier_nation",
        "lines",
        "net_revenue",
        "returned",
        "late",
        count_rate("returned", "lines").alias("return_rate"),
        count_rate("late", "lines").alias("late_rate"),
        "avg_days_to_receive",
    )


def customer_nation_mix(orders_enriched: DataFrame) -> DataFrame:
    """Per order year and customer region and nation: ordering customers, orders and revenue per customer.

    The customer-side counterpart of brand revenue by supplier region.  Rows
    without a customer or an order date are left out; an unknown customer's
    geography is a NULL group of its own.
    """
    rows = orders_enriched.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    agg = rows.groupBy(F.year("order_date").alias("order_year"), "region_name", "nation_name").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total_price").alias("gross_revenue"),
    )
    return agg.select(
        "order_year",
        "region_name",
        "nation_name",
        "customers",
        "orders",
        "gross_revenue",
        ratio(F.col("gross_revenue"), as_decimal("customers"), 2, precision=22, den_scale=0).alias(
            "revenue_per_customer"
        ),
    )


def supplier_lateness_trend(lines: DataFrame, margin: float = 0.10) -> DataFrame:
    """Per supplier and ship month: late rate against the supplier's rate over the twelve months before.

    Lines are aggregated to (supplier, month) first, so the trailing window
    runs over at most one row per calendar month of each supplier, however
    many lines a supplier ships.  ``slipping`` marks months whose late rate
    exceeds the trailing rate by more than ``margin``.
    """
    monthly = lines.groupBy("supplier_id", month_start("ship_date").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("days_late") > 0).alias("late")
    )
    index = F.year("ship_month") * 12 + F.month("ship_month")
    prior = Window.partitionBy("supplier_id").orderBy(index).rangeBetween(-12, -1)
    trended = monthly.withColumn("prior_lines", F.coalesce(F.sum("lines").over(prior), F.lit(0))).withColumn(
        "prior_late", F.coalesce(F.sum("late").over(prior), F.lit(0))
    )
    late_rate = count_rate("late", "lines")
    prior_rate = ratio(as_decimal("prior_late"), as_decimal("prior_lines"), 4, den_scale=0)
    return trended.select(
        "supplier_id",
        "ship_month",
        "lines",
        "late",
        late_rate.alias("late_rate"),
        F.col("prior_lines").cast("bigint").alias("prior_lines"),
        F.col("prior_late").cast("bigint").alias("prior_late"),
        prior_rate.alias("prior_late_rate"),
        F.coalesce(late_rate - prior_rate > F.lit(margin), F.lit(False)).alias("slipping"),
    )


def ship_mode_lateness(lines: DataFrame) -> DataFrame:
    """Late, on-time and early deliveries and transit time by ship mode and ship year."""
    d = F.col("days_late")
    return lines.groupBy("ship_mode", F.year("ship_date").alias("ship_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(d > 0).alias("late"),
        F.count_if(d == 0).alias("on_time"),
        F.count_if(d < 0).alias("early"),
        int_mean("days_to_receive", 2).alias("avg_days_to_receive"),
    )


def brand_revenue_by_region(lines_enriched: DataFrame) -> DataFrame:
    """Net revenue and quantity by part brand, supplier region and ship year."""
    return lines_enriched.groupBy("brand", "supplier_region", F.year("ship_date").alias("ship_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("net_amount").alias("net_revenue"),
        F.count_if(F.col("return_flag") == "R").alias("returned"),
    )


def price_anomalies(lines_enriched: DataFrame, share: float = 0.25) -> DataFrame:
    """Lines whose unit price strays from the part's retail price by more than ``share`` of it."""
    retail = F.col("retail_price")
    unit = F.col("actual_unit_price")
    eligible = lines_enriched.where(
        (F.col("quantity") > 0) & retail.isNotNull() & (retail > 0) & F.col("gross_amount").isNotNull()
    )
    return eligible.where(F.abs(unit - retail) > F.lit(share).cast("decimal(10,4)") * retail).select(
        "order_id",
        "line_number",
        "part_id",
        "supplier_id",
        "actual_unit_price",
        "retail_price",
        ratio(unit - retail, retail, 4).alias("deviation"),
    )


# ---------------------------------------------------------------- raw-load reports


def segment_text_variants(customer_accounts: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Spellings of segment and ship mode that differ only by case or outer white space."""

    def variants(df: DataFrame, column: str) -> DataFrame:
        stored = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("stored_value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        canonical = F.upper(F.regexp_replace("stored_value", r"^[ \t]+|[ \t]+$", ""))
        return stored.select(
            F.lit(column).alias("column_name"),
            "stored_value",
            canonical.alias("canonical"),
            "rows",
            (F.col("stored_value") == canonical).alias("is_canonical"),
        )

    return variants(customer_accounts, "c_mktsegment").unionByName(variants(order_lines, "l_shipmode"))


def late_arrivals(order_headers: DataFrame, order_lines: DataFrame, n: int = 7) -> DataFrame:
    """Rows loaded more than ``n`` days after their business date, per table and month."""

    def lags(df: DataFrame, table: str, business: str) -> DataFrame:
        lag = days_between(F.col(business), F.to_date("loaded_at"))
        return df.groupBy(F.lit(table).alias("table_name"), month_start(business).alias("business_month")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(lag > n).alias("late_rows"),
            F.max(lag).alias("max_lag_days"),
        )

    return lags(order_headers, "order_headers", "o_orderdate").unionByName(
        lags(order_lines, "order_lines", "l_shipdate")
    )


# ---------------------------------------------------------------- jobs


def top_customers_job(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    return top_customers(Models(spark, location).mart_customers, n)


def churn_list_job(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return customers_in_segments(Models(spark, location).mart_customers_rfm(as_of), CHURN_SEGMENTS)


def marketing_list_job(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return customers_in_segments(Models(spark, location).mart_customers_rfm(as_of), MARKETING_SEGMENTS)


def revenue_growth_job(spark: SparkSession, location: str) -> DataFrame:
    return revenue_growth(Models(spark, location).mart_revenue_by_month)


def fulfillment_time_job(spark: SparkSession, location: str) -> DataFrame:
    return fulfillment_time(Models(spark, location).mart_orders)


def return_rate_trend_job(spark: SparkSession, location: str) -> DataFrame:
    return return_rate_trend(Models(spark, location).mart_revenue_by_month)


def customer_value_breakdown_job(spark: SparkSession, location: str) -> DataFrame:
    return customer_value_breakdown(Models(spark, location).mart_customers)


def customer_actions_job(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    models = Models(spark, location)
    return customer_actions(models.mart_customers, models.mart_customers_rfm(as_of))


def monthly_rate_alerts_job(spark: SparkSession, location: str) -> DataFrame:
    return monthly_rate_alerts(Models(spark, location).mart_revenue_by_month)


def supplier_performance_job(spark: SparkSession, location: str) -> DataFrame:
    return supplier_performance(Models(spark, location).lineitems_enriched)


def order_total_mismatch_job(spark: SparkSession, location: str, limit=1.00) -> DataFrame:
    m = Models(spark, location)
    return order_total_mismatch(m.staged.orders, m.rollup, limit)


def nation_revenue_share_job(spark: SparkSession, location: str) -> DataFrame:
    return nation_revenue_share(Models(spark, location).mart_revenue_by_month)


def first_vs_repeat_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    return first_vs_repeat_revenue(Models(spark, location).staged.orders)


def segment_text_variants_job(spark: SparkSession, location: str) -> DataFrame:
    return segment_text_variants(
        read_source(spark, location, "customer_accounts"), read_source(spark, location, "order_lines")
    )


def late_arrivals_job(spark: SparkSession, location: str, n: int = 7) -> DataFrame:
    return late_arrivals(read_source(spark, location, "order_headers"), read_source(spark, location, "order_lines"), n)


def ship_mode_lateness_job(spark: SparkSession, location: str) -> DataFrame:
    return ship_mode_lateness(Models(spark, location).staged.lineitems)


def customer_nation_mix_job(spark: SparkSession, location: str) -> DataFrame:
    return customer_nation_mix(Models(spark, location).orders_enriched)


def supplier_lateness_trend_job(spark: SparkSession, location: str, margin: float = 0.10) -> DataFrame:
    return supplier_lateness_trend(Models(spark, location).staged.lineitems, margin)


def brand_revenue_by_region_job(spark: SparkSession, location: str) -> DataFrame:
    return brand_revenue_by_region(Models(spark, location).lineitems_enriched)


def cohort_retention_job(spark: SparkSession, location: str) -> DataFrame:
    return cohort_retention(Models(spark, location).staged.orders)


def tier_migration_job(spark: SparkSession, location: str) -> DataFrame:
    return tier_migration(Models(spark, location).staged.orders)


def price_anomalies_job(spark: SparkSession, location: str, share: float = 0.25) -> DataFrame:
    return price_anomalies(Models(spark, location).lineitems_enriched, share)


def ytd_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    return ytd_revenue(Models(spark, location).mart_revenue_by_month)


def revenue_concentration_job(spark: SparkSession, location: str) -> DataFrame:
    return revenue_concentration(Models(spark, location).mart_customers)


def reorder_intervals_job(spark: SparkSession, location: str) -> DataFrame:
    return reorder_intervals(Models(spark, location).staged.orders)


def open_order_backlog_job(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    m = Models(spark, location)
    as_of = as_of if as_of is not None else latest_order_date(m.staged.orders)
    return open_order_backlog(m.mart_orders, as_of)

