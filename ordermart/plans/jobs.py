"""Jobs over one source location: staging, enrichment and the marts.

Each job takes ``(spark, location)`` and returns a DataFrame.  Staging and
line enrichment are published as named views; the marts are written as
tables under the work root (``spark.checkpoint.dir`` unless ``workdir`` is
given), replaced in full, and returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.staging import stage_source
from ordermart.plans.models import Models, location_root
from ordermart.sources.io import publish_table, publish_view


def stage_orders(spark: SparkSession, location: str) -> DataFrame:
    return stage_source(spark, location, "order_headers")


def stage_lineitems(spark: SparkSession, location: str) -> DataFrame:
    return stage_source(spark, location, "order_lines")


def stage_customers(spark: SparkSession, location: str) -> DataFrame:
    return stage_source(spark, location, "customer_accounts")


def stage_parts(spark: SparkSession, location: str) -> DataFrame:
    return stage_source(spark, location, "catalog_parts")


def stage_suppliers(spark: SparkSession, location: str) -> DataFrame:
    return stage_source(spark, location, "supply_firms")


def stage_nations(spark: SparkSession, location: str) -> DataFrame:
    return stage_source(spark, location, "geo_nations")


def stage_regions(spark: SparkSession, location: str) -> DataFrame:
    return stage_source(spark, location, "geo_regions")


def order_line_rollup(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).rollup


def orders_enriched(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).orders_enriched


def lineitems_enriched(spark: SparkSession, location: str) -> DataFrame:
    return publish_view(Models(spark, location).lineitems_enriched, "lineitems_enriched")


def _publish_mart(spark: SparkSession, location: str, name: str, df: DataFrame, workdir: str | None) -> DataFrame:
    return publish_table(df, f"{location_root(spark, location, workdir)}/marts", name)


def mart_orders(spark: SparkSession, location: str, workdir: str | None = None) -> DataFrame:
    return _publish_mart(spark, location, "mart_orders", Models(spark, location, workdir=workdir).mart_orders, workdir)


def mart_customers(spark: SparkSession, location: str, workdir: str | None = None) -> DataFrame:
    return _publish_mart(spark, location, "mart_customers", Models(spark, location, workdir=workdir).mart_customers, workdir)


def mart_customers_rfm(spark: SparkSession, location: str, as_of=None, workdir: str | None = None) -> DataFrame:
    """The RFM mart, built after (and from) the stored customer mart."""
    models = Models(spark, location, workdir=workdir)
    customers = _publish_mart(spark, location, "mart_customers", models.mart_customers, workdir)
    rfm = models.mart_customers_rfm(as_of, customers)
    return _publish_mart(spark, location, "mart_customers_rfm", rfm, workdir)


def mart_revenue_by_month(spark: SparkSession, location: str, workdir: str | None = None) -> DataFrame:
    return _publish_mart(
        spark, location, "mart_revenue_by_month", Models(spark, location, workdir=workdir).mart_revenue_by_month, workdir
    )
