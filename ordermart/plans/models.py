"""The model graph of one source location, built lazily.

``Models(spark, location)`` checks and stages the seven sources, then exposes
every downstream model as a DataFrame built on demand.  Each property composes
the ones it needs, so Catalyst sees one plan per output and prunes columns all
the way to the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.expressions import as_date
from ordermart.operators import enrich
from ordermart.operators.staging import Staged, load_staged
from ordermart.plans import marts
from ordermart.sources.io import VersionedTable, work_root

# Layout version of stored state; a change to how tables or history are stored
# moves state to a new folder instead of reading tables in the old layout.
STATE_LAYOUT = 2


def location_root(spark: SparkSession, location: str, workdir: str | None = None) -> str:
    """State folder for one source location, under the work root."""
    digest = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark, workdir)}/ordermart/layout-{STATE_LAYOUT}/{digest}"


def latest_order_date(orders: DataFrame) -> dt.date | None:
    """The newest order date in the data: the default clock for as-of reports."""
    return orders.agg(F.max("order_date")).first()[0]


def purge_list(spark: SparkSession, location: str, workdir: str | None = None) -> VersionedTable:
    """``customer_id`` of every customer whose personal data was purged."""
    return VersionedTable(spark, f"{location_root(spark, location, workdir)}/purged_customers")


def blank_names(df: DataFrame, purged: DataFrame) -> DataFrame:
    """``df`` with ``customer_name`` NULL in the rows of purged customers; nothing else changes."""
    marked = df.join(purged.select("customer_id", F.lit(True).alias("_purged")), "customer_id", "left")
    name = F.when(F.col("_purged").isNull(), F.col("customer_name"))
    return marked.withColumn("customer_name", name).select(df.columns)


def retained_customers(customers: DataFrame, location: str, workdir: str | None = None) -> DataFrame:
    """Staged customers as marts may show them: without the names of purged ones."""
    purged = purge_list(customers.sparkSession, location, workdir)
    return blank_names(customers, purged.read()) if purged.exists() else customers


class Models:
    def __init__(self, spark: SparkSession, location: str, publish_views: bool = True, workdir: str | None = None):
        self.spark = spark
        self.location = location
        self.workdir = workdir
        self.staged: Staged = load_staged(spark, location, publish_views)

    @cached_property
    def rollup(self) -> DataFrame:
        return enrich.order_line_rollup(self.staged.lineitems)

    @cached_property
    def orders_enriched(self) -> DataFrame:
        s = self.staged
        customers = retained_customers(s.customers, self.location, self.workdir)
        return enrich.orders_enriched(s.orders, customers, s.nations, s.regions, self.rollup)

    @cached_property
    def lineitems_enriched(self) -> DataFrame:
        s = self.staged
        return enrich.lineitems_enriched(s.lineitems, s.parts, s.suppliers, s.nations, s.regions)

    @cached_property
    def mart_orders(self) -> DataFrame:
        return marts.mart_orders(self.orders_enriched)

    @cached_property
    def mart_customers(self) -> DataFrame:
        return marts.mart_customers(self.orders_enriched)

    @cached_property
    def mart_revenue_by_month(self) -> DataFrame:
        return marts.mart_revenue_by_month(self.orders_enriched)

    def default_as_of(self) -> dt.date | None:
        return latest_order_date(self.staged.orders)

    def mart_customers_rfm(self, as_of=None, customers: DataFrame | None = None) -> DataFrame:
        as_of = as_date(as_of) if as_of is not None else self.default_as_of()
        return marts.mart_customers_rfm(customers if customers is not None else self.mart_customers, as_of)
