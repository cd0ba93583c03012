"""Staging: rename raw columns to the staged model, one row per raw row.

Nothing is filtered, trimmed, recased or deduplicated here; the data tests
report what is wrong, and the ingest jobs decide what to keep.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.expressions import days_between, line_amounts
from ordermart.sources import schemas as S
from ordermart.sources.io import publish_view, read_source

# Staged model names as the data tests and reports call them.
STAGED_VIEW_NAMES = {
    "order_headers": "stg_orders",
    "order_lines": "stg_lineitems",
    "customer_accounts": "stg_customers",
    "catalog_parts": "stg_parts",
    "supply_firms": "stg_suppliers",
    "geo_nations": "stg_nations",
    "geo_regions": "stg_regions",
}


def rename(raw: DataFrame, table: S.SourceTable) -> DataFrame:
    return raw.select(*[F.col(c.raw).alias(c.staged) for c in table.columns])


def stage_orders(order_headers: DataFrame) -> DataFrame:
    return rename(order_headers, S.ORDER_HEADERS)


def stage_customers(customer_accounts: DataFrame) -> DataFrame:
    return rename(customer_accounts, S.CUSTOMER_ACCOUNTS)


def stage_parts(catalog_parts: DataFrame) -> DataFrame:
    return rename(catalog_parts, S.CATALOG_PARTS)


def stage_suppliers(supply_firms: DataFrame) -> DataFrame:
    return rename(supply_firms, S.SUPPLY_FIRMS)


def stage_nations(geo_nations: DataFrame) -> DataFrame:
    return rename(geo_nations, S.GEO_NATIONS)


def stage_regions(geo_regions: DataFrame) -> DataFrame:
    return rename(geo_regions, S.GEO_REGIONS)


def stage_lineitems(order_lines: DataFrame) -> DataFrame:
    """Renamed lines plus net amounts and delivery day counts."""
    net, taxed = line_amounts("l_extendedprice", "l_discount", "l_tax")
    return order_lines.select(
        F.col("l_orderkey").alias("order_id"),
        F.col("l_partkey").alias("part_id"),
        F.col("l_suppkey").alias("supplier_id"),
        F.col("l_linenumber").alias("line_number"),
        F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("gross_amount"),
        F.col("l_discount").alias("discount_rate"),
        F.col("l_tax").alias("tax_rate"),
        net.alias("net_amount"),
        taxed.alias("net_amount_with_tax"),
        F.col("l_returnflag").alias("return_flag"),
        F.col("l_linestatus").alias("line_status"),
        F.col("l_shipdate").alias("ship_date"),
        F.col("l_commitdate").alias("commit_date"),
        F.col("l_receiptdate").alias("receipt_date"),
        days_between("l_shipdate", "l_receiptdate").alias("days_to_receive"),
        days_between("l_commitdate", "l_receiptdate").alias("days_late"),
        F.col("l_shipinstruct").alias("ship_instructions"),
        F.col("l_shipmode").alias("ship_mode"),
        F.col("l_comment").alias("line_comment"),
        F.col("loaded_at"),
    )


STAGERS = {
    "order_headers": stage_orders,
    "order_lines": stage_lineitems,
    "customer_accounts": stage_customers,
    "catalog_parts": stage_parts,
    "supply_firms": stage_suppliers,
    "geo_nations": stage_nations,
    "geo_regions": stage_regions,
}


@dataclass
class Staged:
    """The seven staged models of one source location."""

    orders: DataFrame
    lineitems: DataFrame
    customers: DataFrame
    parts: DataFrame
    suppliers: DataFrame
    nations: DataFrame
    regions: DataFrame

    def by_view_name(self) -> dict[str, DataFrame]:
        return {
            "stg_orders": self.orders,
            "stg_lineitems": self.lineitems,
            "stg_customers": self.customers,
            "stg_parts": self.parts,
            "stg_suppliers": self.suppliers,
            "stg_nations": self.nations,
            "stg_regions": self.regions,
        }


def stage_source(spark: SparkSession, location: str, source: str, publish: bool = True) -> DataFrame:
    """Scan one declared source (schema checked first) and stage it, optionally as a named view."""
    staged = STAGERS[source](read_source(spark, location, source))
    return publish_view(staged, STAGED_VIEW_NAMES[source]) if publish else staged


def load_staged(spark: SparkSession, location: str, publish: bool = True) -> Staged:
    """Check every declared source, then stage all seven; publishes ``stg_*`` views."""
    raw = {name: read_source(spark, location, name) for name in S.STAGED_SOURCES}
    staged = {name: STAGERS[name](df) for name, df in raw.items()}
    if publish:
        staged = {name: publish_view(df, STAGED_VIEW_NAMES[name]) for name, df in staged.items()}
    return Staged(
        orders=staged["order_headers"],
        lineitems=staged["order_lines"],
        customers=staged["customer_accounts"],
        parts=staged["catalog_parts"],
        suppliers=staged["supply_firms"],
        nations=staged["geo_nations"],
        regions=staged["geo_regions"],
    )
