"""Declared schemas of the raw order-system tables and their staged names.

Each raw table is declared once, as (raw column, Spark type, staged name).  The
scan checks a source against this declaration before any output, and staging
renames through it, so a new source column is ignored until it is declared here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


@dataclass(frozen=True)
class SourceColumn:
    raw: str
    dtype: T.DataType
    staged: str


@dataclass(frozen=True)
class SourceTable:
    name: str
    columns: tuple[SourceColumn, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.raw, c.dtype, True) for c in self.columns])

    @property
    def renames(self) -> dict[str, str]:
        return {c.raw: c.staged for c in self.columns}

    def dtype(self, raw: str) -> T.DataType:
        return next(c.dtype for c in self.columns if c.raw == raw)


def _table(name: str, *cols: tuple[str, T.DataType, str]) -> SourceTable:
    return SourceTable(name, tuple(SourceColumn(*c) for c in cols))


LONG, INT, STR = T.LongType(), T.IntegerType(), T.StringType()
DATE, TS = T.DateType(), T.TimestampNTZType()

GEO_REGIONS = _table(
    "geo_regions",
    ("r_regionkey", INT, "region_id"),
    ("r_name", STR, "region_name"),
    ("r_comment", STR, "region_comment"),
)

GEO_NATIONS = _table(
    "geo_nations",
    ("n_nationkey", INT, "nation_id"),
    ("n_name", STR, "nation_name"),
    ("n_regionkey", INT, "region_id"),
    ("n_comment", STR, "nation_comment"),
)

CUSTOMER_ACCOUNTS = _table(
    "customer_accounts",
    ("c_custkey", LONG, "customer_id"),
    ("c_name", STR, "customer_name"),
    ("c_address", STR, "customer_address"),
    ("c_nationkey", INT, "nation_id"),
    ("c_phone", STR, "phone"),
    ("c_acctbal", MONEY, "account_balance"),
    ("c_mktsegment", STR, "market_segment"),
    ("c_comment", STR, "customer_comment"),
)

CATALOG_PARTS = _table(
    "catalog_parts",
    ("p_partkey", LONG, "part_id"),
    ("p_name", STR, "part_name"),
    ("p_mfgr", STR, "manufacturer"),
    ("p_brand", STR, "brand"),
    ("p_type", STR, "part_type"),
    ("p_size", INT, "part_size"),
    ("p_container", STR, "container_type"),
    ("p_retailprice", MONEY, "retail_price"),
    ("p_comment", STR, "part_comment"),
)

SUPPLY_FIRMS = _table(
    "supply_firms",
    ("s_suppkey", LONG, "supplier_id"),
    ("s_name", STR, "supplier_name"),
    ("s_address", STR, "supplier_address"),
    ("s_nationkey", INT, "nation_id"),
    ("s_phone", STR, "phone"),
    ("s_acctbal", MONEY, "account_balance"),
    ("s_comment", STR, "supplier_comment"),
)

ORDER_HEADERS = _table(
    "order_headers",
    ("o_orderkey", LONG, "order_id"),
    ("o_custkey", LONG, "customer_id"),
    ("o_orderstatus", STR, "order_status"),
    ("o_totalprice", MONEY, "order_total_price"),
    ("o_orderdate", DATE, "order_date"),
    ("o_orderpriority", STR, "order_priority"),
    ("o_clerk", STR, "clerk"),
    ("o_shippriority", INT, "ship_priority"),
    ("o_comment", STR, "order_comment"),
    ("loaded_at", TS, "loaded_at"),
)

ORDER_LINES = _table(
    "order_lines",
    ("l_orderkey", LONG, "order_id"),
    ("l_partkey", LONG, "part_id"),
    ("l_suppkey", LONG, "supplier_id"),
    ("l_linenumber", INT, "line_number"),
    ("l_quantity", MONEY, "quantity"),
    ("l_extendedprice", MONEY, "gross_amount"),
    ("l_discount", MONEY, "discount_rate"),
    ("l_tax", MONEY, "tax_rate"),
    ("l_returnflag", STR, "return_flag"),
    ("l_linestatus", STR, "line_status"),
    ("l_shipdate", DATE, "ship_date"),
    ("l_commitdate", DATE, "commit_date"),
    ("l_receiptdate", DATE, "receipt_date"),
    ("l_shipinstruct", STR, "ship_instructions"),
    ("l_shipmode", STR, "ship_mode"),
    ("l_comment", STR, "line_comment"),
    ("loaded_at", TS, "loaded_at"),
)

ORDER_UPDATES = _table(
    "order_updates",
    ("o_orderkey", LONG, "order_id"),
    ("o_custkey", LONG, "customer_id"),
    ("o_orderstatus", STR, "order_status"),
    ("o_totalprice", MONEY, "order_total_price"),
    ("o_orderdate", DATE, "order_date"),
    ("o_orderpriority", STR, "order_priority"),
    ("extracted_at", TS, "extracted_at"),
)

RULE_RESULTS = _table(
    "rule_results",
    ("run_at", TS, "run_at"),
    ("model_name", STR, "model_name"),
    ("column_name", STR, "column_name"),
    ("test_name", STR, "test_name"),
    ("failures", LONG, "failures"),
    ("rows_checked", LONG, "rows_checked"),
    ("status", STR, "status"),
)

REFRESH_LOG = _table(
    "refresh_log",
    ("run_at", TS, "run_at"),
    ("stage", STR, "stage"),
    ("status", STR, "status"),
    ("failed_rules", LONG, "failed_rules"),
    ("started_at", TS, "started_at"),
    ("ended_at", TS, "ended_at"),
    ("error", STR, "error"),
    ("logged_at", TS, "logged_at"),
)

SOURCES: dict[str, SourceTable] = {
    t.name: t
    for t in (
        GEO_REGIONS,
        GEO_NATIONS,
        CUSTOMER_ACCOUNTS,
        CATALOG_PARTS,
        SUPPLY_FIRMS,
        ORDER_HEADERS,
        ORDER_LINES,
        ORDER_UPDATES,
        RULE_RESULTS,
        REFRESH_LOG,
    )
}

# The seven tables staging reads, in build order.
STAGED_SOURCES = (
    "order_headers",
    "order_lines",
    "customer_accounts",
    "catalog_parts",
    "supply_firms",
    "geo_nations",
    "geo_regions",
)

# Natural keys of the raw tables that may carry repeated or corrected loads.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "order_headers": ("o_orderkey",),
    "order_lines": ("l_orderkey", "l_linenumber"),
    "customer_accounts": ("c_custkey",),
    "catalog_parts": ("p_partkey",),
    "supply_firms": ("s_suppkey",),
}
