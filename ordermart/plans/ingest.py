"""Ingest raw loads: keep each key's latest load, quarantine the latest loads that break staging rules.

Rows that share a key and load time are identical, so "latest" is well
defined.  A key whose latest load is rejected has no output row: an older
valid load is never used in its place, because it no longer describes the
key.  Output and quarantine are written as tables; rerunning over the same
loads writes the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.expressions import ORDER_STATUSES, RETURN_FLAGS
from ordermart.operators.ranking import latest_per_key
from ordermart.operators.staging import stage_lineitems, stage_orders
from ordermart.plans.models import location_root
from ordermart.sources.delivered import DeliveredTable
from ordermart.sources.io import VersionedTable, read_source
from ordermart.sources.schemas import SOURCES


def _reasons(checks: list[tuple[Column, str]]) -> Column:
    """Comma-separated names of the failed checks, NULL when none fails."""
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))
    return F.when(F.size(reasons) > 0, F.array_join(reasons, ","))


def order_checks() -> list[tuple[Column, str]]:
    """Staging rules an order's latest load must pass, with the reason reported when it fails."""
    return [
        (F.col("o_custkey").isNull(), "customer missing"),
        (F.col("o_orderstatus").isNull(), "status missing"),
        (F.col("o_totalprice").isNull(), "total price missing"),
        (F.col("o_orderdate").isNull(), "order date missing"),
        (F.col("o_orderstatus").isNotNull() & ~F.col("o_orderstatus").isin(*ORDER_STATUSES), "status not accepted"),
    ]


def line_checks() -> list[tuple[Column, str]]:
    """Staging rules a line's latest load must pass, with the reason reported when it fails."""
    return [
        (F.col("l_extendedprice").isNull(), "gross amount missing"),
        (F.col("l_discount").isNull(), "discount missing"),
        (F.col("l_discount").isNotNull() & ((F.col("l_discount") < 0) | (F.col("l_discount") > 1)), "discount out of range"),
        (F.col("l_returnflag").isNotNull() & ~F.col("l_returnflag").isin(*RETURN_FLAGS), "return flag not accepted"),
    ]


def latest_loads(raw: DataFrame, keys: list[str]) -> DataFrame:
    return latest_per_key(raw, keys, [F.col("loaded_at").desc()])


def split_latest(raw: DataFrame, keys: list[str], checks) -> tuple[DataFrame, DataFrame]:
    """(accepted latest rows, rejected latest rows with a ``reason``)."""
    latest = latest_loads(raw, keys).withColumn("reason", _reasons(checks))
    return latest.where(F.col("reason").isNull()).drop("reason"), latest.where(F.col("reason").isNotNull())


def ingest_order_loads(spark: SparkSession, location: str, workdir: str | None = None) -> DataFrame:
    """Latest valid load of each order, staged; rejected latest loads go to quarantine."""
    accepted, rejected = split_latest(read_source(spark, location, "order_headers"), ["o_orderkey"], order_checks())
    table = VersionedTable(spark, f"{location_root(spark, location, workdir)}/ingest/orders")
    out = table.commit_many({"orders": stage_orders(accepted), "quarantine": rejected})
    return out["orders"]


def ingest_line_loads(spark: SparkSession, location: str, workdir: str | None = None) -> DataFrame:
    """Latest valid load of each (order, line number), staged; rejected latest loads go to quarantine."""
    accepted, rejected = split_latest(
        read_source(spark, location, "order_lines"), ["l_orderkey", "l_linenumber"], line_checks()
    )
    table = VersionedTable(spark, f"{location_root(spark, location, workdir)}/ingest/lines")
    out = table.commit_many({"lines": stage_lineitems(accepted), "quarantine": rejected})
    return out["lines"]


def load_order_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the delivered order files in ``folder`` into the raw order table below ``root``, each file once.

    Returns all order loads so far; :class:`DeliveredTable` also has the bad records and the log of files.
    """
    return DeliveredTable(spark, root, SOURCES["order_headers"]).load(folder)
