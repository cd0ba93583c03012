"""Retention: forget who long inactive customers are, and keep what they ordered.

A purge adds the customers to a list that every later mart build reads, so their names stay blank, and rewrites
the marts that are already stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.expressions import as_date
from ordermart.plans.incremental import OrderMarts
from ordermart.plans.models import blank_names, purge_list
from ordermart.plans.pipeline import Warehouse
from ordermart.sources.io import read_source

PERSONAL_COLUMNS = ("c_name", "c_address", "c_phone", "c_comment")
NAMED_MARTS = ("mart_orders", "mart_customers", "mart_customers_rfm")
KEEP_FROM = dt.date(2022, 7, 1)


def lapsed_customers(order_headers: DataFrame, keep_from: dt.date | str) -> DataFrame:
    """``customer_id`` of customers with orders, all dated before ``keep_from``; every load of an order counts."""
    newest = order_headers.where(F.col("o_custkey").isNotNull()).groupBy(F.col("o_custkey").alias("customer_id")).agg(F.max("o_orderdate").alias("newest"))
    return newest.where(F.col("newest") < F.lit(as_date(keep_from))).select("customer_id")


def blank_accounts(accounts: DataFrame, lapsed: DataFrame) -> DataFrame:
    """Accounts as they are, with ``purged`` and, where it is true, personal columns NULL."""
    marked = accounts.join(lapsed.select(F.col("customer_id").alias("c_custkey"), F.lit(True).alias("purged")), "c_custkey", "left")
    marked = marked.withColumn("purged", F.coalesce("purged", F.lit(False)))
    blanked = {c: F.when(~F.col("purged"), F.col(c)) for c in PERSONAL_COLUMNS}
    return marked.withColumns(blanked).select(*accounts.columns, "purged")


def purge_marts(spark: SparkSession, location: str, workdir: str | None = None) -> list[str]:
    """Blank the names of listed customers in all stored marts, and remove the versions that still have them.

    Returns the folders of versions that other runs wrote: these keep names until the owner of the storage
    deletes them.
    """
    purged = purge_list(spark, location, workdir).read()
    left = []
    for name in NAMED_MARTS:
        table = Warehouse(spark, location, workdir).table(name)
        if table.exists():
            table.commit(blank_names(table.read(), purged), table.meta())
            left += table.drop_older_versions()
    for name in ("mart_orders", "mart_customers"):
        table = OrderMarts(spark, location, workdir).tables[name]
        if table.exists():
            table.update(purged.select("customer_id"), {"customer_name": F.lit(None).cast("string")})
    return left


def purge_personal_data(spark: SparkSession, location: str, keep_from: dt.date | str = KEEP_FROM, workdir: str | None = None) -> DataFrame:
    """Purge the customers who have ordered nothing since ``keep_from``; returns all accounts as they may be kept.

    The list is stored before any mart is rewritten, so a purge that stopped is finished by running it again.
    Customers stay on the list, whatever ``keep_from`` later runs have.
    """
    lapsed = lapsed_customers(read_source(spark, location, "order_headers"), keep_from)
    listed = purge_list(spark, location, workdir)
    listed.commit(listed.read().union(lapsed).distinct() if listed.exists() else lapsed)
    purge_marts(spark, location, workdir)
    return blank_accounts(read_source(spark, location, "customer_accounts"), lapsed)
