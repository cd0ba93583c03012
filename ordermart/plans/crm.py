"""Export to the CRM: customers whose tier or RFM segment changed since the last export.

Each export is stored together with the moment it reaches and the segments at that moment.  The next one starts
there, and builds only the newer state.  An export that stops before it is complete leaves nothing behind and is
sent again in full.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.expressions import as_timestamp
from ordermart.plans import marts
from ordermart.plans.incremental import full_build
from ordermart.plans.models import location_root
from ordermart.sources.io import VersionedTable

SINCE, UNTIL = dt.datetime(2025, 6, 1, 6), dt.datetime(2025, 7, 1, 6)


def segments_at(spark: SparkSession, location: str, moment: dt.datetime) -> DataFrame:
    """(customer_id, customer_tier, rfm_segment) from the loads up to ``moment``."""
    customers = full_build(spark, location, moment)["mart_customers"]
    # The date of scoring moves no score.
    return marts.mart_customers_rfm(customers, moment.date()).select("customer_id", "customer_tier", "rfm_segment")


def changed_segments(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row for each customer that is new, gone, or has another tier or segment, with old and new values."""
    old = before.select("customer_id", F.struct("customer_tier", "rfm_segment").alias("old"))
    new = after.select("customer_id", F.struct("customer_tier", "rfm_segment").alias("new"))
    op = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return (
        old.join(new, "customer_id", "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "customer_id",
            op.alias("op"),
            "new.customer_tier",
            "new.rfm_segment",
            F.col("old.customer_tier").alias("previous_tier"),
            F.col("old.rfm_segment").alias("previous_segment"),
        )
    )


def exports(spark: SparkSession, location: str, workdir: str | None = None) -> VersionedTable:
    """The newest finished export: parts ``changes`` and ``segments``; its metadata says from when until when."""
    return VersionedTable(spark, f"{location_root(spark, location, workdir)}/crm_exports")


def crm_sync(spark: SparkSession, location: str, since=SINCE, until=UNTIL, workdir: str | None = None) -> DataFrame:
    """Write and return the changes between two moments."""
    since, until = as_timestamp(since), as_timestamp(until)
    done = exports(spark, location, workdir)
    staged = done.stage()
    if done.exists() and done.meta().get("until") == since.isoformat():
        before = done.read_part("segments")
    else:
        before = segments_at(spark, location, since)
    after = staged.write("segments", segments_at(spark, location, until))
    staged.write("changes", changed_segments(before, after))
    return staged.publish({"since": since.isoformat(), "until": until.isoformat()})["changes"]


def next_crm_sync(spark: SparkSession, location: str, until, first_since=SINCE, workdir: str | None = None) -> DataFrame:
    """The changes from the last finished export (at first, ``first_since``) until ``until``."""
    return crm_sync(spark, location, exports(spark, location, workdir).meta().get("until", first_since), until, workdir)
