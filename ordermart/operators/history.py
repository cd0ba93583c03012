"""Type-2 history of orders: versions with validity bounds.

A version opens when an order is first seen, and a new one opens whenever
its status or total price changes (NULL-safe, exact text).  Applying daily
extracts one after another is equivalent to one windowed pass over every
pending extract: for each order, sorted by extract time, a row opens a version
exactly when its checked columns differ from the row before it (the open
version always carries the checked values of the latest row seen).  So any
number of pending batches is applied in one distributed job, partitioned by
order, and the result equals applying them one at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHECKED = ("order_status", "order_total_price")
VERSION_COLUMNS = ("order_id", "customer_id", "order_status", "order_total_price", "order_date", "order_priority")
HISTORY_COLUMNS = (*VERSION_COLUMNS, "valid_from", "valid_to", "is_current")


class BatchError(ValueError):
    """A batch cannot be applied: NULL key, conflicting rows, or out of order."""


def stage_updates(order_updates: DataFrame) -> DataFrame:
    """Renamed change-feed rows, exact repeats removed."""
    return order_updates.select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderstatus").alias("order_status"),
        F.col("o_totalprice").alias("order_total_price"),
        F.col("o_orderdate").alias("order_date"),
        F.col("o_orderpriority").alias("order_priority"),
        F.col("extracted_at"),
    ).dropDuplicates()


def batch_problems(updates: DataFrame) -> dict:
    """Counts of NULL keys and of keys with two differing rows in one batch."""
    per_key = updates.groupBy("order_id", "extracted_at").agg(F.count(F.lit(1)).alias("_n"))
    row = per_key.agg(
        F.count_if(F.col("order_id").isNull()).alias("null_keys"),
        F.count_if(F.col("order_id").isNotNull() & (F.col("_n") > 1)).alias("conflicts"),
    ).first()
    return {"null_keys": row["null_keys"] or 0, "conflicts": row["conflicts"] or 0}


def validate_batches(updates: DataFrame) -> None:
    problems = batch_problems(updates)
    if problems["null_keys"] or problems["conflicts"]:
        raise BatchError(
            f"{problems['null_keys']} NULL keys and {problems['conflicts']} keys with differing rows in one batch"
        )


def reject_conflicts(known: DataFrame, fresh: DataFrame, key: list[str]) -> None:
    """Raise if a fresh row disagrees with a known row of the same key (NULL-safe, all columns)."""
    others = [c for c in fresh.columns if c not in key]
    renamed = known.select(*key, *[F.col(c).alias(f"_known_{c}") for c in others])
    differs = None
    for c in others:
        d = ~F.col(c).eqNullSafe(F.col(f"_known_{c}"))
        differs = d if differs is None else differs | d
    if differs is not None and fresh.join(renamed, key).where(differs).limit(1).count():
        raise BatchError("a row disagrees with a row already applied for the same order and extract")


def _changed(prev: str, cur: str) -> Column:
    return ~F.col(prev).eqNullSafe(F.col(cur))


def _with_bounds(versions: DataFrame) -> DataFrame:
    by_key = Window.partitionBy("order_id").orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(by_key)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def _version_starts(seq: DataFrame) -> DataFrame:
    """Rows that open a version: each key's first row, and rows whose checked values changed."""
    by_key = Window.partitionBy("order_id").orderBy("extracted_at")
    marked = seq.withColumn("_pos", F.row_number().over(by_key))
    for c in CHECKED:
        marked = marked.withColumn(f"_prev_{c}", F.lag(c).over(by_key))
    opens = F.col("_pos") == 1
    for c in CHECKED:
        opens = opens | _changed(f"_prev_{c}", c)
    versions = marked.where(opens).select(*VERSION_COLUMNS, F.col("extracted_at").alias("valid_from"))
    return _with_bounds(versions).select(*HISTORY_COLUMNS)


def versions_from_rows(rows: DataFrame) -> DataFrame:
    """Full history from deduplicated change rows in any order (one row per key and extract)."""
    return _version_starts(rows.select(*VERSION_COLUMNS, "extracted_at"))


def apply_pending(history: DataFrame | None, pending: DataFrame) -> DataFrame:
    """New full history after applying every pending change row, in extract order.

    Closed versions pass through untouched; only each order's open version
    meets the pending rows.  ``pending`` must only hold extracts later than
    every version already in ``history``.
    """
    if history is None:
        return versions_from_rows(pending)
    closed = history.where(~F.col("is_current")).select(*HISTORY_COLUMNS)
    open_rows = history.where(F.col("is_current")).select(*VERSION_COLUMNS, F.col("valid_from").alias("extracted_at"))
    seq = open_rows.unionByName(pending.select(*VERSION_COLUMNS, "extracted_at"))
    return closed.unionByName(_version_starts(seq))


def history_as_of(history: DataFrame, at) -> DataFrame:
    """Each order's version valid at ``at``; a lookup exactly at a change returns the new version."""
    t = F.lit(at).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))).select(
        *VERSION_COLUMNS, "valid_from"
    )


def history_at_times(history: DataFrame, lookups: DataFrame, at: str = "at") -> DataFrame:
    """Each lookup row (``order_id`` and a time column) joined to the version valid at that time.

    An equi-join on the order plus the validity predicate: each order has only
    a handful of versions, so the join fans out by that handful, never by the
    size of the history.  Lookups before an order's first version get NULL
    version columns.
    """
    versions = history.select(
        F.col("order_id").alias("_order_id"),
        *[F.col(c) for c in VERSION_COLUMNS if c != "order_id"],
        "valid_from",
        "valid_to",
    )
    t = F.col(at)
    cond = (
        (F.col("order_id") == F.col("_order_id"))
        & (F.col("valid_from") <= t)
        & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )
    return lookups.join(versions, cond, "left").drop("_order_id", "valid_to")


def change_log(history: DataFrame) -> DataFrame:
    """One row per version that replaced an earlier one, with old and new checked values."""
    by_key = Window.partitionBy("order_id").orderBy("valid_from")
    prev = history.select(
        "order_id",
        "valid_from",
        "order_status",
        "order_total_price",
        F.lag("order_status").over(by_key).alias("old_status"),
        F.lag("order_total_price").over(by_key).alias("old_total_price"),
        F.lag("valid_from").over(by_key).alias("_prev_from"),
    ).where(F.col("_prev_from").isNotNull())
    return prev.select(
        "order_id",
        F.col("valid_from").alias("changed_at"),
        "old_status",
        F.col("order_status").alias("new_status"),
        "old_total_price",
        F.col("order_total_price").alias("new_total_price"),
        (~F.col("old_status").eqNullSafe(F.col("order_status"))).alias("status_changed"),
        (~F.col("old_total_price").eqNullSafe(F.col("order_total_price"))).alias("price_changed"),
    )


def status_durations(history: DataFrame) -> DataFrame:
    """Versions per status, how many closed, and mean and longest closed duration in days."""
    days = F.timestamp_diff("MICROSECOND", F.col("valid_from"), F.col("valid_to")).cast("double") / F.lit(
        86_400_000_000.0
    )
    return history.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count("valid_to").alias("closed"),
        F.avg(F.when(F.col("valid_to").isNotNull(), days)).alias("avg_days_closed"),
        F.max(F.when(F.col("valid_to").isNotNull(), days)).alias("max_days_closed"),
    )
