"""The order snapshot: type-2 history kept between runs, and reports on it.

The history lives in a versioned table under the work root, committed with
the extract time of the last batch it contains.  A run applies every extract
newer than that in one pass and commits once, so a stopped run leaves the
previous history in place and the next run resumes from the last committed
batch; rerunning adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.expressions import as_timestamp
from ordermart.operators import history as H
from ordermart.plans.models import location_root
from ordermart.sources.io import VersionedTable, read_source


def history_table(spark: SparkSession, location: str, workdir: str | None = None) -> VersionedTable:
    return VersionedTable(spark, f"{location_root(spark, location, workdir)}/snapshots/orders_snapshot")


def apply_extracts(spark: SparkSession, updates: DataFrame, table: VersionedTable, batch_at=None) -> DataFrame:
    """Apply the extracts newer than the last applied one and commit the new history.

    The commit records every applied extract.  An older one that was never applied raises: it cannot be
    slipped into a history already built, and leaving it out would lose changes.  If an extract is invalid, those
    before it are committed and the error names it.  ``batch_at`` applies one extract alone.
    """
    meta = table.meta()
    last = as_timestamp(meta["last_applied"]) if meta.get("last_applied") else None
    rows = H.stage_updates(updates)
    if batch_at is not None:
        batch_at = as_timestamp(batch_at)
        if last is not None and batch_at <= last:
            raise H.BatchError(f"batch {batch_at} is not newer than the last applied batch {last}")
        rows = rows.where(F.col("extracted_at") == F.lit(batch_at).cast("timestamp_ntz"))
    extracts = sorted(r[0] for r in rows.select("extracted_at").distinct().collect() if r[0] is not None)
    applied = set(meta.get("applied", []))
    if applied and (late := [t for t in extracts if t <= last and t.isoformat() not in applied]):
        raise H.BatchError(f"extract {late[0]} came after {last} had been applied; rebuild the history to include it")
    if last is not None:
        extracts = [t for t in extracts if t > last]
        rows = rows.where(F.col("extracted_at") > F.lit(last).cast("timestamp_ntz"))
    failure = None
    try:
        H.validate_batches(rows)
    except H.BatchError as error:
        extracts, failure = _before_first_invalid(rows, extracts, error)
        if not extracts:
            raise failure from error
        rows = rows.where(F.col("extracted_at") <= F.lit(extracts[-1]).cast("timestamp_ntz"))
    if not extracts:
        return table.read() if table.exists() else H.versions_from_rows(rows)
    history = table.read() if table.exists() else None
    done = sorted(applied | {t.isoformat() for t in extracts})
    result = table.commit(H.apply_pending(history, rows), {"last_applied": extracts[-1].isoformat(), "applied": done})
    if failure:
        raise failure
    return result


def _before_first_invalid(rows: DataFrame, extracts: list[dt.datetime], error: H.BatchError) -> tuple[list[dt.datetime], H.BatchError]:
    """The extracts before the first invalid one, and an error that names it."""
    for k, at in enumerate(extracts):
        try:
            H.validate_batches(rows.where(F.col("extracted_at") == F.lit(at).cast("timestamp_ntz")))
        except H.BatchError as own:
            return extracts[:k], H.BatchError(f"extract {at}: {own}")
    return [], error


def snapshot_orders(spark: SparkSession, location: str, workdir: str | None = None) -> DataFrame:
    """Type-2 history of every order's status and total price after all extracts."""
    updates = read_source(spark, location, "order_updates")
    return apply_extracts(spark, updates, history_table(spark, location, workdir))


def orders_history(spark: SparkSession, location: str, workdir: str | None = None) -> DataFrame:
    """The stored order history as readers see it, one row per version.

    Reads the committed history without applying anything; when no run has
    stored it yet, the extracts are applied first.
    """
    table = history_table(spark, location, workdir)
    return table.read() if table.exists() else snapshot_orders(spark, location, workdir)


def history_as_of(spark: SparkSession, location: str, at=None, workdir: str | None = None) -> DataFrame:
    """State of every tracked order at ``at`` (default: now, i.e. the current versions)."""
    at = as_timestamp(at) or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return H.history_as_of(snapshot_orders(spark, location, workdir), at)


def order_change_log(spark: SparkSession, location: str, workdir: str | None = None) -> DataFrame:
    return H.change_log(snapshot_orders(spark, location, workdir))


def status_durations(spark: SparkSession, location: str, workdir: str | None = None) -> DataFrame:
    return H.status_durations(snapshot_orders(spark, location, workdir))
