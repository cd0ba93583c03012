"""Structured Streaming jobs over the raw load tables.

Each job reads a raw table as a file stream (new files landing under
``{location}/{name}.parquet``), keeps its progress in a checkpoint under the
work root, and runs with ``availableNow`` so one call processes everything
that has arrived and stops.  Restarting continues from the checkpoint.

Sinks are exactly-once:

* append-only results use Spark's Parquet file sink, whose commit log makes
  every micro-batch visible once;
* keyed results are merged in ``foreachBatch`` into a versioned table whose
  commit records the batch id, so a batch replayed after a failure is
  skipped.

No job uses a watermark to drop data: a row of any lateness must still count.
State that must outlive a batch (seen keys, latest line versions, change
rows) is either Spark's state store or the committed table itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.expressions import MARKET_SEGMENTS, ORDER_STATUSES, RETURN_FLAGS, days_between, line_amounts
from ordermart.operators import enrich
from ordermart.operators import history as H
from ordermart.operators.quality import out_of_range
from ordermart.operators.staging import stage_lineitems
from ordermart.plans import incremental as I
from ordermart.plans import marts
from ordermart.plans.models import location_root
from ordermart.sources.io import VersionedTable
from ordermart.sources.schemas import SOURCES


def read_stream(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw table ``name`` as a file stream with its declared schema."""
    reader = spark.readStream.schema(SOURCES[name].schema).option("basePath", location.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{location.rstrip('/')}/{name}.parquet*")


def stream_root(spark: SparkSession, location: str, job: str, workdir: str | None = None) -> str:
    return f"{location_root(spark, location, workdir)}/streams/{job}"


def run_available(writer) -> None:
    """Process everything available now, then stop; raises if the query failed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_files(df: DataFrame, root: str) -> DataFrame:
    """Append a stream to a Parquet table with the exactly-once file sink, then read it."""
    run_available(
        df.writeStream.format("parquet")
        .option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
    )
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/table")


def merge_batches(
    stream: DataFrame,
    root: str,
    meta_key: str,
    apply: Callable[[DataFrame, VersionedTable, Callable[[str, DataFrame], DataFrame]], None],
    output_mode: str = "append",
) -> VersionedTable:
    """Run ``apply(batch, table, store)`` per micro-batch and commit what it stores with the batch id.

    ``store(name, df)`` writes a table of the new version and returns it read
    back; the version is published after ``apply`` returns.  A batch id at or
    below the committed one is skipped, so a batch replayed after a failure is
    applied once; a table that lost batches which the checkpoint has as done
    raises an error instead of going on with the new rows alone.  With ``output_mode='update'`` each batch of an aggregation
    carries the groups it changed.
    """
    spark = stream.sparkSession
    table = VersionedTable(spark, f"{root}/table")

    def each(batch: DataFrame, batch_id: int) -> None:
        done = table.meta().get(meta_key, -1)
        if batch_id <= done:
            return
        if batch_id > done + 1:
            raise RuntimeError(f"{root}: the table lacks batches {done + 1} to {batch_id - 1}, which the stream's checkpoint has as done; restore the table, or start both anew")
        staged = table.stage()
        apply(batch, table, staged.write)
        meta = dict(table.meta())
        meta[meta_key] = batch_id
        staged.publish(meta)

    run_available(
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(each)
        .option("checkpointLocation", f"{root}/checkpoint_{meta_key}")
    )
    return table


def _merge_keyed(old: DataFrame | None, fresh: DataFrame, keys: list[str]) -> DataFrame:
    if old is None:
        return fresh
    return old.join(fresh.select(*keys), keys, "left_anti").unionByName(fresh)


# ---------------------------------------------------------------- append-only streams


def stream_dedupe_orders(spark: SparkSession, location: str, workdir: str | None = None) -> DataFrame:
    """Every distinct order load once, however late a repeat arrives.

    Rows equal in key and load time are identical, so deduplicating on
    (o_orderkey, loaded_at) drops exactly the repeats with a small state.
    """
    root = stream_root(spark, location, "dedupe_orders", workdir)
    deduped = read_stream(spark, location, "order_headers").dropDuplicates(["o_orderkey", "loaded_at"])
    return append_to_files(deduped, root)


def stream_late_line_alerts(spark: SparkSession, location: str, n: int = 7, workdir: str | None = None) -> DataFrame:
    """One alert per distinct line load arriving more than ``n`` days after its ship date."""
    root = stream_root(spark, location, f"late_line_alerts_{n}", workdir)
    lines = read_stream(spark, location, "order_lines")
    lag = days_between(F.col("l_shipdate"), F.to_date("loaded_at"))
    alerts = (
        lines.select("l_orderkey", "l_linenumber", "loaded_at", "l_suppkey", lag.alias("lag_days"))
        .where(F.col("lag_days") > n)
        .dropDuplicates(["l_orderkey", "l_linenumber", "loaded_at"])
    )
    return append_to_files(alerts, root)


# ---------------------------------------------------------------- keyed streams


def daily_supplier_loads(spark: SparkSession, location: str, workdir: str | None = None) -> DataFrame:
    """Lines and net value loaded per supplier per calendar day of load, late rows included."""
    root = stream_root(spark, location, "daily_supplier_loads", workdir)
    net, _ = line_amounts("l_extendedprice", "l_discount", F.lit(0))
    lines = read_stream(spark, location, "order_lines").dropDuplicates(["l_orderkey", "l_linenumber", "loaded_at"])
    daily = lines.groupBy(F.window("loaded_at", "1 day").start.alias("_day"), "l_suppkey").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(net).alias("net_value")
    )
    shaped = daily.select(F.to_date("_day").alias("load_day"), "l_suppkey", "lines", "net_value")

    def apply(batch: DataFrame, table: VersionedTable, store) -> None:
        old = table.read_part("daily") if table.exists() else None
        store("daily", _merge_keyed(old, batch, ["load_day", "l_suppkey"]))

    run = merge_batches(shaped, root, "batch", apply, "update")
    return run.read_part("daily")


def quality_rules() -> dict[str, list]:
    """Row-level staging rules per raw table: (column, test, failing condition)."""
    return {
        "order_headers": [
            ("o_orderkey", "not_null", F.col("o_orderkey").isNull()),
            ("o_custkey", "not_null", F.col("o_custkey").isNull()),
            ("o_orderstatus", "not_null", F.col("o_orderstatus").isNull()),
            ("o_totalprice", "not_null", F.col("o_totalprice").isNull()),
            ("o_orderdate", "not_null", F.col("o_orderdate").isNull()),
            ("o_orderstatus", "accepted_values", F.col("o_orderstatus").isNotNull() & ~F.col("o_orderstatus").isin(*ORDER_STATUSES)),
        ],
        "order_lines": [
            ("l_orderkey", "not_null", F.col("l_orderkey").isNull()),
            ("l_linenumber", "not_null", F.col("l_linenumber").isNull()),
            ("l_extendedprice", "not_null", F.col("l_extendedprice").isNull()),
            ("l_discount", "not_null", F.col("l_discount").isNull()),
            ("l_returnflag", "accepted_values", F.col("l_returnflag").isNotNull() & ~F.col("l_returnflag").isin(*RETURN_FLAGS)),
            ("l_discount", "accepted_range", out_of_range("l_discount", 0, 1)),
        ],
        "customer_accounts": [
            ("c_custkey", "not_null", F.col("c_custkey").isNull()),
            ("c_mktsegment", "not_null", F.col("c_mktsegment").isNull()),
            ("c_mktsegment", "accepted_values", F.col("c_mktsegment").isNotNull() & ~F.col("c_mktsegment").isin(*MARKET_SEGMENTS)),
        ],
    }


def stream_quality_counts(spark: SparkSession, location: str, workdir: str | None = None) -> DataFrame:
    """Running counts of raw rows breaking each row-level staging rule, per table."""
    parts = []
    for table_name, rules in quality_rules().items():
        root = stream_root(spark, location, f"quality_counts_{table_name}", workdir)
        counts = read_stream(spark, location, table_name).agg(
            F.count(F.lit(1)).alias("rows_seen"),
            *[F.count_if(cond).alias(f"_r{i}") for i, (_, _, cond) in enumerate(rules)],
        )
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(table_name).alias("table_name"),
                            F.lit(column).alias("column_name"),
                            F.lit(test).alias("test_name"),
                            F.col(f"_r{i}").alias("failing_rows"),
                            F.col("rows_seen").alias("rows_seen"),
                        )
                        for i, (column, test, _) in enumerate(rules)
                    ]
                )
            ).alias("r")
        ).select("r.*")

        def apply(batch: DataFrame, table: VersionedTable, store) -> None:
            store("counts", batch)

        parts.append(merge_batches(stacked, root, "batch", apply, "update").read_part("counts"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_order_rollup(spark: SparkSession, location: str, workdir: str | None = None) -> DataFrame:
    """Each order's line summary over the latest load of each line, kept current as loads stream in."""
    root = stream_root(spark, location, "order_rollup", workdir)
    keys = ["l_orderkey", "l_linenumber"]

    def apply(batch: DataFrame, table: VersionedTable, store) -> None:
        state = table.exists()
        old_lines = table.read_part("lines") if state else None
        touched = batch.select(F.col("l_orderkey").alias("order_id")).distinct()
        lines = store("lines", I.upsert_latest(old_lines, batch, keys))
        touched_lines = lines.join(touched.withColumnRenamed("order_id", "l_orderkey"), "l_orderkey", "left_semi")
        fresh = enrich.order_line_rollup(stage_lineitems(touched_lines))
        old_rollup = table.read_part("rollup") if state else None
        store("rollup", _merge_keyed(old_rollup, fresh, ["order_id"]))

    return merge_batches(read_stream(spark, location, "order_lines"), root, "batch", apply).read_part("rollup")


def stream_snapshot_orders(spark: SparkSession, location: str, workdir: str | None = None) -> DataFrame:
    """Order history built from the change feed read as a stream, rows arriving in any order.

    Each batch adds its distinct change rows to the stored rows and rebuilds
    the history of the orders it touches; a row older than rows already seen
    lands in its place in time, splitting or restoring versions.
    """
    root = stream_root(spark, location, "snapshot_orders", workdir)

    def apply(batch: DataFrame, table: VersionedTable, store) -> None:
        fresh_rows = H.stage_updates(batch)
        H.validate_batches(fresh_rows)
        state = table.exists()
        old_rows = table.read_part("rows") if state else None
        if old_rows is None:
            rows = store("rows", fresh_rows)
        else:
            key = ["order_id", "extracted_at"]
            H.reject_conflicts(old_rows, fresh_rows, key)
            rows = store("rows", old_rows.unionByName(fresh_rows.join(old_rows.select(*key), key, "left_anti")))
        touched = fresh_rows.select("order_id").distinct()
        rebuilt = H.versions_from_rows(rows.join(touched, "order_id", "left_semi"))
        old_history = table.read_part("history") if state else None
        history = rebuilt if old_history is None else old_history.join(touched, "order_id", "left_anti").unionByName(rebuilt)
        store("history", history)

    return merge_batches(read_stream(spark, location, "order_updates"), root, "batch", apply).read_part("history")


def stream_monthly_revenue(spark: SparkSession, location: str, workdir: str | None = None) -> DataFrame:
    """Monthly revenue by segment and geography, kept current as header and line loads stream in.

    Both streams feed the incremental order state; after each batch the
    months touched by its orders (before and after the change) are
    recomputed and merged into the monthly table.
    """
    root = stream_root(spark, location, "monthly_revenue", workdir)
    dims = I.Dimensions(spark, location)
    empty_headers = spark.createDataFrame([], SOURCES["order_headers"].schema)
    empty_lines = spark.createDataFrame([], SOURCES["order_lines"].schema)

    def step(new_headers: DataFrame, new_lines: DataFrame, table: VersionedTable, store) -> None:
        state = I.read_state(table) if table.exists() else None
        updated = I.apply_loads(state, new_headers, new_lines, dims, store)
        touched = (
            new_headers.select(F.col("o_orderkey").alias("order_id"))
            .unionByName(new_lines.select(F.col("l_orderkey").alias("order_id")))
            .distinct()
        )
        months = updated["mart_orders"].join(touched, "order_id", "left_semi").select("order_month")
        if state is not None:
            months = months.unionByName(state["mart_orders"].join(touched, "order_id", "left_semi").select("order_month"))
        months = months.distinct()
        fresh = marts.mart_revenue_by_month(
            updated["mart_orders"].join(months, "order_month", "left_semi").drop("order_month", "order_year")
        )
        old = table.read_part("monthly") if state is not None else None
        if old is not None:
            old = old.join(months, old["order_month"].eqNullSafe(months["order_month"]), "left_anti")
        store("monthly", fresh if old is None else old.unionByName(fresh))

    table = merge_batches(
        read_stream(spark, location, "order_headers"),
        root,
        "headers_batch",
        lambda b, t, store: step(b, empty_lines, t, store),
    )
    table = merge_batches(
        read_stream(spark, location, "order_lines"),
        root,
        "lines_batch",
        lambda b, t, store: step(empty_headers, b, t, store),
    )
    return table.read_part("monthly")
