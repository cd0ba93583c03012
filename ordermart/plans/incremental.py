"""Incremental order and customer marts.

State:

* ``headers`` - each order's latest header load so far;
* ``lines`` - each (order, line number)'s latest line load so far, including
  lines whose order header has not arrived yet (they are held, not dropped);
* ``mart_orders`` - one row per order with a header, keyed by ``order_id``;
* ``mart_customers`` - one row per non-NULL customer of those orders.

A run takes the loads with ``loaded_at`` in (previous cutoff, cutoff], folds
them into the latest-load tables, recomputes the order rows of every order
touched by a new header or line, and recomputes the customers of those orders
before and after the change, so an order moving between customers updates
both and a customer left with no orders disappears.  Only partitions with a
changed row are written again: the months of the touched orders and the
buckets of their customers.  Loads are kept as staged, without the columns
that no mart reads, such as comments, which make up most of their size; lines
keep their rates, which take less room than the net amounts they give.  The result equals a full build at the cutoff,
however the loads were split into runs; rerunning a cutoff that is already
applied changes nothing, and a stopped run is repeated from the last cutoff.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.expressions import as_timestamp, line_amounts
from ordermart.operators import enrich
from ordermart.operators.ranking import latest_per_key
from ordermart.operators.staging import stage_customers, stage_lineitems, stage_nations, stage_orders, stage_regions
from ordermart.plans import marts
from ordermart.plans.models import location_root, retained_customers
from ordermart.sources.io import VersionedTable, append_rows, read_appended, read_source, remove_folder, utc_now
from ordermart.sources.partitions import PartitionedTable

HEADER_KEY = ["o_orderkey"]
LINE_KEY = ["l_orderkey", "l_linenumber"]
KEPT_OF_HEADERS = ("order_id", "customer_id", "order_status", "order_date", "order_priority", "order_total_price", "loaded_at")
KEPT_OF_LINES = ("order_id", "line_number", "gross_amount", "discount_rate", "tax_rate", "return_flag", "ship_date", "days_late", "loaded_at")


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    return latest_per_key(df, keys, [F.col("loaded_at").desc()])


class Dimensions:
    """Customers (exact repeats collapsed), nations and regions of one location."""

    def __init__(self, spark: SparkSession, location: str, workdir: str | None = None):
        customers = stage_customers(read_source(spark, location, "customer_accounts")).dropDuplicates()
        self.customers = retained_customers(customers, location, workdir)
        self.nations = stage_nations(read_source(spark, location, "geo_nations"))
        self.regions = stage_regions(read_source(spark, location, "geo_regions"))


def order_rows(headers: DataFrame, lines: DataFrame, dims: Dimensions) -> DataFrame:
    """Order-mart rows from latest header loads and latest line loads."""
    return staged_order_rows(stage_orders(headers), stage_lineitems(lines), dims)


def staged_order_rows(orders: DataFrame, lines: DataFrame, dims: Dimensions) -> DataFrame:
    rollup = enrich.order_line_rollup(lines)
    return marts.mart_orders(enrich.orders_enriched(orders, dims.customers, dims.nations, dims.regions, rollup))


def full_build(spark: SparkSession, location: str, cutoff) -> dict[str, DataFrame]:
    """The incremental marts computed from scratch at ``cutoff`` (the reference the runs must equal)."""
    cutoff = F.lit(as_timestamp(cutoff)).cast("timestamp_ntz")
    headers = _latest(read_source(spark, location, "order_headers").where(F.col("loaded_at") <= cutoff), HEADER_KEY)
    lines = _latest(read_source(spark, location, "order_lines").where(F.col("loaded_at") <= cutoff), LINE_KEY)
    mo = order_rows(headers, lines, Dimensions(spark, location))
    return {"mart_orders": mo, "mart_customers": marts.mart_customers(mo)}


def upsert_latest(state: DataFrame | None, new: DataFrame, keys: list[str]) -> DataFrame:
    """Latest load per key after adding ``new`` to ``state`` (which holds one row per key).

    Only keys present in ``new`` are re-ranked; the rest of the state passes
    through an anti join, so the shuffle and sort cover the delta, not the
    whole table.
    """
    if state is None:
        return _latest(new, keys)
    touched = new.select(*keys).distinct()
    kept = state.join(touched, keys, "left_anti")
    changed = _latest(state.join(touched, keys, "left_semi").unionByName(new), keys)
    return kept.unionByName(changed)


def _keep(name: str, df: DataFrame) -> DataFrame:
    return df


def apply_loads(
    state: dict[str, DataFrame] | None,
    new_headers: DataFrame,
    new_lines: DataFrame,
    dims: Dimensions,
    store: Callable[[str, DataFrame], DataFrame] = _keep,
) -> dict[str, DataFrame]:
    """Fold new header and line loads into the state; returns the four new tables.

    ``store(name, df)`` is called on each table as soon as it is built and its
    result is used by the tables built after it; a committing caller stores
    the table and returns it read back, which cuts the lineage between steps.
    """
    if state is None:
        headers = store("headers", _latest(new_headers, HEADER_KEY))
        lines = store("lines", _latest(new_lines, LINE_KEY))
        mo = store("mart_orders", order_rows(headers, lines, dims))
        mc = store("mart_customers", marts.mart_customers(mo))
        return {"headers": headers, "lines": lines, "mart_orders": mo, "mart_customers": mc}

    touched = (
        new_headers.select(F.col("o_orderkey").alias("order_id"))
        .unionByName(new_lines.select(F.col("l_orderkey").alias("order_id")))
        .distinct()
    )
    headers = store("headers", upsert_latest(state["headers"], new_headers, HEADER_KEY))
    lines = store("lines", upsert_latest(state["lines"], new_lines, LINE_KEY))
    touched_headers = headers.join(touched.withColumnRenamed("order_id", "o_orderkey"), "o_orderkey", "left_semi")
    touched_lines = lines.join(touched.withColumnRenamed("order_id", "l_orderkey"), "l_orderkey", "left_semi")
    fresh_orders = order_rows(touched_headers, touched_lines, dims)
    old_orders = state["mart_orders"]
    mo = store("mart_orders", old_orders.join(touched, "order_id", "left_anti").unionByName(fresh_orders))

    moved = (
        old_orders.join(touched, "order_id", "left_semi")
        .select("customer_id")
        .unionByName(mo.join(touched, "order_id", "left_semi").select("customer_id"))
        .where(F.col("customer_id").isNotNull())
        .distinct()
    )
    fresh_customers = marts.mart_customers(mo.join(moved, "customer_id", "left_semi"))
    mc = store(
        "mart_customers", state["mart_customers"].join(moved, "customer_id", "left_anti").unionByName(fresh_customers)
    )
    return {"headers": headers, "lines": lines, "mart_orders": mo, "mart_customers": mc}


RUN_LOG = T.StructType([T.StructField(c, T.TimestampNTZType()) for c in ("since", "until", "finished_at")])
CUSTOMER_BUCKETS = 256


class OrderMarts:
    """The stored state of one location: orders by month, customers by a hash of their id."""

    def __init__(self, spark: SparkSession, location: str, workdir: str | None = None):
        self.spark = spark
        self.root = f"{location_root(spark, location, workdir)}/incremental/rates"
        month = F.coalesce(F.date_format("order_date", "'m'yyyy-MM"), F.lit("none"))
        self.tables = {name: PartitionedTable(spark, f"{self.root}/{name}", month) for name in ("headers", "lines", "mart_orders")}
        bucket = F.concat(F.lit("b"), F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_BUCKETS)))
        self.tables["mart_customers"] = PartitionedTable(spark, f"{self.root}/mart_customers", bucket)

    def cutoff(self) -> dt.datetime | None:
        """The cutoff of the last finished run."""
        return read_appended(self.spark, f"{self.root}/runs", RUN_LOG).agg(F.max("until")).first()[0]

    def read(self) -> dict[str, DataFrame] | None:
        return {name: table.read() for name, table in self.tables.items() if table.exists()} or None

    def _known(self, name: str, keys: DataFrame, new: DataFrame) -> DataFrame:
        """Stored rows of ``keys`` and ``new`` ones."""
        table = self.tables[name]
        return table.read().join(keys, keys.columns, "left_semi").unionByName(new) if table.exists() else new

    def apply(self, new_headers: DataFrame, new_lines: DataFrame, dims: Dimensions, since: dt.datetime | None, until: dt.datetime) -> None:
        """Fold in the loads after ``since`` up to ``until``.

        Applying loads again changes nothing, so a run that stopped is repeated from ``since``.  Only what an order's
        customer was before the change would be lost with the old row; it is stored first.
        """
        scratch = f"{self.root}/scratch-{uuid.uuid4().hex}"

        def stored(name: str, df: DataFrame) -> DataFrame:
            df.write.option("compression", "zstd").parquet(f"{scratch}/{name}")
            return self.spark.read.parquet(f"{scratch}/{name}")

        new_headers = stage_orders(new_headers).select(*KEPT_OF_HEADERS)
        new_lines = stage_lineitems(new_lines).select(*KEPT_OF_LINES)
        orders = stored("orders", new_headers.select("order_id").union(new_lines.select("order_id")).distinct())
        # Dealing loads out by order first spares a sort of all of them before the shuffle, and lines a second shuffle.
        headers = stored("headers", _latest(self._known("headers", orders, new_headers).repartition("order_id"), ["order_id"]))
        lines = _latest(self._known("lines", orders, new_lines).repartition("order_id"), ["order_id", "line_number"])
        lines = stored("lines", lines.join(headers.select("order_id", "order_date"), "order_id", "left"))
        net, taxed = line_amounts("gross_amount", "discount_rate", "tax_rate")
        fresh = stored("mart_orders", staged_order_rows(headers, lines.withColumns({"net_amount": net, "net_amount_with_tax": taxed}), dims))

        touched = f"{self.root}/touched_customers/since={since.isoformat() if since else 'start'}".replace(":", "-")
        self._known("mart_orders", orders, fresh).select("customer_id").where("customer_id is not null").distinct().write.mode("append").parquet(touched)
        customers = self.spark.read.parquet(touched).distinct()

        self.tables["headers"].merge(headers, orders)
        self.tables["lines"].merge(lines, orders, extra=("order_date",))
        self.tables["mart_orders"].merge(fresh, orders)
        theirs = self.tables["mart_orders"].read().join(customers, "customer_id", "left_semi") if self.tables["mart_orders"].exists() else fresh
        self.tables["mart_customers"].merge(stored("mart_customers", marts.mart_customers(theirs)), customers)
        append_rows(self.spark, f"{self.root}/runs", [(since, until, utc_now())], RUN_LOG)
        remove_folder(self.spark, scratch)


def read_state(table: VersionedTable) -> dict[str, DataFrame] | None:
    if not table.exists():
        return None
    return {name: table.read_part(name) for name in ("headers", "lines", "mart_orders", "mart_customers")}


def latest_load_time(spark: SparkSession, location: str) -> dt.datetime | None:
    h = read_source(spark, location, "order_headers").agg(F.max("loaded_at")).first()[0]
    line = read_source(spark, location, "order_lines").agg(F.max("loaded_at")).first()[0]
    stamps = [t for t in (h, line) if t is not None]
    return max(stamps) if stamps else None


def run_to_cutoff(spark: SparkSession, location: str, cutoff=None, workdir: str | None = None) -> dict[str, DataFrame]:
    """One incremental run from the recorded cutoff to ``cutoff`` (default: the newest load)."""
    cutoff = as_timestamp(cutoff) or latest_load_time(spark, location) or dt.datetime(1970, 1, 1)
    state = OrderMarts(spark, location, workdir)
    previous = state.cutoff()
    if previous is None or cutoff > previous:
        window = F.col("loaded_at") <= F.lit(cutoff).cast("timestamp_ntz")
        if previous is not None:
            window = window & (F.col("loaded_at") > F.lit(previous).cast("timestamp_ntz"))
        new_headers, new_lines = (read_source(spark, location, name).where(window) for name in ("order_headers", "order_lines"))
        state.apply(new_headers, new_lines, Dimensions(spark, location, workdir), previous, cutoff)
    return state.read()


def incremental_mart_orders(spark: SparkSession, location: str, cutoff=None, workdir: str | None = None) -> DataFrame:
    """The order mart kept current by merging only orders whose header or lines arrived since the last run."""
    return run_to_cutoff(spark, location, cutoff, workdir)["mart_orders"]


def incremental_customer_mart(spark: SparkSession, location: str, cutoff=None, workdir: str | None = None) -> DataFrame:
    """The customer mart kept current by recomputing only customers whose orders changed."""
    return run_to_cutoff(spark, location, cutoff, workdir)["mart_customers"]
