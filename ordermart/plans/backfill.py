"""Data tests as of past moments, so that quality trends reach back before the tests ran daily.

A run at a moment sees only the order and line loads up to it.  Lines are summed once, by order and by the first
run that sees them, and the order marts of all runs share the rows that are the same in them.  The monthly
marts come out of one job, too, those of customers run by run; the tests then go over each model once for all runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.expressions import as_timestamp
from ordermart.operators import enrich
from ordermart.operators import quality as Q
from ordermart.operators.staging import Staged, load_staged
from ordermart.plans import marts
from ordermart.plans.checks import HISTORY_SCHEMA, rule_history_path, utc_now
from ordermart.plans.models import location_root, retained_customers
from ordermart.plans.rules import ALL_RULES
from ordermart.sources.io import append_rows

FIRST_OF_MONTHS = tuple(dt.datetime(2025, month, 1, 6) for month in range(1, 8))
AT_ONCE = 4


def _first_run(loads: DataFrame, runs: Sequence[dt.datetime]) -> DataFrame:
    """The loads that some run sees, with ``first_run``, the position in ``runs`` of the first that does."""
    seen = [F.when(F.col("loaded_at") <= F.lit(r).cast("timestamp_ntz"), F.lit(k)) for k, r in enumerate(runs)]
    return loads.withColumn("first_run", F.coalesce(*seen)).where("first_run is not null")


def orders_by_run(staged: Staged, customers: DataFrame, runs: Sequence[dt.datetime]) -> DataFrame:
    """The order marts of all runs: a row belongs to the runs ``since`` to ``until``, positions in ``runs``.

    An order gets another row only where a run sees more of its lines than the one before.
    """
    keyed = F.struct(F.col("first_run"), F.col("order_id"))
    parts = enrich.order_line_rollup(_first_run(staged.lineitems, runs).withColumn("order_id", keyed))
    rollups = enrich.combined_rollups(parts.select("order_id.*", *enrich.ROLLUP_MEASURES), len(runs))
    span = ("first_run", "since", "until")
    enriched = enrich.orders_enriched(_first_run(staged.orders, runs), customers, staged.nations, staged.regions, rollups, span)
    seen = marts.mart_orders(enriched, span).withColumn("until", F.coalesce("until", F.lit(len(runs) - 1))).where("until >= first_run")
    return seen.withColumn("since", F.greatest("since", "first_run")).drop("first_run")


def test_history_backfill(spark: SparkSession, location: str, runs: Sequence = FIRST_OF_MONTHS, workdir: str | None = None) -> DataFrame:
    """Run all data tests as of each moment in ``runs`` and keep the results in the history of test runs.

    One row for each run and rule.  Running a moment again replaces its results.
    """
    runs = sorted({as_timestamp(r) for r in runs})
    last = F.lit(len(runs) - 1)
    folder = f"{location_root(spark, location, workdir)}/test_backfill/{uuid.uuid4().hex}"
    staged = load_staged(spark, location, publish=False)
    orders_by_run(staged, retained_customers(staged.customers, location, workdir), runs).write.parquet(f"{folder}/mart_orders")
    all_orders = spark.read.parquet(f"{folder}/mart_orders")

    def stored(name: str, k: int, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}/run={k}")
        return spark.read.parquet(f"{folder}/{name}/run={k}")

    def build(k: int) -> None:
        orders = all_orders.where((F.col("since") <= k) & (F.col("until") >= k)).drop("since", "until")
        customers = stored("mart_customers", k, marts.mart_customers(orders))
        stored("mart_customers_rfm", k, marts.mart_customers_rfm(customers, runs[k].date()))

    with ThreadPoolExecutor(AT_ONCE) as pool:
        monthly = pool.submit(marts.mart_revenue_by_month(all_orders, len(runs)).write.parquet, f"{folder}/mart_revenue_by_month")
        list(pool.map(build, range(len(runs))))
        monthly.result()
    models = {name: df.withColumns({"since": F.lit(0), "until": last}) for name, df in staged.by_view_name().items()}
    for name, loads in (("stg_orders", staged.orders), ("stg_lineitems", staged.lineitems)):
        models[name] = _first_run(loads, runs).withColumnRenamed("first_run", "since").withColumn("until", last)
    models["mart_orders"] = all_orders
    for name in ("mart_customers", "mart_customers_rfm", "mart_revenue_by_month"):
        models[name] = spark.read.parquet(f"{folder}/{name}").withColumns({"since": F.col("run"), "until": F.col("run")})
    checked = {(r.model_name, r.run): r.rows_checked for r in Q.row_counts(models, ALL_RULES.models, len(runs)).collect()}
    found = Q.with_status(Q.evaluate_rules(models, ALL_RULES, len(runs))).collect()
    now = utc_now()
    rows = [(runs[r.run], r.model_name, r.column_name, r.test_name, r.failures, checked[r.model_name, r.run], r.status, now) for r in found]
    append_rows(spark, rule_history_path(spark, location, workdir), rows, HISTORY_SCHEMA)
    return spark.createDataFrame(rows, HISTORY_SCHEMA).drop("logged_at")
