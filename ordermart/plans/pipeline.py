"""Full builds, the 67-rule test run, and the scheduled daily refresh with its run log.

``build_models`` publishes the seven staging views and line enrichment as
views and writes the four marts as tables.  The order mart is written first and
the others are built from stored marts, so the large joins run once.  Tests run
against the stored marts, so each rule scans a table rather than re-planning
the whole model chain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.expressions import as_date, as_timestamp
from ordermart.operators.ranking import latest_per_key
from ordermart.plans import marts
from ordermart.plans.checks import rule_history_path, run_rules, utc_now
from ordermart.plans.models import Models, latest_order_date, location_root
from ordermart.plans.rules import ALL_RULES, MART_RULE_SET, STAGING_RULE_SET
from ordermart.plans.snapshots import apply_extracts, history_table
from ordermart.sources.io import VersionedTable, append_rows, publish_view, read_appended, read_source
from ordermart.sources.schemas import REFRESH_LOG

MART_NAMES = ("mart_orders", "mart_customers", "mart_customers_rfm", "mart_revenue_by_month")
VIEW_NAMES = (
    "stg_orders",
    "stg_lineitems",
    "stg_customers",
    "stg_parts",
    "stg_suppliers",
    "stg_nations",
    "stg_regions",
    "lineitems_enriched",
)

BUILD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("materialized", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


class Warehouse:
    """Published views and stored marts of one source location."""

    def __init__(self, spark: SparkSession, location: str, workdir: str | None = None):
        self.spark = spark
        self.location = location
        self.workdir = workdir
        self.root = f"{location_root(spark, location, workdir)}/marts"
        self.run_log = f"{location_root(spark, location, workdir)}/refresh_log"
        self.rule_history = rule_history_path(spark, location, workdir)
        self.models: Models | None = None

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def build_staging(self) -> dict[str, DataFrame]:
        """Check the declared sources and publish the staging views."""
        self.models = Models(self.spark, self.location, publish_views=True, workdir=self.workdir)
        views = dict(self.models.staged.by_view_name())
        views["lineitems_enriched"] = publish_view(self.models.lineitems_enriched, "lineitems_enriched")
        return views

    def build_marts(self, as_of=None) -> dict[str, DataFrame]:
        """Write the four marts, each replaced in full; all but the first are built from stored ones."""
        if self.models is None:
            self.build_staging()
        m = self.models
        as_of = as_date(as_of) if as_of is not None else latest_order_date(m.staged.orders)
        orders = self.table("mart_orders").commit(marts.mart_orders(m.orders_enriched))
        customers = self.table("mart_customers").commit(marts.mart_customers(orders))
        return {
            "mart_orders": orders,
            "mart_customers": customers,
            "mart_revenue_by_month": self.table("mart_revenue_by_month").commit(marts.mart_revenue_by_month(orders)),
            "mart_customers_rfm": self.table("mart_customers_rfm").commit(marts.mart_customers_rfm(customers, as_of)),
        }

    def stored_marts(self) -> dict[str, DataFrame]:
        return {name: self.table(name).read() for name in MART_NAMES}


def build_models(spark: SparkSession, location: str, as_of=None, workdir: str | None = None) -> DataFrame:
    """Build every model; report rows per model and how it is materialised."""
    wh = Warehouse(spark, location, workdir)
    views = wh.build_staging()
    stored = wh.build_marts(as_of)
    rows = [(name, "view", views[name].count()) for name in VIEW_NAMES]
    rows += [(name, "table", stored[name].count()) for name in MART_NAMES]
    return spark.createDataFrame(rows, BUILD_REPORT_SCHEMA)


def test_models(
    spark: SparkSession, location: str, as_of=None, run_at=None, workdir: str | None = None
) -> DataFrame:
    """Build the models, then run the 67 data tests on staging and the stored marts."""
    wh = Warehouse(spark, location, workdir)
    models = dict(wh.build_staging())
    models.update(wh.build_marts(as_of))
    return run_rules(spark, models, ALL_RULES, wh.rule_history, run_at)


REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("failed_rules", T.LongType()),
    ]
)


def daily_refresh(
    spark: SparkSession,
    location: str,
    as_of=None,
    run_at=None,
    on_failure: str = "stop",
    workdir: str | None = None,
) -> DataFrame:
    """Build staging, test it, build the marts, test them, then snapshot orders.

    Under ``on_failure='stop'`` a failing test stage skips every later stage,
    which then changes nothing; under ``'report'`` all stages run.  Each stage
    is logged when it starts and when it ends, also if it raises; see
    :func:`pipeline_run_log`.
    """
    if on_failure not in ("stop", "report"):
        raise ValueError("on_failure must be 'stop' or 'report'")
    run_at = as_timestamp(run_at) or utc_now()
    wh = Warehouse(spark, location, workdir)
    models: dict[str, DataFrame] = {}

    def tested(rule_set) -> int:
        return run_rules(spark, models, rule_set, wh.rule_history, run_at).where("failures > 0").count()

    def snapshot() -> None:
        apply_extracts(spark, read_source(spark, location, "order_updates"), history_table(spark, location, workdir))

    stages: list[tuple[str, Callable[[], int | None]]] = [
        ("build_staging", lambda: models.update(wh.build_staging())),
        ("test_staging", lambda: tested(STAGING_RULE_SET)),
        ("build_marts", lambda: models.update(wh.build_marts(as_of))),
        ("test_marts", lambda: tested(MART_RULE_SET)),
        ("snapshot", snapshot),
    ]

    def log(stage: str, status: str, failed_rules=None, started_at=None, ended_at=None, error=None) -> None:
        row = (run_at, stage, status, failed_rules, started_at, ended_at, error, utc_now())
        append_rows(spark, wh.run_log, [row], REFRESH_LOG.schema)

    report: list[tuple[str, str, int | None]] = []
    for stage, work in stages:
        if on_failure == "stop" and any(status == "fail" for _, status, _ in report):
            report.append((stage, "skipped", None))
            log(stage, "skipped")
            continue
        started_at = utc_now()
        log(stage, "running", started_at=started_at)
        try:
            failed_rules = work()
        except Exception as exc:
            log(stage, "error", None, started_at, utc_now(), str(exc))
            raise
        report.append((stage, "fail" if failed_rules else "pass", failed_rules))
        log(*report[-1], started_at, utc_now())
    return spark.createDataFrame(report, REFRESH_SCHEMA)


def pipeline_run_log(spark: SparkSession, location: str, workdir: str | None = None) -> DataFrame:
    """Outcome, failed rules, duration and error of every scheduled run and stage.

    Reads the source's ``refresh_log`` and the stages that :func:`daily_refresh` logged.  The newest row of a run
    and stage counts, so a run started again under the same time replaces the stages it reached, and a stage
    that never reported its end stays 'running'.
    """
    logged = read_source(spark, location, REFRESH_LOG.name)
    own = read_appended(spark, Warehouse(spark, location, workdir).run_log, logged.schema)
    newest = latest_per_key(logged.unionByName(own), ["run_at", "stage"], [F.col("logged_at").desc()])
    seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / F.lit(1e6)
    return newest.select("run_at", "stage", "status", "failed_rules", "started_at", "ended_at", seconds.alias("run_seconds"), "error")
