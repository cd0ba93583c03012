"""Quality checks find planted violations; source contracts stop bad sources before staging."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.operators.quality import Rule, RuleSet
from ordermart.operators.staging import load_staged
from ordermart.plans import checks, pipeline
from ordermart.sources.io import SourceContractError, read_source
from ordermart.sources.schemas import CUSTOMER_ACCOUNTS, ORDER_HEADERS, ORDER_LINES, RULE_RESULTS

D = Decimal
T0 = dt.datetime(2025, 6, 1, 8, 0)


def make_location(spark, base: str, tables: dict) -> str:
    """A source location holding the given tables and links to the others in ``base``."""
    loc = tempfile.mkdtemp(prefix="location-", dir="/tmp")
    for name in os.listdir(base):
        table = name.removesuffix(".parquet")
        if table not in tables:
            os.symlink(os.path.join(base, name), os.path.join(loc, name))
    for table, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(loc, f"{table}.parquet"))
    return loc


# Made-up order loads: NULLs, an unknown customer, an unaccepted and a lower-case status, a repeated key.
ORDERS = [
    (1, 100, "O", D("10.00"), dt.date(2025, 1, 1), "1-URGENT", "c", 0, "x", T0),
    (1, 100, "O", D("10.00"), dt.date(2025, 1, 1), "1-URGENT", "c", 0, "x", T0),
    (2, None, "F", None, dt.date(2025, 1, 2), None, "c", 0, "x", T0),
    (3, 999, "X", D("5.00"), dt.date(2025, 1, 3), "2-HIGH", "c", 0, "x", T0),
    (4, 100, "f", D("7.00"), dt.date(2025, 1, 4), "2-HIGH", "c", 0, "x", T0),
    (5, 100, None, D("7.00"), dt.date(2025, 1, 5), "2-HIGH", "c", 0, "", T0),
]
CUSTOMERS = [
    (100, "Customer#100", "addr", 1, "p", D("1.00"), "BUILDING", "c"),
    (101, "Customer#101", "addr", 1, "p", D("1.00"), "BUILDING ", "c"),
    (102, None, "addr", 99, None, None, None, "c"),
    (102, None, "addr", 99, None, None, None, "c"),
]
LINES = [
    (1, 1, 1, 1, D("1"), D("10.00"), D("0.05"), D("0.00"), "R", "F", dt.date(2025, 1, 5), dt.date(2025, 1, 6), dt.date(2025, 1, 7), "i", "AIR", "x", T0),
    (1, 1, 1, 2, D("1"), D("10.00"), D("1.50"), D("0.00"), "r", "F", dt.date(2025, 1, 5), None, None, "i", "air", "x", T0),
    (77, 1, 1, 1, D("0"), None, None, D("0.00"), None, "O", dt.date(2025, 1, 5), None, None, "i", "Truck ", "x", T0),
]


@pytest.fixture(scope="module")
def planted(spark, sf0001):
    return make_location(
        spark,
        sf0001,
        {
            "order_headers": spark.createDataFrame(ORDERS, ORDER_HEADERS.schema),
            "customer_accounts": spark.createDataFrame(CUSTOMERS, CUSTOMER_ACCOUNTS.schema),
            "order_lines": spark.createDataFrame(LINES, ORDER_LINES.schema),
        },
    )


def test_not_null_lists_each_missing_value(spark, planted):
    got = sorted((r["order_id"], r["column_name"]) for r in checks.check_not_null(spark, planted).collect())
    assert got == [(2, "customer_id"), (2, "order_total_price"), (5, "order_status")]


def test_unique_counts_repeated_keys(spark, planted):
    got = {(r["model_name"], r["key_value"]): r["row_count"] for r in checks.check_unique(spark, planted).collect()}
    assert got[("stg_orders", 1)] == 2 and got[("stg_customers", 102)] == 2
    assert not any(model == "stg_orders" and key != 1 for model, key in got)


def test_accepted_values_are_exact(spark, planted):
    got = {(r["column_name"], r["value"]): r["row_count"] for r in checks.check_accepted_values(spark, planted).collect()}
    assert got == {("order_status", "X"): 1, ("order_status", "f"): 1, ("return_flag", "r"): 1, ("market_segment", "BUILDING "): 1}


def test_range_and_relationships(spark, planted):
    assert [r["discount_rate"] for r in checks.check_accepted_range(spark, planted).collect()] == [D("1.50")]
    got = sorted((r["rule"], r["child_key"], r["parent_key"]) for r in checks.check_relationships(spark, planted).collect())
    assert got == [("lines_to_orders", 77, 77), ("orders_to_customers", 3, 999)]


def test_rule_suite_reports_every_rule_on_planted_data(spark, planted):
    staged = load_staged(spark, planted).by_view_name()
    from ordermart.plans.rules import STAGING_RULE_SET

    report = {(r["model_name"], r["column_name"], r["test_name"]): r for r in checks.run_rules(spark, staged, STAGING_RULE_SET, None).collect()}
    assert len(report) == 27
    assert report[("stg_orders", "order_id", "unique")]["failures"] == 1
    assert report[("stg_orders", "order_status", "accepted_values")]["failures"] == 2
    assert report[("stg_lineitems", "discount_rate", "accepted_range")]["failures"] == 1
    assert report[("stg_lineitems", "gross_amount", "not_null")]["failures"] == 1
    assert report[("stg_orders", "customer_id", "relationships")]["failures"] == 1
    assert report[("stg_regions", "region_id", "unique")]["status"] == "pass"


def test_missing_or_mistyped_column_fails_before_staging(spark, sf0001):
    missing = make_location(spark, sf0001, {"order_headers": read_source(spark, sf0001, "order_headers").drop("o_clerk")})
    with pytest.raises(SourceContractError):
        load_staged(spark, missing)
    report = {(r["table_name"], r["column_name"]): r for r in checks.check_source_contract(spark, missing).collect()}
    assert report[("order_headers", "o_clerk")]["present"] is False
    assert report[("order_headers", "o_clerk")]["type_ok"] is None

    mistyped = make_location(
        spark,
        sf0001,
        {"order_lines": read_source(spark, sf0001, "order_lines").withColumn("l_discount", F.col("l_discount").cast("double"))},
    )
    with pytest.raises(SourceContractError):
        read_source(spark, mistyped, "order_lines")
    report = {(r["table_name"], r["column_name"]): r for r in checks.check_source_contract(spark, mistyped).collect()}
    assert report[("order_lines", "l_discount")]["type_ok"] is False
    assert report[("order_lines", "l_discount")]["bad_values"] is None


def test_volume_flags_empty_and_out_of_bounds(spark, sf0001):
    empty = make_location(spark, sf0001, {"supply_firms": read_source(spark, sf0001, "supply_firms").limit(0)})
    got = {r["table_name"]: r["status"] for r in checks.check_volume(spark, empty, bounds={"geo_nations": (1, 10)}).collect()}
    assert got["supply_firms"] == "error" and got["geo_nations"] == "error" and got["order_lines"] == "pass"


def test_freshness_thresholds(spark, sf0001):
    newest = read_source(spark, sf0001, "order_headers").agg(F.max("loaded_at")).first()[0]
    at_seven = {r["source_table"]: r for r in checks.source_freshness(spark, sf0001, now=newest + dt.timedelta(days=7)).collect()}
    assert at_seven["order_headers"]["status"] == "pass"
    assert at_seven["order_headers"]["age_seconds"] == 7 * 86400
    past = checks.source_freshness(spark, sf0001, now=newest + dt.timedelta(days=7, microseconds=1)).collect()
    assert {r["status"] for r in past if r["max_loaded_at"] == newest} == {"warn"}
    later = {r["source_table"]: r["status"] for r in checks.source_freshness(spark, sf0001, now=newest + dt.timedelta(days=8)).collect()}
    assert later["order_headers"] == "warn"
    much_later = {r["source_table"]: r["status"] for r in checks.source_freshness(spark, sf0001, now=newest + dt.timedelta(days=31)).collect()}
    assert much_later["order_headers"] == "error"


def test_quality_trend_needs_strict_rises_over_usable_runs(spark):
    def run(day, failures, checked=100):
        return (dt.datetime(2025, 6, day), "m", "c", "not_null", failures, checked, "fail")

    # Made-up result history: rule "c" rises over its last three usable runs despite a NULL run and a
    # missing day; a copy of a row counts once.
    rows = [run(1, 1), run(2, 2), run(3, None), run(5, 3), run(6, 4), run(6, 4)]
    rows += [(dt.datetime(2025, 6, d), "m", "flat", "unique", 1, 100, "fail") for d in (1, 2, 3, 4)]
    df = spark.createDataFrame(rows, RULE_RESULTS.schema)
    got = {r["column_name"]: r for r in checks.quality_trend(spark, "", results=df).collect()}
    assert got["c"]["rising"] is True and got["c"]["last_rate"] == 0.04
    assert got["flat"]["rising"] is False


def test_rule_set_is_the_one_in_the_result_history(spark, sf001):
    from ordermart.plans.rules import ALL_RULES

    history = read_source(spark, sf001, "rule_results").select("model_name", "column_name", "test_name").distinct()
    assert {tuple(r) for r in history.collect()} == {(r.model, r.column, r.test) for r in ALL_RULES.rules}


def test_daily_refresh_stops_or_reports(spark, sf001):
    workdir = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    stop = {r["stage"]: (r["status"], r["failed_rules"]) for r in pipeline.daily_refresh(spark, sf001, workdir=workdir).collect()}
    assert stop["build_staging"] == ("pass", None)
    assert stop["test_staging"][0] == "fail" and stop["test_staging"][1] > 0
    assert {stop[s][0] for s in ("build_marts", "test_marts", "snapshot")} == {"skipped"}
    # Skipped stages changed nothing: no mart was written.
    assert not pipeline.Warehouse(spark, sf001, workdir).table("mart_orders").exists()

    report = {r["stage"]: r["status"] for r in pipeline.daily_refresh(spark, sf001, on_failure="report", workdir=workdir).collect()}
    assert report["test_staging"] == "fail" and report["build_marts"] == "pass" and report["snapshot"] == "pass"
    first = pipeline.Warehouse(spark, sf001, workdir).table("mart_orders").read()
    pipeline.daily_refresh(spark, sf001, on_failure="report", workdir=workdir)
    second = pipeline.Warehouse(spark, sf001, workdir).table("mart_orders").read()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_run_log_keeps_the_last_attempt_and_errors(spark, sf0001, monkeypatch):
    workdir, run_at = tempfile.mkdtemp(prefix="refresh-", dir="/tmp"), dt.datetime(2030, 1, 1, 6)

    def logged():
        rows = pipeline.pipeline_run_log(spark, sf0001, workdir).where(F.col("run_at") == F.lit(run_at)).collect()
        assert len({r["stage"] for r in rows}) == len(rows)
        return {r["stage"]: r for r in rows}

    def broken(*_):
        raise RuntimeError("no space left")

    with monkeypatch.context() as patch:
        patch.setattr(pipeline.Warehouse, "build_marts", broken)
        with pytest.raises(RuntimeError):
            pipeline.daily_refresh(spark, sf0001, run_at=run_at, on_failure="report", workdir=workdir)
    first = logged()
    assert first["build_marts"]["status"] == "error" and first["build_marts"]["error"] == "no space left"
    assert first["build_marts"]["run_seconds"] >= 0 and "snapshot" not in first

    # Started again under the same time, the run replaces what was logged and stored before.
    pipeline.daily_refresh(spark, sf0001, run_at=run_at, workdir=workdir)
    second = logged()
    assert second["test_staging"]["status"] == "fail" and second["test_staging"]["failed_rules"] > 0
    assert {second[s]["status"] for s in ("build_marts", "test_marts", "snapshot")} == {"skipped"}
    history = checks.rule_history(spark, checks.rule_history_path(spark, sf0001, workdir))
    assert history.count() == history.select("model_name", "column_name", "test_name").distinct().count()


def test_stored_runs_reach_the_trend(spark, sf0001):
    rules = RuleSet([Rule("stg_orders", "customer_id", "not_null")])
    workdir = tempfile.mkdtemp(prefix="trend-", dir="/tmp")
    path = checks.rule_history_path(spark, sf0001, workdir)
    for day in range(1, 5):
        model = spark.range(100).select(F.when(F.col("id") >= day, F.col("id")).alias("customer_id"))
        for _ in range(2):
            checks.run_rules(spark, {"stg_orders": model}, rules, path, dt.datetime(2030, 1, day))
    trend = checks.stored_quality_trend(spark, sf0001, workdir=workdir)
    row = trend.where("model_name = 'stg_orders' and column_name = 'customer_id' and test_name = 'not_null'").first()
    assert row["rising"] is True and row["last_rate"] == 0.04


def test_build_models_counts(spark, sf001):
    got = {r["model"]: (r["materialized"], r["row_count"]) for r in pipeline.build_models(spark, sf001, workdir=tempfile.mkdtemp(dir="/tmp")).collect()}
    assert len(got) == 12
    assert got["stg_orders"] == ("view", read_source(spark, sf001, "order_headers").count())
    from ordermart.plans.models import Models

    models = Models(spark, sf001)
    assert got["mart_orders"] == ("table", models.orders_enriched.count())
    assert got["lineitems_enriched"] == ("view", models.lineitems_enriched.count())
    assert got["mart_customers"][1] == got["mart_customers_rfm"][1] == models.mart_customers.count()
