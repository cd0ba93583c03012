"""Backfilled test results equal those of a full build over the loads of the time, and reruns replace them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ordermart.operators import enrich
from ordermart.operators.staging import load_staged
from ordermart.plans import marts, pipeline
from ordermart.plans.backfill import orders_by_run
from ordermart.plans.backfill import test_history_backfill as backfill
from ordermart.plans.checks import rule_history, rule_history_path
from ordermart.sources.schemas import STAGED_SOURCES

RUN, EARLY = dt.datetime(2023, 3, 1, 6), dt.datetime(2000, 1, 1)


def test_backfill(spark, odd, tmp_path):
    workdir, cut = str(tmp_path / "state"), tmp_path / "cut"
    for name in STAGED_SOURCES:
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        seen = F.col("loaded_at") <= F.lit(RUN).cast("timestamp_ntz") if "loaded_at" in table.columns else F.lit(True)
        table.where(seen).write.parquet(str(cut / f"{name}.parquet"))
    want = pipeline.test_models(spark, str(cut), RUN.date(), workdir=workdir).collect()
    found = backfill(spark, odd, [RUN, EARLY], workdir).collect()
    assert len(found) == 134
    results = {(r.model_name, r.column_name, r.test_name): (r.failures, r.status) for r in found if r.run_at == RUN}
    assert results == {(r.model_name, r.column_name, r.test_name): (r.failures, r.status) for r in want}
    assert sum(failures > 0 for failures, _ in results.values()) > 5
    early = [r for r in found if r.run_at == EARLY and (r.model_name.startswith("mart") or r.model_name in ("stg_orders", "stg_lineitems"))]
    assert early and all((r.failures, r.rows_checked, r.status) == (0, 0, "pass") for r in early)
    again = backfill(spark, odd, [RUN], workdir).collect()
    assert sorted(again) == sorted(r for r in found if r.run_at == RUN)
    assert sorted(rule_history(spark, rule_history_path(spark, odd, workdir)).select(*found[0].__fields__).collect()) == sorted(found)


def test_runs_share_unchanged_orders(spark, odd):
    """An order has one row for all runs that see the same lines of it, and each run's marts are those of a plain build."""
    runs = [dt.datetime(2025, month, 1) for month in (1, 2, 3, 4)]
    staged = load_staged(spark, odd, publish=False)
    # Made-up loads (order, run that first sees it): 1 never changes, 2 gets a line late, 3 has its first line late, 4 has none.
    headers, lines = [(1, 0), (2, 0), (3, 1), (4, 2), (5, 4)], [(1, 0), (1, 0), (2, 0), (2, 2), (3, 3), (5, 0)]

    def loaded(template, rows):
        at = F.array(*[F.lit(r).cast("timestamp_ntz") for r in [*runs, dt.datetime(2025, 5, 1)]])
        keys = spark.createDataFrame(rows, "_order long, _run int")
        made = template.limit(1).crossJoin(keys).withColumn("order_id", F.col("_order")).withColumn("loaded_at", F.get(at, F.col("_run")))
        return made.select(template.columns)

    staged.orders, staged.lineitems = loaded(staged.orders, headers).localCheckpoint(), loaded(staged.lineitems, lines).localCheckpoint()
    found = orders_by_run(staged, staged.customers, runs).localCheckpoint()
    spans = sorted((r.order_id, r.since, r.until, r.line_item_count) for r in found.dropDuplicates(["order_id", "since"]).collect())
    assert spans == [(1, 0, 3, 2), (2, 0, 1, 1), (2, 2, 3, 2), (3, 1, 2, None), (3, 3, 3, 1), (4, 2, 3, None)]
    months = marts.mart_revenue_by_month(found, len(runs)).localCheckpoint()
    for k, run in enumerate(runs):
        seen = F.col("loaded_at") <= F.lit(run).cast("timestamp_ntz")
        rollup = enrich.order_line_rollup(staged.lineitems.where(seen))
        want = marts.mart_orders(enrich.orders_enriched(staged.orders.where(seen), staged.customers, staged.nations, staged.regions, rollup))
        got = found.where((F.col("since") <= k) & (F.col("until") >= k)).drop("since", "until")
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
        monthly = months.where(F.col("run") == k).drop("run")
        assert sorted(map(repr, monthly.collect())) == sorted(map(repr, marts.mart_revenue_by_month(want).collect()))
