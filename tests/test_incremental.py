"""Incremental marts: any split of the loads into runs equals one full build at the final cutoff."""

from __future__ import annotations

import datetime as dt
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from ordermart.plans import incremental as I
from ordermart.sources.partitions import PartitionedTable


def _same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_runs_at_increasing_cutoffs_equal_full_build(spark, sf001):
    workdir = tempfile.mkdtemp(prefix="incremental-", dir="/tmp")
    final = I.latest_load_time(spark, sf001)
    for cutoff in (dt.datetime(2020, 3, 1), dt.datetime(2023, 6, 1), dt.datetime(2025, 6, 30, 12), final):
        state = I.run_to_cutoff(spark, sf001, cutoff, workdir)
    full = I.full_build(spark, sf001, final)
    assert _same(state["mart_orders"], full["mart_orders"])
    assert _same(state["mart_customers"], full["mart_customers"])
    # One row per order and per customer.
    assert state["mart_orders"].groupBy("order_id").count().where("count > 1").count() == 0
    assert state["mart_customers"].groupBy("customer_id").count().where("count > 1").count() == 0


def test_rerun_and_older_cutoff_change_nothing(spark, sf001):
    workdir = tempfile.mkdtemp(prefix="incremental-", dir="/tmp")
    first = I.run_to_cutoff(spark, sf001, dt.datetime(2024, 1, 1), workdir)
    again = I.run_to_cutoff(spark, sf001, dt.datetime(2024, 1, 1), workdir)
    older = I.run_to_cutoff(spark, sf001, dt.datetime(2023, 1, 1), workdir)
    assert _same(first["mart_orders"], again["mart_orders"]) and _same(first["mart_orders"], older["mart_orders"])
    assert I.OrderMarts(spark, sf001, workdir).cutoff() == dt.datetime(2024, 1, 1)


def test_mid_run_cutoff_equals_full_build_there(spark, sf001):
    workdir = tempfile.mkdtemp(prefix="incremental-", dir="/tmp")
    I.run_to_cutoff(spark, sf001, dt.datetime(2022, 1, 1), workdir)
    state = I.run_to_cutoff(spark, sf001, dt.datetime(2024, 7, 15), workdir)
    full = I.full_build(spark, sf001, dt.datetime(2024, 7, 15))
    assert _same(state["mart_orders"], full["mart_orders"])
    assert _same(state["mart_customers"], full["mart_customers"])


def test_a_small_run_leaves_other_partitions_alone(spark, sf001, tmp_path):
    state = I.OrderMarts(spark, sf001, str(tmp_path))

    def files(name):
        return {str(p) for p in pathlib.Path(state.root, name).glob("*/*.parquet")}

    I.run_to_cutoff(spark, sf001, dt.datetime(2025, 6, 29), str(tmp_path))
    before = {name: files(name) for name in state.tables}
    I.run_to_cutoff(spark, sf001, dt.datetime(2025, 6, 29, 6), str(tmp_path))
    for name, old in before.items():
        assert files(name) - old and len(old & files(name)) > len(old) / 2
    assert not list(pathlib.Path(state.root).glob("scratch-*"))


def test_stored_loads_have_no_columns_that_no_mart_reads(spark, sf0001, tmp_path):
    I.run_to_cutoff(spark, sf0001, None, str(tmp_path))
    state = I.OrderMarts(spark, sf0001, str(tmp_path)).read()
    assert not [c for name in ("headers", "lines") for c in state[name].columns if c.endswith(("comment", "clerk", "shipinstruct"))]
    assert state["lines"].count() == spark.read.parquet(f"{sf0001}/order_lines.parquet").select("l_orderkey", "l_linenumber").distinct().count()


def test_stored_lines_keep_rates_not_the_amounts_they_give(spark, sf0001, tmp_path):
    state = I.run_to_cutoff(spark, sf0001, None, str(tmp_path))
    assert not {"net_amount", "net_amount_with_tax"} & set(state["lines"].columns)
    assert _same(state["mart_orders"], I.full_build(spark, sf0001, dt.datetime(2100, 1, 1))["mart_orders"])


@pytest.mark.parametrize("table", ["lines", "mart_customers"])
def test_a_stopped_run_is_repeated_without_loss(spark, sf0001, tmp_path, monkeypatch, table):
    """The stop comes after some tables have changed; orders that went to another customer must still leave the first."""
    workdir, last = str(tmp_path / "state"), dt.datetime(2025, 6, 1)
    headers = spark.read.parquet(f"{sf0001}/order_headers.parquet")
    moved = headers.where("o_custkey = 17").withColumn("o_custkey", F.lit(999_999).cast("long")).withColumn("loaded_at", F.lit(last).cast("timestamp_ntz"))
    for name in ("order_lines", "customer_accounts", "geo_nations", "geo_regions"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    headers.where(F.col("loaded_at") < last).union(moved).write.parquet(str(tmp_path / "order_headers.parquet"))
    I.run_to_cutoff(spark, str(tmp_path), dt.datetime(2025, 5, 1), workdir)
    merge = PartitionedTable.merge

    def stop(self, *args, **kwargs):
        if self.path.endswith(table):
            raise KeyboardInterrupt
        merge(self, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(PartitionedTable, "merge", stop)
        with pytest.raises(KeyboardInterrupt):
            I.run_to_cutoff(spark, str(tmp_path), last, workdir)
    state, full = I.run_to_cutoff(spark, str(tmp_path), last, workdir), I.full_build(spark, str(tmp_path), last)
    assert _same(state["mart_orders"], full["mart_orders"])
    assert _same(state["mart_customers"], full["mart_customers"])
    assert state["mart_customers"].where("customer_id = 17").count() == 0 < moved.count()
