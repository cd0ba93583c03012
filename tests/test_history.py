"""Type-2 order history: batch-at-a-time equals all-at-once equals a plain sequential implementation."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.operators import history as H
from ordermart.plans.snapshots import apply_extracts
from ordermart.sources.io import VersionedTable
from ordermart.sources.schemas import ORDER_UPDATES

D = Decimal


def extract(day: int) -> dt.datetime:
    return dt.datetime(2025, 5, day, 6, 0)


# Made-up change-feed rows covering: first sight, unchanged re-sends, a priority-only change,
# a price fix, A -> B -> A, NULL status to a value and back, lower-case 'f', exact repeats,
# and a key absent from later extracts.
ROWS = [
    (1, 10, "O", D("100.00"), dt.date(2025, 4, 1), "1-URGENT", extract(1)),
    (1, 10, "O", D("100.00"), dt.date(2025, 4, 1), "1-URGENT", extract(1)),
    (1, 10, "O", D("100.00"), dt.date(2025, 4, 1), "2-HIGH", extract(2)),
    (1, 10, "F", D("100.00"), dt.date(2025, 4, 1), "2-HIGH", extract(3)),
    (1, 10, "O", D("100.00"), dt.date(2025, 4, 1), "2-HIGH", extract(4)),
    (2, 20, None, D("50.00"), dt.date(2025, 4, 2), None, extract(1)),
    (2, 20, "f", D("50.00"), dt.date(2025, 4, 2), None, extract(2)),
    (2, 20, None, D("50.00"), dt.date(2025, 4, 2), None, extract(3)),
    (2, 20, None, D("50.00"), dt.date(2025, 4, 2), None, extract(5)),
    (3, 30, "P", None, dt.date(2025, 4, 3), "3-MEDIUM", extract(2)),
    (3, 30, "P", D("75.10"), dt.date(2025, 4, 3), "3-MEDIUM", extract(3)),
    (3, 30, "P", D("75.10"), dt.date(2025, 4, 3), "3-MEDIUM", extract(3)),
    (4, 40, "F", D("10.00"), dt.date(2025, 4, 4), "5-LOW", extract(1)),
]


def sequential_history(rows):
    """Apply extracts one by one, in extract order, the way a daily job would."""
    distinct = sorted(set(rows), key=lambda r: (r[6], r[0]))
    versions: dict[int, list[dict]] = {}
    for key, cust, status, price, date, prio, at in distinct:
        history = versions.setdefault(key, [])
        open_v = history[-1] if history and history[-1]["valid_to"] is None else None
        if open_v is not None and (open_v["order_status"], open_v["order_total_price"]) == (status, price):
            continue
        if open_v is not None:
            open_v["valid_to"] = at
        history.append(
            {
                "order_id": key,
                "customer_id": cust,
                "order_status": status,
                "order_total_price": price,
                "order_date": date,
                "order_priority": prio,
                "valid_from": at,
                "valid_to": None,
            }
        )
    return sorted(
        (
            (v["order_id"], v["customer_id"], v["order_status"], v["order_total_price"], v["order_date"],
             v["order_priority"], v["valid_from"], v["valid_to"], v["valid_to"] is None)
            for vs in versions.values()
            for v in vs
        ),
        key=lambda r: (r[0], r[6]),
    )


def as_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], r[6]))


@pytest.fixture()
def updates(spark):
    return spark.createDataFrame(ROWS, ORDER_UPDATES.schema)


def fresh_table(spark) -> VersionedTable:
    return VersionedTable(spark, tempfile.mkdtemp(prefix="history-", dir="/tmp"))


def test_all_at_once_matches_sequential(spark, updates):
    history = apply_extracts(spark, updates, fresh_table(spark))
    assert as_rows(history) == sequential_history(ROWS)


def test_one_batch_at_a_time_matches_all_at_once(spark, updates):
    table = fresh_table(spark)
    for day in (1, 2, 3, 4, 5):
        apply_extracts(spark, updates, table, batch_at=extract(day))
    assert as_rows(table.read()) == sequential_history(ROWS)


def test_rerun_adds_nothing_and_old_batches_are_rejected(spark, updates):
    table = fresh_table(spark)
    first = as_rows(apply_extracts(spark, updates, table))
    assert as_rows(apply_extracts(spark, updates, table)) == first
    with pytest.raises(H.BatchError):
        apply_extracts(spark, updates, table, batch_at=extract(2))


def test_conflicting_rows_in_one_batch_fail_before_writing(spark, updates):
    table = fresh_table(spark)
    conflicting = updates.unionByName(
        spark.createDataFrame([(4, 40, "O", D("10.00"), dt.date(2025, 4, 4), "5-LOW", extract(1))], ORDER_UPDATES.schema)
    )
    with pytest.raises(H.BatchError):
        apply_extracts(spark, conflicting, table)
    assert not table.exists()


def test_late_extract_is_rejected(spark, updates):
    table = fresh_table(spark)
    without = updates.where(F.col("extracted_at") != F.lit(extract(2)).cast("timestamp_ntz"))
    first = as_rows(apply_extracts(spark, without, table))
    with pytest.raises(H.BatchError, match="rebuild"):
        apply_extracts(spark, updates, table)
    assert as_rows(table.read()) == first


def test_extracts_before_an_invalid_one_are_kept(spark, updates):
    table = fresh_table(spark)
    bad = spark.createDataFrame([(None, 1, "O", D("1.00"), dt.date(2025, 4, 4), None, extract(3))], ORDER_UPDATES.schema)
    with pytest.raises(H.BatchError, match=str(extract(3))):
        apply_extracts(spark, updates.unionByName(bad), table)
    assert as_rows(table.read()) == sequential_history([r for r in ROWS if r[-1] < extract(3)])


def test_null_key_fails(spark, updates):
    bad = updates.unionByName(
        spark.createDataFrame([(None, 1, "O", D("1.00"), dt.date(2025, 4, 4), None, extract(1))], ORDER_UPDATES.schema)
    )
    with pytest.raises(H.BatchError):
        apply_extracts(spark, bad, fresh_table(spark))


def test_history_invariants_on_real_extracts(spark, sf001):
    from ordermart.sources.io import read_source

    table = fresh_table(spark)
    updates = read_source(spark, sf001, "order_updates")
    days = sorted(r[0] for r in updates.select("extracted_at").distinct().collect())
    # Apply the first half of the extracts one by one, then the rest in one run.
    for day in days[: len(days) // 2]:
        apply_extracts(spark, updates, table, batch_at=day)
    stepwise = apply_extracts(spark, updates, table)
    full = apply_extracts(spark, updates, fresh_table(spark))
    assert stepwise.exceptAll(full).count() == 0 and full.exceptAll(stepwise).count() == 0
    # One open version per order, and versions of an order never overlap.
    assert full.where("is_current").groupBy("order_id").count().where("count > 1").count() == 0
    from pyspark.sql import Window

    w = Window.partitionBy("order_id").orderBy("valid_from")
    gaps = full.withColumn("_next", F.lead("valid_from").over(w)).where(
        F.col("_next").isNotNull() & (F.col("valid_to") != F.col("_next"))
    )
    assert gaps.count() == 0


def test_history_as_of_returns_new_version_at_a_change(spark, updates):
    history = apply_extracts(spark, updates, fresh_table(spark))
    at_change = {r["order_id"]: r["order_status"] for r in H.history_as_of(history, extract(3)).collect()}
    assert at_change[1] == "F"
    before = {r["order_id"] for r in H.history_as_of(history, extract(1)).collect()}
    assert 3 not in before


def test_change_log_flags(spark, updates):
    history = apply_extracts(spark, updates, fresh_table(spark))
    log = {(r["order_id"], r["changed_at"]): r for r in H.change_log(history).collect()}
    assert log[(1, extract(3))]["status_changed"] and not log[(1, extract(3))]["price_changed"]
    assert log[(2, extract(2))]["old_status"] is None and log[(2, extract(2))]["status_changed"]
    assert log[(3, extract(3))]["price_changed"] and not log[(3, extract(3))]["status_changed"]
    assert all(r["status_changed"] or r["price_changed"] for r in log.values())


def test_environment_names_test_data():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


def test_lookups_at_per_row_times_match_brute_force(spark, updates):
    history = apply_extracts(spark, updates, fresh_table(spark))
    times = [extract(d) + dt.timedelta(hours=h) for d in (1, 2, 3, 4, 5) for h in (-1, 0, 3)]
    lookups = spark.createDataFrame([(k, t) for k in (1, 2, 3, 4, 9) for t in times], "order_id long, at timestamp_ntz")
    got = {(r["order_id"], r["at"]): (r["order_status"], r["valid_from"]) for r in H.history_at_times(history, lookups).collect()}
    versions = [tuple(r) for r in history.collect()]
    for key in (1, 2, 3, 4, 9):
        for t in times:
            valid = [v for v in versions if v[0] == key and v[6] <= t and (v[7] is None or t < v[7])]
            assert len(valid) <= 1
            want = (valid[0][2], valid[0][6]) if valid else (None, None)
            assert got[(key, t)] == want
