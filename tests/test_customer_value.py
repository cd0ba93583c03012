"""The value forecast ranks customers and adds up, at several cutoffs, and sees nothing from after them."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import data_dir, run_sql
from pyspark.sql import functions as F

from ordermart.plans.customer_value import customer_value_forecast, histories
from ordermart.sources.io import read_source

ACTUAL_SQL = """
WITH latest AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY loaded_at DESC) = 1),
actual AS (SELECT o_custkey, sum(o_totalprice) AS revenue FROM latest
           WHERE o_orderdate BETWEEN DATE '{0}' AND DATE '{0}' + INTERVAL 364 DAY GROUP BY 1)
SELECT c.o_custkey, coalesce(revenue, 0)
FROM (SELECT DISTINCT o_custkey FROM order_headers WHERE o_custkey IS NOT NULL AND o_orderdate < DATE '{0}' AND loaded_at < DATE '{0}') c
LEFT JOIN actual a ON a.o_custkey = c.o_custkey
"""


@pytest.mark.parametrize(("scale", "cutoff"), [("sf0.01", "2024-07-01"), ("sf0.1", "2024-07-01"), ("sf0.1", "2023-07-01")])
def test_forecast(spark, scale, cutoff):
    found = customer_value_forecast(spark, data_dir(scale), cutoff).toPandas()
    actual = found.actual_revenue.astype(float)
    assert dict(zip(found.customer_id, found.actual_revenue, strict=True)) == dict(run_sql(data_dir(scale), ACTUAL_SQL.format(cutoff))[1])
    assert len(found) >= 300 and found.predicted_revenue.rank().corr(actual.rank()) >= 0.55
    assert 0.75 <= found.predicted_revenue.sum() / actual.sum() <= 1.25


def test_later_loads_change_no_history(spark, sf0001):
    headers = read_source(spark, sf0001, "order_headers")
    cutoff = dt.date(2024, 1, 1)
    known = headers.where(F.col("loaded_at") < F.lit(cutoff))
    assert sorted(histories(headers, [cutoff]).collect()) == sorted(histories(known, [cutoff]).collect())
    assert known.count() < headers.count()
