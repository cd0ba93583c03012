"""Purging personal data: who is purged, and that no stored or later mart names them or changes otherwise."""

from __future__ import annotations

import glob

from oracle import assert_matches, run_sql

from ordermart.plans import incremental, jobs, retention
from ordermart.plans.pipeline import Warehouse

ACCOUNTS_SQL = """
SELECT c_custkey, CASE WHEN NOT purged THEN c_name END AS c_name, CASE WHEN NOT purged THEN c_address END AS c_address,
       c_nationkey, CASE WHEN NOT purged THEN c_phone END AS c_phone, c_acctbal, c_mktsegment,
       CASE WHEN NOT purged THEN c_comment END AS c_comment, purged
FROM (SELECT *, EXISTS (SELECT 1 FROM order_headers WHERE o_custkey = c_custkey)
             AND NOT EXISTS (SELECT 1 FROM order_headers WHERE o_custkey = c_custkey AND o_orderdate >= DATE '{0}') AS purged
      FROM customer_accounts)
"""


def test_purge_reaches_stored_and_later_marts(spark, sf0001, odd, tmp_path):
    assert_matches(retention.purge_personal_data(spark, odd, "2022-07-01", str(tmp_path / "odd")), odd, ACCOUNTS_SQL.format("2022-07-01"))
    workdir = str(tmp_path / "state")
    orders = jobs.mart_orders(spark, sf0001, workdir).collect()
    customers = jobs.mart_customers_rfm(spark, sf0001, workdir=workdir).collect()
    incremental.run_to_cutoff(spark, sf0001, "2025-01-01", workdir)
    keep_from = "2024-09-01"
    found = retention.purge_personal_data(spark, sf0001, keep_from, workdir)
    assert_matches(found, sf0001, ACCOUNTS_SQL.format(keep_from))
    purged = {r.c_custkey for r in found.where("purged").collect()}
    names = {row[0] for row in run_sql(sf0001, f"SELECT c_name FROM customer_accounts WHERE c_custkey IN ({','.join(map(str, purged))})")[1] if row[0]}
    assert names

    def unnamed(rows):
        return sorted(str(r.asDict() | ({"customer_name": None} if r.customer_id in purged else {})) for r in rows)

    def shown(mart):
        return {r.customer_name for r in mart.select("customer_name").collect()}

    warehouse = Warehouse(spark, sf0001, workdir)
    for name, before in (("mart_orders", orders), ("mart_customers_rfm", customers)):
        after = warehouse.table(name).read().collect()
        assert not names & {r.customer_name for r in after}
        assert unnamed(after) == unnamed(before)
    assert not names & shown(jobs.mart_orders(spark, sf0001, workdir))
    assert not names & shown(incremental.run_to_cutoff(spark, sf0001, None, workdir)["mart_customers"])
    # A purge with an earlier date brings no name back.
    retention.purge_personal_data(spark, sf0001, "2020-01-01", workdir)
    # Nothing on disk still has them, also no older version.
    for folder in {path.rsplit("/", 1)[0] for path in glob.glob(f"{workdir}/**/*.parquet", recursive=True)}:
        stored = spark.read.parquet(folder)
        assert "customer_name" not in stored.columns or not names & shown(stored)


def test_versions_of_other_runs_are_reported_and_kept(spark, sf0001, tmp_path, monkeypatch):
    workdir = str(tmp_path)
    jobs.mart_customers(spark, sf0001, workdir)
    retention.purge_list(spark, sf0001, workdir).commit(spark.createDataFrame([(1,)], "customer_id long"))
    monkeypatch.setattr("ordermart.sources.io._MADE", set())
    left = retention.purge_marts(spark, sf0001, workdir)
    assert len(left) == 1 and glob.glob(f"{left[0].removeprefix('file:')}/*.parquet")
