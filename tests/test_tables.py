"""Versioned tables: atomic replacement, rebuilding from itself, and rejected concurrent commits."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ordermart.sources.io import ConcurrentCommitError, VersionedTable


def table(spark) -> VersionedTable:
    return VersionedTable(spark, tempfile.mkdtemp(prefix="table-", dir="/tmp"))


def test_replace_and_rebuild_from_itself(spark):
    t = table(spark)
    assert not t.exists()
    t.commit(spark.range(10), {"step": 1})
    # A new version computed from the live one: reading and writing the same table is safe.
    t.commit(t.read().withColumn("id", F.col("id") * 2), {"step": 2})
    assert sorted(r[0] for r in t.read().collect()) == [i * 2 for i in range(10)]
    assert t.meta() == {"step": 2}


def test_unpublished_version_stays_invisible(spark):
    t = table(spark)
    t.commit(spark.range(3))
    staged = t.stage()
    staged.write("part", spark.range(100))
    assert t.read().count() == 3
    staged.publish({"done": True})
    assert t.read_part("part").count() == 100 and t.meta() == {"done": True}


def test_concurrent_writer_is_rejected(spark):
    t = table(spark)
    t.commit(spark.range(1))
    first, second = t.stage(), t.stage()
    first.write("x", spark.range(2))
    second.write("x", spark.range(5))
    first.publish()
    with pytest.raises(ConcurrentCommitError):
        second.publish()
    assert t.read_part("x").count() == 2


def test_interrupted_commit_leaves_the_table_as_it_was(spark):
    t = table(spark)
    t.commit(spark.range(3), {"step": 1})
    # What a writer stopped between creating and filling its commit file would leave.
    with open(f"{t.root}/_commits/{2:020d}.json", "w"):
        pass
    assert t.read().count() == 3 and t.meta() == {"step": 1}
    t.commit(spark.range(5), {"step": 2})
    assert t.read().count() == 5 and t.meta() == {"step": 2}
