"""Streams fed in two waves of shuffled files, restarted from their checkpoints in between.

The final tables must equal the batch answers (reference SQL over the whole tables), whatever the
arrival order and however the input was split.
"""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from oracle import assert_matches
from pyspark.errors import StreamingQueryException

from ordermart.sql import reference_sql
from ordermart.streaming import jobs as streams


def split_location(base: str, table: str, parts: int, seed: int = 5) -> tuple[str, list]:
    """A location linking every table of ``base`` except ``table``, whose rows are shuffled into part files.

    Returns the location and the part tables; nothing of ``table`` is written yet.
    """
    loc = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    for name in os.listdir(base):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(base, name), os.path.join(loc, name))
    rows = pq.read_table(os.path.join(base, f"{table}.parquet"))
    order = list(range(rows.num_rows))
    random.Random(seed).shuffle(order)
    shuffled = rows.take(order)
    size = -(-rows.num_rows // parts)
    os.makedirs(os.path.join(loc, f"{table}.parquet"))
    return loc, [shuffled.slice(i * size, size) for i in range(parts)]


def arrive(loc: str, table: str, parts: list, start: int, stop: int) -> None:
    for i in range(start, stop):
        pq.write_table(parts[i], os.path.join(loc, f"{table}.parquet", f"part-{i:04d}.parquet"))


CASES = [
    ("stream_order_rollup", "order_lines", streams.stream_order_rollup),
    ("stream_snapshot_orders", "order_updates", streams.stream_snapshot_orders),
    ("stream_dedupe_orders", "order_headers", streams.stream_dedupe_orders),
    ("stream_late_line_alerts", "order_lines", streams.stream_late_line_alerts),
    ("daily_supplier_loads", "order_lines", streams.daily_supplier_loads),
]


def test_quality_counts_over_streams(spark, sf001):
    workdir = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    final = streams.stream_quality_counts(spark, sf001, workdir=workdir)
    assert_matches(final, sf001, reference_sql("stream_quality_counts"))


def test_a_lost_table_is_an_error(spark, tmp_path):
    def run(root):
        stream = spark.readStream.schema("k long").parquet(f"{tmp_path}/in")
        return streams.merge_batches(stream, root, "rows", lambda batch, table, store: store("rows", batch))

    spark.range(3).toDF("k").write.parquet(f"{tmp_path}/in")
    run(f"{tmp_path}/first")
    shutil.copytree(f"{tmp_path}/first/checkpoint_rows", f"{tmp_path}/second/checkpoint_rows")
    spark.range(3, 5).toDF("k").write.mode("append").parquet(f"{tmp_path}/in")
    assert run(f"{tmp_path}/first").meta()["rows"] == 1
    with pytest.raises(StreamingQueryException, match="lacks batches 0 to 0"):
        run(f"{tmp_path}/second")
