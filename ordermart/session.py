"""Session settings the jobs are designed for.

The jobs leave physical choices to Spark; these settings let it make good
ones on a large cluster: adaptive execution coalesces small shuffle
partitions and splits skewed join partitions (one customer can hold a large
share of orders, one supplier or part a large share of lines), streaming
state lives in RocksDB so deduplication state can outgrow memory, and
executors being decommissioned hand over their shuffle blocks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def cluster_conf(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Settings for runs over very large inputs; shuffle partitions is an upper bound AQE coalesces down."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.decommission.enabled": "true",
        "spark.storage.decommission.enabled": "true",
        "spark.storage.decommission.shuffleBlocks.enabled": "true",
    }


def build_session(app_name: str, state_dir: str | None = None, shuffle_partitions: int = 4000, **extra: str) -> SparkSession:
    """A session with :func:`cluster_conf`; ``state_dir`` becomes ``spark.checkpoint.dir`` when given.

    The state folder must be shared storage every executor and the driver can
    reach (HDFS, an object store); tables, history and stream checkpoints live there.
    """
    builder = SparkSession.builder.appName(app_name)
    settings = cluster_conf(shuffle_partitions)
    if state_dir:
        settings["spark.checkpoint.dir"] = state_dir
    settings.update(extra)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
