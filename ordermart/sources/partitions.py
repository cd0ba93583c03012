"""Tables that change a few partitions at a time.

A change replaces, by Spark's dynamic partition overwrite, only the partitions that hold a changed row; files of all
others stay as they are.  Each partition is replaced whole.  A job that changes several partitions or tables must
therefore be one that can be repeated after a stop, and a reader should wait until it has finished.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.io import _fs

PART, LIVE = "_part", "_live"


class PartitionedTable:
    """Rows below ``path`` in partitions that the text column expression ``part`` names.  It may use other columns too."""

    def __init__(self, spark: SparkSession, path: str, part: Column):
        self.spark, self.path, self.part = spark, path, part

    def exists(self) -> bool:
        fs, path = _fs(self.spark, self.path)
        return fs.exists(path)

    def _rows(self) -> DataFrame:
        # A partition that lost its last row keeps a mark, as an overwrite only replaces partitions it has rows for.
        return self.spark.read.parquet(self.path).where(LIVE).drop(LIVE)

    def read(self) -> DataFrame:
        return self._rows().drop(PART)

    def _replace(self, rows: DataFrame, parts: list[str]) -> None:
        """``rows`` become all there is in ``parts``."""
        marks = self.spark.createDataFrame([(p,) for p in parts], f"{PART} string").withColumn(LIVE, F.lit(False))
        rows = rows.withColumn(LIVE, F.lit(True)).unionByName(marks, allowMissingColumns=True)
        # Rebalancing splits large partitions over tasks and gives small ones a single file.
        rows.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy(PART).parquet(self.path)

    def merge(self, fresh: DataFrame, keys: DataFrame, extra: tuple[str, ...] = ()) -> None:
        """Replace all rows whose key is in ``keys`` (distinct, one column) by ``fresh``.

        Both must be stored elsewhere, not read from this table.  ``extra`` columns of ``fresh`` only name partitions.
        """
        fresh, key = fresh.withColumn(PART, self.part).drop(*extra), keys.columns[0]
        parts = fresh.select(PART).distinct()
        if self.exists():
            parts = parts.union(self._rows().join(keys, key, "left_semi").select(PART)).distinct()
        names = [row[0] for row in parts.collect()]
        if not names:
            return
        if self.exists():
            kept = self._rows().where(F.col(PART).isin(names)).join(keys, key, "left_anti")
            fresh = kept.unionByName(fresh)
        self._replace(fresh, names)

    def update(self, keys: DataFrame, values: dict[str, Column]) -> None:
        """Set columns in all rows whose key is in ``keys`` (distinct, one column), which must be stored elsewhere."""
        key = keys.columns[0]
        names = [row[0] for row in self._rows().join(keys, key, "left_semi").select(PART).distinct().collect()]
        if names:
            rows = self._rows().where(F.col(PART).isin(names)).join(keys.withColumn("_found", F.lit(True)), key, "left")
            changed = {c: F.when(F.col("_found"), value).otherwise(F.col(c)) for c, value in values.items()}
            self._replace(rows.withColumns(changed).drop("_found"), names)
