"""Ranking over whole tables without funnelling rows through one task.

``percent_rank()`` over an unpartitioned window moves every row into a single
partition.  :func:`with_percent_rank` computes the same value in parallel:

1. count rows per distinct value (a partial aggregate, so a value held by a
   third of all rows is one row after the map side);
2. cut the value range into order-preserving buckets at approximate quantiles
   of the distinct values (the cut points only balance the work; they never
   change a result, because a value always lands in exactly one bucket);
3. inside each bucket, a running sum of the counts gives the rows strictly
   before each value within the bucket;
4. a running sum over the bucket totals (one row per bucket) gives each
   bucket's offset, broadcast back; its size is the bucket count, not the data;
5. rows before = offset + within-bucket sum; percent rank = rows before / (n - 1).

The distinct-value table is then joined back to the rows null-safely.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _numeric(df: DataFrame, column: str) -> Column:
    """An order-preserving double of a column, used only to place bucket cuts."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(column)).cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    return F.col(column).cast("double")


def _bucket_bounds(values: DataFrame, column: str, buckets: int) -> list[float]:
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    bounds = values.select(_numeric(values, column).alias("v")).where(F.col("v").isNotNull()).approxQuantile(
        "v", probs, 0.001
    )
    return sorted(set(b for b in bounds if b is not None))


def _with_bucket(df: DataFrame, column: str, bounds: list[float]) -> DataFrame:
    """Add ``_raw``, the number of bucket cuts up to the value of ``column``, found by binary search."""
    if not bounds:
        return df.withColumn("_raw", F.lit(0))
    splits = [-float("inf"), *bounds, float("inf")]
    found = Bucketizer(splits=splits, inputCol="_num", outputCol="_raw", handleInvalid="keep")
    return found.transform(df.withColumn("_num", _numeric(df, column))).drop("_num")


def default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def bucket_bounds_for(df: DataFrame, columns: list[str], buckets: int | None = None) -> dict[str, list[float]]:
    """Approximate quantile cuts for several columns in one pass over ``df``."""
    buckets = buckets or default_buckets(df)
    if buckets <= 1:
        return {c: [] for c in columns}
    probs = [i / buckets for i in range(1, buckets)]
    nums = df.select(*[_numeric(df, c).alias(f"_q{i}") for i, c in enumerate(columns)])
    cuts = nums.approxQuantile([f"_q{i}" for i in range(len(columns))], probs, 0.001)
    return {c: sorted(set(b for b in cut if b is not None)) for c, cut in zip(columns, cuts)}


def value_ranks(
    df: DataFrame,
    column: str,
    descending: bool = False,
    nulls_first: bool = True,
    buckets: int | None = None,
    bounds: list[float] | None = None,
) -> DataFrame:
    """One row per distinct value of ``column``: ``rows_before`` and ``total``.

    ``rows_before`` is the number of rows strictly before the value in the
    ordering (ties share it); ``total`` is the number of rows.  ``bounds``
    (bucket cuts) may be given to skip the sampling pass.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    if bounds is None:
        bounds = _bucket_bounds(counts, column, buckets or default_buckets(df))
    v = F.col(column)
    top = len(bounds)
    ordered_bucket = (F.lit(top) - F.col("_raw")) if descending else F.col("_raw")
    null_pos = F.lit(-1) if nulls_first else F.lit(top + 2)
    bucketed = _with_bucket(counts, column, bounds).withColumn("_b", F.when(v.isNull(), null_pos).otherwise(ordered_bucket).cast("int"))

    order = v.desc_nulls_first() if descending else v.asc_nulls_first()
    if not nulls_first:
        order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    within = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn("_before_in_bucket", F.coalesce(F.sum("_n").over(within), F.lit(0)))

    totals = bucketed.groupBy("_b").agg(F.sum("_n").alias("_bucket_rows"))
    # One row per bucket: a global window over it is tiny by construction.
    offsets = totals.select(
        "_b",
        F.coalesce(
            F.sum("_bucket_rows").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_bucket_rows").over(Window.partitionBy(F.lit(0))).alias("total"),
    )
    return bucketed.join(F.broadcast(offsets), "_b").select(
        column, (F.col("_offset") + F.col("_before_in_bucket")).alias("rows_before"), "total"
    )


def with_percent_rank(
    df: DataFrame,
    column: str,
    out: str,
    descending: bool = False,
    nulls_first: bool = True,
    buckets: int | None = None,
    bounds: list[float] | None = None,
) -> DataFrame:
    """Add ``out`` = percent rank of ``column`` over the whole DataFrame (0 when there is one row)."""
    ranks = value_ranks(df, column, descending, nulls_first, buckets, bounds).select(
        F.col(column).alias("_rank_value"),
        F.when(F.col("total") <= 1, F.lit(0.0))
        .otherwise(F.col("rows_before").cast("double") / (F.col("total") - 1).cast("double"))
        .alias(out),
    )
    return df.join(ranks, df[column].eqNullSafe(ranks["_rank_value"]), "left").drop("_rank_value")


def rank_score(df: DataFrame, column: str, shares: tuple[float, ...], bounds: list[float] | None = None) -> Column:
    """1, plus one for each of ``shares`` that the percent rank of ``column`` over ``df`` exceeds (NULL first).

    Rank grows with the value, so one value for each share decides: the smallest one ranked above it.  A scalar
    subquery finds these few values, and no row of the table is joined or sorted for its score.
    """
    rank = F.col("rows_before").cast("double") / F.greatest(F.col("total") - 1, F.lit(1)).cast("double")
    smallest = [F.min(F.when(rank > F.lit(share), F.col(column))) for share in shares]
    cuts = value_ranks(df, column, bounds=bounds).agg(F.array(*smallest).alias("cuts")).scalar()
    return sum((F.when(F.col(column) >= cuts[k], 1).otherwise(0) for k in range(len(shares))), F.lit(1)).cast("int")


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keep the first row per key in the given ordering (a top-1 per group)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def global_running_totals(df: DataFrame, order: list[tuple[str, bool]], value: str, buckets: int | None = None) -> DataFrame:
    """Position and running total of ``value`` in a whole-table ordering, computed in parallel.

    ``order`` lists (column, descending) pairs and must order rows uniquely
    (end it with a key).  Rows are cut into order-preserving buckets on the
    first column; each bucket is ordered and summed on its own, and a running
    sum over the per-bucket totals (one row per bucket) supplies the offsets.
    Adds ``position`` (from 1), ``running_total`` (inclusive) and ``grand_total``.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    first, first_desc = order[0]
    bounds = _bucket_bounds(df.select(first), first, buckets)
    top = len(bounds)
    bucket = (F.lit(top) - F.col("_raw")) if first_desc else F.col("_raw")
    bucket = F.when(F.col(first).isNull(), F.lit(-1)).otherwise(bucket).cast("int")
    sort = [F.col(c).desc_nulls_first() if d else F.col(c).asc_nulls_first() for c, d in order]
    within = Window.partitionBy("_b").orderBy(*sort)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bucketed = (
        _with_bucket(df, first, bounds)
        .withColumn("_b", bucket)
        .withColumn("_rn", F.row_number().over(within))
        .withColumn("_run", F.sum(value).over(upto))
    )
    totals = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = totals.select(
        "_b",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_offset"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_offset"),
        F.sum("_sum").over(everything).alias("grand_total"),
    )
    return (
        bucketed.join(F.broadcast(offsets), "_b")
        .withColumn("position", F.col("_row_offset") + F.col("_rn"))
        .withColumn("running_total", F.col("_sum_offset") + F.col("_run"))
        .drop("_b", "_raw", "_rn", "_run", "_row_offset", "_sum_offset")
    )
