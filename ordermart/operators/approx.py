"""Approximate aggregates for volumes where exact answers cost a shuffle of everything.

* distinct counts: one theta sketch per group, exact for all but very large
  groups;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) per group;
* heavy hitters: per-key counts with map-side combine, so only one row per
  key and map task is shuffled;
* quintile scores: four approximate cut points per measure, then a
  comparison per row - no sort, no window, no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.expressions import QUINTILE_BOUNDS


def approx_distinct_by_group(df: DataFrame, keys: list[str], column: str, log2_entries: int = 14) -> DataFrame:
    """Estimated distinct non-NULL ``column`` per group, in one aggregation.

    A theta sketch keeps up to ``2 ** log2_entries`` hashes and is exact below that; beyond, its relative standard
    error is ``2 ** (-log2_entries / 2)``.  Every group present in ``df`` appears, even if all its values are NULL
    (estimate 0).
    """
    sketch = F.theta_sketch_agg(column, log2_entries)
    return df.groupBy(*keys).agg(F.theta_sketch_estimate(sketch).cast("double").alias("estimate"))


def approx_quantiles_by_group(
    df: DataFrame, keys: list[str], column: str, quantiles: list[float], accuracy: int = 10_000
) -> DataFrame:
    """Row count and approximate quantiles of ``column`` per group (NULL values skipped)."""
    rows = df.where(F.col(column).isNotNull())
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(column, quantiles, accuracy).alias("_q"),
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts and share.

    One pass over the data builds per-key counts (combined map-side); the total is a scalar subquery over the
    same counts, whose shuffle Spark reuses.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = counts.agg(F.sum("lines_estimate").cast("double")).scalar()
    return counts.where(F.col("lines_estimate") >= total * F.lit(min_share)).withColumn("share_estimate", F.col("lines_estimate") / total)


def _rows_past(bound: float, n: int) -> int:
    """Smallest count r of rows before a value with r / (n - 1) > bound, in double arithmetic."""
    r = int(bound * (n - 1))
    while r / (n - 1) <= bound:
        r += 1
    while r > 0 and (r - 1) / (n - 1) > bound:
        r -= 1
    return r


def approx_quintile_scores(df: DataFrame, columns: dict[str, str], accuracy: int = 10_000) -> DataFrame:
    """Quintile scores of several columns (ascending, NULL first) from approximate cut points.

    ``columns`` maps each input column to its score column.  With n rows of
    which k are NULL, the exact score exceeds s exactly when more than
    b_s (n - 1) rows lie strictly before the value.  That count is reached when
    the value is greater than the m_s-th smallest value, m_s the smallest count
    with m_s / (n - 1) > b_s; among non-NULL values that is the (m_s - k)-th
    smallest, read from a quantile summary.  A value can only land on the
    wrong side of a cut within the summary's rank error of it, so each score
    equals the score of a rank within that error of the exact one, and equal
    values always get equal scores.  Two aggregations cover all columns:
    counts, then every cut point.
    """
    names = list(columns)
    stats = df.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(f"_nn{i}") for i, c in enumerate(names)]
    ).first()
    n = stats["_n"]
    plans = {}
    for i, c in enumerate(names):
        nn = stats[f"_nn{i}"]
        if n <= 1 or nn == 0:
            plans[c] = None
            continue
        # Rank among non-NULL values of each cut; 0 means every non-NULL value is past it.
        ranks = [max(_rows_past(b, n) - (n - nn), 0) for b in QUINTILE_BOUNDS]
        # Half a rank below the target, so rounding up inside the summary lands on it.
        plans[c] = (ranks, [(r - 0.5) / nn for r in ranks if r > 0])
    wanted = [(i, c) for i, c in enumerate(names) if plans[c] and plans[c][1]]
    cuts = {}
    if wanted:
        row = df.agg(*[F.percentile_approx(c, plans[c][1], accuracy).alias(f"_c{i}") for i, c in wanted]).first()
        cuts = {c: list(row[f"_c{i}"]) for i, c in wanted}
    out = df
    for c, score_name in columns.items():
        v = F.col(c)
        score: Column = F.lit(1)
        if plans[c] is not None:
            values = iter(cuts.get(c, []))
            for r in plans[c][0]:
                above = F.lit(True) if r == 0 else v > F.lit(next(values))
                score = score + F.when(v.isNotNull() & above, 1).otherwise(0)
        out = out.withColumn(score_name, score.cast("int"))
    return out
