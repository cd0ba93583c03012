"""Aggregate expressions shared by the rollups and marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.expressions import count_rate


def conditional_counts(conditions: dict[str, Column]) -> list[Column]:
    """``count_if`` per named condition; a NULL condition counts as not met."""
    return [F.count_if(cond).alias(name) for name, cond in conditions.items()]


def distinct_counts(columns: dict[str, str]) -> list[Column]:
    """Exact distinct non-NULL values per column (never a sketch), named as given."""
    return [F.countDistinct(c).alias(name) for c, name in columns.items()]


def ratio_of_sums(num: str, den: str, places: int = 4) -> Column:
    """A weighted rate: one summed count over another, rounded once, 0 when the denominator is 0 or NULL."""
    return count_rate(num, den, places)
