"""Column expressions used across the models.

All money stays decimal: Spark rounds decimals half away from zero, so
``F.round`` on a decimal is exactly the rounding the models need.  Integer
counts are cast to decimal before dividing, so rates never pass through a
double.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

# Revenue tier thresholds on lifetime revenue, highest first.
TIER_THRESHOLDS = ((1_000_000, "Platinum"), (500_000, "Gold"), (100_000, "Silver"))
TIER_DEFAULT = "Bronze"

# Upper bounds (inclusive) of percent rank for the quintile scores 1 to 4; above the last is 5.
QUINTILE_BOUNDS = (0.2, 0.4, 0.6, 0.8)

# Minimum RFM score for each segment, highest first; below the last is "Lost".
RFM_SEGMENTS = ((13, "Champions"), (10, "Loyal Customers"), (7, "Potential Loyalists"), (5, "At Risk"))
RFM_DEFAULT = "Lost"

# Accepted values of the enumerated staged columns.
ORDER_STATUSES = ("O", "F", "P")
RETURN_FLAGS = ("R", "A", "N")
MARKET_SEGMENTS = ("AUTOMOBILE", "BUILDING", "FURNITURE", "MACHINERY", "HOUSEHOLD")
CUSTOMER_TIERS = ("Platinum", "Gold", "Silver", "Bronze")
RFM_SEGMENT_NAMES = ("Champions", "Loyal Customers", "Potential Loyalists", "At Risk", "Lost")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(c: str | Column, precision: int = 20, scale: int = 0) -> Column:
    return col(c).cast(T.DecimalType(precision, scale))


def round_div(num: Column, den: Column, places: int, den_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places``, exactly (NULL when den is 0 or NULL).

    Spark divides decimals at a fixed result scale, so rounding that quotient
    again can round twice (a ...4999 tail rounded up to ...5000 first).  The
    quotient is used as a candidate and corrected by one unit with exact
    decimal multiplications: the right answer q satisfies
    (q - h) * |den| <= |num| < (q + h) * |den| with h half a unit.
    Magnitudes: |den| below 10^(20 - den_scale), the quotient below 10^(16 - places).
    """
    a = F.abs(num)
    b = F.abs(den).cast(T.DecimalType(20, den_scale))
    # Narrow the candidate first: at precision 38, adding half a unit would
    # push the sum past 38 digits and Spark would drop the extra decimal.
    q = F.round(a / b, places).cast(T.DecimalType(16, places))
    unit = F.lit(Decimal(1).scaleb(-places))
    half = F.lit(Decimal(5).scaleb(-places - 1))
    bound = T.DecimalType(17, places + 1)
    lo = (q - half).cast(bound) * b
    hi = (q + half).cast(bound) * b
    # Compare at the products' exact scale, so neither side is rounded first.
    exact = T.DecimalType(38, places + 1 + den_scale)
    a_exact = a.cast(exact)
    q = F.when(a_exact < lo.cast(exact), q - unit).when(a_exact >= hi.cast(exact), q + unit).otherwise(q)
    negative = (num < 0) != (den < 0)
    return F.when(den.isNull() | (den == 0), F.lit(None)).otherwise(F.when(negative, -q).otherwise(q))


def ratio(num: Column, den: Column, places: int, precision: int = 10, default=None, den_scale: int = 2) -> Column:
    """Exact ratio of two decimal or integral columns, rounded half away from zero.

    Returns ``default`` (NULL unless given) when the denominator is 0 or NULL.
    """
    q = round_div(num, den, places, den_scale)
    if default is not None:
        q = F.when(den.isNull() | (den == 0), F.lit(default)).otherwise(q)
    return q.cast(T.DecimalType(precision, places))


def count_rate(num: str | Column, den: str | Column, places: int = 4) -> Column:
    """Rate of two counts, 0 when the denominator is 0 or NULL, as ``decimal(10, places)``."""
    return ratio(as_decimal(num), as_decimal(den), places, default=0, den_scale=0)


def mean(c: str | Column, places: int, precision: int = 38) -> Column:
    """Mean of the non-NULL values of a decimal column, exact, rounded half away from zero (an aggregate)."""
    c = col(c)
    n = F.count(c).cast(T.DecimalType(20, 0))
    return round_div(F.sum(c), n, places).cast(T.DecimalType(precision, places))


def int_mean(c: str | Column, places: int, precision: int = 10) -> Column:
    """Mean of an integer column as an exact decimal, rounded half away from zero (an aggregate)."""
    c = col(c)
    total = F.sum(as_decimal(c, 20, 0))
    n = F.count(c).cast(T.DecimalType(20, 0))
    return round_div(total, n, places).cast(T.DecimalType(precision, places))


def line_amounts(gross: str | Column, discount: str | Column, tax: str | Column) -> tuple[Column, Column]:
    """Net amount and taxed net amount of one line, each rounded to cents.

    The taxed amount is computed from the unrounded net, so the two roundings
    are independent.
    """
    net = col(gross) * (F.lit(1) - col(discount))
    taxed = net * (F.lit(1) + col(tax))
    return F.round(net, 2).cast(MONEY), F.round(taxed, 2).cast(MONEY)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(col(end), col(start))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def quarter_start(d: str | Column) -> Column:
    return F.trunc(col(d), "quarter")


def calendar_buckets(d: str | Column) -> tuple[Column, Column, Column]:
    """First day of the month, first day of the quarter, and the year of a date (all NULL for NULL)."""
    return month_start(d), quarter_start(d), F.year(col(d))


def unit_price_variance(gross: str | Column, quantity: str | Column, retail: str | Column) -> tuple[Column, Column]:
    """Paid unit price and retail minus unit price, each rounded once to cents from the exact quotient.

    The unit price is gross / quantity, taken as 0 when quantity is 0 or NULL;
    a NULL gross amount over a real quantity gives NULL.
    """
    qty, g, r = col(quantity), col(gross), col(retail)
    no_qty = qty.isNull() | (qty == 0)
    unit_price = F.when(no_qty, F.lit(0)).otherwise(round_div(g, qty, 2, den_scale=2))
    vs_retail = F.when(no_qty, r).otherwise(round_div(r * qty - g, qty, 2, den_scale=2))
    return unit_price.cast(MONEY), vs_retail.cast(MONEY)


def customer_tier(revenue: str | Column) -> Column:
    """Revenue tier; a NULL revenue is Bronze."""
    r = col(revenue)
    expr = None
    for bound, name in TIER_THRESHOLDS:
        cond = r >= F.lit(bound)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(TIER_DEFAULT)


def quintile_score(pct: str | Column) -> Column:
    """Score 1 to 5 from a percent rank; the upper bounds are inclusive."""
    p = col(pct)
    expr = None
    for score, bound in enumerate(QUINTILE_BOUNDS, start=1):
        cond = p <= F.lit(bound)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(len(QUINTILE_BOUNDS) + 1)).cast("int")


def rfm_segment(score: str | Column) -> Column:
    s = col(score)
    expr = None
    for bound, name in RFM_SEGMENTS:
        cond = s >= F.lit(bound)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(RFM_DEFAULT)


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
