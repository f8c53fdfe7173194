"""Money and ratio expressions.

Ratios are computed in doubles and rounded to two places with ties going to
the even neighbour: ``rint(x * 100) / 100``.  ``round`` (half up) and
``bround`` (decimal half even) give different cents on a noticeable share of
double inputs, so neither is used.  A zero divisor yields NULL instead of an
error or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY, MONEY_SUM


def round2(x: Column) -> Column:
    """Round a double to two decimals, ties to even."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def as_double(x: Column | str) -> Column:
    return (F.col(x) if isinstance(x, str) else x).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """double(a) / double(b), rounded to two places; NULL when b is 0 or NULL."""
    return round2(F.try_divide(as_double(numerator), as_double(denominator)))


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """double(part) / double(whole) * 100, rounded last; NULL when whole is 0."""
    return round2(F.try_divide(as_double(part), as_double(whole)) * F.lit(100.0))


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """(double(cur) - double(prev)) / double(prev) * 100, rounded last."""
    prev = as_double(previous)
    return round2(F.try_divide(as_double(current) - prev, prev) * F.lit(100.0))


def line_revenue(quantity: Column | str = "quantity", price: Column | str = "sale_value") -> Column:
    """Exact line revenue: integer quantity times the decimal list price."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def money_sum(x: Column | str) -> Column:
    """Exact decimal sum, typed decimal(38,2)."""
    return F.sum(x).cast(MONEY_SUM)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)
