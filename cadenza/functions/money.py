"""Exact decimal money arithmetic.

Spark's decimal division keeps as few as six fractional digits when precision runs out, and
rounding such a quotient again can round twice. ``round_div`` therefore divides integers exactly
and rounds once, half away from zero, as SQL ``ROUND`` does on exact numerics.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Cast to the wide money type used for sums and reported amounts."""
    return _col(c).cast(MONEY)


def _as_integer(c: Column, scale: int) -> Column:
    """The value times 10**scale, exactly, as an integral decimal."""
    return (c.cast(f"decimal(38,{scale})") * F.lit(Decimal(10) ** scale)).cast("decimal(38,0)")


def round_div(num: Column | str, den: Column | str, places: int = 2, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, computed exactly.

    Both inputs may carry up to ``scale`` decimals. Null when either is null or ``den`` is 0.
    """
    n = _as_integer(_col(num), scale) * F.lit(Decimal(10) ** places)
    d = _as_integer(_col(den), scale)
    top = F.abs(n) * F.lit(2) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return F.when(d != 0, (signed * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(38,{places})"))


def growth_percent(now: Column | str, previous: Column | str) -> Column:
    """``(now - previous) / previous * 100`` rounded to 2 places; null when previous is null or 0."""
    n, p = _col(now), _col(previous)
    return round_div((n - p) * F.lit(100), p, places=2, scale=2)


def times_rate(amount: Column | str, rate: Column | str, result_type: str = MONEY) -> Column:
    """Convert an amount with 2 decimals at a 6-decimal rate, rounded half away from zero to 2 places.

    The product of ``decimal(24,2)`` and ``decimal(12,6)`` is an exact ``decimal(37,8)``, so it is
    rounded once.
    """
    product = _col(amount).cast("decimal(24,2)") * _col(rate).cast("decimal(12,6)")
    return F.round(product, 2).cast(result_type)
