"""Exact decimal rounding of ratios.

Doubles cannot represent most decimal fractions, so ``round(41 / 40, 2)`` may
land on either side of 1.025. These helpers round the exact rational value
half away from zero using integer arithmetic only, then return a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _long(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("long")


def rounded_ratio(numerator, denominator, scale: int = 2, multiplier: int = 1) -> Column:
    """``round(multiplier * numerator / denominator, scale)`` for non-negative integers.

    Half away from zero on the exact value; null when the denominator is 0 or null.
    """
    num = _long(numerator)
    den = _long(denominator)
    factor = multiplier * (10 ** scale)
    return F.when(den > 0, exact_floor_div(F.lit(2 * factor) * num + den, F.lit(2) * den)
                  / F.lit(10 ** scale))


def exact_floor_div(a: Column, b: Column) -> Column:
    """Integer division ``floor(a / b)`` for longs with ``b > 0``, without double rounding."""
    whole = (a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    return whole.cast("long")


def percent(numerator, denominator, scale: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded exactly to ``scale`` decimals."""
    return rounded_ratio(numerator, denominator, scale=scale, multiplier=100)
