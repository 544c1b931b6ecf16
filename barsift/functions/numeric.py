"""Scalar price maths as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def simple_return(price: Column, previous: Column) -> Column:
    """``(price - previous) / previous`` as a fraction; null when ``previous`` is 0 or null."""
    return F.try_divide(price - previous, previous)


def signed_log(r: Column) -> Column:
    """``ln r`` for r > 0, ``-ln(-r)`` for r < 0 and 0 for r = 0; null stays null.

    This is the term of the screen's volatility. It is *not* ``ln(1 + r)``: small moves map to
    large magnitudes, so a series alternating by 0.1% scores about 6.9 while swings of 25% score
    about 1.9. The screen's ceiling of 4 is set on this scale.
    """
    return F.when(r > 0, F.ln(r)).when(r < 0, -F.ln(-r)).when(r == 0, F.lit(0.0))


def typical_price(high: Column, low: Column, close: Column) -> Column:
    """Mean of high, low and close."""
    return (high + low + close) / 3


def true_range(high: Column, low: Column, previous_close: Column) -> Column:
    """``max(high - low, |high - pc|, |low - pc|)``: the day's span widened to any overnight gap."""
    return F.greatest(high - low, F.abs(high - previous_close), F.abs(low - previous_close))
