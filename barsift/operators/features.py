"""Screening features per ticker: the k-bar return and the w-bar signed-log volatility.

``asset_features`` computes both in one pass: one shuffle of the bars by ticker, one sort, a
row number and one offset column, then a conditional aggregate that Spark evaluates on the
already-partitioned rows (no second exchange). No per-ticker arrays are built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsift.functions.numeric import signed_log, simple_return
from barsift.operators.series import series_window

DEFAULT_AS_OF = dt.date(2020, 4, 1)
RETURN_BARS = 5
VOLATILITY_BARS = 251


def _date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def asset_features(
    bars: DataFrame,
    as_of=DEFAULT_AS_OF,
    return_bars: int = RETURN_BARS,
    volatility_bars: int | None = VOLATILITY_BARS,
    price_col: str = "close",
    newest_first: bool = False,
    key: str = "ticker",
    order: str = "trade_date",
) -> DataFrame:
    """Per key with a bar on or before ``as_of``: ``n_bars``, ``asset_return``, ``volatility``.

    With p1..pn the prices oldest first:

    * ``asset_return = (pn - p(n-k)) / p(n-k)``; 0.0 when ``n < k + 1``; null when the base is 0.
    * ``volatility`` uses the last ``m = min(n, w)`` prices: the population standard deviation
      of the ``m - 1`` signed-log simple returns; 0.0 when ``m < 2``; null when a previous price
      among them is 0. ``volatility_bars=None`` uses the whole series.

    ``as_of=None`` keeps every bar. ``newest_first=True`` reads each series from the other end,
    as earlier runs of the job did by accident: the "latest" price is the oldest, so the return is
    ``(p1 - p6) / p6`` and the volatility covers the oldest ``w`` prices.
    """
    src = bars if as_of is None else bars.filter(F.col(order) <= _date(as_of))
    # Walk each series from its reference end: rn 1 is the price the features are "as of".
    w = series_window(key, order, newest_first=not newest_first)
    ranked = src.select(
        key,
        F.col(price_col).alias("_p"),
        F.row_number().over(w).alias("_rn"),
        F.lead(price_col).over(w).alias("_prev"),
    )
    in_window = F.col("_prev").isNotNull()
    if volatility_bars is not None:
        in_window = in_window & (F.col("_rn") < volatility_bars)
    term = F.when(in_window, signed_log(simple_return(F.col("_p"), F.col("_prev"))))
    zero_prev = F.when(in_window & (F.col("_prev") == 0), 1)
    n = F.count(F.lit(1))
    latest = F.max(F.when(F.col("_rn") == 1, F.col("_p")))
    base = F.max(F.when(F.col("_rn") == return_bars + 1, F.col("_p")))
    m = n if volatility_bars is None else F.least(n, F.lit(volatility_bars))
    asset_return = F.when(n < return_bars + 1, F.lit(0.0)).otherwise(simple_return(latest, base))
    volatility = (
        F.when(m < 2, F.lit(0.0))
        .when(F.count(zero_prev) > 0, F.lit(None).cast("double"))
        .otherwise(F.stddev_pop(term))
    )
    return ranked.groupBy(key).agg(
        n.alias("n_bars"), asset_return.alias("asset_return"), volatility.alias("volatility")
    )


def n_day_return(bars: DataFrame, k: int = RETURN_BARS, price_col: str = "close") -> DataFrame:
    """Per ticker, the k-bar return over its whole history (no date cut-off)."""
    return asset_features(bars, as_of=None, return_bars=k, volatility_bars=2, price_col=price_col).select(
        "ticker", "n_bars", "asset_return"
    )


def whole_series_volatility(bars: DataFrame, price_col: str = "close") -> DataFrame:
    """Per ticker, the signed-log volatility of its whole price series (no cut-off or window)."""
    return asset_features(bars, as_of=None, volatility_bars=None, price_col=price_col).select(
        "ticker", "n_bars", "volatility"
    )
