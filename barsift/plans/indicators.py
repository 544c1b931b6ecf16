"""Per-ticker indicator tables over the bar table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsift.operators import features as FE
from barsift.operators import series as SE
from barsift.operators.ordering import with_global_position
from barsift.plans.tables import Tables


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).bars()


def asset_features(spark: SparkSession, tables_dir: str, as_of=FE.DEFAULT_AS_OF) -> DataFrame:
    """Per ticker as of a date: bar count, 5-bar return, 251-bar signed-log volatility."""
    return FE.asset_features(Tables(spark, tables_dir).bars(as_of), as_of=as_of)


def n_day_return(spark: SparkSession, tables_dir: str, k: int = FE.RETURN_BARS) -> DataFrame:
    """Per ticker, the k-bar return of its whole history."""
    return FE.n_day_return(_bars(spark, tables_dir), k)


def volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, the signed-log volatility of its whole close series."""
    return FE.whole_series_volatility(_bars(spark, tables_dir))


def rolling_volatility(spark: SparkSession, tables_dir: str, window: int = FE.VOLATILITY_BARS) -> DataFrame:
    """Per bar, the volatility of the up to 251 bars ending at it."""
    return SE.rolling_volatility(Tables(spark, tables_dir).series(), window)


def rolling_return(spark: SparkSession, tables_dir: str, k: int = FE.RETURN_BARS) -> DataFrame:
    """Per bar, the return since the bar five bars earlier."""
    return SE.rolling_return(_bars(spark, tables_dir), k)


def trailing_bars(spark: SparkSession, tables_dir: str, as_of=FE.DEFAULT_AS_OF,
                  lookback: int = FE.VOLATILITY_BARS) -> DataFrame:
    """Per ticker, the last 251 bars on or before a date, numbered back from the latest."""
    return SE.trailing_bars(Tables(spark, tables_dir).bars(as_of), as_of, lookback)


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple return from the previous bar, for every bar after a ticker's first."""
    return SE.daily_returns(_bars(spark, tables_dir))


def signed_log_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed log of each simple return, the volatility's term."""
    return SE.signed_log_returns(_bars(spark, tables_dir))


def collect_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, its whole close history as one ordered list."""
    return SE.collect_series(_bars(spark, tables_dir))


def series_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, bar count and the sum of its closes."""
    return SE.series_summary(_bars(spark, tables_dir)).select("ticker", "n_bars", "close_sum")


def series_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, bar count and the mean close."""
    return SE.series_summary(_bars(spark, tables_dir)).select("ticker", "n_bars", "close_mean")


def series_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, bar count and the population standard deviation of its closes."""
    return SE.series_summary(_bars(spark, tables_dir)).select("ticker", "n_bars", "close_std")


def cumulative_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar, the running total of its ticker's closes."""
    return SE.cumulative_sum(_bars(spark, tables_dir))


def exponential_moving_average(spark: SparkSession, tables_dir: str, span: int = 20) -> DataFrame:
    """Per bar, the exponential moving average of its ticker's closes."""
    return SE.exponential_moving_average(_bars(spark, tables_dir), span)


def true_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar, the true range."""
    return SE.true_range_series(_bars(spark, tables_dir))


def average_true_range(spark: SparkSession, tables_dir: str, span: int = 14) -> DataFrame:
    """Per bar, the moving average of the true range: how far the price moves in a day."""
    return SE.average_true_range(_bars(spark, tables_dir), span)


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per ticker and calendar month, for long histories and charts."""
    return SE.monthly_bars(_bars(spark, tables_dir))


def first_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar, the change in close from the previous bar (0.0 for the first)."""
    return SE.first_difference(_bars(spark, tables_dir))


def sliding_windows(spark: SparkSession, tables_dir: str, size: int = 5) -> DataFrame:
    """Every full window of five consecutive bars per ticker, with its closes."""
    return SE.sliding_windows(_bars(spark, tables_dir), size)


def expanding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every bar but a ticker's last, summaries of the closes strictly before it."""
    return SE.expanding_windows(_bars(spark, tables_dir))


def typical_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar, the mean of high, low and close."""
    return SE.typical_price_series(_bars(spark, tables_dir))


def sort_bars_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar, newest first then by ticker, with an explicit position."""
    bars = _bars(spark, tables_dir).select("ticker", "trade_date", "close")
    order = [F.col("trade_date").desc(), F.col("ticker").asc(), F.col("close").asc()]
    return with_global_position(bars, order).select("position", "ticker", "trade_date", "close")
