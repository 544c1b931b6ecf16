"""What following the ranking would have earned, and how its ceilings would have changed that."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsift.functions.numeric import simple_return
from barsift.operators.ranking import MAX_PE, MAX_VOLATILITY, TOP_K, screen, top_k_per_group
from barsift.operators.series import dealt_by_key
from barsift.plans.backtest import best_of_requests, features_for_requests, passing_assets
from barsift.plans.tables import Tables
from barsift.session import scratch_path


def month_ends(bars: DataFrame) -> DataFrame:
    """The last market day of every calendar month that has one, numbered from 1 as ``request_id``."""
    ends = bars.groupBy(F.last_day("trade_date").alias("month")).agg(F.max("trade_date").alias("as_of"))
    return ends.select("month", "as_of", F.row_number().over(Window.orderBy("month")).alias("request_id"))


def monthly_gains(bars: DataFrame, months: DataFrame) -> DataFrame:
    """Per ticker its return from one month's end to the next, under the number of the earlier month.

    Prices are the last closes above 0 up to a month's end. Only months that bring a new price have a row, as
    the return of any other is 0.
    """
    closes = bars.where("close > 0").groupBy("ticker", F.last_day("trade_date").alias("month")).agg(
        F.max_by("close", "trade_date").alias("close"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("month"))
    gains = closes.select("ticker", "month", simple_return(F.col("close"), before).alias("gain")).where("gain is not null")
    return gains.join(months, "month").select("ticker", (F.col("request_id") - 1).alias("request_id"), "gain")


def follow_rankings(spark: SparkSession, tables_dir: str, max_volatility: float = MAX_VOLATILITY, max_pe: float = MAX_PE,
                    k: int = TOP_K) -> DataFrame:
    """Per month, what money became that moved into the ``k`` best ranked assets at every month's end.

    Beside it stands money spread over all assets that pass both ceilings. Both start at 1. In a month without
    such an asset the money lies idle.
    """
    tables = Tables(spark, tables_dir)
    path = scratch_path(spark, "closes")
    tables.bars().select("ticker", "trade_date", "close").write.parquet(path)
    bars = spark.read.schema("ticker string, trade_date date, close double").parquet(path)
    months = month_ends(bars).withColumns(
        {"max_volatility": F.lit(max_volatility), "max_pe": F.lit(max_pe), "top_k": F.lit(k)}).checkpoint(eager=True)
    passing = (
        passing_assets(features_for_requests(dealt_by_key(bars, bars.count()), months), tables.assets(), months)
        .join(monthly_gains(bars, months), ["request_id", "ticker"], "left").fillna(0.0, ["gain"]).checkpoint(eager=True)
    )
    picks = best_of_requests(passing, months).groupBy("request_id").agg(F.count("*").alias("n"), F.avg("gain").alias("picks"))
    pool = passing.groupBy("request_id").agg(F.avg("gain").alias("pool"))
    held = months.join(picks, "request_id", "left").join(pool, "request_id", "left").fillna(0, ["n", "picks", "pool"])

    by_month = Window.orderBy("request_id")  # one row per calendar month: a few hundred at most
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    returns = held.select("request_id", F.col("as_of").alias("month_end"), F.col("n").alias("n_ranked"),
                          F.lag("picks").over(by_month).alias("period_return"), F.lag("pool").over(by_month).alias("pool_return"))

    def grown(name: str):
        return F.product(1 + F.coalesce(name, F.lit(0.0))).over(so_far)

    return returns.select("month_end", "n_ranked", "period_return", grown("period_return").alias("value"),
                          "pool_return", grown("pool_return").alias("pool_value"))


def tune_ceilings(spark: SparkSession, tables_dir: str, volatilities=(3.0, 3.5, 4.0, 4.5, 5.0), ratios=(15.0, 25.0, 40.0),
                  k: int = TOP_K) -> DataFrame:
    """Per pair of ceilings, how the ``k`` assets that it ranks did over the next five bars, on all requested dates.

    The features of a date serve all pairs. Assets without five later bars count but aren't measured.
    """
    tables = Tables(spark, tables_dir)
    dates = tables.screen_requests().select("as_of").distinct().withColumn("request_id", F.col("as_of"))
    pairs = list(itertools.product(volatilities, ratios))
    ceilings = F.array(*[F.struct(F.lit(v).alias("max_volatility"), F.lit(r).alias("max_pe")) for v, r in pairs])
    # the loosest ceilings first, so that only assets that some pair lets through are repeated
    rated = screen(features_for_requests(tables.series(), dates).join(tables.assets(), "ticker"), max(volatilities), max(ratios))
    tried = rated.withColumn("ceilings", F.explode(ceilings)).select("*", "ceilings.*")
    passing = screen(tried, F.col("max_volatility"), F.col("max_pe"))
    gain = F.col("forward_return")
    results = top_k_per_group(passing, ["request_id", "max_volatility", "max_pe"], k).groupBy("max_volatility", "max_pe").agg(
        F.count("*").alias("n_picks"), F.count(gain).alias("n_measured"), F.avg(gain).alias("mean_return"),
        F.avg((gain > 0).cast("double")).alias("win_share"))
    return (
        spark.createDataFrame(pairs, "max_volatility double, max_pe double")
        .join(results, ["max_volatility", "max_pe"], "left").fillna(0, ["n_picks", "n_measured"])
    )
