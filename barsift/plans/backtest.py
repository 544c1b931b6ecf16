"""Back-testing: the features and the ranking as of every stored screening request.

Features as of a date equal the rolling features of each ticker's last bar on or before it, so
the rolling features are computed once per bar and each request picks its bars with an as-of
join. The join is an equi-join on calendar month: each bar is valid from its trading day until
the next bar, and is repeated once per month that interval touches (a ticker adds at most one
row per month of the fixed time span), then the exact interval test keeps one bar per ticker
and request. Spark broadcasts the request side only when its measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsift.operators.features import RETURN_BARS, VOLATILITY_BARS, asset_features
from barsift.operators.quality import utc_day
from barsift.operators.ranking import passes_pe, passes_volatility, rank_order
from barsift.operators.series import series_window, with_rolling_volatility
from barsift.functions.numeric import signed_log, simple_return
from barsift.plans.tables import Tables
from barsift.schemas import RANKING_COLUMNS
from barsift.sources.prices import DELIVERY_ORDER, parse_price_bars


def _month(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def rolling_features(bars: DataFrame, return_bars: int = RETURN_BARS, window: int = VOLATILITY_BARS,
                     price_col: str = "close") -> DataFrame:
    """Per bar: features as of that bar's day, plus the next bar's day (null for the last) and the return
    over the ``return_bars`` bars that follow (null where there are fewer)."""
    w = series_window()
    rn = F.row_number().over(w)
    prev = F.lag(price_col).over(w)
    staged = bars.select(
        "ticker", "trade_date",
        rn.alias("_rn"),
        F.lead("trade_date").over(w).alias("next_date"),
        F.when(rn <= return_bars, F.lit(0.0))
        .otherwise(simple_return(F.col(price_col), F.lag(price_col, return_bars).over(w))).alias("asset_return"),
        simple_return(F.lead(price_col, return_bars).over(w), F.col(price_col)).alias("forward_return"),
        signed_log(simple_return(F.col(price_col), prev)).alias("_g"),
        F.when(prev == 0, 1).otherwise(0).alias("_zero"),
    )
    return with_rolling_volatility(staged, window).select(
        "ticker", "trade_date", "next_date", F.col("_rn").cast("bigint").alias("n_bars"), "asset_return", "volatility",
        "forward_return",
    )


def features_for_requests(bars: DataFrame, requests: DataFrame, price_col: str = "close") -> DataFrame:
    """Per request and ticker with a bar on or before the request's ``as_of``: the features then, and the
    return over the next bars."""
    per_bar = rolling_features(bars, price_col=price_col)
    last_month = requests.select(F.max(_month(F.col("as_of")))).scalar()
    lo = _month(F.col("trade_date"))
    hi = F.coalesce(_month(F.date_sub(F.col("next_date"), 1)), last_month)
    spread = per_bar.filter(lo <= hi).withColumn("_month", F.explode(F.sequence(lo, hi)))
    reqs = requests.select("request_id", "as_of", _month(F.col("as_of")).alias("_month"))
    joined = spread.join(reqs, "_month").filter(
        (F.col("as_of") >= F.col("trade_date"))
        & (F.col("next_date").isNull() | (F.col("as_of") < F.col("next_date")))
    )
    return joined.select("request_id", "ticker", "n_bars", "asset_return", "volatility", "forward_return")


def passing_assets(features: DataFrame, assets: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, the assets within both of its ceilings, from its ``features`` by ticker."""
    params = requests.select("request_id", "max_volatility", "max_pe", "top_k")
    return (
        features.join(assets, "ticker").join(params, "request_id")
        .filter(passes_pe(F.col("max_pe")) & passes_volatility(F.col("max_volatility")))
    )


def best_of_requests(passing: DataFrame, requests: DataFrame) -> DataFrame:
    """The ``top_k`` best of each request's passing assets, with their ``rank``.

    The largest requested k is a literal bound, so Spark trims each request's candidates inside every task
    before the shuffle; then the exact k per request applies.
    """
    k_max = requests.agg(F.max("top_k")).first()[0] or 0
    w = Window.partitionBy("request_id").orderBy(*rank_order())
    return (
        passing.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= F.lit(int(k_max)))
        .filter(F.col("rank") <= F.col("top_k"))
    )


def known_features(rows: DataFrame, final: DataFrame, requests: DataFrame) -> DataFrame:
    """Features by request and ticker from the raw price lines received by the end of the day after ``as_of``.

    ``final`` has the features from all ``rows``. They stand where every bar up to the date had its last
    delivery in time; only the other series are put together again, from the deliveries known then.
    """
    known_from = F.greatest(F.date_sub(utc_day(F.col("received_at")), 1), F.col("trade_date"))
    versions = (
        parse_price_bars(rows).groupBy("ticker", "trade_date", known_from.alias("known_from"))
        .agg(F.max(F.struct(*DELIVERY_ORDER, "close"))["close"].alias("close"))
    )
    w = Window.partitionBy("ticker").orderBy("trade_date", "known_from")
    replaced = F.when(F.lead("trade_date").over(w) == F.col("trade_date"), F.lead("known_from").over(w))
    # bars known on their own day count at every later one, so a bar with enough of them after it is out of reach
    passed = F.expr(f"lead(if(known_from = trade_date, trade_date, null), {VOLATILITY_BARS}) ignore nulls "
                    "over (partition by ticker order by trade_date, known_from)")
    never = F.lit(dt.date.max)
    spans = versions.select("ticker", "trade_date", "known_from", "close",
                            F.coalesce(F.least(replaced, passed), never).alias("until"))

    days = F.array(*[F.lit(r[0]) for r in requests.select("as_of").distinct().collect()]).cast("array<date>")
    waiting = F.filter(days, lambda d: (d >= F.col("trade_date")) & (d < F.col("known_from")))
    unsettled = (
        versions.where("known_from > trade_date").select("ticker", F.explode(waiting).alias("as_of"))
        .groupBy("ticker").agg(F.collect_set("as_of").alias("days")).checkpoint(eager=True)
    )
    asked = F.filter("days", lambda d: (d >= F.col("known_from")) & (d < F.col("until")))
    series = spans.join(unsettled, "ticker").select("ticker", "trade_date", "close", F.explode(asked).alias("as_of")).select(
        F.struct("as_of", "ticker").alias("series"), "trade_date", "close")
    dated = requests.select("request_id", "as_of")
    then = asset_features(series, as_of=None, key="series").select("series.*", "asset_return", "volatility").join(dated, "as_of")
    redone = unsettled.select("ticker", F.explode("days").alias("as_of")).join(dated, "as_of")
    fields = ["request_id", "ticker", "asset_return", "volatility"]
    return final.join(redone, ["request_id", "ticker"], "left_anti").select(fields).union(then.select(fields))


def backtest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every ticker as of every stored screening request."""
    t = Tables(spark, tables_dir)
    return features_for_requests(t.series(), t.screen_requests()).drop("forward_return")


def backtest_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screen and ranking once per stored request, with its own date, ceilings and k."""
    t = Tables(spark, tables_dir)
    requests = t.screen_requests()
    passing = passing_assets(features_for_requests(t.series(), requests), t.assets(), requests)
    return best_of_requests(passing, requests).select("request_id", *RANKING_COLUMNS)


def backtest_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored request, the mean 5-bar return after its date of its ranked assets and of all that passed.

    Assets without five later bars, or with a price of 0, count but aren't measured.
    """
    t = Tables(spark, tables_dir)
    requests = t.screen_requests()
    passing = passing_assets(features_for_requests(t.series(), requests), t.assets(), requests).checkpoint(eager=True)

    def measured(assets: DataFrame, label: str) -> DataFrame:
        return assets.groupBy("request_id").agg(
            F.count(F.lit(1)).alias(f"n_{label}"), F.count("forward_return").alias(f"n_{label}_measured"),
            F.avg("forward_return").alias(f"{label}_return"),
        )

    picks = measured(best_of_requests(passing, requests), "picks").withColumnRenamed("picks_return", "pick_return")
    return (
        requests.select("request_id", "as_of").join(picks, "request_id", "left")
        .join(measured(passing, "pool"), "request_id", "left")
        .fillna(0, ["n_picks", "n_picks_measured", "n_pool", "n_pool_measured"])
    )


def ranking_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored request's ranking as it was known a day after its date, beside the final one.

    ``changed`` tells whether the place now belongs to another ticker, or to one where there was none.
    """
    t = Tables(spark, tables_dir)
    requests = t.screen_requests()
    features = features_for_requests(t.series(), requests).checkpoint(eager=True)

    def ranking(features: DataFrame, label: str) -> DataFrame:
        best = best_of_requests(passing_assets(features, t.assets(), requests), requests)
        return best.select("request_id", "rank", F.col("ticker").alias(f"{label}_ticker"), F.col("asset_return").alias(f"{label}_return"))

    known, final = ranking(known_features(t.price_rows(), features, requests), "known"), ranking(features, "final")
    return known.join(final, ["request_id", "rank"], "full").select(
        "request_id", "rank", "known_ticker", "known_return", "final_ticker", "final_return",
        (~F.col("known_ticker").eqNullSafe(F.col("final_ticker"))).alias("changed"),
    )
