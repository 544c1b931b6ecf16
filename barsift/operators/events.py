"""Events in price histories: deep falls, new price levels, reversals and market-wide outages."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsift.functions.numeric import simple_return
from barsift.operators.series import series_window

SHIFT_SCHEMA = "ticker string, shift_date date, level_before double, level_after double, day_change double"


def highs_and_lows(bars: DataFrame) -> DataFrame:
    """Closes above 0 in the form that ``merge_highs`` condenses: each is a high and its own low."""
    closes = bars.where("close > 0")
    return closes.select("ticker", F.col("trade_date").alias("high_date"), F.col("close").alias("high"),
                         F.col("close").alias("low"), F.col("trade_date").alias("low_date"))


def merge_highs(parts: DataFrame, *piece: str) -> DataFrame:
    """The highs of each series that nothing before them exceeds, each with the lowest close until the next one.

    With ``piece`` columns, every piece of a series is condensed by itself. The results can be condensed again
    together, in any grouping of successive pieces: the outcome is that of the whole series.
    """
    keys = ["ticker", *piece]
    order = Window.partitionBy(*keys).orderBy("high_date")
    before = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(before.isNull() | (F.col("high") >= before), 1).otherwise(0)
    numbered = parts.withColumn("_new", new).withColumn("_high", F.sum("_new").over(order))
    low = F.min(F.struct("low", "low_date")).alias("low")
    return (
        numbered.groupBy(*keys, "_high").agg(F.min_by("high", "high_date").alias("high"), F.min("high_date").alias("high_date"), low)
        .select(*keys, "high_date", "high", "low.low", "low.low_date")
    )


def deepest_falls(bars: DataFrame) -> DataFrame:
    """Per ticker its deepest fall from an earlier high, as a fraction, and the dates of high, trough and recovery.

    Only closes above 0 count. Equal falls go to the first trough, equal highs to the first of them. Years are
    condensed first, so that only their highs are gathered by ticker.
    """
    years = merge_highs(highs_and_lows(bars).withColumn("year", F.year("high_date")), "year")
    fall = (F.col("low") - F.col("high")) / F.col("high")
    found = merge_highs(years.drop("year")).select(
        "ticker", "low_date", fall.alias("fall"), F.min("high_date").over(Window.partitionBy("ticker", "high")).alias("peak_date"),
        F.lead("high_date").over(series_window(order="high_date")).alias("recovery_date"))
    deepest = found.groupBy("ticker").agg(F.min(F.struct("fall", "low_date", "peak_date", "recovery_date")).alias("d"))
    fell = lambda c: F.when(F.col("d.fall") < 0, F.col(f"d.{c}"))
    return deepest.select("ticker", F.col("d.fall").alias("max_fall"), fell("peak_date").alias("peak_date"),
                          fell("low_date").alias("trough_date"), fell("recovery_date").alias("recovery_date"))


def cheapest_division(values: np.ndarray, price: float = 1.0) -> list[int]:
    """First positions of the stretches, after the first, into which a series is divided most cheaply.

    A stretch costs ``price`` plus the squared distances of its values from their mean. The cheapest division up to
    each value is found from those before it. A start that is dearer now than the best division by more than
    ``price`` can't become part of the best later, because a longer stretch never has smaller squares; it is dropped.
    """
    values = values - values.mean() if len(values) else values
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values * values))
    best, back = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    best[0] = -price
    starts = np.array([0])
    for end in range(1, len(best)):
        total = sums[end] - sums[starts]
        cost = best[starts] + np.maximum(squares[end] - squares[starts] - total * total / (end - starts), 0)
        at = int(cost.argmin())
        best[end], back[end] = cost[at] + price, starts[at]
        starts = np.append(starts[cost <= best[end] + 1e-9], end)
    cuts, end = [], len(values)
    while end and back[end]:
        end = int(back[end])
        cuts.append(end)
    return cuts[::-1]


def level_shifts(bars: DataFrame, price: float = 1.0) -> DataFrame:
    """Days on which a ticker's price moved to another level, with both levels and the day's change.

    The logarithms of the closes above 0 are divided into stretches as ``cheapest_division`` does. A level is the
    geometric mean of a stretch. A ticker's bars are bounded by the number of trading days.
    """
    def shifts(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("trade_date")
        closes, days = frame["close"].to_numpy(), frame["trade_date"].to_numpy()
        logs = np.log(closes)
        cuts = cheapest_division(logs, price)
        levels = [float(np.exp(part.mean())) for part in np.split(logs, cuts)]
        change = [(closes[c] - closes[c - 1]) / closes[c - 1] for c in cuts]
        return pd.DataFrame({"ticker": frame["ticker"].iloc[0], "shift_date": days[cuts], "level_before": levels[:-1],
                             "level_after": levels[1:], "day_change": change})

    closes = bars.where("close > 0").select("ticker", "trade_date", "close")
    return closes.groupBy("ticker").applyInPandas(shifts, SHIFT_SCHEMA)


def price_reversals(bars: DataFrame, move: float = 0.03, calm: float = 0.01, least_calm: int = 3) -> DataFrame:
    """Places where a price fell by ``move`` or more a day, stayed within ``calm`` for at least ``least_calm`` bars
    and then rose by ``move`` or more a day, on successive bars.

    Successive days of one kind form a run; a reversal is a run of falls, one of calm days and one of rises.
    """
    change, w = F.col("daily_return"), series_window()
    kind = F.when(change <= -move, "fall").when(change.between(-calm, calm), "calm").when(change >= move, "rise").otherwise("none")
    closes = bars.select("ticker", "trade_date", "close", F.lag("close").over(w).alias("before"))
    days = closes.where("before is not null").withColumn("daily_return", simple_return(F.col("close"), F.col("before"))).withColumn("kind", kind)
    changed = F.when(F.col("kind").eqNullSafe(F.lag("kind").over(w)), 0).otherwise(1)
    runs = days.withColumn("_new", changed).withColumn("run", F.sum("_new").over(w)).groupBy("ticker", "run").agg(
        F.first("kind").alias("kind"), F.min("trade_date").alias("first"), F.max("trade_date").alias("last"), F.count("*").alias("n"),
        F.min_by("before", "trade_date").alias("start"), F.max_by("close", "trade_date").alias("end"))
    by_run = series_window(order="run")
    following = lambda name, k: F.lead(name, k).over(by_run).alias(f"{name}_{k}")
    three = runs.select("*", *[following(c, k) for k in (1, 2) for c in ("kind", "first", "last", "n", "start", "end")])
    found = three.where((F.col("kind") == "fall") & (F.col("kind_1") == "calm") & (F.col("n_1") >= least_calm) & (F.col("kind_2") == "rise"))
    return found.select(
        "ticker", F.col("first").alias("first_fall"), F.col("first_1").alias("first_calm"), F.col("first_2").alias("first_rise"),
        F.col("last_2").alias("last_rise"), simple_return(F.col("end"), F.col("start")).alias("fall_return"),
        simple_return(F.col("end_2"), F.col("end_1")).alias("rise_return"))


def market_outages(bars: DataFrame) -> DataFrame:
    """Runs of successive market days with the same number of listed tickers and of those without a bar.

    A ticker is listed from its first bar to its last. Counts of bars, first bars and last bars by day are all that
    is needed: a sweep over the days, one row per calendar date, adds them up.
    """
    spans = bars.groupBy("ticker").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    one = F.lit(1).cast("bigint")
    none = F.lit(0).cast("bigint")
    marks = (
        bars.groupBy("trade_date").agg(F.count("*").alias("bars")).select("trade_date", "bars", none.alias("begin"), none.alias("end"))
        .union(spans.select("first", none, one, none)).union(spans.select("last", none, none, one))
    )
    days = marks.groupBy("trade_date").agg(*(F.sum(c).alias(c) for c in ("bars", "begin", "end")))
    order = Window.orderBy("trade_date")
    listed = F.sum(F.col("begin") - F.col("end")).over(order) + F.col("end")
    counts = days.select("trade_date", listed.alias("n_listed"), (listed - F.col("bars")).alias("n_absent"))
    now = F.struct("n_listed", "n_absent")
    new = F.when(now.eqNullSafe(F.lag(now).over(order)), 0).otherwise(1)
    runs = counts.withColumn("_new", new).withColumn("run", F.sum("_new").over(order))
    return runs.groupBy("run", "n_listed", "n_absent").agg(
        F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day"), F.count("*").alias("n_days"),
    ).select("first_day", "last_day", "n_days", "n_listed", "n_absent")
