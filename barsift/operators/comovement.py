"""Tickers whose prices move together, by the correlation of their daily returns."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsift.operators.features import DEFAULT_AS_OF

PAIR_SCHEMA = "ticker string, other_ticker string, correlation double"


def return_vectors(bars: DataFrame, as_of=DEFAULT_AS_OF, window: int = 251, least_bars: int = 200) -> DataFrame:
    """Per ticker its daily returns over the last ``window`` market days, shifted to mean 0 and scaled to length 1.

    A market day is one on which any ticker has a bar. A day's price is the last close above 0 up to it. Left out are
    tickers without a price on the first day, with bars on fewer than ``least_bars`` days, or with equal returns.
    """
    bars = bars.where(F.col("trade_date") <= F.lit(as_of).cast("date"))
    days = [r[0] for r in bars.select("trade_date").distinct().orderBy(F.desc("trade_date")).limit(window).collect()][::-1]
    if len(days) < 3:
        return bars.sparkSession.createDataFrame([], "ticker string, returns array<double>")
    first, priced = F.lit(days[0]), F.col("close") > 0
    by_day = F.when(priced & (F.col("trade_date") > first), F.struct("trade_date", "close"))
    series = bars.groupBy("ticker").agg(
        F.max_by("close", F.when(priced & (F.col("trade_date") <= first), F.col("trade_date"))).alias("start"),
        F.sort_array(F.collect_list(by_day)).alias("later"), F.count_if(F.col("trade_date") >= first).alias("n"),
    ).where((F.col("n") >= least_bars) & F.col("start").isNotNull())

    def scaled(batches):
        numbers = np.array([(day - dt.date(1970, 1, 1)).days for day in days])
        for batch in batches:
            rows = []
            # arrays of numbers, since a Python object for every bar would take many times their memory
            for start, on, closes in zip(*(batch.column(c) for c in ("start", "on", "closes"))):
                prices = np.full(len(days), np.nan)
                prices[0] = start.as_py()
                prices[np.searchsorted(numbers, on.values.to_numpy())] = closes.values.to_numpy()
                known = np.maximum.accumulate(np.where(np.isnan(prices), 0, np.arange(len(days))))
                returns = np.diff(prices[known]) / prices[known][:-1]
                off = returns - returns.mean()
                rows.append(off / np.sqrt(off @ off) if (returns != returns[0]).any() else None)
            yield pa.record_batch([batch.column("ticker"), pa.array(rows, pa.list_(pa.float64()))], ["ticker", "returns"])

    columns = ["ticker", "start", F.transform("later.trade_date", F.unix_date).alias("on"), F.col("later.close").alias("closes")]
    return series.select(*columns).mapInArrow(scaled, "ticker string, returns array<double>").where("returns is not null")


def most_correlated(vectors: DataFrame, k: int = 10, block: int = 2000) -> DataFrame:
    """The ``k`` other tickers of the highest correlation with each ticker, exactly; ties by name.

    Tickers are cut into blocks of about ``block``. Each pair of blocks meets in one task as two matrices, whose
    product holds the correlations; only each ticker's best of a block leave the task.
    """
    blocks = -(-vectors.count() // block) or 1
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = vectors.withColumn("a", own).withColumn("b", every)
    right = vectors.withColumn("b", own).withColumn("a", every)

    def best(mine: pa.Table, others: pa.Table) -> pa.Table:
        names, candidates = (np.array(t["ticker"].to_pylist(), object) for t in (mine, others))
        if not len(names) or not len(candidates):
            return pa.table({"ticker": pa.array([], pa.string()), "other_ticker": pa.array([], pa.string()), "correlation": pa.array([], pa.float64())})
        order = np.argsort(candidates)
        x, y = (t["returns"].combine_chunks().flatten().to_numpy().reshape(len(t), -1) for t in (mine, others))
        products = x @ y[order].T
        products[names[:, None] == candidates[order]] = -np.inf
        top = np.argsort(-products, 1, kind="stable")[:, :k]
        values = np.take_along_axis(products, top, 1).ravel()
        real = values > -np.inf
        return pa.table({"ticker": pa.array(np.repeat(names, top.shape[1])[real], pa.string()),
                         "other_ticker": pa.array(candidates[order][top].ravel()[real], pa.string()),
                         "correlation": np.clip(values[real], -1, 1)})

    pairs = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(best, PAIR_SCHEMA)
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "other_ticker")
    return (
        pairs.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
        .select("ticker", "position", "other_ticker", "correlation")
    )
