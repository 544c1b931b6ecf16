"""Per-ticker series operators over an ordered bar table.

Every operator takes the bar table plus the names of its key, order and value columns, so it
works on any ordered table (defaults: ``ticker``, ``trade_date``, ``close``). Time is counted in
bars: "5 bars back" skips weekends, holidays and gaps, so frames are ``rowsBetween``, never
``rangeBetween``.

All window operators share one partitioning (by key) and one sort (by order), which Spark
reuses across window expressions; per-ticker partitions are bounded by the number of trading
days, not by the data volume. Only the exponential moving average, a recurrence with no window
function, drops to ``applyInPandas``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsift.functions.numeric import signed_log, simple_return, true_range, typical_price

ROWS_PER_TASK = 500_000


def series_window(key: str = "ticker", order: str = "trade_date", newest_first: bool = False):
    """The window of one key's rows in order; ``newest_first`` flips it."""
    return Window.partitionBy(key).orderBy(F.col(order).desc() if newest_first else F.col(order).asc())


def dealt_by_key(bars: DataFrame, rows: int, key: str = "ticker") -> DataFrame:
    """``bars`` with every key's rows in one task, over enough tasks for ``rows`` rows.

    Spark sizes tasks by compressed bytes. Series compress so well that the sorts of such a task would take gigabytes.
    """
    tasks = max(bars.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return bars.repartition(tasks, key)


def _prev(value: str, key: str, order: str) -> Column:
    return F.lag(value).over(series_window(key, order))


def daily_returns(bars: DataFrame, key="ticker", order="trade_date", value="close") -> DataFrame:
    """Simple return from the previous bar's value, for every bar but each key's first."""
    prev = _prev(value, key, order)
    return (
        bars.select(key, order, value, prev.alias("_prev"))
        .filter(F.col("_prev").isNotNull())
        .select(key, order, simple_return(F.col(value), F.col("_prev")).alias("daily_return"))
    )


def signed_log_returns(bars: DataFrame, key="ticker", order="trade_date", value="close") -> DataFrame:
    """The signed log of each simple return: the volatility term, for every bar but the first."""
    rets = daily_returns(bars, key, order, value)
    return rets.select(key, order, signed_log(F.col("daily_return")).alias("signed_log"))


def cumulative_sum(bars: DataFrame, key="ticker", order="trade_date", value="close",
                   out="cumulative_close") -> DataFrame:
    """Inclusive running total of ``value`` per key."""
    frame = series_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return bars.select(key, order, F.sum(value).over(frame).alias(out))


def first_difference(bars: DataFrame, key="ticker", order="trade_date", value="close",
                     out="close_diff") -> DataFrame:
    """``x - previous x`` per key; the first row is 0.0, so running sums give ``x - x[0]``."""
    prev = F.coalesce(_prev(value, key, order), F.col(value))
    return bars.select(key, order, (F.col(value) - prev).alias(out))


def true_range_series(bars: DataFrame, key="ticker", order="trade_date") -> DataFrame:
    """True range per bar; the first bar of a key measures the gap from its own close."""
    prev_close = F.coalesce(_prev("close", key, order), F.col("close"))
    return bars.select(key, order, true_range(F.col("high"), F.col("low"), prev_close).alias("true_range"))


def average_true_range(bars: DataFrame, span: int = 14, key="ticker", order="trade_date") -> DataFrame:
    """Exponential moving average of the true range per bar."""
    return exponential_moving_average(true_range_series(bars, key, order), span, key, order, "true_range", "average_true_range")


def typical_price_series(bars: DataFrame, key="ticker", order="trade_date") -> DataFrame:
    """Typical price (high + low + close) / 3 per bar; no window needed."""
    return bars.select(key, order, typical_price(F.col("high"), F.col("low"), F.col("close")).alias("typical_price"))


def monthly_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and calendar month that has any: first open, greatest high, least low, last
    close and adjusted close, total volume, and the number of daily bars."""
    day = F.col("trade_date")
    return bars.groupBy("ticker", F.trunc(day, "month").alias("month")).agg(
        F.min_by("open", day).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", day).alias("close"), F.max_by("adj_close", day).alias("adj_close"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n_bars"),
    )


def price_gaps(bars: DataFrame) -> DataFrame:
    """Runs of market days that a ticker has no bar for, between two of its bars.

    A market day is a date on which any ticker has a bar. Market days are numbered in one task, which
    holds one row per calendar date; a gap is then a jump in a ticker's numbers.
    """
    days = bars.select("trade_date").distinct().withColumn("_day", F.row_number().over(Window.orderBy("trade_date")))
    w = series_window()
    return (
        bars.select("ticker", "trade_date").join(days, "trade_date")
        .select("ticker", F.lag("trade_date").over(w).alias("last_bar"), F.col("trade_date").alias("next_bar"),
                (F.col("_day") - F.lag("_day").over(w) - 1).cast("bigint").alias("missing_days"))
        .filter(F.col("missing_days") > 0)
    )


def exponential_moving_average(bars: DataFrame, span: int = 20, key="ticker", order="trade_date",
                               value="close", out="ema") -> DataFrame:
    """EMA with ``a = 2 / (1 + span)``: ``y1 = x1``, ``y_i = y_(i-1) + a (x_i - y_(i-1))``.

    No bias adjustment and no warm-up. The recurrence has no native window function, so each
    key's rows are handed to pandas as one Arrow batch; a key holds at most one row per trading
    day, so the group size does not grow with the number of keys.
    """
    if span < 1:
        raise ValueError("span must be at least 1")
    alpha = 2.0 / (1.0 + span)
    in_schema = bars.select(key, order).schema
    out_schema = T.StructType(in_schema.fields + [T.StructField(out, T.DoubleType(), True)])

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        ema = pdf[value].astype("float64").ewm(alpha=alpha, adjust=False).mean()
        return pd.DataFrame({key: pdf[key].values, order: pdf[order].values, out: ema.values})

    return bars.select(key, order, value).groupBy(key).applyInPandas(smooth, schema=out_schema)


def sliding_windows(bars: DataFrame, size: int = 5, key="ticker", order="trade_date",
                    value="close") -> DataFrame:
    """Every full window of ``size`` consecutive rows per key, step 1, as an ordered array.

    One row per row that ends a full window: ``window_end``, ``window_start`` and the values,
    oldest first. Built from ``size`` lag expressions over one sort, so no row is repeated
    through a shuffle.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    w = series_window(key, order)
    lags = [F.lag(value, back).over(w) for back in range(size - 1, 0, -1)] + [F.col(value)]
    return (
        bars.select(
            key,
            F.col(order).alias("window_end"),
            F.lag(order, size - 1).over(w).alias("window_start") if size > 1 else F.col(order).alias("window_start"),
            F.array(*lags).alias("closes"),
            F.row_number().over(w).alias("_rn"),
        )
        .filter(F.col("_rn") >= size)
        .drop("_rn")
    )


def sliding_aggregate(bars: DataFrame, aggregate, size: int = 5, key="ticker", order="trade_date",
                      value="close", out="value") -> DataFrame:
    """Any aggregate over every full window of ``size`` rows, e.g. ``F.avg`` for a moving mean.

    The aggregate runs over a ``rowsBetween(1 - size, 0)`` frame, so no array is built; rows
    that do not end a full window are left out, as in ``sliding_windows``.
    """
    w = series_window(key, order)
    frame = w.rowsBetween(1 - size, Window.currentRow)
    return (
        bars.select(key, F.col(order).alias("window_end"), aggregate(F.col(value)).over(frame).alias(out),
                    F.row_number().over(w).alias("_rn"))
        .filter(F.col("_rn") >= size)
        .drop("_rn")
    )


def expanding_windows(bars: DataFrame, key="ticker", order="trade_date", value="close",
                      inclusive: bool = False) -> DataFrame:
    """Summaries of growing prefixes per key.

    By default the prefixes are those the library has always yielded: for every row but the key's
    last, the values strictly before it (lengths 0 to n - 2). ``inclusive=True`` gives the usual
    prefixes 1 to n, one per row. Summaries are length, sum (0.0 when empty) and mean.
    """
    w = series_window(key, order)
    upper = Window.currentRow if inclusive else -1
    frame = w.rowsBetween(Window.unboundedPreceding, upper)
    out = bars.select(
        key,
        order,
        F.count(value).over(frame).alias("prefix_length"),
        F.coalesce(F.sum(value).over(frame), F.lit(0.0)).alias("prefix_sum"),
        F.avg(value).over(frame).alias("prefix_mean"),
        F.lead(order).over(w).alias("_next"),
    )
    if not inclusive:
        out = out.filter(F.col("_next").isNotNull())
    return out.drop("_next")


def trailing_bars(bars: DataFrame, as_of=None, lookback: int = 251, key="ticker", order="trade_date",
                  value="close") -> DataFrame:
    """The latest ``min(n, lookback)`` rows per key on or before ``as_of``, numbered back from 1.

    The filter on a row number lets Spark apply a per-group limit before the shuffle.
    """
    src = bars if as_of is None else bars.filter(F.col(order) <= F.lit(as_of).cast("date"))
    w = series_window(key, order, newest_first=True)
    return (
        src.select(key, order, value, F.row_number().over(w).alias("bars_back"))
        .filter(F.col("bars_back") <= lookback)
    )


def collect_series(bars: DataFrame, key="ticker", order="trade_date", value="close") -> DataFrame:
    """Each key's whole history as one array, oldest first; equal values all stay.

    Sorting structs of (order, value) inside the aggregate keeps the order without a global sort.
    Arrays grow with a key's history, so use this for reporting, not as an input to indicators.
    """
    ordered = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return bars.groupBy(key).agg(F.count(F.lit(1)).alias("n_bars"), ordered.getField("v").alias("closes"))


def series_summary(bars: DataFrame, key="ticker", value="close") -> DataFrame:
    """Per key: bar count, sum (0.0 if empty), mean and population standard deviation."""
    return bars.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("close_sum"),
        F.avg(value).alias("close_mean"),
        F.stddev_pop(value).alias("close_std"),
    )


def rolling_return(bars: DataFrame, k: int = 5, key="ticker", order="trade_date", value="close") -> DataFrame:
    """Per bar, the return since the bar ``k`` bars earlier; 0.0 with fewer than ``k`` bars before."""
    w = series_window(key, order)
    base = F.lag(value, k).over(w)
    ret = F.when(F.row_number().over(w) <= k, F.lit(0.0)).otherwise(simple_return(F.col(value), base))
    return bars.select(key, order, ret.alias("asset_return"))


def with_rolling_volatility(terms: DataFrame, window: int, key: str = "ticker", order: str = "trade_date",
                            rn: str = "_rn", g: str = "_g", zero: str = "_zero", out: str = "volatility") -> DataFrame:
    """Add the rolling signed-log volatility to rows that carry their term ``g``.

    ``terms`` holds, per row, its row number ``rn`` within the key, its signed-log return ``g``
    (null for a key's first row) and ``zero`` = 1 where the previous price is 0. The frame of a
    row is its up to ``window`` rows, i.e. its up to ``window - 1`` terms.

    Spark evaluates a moving ``stddev_pop`` frame by re-aggregating every frame, which costs
    ``window`` updates per row. Instead each key's terms are cut into blocks as long as a full frame.
    A frame is then the end of one block and the start of the next. Both have running aggregates, one
    from each side, and their counts, means and squared deviations combine without subtracting large
    sums. A term that overflows thus spoils only the frames that hold it.
    """
    size = window - 1
    terms_before = F.col(rn) - 2
    blocks = terms.withColumn("_block", F.floor(terms_before / size)).withColumn("_at", F.pmod(terms_before, F.lit(size)))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    start = Window.partitionBy(key, "_block").orderBy(order).rowsBetween(*so_far)
    end = Window.partitionBy(key, "_block").orderBy(F.col(order).desc()).rowsBetween(*so_far)

    def moments(over) -> Column:
        return F.struct(F.count(g).over(over).alias("n"), F.avg(g).over(over).alias("mean"), F.var_pop(g).over(over).alias("var"))

    w = series_window(key, order)
    zeros = F.sum(zero).over(w.rowsBetween(*so_far))
    sides = blocks.withColumn("_end", moments(end)).withColumn("_start", moments(start)).withColumn("_zeros", zeros)
    framed = sides.withColumn("_before", F.when(F.col("_at") < size - 1, F.lag("_end", size - 1).over(w))).withColumn(
        "_zeros", F.col("_zeros") - F.coalesce(F.lag("_zeros", size).over(w), F.lit(0)))
    a, b = F.col("_start"), F.col("_before")
    na, nb = a["n"], F.coalesce(b["n"], F.lit(0))
    apart = F.when(nb > 0, F.pow(a["mean"] - b["mean"], 2) * na * nb / (na + nb)).otherwise(0.0)
    variance = (a["var"] * na + F.when(nb > 0, b["var"] * nb).otherwise(0.0) + apart) / (na + nb)
    vol = (
        F.when(F.col(rn) < 2, F.lit(0.0))
        .when(F.col("_zeros") > 0, F.lit(None).cast("double"))
        .otherwise(F.sqrt(variance))
    )
    return framed.select(*terms.columns, vol.alias(out))


def rolling_volatility(bars: DataFrame, window: int = 251, key="ticker", order="trade_date",
                       value="close") -> DataFrame:
    """Per bar, the signed-log volatility of the up to ``window`` bars ending at it.

    The ``m`` bars of the frame give ``m - 1`` signed-log returns; the result is their
    population standard deviation, 0.0 when ``m < 2`` and null when a previous close in the
    frame is 0. Linear in the number of bars whatever the window (see
    ``with_rolling_volatility``).
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    w = series_window(key, order)
    prev = F.lag(value).over(w)
    terms = bars.select(
        key,
        order,
        signed_log(simple_return(F.col(value), prev)).alias("_g"),
        F.when(prev == 0, 1).otherwise(0).alias("_zero"),
        F.row_number().over(w).alias("_rn"),
    )
    vols = with_rolling_volatility(terms, window, key, order)
    m = F.least(F.col("_rn"), F.lit(window))
    return vols.select(key, order, m.cast("int").alias("window_bars"), "volatility")
