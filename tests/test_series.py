"""Series operators on one hand-built series with known values."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from barsift.operators import features as FE
from barsift.operators import series as SE
from tests.fixtures import BASE_SERIES, bars_frame

TOL = 1e-9


@pytest.fixture(scope="module")
def base(spark):
    return bars_frame(spark, {"BASE": BASE_SERIES})


def column(df, name, order="trade_date"):
    return [r[name] for r in df.orderBy(order).collect()]


def close_all(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g is None and w is None) or math.isclose(g, w, rel_tol=TOL, abs_tol=TOL), (got, want)


def test_cumulative_sum(base):
    close_all(column(SE.cumulative_sum(base), "cumulative_close"), [100, 210, 309, 408, 516.9, 636.9, 726.9])


def test_exponential_moving_average_span_3(base):
    close_all(column(SE.exponential_moving_average(base, span=3), "ema"),
              [100, 105, 102, 100.5, 104.7, 112.35, 101.175])


def test_exponential_moving_average_span_1_is_identity(base):
    close_all(column(SE.exponential_moving_average(base, span=1), "ema"), [c for _, _, c in BASE_SERIES])


def test_exponential_moving_average_matches_recurrence(spark):
    closes = [100 + ((i * 37) % 11) - 5 + i * 0.25 for i in range(300)]
    df = bars_frame(spark, {"A": closes, "B": closes[:3], "C": [42.0]})
    got = {t: column(SE.exponential_moving_average(df, span=20).filter(f"ticker = '{t}'"), "ema") for t in "ABC"}
    a = 2 / 21
    for t, xs in {"A": closes, "B": closes[:3], "C": [42.0]}.items():
        y, want = xs[0], []
        for x in xs:
            y = y + a * (x - y)
            want.append(y)
        close_all(got[t], want)


def test_true_range(base):
    close_all(column(SE.true_range_series(base), "true_range"), [4, 11, 13, 2, 11, 14, 32])


def test_first_difference_sums_to_change(base):
    diffs = column(SE.first_difference(base), "close_diff")
    close_all(diffs, [0, 10, -11, 0, 9.9, 11.1, -30])
    assert math.isclose(sum(diffs), 90 - 100, abs_tol=TOL)


def test_typical_price(base):
    close_all(column(SE.typical_price_series(base), "typical_price"), [100, 326 / 3, 100, 99, 106.3, 116, 91])


def test_daily_returns(base):
    close_all(column(SE.daily_returns(base), "daily_return"), [0.1, -0.1, 0, 0.1, 0.1019283747, -0.25])


def test_summary(base):
    row = SE.series_summary(base).collect()[0]
    close_all([row.close_sum, row.close_mean, row.close_std], [726.9, 103.8428571429, 9.0856019759])


def test_features_and_newest_first(base):
    row = FE.asset_features(base).collect()[0]
    close_all([row.asset_return, row.volatility], [-0.1818181818, 1.8857086379])
    row = FE.asset_features(base, newest_first=True).collect()[0]
    close_all([row.asset_return, row.volatility], [-0.1666666667, 1.8570512818])


def test_features_are_scale_free(spark):
    closes = [c for _, _, c in BASE_SERIES]
    df = bars_frame(spark, {"A": closes, "B": [c * 1024 for c in closes]})
    rows = {r.ticker: r for r in FE.asset_features(df).collect()}
    close_all([rows["A"].asset_return, rows["A"].volatility], [rows["B"].asset_return, rows["B"].volatility])


def test_sliding_windows(base):
    rows = SE.sliding_windows(base, size=3).orderBy("window_end").collect()
    assert len(rows) == 5
    assert rows[0].closes == [100, 110, 99] and rows[-1].closes == [108.9, 120, 90]


def test_expanding_windows(base):
    rows = SE.expanding_windows(base).orderBy("trade_date").collect()
    assert [r.prefix_length for r in rows] == [0, 1, 2, 3, 4, 5]
    assert rows[0].prefix_sum == 0.0 and rows[0].prefix_mean is None
    close_all([rows[-1].prefix_sum], [100 + 110 + 99 + 99 + 108.9])


def test_rolling_matches_features_at_each_date(spark):
    closes = [100 + ((i * 7919) % 23) - 11 + (0 if i % 17 else 5) for i in range(400)]
    df = bars_frame(spark, {"A": closes})
    rolled = SE.rolling_volatility(df, window=251).orderBy("trade_date").collect()
    rets = SE.rolling_return(df).orderBy("trade_date").collect()
    for i in (0, 1, 5, 6, 250, 251, 399):
        as_of = rolled[i].trade_date
        f = FE.asset_features(df, as_of=as_of).collect()[0]
        close_all([rolled[i].volatility, rets[i].asset_return], [f.volatility, f.asset_return])


def test_zero_previous_close_gives_null_volatility(spark):
    df = bars_frame(spark, {"ZERO": [100, 0, 100, 100, 100, 100, 100, 200]})
    row = FE.asset_features(df).collect()[0]
    assert row.volatility is None and math.isclose(row.asset_return, 1.0)
    rolled = column(SE.rolling_volatility(df), "volatility")
    assert rolled[0] == 0.0 and rolled[1] is not None and all(v is None for v in rolled[2:])


def test_sliding_aggregate_mean(base):
    from pyspark.sql import functions as F

    rows = SE.sliding_aggregate(base, F.avg, size=3, out="mean").orderBy("window_end").collect()
    closes = [c for _, _, c in BASE_SERIES]
    close_all([r.mean for r in rows], [sum(closes[i - 2:i + 1]) / 3 for i in range(2, len(closes))])


def test_rolling_volatility_equals_the_features_of_each_day(spark):
    """Series made up for the test: one goes flat, one overflows for a day, one touches zero."""
    first, rows = dt.date(2010, 1, 1), []
    for k in range(620):
        wave = 10 + (k * 7919 % 97) / 50
        rows += [("FLAT", first + dt.timedelta(k), wave if k < 300 else 10.0),
                 ("BIG", first + dt.timedelta(k), {200: 1e-300, 201: 1e300}.get(k, wave)),
                 ("ZERO", first + dt.timedelta(k), 0.0 if k == 250 else wave)]
    bars = spark.createDataFrame(rows, "ticker string, trade_date date, close double").cache()
    rolling = {(r.ticker, r.trade_date): r.volatility for r in SE.rolling_volatility(bars).collect()}
    for k in (0, 1, 2, 199, 201, 249, 250, 251, 252, 452, 453, 501, 502, 551, 619):
        day = first + dt.timedelta(k)
        for r in FE.asset_features(bars, as_of=day).collect():
            want = None if r.volatility is None else pytest.approx(r.volatility, rel=1e-13, abs=0, nan_ok=True)
            assert rolling[r.ticker, day] == want, (r.ticker, k)
    assert rolling["FLAT", first + dt.timedelta(619)] == 0.0


def test_average_true_range(spark):
    day = dt.date(2020, 1, 1)
    bars = spark.createDataFrame([("A", day, 13.0, 10.0, 12.0), ("A", day + dt.timedelta(1), 22.0, 11.0, 20.0),
                                  ("A", day + dt.timedelta(2), 24.0, 18.0, 19.0)],
                                 "ticker string, trade_date date, high double, low double, close double")
    assert [r.average_true_range for r in SE.average_true_range(bars, 3).orderBy("trade_date").collect()] == [3, 7, 6.5]
