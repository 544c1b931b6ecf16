"""Rankings as they were known, gaps, months and forward returns, against values worked out by hand.

All tickers, prices and companies are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from barsift.operators.features import asset_features
from barsift.operators.ranking import screening_decisions
from barsift.operators.series import monthly_bars, price_gaps
from barsift.plans.backtest import features_for_requests, known_features, ranking_revisions, rolling_features
from barsift.plans.tables import Tables
from barsift.sources.prices import load_price_bars
from tests.fixtures import bars_frame, price_lines

UTC = dt.timezone.utc


def line(day: dt.date, close, ticker="A", received=None, file="f", no=1):
    received = received or dt.datetime.combine(day, dt.time(22), UTC)
    return (str(day), *[str(close)] * 5, "10", ticker, received, file, no)


def known(spark, rows, days):
    """Return and volatility by date and ticker as known at each of the days."""
    requests = spark.createDataFrame(list(enumerate(days)), "request_id long, as_of date")
    found = known_features(rows, features_for_requests(load_price_bars(rows), requests), requests).collect()
    assert len({(r.request_id, r.ticker) for r in found}) == len(found)
    return {(days[r.request_id], r.ticker): (r.asset_return, r.volatility) for r in found}


def test_monthly_bars(spark):
    bars = bars_frame(spark, {"A": [(9.0, 1.0, 5.0), (8.0, 2.0, 6.0), (7.0, 0.5, 4.0)], "B": [3.0]}, end=dt.date(2020, 4, 1))
    rows = {(r.ticker, r.month): tuple(r)[2:] for r in monthly_bars(bars).collect()}
    assert rows == {
        ("A", dt.date(2020, 3, 1)): (5.0, 9.0, 1.0, 6.0, 6.0, 2000.0, 2),
        ("A", dt.date(2020, 4, 1)): (4.0, 7.0, 0.5, 4.0, 4.0, 1000.0, 1),
        ("B", dt.date(2020, 4, 1)): (3.0, 3.0, 3.0, 3.0, 3.0, 1000.0, 1),
    }


def test_price_gaps_count_market_days_only(spark):
    days = {"A": (1, 2, 6, 7, 9), "B": (2, 7), "C": (3,)}  # the 4th, 5th and 8th are no market days
    lines = [line(dt.date(2020, 1, d), 1, t, no=d) for t, own in days.items() for d in own]
    found = sorted(tuple(r) for r in price_gaps(load_price_bars(price_lines(spark, lines))).collect())
    assert found == [
        ("A", dt.date(2020, 1, 2), dt.date(2020, 1, 6), 1),
        ("B", dt.date(2020, 1, 2), dt.date(2020, 1, 7), 2),
    ]


def test_forward_return(spark):
    bars = bars_frame(spark, {"A": [10, 0, 1, 1, 1, 15, 7]})
    assert [r[0] for r in rolling_features(bars).orderBy("trade_date").select("forward_return").collect()] == [0.5] + [None] * 6


def test_decisions_name_the_first_rule(spark):
    features = spark.createDataFrame(
        [("A", 9, 0.3, 1.0), ("B", 9, 0.2, 4.0), ("C", 9, 0.9, 4.1), ("D", 9, 0.9, None), ("E", 9, 0.1, 0.0), ("X", 9, 0.9, 1.0)],
        "ticker string, n_bars long, asset_return double, volatility double")
    records = spark.createDataFrame(
        [("A", "a", 25.0), ("A", "a", 25.0), ("B", "b", 1.0), ("C", "c", 1.0), ("D", "d", 1.0), ("E", "e", 1.0),
         ("E", "e2", 25.1), ("C", "c2", float("nan")), ("Y", "y", 0.0), ("Z", "z", 1.0), (None, "nil", 1.0)],
        "symbol string, name string, price_earning_ratio double")
    found = sorted((r.name or "", r.decision, r.rank or 0) for r in screening_decisions(features, records, k=3).collect())
    assert found == [
        ("", "no_record", 0), ("a", "ranked", 1), ("a", "ranked", 2), ("b", "ranked", 3), ("c", "volatility_above_ceiling", 0),
        ("c2", "pe_unusable", 0), ("d", "volatility_undefined", 0), ("e", "outranked", 0), ("e2", "pe_above_ceiling", 0),
        ("nil", "no_prices", 0), ("y", "pe_unusable", 0), ("z", "no_prices", 0),
    ]


def test_known_features_leave_out_what_came_later(spark):
    start = dt.date(2020, 1, 1)
    day = [start + dt.timedelta(k) for k in range(8)]
    lines = [line(d, 100 + k, no=k) for k, d in enumerate(day)]
    in_time = dt.datetime(2020, 1, 9, 23, 59, 59, tzinfo=UTC)
    lines.append(line(day[7], 204, received=in_time, no=20))
    lines.append(line(day[7], 999, received=in_time + dt.timedelta(seconds=1), no=21))
    lines[3] = line(day[3], 103, received=dt.datetime(2020, 2, 1, tzinfo=UTC), no=3)
    lines.append(line(day[0], 1, "LATE", received=in_time, no=30))
    found = known(spark, price_lines(spark, lines), [day[0], day[7], dt.date(2020, 3, 1)])
    assert (day[0], "LATE") not in found and found[day[7], "LATE"] == (0.0, 0.0)
    assert found[day[7], "A"][0] == pytest.approx((204 - 101) / 101)  # without the bar that came in February
    assert found[dt.date(2020, 3, 1), "A"][0] == pytest.approx((999 - 102) / 102)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_revisions_equal_one_load_per_request(spark, data_root, data_set):
    """Each date's features equal those of a load of only the lines received in time."""
    t = Tables(spark, str(data_root / data_set))
    days = sorted({r.as_of for r in t.screen_requests().collect()})
    days = [days[0], days[len(days) // 2], days[-1]]
    found = known(spark, t.price_rows(), days)
    expected = {}
    for d in days:
        end = dt.datetime.combine(d + dt.timedelta(2), dt.time(0), UTC)
        for r in asset_features(load_price_bars(t.price_rows().where(f"received_at < timestamp '{end}'")), as_of=d).collect():
            expected[d, r.ticker] = (r.asset_return, r.volatility)
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == tuple(None if v is None else pytest.approx(v, rel=1e-9, abs=1e-12) for v in values), key
    assert ranking_revisions(spark, t.root).where("final_ticker is null and known_ticker is null").isEmpty()
