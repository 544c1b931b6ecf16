"""Data checks and simple listings against values worked out by hand, and written files read back.

All tickers, companies, files and prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsift.operators import quality, ranking, series
from barsift.plans import ingest
from barsift.plans.indicators import sort_bars_newest_first
from barsift.plans.screening import rank_investments_adjusted
from barsift.sources.prices import parse_price_bars
from tests.fixtures import bars_frame, price_lines

UTC = dt.timezone.utc
MONDAY = dt.date(2020, 1, 6)


def at(day: int, hour: int = 22) -> dt.datetime:
    return dt.datetime(2020, 1, day, hour, tzinfo=UTC)


def line(close: str, received: dt.datetime, file: str, no: int, ticker: str = "A", day: str = "2020-01-06") -> tuple:
    return (day, "1", "1", "1", close, "1", "1", ticker, received, file, no)


LINES = [
    line("10", at(6), "eod/a", 1),
    line("10", at(6), "eod/a", 1),
    line("11", at(7), "fix/b", 1),
    line("10.0", at(8, 0), "fix/b", 2),
    line("x", at(6), "eod/a", 2),
    line("12", at(7, 23), "eod/a", 3, "B"),
    line("12", at(9), "fix/b", 3, "B", "2020-1-6"),
]


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def lines(spark):
    return price_lines(spark, LINES)


def text_time(name: str):
    return F.date_format(name, "dd HH").alias(name)


def test_duplicate_price_keys(lines):
    found = quality.duplicate_price_keys(parse_price_bars(lines))
    assert rows(found.select("ticker", "trade_date", "n_lines", "n_closes", text_time("first_received"), text_time("last_received"))) == [
        ("A", MONDAY, 3, 2, "06 22", "08 00")]


def test_late_lines_start_two_days_after(lines):
    found = quality.late_price_rows(parse_price_bars(lines))
    assert rows(found.select("ticker", "source_file", "line_no", "days_late")) == [("A", "fix/b", 2, 2)]


def test_audit_and_rejections_by_file(lines):
    audit = quality.load_audit_by_file(lines)
    assert rows(audit.select("source_file", "n_rows", "n_lines", "n_repeated", "n_invalid", text_time("first_received"), text_time("last_received"))) == [
        ("eod/a", 4, 3, 1, 1, "06 22", "07 23"), ("fix/b", 3, 3, 0, 1, "07 22", "09 22")]
    assert rows(quality.quarantine_summary_by_feed(lines)) == [("eod", "bad_number", 1, 1), ("fix", "bad_date", 1, 1)]


def test_duplicate_symbols_and_unmatched_tickers(spark):
    records = spark.createDataFrame([("A", "x"), ("A", "x"), ("A", None), ("a", "y"), (None, "z"), (None, "z")], "symbol string, name string")
    assert rows(quality.duplicate_asset_symbols(records)) == [("A", 3, 1)]
    bars = bars_frame(spark, {"A": [1, 2], "B": [1, 2, 3]})
    assert rows(quality.unmatched_tickers(bars, records.withColumnRenamed("symbol", "ticker"))) == [
        ("B", "no_metadata", 3), ("a", "no_prices", 1)]


def test_trailing_bars_and_series(spark):
    bars = bars_frame(spark, {"A": [1, 2, 3, 4], "B": [5]}, end=dt.date(2020, 1, 9))
    assert rows(series.trailing_bars(bars, dt.date(2020, 1, 8), 2)) == [
        ("A", dt.date(2020, 1, 7), 2.0, 2), ("A", dt.date(2020, 1, 8), 3.0, 1)]
    collected = {r.ticker: r for r in series.collect_series(bars).collect()}
    assert [1.0, 2.0, 3.0, 4.0] in list(collected["A"]) and [5.0] in list(collected["B"])


def test_summary_by_sector(spark):
    found = [("S", 25.0, 4.0, 0.1), ("S", 25.0, 4.1, 0.9), ("S", 25.1, 1.0, 0.9), ("S", 1.0, None, 0.8), (None, 30.0, 1.0, 0.7)]
    candidates = spark.createDataFrame(found, "sector string, pe_ratio double, volatility double, asset_return double")
    assert rows(ranking.summary_by_group(candidates, "sector")) == [("S", 4, 3, 1, 0.1), (None, 1, 0, 0, None)]


@pytest.fixture()
def market(spark, scratch):
    """A data folder with two companies; adjusted closes turn the order of their returns round."""
    prices = []
    for k in range(6):
        for ticker, close, adjusted in (("UP", 100 + 10 * k, 100), ("FLAT", 100, 100 + 20 * k)):
            day = dt.date(2020, 1, 1) + dt.timedelta(k)
            prices.append((str(day), "1", "1", "1", str(close), str(adjusted), "1", ticker, at(20), "f", len(prices)))
    prices.append(("2020-01-02", "1", "1", "1", None, "1", "1", "UP", at(20), "f", len(prices)))
    price_lines(spark, prices).write.parquet(str(scratch / "price_rows.parquet"))
    records = [(t, f"{t} plc", "Tools, hand", None, 10.125) for t in ("UP", "FLAT")]
    names = "symbol string, name string, industry string, sector string, price_earning_ratio double"
    spark.createDataFrame(records, names).write.parquet(str(scratch / "asset_records.parquet"))
    return scratch


def test_adjusted_ranking_and_newest_bars(spark, market):
    assert [(r.ticker, r.asset_return) for r in rank_investments_adjusted(spark, str(market)).orderBy("rank").collect()] == [
        ("FLAT", 1.0), ("UP", 0.0)]
    newest = sort_bars_newest_first(spark, str(market)).orderBy("position").collect()
    assert [(r.position, r.ticker, r.trade_date.day) for r in newest[:3]] == [(1, "FLAT", 6), (2, "UP", 6), (3, "FLAT", 5)]
    assert len(newest) == 12


def test_load_writes_bars_and_quarantine(spark, market):
    ingest.load_price_bars(spark, str(market), str(market / "out"))
    assert spark.read.parquet(str(market / "out/bars")).count() == 12
    rejected = spark.read.parquet(str(market / "out/quarantine")).collect()
    assert [(r.ticker, r.trade_date, r.reason) for r in rejected] == [("UP", "2020-01-02", "null_field")]
