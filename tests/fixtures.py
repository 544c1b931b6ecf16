"""Small hand-built inputs for unit tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barsift.schemas import PRICE_ROW_SCHEMA

BASE_SERIES = [  # (high, low, close), one bar per consecutive day
    (102.0, 98.0, 100.0),
    (111.0, 105.0, 110.0),
    (104.0, 97.0, 99.0),
    (100.0, 98.0, 99.0),
    (110.0, 100.0, 108.9),
    (121.0, 107.0, 120.0),
    (95.0, 88.0, 90.0),
]


def bars_frame(spark: SparkSession, series: dict[str, list], end: dt.date = dt.date(2020, 4, 1)) -> DataFrame:
    """Bars from ``{ticker: [close, ...]}`` or ``[(high, low, close), ...]``, ending at ``end``."""
    rows = []
    for ticker, values in series.items():
        n = len(values)
        for i, v in enumerate(values):
            high, low, close = (float(x) for x in (v if isinstance(v, tuple) else (v, v, v)))
            day = end - dt.timedelta(days=n - 1 - i)
            rows.append((ticker, day, close, high, low, close, close, 1000.0, dt.datetime(2020, 1, 1)))
    return spark.createDataFrame(
        rows,
        "ticker string, trade_date date, open double, high double, low double, close double, "
        "adj_close double, volume double, received_at timestamp",
    )


def price_lines(spark: SparkSession, lines: list[tuple]) -> DataFrame:
    """Raw price rows: (eight text fields, received_at, source_file, line_no)."""
    return spark.createDataFrame(lines, PRICE_ROW_SCHEMA)
