"""Screening features kept in the state of a stream, without a bar table.

A ticker's features need only its last 251 closes and the number of its bars. Its state holds these closes, each
with the delivery it came from, and one bit for every day that has a bar. A late line for an old day then changes the
count at most once, and a correction replaces a close only if it is the later delivery. A close that has left the
last 251 never comes back, because days are only ever added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from barsift.operators.features import RETURN_BARS, VOLATILITY_BARS
from barsift.session import path_exists
from barsift.sources.prices import parse_price_bars

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DELIVERY = ["received", "source_file", "line_no"]
LINE_SCHEMA = "ticker string, day int, close double, received long, source_file string, line_no long"
RECENT_SCHEMA = "day array<int>, close array<double>, received array<long>, source_file array<string>, line_no array<long>"
FEATURES_SCHEMA = "ticker string, version long, n_bars long, asset_return double, volatility double"


def latest_by_day(lines: pd.DataFrame, *key: str) -> pd.DataFrame:
    """The latest delivery of every day, in order of days."""
    return lines.sort_values(["day", *DELIVERY]).drop_duplicates([*key, "day"], keep="last")


def merged(recent: dict[int, tuple], *lines: list) -> dict[int, tuple]:
    """The last days, in order, each with its latest delivery and close, after ``lines`` (day, close and delivery) came in.

    A key has few lines at a time, for which plain tuples take a fraction of a data frame's time.
    """
    recent = dict(recent)
    for day, close, *delivery in zip(*lines):
        line = (*delivery, close)
        if day not in recent or line[:3] >= recent[day][:3]:
            recent[day] = line
    return {day: recent[day] for day in sorted(recent)[-VOLATILITY_BARS:]}


def features_of(closes: np.ndarray, n_bars: int, return_bars: int = RETURN_BARS) -> tuple[float | None, float | None]:
    """Return and signed-log volatility from the last closes of a series of ``n_bars``."""
    with np.errstate(all="ignore"):
        base = closes[-return_bars - 1] if n_bars > return_bars else None
        change = 0.0 if base is None else (closes[-1] - base) / base if base else None
        if len(closes) < 2:
            return change, 0.0
        if not closes[:-1].all():
            return change, None
        returns = np.diff(closes) / closes[:-1]
        return change, float(np.std(np.sign(returns) * np.log(np.where(returns == 0, 1, np.abs(returns)))))


class RecentCloses(StatefulProcessor):
    """Per ticker its last closes and a bitmap of its days; puts out its features after every batch that has lines of it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getValueState("recent", RECENT_SCHEMA)
        self.days = handle.getValueState("days", "first int, bits binary, version long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first, bits, version = self.days.get() if self.days.exists() else (None, b"", 0)
        days = int.from_bytes(bits, "little")
        known = self.recent.get() if self.recent.exists() else ([], [], [], [], [])
        recent = merged({}, *known)
        for lines in rows:
            new = [lines[c].tolist() for c in ["day", "close", *DELIVERY]]
            earliest = min(new[0])
            if first is None or earliest < first:
                days <<= 0 if first is None else first - earliest
                first = earliest
            for day in set(new[0]):
                days |= 1 << (day - first)
            recent = merged(recent, *new)
        self.days.update((first, days.to_bytes(days.bit_length() // 8 + 1, "little"), version + 1))
        received, files, numbers, closes = zip(*recent.values())
        self.recent.update((list(recent), list(closes), list(received), list(files), list(numbers)))
        change, volatility = features_of(np.array(closes, float), days.bit_count())
        yield pd.DataFrame({"ticker": [key[0]], "version": [version + 1], "n_bars": [days.bit_count()],
                            "asset_return": [change], "volatility": [volatility]}).astype({"asset_return": float, "volatility": float})

    def close(self) -> None:
        pass


def latest_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Only the latest line of every ticker and day within a batch, so that fewer lines of a busy ticker are moved."""
    for lines in batches:
        yield latest_by_day(lines, "ticker")


def recent_features(lines: DataFrame, as_of=None) -> DataFrame:
    """A stream of raw price lines as a stream of features: a new row for a ticker whenever it gets lines.

    ``version`` grows with each row of a ticker. With ``as_of``, later bars are ignored.
    """
    parsed = parse_price_bars(lines)
    if as_of is not None:
        parsed = parsed.where(F.col("trade_date") <= F.lit(as_of).cast("date"))
    slim = parsed.select("ticker", F.unix_date("trade_date").alias("day"), "close", F.unix_micros("received_at").alias("received"),
                         "source_file", "line_no")
    return slim.mapInPandas(latest_lines, LINE_SCHEMA).groupBy("ticker").transformWithStateInPandas(
        statefulProcessor=RecentCloses(), outputStructType=FEATURES_SCHEMA, outputMode="Append", timeMode="None")


def run_recent_features(spark: SparkSession, lines: DataFrame, root: str, as_of=None, available_now: bool = True):
    """Keep the features table under ``root`` current from a stream of raw price lines.

    The table, the stream's progress and its state belong together: a stopped query goes on where it was if it is
    started again with the same ``root``. With ``available_now`` it reads what has landed and stops.
    """
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, STATE_STORE)  # the query keeps the settings that it starts with
    try:
        writer = recent_features(lines, as_of).writeStream.outputMode("append").option("checkpointLocation", f"{root}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        query = writer.format("parquet").start(f"{root}/features")
        if available_now:
            query.awaitTermination()
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)
    return query


def read_recent_features(spark: SparkSession, root: str) -> DataFrame:
    """The latest features of every ticker: ticker, n_bars, asset_return, volatility."""
    path = f"{root}/features"
    if not path_exists(spark, path):
        return spark.createDataFrame([], FEATURES_SCHEMA).drop("version")
    rows = spark.read.schema(FEATURES_SCHEMA).parquet(path)
    last = F.max_by(F.struct("n_bars", "asset_return", "volatility"), "version").alias("last")
    return rows.groupBy("ticker").agg(last).select("ticker", "last.*")
