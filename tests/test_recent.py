"""Features kept in stream state equal those computed from all bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barsift.operators.features import asset_features
from barsift.sources.prices import load_price_bars
from barsift.streaming.jobs import price_line_stream
from barsift.streaming.recent import merged, read_recent_features, run_recent_features
from tests.compare import assert_same_frames


def test_late_lines_and_a_restart_change_nothing(spark, data_root, scratch):
    rows = spark.read.parquet(str(data_root / "sf0.001" / "price_rows.parquet"))
    landing, root = str(scratch / "landing"), str(scratch / "stream")
    part = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(3))
    for k in (2, 0, 1):  # lines of all years in every part, so most arrive late; the query stops after each
        rows.where(part == k).write.mode("append").parquet(landing)
        run_recent_features(spark, price_line_stream(spark, landing), root)
        seen = rows.where(part.isin(*{2: (2,), 0: (2, 0), 1: (2, 0, 1)}[k]))
        assert_same_frames(read_recent_features(spark, root), asset_features(load_price_bars(seen), as_of=None))


def test_old_corrections_and_zero_closes(spark, scratch):
    # prices made up for the test
    def line(day, close, received, no=1, ticker="AAAA1"):
        date = (dt.date(2019, 1, 1) + dt.timedelta(day)).isoformat()
        return (date, *["1.0"] * 3, str(close), "1", "1", ticker, dt.datetime(2020, 1, received), "f", no)

    schema = spark.createDataFrame([], "trade_date string, open string, high string, low string, close string, adj_close string, "
                                       "volume string, ticker string, received_at timestamp, source_file string, line_no long").schema
    batches = [
        [line(d, 10 + d % 7, 5) for d in range(100, 400)] + [line(1, 0, 5, ticker="ZERO1"), line(2, 3, 5, ticker="ZERO1")],
        [line(399, 99, 4), line(398, 50, 6), line(100, 77, 6), line(5, 8, 6), line(5, 9, 6, 2)],  # superseded, corrected, old, new old day twice
        [line(1, 4, 6, ticker="ZERO1")],
    ]
    landing, root = str(scratch / "landing"), str(scratch / "stream")
    everything = []
    for batch in batches:
        everything += batch
        spark.createDataFrame(batch, schema).write.mode("append").parquet(landing)
        run_recent_features(spark, price_line_stream(spark, landing), root, as_of=dt.date(2030, 1, 1))
        want = asset_features(load_price_bars(spark.createDataFrame(everything, schema)), as_of=None)
        assert_same_frames(read_recent_features(spark, root), want)


def test_merged_lines_keep_the_latest_delivery_of_the_last_days():
    # deliveries made up for the test
    known = merged({}, [3, 1, 3], [1.0, 2.0, 3.0], [5, 5, 4], ["b", "a", "c"], [1, 1, 1])
    assert known == {1: (5, "a", 1, 2.0), 3: (5, "b", 1, 1.0)} and list(known) == [1, 3]
    days = list(range(2, 400))
    later = merged(known, days, [9.0] * 398, [5] * 398, ["b"] * 398, [2] * 398)
    assert list(later) == days[-251:] and merged(known, [3], [7.0], [5], ["b"], [2])[3] == (5, "b", 2, 7.0)
