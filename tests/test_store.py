"""The bar store: any order, repetition or grouping of merges equals a one-shot load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsift.operators.features import asset_features
from barsift.operators.ranking import join_assets_features, screen, top_k
from barsift.schemas import PRICE_NUMBER_FIELDS, PRICE_ROW_SCHEMA, RANKING_COLUMNS
from barsift.session import latest_complete_version
from barsift.sources.prices import load_price_bars, parse_price_bars, quarantine_price_rows
from barsift.streaming.features import touched_tickers
from barsift.streaming.jobs import FeatureTable, price_line_stream, run_price_stream
from barsift.streaming.store import BarStore, latest_delivery


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_merges_equal_one_shot_load(spark, data_root, scratch):
    rows = spark.read.parquet(str(data_root / "sf0.001" / "price_rows.parquet"))
    cut = F.lit(dt.datetime(2019, 6, 1)).cast("timestamp")
    store = BarStore(spark, str(scratch / "store"))
    day = F.date_format("received_at", "yyyy-MM-dd")
    store.merge(rows.filter(F.col("received_at") >= cut), day)
    store.merge(rows.filter(F.col("received_at") < cut), day)
    again = store.merge(rows.filter(F.col("received_at") >= cut), day)
    expected = rows_of(load_price_bars(rows))
    assert rows_of(store.bars()) == expected
    assert again.count() > 0
    assert store.quarantine().count() == quarantine_price_rows(rows).count()
    assert rows_of(store.compacted(str(scratch / "compact")).bars()) == expected


def test_refresh_reads_and_recomputes_only_touched(spark, data_root, scratch):
    rows = spark.read.parquet(str(data_root / "sf0.001" / "price_rows.parquet"))
    as_of = dt.date(2020, 4, 1)
    store = BarStore(spark, str(scratch / "store"))
    late = (F.col("received_at") >= F.lit(dt.datetime(2020, 1, 1)).cast("timestamp")) & (F.col("ticker") == "QZX")
    store.add(latest_delivery(parse_price_bars(rows.filter(~late))), "initial")
    table = FeatureTable(spark, str(scratch / "features"), as_of)
    before = {r.ticker: tuple(r) for r in table.refresh(store, store.latest()).collect()}
    changed = store.merge(rows.filter(late), F.lit("later"))
    touched = touched_tickers(changed, as_of)
    assert [r.ticker for r in touched.collect()] == ["QZX"]
    assert len(store.bars(touched).inputFiles()) > 0
    read = store.bars(touched)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in read or "bucket" in read.split("PartitionFilters")[1][:60]
    after = {r.ticker: tuple(r) for r in table.refresh(store, changed).collect()}
    assert sorted(after.values()) == rows_of(asset_features(load_price_bars(rows), as_of=as_of))
    assert all(after[t] == row for t, row in before.items() if t != "QZX")


def test_new_checkpoint_loses_nothing(spark, data_root, scratch):
    rows = spark.read.parquet(str(data_root / "sf0.001" / "price_rows.parquet"))
    landing, store = str(scratch / "landing"), BarStore(spark, str(scratch / "store"))
    half = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(2))
    for k in (0, 1):
        rows.filter(half == k).write.mode("append").parquet(landing)
        run_price_stream(spark, price_line_stream(spark, landing), store, str(scratch / f"checkpoint-{k}"))
    assert rows_of(store.bars()) == rows_of(load_price_bars(rows))


def test_no_rejected_line_is_lost_when_a_merge_stops(spark, data_root, scratch):
    rows = spark.read.parquet(str(data_root / "sf0.001" / "price_rows.parquet"))
    store = BarStore(spark, str(scratch / "store"))
    part = F.concat(F.lit("b"), F.pmod(F.xxhash64("source_file"), F.lit(3)))
    rejected = quarantine_price_rows(rows.withColumn("batch", part))
    # what a stopped merge leaves: some of the lines, and no mark that they are all
    rejected.limit(3).write.parquet(f"{store.quarantine_path}/merge=0")
    (scratch / "store" / "quarantine" / "merge=0" / "_SUCCESS").unlink()
    assert store.quarantine() is None
    store.merge(rows, part)
    store.merge(rows.filter(part == "b1"), part)  # merged again by itself
    assert rows_of(store.quarantine().select(rejected.columns).fillna("-")) == rows_of(rejected.fillna("-"))


def test_changed_bars_are_found_without_their_prices(spark, data_root, scratch):
    rows = spark.read.parquet(str(data_root / "sf0.001" / "price_rows.parquet"))
    changed = BarStore(spark, str(scratch / "store")).merge(rows, F.lit("all"))
    assert changed.count() == load_price_bars(rows).count()
    assert "volume" not in changed._jdf.queryExecution().executedPlan().toString()


def test_features_for_the_ranking_read_closes_only(spark, data_root, scratch, monkeypatch):
    rows = spark.read.parquet(str(data_root / "sf0.001" / "price_rows.parquet"))
    store, read, latest = BarStore(spark, str(scratch / "store")), [], BarStore.latest
    monkeypatch.setattr(BarStore, "latest", lambda self, *a, **named: read.append(latest(self, *a, **named)) or read[-1])
    table = FeatureTable(spark, str(scratch / "features"), dt.date(2020, 4, 1))
    for batch in ("first", "second"):
        table.refresh(store, store.merge(rows, F.lit(batch)))
    assert len(read) == 4 and not any({"open", "volume"} & set(r.columns) for r in read)


def test_a_merge_keeps_no_second_copy_of_its_bars(spark, data_root, scratch):
    rows = spark.read.parquet(str(data_root / "sf0.001" / "price_rows.parquet"))
    frame = type(rows)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frame, "checkpoint", lambda *_, **__: pytest.fail("the bars were written twice"))
        patch.setattr(frame, "hint", lambda *_, **__: pytest.fail("the bars were dealt twice"))
        BarStore(spark, str(scratch / "store")).merge(rows, F.lit("all"))


def test_merged_lines_stay_in_the_task_that_read_them(spark, scratch):
    store, k = BarStore(spark, str(scratch / "store")), F.col("id")
    # made-up lines: three tasks each deliver the same ten bars, and the last line has no opening price
    rows = spark.range(0, 30, 1, 3).select(
        F.format_string("2020-01-%02d", k % 10 + 1).alias("trade_date"),
        *[F.when(k != 29, k).cast("string").alias(c) if c == "open" else k.cast("string").alias(c) for c in PRICE_NUMBER_FIELDS],
        F.lit("A").alias("ticker"), F.timestamp_seconds(k * 7 % 30).alias("received_at"),
        F.concat(F.lit("task-"), F.spark_partition_id()).alias("source_file"), k.alias("line_no"))
    store.merge_lines(rows, F.lit("all"))
    stored = spark.read.parquet(store.bars_path).groupBy(F.input_file_name()).agg(F.collect_set("source_file").alias("tasks"))
    assert sorted(r.tasks for r in stored.collect()) == [["task-0"], ["task-1"], ["task-2"]]
    assert rows_of(store.bars()) == rows_of(load_price_bars(rows)) and store.bars().count() == 10
    assert [r.line_no for r in store.quarantine().collect()] == [29]


def test_a_batch_is_read_once_for_its_bars_and_its_rejected_lines(spark, scratch, monkeypatch):
    received = dt.datetime(2020, 1, 3, tzinfo=dt.timezone.utc)
    # made-up lines: one valid and repeated, the others without a ticker, without a number, with a bad date, and with nothing at all
    good, bad = ("2020-01-02", *"123456", "A"), [("2020-01-02", *"123456", None), ("2020-01-02", *"12345", "-", "A"), ("2020-02-30", *"123456", "A"), (None,) * 8]
    writer, read = type(spark.range(0).write), []
    write = writer.parquet
    store = BarStore(spark, str(scratch / "store"))
    for k, lines in enumerate(([good, good, *bad], [good], bad, [])):
        path = str(scratch / f"batch-{k}")
        spark.createDataFrame([(*line, received, "f", n) for n, line in enumerate(lines)], PRICE_ROW_SCHEMA).coalesce(1).write.parquet(path)
        rows = spark.read.parquet(path)
        with monkeypatch.context() as patch:
            patch.setattr(writer, "parquet", lambda self, *a, **named: read.extend(self._df.inputFiles()) or write(self, *a, **named))
            store.merge_lines(rows, F.lit(f"b{k}"))
        assert sum(f"/batch-{k}/" in name for name in read) == 1
        stored = [name for name in read if "/store/" in name]
        assert len(stored) == (k != 1 and k < 3) and not any("bucket=-" not in name for name in stored)
        read.clear()
        want = quarantine_price_rows(rows.withColumn("batch", F.lit(f"b{k}")))
        found = store.quarantine().where(F.col("batch") == f"b{k}").select(want.columns)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, want.collect()))
    assert [(r.ticker, r.open, r.volume) for r in store.bars().collect()] == [("A", 1.0, 6.0)]


def test_a_stream_reads_stored_bars_once_per_refresh(spark, scratch, monkeypatch):
    landing, store, read, latest = str(scratch / "landing"), BarStore(spark, str(scratch / "store")), [], BarStore.latest
    monkeypatch.setattr(BarStore, "latest", lambda self, *a, **named: read.append(latest(self, *a, **named)) or read[-1])
    table = FeatureTable(spark, str(scratch / "features"))
    # made-up closes; the second delivery has an outdated line for A and a new bar for B
    for hour, lines in ((9, [("A", 1, 10), ("A", 2, 12), ("B", 1, 5)]), (8, [("A", 2, 99), ("B", 2, 6), ("C", 1, 7)])):
        received = dt.datetime(2020, 1, 3, hour, tzinfo=dt.timezone.utc)
        rows = [(f"2020-01-0{day}", *[str(close)] * 6, ticker, received, "f", hour * 10 + k) for k, (ticker, day, close) in enumerate(lines)]
        spark.createDataFrame(rows, PRICE_ROW_SCHEMA).write.mode("append").parquet(landing)
        run_price_stream(spark, price_line_stream(spark, landing), store, str(scratch / "checkpoint"), features=table)
    assert len(read) == 2
    everything = load_price_bars(spark.read.schema(PRICE_ROW_SCHEMA).parquet(landing))
    assert rows_of(table.read()) == rows_of(asset_features(everything, as_of=None))


def test_the_ranking_follows_a_feed_that_is_read_once(spark, scratch):
    landing, out, read = str(scratch / "landing"), str(scratch / "ranking"), spark.sparkContext.accumulator(0)
    store, table = BarStore(spark, str(scratch / "store")), FeatureTable(spark, str(scratch / "features"), dt.date(2020, 4, 1))

    @F.udf("string")
    def noted(ticker):
        read.add(1)
        return ticker

    # made-up closes and companies: a repeated line, one without a ticker, one without a price, and a late correction
    first = [("A", 1, "10"), ("A", 2, "12"), ("A", 2, "12"), ("B", 1, "5"), (None, 1, "5"), ("B", 2, None)]
    later = [("B", 2, "6"), ("A", 1, "11"), ("C", 1, "x")]
    assets = spark.createDataFrame([(t, f"Company {t}", "i", "s", 9.0, 0.0) for t in ("A", "B", "B", "C")],
                                   "ticker string, name string, industry string, sector string, pe_ratio double, growth double")
    for hour, lines in ((8, first), (9, later)):
        received = dt.datetime(2020, 1, 3, hour, tzinfo=dt.timezone.utc)
        rows = [(f"2020-01-0{day}", *[close] * 6, ticker, received, "f", k) for k, (ticker, day, close) in enumerate(lines)]
        spark.createDataFrame(rows, PRICE_ROW_SCHEMA).write.mode("append").parquet(landing)
        stream = price_line_stream(spark, landing).withColumn("ticker", noted("ticker"))
        run_price_stream(spark, stream, store, str(scratch / "checkpoint"), features=table, assets=assets, ranking_path=out)
        bars = load_price_bars(spark.read.schema(PRICE_ROW_SCHEMA).parquet(landing))
        want = top_k(screen(join_assets_features(asset_features(bars), assets))).select(*RANKING_COLUMNS)
        assert rows_of(spark.read.parquet(latest_complete_version(spark, out))) == rows_of(want) != []
    assert read.value == len(first) + len(later)
