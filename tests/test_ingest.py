"""Dirty price lines and company records (every line made up for the tests)."""

from __future__ import annotations

import datetime as dt

from barsift.sources import assets as A
from barsift.sources import prices as P
from tests.fixtures import price_lines

T0 = dt.datetime(2020, 1, 10, 22, 0)


def line(text: str, n: int, received=T0, source="eod/x.csv"):
    fields = text.split(",") + [None] * 8
    fields = [None if f == "" else f for f in fields[:8]]
    return (*fields, received, source, n)


LINES = [
    line("2020-01-02,1,2,0.5,1.5,1.5,10,A", 1),
    line("2020-01-03,1,2,0.5,1.5,1.5,,A", 2),
    line("2020-01-06,null,null,null,null,null,null,A", 3),
    line("2020-01-07,1,2", 4),
    line("2020-01-09,1,2,0.5,NaN,1.5,10,A", 5),
    line("2020-02-30,1,2,0.5,1.5,1.5,10,A", 6),
    line("2020-4-1,1,2,0.5,1.5,1.5,10,A", 7),
    line("2020-01-10, 1 ,2e0,0.5,1.5,1.5, 10 ,A", 8),
    line("2020-01-13,1.5d,2,0.5,1.5,1.5,10,A", 9),
    line("2020-01-14,1,2,0.5,1e999,1.5,10,A", 10),
    line("2020-01-15,1,2,0.5,1.5,1.5, ,A", 11),
    line("2020-01-02,1,2,0.5,1.7,1.7,10,A", 12, received=T0 + dt.timedelta(days=3), source="corrections/x.csv"),
    line("2020-01-02,1,2,0.5,9.9,9.9,10,A", 13, received=T0 + dt.timedelta(days=9), source="corrections/y.csv"),
    line("2020-01-02,1,2,0.5,NaN,9.9,10,A", 14, received=T0 + dt.timedelta(days=20), source="corrections/z.csv"),
    line("2020-01-16,1,2,0.5,1.5,1.5,10, a ", 15),
]


def test_quarantine_reasons(spark):
    rows = price_lines(spark, LINES)
    got = {r.line_no: r.reason for r in P.quarantine_price_rows(rows).collect()}
    assert got == {2: "null_field", 3: "bad_number", 4: "null_field", 5: "bad_number", 6: "bad_date",
                   7: "bad_date", 9: "bad_number", 10: "bad_number", 11: "bad_number", 14: "bad_number"}


def test_quarantine_and_valid_rows_partition_the_input(spark):
    rows = price_lines(spark, LINES + LINES)
    assert P.quarantine_price_rows(rows).count() + P.parse_price_bars(rows).count() == rows.count()


def test_one_pass_types_and_rejects_as_two_do(spark):
    rows = price_lines(spark, LINES + LINES)
    checked = P.checked_price_rows(rows)
    valid, rejected = checked.where("rejected IS NULL").drop("rejected"), checked.where("rejected IS NOT NULL")
    assert valid.columns == P.parse_price_bars(rows).columns
    assert sorted(map(repr, valid.collect())) == sorted(map(repr, P.parse_price_bars(rows).collect()))
    again = rejected.select(*[f"rejected.{name}" for name in P.PRICE_FIELDS], *P.DELIVERY_ORDER, "rejected.reason")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, P.quarantine_price_rows(rows).collect()))


def test_latest_valid_delivery_wins(spark):
    rows = price_lines(spark, LINES)
    bars = {(r.ticker, r.trade_date): r for r in P.load_price_bars(rows).collect()}
    assert bars[("A", dt.date(2020, 1, 2))].close == 9.9
    assert bars[("A", dt.date(2020, 1, 10))].open == 1.0 and bars[("A", dt.date(2020, 1, 10))].high == 2.0
    assert (" a ", dt.date(2020, 1, 16)) in bars
    assert len(bars) == 3


def test_drop_null_keeps_text_nulls(spark):
    rows = price_lines(spark, LINES)
    kept = {r.line_no for r in P.drop_null_price_rows(rows).collect()}
    assert 2 not in kept and 4 not in kept and 3 in kept and 5 in kept


def test_asset_load_and_quarantine(spark):
    recs = spark.createDataFrame(
        [("AAA", "Acme", 5.0, None), ("AAA", "Acme Two", 7.0, 1.0), ("BBB ", "B", float("nan"), 2.0),
         ("ccc", "C", 0.0, 1.0), (None, "D", 3.0, None), ("EEE", "E", None, 1.0), ("FFF", "F", -2.0, 1.0)],
        "symbol string, name string, price_earning_ratio double, growth double",
    )
    for c in ["isin", "figi", "description", "industry", "sector"]:
        recs = recs.withColumn(c, recs.name.substr(1, 0))
    kept = A.load_asset_metadata(recs).collect()
    assert sorted((r.ticker or "", r.pe_ratio, r.growth) for r in kept) == [("", 3.0, 0.0), ("AAA", 5.0, 0.0),
                                                                             ("AAA", 7.0, 1.0)]
    reasons = sorted((r.symbol, r.reason) for r in A.quarantine_asset_records(recs).collect())
    assert reasons == [("BBB ", "pe_nan"), ("EEE", "pe_null"), ("FFF", "pe_not_positive"), ("ccc", "pe_not_positive")]


def test_bars_ignore_input_order_and_splitting(spark, data_root):
    from pyspark.sql import functions as F

    rows = spark.read.parquet(str(data_root / "odd" / "price_rows.parquet"))
    base = sorted(tuple(r) for r in P.load_price_bars(rows).collect())
    shuffled = rows.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    assert sorted(tuple(r) for r in P.load_price_bars(shuffled).collect()) == base


def test_keyed_assets_round_trip(spark, data_root):
    from barsift.plans import ingest

    sf = str(data_root / "odd")
    def order(t):
        return tuple((x is None, str(x)) for x in t)

    flat = sorted((tuple(r) for r in ingest.load_asset_metadata(spark, sf).collect()), key=order)
    keyed = ingest.key_assets_by_symbol(spark, sf).collect()
    assert sorted(((r.ticker, *tuple(r.metadata)) for r in keyed), key=order) == flat


def test_report_field_gaps_counts_missing_fields(spark, scratch):
    from barsift.plans.checks import report_field_gaps

    # Report text made up for the test: the first asset lacks three fields, the second none.
    full = "".join(f"  - {f}: x\n" for f in ("Industry", "Sector", "Returns", "Volatility", "P/E Ratio"))
    content = "Rank 1: A (A)\n  - Industry: x\n  - Sector: y\n\nRank 2: B (B)\n" + full
    spark.createDataFrame([("one", content), ("none", "Seconds: 1")], "file_path string, content string").write.parquet(
        str(scratch / "ranking_reports.parquet"))
    got = [(r.file_path, r.n_assets, r.n_missing_fields, r.n_incomplete_assets)
           for r in report_field_gaps(spark, str(scratch)).collect()]
    assert got == [("one", 2, 3, 1)]
