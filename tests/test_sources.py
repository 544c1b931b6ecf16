"""File readers: headerless price CSV, company JSON, and the job over those files.

All file contents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from pyspark.sql import functions as F

from barsift.sources.assets import load_asset_metadata, read_asset_json
from barsift.sources.prices import drop_null_price_rows, load_price_bars, parsed_date, read_price_csv

CSV_LINES = [
    "2020-01-02,1,2,0.5,1.5,1.5,10,A",
    "2020-01-03,1,2,0.5,1.5,1.5,,A",
    "2020-01-06,null,null,null,null,null,null,A",
    "2020-01-07,1,2",
    "2020-01-08,1,2,0.5,1.5,1.5,10,A,extra",
    "2020-01-09,1,2,0.5,NaN,1.5,10,A",
    "2020-02-30,1,2,0.5,1.5,1.5,10,A",
    "2020-4-1,1,2,0.5,1.5,1.5,10,A",
]


def test_price_csv(spark, scratch):
    folder = scratch / "prices"
    folder.mkdir()
    (folder / "prices-01.csv").write_text("\n".join(CSV_LINES) + "\n")
    rows = read_price_csv(spark, str(folder))
    assert rows.count() == len(CSV_LINES)
    kept = {r.trade_date for r in drop_null_price_rows(rows).collect()}
    assert kept == {"2020-01-02", "2020-01-06", "2020-01-08", "2020-01-09", "2020-02-30", "2020-4-1"}
    bars = sorted(r.trade_date for r in load_price_bars(rows).collect())
    assert bars == [dt.date(2020, 1, 2), dt.date(2020, 1, 8)]
    assert all(r.source_file.endswith("prices-01.csv") for r in rows.collect())


def test_csv_lines_follow_files_and_lines(spark, scratch):
    """Of lines for one bar the last one counts, by file name and then by place, whatever their prices."""
    (scratch / "prices").mkdir()
    (scratch / "prices" / "b.csv").write_text("2020-01-02,9,9,9,2,9,9,A\n2020-01-02,1,1,1,3,1,1,A\n")
    (scratch / "prices" / "a.csv").write_text('2020-01-02,9,9,9,8,9,9,A\n2020-01-03,9,9,9,8,9,9," a,""b"""\n')
    rows = read_price_csv(spark, str(scratch / "prices"))
    assert [(r.ticker, r.close) for r in load_price_bars(rows).orderBy("trade_date").collect()] == [("A", 3.0), (' a,"b"', 8.0)]


def test_tasks_share_a_large_csv_file(spark, scratch):
    """The last line for a bar counts, whichever task reads it."""
    (scratch / "prices").mkdir()
    lines = [f"2020-01-{d:02},1,1,1,{n},1,1,A" for n in range(6000) for d in range(1, 11)]
    (scratch / "prices" / "a.csv").write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        rows = read_price_csv(spark, str(scratch / "prices"), line_breaks=False)
        assert rows.rdd.getNumPartitions() > 8 and rows.select("line_no").distinct().count() == len(lines)
        assert [r.close for r in rows.orderBy("line_no").select("close").collect()] == [line.split(",")[4] for line in lines]
        assert {r.close for r in load_price_bars(rows).collect()} == {5999.0}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_date_text_ends_with_the_day(spark):
    df = spark.createDataFrame([("2020-01-02",), ("2020-01-02\n",)], "t string")
    assert [r.d for r in df.select(parsed_date(F.col("t")).alias("d")).collect()] == [dt.date(2020, 1, 2), None]


def test_asset_json_array_and_lines(spark, scratch):
    records = [
        {"symbol": "AAA", "name": "Acme (UK) AG", "price_earning_ratio": 12, "growth": None, "sector": "ENERGY",
         "num_employees": 10, "yield": 1.5},
        {"symbol": "BBB", "name": "Bee", "price_earning_ratio": -1.0},
        {"symbol": "CCC", "name": "Cé", "price_earning_ratio": 3.5, "growth": 2},
    ]
    (scratch / "array").mkdir()
    (scratch / "array" / "stock_data.json").write_text(json.dumps(records, indent=2, ensure_ascii=False))
    (scratch / "lines").mkdir()
    (scratch / "lines" / "part.json").write_text("\n".join(json.dumps(r) for r in records))
    for path, multi in ((scratch / "array", True), (scratch / "lines", False)):
        assets = load_asset_metadata(read_asset_json(spark, str(path), multi_line=multi)).orderBy("ticker").collect()
        assert [(a.ticker, a.pe_ratio, a.growth, a.sector) for a in assets] == [
            ("AAA", 12.0, 0.0, "ENERGY"), ("CCC", 3.5, 2.0, None)]
