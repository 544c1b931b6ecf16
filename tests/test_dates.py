"""London day starts, from text and from parts, whatever the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsift.functions import dates as D

CASES = [
    ("2020-01-15", 1579046400), ("2020-03-29", 1585440000), ("2020-4-1", 1585695600),
    ("2020-4-1-x", 1585695600), ("2020-10-25", 1603580400), ("2020-02-30", None), ("2020-04", None),
    ("20x0-01-01", None), ("2020-4-1\n", None), (None, None), ("2019-6-3", int(dt.datetime(2019, 6, 2, 23, tzinfo=dt.timezone.utc).timestamp())),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_day_start_from_text(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
        got = [r.e for r in df.select(F.unix_seconds(D.day_start_from_text(F.col("t"))).alias("e")).collect()]
        assert got == [e for _, e in CASES]
        D.register_sql_date_functions(spark)
        df.createOrReplaceTempView("date_texts")
        sql = spark.sql("SELECT unix_seconds(fromDate(t)) AS e, unix_seconds(fromDateParts(2020, 10, 25)) AS p "
                        "FROM date_texts").collect()
        assert [r.e for r in sql] == [e for _, e in CASES] and sql[0].p == 1603580400
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_day_start_from_date_and_parts(spark):
    df = spark.createDataFrame([(dt.date(2020, 3, 29),), (dt.date(2020, 10, 25),)], "d date")
    got = [r.e for r in df.select(F.unix_seconds(D.day_start_from_date(F.col("d"))).alias("e")).collect()]
    assert got == [1585440000, 1603580400]
    parts = df.select(*D.date_parts(F.col("d"))).collect()
    assert [tuple(p) for p in parts] == [(2020, 3, 29), (2020, 10, 25)]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_lateness_ignores_session_zone(spark, data_root, zone):
    from barsift.plans.checks import late_price_rows

    sf = str(data_root / "sf0.001")
    base = sorted(map(tuple, late_price_rows(spark, sf).collect()))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        other = sorted(map(tuple, late_price_rows(spark, sf).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == base and base
