"""Date jobs: London day starts for raw lines and bars, date parts, SQL date functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsift.functions import dates as D
from barsift.plans.tables import Tables
from barsift.sources.prices import parsed_date


def london_midnight_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every raw line, the London day start of its date text, read leniently."""
    rows = Tables(spark, tables_dir).price_rows()
    return rows.select("source_file", "line_no", "trade_date",
                       D.day_start_from_text(F.col("trade_date")).alias("day_start"))


def london_midnight_from_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every bar, the London day start built from its year, month and day."""
    bars = Tables(spark, tables_dir).bars()
    return bars.select("ticker", "trade_date", D.day_start_from_date(F.col("trade_date")).alias("day_start"))


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month and day of every bar's trading date."""
    bars = Tables(spark, tables_dir).bars()
    return bars.select("ticker", "trade_date", *D.date_parts(F.col("trade_date")))


def sql_date_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register fromDate and fromDateParts, then apply both from SQL to every raw line."""
    D.register_sql_date_functions(spark)
    rows = Tables(spark, tables_dir).price_rows().select(
        "source_file", "line_no", "trade_date", parsed_date(F.col("trade_date")).alias("_d")
    )
    return rows.select(
        "source_file",
        "line_no",
        "trade_date",
        F.expr("fromDate(trade_date)").alias("from_text"),
        F.expr("fromDateParts(year(_d), month(_d), day(_d))").alias("from_parts"),
    )
