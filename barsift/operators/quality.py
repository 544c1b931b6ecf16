"""Data checks over the landed inputs: duplicates, unmatched keys, lateness, per-file audits.

Every check is a two-level aggregate where a distinct count is needed (group by the finer key,
then by the coarser one), so Spark never expands rows for a ``count(DISTINCT ...)`` and every
level combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsift.sources.prices import rejection_reason

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def duplicate_price_keys(parsed: DataFrame) -> DataFrame:
    """(ticker, trade_date) keys with two or more distinct valid lines.

    Lines identical in every column count once. Reports the number of distinct lines, of
    distinct closes, and the first and last arrival.
    """
    # distinct() shuffles on all columns, so a heavily traded ticker's lines spread over many tasks
    lines = parsed.distinct()
    per_close = lines.groupBy("ticker", "trade_date", "close").agg(
        F.count(F.lit(1)).alias("_n"), F.min("received_at").alias("_first"), F.max("received_at").alias("_last")
    )
    return (
        per_close.groupBy("ticker", "trade_date")
        .agg(
            F.sum("_n").alias("n_lines"),
            F.count(F.lit(1)).alias("n_closes"),
            F.min("_first").alias("first_received"),
            F.max("_last").alias("last_received"),
        )
        .filter(F.col("n_lines") >= 2)
        .select("ticker", "trade_date", F.col("n_lines").cast("bigint"), "n_closes", "first_received", "last_received")
    )


def duplicate_asset_symbols(records: DataFrame) -> DataFrame:
    """Symbols (exact text, nulls left out) with two or more records, and their distinct names."""
    per_name = (
        records.filter(F.col("symbol").isNotNull())
        .groupBy("symbol", "name")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_name.groupBy("symbol")
        .agg(F.sum("_n").alias("n_records"), F.count("name").alias("n_names"))
        .filter(F.col("n_records") >= 2)
        .select("symbol", F.col("n_records").cast("bigint"), "n_names")
    )


def unmatched_tickers(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Bar tickers with no asset row ('no_metadata') and asset tickers with no bar ('no_prices')."""
    bar_counts = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows"))
    asset_counts = assets.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows"))
    no_meta = bar_counts.join(asset_counts.select("ticker"), "ticker", "left_anti").withColumn("side", F.lit("no_metadata"))
    no_prices = asset_counts.join(bar_counts.select("ticker"), "ticker", "left_anti").withColumn("side", F.lit("no_prices"))
    return no_meta.unionByName(no_prices).select("ticker", "side", "n_rows")


def late_price_rows(parsed: DataFrame, min_days: int = 2) -> DataFrame:
    """Valid lines received on or after the UTC day ``min_days`` after their trading day."""
    days_late = (F.unix_date(utc_day(F.col("received_at"))) - F.unix_date(F.col("trade_date"))).cast("int")
    return (
        parsed.withColumn("days_late", days_late)
        .filter(F.col("days_late") >= min_days)
        .select("ticker", "trade_date", "received_at", "source_file", "line_no", "days_late")
    )


def load_audit_by_file(rows: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct line numbers, repeats, invalid rows, first/last arrival."""
    per_line = rows.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(rejection_reason().isNotNull(), 1)).alias("_bad"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    return per_line.groupBy("source_file").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count("line_no").alias("n_lines"),
        (F.sum("_n") - F.count("line_no")).cast("bigint").alias("n_repeated"),
        F.sum("_bad").cast("bigint").alias("n_invalid"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    )


def feed_of(source_file: Column) -> Column:
    """The delivery feed of a file: its first path segment (eod, corrections, intraday, ...)."""
    return F.substring_index(source_file, "/", 1)


def quarantine_summary_by_feed(rows: DataFrame) -> DataFrame:
    """Per delivery feed and rejection reason: rejected lines and the files they came from."""
    rejected = rows.withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull())
    per_file = rejected.groupBy(feed_of(F.col("source_file")).alias("feed"), "reason", "source_file").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_file.groupBy("feed", "reason").agg(
        F.sum("_n").cast("bigint").alias("n_rejected"), F.count(F.lit(1)).alias("n_files")
    )


def report_field_gaps(parsed_reports: DataFrame) -> DataFrame:
    """Per saved report: ranked assets and how many of their five fields are missing."""
    fields = ["industry", "sector", "returns", "volatility", "pe_ratio"]
    missing = sum((F.col(c) == "").cast("int") for c in fields)
    return parsed_reports.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.sum(missing).cast("bigint").alias("n_missing_fields"),
        F.count(F.when(missing > 0, 1)).alias("n_incomplete_assets"),
    )
