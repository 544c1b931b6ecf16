"""Data-check jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsift.operators import quality as Q
from barsift.operators import series as SE
from barsift.plans.tables import Tables
from barsift.sources.prices import parse_price_bars
from barsift.sources.reports import parse_ranking_reports


def duplicate_price_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar keys that received more than one distinct valid line."""
    return Q.duplicate_price_keys(parse_price_bars(Tables(spark, tables_dir).price_rows()))


def duplicate_asset_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols with more than one company record."""
    return Q.duplicate_asset_symbols(Tables(spark, tables_dir).asset_records())


def unmatched_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers priced without a usable record, and records without prices."""
    t = Tables(spark, tables_dir)
    return Q.unmatched_tickers(t.bars(), t.assets())


def late_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines delivered after the day following their trading day."""
    return Q.late_price_rows(parse_price_bars(Tables(spark, tables_dir).price_rows()))


def price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of market days without a bar of a ticker; returns counted in bars stretch over them."""
    return SE.price_gaps(Tables(spark, tables_dir).bars())


def load_audit_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, repeats and validation failures."""
    return Q.load_audit_by_file(Tables(spark, tables_dir).price_rows())


def quarantine_summary_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected price lines per delivery feed and reason, with the number of files involved."""
    return Q.quarantine_summary_by_feed(Tables(spark, tables_dir).price_rows())


def report_field_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved ranking report: assets listed and fields missing from their blocks."""
    return Q.report_field_gaps(parse_ranking_reports(Tables(spark, tables_dir).ranking_reports()))
