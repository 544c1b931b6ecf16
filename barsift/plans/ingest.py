"""Ingest jobs: raw price lines and company records to clean tables, with quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsift.operators.features import DEFAULT_AS_OF
from barsift.plans.tables import Tables
from barsift.session import scratch_path
from barsift.sources import assets as A
from barsift.sources import prices as P


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def load_price_bars(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the bar table and the quarantine of rejected lines; return the bar table.

    Price lines are read with the declared all-text schema, lines with a null field dropped,
    invalid lines quarantined, and one bar kept per (ticker, trade_date): the latest valid
    delivery. ``output_dir`` (a fresh shared folder by default) receives ``bars`` and
    ``quarantine``.
    """
    out = output_dir or scratch_path(spark, "price-bars")
    rows = Tables(spark, tables_dir).price_rows()
    P.quarantine_price_rows(rows).write.mode("error").parquet(f"{out}/quarantine")
    return _written(spark, P.load_price_bars(P.drop_null_price_rows(rows)), f"{out}/bars")


def load_price_csv(spark: SparkSession, csv_path: str, output_dir: str | None = None, line_breaks: bool = True) -> DataFrame:
    """The bar load from headerless CSV files: later files, by name, and later lines replace earlier ones.

    ``line_breaks=False``, for files without line breaks in fields, lets several tasks share a file.

    Writes ``bars`` and ``quarantine`` as ``load_price_bars`` does. The bars have no time of receipt.
    """
    out = output_dir or scratch_path(spark, "price-csv")
    rows = P.read_price_csv(spark, csv_path, line_breaks)
    P.quarantine_price_rows(rows).drop("received_at").write.mode("error").parquet(f"{out}/quarantine")
    return _written(spark, P.load_price_bars(P.drop_null_price_rows(rows)).drop("received_at"), f"{out}/bars")


def quarantine_price_rows(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every rejected price line, unchanged, with the first rule it breaks, written as a table."""
    out = output_dir or scratch_path(spark, "price-quarantine")
    return _written(spark, P.quarantine_price_rows(Tables(spark, tables_dir).price_rows()), out)


def parse_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid price line typed, repeats and snapshots kept."""
    return P.parse_price_bars(Tables(spark, tables_dir).price_rows())


def drop_null_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price lines with no null among the eight price fields."""
    return P.drop_null_price_rows(Tables(spark, tables_dir).price_rows())


def filter_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bars on or before ``as_of``, no lower bound."""
    return Tables(spark, tables_dir).bars(as_of).filter(F.col("trade_date") <= F.lit(as_of).cast("date"))


def load_asset_metadata(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return the asset table: positive-P/E records reduced to nine fields."""
    out = output_dir or scratch_path(spark, "assets")
    return _written(spark, Tables(spark, tables_dir).assets(), out)


def load_asset_json(spark: SparkSession, json_path: str, output_dir: str | None = None) -> DataFrame:
    """Write and return the asset table from JSON files that each hold an array of records."""
    out = output_dir or scratch_path(spark, "asset-json")
    return _written(spark, A.load_asset_metadata(A.read_asset_json(spark, json_path)), out)


def quarantine_asset_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company records dropped for an unusable P/E, with the reason."""
    return A.quarantine_asset_records(Tables(spark, tables_dir).asset_records())


def filter_positive_pe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company records with a usable, positive P/E ratio."""
    return A.filter_positive_pe(Tables(spark, tables_dir).asset_records()).select(
        "symbol", "name", "sector", "price_earning_ratio"
    )


def project_asset_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company record reduced to the nine fields, missing numbers as 0.0."""
    return A.project_asset_metadata(Tables(spark, tables_dir).asset_records())


def key_assets_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset row keyed by ticker with its fields nested in ``metadata``."""
    return A.key_assets_by_symbol(Tables(spark, tables_dir).assets())
