"""Upserting company records into the asset table, keyed by symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsift.sources.assets import load_asset_metadata


def upsert_assets(stored: DataFrame, delivered_records: DataFrame) -> DataFrame:
    """The asset table after a delivery: a delivered symbol's rows replace all stored rows of it.

    Delivered records are cleaned as in the asset load (positive P/E, nine fields). Symbols
    compare as exact text. A symbol whose delivered records all lack a usable P/E loses its
    stored rows too, since the new delivery supersedes them. Records without a symbol cannot be
    keyed; stored ones are kept and delivered ones are added.
    """
    keys = delivered_records.filter(F.col("symbol").isNotNull()).select(F.col("symbol").alias("ticker")).distinct()
    fresh = load_asset_metadata(delivered_records)
    kept = stored.join(keys, "ticker", "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))
