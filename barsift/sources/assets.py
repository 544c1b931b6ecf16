"""Company records to the asset table the screen joins on.

Records are read with a declared schema (numbers as doubles) and are never de-duplicated: a
symbol delivered twice yields two assets, which fan out in the join, as the screening job has
always done. ``ticker`` is the symbol exactly as delivered: case and white space matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsift.schemas import ASSET_COLUMNS, ASSET_RECORD_SCHEMA, ASSET_TEXT_FIELDS


def read_asset_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed company-record table (Parquet), loading only the declared fields."""
    return spark.read.schema(ASSET_RECORD_SCHEMA).parquet(path)


def read_asset_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read company records from JSON: one array or object per file, or JSON Lines.

    Multi-line files cannot be split, so they scale by file count; JSON Lines splits freely.
    """
    return spark.read.schema(ASSET_RECORD_SCHEMA).option("multiLine", multi_line).json(path)


def pe_rejection_reason(pe: Column | None = None) -> Column:
    """Why a P/E ratio is unusable for screening: pe_null, pe_nan, pe_not_positive; else null."""
    pe = F.col("price_earning_ratio") if pe is None else pe
    return (
        F.when(pe.isNull(), F.lit("pe_null"))
        .when(F.isnan(pe), F.lit("pe_nan"))
        .when(pe <= 0, F.lit("pe_not_positive"))
    )


def usable_pe(pe: Column | None = None) -> Column:
    """True when the ratio is present, a number and positive (NaN > 0 is true in Spark)."""
    return pe_rejection_reason(pe).isNull()


def filter_positive_pe(records: DataFrame) -> DataFrame:
    """Keep records with a usable, positive P/E ratio; repeats and shared symbols stay."""
    return records.filter(usable_pe())


def quarantine_asset_records(records: DataFrame) -> DataFrame:
    """Records the asset load drops, with the reason for each."""
    return (
        records.withColumn("reason", pe_rejection_reason())
        .filter(F.col("reason").isNotNull())
        .select("symbol", "name", "price_earning_ratio", "reason")
    )


def project_asset_metadata(records: DataFrame, pe_field: str = "price_earning_ratio") -> DataFrame:
    """The nine fields the job uses; null numbers become 0.0 (NaN stays NaN), text is unchanged."""
    return records.select(
        F.col("symbol").alias("ticker"),
        *ASSET_TEXT_FIELDS,
        F.coalesce(F.col(pe_field), F.lit(0.0)).alias("pe_ratio"),
        F.coalesce(F.col("growth"), F.lit(0.0)).alias("growth"),
    )


def load_asset_metadata(records: DataFrame) -> DataFrame:
    """The asset table: records with a positive P/E, reduced to the nine fields."""
    return project_asset_metadata(filter_positive_pe(records)).select(*ASSET_COLUMNS)


def key_assets_by_symbol(assets: DataFrame) -> DataFrame:
    """Key each asset row by ticker with its fields nested in one ``metadata`` record."""
    fields = [c for c in ASSET_COLUMNS if c != "ticker"]
    return assets.select("ticker", F.struct(*fields).alias("metadata"))
