"""Access to the landed input tables of one data folder.

A folder holds ``price_rows``, ``asset_records``, ``ranking_reports`` and ``screen_requests``,
each as ``NAME.parquet`` (a file or a folder of part files). Reads use declared schemas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barsift.operators.series import dealt_by_key
from barsift.sources.assets import load_asset_metadata, read_asset_records
from barsift.sources.prices import lines_on_or_before, load_price_bars, read_price_rows

RANKING_REPORT_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType(), True), T.StructField("content", T.StringType(), True)]
)

SCREEN_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("as_of", T.DateType(), True),
        T.StructField("max_volatility", T.DoubleType(), True),
        T.StructField("max_pe", T.DoubleType(), True),
        T.StructField("top_k", T.IntegerType(), True),
    ]
)


@dataclass
class Tables:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def price_rows(self) -> DataFrame:
        return read_price_rows(self.spark, self.path("price_rows"))

    def asset_records(self) -> DataFrame:
        return read_asset_records(self.spark, self.path("asset_records"))

    def ranking_reports(self) -> DataFrame:
        return self.spark.read.schema(RANKING_REPORT_SCHEMA).parquet(self.path("ranking_reports"))

    def screen_requests(self) -> DataFrame:
        return self.spark.read.schema(SCREEN_REQUEST_SCHEMA).parquet(self.path("screen_requests"))

    def bars(self, as_of=None, tickers: DataFrame | None = None) -> DataFrame:
        """The bar table; with ``as_of``, only bars on or before it (read with scan pruning); with
        ``tickers`` (a column ``ticker``), only theirs, left out before any line is shuffled."""
        rows = self.price_rows()
        if tickers is not None:
            rows = rows.join(tickers, "ticker", "left_semi")
        if as_of is not None:
            rows = lines_on_or_before(rows, as_of)
        return load_price_bars(rows)

    def series(self) -> DataFrame:
        """The bar table for jobs that sort each ticker's bars several times."""
        return dealt_by_key(self.bars(), self.price_rows().count())

    def assets(self) -> DataFrame:
        return load_asset_metadata(self.asset_records())
