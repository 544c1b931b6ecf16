"""Jobs that compare assets with one another or look for events in their price histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barsift.operators import comovement, events
from barsift.operators.features import DEFAULT_AS_OF, RETURN_BARS
from barsift.operators.names import similar_company_names as similar_names
from barsift.operators.names import ticker_spellings as spellings
from barsift.operators.quantiles import monthly_sketches, quantiles_by_period
from barsift.operators.series import daily_returns
from barsift.operators.shapes import price_series
from barsift.operators.shapes import similar_past_stretches as similar_stretches
from barsift.operators.skyline import unbeaten
from barsift.plans.screening import RANKED_FIELDS, candidates
from barsift.plans.tables import Tables
from barsift.session import scratch_path


def undominated_assets(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Assets that no other beats on return, volatility and P/E together: a choice without fixed ceilings.

    Tickers with too few bars for a return are left out.
    """
    rated = candidates(spark, tables_dir, as_of).where(f"n_bars > {RETURN_BARS}")
    return unbeaten(rated.select(*RANKED_FIELDS), "asset_return", ("volatility", "pe_ratio"))


def co_moving_tickers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """For each ticker the ten whose prices moved most like its own over the past year."""
    vectors = comovement.return_vectors(Tables(spark, tables_dir).bars(as_of), as_of)
    path = scratch_path(spark, "returns")
    vectors.write.parquet(path)
    return comovement.most_correlated(spark.read.schema(vectors.schema).parquet(path), k)


def similar_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company records that probably describe one company under several symbols or spellings."""
    return similar_names(Tables(spark, tables_dir).asset_records())


def deepest_falls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker the deepest fall from an earlier high and how long the recovery took."""
    return events.deepest_falls(Tables(spark, tables_dir).bars())


def price_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a price moved to a new level, such as unannounced splits."""
    return events.level_shifts(Tables(spark, tables_dir).bars())


def market_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tickers lacked a bar at once, for every stretch of market days."""
    return events.market_outages(Tables(spark, tables_dir).bars())


def price_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where a price fell sharply, stood still and then rose sharply."""
    return events.price_reversals(Tables(spark, tables_dir).bars())


def return_quantiles_by_period(spark: SparkSession, tables_dir: str, last=dt.date(2020, 3, 31), months=(12, 36, 60),
                               levels=(0.01, 0.05, 0.5, 0.95, 0.99)) -> DataFrame:
    """How bad and how good a ticker's days were over the past years, from monthly summaries.

    The summaries are a table of their own, in the scratch folder; any other period can be answered from it.
    """
    path = scratch_path(spark, "return-sketches")
    monthly_sketches(daily_returns(Tables(spark, tables_dir).bars())).write.parquet(path)
    return quantiles_by_period(spark.read.parquet(path), last, months, levels)


def similar_past_stretches(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each ticker's latest 20 bars the most similar earlier stretch of the market and what the price did next."""
    series = price_series(Tables(spark, tables_dir).bars(as_of), as_of)
    path = scratch_path(spark, "series")
    series.write.parquet(path)
    return similar_stretches(spark.read.schema(series.schema).parquet(path))


def ticker_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers and symbols that differ only in case or white space, with the spelling that most bars use."""
    tables = Tables(spark, tables_dir)
    return spellings(tables.bars(), tables.asset_records())
