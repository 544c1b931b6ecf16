"""Screening and ranking jobs over a data folder.

Each function takes ``(spark, tables_dir)`` plus keyword parameters with the job's defaults and
returns a lazy DataFrame. Candidates are ticker features as of a date joined to the asset table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsift.operators.features import DEFAULT_AS_OF, RETURN_BARS, VOLATILITY_BARS, asset_features
from barsift.operators.ranking import (
    MAX_PE,
    MAX_VOLATILITY,
    TOP_K,
    join_assets_features,
    passes_pe,
    rank_all,
    screen,
    screening_decisions as decide,
    summary_by_group,
    top_k,
    top_k_per_group,
)
from barsift.plans.tables import Tables
from barsift.schemas import RANKING_COLUMNS

RANKED_FIELDS = ["ticker", "name", "industry", "sector", "asset_return", "volatility", "pe_ratio"]


def features_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, price_col: str = "close",
                   newest_first: bool = False, tickers: DataFrame | None = None) -> DataFrame:
    """Per ticker: bar count, 5-bar return and 251-bar volatility as of ``as_of``."""
    bars = Tables(spark, tables_dir).bars(as_of, tickers)
    return asset_features(bars, as_of=as_of, return_bars=RETURN_BARS, volatility_bars=VOLATILITY_BARS,
                          price_col=price_col, newest_first=newest_first)


def candidates(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, price_col: str = "close",
               newest_first: bool = False, max_pe: float | None = None) -> DataFrame:
    """Features joined to every asset row with exactly the same ticker text.

    With ``max_pe``, only assets within it, and only their tickers' price lines are loaded.
    """
    assets = Tables(spark, tables_dir).assets()
    if max_pe is not None:
        assets = assets.filter(passes_pe(max_pe))
    tickers = None if max_pe is None else assets.select("ticker").distinct()
    return join_assets_features(features_as_of(spark, tables_dir, as_of, price_col, newest_first, tickers), assets)


def rank_investments(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                     max_volatility: float = MAX_VOLATILITY, max_pe: float = MAX_PE, k: int = TOP_K,
                     price_col: str = "close", newest_first: bool = False) -> DataFrame:
    """The ``k`` best 5-bar returns among assets passing both ceilings (inclusive)."""
    cands = screen(candidates(spark, tables_dir, as_of, price_col, newest_first, max_pe), max_volatility, max_pe)
    return top_k(cands.select(*RANKED_FIELDS), k).select(*RANKING_COLUMNS)


def rank_investments_newest_first(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """The ranking with each series read from its oldest end, as earlier runs of the job computed it."""
    return rank_investments(spark, tables_dir, newest_first=True, **kw)


def rank_investments_adjusted(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """The ranking on dividend- and split-adjusted closes."""
    return rank_investments(spark, tables_dir, price_col="adj_close", **kw)


def screened_assets(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                    max_volatility: float = MAX_VOLATILITY, max_pe: float = MAX_PE) -> DataFrame:
    """Every asset passing both screens, ranked 1..N by return."""
    cands = screen(candidates(spark, tables_dir, as_of), max_volatility, max_pe)
    return rank_all(cands.select(*RANKED_FIELDS)).select(*RANKING_COLUMNS)


def filter_volatility_ceiling(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                              max_volatility: float = MAX_VOLATILITY) -> DataFrame:
    """Every joined asset within the volatility ceiling, whatever its P/E, ranked by return."""
    cands = screen(candidates(spark, tables_dir, as_of), max_volatility, None)
    return rank_all(cands.select(*RANKED_FIELDS)).select(*RANKING_COLUMNS)


def filter_pe_ceiling(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                      max_pe: float = MAX_PE) -> DataFrame:
    """Every joined asset within the P/E ceiling, whatever its volatility, ranked by return."""
    cands = screen(candidates(spark, tables_dir, as_of), None, max_pe)
    return rank_all(cands.select(*RANKED_FIELDS)).select(*RANKING_COLUMNS)


def sort_assets_by_return(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All joined assets, before any screen, with their position in ranking order."""
    cands = candidates(spark, tables_dir, as_of).select(*RANKED_FIELDS)
    return rank_all(cands, "position", as_int=False).select(
        "position", "ticker", "name", "asset_return", "volatility", "pe_ratio"
    )


def top_k_assets(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, k: int = TOP_K) -> DataFrame:
    """The ``k`` best-returning joined assets with no ceilings applied."""
    cands = candidates(spark, tables_dir, as_of).select(*RANKED_FIELDS)
    return top_k(cands, k).select("rank", "ticker", "name", "asset_return", "volatility", "pe_ratio")


def top_k_per_sector(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, k: int = TOP_K,
                     max_volatility: float = MAX_VOLATILITY, max_pe: float = MAX_PE) -> DataFrame:
    """The ``k`` best screened assets within each sector (exact text; nulls form one group)."""
    cands = screen(candidates(spark, tables_dir, as_of), max_volatility, max_pe).select(*RANKED_FIELDS)
    return top_k_per_group(cands, "sector", k, "sector_rank").select(
        "sector", "sector_rank", "ticker", "name", "industry", "asset_return", "volatility", "pe_ratio"
    )


def screen_summary_by_sector(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                             max_volatility: float = MAX_VOLATILITY, max_pe: float = MAX_PE) -> DataFrame:
    """Per sector: candidates reaching the screen, passing the P/E ceiling, passing both."""
    return summary_by_group(candidates(spark, tables_dir, as_of), "sector", max_volatility, max_pe)


def screening_decisions(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        max_volatility: float = MAX_VOLATILITY, max_pe: float = MAX_PE, k: int = TOP_K) -> DataFrame:
    """Whether each company record and each priced ticker is ranked and, if not, what kept it out."""
    records = Tables(spark, tables_dir).asset_records()
    return decide(features_as_of(spark, tables_dir, as_of), records, max_volatility, max_pe, k)


def join_assets_features_table(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Company metadata attached to each ticker's features by exact ticker."""
    return candidates(spark, tables_dir, as_of)


QUANTILE_LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_return_quantiles(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                            levels: list[float] | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of return and volatility across tickers, to pick ceilings.

    One streaming sketch per metric (``percentile_approx``, mergeable partial aggregates), with
    relative rank error ``1 / accuracy``; nulls are ignored.
    """
    levels = levels or QUANTILE_LEVELS
    feats = features_as_of(spark, tables_dir, as_of)
    long = feats.select(
        F.explode(
            F.array(
                F.struct(F.lit("asset_return").alias("metric"), F.col("asset_return").alias("value")),
                F.struct(F.lit("volatility").alias("metric"), F.col("volatility").alias("value")),
            )
        ).alias("m")
    ).select("m.metric", "m.value")
    metrics = spark.createDataFrame([("asset_return",), ("volatility",)], "metric string")
    est = long.groupBy("metric").agg(
        F.percentile_approx("value", F.array(*[F.lit(q) for q in levels]), accuracy).alias("values")
    )
    qs = F.array(*[F.lit(q) for q in levels])
    return (
        metrics.join(est, "metric", "left")
        .select("metric", F.posexplode(qs).alias("i", "q"), "values")
        .select("metric", "q", F.col("values")[F.col("i")].alias("value"))
    )
