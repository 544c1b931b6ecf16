"""Joining features to company records, screening, ordering and top-k reports.

The ranking order is fixed and total enough to be reproducible: return descending (nulls
last), then ticker, name and P/E ascending (nulls last).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsift.operators.ordering import with_global_position
from barsift.sources.assets import usable_pe

MAX_VOLATILITY = 4.0
MAX_PE = 25.0
TOP_K = 5


def rank_order(prefix: str = "", ascending: bool = False) -> list[Column]:
    """Ranking order: best return first (worst first with ``ascending``), ties by ticker, name, P/E."""
    ret = F.col(f"{prefix}asset_return")
    return [
        ret.asc_nulls_last() if ascending else ret.desc_nulls_last(),
        F.col(f"{prefix}ticker").asc_nulls_last(),
        F.col(f"{prefix}name").asc_nulls_last(),
        F.col(f"{prefix}pe_ratio").asc_nulls_last(),
    ]


def join_assets_features(features: DataFrame, assets: DataFrame) -> DataFrame:
    """Inner equi-join on the exact ticker text.

    Unmatched tickers and null symbols drop; a symbol with two records yields two candidates.
    Spark chooses broadcast or sort-merge from the measured sizes at run time.
    """
    return features.join(assets, "ticker", "inner").select(
        "ticker", "name", "industry", "sector", "pe_ratio", "growth", "n_bars", "asset_return", "volatility"
    )


def passes_pe(max_pe: float | Column = MAX_PE) -> Column:
    return F.col("pe_ratio") <= max_pe


def passes_volatility(max_volatility: float | Column = MAX_VOLATILITY) -> Column:
    """Volatility within the ceiling, inclusive; null fails, and NaN sorts above every number."""
    return F.col("volatility") <= max_volatility


def screen(candidates: DataFrame, max_volatility: float | Column | None = MAX_VOLATILITY,
           max_pe: float | Column | None = MAX_PE) -> DataFrame:
    """Keep candidates within both ceilings; ``None`` disables a ceiling."""
    out = candidates
    if max_pe is not None:
        out = out.filter(passes_pe(max_pe))
    if max_volatility is not None:
        out = out.filter(passes_volatility(max_volatility))
    return out


def top_k(candidates: DataFrame, k: int = TOP_K, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` in ranking order, numbered 1..k; fewer if fewer qualify.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its best ``k``); only
    those ``k`` rows are numbered.
    """
    if k <= 0:
        return candidates.limit(0).withColumn(rank_col, F.lit(0)).select(rank_col, *candidates.columns)
    best = candidates.orderBy(*rank_order()).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*rank_order())))
    return numbered.select(rank_col, *candidates.columns)


def rank_all(candidates: DataFrame, rank_col: str = "rank", as_int: bool = True,
             ascending: bool = False) -> DataFrame:
    """Every candidate numbered 1..N in ranking order, without a single-task sort."""
    order = rank_order(ascending=ascending) + [F.col(c).asc_nulls_last() for c in candidates.columns
                            if c not in ("asset_return", "ticker", "name", "pe_ratio")]
    out = with_global_position(candidates, order, rank_col)
    if as_int:
        out = out.withColumn(rank_col, F.col(rank_col).cast("int"))
    return out.select(rank_col, *candidates.columns)


def top_k_per_group(candidates: DataFrame, group: str | list[str], k: int = TOP_K, rank_col: str = "group_rank") -> DataFrame:
    """The first ``k`` candidates of each group in ranking order.

    A literal bound on ``row_number`` lets Spark keep only ``k`` rows per group in every task
    before the shuffle, so even a group holding a third of the rows sends little data.
    """
    w = Window.partitionBy(group).orderBy(*rank_order())
    return candidates.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def summary_by_group(candidates: DataFrame, group: str, max_volatility: float = MAX_VOLATILITY,
                     max_pe: float = MAX_PE) -> DataFrame:
    """Per group: candidates, how many pass the P/E ceiling, how many pass both, best passing return."""
    pe_ok = passes_pe(max_pe)
    both = pe_ok & passes_volatility(max_volatility)
    return candidates.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count(F.when(pe_ok, 1)).alias("n_pass_pe"),
        F.count(F.when(both, 1)).alias("n_pass_both"),
        F.max(F.when(both, F.col("asset_return"))).alias("best_return"),
    )


def screening_decisions(features: DataFrame, records: DataFrame, max_volatility: float = MAX_VOLATILITY,
                        max_pe: float = MAX_PE, k: int = TOP_K) -> DataFrame:
    """Every company record, and every priced ticker without one, with the first rule that kept it out.

    ``decision`` is 'ranked' for the ``k`` best of those that pass both ceilings (``rank`` is then set) and
    'outranked' for the rest of them. Values are as delivered; repeated records stay.
    """
    known = records.select(F.col("symbol").alias("ticker"), "name", F.col("price_earning_ratio").alias("pe_ratio"),
                           F.lit(True).alias("_record"))
    volatility = F.col("volatility")
    both = features.select("ticker", "n_bars", "asset_return", "volatility").join(known, "ticker", "full").withColumn(
        "decision",
        F.when(F.col("_record").isNull(), "no_record")
        .when(~usable_pe(F.col("pe_ratio")), "pe_unusable")
        .when(F.col("n_bars").isNull(), "no_prices")
        .when(~passes_pe(max_pe), "pe_above_ceiling")
        .when(volatility.isNull() | F.isnan(volatility), "volatility_undefined")
        .when(~passes_volatility(max_volatility), "volatility_above_ceiling"),
    )
    # those without a decision so far passed; they come first, so their positions are their ranks
    placed = with_global_position(both, [F.col("decision").asc_nulls_first(), *rank_order()])
    passed = F.col("decision").isNull()
    best = passed & (F.col("position") <= k)
    return placed.select(
        "ticker", "name", "pe_ratio", "asset_return", "volatility",
        F.when(best, "ranked").when(passed, "outranked").otherwise(F.col("decision")).alias("decision"),
        F.when(best, F.col("position").cast("int")).alias("rank"),
    )
