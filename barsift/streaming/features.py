"""Incremental feature refresh: recompute only the tickers whose bars changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsift.operators.features import asset_features


def touched_tickers(changed: DataFrame, as_of=None) -> DataFrame:
    """Distinct tickers with an inserted or replaced bar (on or before ``as_of`` when given)."""
    if as_of is not None:
        changed = changed.filter(F.col("trade_date") <= F.lit(as_of).cast("date"))
    return changed.select("ticker").distinct()


def refresh_features(stored: DataFrame, bars: DataFrame, touched: DataFrame, as_of=None, **params) -> DataFrame:
    """Stored features with every touched ticker recomputed from ``bars``; others keep their rows.

    Only the touched tickers' bars are read into the feature computation (a semi-join on the
    touched set), so the cost follows the size of the change, not of the table.
    """
    fresh = asset_features(bars.join(touched, "ticker", "left_semi"), as_of=as_of, **params)
    kept = stored.join(touched, "ticker", "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))
