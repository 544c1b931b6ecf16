"""Ranking edge cases on hand-built tickers (all names and values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

from barsift.operators.features import asset_features
from barsift.operators.ranking import join_assets_features, rank_all, screen, top_k, top_k_per_group
from barsift.plans.screening import RANKED_FIELDS
from barsift.sources.assets import load_asset_metadata
from tests.fixtures import BASE_SERIES, bars_frame

TIE = [100, 101, 102, 103, 104, 110]
SERIES = {
    "TIE": TIE,
    "UP": TIE,
    "ONE": [100],
    "SHORT": [100, 110, 120, 130, 140],
    "BASE": [c for _, _, c in BASE_SERIES],
    "DOWN": [100, 90, 80, 70, 60, 50],
    "CALM": [100, 100.1, 100, 100.1, 100, 100.1, 100],
    "ZERO": [100, 0, 100, 100, 100, 100, 100, 200],
    "DEAR": TIE,
    "NEG": TIE,
    "PE0": TIE,
    "NIL": TIE,
    "NOMETA": TIE,
}
PE = {"TIE": 5.0, "UP": 25.0, "ONE": 10.0, "SHORT": 10.0, "BASE": 10.0, "DOWN": 10.0, "CALM": 10.0, "ZERO": 10.0,
      "DEAR": 25.01, "NEG": -3.0, "PE0": 0.0, "NIL": None, "NOPRICE": 10.0}


def _inputs(spark):
    bars = bars_frame(spark, SERIES)
    late = bars_frame(spark, {"UP": [999.0]}, end=dt.date(2020, 4, 2))
    records = spark.createDataFrame(
        [(t, f"{t} plc", None, None, None, "Tools", "Industrials", pe, None) for t, pe in PE.items()],
        "symbol string, name string, isin string, figi string, description string, industry string, "
        "sector string, price_earning_ratio double, growth double",
    )
    return bars.unionByName(late), load_asset_metadata(records)


def test_ranking_edge_cases(spark):
    bars, assets = _inputs(spark)
    cands = screen(join_assets_features(asset_features(bars), assets)).select(*RANKED_FIELDS)
    rows = top_k(cands, 5).collect()
    assert [r.ticker for r in rows] == ["TIE", "UP", "ONE", "SHORT", "BASE"]
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
    assert math.isclose(rows[0].asset_return, 0.1) and math.isclose(rows[0].volatility, 0.7070153372711876)
    assert rows[2].asset_return == 0.0 and rows[2].volatility == 0.0
    assert rows[3].asset_return == 0.0 and math.isclose(rows[3].volatility, 0.097802, rel_tol=1e-5)
    everyone = {r.ticker for r in rank_all(cands).collect()}
    assert everyone == {"TIE", "UP", "ONE", "SHORT", "BASE", "DOWN"}


def test_calm_series_scores_high_volatility(spark):
    bars, _ = _inputs(spark)
    calm = asset_features(bars).filter("ticker = 'CALM'").collect()[0]
    assert math.isclose(calm.volatility, 6.908255, rel_tol=1e-6)


def test_rank_all_is_dense_and_ordered(spark):
    rows = [(f"T{i:04d}", f"n{i % 7}", None, None, float(i % 13) if i % 29 else None, 1.0, float(i % 5))
            for i in range(500)]
    df = spark.createDataFrame(rows, "ticker string, name string, industry string, sector string, "
                                     "asset_return double, volatility double, pe_ratio double")
    ranked = rank_all(df)
    got = [(r.rank, r.ticker) for r in ranked.orderBy("rank").collect()]
    assert [g[0] for g in got] == list(range(1, 501))
    want = sorted(rows, key=lambda r: (r[4] is None, -(r[4] or 0), r[0]))
    assert [g[1] for g in got] == [w[0] for w in want]


def test_top_k_per_group_keeps_null_group(spark):
    rows = [(f"T{i}", "n", None, "S" if i % 2 else None, float(i), 1.0, 1.0) for i in range(12)]
    df = spark.createDataFrame(rows, "ticker string, name string, industry string, sector string, "
                                     "asset_return double, volatility double, pe_ratio double")
    out = top_k_per_group(df, "sector", 5, "sector_rank").collect()
    assert len(out) == 10
    assert sorted(r.ticker for r in out if r.sector is None) == sorted(["T10", "T8", "T6", "T4", "T2"])
