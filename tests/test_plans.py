"""Plan shape and invariances of the main jobs."""

from __future__ import annotations

import pytest

import datetime as dt

from barsift.plans import backtest, screening
from barsift.plans.screening import approx_return_quantiles, features_as_of


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_plan_stays_in_the_jvm(spark, data_root):
    text = plan_text(screening.rank_investments(spark, str(data_root / "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "collect_list", "RangePartitioning"):
        assert marker not in text
    assert "TakeOrderedAndProject" in text


def test_results_do_not_depend_on_partitioning(spark, data_root):
    sf = str(data_root / "sf0.01")
    first = sorted(tuple(r) for r in screening.screened_assets(spark, sf).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(tuple(r) for r in screening.screened_assets(spark, sf).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_backtest_request_one_is_the_ranking(spark, data_root):
    sf = str(data_root / "sf0.01")
    bt = backtest.backtest_rankings(spark, sf).filter("request_id = 1").drop("request_id").orderBy("rank").collect()
    want = screening.rank_investments(spark, sf).collect()
    assert len(bt) == len(want)
    for g, w in zip(bt, want):
        assert list(g) == [pytest.approx(x, rel=1e-14, abs=0) if isinstance(x, float) else x for x in w]


def test_backtest_features_match_direct_features(spark, data_root):
    sf = str(data_root / "sf0.01")
    reqs = spark.read.parquet(f"{sf}/screen_requests.parquet").orderBy("request_id").collect()
    bt = backtest.backtest_features(spark, sf)
    for req in [reqs[0], reqs[50], reqs[-1]]:
        got = {r.ticker: r for r in bt.filter(f"request_id = {req.request_id}").collect()}
        want = {r.ticker: r for r in features_as_of(spark, sf, req.as_of).collect()}
        assert got.keys() == want.keys()
        for t, w in want.items():
            g = got[t]
            assert g.n_bars == w.n_bars
            for a, b in ((g.asset_return, w.asset_return), (g.volatility, w.volatility)):
                assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b))
    early = [r for r in reqs if r.as_of < dt.date(2000, 1, 3)]
    for r in early:
        assert bt.filter(f"request_id = {r.request_id}").count() == 0


def test_approx_quantiles_within_error(spark, data_root):
    sf = str(data_root / "sf0.1")
    feats = features_as_of(spark, sf).collect()
    for row in approx_return_quantiles(spark, sf).collect():
        values = sorted(getattr(f, row.metric) for f in feats if getattr(f, row.metric) is not None)
        n = len(values)
        smaller = sum(v < row.value for v in values)
        at_most = sum(v <= row.value for v in values)
        assert row.value in values
        assert smaller <= (row.q + 0.01) * n and at_most >= (row.q - 0.01) * n


def test_command_line_finds_jobs():
    from barsift.__main__ import find_job

    assert find_job("rank_investments") is screening.rank_investments
    assert find_job("backtest_rankings") is backtest.backtest_rankings
