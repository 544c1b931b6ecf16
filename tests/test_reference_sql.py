"""Every query with reference SQL returns the same rows in Spark as the SQL does in DuckDB."""

from __future__ import annotations

import pytest

from barsift.plans import backtest, checks, dates, indicators, ingest, market, screening, strategy
from barsift.plans.sql import reference_sql, sql_for
from tests.compare import assert_same_rows

JOBS = {
    "load_price_bars": ingest.load_price_bars,
    "quarantine_price_rows": ingest.quarantine_price_rows,
    "parse_price_bars": ingest.parse_price_bars,
    "drop_null_price_rows": ingest.drop_null_price_rows,
    "filter_as_of": ingest.filter_as_of,
    "load_asset_metadata": ingest.load_asset_metadata,
    "quarantine_asset_records": ingest.quarantine_asset_records,
    "filter_positive_pe": ingest.filter_positive_pe,
    "project_asset_metadata": ingest.project_asset_metadata,
    "asset_features": indicators.asset_features,
    "n_day_return": indicators.n_day_return,
    "volatility": indicators.volatility,
    "rolling_volatility": indicators.rolling_volatility,
    "rolling_return": indicators.rolling_return,
    "trailing_bars": indicators.trailing_bars,
    "daily_returns": indicators.daily_returns,
    "signed_log_returns": indicators.signed_log_returns,
    "collect_price_series": indicators.collect_price_series,
    "series_sum": indicators.series_sum,
    "series_mean": indicators.series_mean,
    "series_std": indicators.series_std,
    "cumulative_close": indicators.cumulative_close,
    "true_range": indicators.true_range,
    "monthly_bars": indicators.monthly_bars,
    "first_difference": indicators.first_difference,
    "sliding_windows": indicators.sliding_windows,
    "expanding_windows": indicators.expanding_windows,
    "typical_price": indicators.typical_price,
    "sort_bars_newest_first": indicators.sort_bars_newest_first,
    "date_parts": dates.date_parts,
    "london_midnight_from_text": dates.london_midnight_from_text,
    "london_midnight_from_parts": dates.london_midnight_from_parts,
    "sql_date_functions": dates.sql_date_functions,
    "rank_investments": screening.rank_investments,
    "rank_investments_newest_first": screening.rank_investments_newest_first,
    "rank_investments_adjusted": screening.rank_investments_adjusted,
    "screened_assets": screening.screened_assets,
    "filter_volatility_ceiling": screening.filter_volatility_ceiling,
    "filter_pe_ceiling": screening.filter_pe_ceiling,
    "sort_assets_by_return": screening.sort_assets_by_return,
    "top_k_assets": screening.top_k_assets,
    "top_k_per_sector": screening.top_k_per_sector,
    "screen_summary_by_sector": screening.screen_summary_by_sector,
    "join_assets_features": screening.join_assets_features_table,
    "screening_decisions": screening.screening_decisions,
    "backtest_features": backtest.backtest_features,
    "backtest_rankings": backtest.backtest_rankings,
    "backtest_performance": backtest.backtest_performance,
    "follow_rankings": strategy.follow_rankings,
    "tune_ceilings": strategy.tune_ceilings,
    "duplicate_price_keys": checks.duplicate_price_keys,
    "duplicate_asset_symbols": checks.duplicate_asset_symbols,
    "unmatched_tickers": checks.unmatched_tickers,
    "late_price_rows": checks.late_price_rows,
    "price_gaps": checks.price_gaps,
    "load_audit_by_file": checks.load_audit_by_file,
    "quarantine_summary_by_feed": checks.quarantine_summary_by_feed,
    "undominated_assets": market.undominated_assets,
    "deepest_falls": market.deepest_falls,
    "market_outages": market.market_outages,
    "ticker_spellings": market.ticker_spellings,
}


def test_every_reference_query_has_a_job():
    assert set(reference_sql()) <= set(JOBS)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, data_root, data_set, name):
    data_dir = data_root / data_set
    assert_same_rows(JOBS[name](spark, str(data_dir)), data_dir, sql_for(name))
