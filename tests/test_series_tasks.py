"""Jobs that sort whole series spread them by their rows."""

from __future__ import annotations

import pytest

from barsift.operators import series
from barsift.plans import backtest, indicators, strategy

JOBS = [
    indicators.rolling_volatility,
    strategy.tune_ceilings,
    backtest.backtest_features,
    backtest.backtest_performance,
    strategy.follow_rankings,
    backtest.ranking_revisions,
    backtest.backtest_rankings,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_tasks_hold_a_bounded_number_of_rows(spark, data_root, monkeypatch, job):
    frame, dealt = type(spark.range(0)), []
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda self, *by: dealt.append(by) or repartition(self, *by))
    monkeypatch.setattr(series, "ROWS_PER_TASK", 200)
    folder = str(data_root / "sf0.001")
    job(spark, folder)
    bars = backtest.Tables(spark, folder).bars().count()
    assert [by for by in dealt if by[1:] == ("ticker",) and by[0] * 200 >= bars]
