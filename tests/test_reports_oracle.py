"""Every report equals its reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from barlytics.plans import build, report_sql, reports
from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir

CASES = [
    (build.dedup_stock_prices, report_sql.DEDUP_STOCK_PRICES_SQL),
    (build.build_fact_table, report_sql.BUILD_FACT_TABLE_SQL),
    (build.build_daily_metrics, report_sql.BUILD_DAILY_METRICS_SQL),
    (build.build_mart_features, report_sql.BUILD_MART_FEATURES_SQL),
    (reports.moving_average_recent, report_sql.MOVING_AVERAGE_RECENT_SQL),
    (reports.moving_average_strict, report_sql.MOVING_AVERAGE_STRICT_SQL),
    (reports.rolling_volatility, report_sql.ROLLING_VOLATILITY_SQL),
    (reports.rolling_volatility_strict, report_sql.ROLLING_VOLATILITY_STRICT_SQL),
    (reports.drawdown, report_sql.DRAWDOWN_SQL),
    (reports.volume_spikes, report_sql.VOLUME_SPIKES_SQL),
    (reports.volume_spikes_strict, report_sql.VOLUME_SPIKES_STRICT_SQL),
    (reports.volume_spike_percentiles, report_sql.VOLUME_SPIKE_PERCENTILES_SQL),
    (reports.top_daily_gainers, report_sql.TOP_DAILY_GAINERS_SQL),
    (reports.number_sessions, report_sql.NUMBER_SESSIONS_SQL),
    (reports.highest_volume_days, report_sql.HIGHEST_VOLUME_DAYS_SQL),
    (reports.lowest_volume_days, report_sql.LOWEST_VOLUME_DAYS_SQL),
    (reports.most_volatile_per_month, report_sql.MOST_VOLATILE_PER_MONTH_SQL),
    (reports.most_volatile_per_month_robust, report_sql.MOST_VOLATILE_PER_MONTH_ROBUST_SQL),
    (reports.top_trailing_return, report_sql.TOP_TRAILING_RETURN_SQL),
    (reports.down_streaks, report_sql.DOWN_STREAKS_SQL),
    (reports.big_move_streaks, report_sql.BIG_MOVE_STREAKS_SQL),
    (reports.volume_up_streaks, report_sql.VOLUME_UP_STREAKS_SQL),
    (reports.rising_volume_days, report_sql.RISING_VOLUME_DAYS_SQL),
    (reports.longest_winning_streak, report_sql.LONGEST_WINNING_STREAK_SQL),
    (reports.monthly_returns, report_sql.MONTHLY_RETURNS_SQL),
    (reports.monthly_returns_pivot, report_sql.MONTHLY_RETURNS_PIVOT_SQL),
    (reports.trend_indicators, report_sql.TREND_INDICATORS_SQL),
    (reports.trend_signals_latest, report_sql.TREND_SIGNALS_LATEST_SQL),
    (reports.trend_signals_on, report_sql.TREND_SIGNALS_ON_SQL),
    (reports.daily_stock_screener, report_sql.DAILY_STOCK_SCREENER_SQL),
    (reports.screener_backtest, report_sql.SCREENER_BACKTEST_SQL),
    (reports.watchlist_report, report_sql.WATCHLIST_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_report_matches_reference_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder).execute(sql).df())
