"""Physical-plan checks: built-in expressions only, limits before shuffles, pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from barlytics.operators import models, streaks
from barlytics.operators.bars import latest_series
from barlytics.plans import loads, refresh, reports
from barlytics.sources import inputs
from barlytics.streaming import live


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


REPORTS = [
    reports.moving_average_recent, reports.moving_average_strict, reports.rolling_volatility,
    reports.rolling_volatility_strict, reports.drawdown, reports.volume_spikes, reports.volume_spikes_strict,
    reports.volume_spike_percentiles_approx, reports.top_daily_gainers, reports.number_sessions,
    reports.highest_volume_days, reports.lowest_volume_days, reports.most_volatile_per_month,
    reports.most_volatile_per_month_robust, reports.top_trailing_return, reports.down_streaks,
    reports.big_move_streaks, reports.volume_up_streaks, reports.rising_volume_days,
    reports.longest_winning_streak, reports.monthly_returns, reports.monthly_returns_pivot,
    reports.trend_indicators, reports.trend_signals_latest, reports.trend_signals_on, reports.daily_stock_screener,
]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_run_without_python_udfs(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


@pytest.mark.parametrize("job", [reports.top_daily_gainers, reports.highest_volume_days, reports.lowest_volume_days])
def test_per_group_top_k_limits_rows_before_the_shuffle(spark, sf0001, job):
    tree = plan(job(spark, sf0001)).split("\n\n")[0].splitlines()
    # every shuffle here (deduplication, then the ranking) sits between a partial
    # and a final group limit
    limits = [i for i, line in enumerate(tree) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(tree) if "Exchange" in line]
    assert len(exchanges) == 2 and len(limits) == 4, tree
    for e in exchanges:
        assert e - 2 in limits and e + 1 in limits, tree


def test_deduplication_limits_copies_map_side(spark, sf0001):
    tree = plan(reports.bars(spark, sf0001)).split("\n\n")[0].splitlines()
    limits = [i for i, line in enumerate(tree) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(tree) if "Exchange" in line]
    assert len(limits) == 2 and len(exchanges) == 1
    assert limits[0] < exchanges[0] < limits[1]


def test_stacked_ticker_windows_share_one_exchange(spark, sf0001):
    tree = plan(reports.trend_indicators(spark, sf0001)).split("\n\n")[0]
    # one exchange for deduplication, one for all the per-ticker windows
    assert tree.count("Exchange") == 2, tree


def test_screener_is_a_top_k_not_a_full_sort(spark, sf0001):
    text = plan(reports.daily_stock_screener(spark, sf0001))
    assert "TakeOrderedAndProject" in text


def test_date_range_is_pushed_into_the_landing_scan(spark, sf0001):
    text = plan(loads.read_vendor_bars(spark, sf0001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("trade_date" in line and "GreaterThanOrEqual" in line for line in pushed), pushed


def test_holiday_lookup_is_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in plan(loads.non_session_bars(spark, sf0001))


def test_trend_screen_on_a_date_prunes_later_bars_at_the_scan(spark, sf0001):
    text = plan(reports.trend_signals_on(spark, sf0001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("LessThanOrEqual(trade_date" in line for line in pushed), pushed


def test_monthly_runs_take_one_shuffle_and_no_join(spark, sf0001):
    prices = inputs.stock_prices(spark, sf0001)
    tree = plan(streaks.monthly_runs(latest_series(prices))).split("\n\n")[0]
    assert tree.count("Exchange") == 1 and "Join" not in tree, tree


def test_volume_streaks_are_found_without_gathering_runs(spark, sf0001):
    assert "Aggregate" not in plan(reports.volume_up_streaks(spark, sf0001))


def test_down_streaks_are_found_without_gathering_runs(spark, sf0001):
    assert "Aggregate" not in plan(reports.down_streaks(spark, sf0001))


def test_mart_takes_one_shuffle_by_ticker_and_one_by_date(spark, sf0001):
    bars = latest_series(inputs.stock_prices(spark, sf0001))
    tree = plan(models.mart_stock_features(bars)).split("\n\n")[0]
    assert tree.count("Exchange") == 2, tree


def test_rows_of_some_tickers_are_filtered_where_they_are_read(spark, sf0001):
    prices = inputs.stock_prices(spark, sf0001)
    few = prices.select("ticker").distinct().checkpoint()
    tree = plan(refresh.of_tickers(prices, few)).split("\n\n")[0]
    assert "BroadcastHashJoin" in tree and tree.count("Exchange") == tree.count("BroadcastExchange"), tree


def sorts_before_the_first_shuffle(df) -> bool:
    tree = plan(df).split("\n\n")[0].splitlines()
    last = max(i for i, line in enumerate(tree) if "Exchange" in line)
    return any("Sort" in line or "WindowGroupLimit" in line for line in tree[last:])


def test_down_streaks_take_one_shuffle_and_do_not_sort_whole_splits(spark, sf0001):
    found = reports.down_streaks(spark, sf0001)
    assert plan(found).split("\n\n")[0].count("Exchange") == 1 and not sorts_before_the_first_shuffle(found)


def test_weekly_candles_take_one_shuffle(spark, sf0001):
    tree = plan(live.candles_of(inputs.stock_prices(spark, sf0001))).split("\n\n")[0]
    assert tree.count("Exchange") == 1, tree
