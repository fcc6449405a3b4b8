"""Analytical reports over the deduplicated bars of the raw price table.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the
keyword arguments carry the report parameters and their usual values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators import evenings, ingest, models, periods, ranking, rolling, screens, streaks
from barlytics.operators.bars import latest_bars, latest_series
from barlytics.sources import inputs


def bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw price table with one row per (ticker, trade_date), latest load winning."""
    return latest_bars(inputs.stock_prices(spark, tables_dir))


def moving_average_recent(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-20") -> DataFrame:
    return rolling.moving_average_recent(bars(spark, tables_dir), as_of)


def moving_average_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.moving_average_strict(bars(spark, tables_dir))


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.rolling_volatility(bars(spark, tables_dir))


def rolling_volatility_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.rolling_volatility_strict(bars(spark, tables_dir))


def drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.drawdown(bars(spark, tables_dir))


def volume_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.volume_spikes(bars(spark, tables_dir))


def volume_spikes_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.volume_spikes_strict(bars(spark, tables_dir))


def volume_spike_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.volume_spike_percentiles(bars(spark, tables_dir))


def volume_spike_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.volume_spike_percentiles_approx(bars(spark, tables_dir))


def top_daily_gainers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_daily_gainers(bars(spark, tables_dir))


def number_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.number_sessions(bars(spark, tables_dir))


def highest_volume_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.highest_volume_days(bars(spark, tables_dir))


def lowest_volume_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.lowest_volume_days(bars(spark, tables_dir))


def most_volatile_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.most_volatile_per_month(bars(spark, tables_dir))


def most_volatile_per_month_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.most_volatile_per_month_robust(bars(spark, tables_dir))


def top_trailing_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_trailing_return(bars(spark, tables_dir))


def down_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaks.down_streaks(latest_series(inputs.stock_prices(spark, tables_dir)))


def big_move_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaks.big_move_streaks(bars(spark, tables_dir))


def volume_up_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaks.volume_up_streaks(bars(spark, tables_dir))


def rising_volume_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaks.rising_volume_days(bars(spark, tables_dir))


def longest_winning_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaks.longest_winning_streak(bars(spark, tables_dir))


def monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.monthly_returns(bars(spark, tables_dir))


def monthly_returns_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.monthly_returns_pivot(bars(spark, tables_dir))


def trend_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.trend_indicators(bars(spark, tables_dir))


def trend_signals_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.trend_signals_latest(bars(spark, tables_dir))


def trend_signals_on(spark: SparkSession, tables_dir: str, on: str = "2026-02-19") -> DataFrame:
    return screens.trend_signals_on(bars(spark, tables_dir), on)


def daily_stock_screener(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """The breakout screener over the feature mart built from the bars (latest date by default).

    Mart rows of a date depend only on that date and earlier bars, so for a given
    ``as_of`` later bars are dropped before the mart is built.
    """
    source = bars(spark, tables_dir)
    if as_of is not None:
        source = source.where(F.col("trade_date") <= F.lit(dt.date.fromisoformat(as_of)))
    return screens.daily_stock_screener(models.mart_stock_features(source), as_of)


def screener_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, what the screener's picks returned afterwards, next to all symbols."""
    return screens.screener_backtest(bars(spark, tables_dir))


def screener_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the screener showed on each past evening, and which of its picks hold on today's data."""
    return evenings.screener_as_known(inputs.stock_prices(spark, tables_dir))


def watchlist_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily overview of the watchlist."""
    symbols = ingest.read_watchlist(spark, inputs.table_path(tables_dir, "watchlist"))
    return periods.watchlist_report(bars(spark, tables_dir), symbols)
