"""Weekly candles and streaks that follow the raw price table while vendor files land.

Both are kept in the store and brought up to date from the dates that loads noted there, so it doesn't matter which job wrote
the bars. A corrected or late bar replaces its share, because the weeks or months that it falls into are computed anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators import candles, streaks
from barlytics.operators.bars import latest_bars, latest_series
from barlytics.sources.store import TableStore, month_key, month_of
from barlytics.streaming.ingest import stream_ingest

CANDLES = "weekly_candles"
MONTHLY_RUNS = "monthly_runs"
STREAKS = "live_streaks"


def candles_of(prices: DataFrame) -> DataFrame:
    """The candles of a raw price table's bars. Bars go to their ticker's task once, which finds both the latest loads and the weeks."""
    return candles.weekly_candles(latest_series(prices))


def refresh_candles(store: TableStore) -> DataFrame:
    """Recompute the candles of all weeks with a changed bar; builds them where there are none."""
    arrived = store.pending(CANDLES)
    if not store.exists(CANDLES):
        store.write(CANDLES, candles_of(store.read("stock_prices")), day="week_start")
    elif arrived.dates:
        days = candles.week_dates(arrived.dates)
        months = sorted({month_key(day) for day in days if day.weekday() == 0})
        others = store.read(CANDLES).where(month_of("week_start").isin(months) & ~F.col("week_start").isin(days))
        changed = candles_of(store.read("stock_prices", dates=days))
        store.replace_months(CANDLES, others.unionByName(changed), day="week_start")
    else:
        return store.read(CANDLES)
    store.advance(CANDLES, arrived.upto)
    return store.read(CANDLES)


def refresh_streaks(store: TableStore) -> DataFrame:
    """Bring each ticker's current and longest runs up to date; builds them where there are none.

    Only months with changed bars are read from the raw table, and those that come next for a ticker, whose first return may
    change. The other months enter by their summaries.
    """
    arrived = store.pending(STREAKS)
    if not store.exists(MONTHLY_RUNS):
        store.write(MONTHLY_RUNS, streaks.monthly_runs(latest_series(store.read("stock_prices"))), day="month")
    elif arrived.dates:
        changed = _months_of(arrived.dates)
        closes = streaks.last_closes(latest_bars(_read_months(store, changed)))
        closes = store.read(MONTHLY_RUNS).where(~F.col("month").isin(changed)).select(*closes.columns).unionByName(closes)
        carried = streaks.carry_closes(closes).checkpoint(eager=True)
        after = [row[0] for row in carried.where(F.col("previous_month").isin(changed)).select("month").distinct().collect()]
        months = sorted({*changed, *after})
        runs = streaks.monthly_runs(latest_bars(_read_months(store, months)), carried.where(F.col("month").isin(months)))
        store.replace_months(MONTHLY_RUNS, runs, day="month")
    elif store.exists(STREAKS):
        return store.spark.read.schema(streaks.LIVE_SCHEMA).parquet(store.path(STREAKS))
    result = store.write_plain(STREAKS, streaks.merge_months(store.read(MONTHLY_RUNS)))
    store.advance(STREAKS, arrived.upto)
    return result


def _months_of(days: list[dt.date]) -> list[dt.date]:
    return sorted({day.replace(day=1) for day in days})


def _read_months(store: TableStore, months: list[dt.date]) -> DataFrame:
    """The raw bars of whole months, given as their first days."""
    return store.read("stock_prices", from_month=month_key(months[0])).where(month_of("trade_date").isin([month_key(m) for m in months]))


def live_weekly_candles(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str, symbols: DataFrame,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every landing file that arrived since the last run, writing the changed candles after each batch."""
    refresh_candles(store)
    stream_ingest(spark, landing_dir, store, checkpoint_dir, symbols, max_files_per_trigger, then=refresh_candles)
    return refresh_candles(store)


def live_streaks(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str, symbols: DataFrame,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every landing file that arrived since the last run, writing the changed streaks after each batch."""
    refresh_streaks(store)
    stream_ingest(spark, landing_dir, store, checkpoint_dir, symbols, max_files_per_trigger, then=refresh_streaks)
    return refresh_streaks(store)
