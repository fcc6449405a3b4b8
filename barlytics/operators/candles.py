"""Weekly candles: a symbol's open, high, low, close and volume from Monday to Sunday."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def week_start(day: Column) -> Column:
    """The Monday of a date's week."""
    return F.date_sub(day, F.weekday(day))


def week_dates(days: list[dt.date]) -> list[dt.date]:
    """All dates, Monday to Sunday, of the weeks that ``days`` fall into."""
    mondays = {day - dt.timedelta(days=day.weekday()) for day in days}
    return sorted(monday + dt.timedelta(days=i) for monday in mondays for i in range(7))


def weekly_candles(bars: DataFrame) -> DataFrame:
    """One row for each ticker and week with a bar.

    ``open`` and ``close`` are the first and last that are not NULL; NULLs are ignored in the other columns too, and ``bars``
    counts all bars of the week.
    """
    at = lambda price: F.when(F.col(price).isNotNull(), F.col("trade_date"))
    return bars.groupBy("ticker", week_start(F.col("trade_date")).alias("week_start")).agg(
        F.min_by("open", at("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", at("close")).alias("close"), F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars"))
