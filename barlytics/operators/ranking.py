"""Rankings and top-k reports. Every ranking ends in a tie-breaker so output is repeatable.

Per-group top-k filters on ``row_number`` let Spark plan a ``WindowGroupLimit``
that keeps only k rows per group in each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions import by_ticker, pct, ratio, return_rows, round2


def top_daily_gainers(bars: DataFrame, k: int = 3, min_pct: float = 5) -> DataFrame:
    """Per date, the top ``k`` open-to-close percentage gains that reach ``min_pct``.

    The gain is rounded to two decimals before ranking; ranks are taken before the
    ``min_pct`` cut.
    """
    gains = bars.select(
        "ticker", "trade_date",
        round2(pct(F.col("close") - F.col("open"), F.col("open"))).alias("returns"),
    )
    by_date = Window.partitionBy("trade_date").orderBy(F.col("returns").desc_nulls_last(), "ticker")
    return (
        gains.withColumn("rank", F.row_number().over(by_date))
        .where(F.col("rank") <= k)
        .where(F.col("returns") >= min_pct)
    )


def number_sessions(bars: DataFrame) -> DataFrame:
    """Each ticker's bars numbered from 1 in date order."""
    return bars.select("ticker", "trade_date", "close", F.row_number().over(by_ticker()).alias("row_num"))


def highest_volume_days(bars: DataFrame, k: int = 3) -> DataFrame:
    """Each ticker's ``k`` largest volumes; NULL volumes last, ties by earlier date."""
    w = by_ticker(F.col("volume").desc_nulls_last(), "trade_date")
    return (
        bars.select("ticker", "trade_date", "volume", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
    )


def lowest_volume_days(bars: DataFrame, k: int = 3) -> DataFrame:
    """Each ticker's ``k`` smallest non-zero volumes; zero and NULL volumes are left out."""
    w = by_ticker(F.col("volume").asc(), "trade_date")
    return (
        bars.where(F.col("volume") != 0)
        .select("ticker", "trade_date", "volume", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
    )


def _monthly_volatility(bars: DataFrame) -> DataFrame:
    rows = return_rows(bars)
    return rows.groupBy(
        "ticker", F.year("trade_date").alias("yr"), F.month("trade_date").alias("mo")
    ).agg(
        (F.lit(100) * F.stddev_samp("daily_return")).alias("volatility"),
        F.count(F.lit(1)).alias("trading_days"),
    )


def _top_of_month(df: DataFrame) -> DataFrame:
    by_month = Window.partitionBy("yr", "mo").orderBy(F.col("volatility").desc_nulls_last(), "ticker")
    return df.withColumn("rnk", F.row_number().over(by_month)).where(F.col("rnk") == 1)


def most_volatile_per_month(bars: DataFrame) -> DataFrame:
    """Per calendar month, the ticker with the highest return volatility (rounded before ranking)."""
    monthly = _monthly_volatility(bars).select(
        "ticker", "yr", "mo", round2(F.col("volatility")).alias("volatility")
    )
    return _top_of_month(monthly)


def most_volatile_per_month_robust(bars: DataFrame, min_days: int = 15) -> DataFrame:
    """As :func:`most_volatile_per_month`, unrounded, among ticker-months with ``min_days`` returns."""
    monthly = _monthly_volatility(bars).where(F.col("trading_days") >= min_days)
    return _top_of_month(monthly.select("ticker", "yr", "mo", "volatility", "trading_days"))


def top_trailing_return(bars: DataFrame, n: int = 40, k: int = 5) -> DataFrame:
    """The ``k`` tickers with the best cumulative return over their last ``n`` return rows.

    ``last_close`` is the latest return row's close and ``first_close`` the close
    ``n - 1`` rows earlier (NULL with fewer than ``n`` return rows). Ties by ticker.
    """
    rows = return_rows(bars)
    newest_first = by_ticker(F.col("trade_date").desc())
    last_n = rows.select("ticker", "close", F.row_number().over(newest_first).alias("_rn")).where(
        F.col("_rn") <= n
    )
    per_ticker = last_n.groupBy("ticker").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("close"))).alias("last_close"),
        F.max(F.when(F.col("_rn") == n, F.col("close"))).alias("first_close"),
    )
    return (
        per_ticker.withColumn("cum_return", ratio(F.col("last_close"), F.col("first_close")) - 1)
        .orderBy(F.col("cum_return").desc_nulls_last(), "ticker")
        .limit(k)
    )
