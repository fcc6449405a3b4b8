"""The derived tables: fact, daily metrics and the feature mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions import by_ticker, preceding, ratio, trailing
from barlytics.functions.ranking import row_number_within

DAYS = "_days"
FACT_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume"]


def fact_stock_daily(prices: DataFrame) -> DataFrame:
    """The raw bars without the load timestamp; no filter and no deduplication."""
    return prices.select(*FACT_COLUMNS)


def stock_daily_metrics(bars: DataFrame, windows: tuple[int, ...] = (10, 20, 50)) -> DataFrame:
    """Daily return and trailing mean closes per ticker, one row per bar.

    ``daily_return`` is NULL for a ticker's first bar, after a NULL or zero close.
    ``ma_<n>`` averages the non-null closes of the current bar and up to ``n - 1``
    bars before it, so early windows are partial.
    """
    prev_close = F.lag("close").over(by_ticker())
    return bars.select(
        "ticker", "trade_date", "close",
        ratio(F.col("close") - prev_close, prev_close).alias("daily_return"),
        *[F.avg("close").over(trailing(n)).alias(f"ma_{n}") for n in windows],
    )


def by_days(df: DataFrame) -> DataFrame:
    """``df`` with each third of a month in one task, numbered in column ``DAYS``: ranks within a date and files by month need no other shuffle."""
    day = F.col("trade_date")
    third = F.least(F.floor((F.dayofmonth(day) - 1) / 10), F.lit(2))
    return df.withColumn(DAYS, ((F.year(day) * 12 + F.month(day)) * 3 + third).cast("int")).repartition(DAYS)


def breakout_flags() -> list[Column]:
    """The mart's two flags; 0 when any input is NULL."""
    volume_up = F.col("volume") > F.col("avg_volume_20d")
    near_high = F.col("close") >= F.lit(0.99) * F.col("high_20d")
    return [F.when(volume_up, 1).otherwise(0).alias("is_volume_spike"),
            F.when(near_high & (F.col("return_20d") > 0) & volume_up, 1).otherwise(0).alias("is_breakout_candidate")]


def mart_features_all_rows(bars: DataFrame, rank_strategy: str = "window", ahead: tuple[int, ...] = ()) -> DataFrame:
    """Every return row with the mart's features, before the ``return_50d`` cut.

    Return rows are bars with a non-null previous close; all windows count them.
    ``momentum_rank`` is assigned here, across all tickers of the date, so ranks
    can have gaps once rows without ``return_50d`` are dropped.

    ``rank_strategy`` ``"window"`` ranks with one window per date: a date holds at
    most one row per listed symbol, which bounds the task. ``"distributed"`` uses
    :func:`row_number_within`, which splits a heavy date across tasks.

    For each k of ``ahead`` a column ``close_in_<k>`` has the ticker's close k return rows later.
    """
    w = by_ticker()
    rows = (
        bars.select("ticker", "trade_date", "close", "volume",
                    F.lag("close").over(w).alias("prev_close"))
        .where(F.col("prev_close").isNotNull())
    )
    close = F.col("close")
    daily_return = ratio(close - F.col("prev_close"), F.col("prev_close"))
    feats = rows.select(
        "ticker", "trade_date", "close", "volume", "prev_close", daily_return.alias("_return"),
        *[F.lag("close", k).over(w).alias(f"_close_{k}") for k in (5, 20, 50)],
        F.avg("volume").over(preceding(20)).alias("avg_volume_20d"),
        F.max("close").over(preceding(20)).alias("high_20d"),
        *[F.lead("close", k).over(w).alias(f"close_in_{k}") for k in ahead],
    )
    feats = feats.withColumn("vol_20d", F.stddev_samp("_return").over(preceding(20))).drop("_return")
    if rank_strategy != "distributed":
        # Rows change tasks with the closes that the returns come from, which repeat and so pack far better than the returns.
        feats = by_days(feats)
    feats = feats.withColumns({"daily_return": daily_return, **{f"return_{k}d": ratio(close, F.col(f"_close_{k}")) - 1 for k in (5, 20, 50)}})
    rank_order = [F.col("return_20d").desc_nulls_last(), F.col("ticker")]
    if rank_strategy == "distributed":
        feats = row_number_within(feats, "trade_date", rank_order, "momentum_rank")
        rank = F.col("momentum_rank")
    else:
        rank = F.row_number().over(Window.partitionBy(DAYS, "trade_date").orderBy(*rank_order))
    return feats.select(
        "ticker", "trade_date", "close", "volume", "prev_close", "daily_return",
        "return_5d", "return_20d", "return_50d", "vol_20d", "avg_volume_20d", "high_20d",
        ratio(close, F.col("high_20d")).alias("pct_of_20d_high"),
        *breakout_flags(),
        rank.alias("momentum_rank"), *[f"close_in_{k}" for k in ahead],
    )


def mart_stock_features(bars: DataFrame, rank_strategy: str = "window") -> DataFrame:
    """The feature mart: momentum returns, prior-20 statistics, flags and daily rank.

    Per ticker: ``return_5d/20d/50d`` over return rows; ``vol_20d`` (sample
    standard deviation of returns), ``avg_volume_20d`` and ``high_20d`` (highest
    close) over the up-to-20 preceding return rows; ``pct_of_20d_high``; volume
    spike and breakout flags (0 when any input is NULL); ``momentum_rank`` by
    ``return_20d`` descending within the date, NULLs last, ties by ticker. Only
    rows with a ``return_50d`` are kept, so a ticker's first row is its 52nd bar.
    """
    return mart_features_all_rows(bars, rank_strategy).where(F.col("return_50d").isNotNull())
