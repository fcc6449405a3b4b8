"""Period returns: daily returns compounded per calendar month, and returns over periods that end at the last bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions import missing, ratio, return_rows

# Report months of the pivot and the column each one becomes, oldest first.
PIVOT_MONTHS = (("Dec25", "2025-12"), ("Jan26", "2026-01"), ("Feb26", "2026-02"), ("March26", "2026-03"))


def _growth(rows: DataFrame) -> DataFrame:
    """``1 + daily_return`` where it is a usable factor (non-null, positive), else NULL."""
    factor = F.lit(1.0) + F.col("daily_return")
    return rows.withColumn("_factor", F.when(factor > 0, factor)).withColumn(
        "year_month", F.date_format("trade_date", "yyyy-MM")
    )


def monthly_returns(bars: DataFrame) -> DataFrame:
    """Compounded return per ticker and ``yyyy-MM`` month.

    A month's first return is measured against the previous bar's close, even in
    an earlier month. Rows with a NULL return or a factor ``1 + r <= 0`` are
    skipped; a month where every row is skipped gives NULL.
    """
    rows = _growth(return_rows(bars))
    return rows.groupBy("ticker", "year_month").agg(
        (F.product("_factor") - 1).alias("monthly_return")
    )


def monthly_returns_pivot(bars: DataFrame, months=PIVOT_MONTHS) -> DataFrame:
    """Monthly returns for the listed months as one column each, one row per ticker.

    Computed as one conditional aggregation per ticker (one shuffle) rather than
    an aggregate by month followed by a pivot; each value equals the matching
    :func:`monthly_returns` row. Tickers with return rows only outside the listed
    months still get a row, with NULLs.
    """
    rows = _growth(return_rows(bars))
    return rows.groupBy("ticker").agg(*[
        (F.product(F.when(F.col("year_month") == ym, F.col("_factor"))) - 1).alias(label)
        for label, ym in months
    ])


def watchlist_report(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Each watchlist symbol's last close, its returns over a week, a month, the year to date and a year, and its 52-week range.

    Dates count from the symbol's own last bar, and a period's base is the latest bar on or before its first day. Bars without a close
    are left out. A return is NULL without a base, and everything is NULL for a symbol without bars.
    """
    w = Window.partitionBy("ticker")
    last = F.col("last_date")
    bases = {
        "week": F.date_sub(last, 7),
        "month": F.add_months(last, -1),
        "year_to_date": F.make_date(F.year(last) - 1, F.lit(12), F.lit(31)),
        "year": F.add_months(last, -12),
    }
    closes = bars.join(symbols.select("ticker"), "ticker", "left_semi").where(~missing("close")).select("ticker", "trade_date", "close")
    dated = closes.withColumn("last_date", F.max("trade_date").over(w))
    within_year = F.when(F.col("trade_date") > F.date_sub(last, 364), F.col("close"))
    found = dated.groupBy("ticker").agg(
        F.max("last_date").alias("last_date"), F.max_by("close", "trade_date").alias("last_close"),
        *[F.max_by("close", F.when(F.col("trade_date") <= day, F.col("trade_date"))).alias(name) for name, day in bases.items()],
        F.max(within_year).alias("high_52w"), F.min(within_year).alias("low_52w"))
    return symbols.select("ticker").distinct().join(found, "ticker", "left").select(
        "ticker", "last_date", "last_close", *[(ratio(F.col("last_close"), F.col(name)) - 1).alias(f"{name}_return") for name in bases],
        "high_52w", "low_52w")
