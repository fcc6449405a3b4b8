"""Per-ticker series helpers.

Every N-bar window here counts rows, not calendar days: a ticker's series is its
bars in ``trade_date`` order, and gaps stretch a window rather than shorten it.
All windows partition by ``ticker`` so stacked windows share one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

KEY = ["ticker", "trade_date"]
PRICE_FIELDS = ["open", "high", "low", "close"]
BAR_FIELDS = ["open", "high", "low", "close", "volume"]


def by_ticker(*order: str | Column) -> WindowSpec:
    """Each ticker's rows, ordered by ``trade_date`` unless another order is given."""
    return Window.partitionBy("ticker").orderBy(*(order or ("trade_date",)))


def trailing(n: int) -> WindowSpec:
    """The current row and up to ``n - 1`` rows before it."""
    return by_ticker().rowsBetween(-(n - 1), Window.currentRow)


def preceding(n: int) -> WindowSpec:
    """Up to ``n`` rows before the current one, the current row excluded."""
    return by_ticker().rowsBetween(-n, -1)


def running() -> WindowSpec:
    """All rows from the ticker's first up to and including the current one."""
    return by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def bar_number() -> Column:
    """1, 2, 3, ... over a ticker's rows in date order."""
    return F.row_number().over(by_ticker())


def when_full(n: int, number: Column | str, value: Column) -> Column:
    """``value`` once the window holds ``n`` rows (row number at least ``n``), else NULL."""
    number = F.col(number) if isinstance(number, str) else number
    return F.when(number >= n, value)


def ratio(num: Column, den: Column) -> Column:
    """``num / den``; NULL when either side is NULL or ``den`` is 0 (never raises)."""
    return F.try_divide(num, den)


def pct(num: Column, den: Column) -> Column:
    """``100 * num / den`` in that order of operations; NULL on a zero or NULL divisor."""
    return F.try_divide(F.lit(100) * num, den)


def round2(c: Column) -> Column:
    """Round half away from zero to two decimals."""
    return F.round(c, 2)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def missing(c: Column | str) -> Column:
    """True when the value is NULL or NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def return_rows(bars: DataFrame, *extra: str) -> DataFrame:
    """The return rows of a bar series.

    Adds ``prev_close`` (the previous bar's close) and keeps only bars where it is
    not NULL, so a ticker's first bar and any bar after a NULL close drop out.
    Adds ``daily_return = (close - prev_close) / prev_close``, NULL when the
    previous close is 0 or the close is NULL. Later windows and row numbers see
    these rows only.
    """
    cols = ["ticker", "trade_date", "close", *extra]
    return (
        bars.select(*cols, F.lag("close").over(by_ticker()).alias("prev_close"))
        .where(F.col("prev_close").isNotNull())
        .withColumn("daily_return", ratio(F.col("close") - F.col("prev_close"), F.col("prev_close")))
    )


def runs(df: DataFrame, keep: Column, min_length: int) -> DataFrame:
    """Runs of consecutive rows with ``keep`` true, at least ``min_length`` long.

    Returns ``ticker, streak_group, streak_length, start_date, end_date``. ``streak_group`` is the row number within
    the ticker minus the number of kept rows so far, which is constant along each run. Everything is counted in date order
    up to a run's last row, so one sort serves it all and no run is gathered.
    """
    w = by_ticker()
    rows = df.select("ticker", "trade_date", keep.alias("_keep"), bar_number().alias("_n"), F.count_if(keep).over(running()).alias("_kept"),
                     (keep & ~F.lag(keep, 1, False).over(w)).alias("_starts"), (keep & ~F.lead(keep, 1, False).over(w)).alias("_ends"))
    at_start = lambda value: F.max(F.when(F.col("_starts"), F.col(value))).over(running())
    return (
        rows.select("ticker", (F.col("_n") - F.col("_kept")).cast("int").alias("streak_group"),
                    (F.col("_kept") - at_start("_kept") + 1).alias("streak_length"), at_start("trade_date").alias("start_date"),
                    F.col("trade_date").alias("end_date"), "_ends")
        .where(F.col("_ends") & (F.col("streak_length") >= min_length))
        .drop("_ends")
    )


def pick_one(df: DataFrame, by: list[str], order: list[Column], largest: bool = True) -> DataFrame:
    """One row per ``by`` group: the row whose ``order`` values are largest (or smallest).

    ``order`` is compared left to right with NULL lowest; any remaining tie is
    broken by the row's other columns, so the choice does not depend on row
    order. Written as ``row_number() == 1``, which Spark plans with a partial
    group limit before the shuffle: each map task keeps one row per group, so a
    group holding millions of copies costs one row per task, not one giant task.
    """
    def direction(c: Column) -> Column:
        return c.desc_nulls_last() if largest else c.asc_nulls_first()

    rest = [F.col(c) for c in df.columns if c not in by]
    w = Window.partitionBy(*by).orderBy(*[direction(o) for o in order], *[direction(c) for c in rest])
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")
