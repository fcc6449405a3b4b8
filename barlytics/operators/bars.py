"""The deduplicated bar series every analytic reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions import BAR_FIELDS, KEY, nan_to_null, pick_one
from barlytics.operators.models import DAYS, by_days

#: Which of a key's rows is the bar: the latest load, then the greatest values, missing ones lowest.
VALUE_ORDER = ("close", "open", "high", "low", "volume")


def _values() -> list[Column]:
    return [F.col(c) if c == "volume" else nan_to_null(c) for c in VALUE_ORDER]


def latest_bars(prices: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date): the latest load wins.

    The row with the greatest ``run_ts`` is kept; ties go to the greatest close,
    then open, high, low and volume, with NULL and NaN lowest. All columns are
    copied unchanged, and rows dated on holidays stay. Applying it twice gives
    the same table. Copies are cut to one per key in each map task before the
    shuffle (see :func:`pick_one`).
    """
    return pick_one(prices, KEY, [F.col("run_ts"), *_values()], largest=True)


def latest_series(prices: DataFrame) -> DataFrame:
    """The :func:`latest_bars`, each ticker's in one task and in date order, so that windows over tickers need no other shuffle or sort.

    Rows are sorted only after they changed tasks. Sorted before, they pack no better, but a task needs memory for its whole split of the table.
    """
    return latest_bars(prices.repartition("ticker"))


def series(bars: DataFrame) -> DataFrame:
    """``bars``, one row a key, laid out like :func:`latest_series`."""
    return bars.repartition("ticker").sortWithinPartitions(*KEY)


def latest_by_days(prices: DataFrame) -> DataFrame:
    """The :func:`latest_bars` with each third of a month in one task, so that they can be written by month without another shuffle."""
    return pick_one(by_days(prices), [DAYS, *KEY], [F.col("run_ts"), *_values()], largest=True).drop(DAYS)


def mark_bars(prices: DataFrame) -> DataFrame:
    """``prices`` with ``is_bar``: true for the one row of each key that :func:`latest_bars` keeps."""
    ranked = [F.col("run_ts"), *_values(), *[F.col(c) for c in prices.columns if c not in KEY]]
    order = Window.partitionBy(*KEY).orderBy(*[c.desc_nulls_last() for c in ranked])
    return prices.withColumn("is_bar", F.row_number().over(order) == 1)


def bar_versions(prices: DataFrame) -> DataFrame:
    """Every version of each bar, with the period in which it was the loaded one.

    One row for each key and longest period in which the five fields stay the same (NULL equals NULL, NaN equals NaN): from
    ``valid_from``, the first ``run_ts`` with these values, until ``valid_to``, when the next version begins, or NULL for the current
    one. So the bars as known at instant ``t`` are the rows with ``valid_from <= t`` and ``valid_to`` NULL or later than ``t``. Of rows with
    one key and ``run_ts`` only the one that :func:`latest_bars` prefers counts.
    """
    loads = pick_one(prices, [*KEY, "run_ts"], _values(), largest=True)
    w = Window.partitionBy(*KEY).orderBy("run_ts")
    values = F.struct(*BAR_FIELDS)
    changed = F.lag(values).over(w).isNull() | ~F.lag(values).over(w).eqNullSafe(values)
    return (
        loads.withColumn("_changed", changed).where("_changed")
        .select(*KEY, *BAR_FIELDS, F.col("run_ts").alias("valid_from"), F.lead("run_ts").over(w).alias("valid_to"))
    )


def known_at(versions: DataFrame, instant: Column) -> DataFrame:
    """The bars as they were known at an instant, from :func:`bar_versions`."""
    return versions.where((F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant))).drop(
        "valid_from", "valid_to")
