"""Jobs that (re)build a whole table: the deduplicated raw table, fact, metrics and mart.

Each writes its table to a :class:`TableStore` (a new run folder under the
shared checkpoint root when none is given) and returns the table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.operators import models
from barlytics.operators.bars import bar_versions, latest_bars, latest_series
from barlytics.session import new_run_root
from barlytics.sources import inputs
from barlytics.sources.store import TableStore


def open_store(spark: SparkSession, store: TableStore | None = None) -> TableStore:
    """``store``, or a fresh one under the shared checkpoint root."""
    return store if store is not None else TableStore(spark, new_run_root(spark))


def dedup_stock_prices(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rewrite the raw price table with one row per (ticker, trade_date), latest load winning."""
    store = open_store(spark, store)
    return store.write("stock_prices", latest_bars(inputs.stock_prices(spark, tables_dir)))


def build_fact_table(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace ``fact_stock_daily`` with the raw rows minus the load timestamp (repeats kept)."""
    store = open_store(spark, store)
    return store.write("fact_stock_daily", models.fact_stock_daily(inputs.stock_prices(spark, tables_dir)))


def build_daily_metrics(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace ``stock_daily_metrics`` with returns and 10/20/50-bar mean closes over the bars."""
    store = open_store(spark, store)
    bars = latest_series(inputs.stock_prices(spark, tables_dir))
    return store.write("stock_daily_metrics", models.stock_daily_metrics(bars))


def build_mart_features(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                        rank_strategy: str = "window") -> DataFrame:
    """Replace ``mart_stock_features`` with the feature mart over the bars.

    ``rank_strategy="distributed"`` ranks each date without sending the whole date
    to one task (see :func:`barlytics.functions.ranking.row_number_within`).
    """
    store = open_store(spark, store)
    bars = latest_series(inputs.stock_prices(spark, tables_dir))
    return store.write("mart_stock_features", models.mart_stock_features(bars, rank_strategy), by_month=rank_strategy != "distributed")


def price_versions(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace ``price_versions`` with every version of each bar and its period (see :func:`barlytics.operators.bars.bar_versions`)."""
    store = open_store(spark, store)
    return store.write("price_versions", bar_versions(inputs.stock_prices(spark, tables_dir)))
