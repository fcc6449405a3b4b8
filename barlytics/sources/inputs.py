"""Readers for the delivered input tables in a folder of ``<name>.parquet`` tables.

Every reader declares its schema, so a drifted file fails loudly instead of
being silently re-typed, and Spark can prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def stock_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "stock_prices")


def bar_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "bar_landing")


def watchlist_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "watchlist")


def market_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "market_holidays")


def ingest_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "ingest_triggers")


def vendor_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide vendor frame: ``trade_date`` plus one bar struct per symbol column.

    Its columns are the symbols of one download, so the schema is read from the
    file rather than declared.
    """
    return spark.read.parquet(table_path(tables_dir, "vendor_wide"))
