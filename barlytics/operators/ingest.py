"""Loading vendor bars: symbols, the wide vendor frame, landed files, cleaning and upserts.

Vendor values arrive as doubles where NaN means "missing" just like NULL. A bar
is usable when at least one of its five fields is present; prices keep their
missing fields as NULL and volume is truncated toward zero to a whole number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions import BAR_FIELDS, KEY, missing, nan_to_null, pick_one
from barlytics.sources import schemas

PRICE_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume", "run_ts"]


def _date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def normalize_symbol(c: Column | str) -> Column:
    """Upper-cased symbol without surrounding white space; NULL when nothing is left."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(s != "", s)


def watchlist_symbols(raw: DataFrame) -> DataFrame:
    """Distinct normalised symbols of a ``tickers`` column, as ``ticker``."""
    return (
        raw.select(normalize_symbol("tickers").alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .distinct()
    )


def read_watchlist(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The symbols to load, read with a declared one-column schema (``csv`` files need a header)."""
    reader = spark.read.schema(schemas.WATCHLIST)
    raw = reader.option("header", True).csv(path) if fmt == "csv" else reader.format(fmt).load(path)
    return watchlist_symbols(raw)


def all_missing(*fields: str) -> Column:
    """True when every listed field is NULL or NaN."""
    cond = F.lit(True)
    for f in fields or BAR_FIELDS:
        cond = cond & missing(f)
    return cond


def column_symbol(column_name: Column) -> Column:
    """A vendor column name read back as a symbol: upper case, ``_`` written as ``.``."""
    return F.upper(F.translate(column_name, "_", "."))


def vendor_rows(wide: DataFrame) -> DataFrame:
    """Every (symbol column, date) of the wide frame as ``ticker, trade_date`` and five fields."""
    symbol_columns = [c for c in wide.columns if c != "trade_date"]
    long = wide.unpivot("trade_date", symbol_columns, "_column", "_bar")
    return long.select(
        column_symbol(F.col("_column")).alias("ticker"),
        "trade_date",
        *[F.col("_bar").getField(f).cast("double").alias(f) for f in BAR_FIELDS],
    )


def unpivot_vendor_frame(wide: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One row per watchlist symbol column and date; NaN stays NaN, a NULL bar gives NULLs."""
    return vendor_rows(wide).join(watchlist.select("ticker"), "ticker", "left_semi")


def clean_bars(rows: DataFrame, run_ts: Column | dt.datetime | str, latest_only: bool = True) -> DataFrame:
    """Usable bars typed for the price table and stamped with ``run_ts``.

    Rows whose five fields are all missing are dropped; with ``latest_only`` each
    ticker keeps only its latest remaining date.
    """
    usable = rows.where(~all_missing())
    if latest_only:
        usable = pick_one(usable, ["ticker"], [F.col("trade_date")], largest=True)
    return to_price_rows(usable, run_ts)


def _timestamp(value: Column | dt.datetime | str) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def to_price_rows(rows: DataFrame, run_ts: Column | dt.datetime | str) -> DataFrame:
    """Landing or vendor rows as price-table rows: NaN to NULL, volume truncated, ``run_ts`` set.

    Rows whose five fields are all missing are dropped.
    """
    return rows.where(~all_missing()).select(
        "ticker", "trade_date",
        *[nan_to_null(f).alias(f) for f in ("open", "high", "low", "close")],
        nan_to_null("volume").cast("bigint").alias("volume"),
        _timestamp(run_ts).alias("run_ts"),
    )


def skipped_tickers(watchlist: DataFrame, wide: DataFrame) -> DataFrame:
    """Watchlist symbols without a usable vendor bar: ``absent`` (no column) or ``empty``.

    A column counts even when the download has no rows.
    """
    columns = [(c,) for c in wide.columns if c != "trade_date"]
    present = wide.sparkSession.createDataFrame(columns, "_column string").select(
        column_symbol(F.col("_column")).alias("ticker"), F.lit(True).alias("_present")).distinct()
    usable = vendor_rows(wide).where(~all_missing()).select("ticker").distinct()
    return (
        watchlist.select("ticker").join(usable, "ticker", "left_anti").join(present, "ticker", "left")
        .select("ticker", F.when(F.col("_present"), "empty").otherwise("absent").alias("reason"))
    )


def landed_faults(landing: DataFrame, symbols: DataFrame) -> DataFrame:
    """Landed rows as they are, with ``symbol`` (normalised) and ``reason``: why a row can't be loaded, or NULL if it can."""
    known = symbols.select(F.col("ticker").alias("symbol"), F.lit(True).alias("_known")).distinct()
    reason = (
        F.when(F.col("ticker").isNull(), "null symbol")
        .when(F.col("_known").isNull(), "unknown symbol")
        .when(F.col("trade_date").isNull(), "null date")
        .when(all_missing(), "all fields missing")
    )
    return landing.withColumn("symbol", normalize_symbol("ticker")).join(known, "symbol", "left").select(
        *landing.columns, "symbol", reason.alias("reason"))


def landing_rows(landing: DataFrame) -> DataFrame:
    """Landed rows with a normalised symbol and both symbol and date present."""
    return landing.withColumn("ticker", normalize_symbol("ticker")).where(
        F.col("ticker").isNotNull() & F.col("trade_date").isNotNull()
    )


def read_vendor_bars(landing: DataFrame, watchlist: DataFrame, start: dt.date | str,
                     end: dt.date | str) -> DataFrame:
    """Landed bars of watchlist symbols dated in ``[start, end)``; nothing deduplicated."""
    rows = landing_rows(landing).where(
        (F.col("trade_date") >= F.lit(_date(start))) & (F.col("trade_date") < F.lit(_date(end)))
    )
    return rows.join(watchlist.select("ticker"), "ticker", "left_semi").select(
        "file_name", "landed_at", "ticker", "trade_date", *BAR_FIELDS
    )


def _value_keys() -> list[Column]:
    return [nan_to_null(f) for f in ("close", "open", "high", "low", "volume")]


def first_landed(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per key, the row that landed first; ties to the smallest file name, then the
    smallest close, open, high, low and volume (NULL and NaN lowest)."""
    order = [F.col("landed_at"), F.col("file_name"), *_value_keys()]
    return pick_one(rows, by or KEY, order, largest=False)


def last_landed(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per key, the row that landed last; ties to the greatest file name, then the
    greatest close, open, high, low and volume (NULL and NaN lowest)."""
    order = [F.col("landed_at"), F.col("file_name"), *_value_keys()]
    return pick_one(rows, by or KEY, order, largest=True)


def chosen_landed(landing: DataFrame, symbols: DataFrame) -> DataFrame:
    """The landed row of each (ticker, trade_date) that loading all files leaves in the price table."""
    usable = landed_faults(landing, symbols).where(F.col("reason").isNull())
    return last_landed(usable.withColumn("ticker", F.col("symbol")).drop("symbol", "reason"))


def reconcile(landing: DataFrame, bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Every (ticker, trade_date) on which landed files and stored ``bars`` disagree.

    ``finding`` is ``not loaded`` (landed only), ``not landed`` (stored for a watchlist symbol and a date that has landed bars, but not
    landed itself) or ``differs``, with the unequal ``fields``. NaN counts as NULL, which equals only NULL. ``landed_close``,
    ``stored_close`` and ``file_name`` are NULL for a missing side.
    """
    chosen = chosen_landed(landing, symbols)
    landed = to_price_rows(chosen, F.col("landed_at")).join(chosen.select(*KEY, "file_name"), KEY)
    dates = landed.select("trade_date").distinct().withColumn("_covered", F.lit(True))
    stored = bars.join(dates, "trade_date", "left").join(symbols.select("ticker", F.lit(True).alias("_listed")).distinct(), "ticker", "left")
    stored = stored.select(*KEY, *[(nan_to_null(c) if c != "volume" else F.col(c)).alias(c) for c in BAR_FIELDS],
                           (F.col("_covered") & F.col("_listed")).alias("_expected"), F.lit(True).alias("_stored"))
    both = landed.alias("l").join(stored.alias("s"), KEY, "full")
    unequal = F.array_join(F.array_compact(F.array(*[
        F.when(~F.col(f"l.{c}").eqNullSafe(F.col(f"s.{c}")), c) for c in BAR_FIELDS])), ",")
    finding = (
        F.when(F.col("_stored").isNull(), "not loaded")
        .when(F.col("file_name").isNull(), F.when(F.col("_expected"), "not landed"))
        .when(unequal != "", "differs")
    )
    return both.withColumn("finding", finding).where(F.col("finding").isNotNull()).select(
        *KEY, "finding", F.when(F.col("finding") == "differs", unequal).alias("fields"),
        F.col("l.close").alias("landed_close"), F.col("s.close").alias("stored_close"), "file_name")


def dedup_bars(landing: DataFrame) -> DataFrame:
    """Landed bars reduced to one row per (ticker, trade_date), the first landed winning."""
    return first_landed(landing_rows(landing)).select(
        "ticker", "trade_date", "file_name", "landed_at", *BAR_FIELDS
    )


def upsert(target: DataFrame, source: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Replace the target rows whose key the source holds and insert the rest.

    ``source`` must hold one row per key. Target rows with other keys are kept
    as they are, repeats included. Upserting the same source again changes
    nothing.
    """
    key = key or KEY
    keys = source.select(*key).distinct()
    return target.join(keys, key, "left_anti").unionByName(source.select(*target.columns))


def upsert_prices(target: DataFrame, source: DataFrame) -> DataFrame:
    """:func:`upsert` on the price table's columns and key."""
    return upsert(target.select(*PRICE_COLUMNS), source.select(*PRICE_COLUMNS))
