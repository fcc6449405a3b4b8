"""Refresh jobs for the derived tables, and the evening run that ties load and refresh together.

Refreshes are exact: the fact takes the new or changed raw rows, and metrics and
mart are recomputed from the earliest changed date (``since``) with each ticker's
preceding bars as warm-up, so they always equal a full rebuild. Only the months
from ``since`` on are rewritten.

Every load notes the dates that it writes in the store, and every derived table has
a position up to which it followed these notes. The position moves after the table's
own write, so a run that fails in between is completed by the next one, however late the
rows and whatever their ``run_ts``.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions import BAR_FIELDS, KEY
from barlytics.operators import incremental, models, quality, screens
from barlytics.operators.bars import latest_bars, latest_by_days, latest_series, series
from barlytics.operators.ingest import upsert
from barlytics.plans import loads
from barlytics.plans.build import open_store
from barlytics.sources import inputs
from barlytics.sources.store import TableStore, month_key, month_of

log = logging.getLogger(__name__)

#: The instants, in UTC, at which :func:`week_of_closes` runs by default.
WEEK = tuple(f"2026-03-{day} 22:30:00" for day in range(16, 21))
FACT, METRICS, MART = "fact_stock_daily", "stock_daily_metrics", "mart_stock_features"
#: Each ticker's first date in the fact. New listings and earlier bars are appended; the least date counts.
FIRST_DATES = "first_dates"
#: What metrics and mart need of a bar.
NARROW = ["ticker", "trade_date", "close", "volume"]


def build_tables(store: TableStore, prices: DataFrame, by_month: bool = False, unique: bool = False) -> DataFrame:
    """Write fact, metrics and mart from scratch from a raw price table; returns the mart.

    With ``by_month`` the rows of a month already lie in few tasks, as in a stored table, and aren't moved for the fact. With ``unique``
    there is one row a key, so that the stored fact's few columns are enough for the other two. Both read one series of bars, kept
    on disk until they are written.
    """
    arrived = {table: store.pending(table).upto for table in (FACT, METRICS, MART)}
    fact = store.write(FACT, models.fact_stock_daily(prices), by_month=by_month)
    store.write_plain(FIRST_DATES, _first_dates(fact))
    bars = series(fact.select(*NARROW)) if unique else latest_series(prices).select(*NARROW)
    bars = bars.persist(StorageLevel.DISK_ONLY)
    try:
        store.write(METRICS, models.stock_daily_metrics(bars))
        mart = store.write(MART, models.mart_stock_features(bars), by_month=True)
    finally:
        bars.unpersist()
    for table, upto in arrived.items():
        store.advance(table, upto)
    return mart


def _first_dates(fact: DataFrame) -> DataFrame:
    return fact.groupBy("ticker").agg(F.min("trade_date").alias("first_date"))


def first_dates(store: TableStore) -> DataFrame | None:
    """``ticker`` and ``first_date`` of the stored fact; None if :func:`build_tables` didn't build it."""
    if not store.exists(FIRST_DATES):
        return None
    noted = store.spark.read.schema("ticker string, first_date date").parquet(store.path(FIRST_DATES))
    return noted.groupBy("ticker").agg(F.min("first_date").alias("first_date"))


def changed_rows(source: DataFrame, fact: DataFrame) -> DataFrame:
    """The rows of ``source`` (one a key) that differ from the fact's only row of their key, NULL equal to NULL, or have no such row."""
    held = fact.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(f"_{c}") for c in BAR_FIELDS])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in BAR_FIELDS], F.col("_n") == 1)
    return source.join(held, KEY, "left").where(~F.coalesce(same, F.lit(False))).select(*source.columns)


def missing_dates(source: DataFrame, fact: DataFrame) -> list[dt.date]:
    """The dates on which ``source`` has a key that ``fact`` lacks, in order.

    A ticker's dates in a month are the bits of one number, so that whole tables are compared without moving their rows.
    """
    def days(rows: DataFrame, name: str) -> DataFrame:
        bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth("trade_date"))
        return rows.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(F.bit_or(bit.cast("long")).alias(name))

    lacking = F.col("_days").bitwiseAND(F.bitwise_not(F.coalesce("_held", F.lit(0).cast("long"))))
    found = (
        days(source, "_days").join(days(fact, "_held"), ["ticker", "month"], "left")
        .groupBy("month").agg(F.bit_or(lacking).alias("days")).where("days != 0").collect()
    )
    return sorted(row["month"].replace(day=day) for row in found for day in range(1, 32) if row["days"] >> day & 1)


def refresh_fact(store: TableStore, source: DataFrame, update: bool = False,
                 dates: list[dt.date] | None = None) -> tuple[DataFrame, dt.date | None]:
    """Bring the stored fact up to date with ``source`` raw rows; returns the fact and ``since``.

    Insert-only by default: source rows whose key the fact lacks are appended,
    repeats included, and existing keys keep their values. With ``update`` the
    source (one row per key) also replaces existing keys whose values differ. ``dates``
    are those of the source, if they are known: only they are then read from the fact.
    ``since`` is the earliest date inserted or changed (``None`` when nothing
    changed); only the months holding changes are rewritten. The changed dates are
    noted as arrivals for metrics and mart before the fact is written.
    """
    src = source.select(*models.FACT_COLUMNS)
    if update:
        changes = changed_rows(src, store.read(FACT, dates=dates))
    else:
        dates = missing_dates(src, store.read(FACT))
        held = store.read(FACT, dates=dates).select(*KEY).distinct()
        changes = src.where(F.col("trade_date").isin(dates)).join(held, KEY, "left_anti")
    changes = changes.checkpoint(eager=True)
    dates = sorted(r[0] for r in changes.select("trade_date").distinct().collect())
    if not dates:
        return store.read(FACT), None
    months, since = sorted({month_key(d) for d in dates}), dates[0]
    store.note_arrivals(FACT, dates)
    if (known := first_dates(store)) is not None:
        held = known.withColumnRenamed("first_date", "_held")
        earlier = _first_dates(changes).join(held, "ticker", "left").where("_held IS NULL OR first_date < _held").drop("_held")
        store.append_plain(FIRST_DATES, earlier)
    current = store.read(FACT, from_month=months[0]).where(month_of("trade_date").isin(months))
    merged = upsert(current, changes) if update else current.unionByName(changes)
    return store.replace_months(FACT, merged), since


WARMUP_LOOKBACK_DAYS = 150


def of_tickers(rows: DataFrame, tickers: DataFrame) -> DataFrame:
    """The rows of some tickers. Their names, one row each, go to every task, so that the rows are filtered where they are read."""
    return rows.join(F.broadcast(tickers), "ticker", "left_semi")


def refresh_window(prices: DataFrame, since: dt.date, lookback_days: int = WARMUP_LOOKBACK_DAYS) -> DataFrame:
    """The :func:`warm_window` over the bars of a raw price table (latest load of each key).

    The date filter sits below the deduplication, so only a slice of the raw
    table is scanned, and whole histories only for tickers that need them.
    """
    def bars_from(start: dt.date | None, tickers: DataFrame | None) -> DataFrame:
        rows = prices if start is None else prices.where(F.col("trade_date") >= F.lit(start))
        return latest_bars(rows if tickers is None else of_tickers(rows, tickers))

    return warm_window(bars_from, since, (lookback_days, None))


def warm_window(bars_from: Callable[[dt.date | None, DataFrame | None], DataFrame], since: dt.date,
                lookbacks: tuple[int | None, ...], first_dates: DataFrame | None = None) -> DataFrame:
    """The bars that exact refreshes from ``since`` read: each ticker's bars from ``since`` on and its warm-up
    before it, one row per key. Checkpointed, so metrics and mart share one read.

    ``bars_from(start, tickers)`` gives the bars from a date on (None: all), of some tickers or (None) of all. The warm-up is
    looked for within the first of ``lookbacks``, in days. Only tickers for which that isn't far enough (long gaps, runs of
    NULL closes) are read again with the next one; the last must be None. A ticker whose first bar, by ``first_dates``
    (``ticker``, ``first_date``), lies within the days read has no more to find and isn't read again.
    """
    parts, short = [], None
    for days in lookbacks:
        start = None if days is None else since - dt.timedelta(days=days)
        recent = bars_from(start, short).select(*NARROW)
        if not parts:
            parts.append(recent.where(F.col("trade_date") >= F.lit(since)))
        warm, short = incremental.bounded_warmup(recent, since)
        parts.append(warm)
        if short.isEmpty():
            break
        if start is None:
            parts.append(incremental.full_warmup(of_tickers(recent, short), since))
        elif first_dates is not None:
            young = short.join(first_dates.where(F.col("first_date") >= F.lit(start)), "ticker", "left_semi").checkpoint(eager=True)
            parts.append(incremental.full_warmup(of_tickers(recent, young), since))
            short = short.join(young, "ticker", "left_anti").checkpoint(eager=True)
            if short.isEmpty():
                break
    return reduce(DataFrame.unionByName, parts).checkpoint(eager=True)


def fact_bars(fact: DataFrame, prices: DataFrame, corrected: list[dt.date]) -> DataFrame:
    """One bar for each key of ``fact``: its own row, or where that is in doubt, the one that the raw table's bars hold.

    In doubt are keys that the fact repeats, as it has no load time to choose by, and the dates of ``corrected``, whose
    later loads an insert-only fact lacks. Only the dates of such keys are read from the raw table.
    """
    one = fact.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"), F.first("close").alias("close"), F.first("volume").alias("volume"))
    doubt = (F.col("_n") > 1) | F.col("trade_date").isin(corrected)
    keys = one.where(doubt).select(*KEY).checkpoint(eager=True)
    dates = [row[0] for row in keys.select("trade_date").distinct().collect()]
    settled = latest_bars(prices.where(F.col("trade_date").isin(dates)).join(keys, KEY, "left_semi"))
    return one.where(~doubt).select(*NARROW).unionByName(settled.select(*NARROW))


def _replace_from(store: TableStore, name: str, rows: DataFrame, since: dt.date) -> DataFrame:
    kept = store.read(name, from_month=month_key(since)).where(F.col("trade_date") < F.lit(since))
    return store.replace_months(name, kept.unionByName(rows.select(*kept.columns)))


def refresh_metrics(store: TableStore, bars: DataFrame, since: dt.date) -> DataFrame:
    """Recompute stored metrics from ``since`` on, as a full rebuild over ``bars`` would."""
    return _replace_from(store, METRICS, incremental.metrics_since(bars, since), since)


def refresh_features(store: TableStore, bars: DataFrame, since: dt.date) -> DataFrame:
    """Recompute the stored mart from ``since`` on, as a full rebuild over ``bars`` would."""
    return _replace_from(store, MART, incremental.features_since(bars, since), since)


def refresh_derived(store: TableStore, prices: DataFrame, update: bool = False, parity: bool = False) -> DataFrame:
    """Refresh fact, then metrics and mart exactly from the earliest date that changed; returns the mart.

    ``prices`` is the whole raw table. By default every raw row is compared with the fact, and rows
    whose key it lacks are inserted. With ``update`` the dates that raw loads noted are brought to
    the latest loads, corrections included, and no other date is read. Metrics and mart follow corrections either way:
    their windows read the refreshed fact, and the raw table's bars where the fact repeats a key or lacks a correction.

    With ``parity`` calendar-day look-back slices run instead: 50 calendar days for metrics and 120 for the
    mart (with non-null statistics), keeping their partial-window and ``prev_close`` behaviour.
    """
    loaded = store.pending(FACT)
    if update:
        refresh_fact(store, latest_bars(prices.where(F.col("trade_date").isin(loaded.dates))), update=True, dates=loaded.dates)
        if loaded.dates:
            store.advance(FACT, loaded.upto)
    else:
        refresh_fact(store, prices)
    pending = {table: store.pending(table) for table in (METRICS, MART)}
    if parity:
        bars = models.fact_stock_daily(latest_bars(prices))  # the fact may repeat keys, the slices may not
        metrics_slice_refresh(store, bars, 50)
        mart = features_slice_refresh(store, bars, 120)
        for table, arrived in pending.items():
            store.advance(table, arrived.upto)
        return mart
    stale = {table: arrived for table, arrived in pending.items() if arrived.dates}
    if not stale:
        log.info("nothing arrived; metrics and mart left as they are")
        return store.read(MART)
    since = min(arrived.dates[0] for arrived in stale.values())
    corrected = [] if update else loaded.dates

    def bars_from(start: dt.date | None, tickers: DataFrame | None) -> DataFrame:
        fact = store.read(FACT, from_month=month_key(start) if start else None)
        return fact_bars(fact if tickers is None else of_tickers(fact, tickers), prices, corrected)

    window = warm_window(bars_from, since, (WARMUP_LOOKBACK_DAYS, 4 * WARMUP_LOOKBACK_DAYS, None), first_dates(store))
    for table, refresh in ((METRICS, refresh_metrics), (MART, refresh_features)):
        if table in stale:
            refresh(store, window, since)
            store.advance(table, stale[table].upto)
    return store.read(MART)


def raw_prices(spark: SparkSession, tables_dir: str, store: TableStore) -> DataFrame:
    """The store's raw price table, or the delivered one while the store has none."""
    return store.read("stock_prices") if store.exists("stock_prices") else inputs.stock_prices(spark, tables_dir)


def nightly_refresh(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Refresh the kept fact, metrics and mart tables from the raw table; builds them where there are none."""
    store = open_store(spark, store)
    prices = raw_prices(spark, tables_dir, store)
    return refresh_derived(store, prices) if store.exists(MART) else build_tables(store, prices)


def check_stored_mart(spark: SparkSession, tables_dir: str, as_of: str, store: TableStore | None = None) -> DataFrame:
    """The quality report on the kept mart, as of a date."""
    store = open_store(spark, store)
    mart = store.read(MART) if store.exists(MART) else build_tables(store, raw_prices(spark, tables_dir, store))
    return quality.quality_report(mart, loads.day(as_of))


def screen_stored_mart(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The breakout screener on the kept mart's latest date."""
    store = open_store(spark, store)
    mart = store.read(MART) if store.exists(MART) else build_tables(store, raw_prices(spark, tables_dir, store))
    return screens.daily_stock_screener(mart)


def backfill_and_refresh(spark: SparkSession, tables_dir: str, date: str = "2026-01-22",
                         run_ts: str = "2026-03-16 15:00:00", store: TableStore | None = None) -> DataFrame:
    """Backfill a missed session, then refresh fact (with updates), metrics and mart from it.

    The derived tables are built first where the store has none. Returns the refreshed
    mart, which equals a rebuild over the backfilled bars.
    """
    store = open_store(spark, store)
    loaded = raw_prices(spark, tables_dir, store)
    if not store.exists(MART):
        build_tables(store, loaded)
    prices, _ = loads.backfill_into_store(spark, tables_dir, store, loads.day(date), loads.utc(run_ts), base=loaded)
    return refresh_derived(store, prices, update=True)


def refresh_since_watermark(spark: SparkSession, tables_dir: str, now: str = "2026-03-17 22:30:00", date: str = "2026-01-22",
                            run_ts: str = "2026-03-16 15:00:00", store: TableStore | None = None) -> DataFrame:
    """Two loads, each followed by a refresh that takes only what was loaded since the one before; returns the mart.

    The first load is the daily one at ``now``, the second a backfill of ``date`` with an older ``run_ts``. What counts as new is when
    rows were written, as noted in the store, not their ``run_ts``. A refresh that failed is made up for by the next one.
    """
    store = open_store(spark, store)
    loaded = raw_prices(spark, tables_dir, store)
    if not store.exists(MART):
        build_tables(store, latest_by_days(loaded), by_month=True, unique=True)
    prices, _, _ = loads.load_session(spark, tables_dir, store, loads.utc(now), base=loaded)
    refresh_derived(store, prices, update=True)
    prices, _ = loads.backfill_into_store(spark, tables_dir, store, loads.day(date), loads.utc(run_ts), base=prices)
    return refresh_derived(store, prices, update=True)


def daily_close_run(spark: SparkSession, tables_dir: str, now: str = "2026-03-17 22:30:00",
                    store: TableStore | None = None) -> DataFrame:
    """One evening: load the completed session, refresh the derived tables, check the mart
    and return the breakout screener on it.

    The derived tables are built from the raw table first when the store has
    none. With no session or no usable rows nothing is loaded, but dates left stale by earlier
    loads are refreshed, and the mart is checked and screened. The quality report is written
    as ``quality_report`` and never stops the run.
    """
    store = open_store(spark, store)
    instant = loads.utc(now)
    loaded = raw_prices(spark, tables_dir, store)
    if not store.exists(MART):
        build_tables(store, loaded)
    prices, session, _ = loads.load_session(spark, tables_dir, store, instant, base=loaded)
    mart = refresh_derived(store, prices, update=True)
    report = store.write_plain("quality_report", quality.quality_report(mart, instant.date()))
    failing = [r["test_name"] for r in report.where(F.col("status") == "FAIL").collect()]
    if failing:
        log.warning("quality checks failing on %s: %s", session, ", ".join(failing))
    return screens.daily_stock_screener(store.read(MART))


def week_of_closes(spark: SparkSession, tables_dir: str, evenings: tuple[str, ...] = WEEK, date: str = "2026-01-22",
                   run_ts: str = "2026-03-16 15:00:00", store: TableStore | None = None) -> DataFrame:
    """Several evenings in a row on the kept tables, with a backfill of ``date`` after the first; returns what the screener showed each.

    Each evening is a :func:`daily_close_run` on the tables that the one before left. Its picks are written under its date in
    ``evening_picks`` and stay as they were shown, whatever is loaded later. Repeating an evening replaces its picks by the same ones.
    """
    store = open_store(spark, store)
    for n, now in enumerate(evenings):
        picks = daily_close_run(spark, tables_dir, now, store)
        evening = loads.utc(now).date()
        picks.withColumn("evening", F.lit(evening)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "evening").parquet(store.path("evening_picks"))
        if n == 0:
            loads.backfill_into_store(spark, tables_dir, store, loads.day(date), loads.utc(run_ts),
                                      base=raw_prices(spark, tables_dir, store))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in picks.schema)
    return spark.read.schema(f"evening date, {columns}").parquet(store.path("evening_picks")).select("evening", *picks.columns)


def _month_start(day_value: dt.date) -> dt.date:
    return day_value.replace(day=1)


def metrics_slice_refresh(store: TableStore, fact: DataFrame, lookback_days: int = 50) -> DataFrame:
    """Refresh stored metrics by calendar-day slice: recompute the last ``lookback_days``
    calendar days over the slice alone and upsert every slice row (see
    :func:`incremental.metrics_slice`). Only months from the slice's start are rewritten."""
    target = store.read(METRICS)
    latest = target.agg(F.max("trade_date")).first()[0]
    bound = latest - dt.timedelta(days=lookback_days) if latest else incremental.EMPTY_TABLE_BOUND
    new = incremental.metrics_slice(target, fact, lookback_days)
    return store.replace_months(METRICS, new.where(F.col("trade_date") >= F.lit(_month_start(bound))))


def features_slice_refresh(store: TableStore, fact: DataFrame, lookback_days: int = 120,
                           empty_bound: dt.date | None = incremental.EMPTY_TABLE_BOUND,
                           require_stats: bool = True) -> DataFrame:
    """Refresh the stored mart by calendar-day slice (see :func:`incremental.features_slice`):
    120 days with non-null statistics by default; 60 days, no statistics filter and no
    empty-table fallback give the lighter standalone variant. Only months from the slice's
    start are rewritten."""
    target = store.read(MART)
    latest = target.agg(F.max("trade_date")).first()[0]
    if latest is None and empty_bound is None:
        return target
    bound = latest - dt.timedelta(days=lookback_days) if latest else empty_bound
    new = incremental.features_slice(target, fact, lookback_days, empty_bound, require_stats)
    return store.replace_months(MART, new.where(F.col("trade_date") >= F.lit(_month_start(bound))))


def _since_after(store: TableStore, name: str, bars: DataFrame) -> dt.date | None:
    latest = store.read(name).agg(F.max("trade_date")).first()[0]
    if latest is not None:
        return latest + dt.timedelta(days=1)
    return bars.agg(F.min("trade_date")).first()[0]


def metrics_exact_refresh(store: TableStore, prices: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Recompute stored metrics from ``since`` (default: the day after the stored latest
    date), so the table equals a full rebuild over the bars of raw table ``prices``."""
    since = since or _since_after(store, METRICS, prices)
    if since is None:
        return store.read(METRICS)
    return refresh_metrics(store, refresh_window(prices, since), since)


def features_exact_refresh(store: TableStore, prices: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Recompute the stored mart from ``since`` (default: the day after the stored latest
    date), so new dates equal a full rebuild over the bars of raw table ``prices``."""
    since = since or _since_after(store, MART, prices)
    if since is None:
        return store.read(MART)
    return refresh_features(store, refresh_window(prices, since), since)
