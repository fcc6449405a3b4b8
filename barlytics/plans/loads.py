"""Loading jobs: watchlist, calendar, vendor files, daily ingest, backfill and replays.

Times are UTC instants; dates are exchange session dates.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.functions import KEY, pick_one
from barlytics.operators import calendar, ingest
from barlytics.operators.bars import latest_bars
from barlytics.plans.build import open_store
from barlytics.sources import inputs
from barlytics.sources.store import TableStore, month_key, month_of

log = logging.getLogger(__name__)


def utc(value: dt.datetime | str) -> dt.datetime:
    """A UTC instant from an aware datetime or an ISO string read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def day(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised watchlist symbols."""
    return ingest.read_watchlist(spark, inputs.table_path(tables_dir, "watchlist"))


def read_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlist(spark, tables_dir)


def trading_sessions(spark: SparkSession, tables_dir: str, start: str = "2016-01-01",
                     end: str = "2026-12-31") -> DataFrame:
    return calendar.trading_sessions(spark, inputs.market_holidays(spark, tables_dir), start, end)


def last_completed_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.last_completed_session(
        inputs.ingest_triggers(spark, tables_dir), inputs.market_holidays(spark, tables_dir)
    )


def missed_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.missed_sessions(inputs.stock_prices(spark, tables_dir), inputs.market_holidays(spark, tables_dir))


def non_session_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.non_session_bars(inputs.stock_prices(spark, tables_dir), inputs.market_holidays(spark, tables_dir))


def read_vendor_bars(spark: SparkSession, tables_dir: str, start: str = "2026-02-09",
                     end: str = "2026-03-21") -> DataFrame:
    return ingest.read_vendor_bars(inputs.bar_landing(spark, tables_dir), watchlist(spark, tables_dir), start, end)


def unpivot_vendor_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.unpivot_vendor_frame(inputs.vendor_wide(spark, tables_dir), watchlist(spark, tables_dir))


def clean_bars(spark: SparkSession, tables_dir: str, run_ts: str = "2026-03-20 21:30:00") -> DataFrame:
    """The latest usable bar per watchlist symbol of the wide vendor frame."""
    rows = ingest.unpivot_vendor_frame(inputs.vendor_wide(spark, tables_dir), watchlist(spark, tables_dir))
    return ingest.clean_bars(rows, F.lit(utc(run_ts)))


def skipped_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.skipped_tickers(watchlist(spark, tables_dir), inputs.vendor_wide(spark, tables_dir))


def dedup_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.dedup_bars(inputs.bar_landing(spark, tables_dir))


def upsert_into_store(store: TableStore, name: str, source: DataFrame,
                      base: DataFrame | None = None) -> DataFrame:
    """Upsert ``source`` (one row per key) into table ``name`` and return the stored table.

    When the store holds the table, only the months the source touches are read
    and rewritten. Otherwise ``base`` (the table's current contents, from
    wherever they live) is upserted and written whole. Before the raw price table is
    written, the dates of ``source`` are noted as arrivals for the tables built on it.
    """
    source = source.checkpoint(eager=True)
    dates = [r[0] for r in source.select("trade_date").distinct().collect()]
    if name == "stock_prices":
        store.note_arrivals(name, dates)
    if store.exists(name):
        months = sorted({month_key(d) for d in dates})
        if not months:
            return store.read(name)
        current = store.read(name, from_month=min(months))
        current = current.where(month_of("trade_date").isin(months))
        return store.replace_months(name, ingest.upsert(current, source))
    return store.write(name, ingest.upsert(base, source))


def resend_corrections(landing: DataFrame) -> DataFrame:
    """Corrections from resend files, as price rows stamped with their landing time."""
    first = ingest.dedup_bars(landing).where(F.col("file_name").startswith("landing/resend/"))
    return ingest.to_price_rows(first, F.col("landed_at"))


def upsert_prices(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge the resend corrections into the raw price table and write its new state."""
    store = open_store(spark, store)
    source = resend_corrections(inputs.bar_landing(spark, tables_dir))
    return upsert_into_store(store, "stock_prices", source, base=inputs.stock_prices(spark, tables_dir))


def target_session(spark: SparkSession, holidays: DataFrame, now: dt.datetime) -> dt.date | None:
    """The last completed session at instant ``now`` (NULL when none in the last 7 days)."""
    trigger = spark.createDataFrame([(0, now)], "trigger_id long, fired_at timestamp")
    return calendar.last_completed_session(trigger, holidays).first()["target_session"]


def daily_source(landing: DataFrame, symbols: DataFrame, session: dt.date, now: dt.datetime) -> DataFrame:
    """The bars a load at ``now`` takes for ``session``: usable rows landed by then, the
    first landed per symbol, typed and stamped with ``now``."""
    rows = ingest.landing_rows(landing).where(
        (F.col("landed_at") <= F.lit(now)) & (F.col("trade_date") == F.lit(session)) & ~ingest.all_missing()
    ).join(symbols, "ticker", "left_semi")
    return ingest.to_price_rows(ingest.first_landed(rows), F.lit(now))


def skipped_in_load(symbols: DataFrame, source: DataFrame) -> DataFrame:
    """Watchlist symbols that a load found no usable bar for."""
    return symbols.join(source.select("ticker"), "ticker", "left_anti").withColumn("reason", F.lit("no usable bar"))


def load_session(spark: SparkSession, tables_dir: str, store: TableStore, now: dt.datetime,
                 base: DataFrame | None = None) -> tuple[DataFrame, dt.date | None, DataFrame | None]:
    """Run the daily load at ``now``; return the raw table, the loaded session and the rows loaded.

    No session, or no usable rows, leaves the table unwritten and returns it as it is.
    """
    base = base if base is not None else inputs.stock_prices(spark, tables_dir)
    current = store.read("stock_prices") if store.exists("stock_prices") else base
    session = target_session(spark, inputs.market_holidays(spark, tables_dir), now)
    if session is None:
        log.info("no completed session within 7 days of %s; nothing loaded", now)
        return current, None, None
    symbols = watchlist(spark, tables_dir)
    source = daily_source(inputs.bar_landing(spark, tables_dir), symbols, session, now).checkpoint(eager=True)
    skipped = skipped_in_load(symbols, source)
    store.write_plain("ingest_skipped", skipped.withColumn("session", F.lit(session)))
    if source.isEmpty():
        log.info("no usable bars for session %s; nothing loaded", session)
        return current, session, None
    return upsert_into_store(store, "stock_prices", source, base=base), session, source


def daily_ingest(spark: SparkSession, tables_dir: str, now: str = "2026-03-17 22:30:00",
                 store: TableStore | None = None) -> DataFrame:
    """The daily load: target the last completed session, take its first-landed usable bars
    for the watchlist, upsert them into the raw table and return the table."""
    store = open_store(spark, store)
    prices, _, _ = load_session(spark, tables_dir, store, utc(now))
    return prices


def backfill_source(landing: DataFrame, symbols: DataFrame, date: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Bars a backfill of ``date`` loads: per symbol the usable row requested for that date
    with the latest vendor date (then latest landing), re-dated to ``date``."""
    rows = ingest.landing_rows(landing).where(
        (F.col("requested_date") == F.lit(date)) & ~ingest.all_missing()
    ).join(symbols, "ticker", "left_semi")
    newest_first = [
        -F.datediff(F.col("trade_date"), F.lit(dt.date(1970, 1, 1))),
        -F.unix_micros(F.col("landed_at")),
        F.col("file_name"),
        *[ingest.nan_to_null(c) for c in ("close", "open", "high", "low", "volume")],
    ]
    best = pick_one(rows, ["ticker"], newest_first, largest=False)
    return ingest.to_price_rows(best.withColumn("trade_date", F.lit(date)), F.lit(run_ts))


def backfill_date(spark: SparkSession, tables_dir: str, date: str = "2026-01-22",
                  run_ts: str = "2026-03-16 15:00:00", store: TableStore | None = None) -> DataFrame:
    """Load one missed date from the files requested for it, stamping that date on every bar."""
    store = open_store(spark, store)
    prices, _ = backfill_into_store(spark, tables_dir, store, day(date), utc(run_ts))
    return prices


def backfill_into_store(spark: SparkSession, tables_dir: str, store: TableStore, date: dt.date,
                        run_ts: dt.datetime, base: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Backfill ``date`` into the stored raw table; returns the table and the loaded rows."""
    base = base if base is not None else inputs.stock_prices(spark, tables_dir)
    source = backfill_source(inputs.bar_landing(spark, tables_dir), watchlist(spark, tables_dir), date, run_ts)
    source = source.checkpoint(eager=True)
    if source.isEmpty():
        return (store.read("stock_prices") if store.exists("stock_prices") else base), None
    return upsert_into_store(store, "stock_prices", source, base=base), source


def replay_ingest_triggers(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replay the daily load at every recorded trigger instant, in trigger order.

    Each trigger loads, for its target session, the first-landed usable bar per
    watchlist symbol among the files landed by its instant. The first-landed bar
    of a (session, symbol) never changes once it has landed, so the replay is set
    based and never pairs triggers with bars:

    * the final raw table takes each bar stamped with the last trigger of its
      session, when that trigger fired after the bar landed (one trigger per
      session joins the bars);
    * a trigger's count of bars loaded is a running sum, per session, of bars
      landed per landing instant, read at the trigger's instant.

    Writes the final raw table and returns one row per trigger with its target
    session and the number of bars it loaded.
    """
    store = open_store(spark, store)
    triggers = inputs.ingest_triggers(spark, tables_dir)
    targets = calendar.last_completed_session(triggers, inputs.market_holidays(spark, tables_dir))
    usable = ingest.landing_rows(inputs.bar_landing(spark, tables_dir)).where(~ingest.all_missing())
    usable = usable.join(watchlist(spark, tables_dir), "ticker", "left_semi")
    first = ingest.first_landed(usable)

    last_trigger = pick_one(
        targets.where(F.col("target_session").isNotNull()), ["target_session"],
        [F.col("fired_at"), F.col("trigger_id")], largest=True,
    )
    loaded = first.join(last_trigger, F.col("trade_date") == F.col("target_session")).where(
        F.col("landed_at") <= F.col("fired_at")
    )
    upsert_into_store(store, "stock_prices", ingest.to_price_rows(loaded, F.col("fired_at")),
                      base=inputs.stock_prices(spark, tables_dir))

    # Landings first at equal instants: a bar landed exactly when a trigger fired is loaded by it.
    landings = first.groupBy(F.col("trade_date").alias("session"), F.col("landed_at").alias("at")).agg(
        F.count(F.lit(1)).alias("bars")
    ).select("session", "at", "bars", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("trigger_id"))
    starts = targets.where(F.col("target_session").isNotNull()).select(
        F.col("target_session").alias("session"), F.col("fired_at").alias("at"),
        F.lit(0).cast("long").alias("bars"), F.lit(1).alias("kind"), "trigger_id",
    )
    running = Window.partitionBy("session").orderBy("at", "kind", "trigger_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = (
        landings.unionByName(starts)
        .withColumn("bars_loaded", F.sum("bars").over(running))
        .where(F.col("kind") == 1)
        .select("trigger_id", "bars_loaded")
    )
    return (
        targets.join(triggers.select("trigger_id", "trigger_kind"), "trigger_id")
        .join(counted, "trigger_id", "left")
        .select("trigger_id", "fired_at", "trigger_kind", "target_session",
                F.coalesce("bars_loaded", F.lit(0)).cast("bigint").alias("bars_loaded"))
    )


def session_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: sessions covered, missed, bars on non-session days and repeated loads."""
    prices = inputs.stock_prices(spark, tables_dir)
    return calendar.session_coverage(prices, latest_bars(prices), inputs.market_holidays(spark, tables_dir))


def ticker_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, the runs of sessions missing between consecutive bars: what to backfill."""
    prices = inputs.stock_prices(spark, tables_dir)
    return calendar.ticker_gaps(latest_bars(prices), inputs.market_holidays(spark, tables_dir))


def reconcile_vendor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar that is missing on one side or differs between the landed files and the raw price table."""
    return ingest.reconcile(inputs.bar_landing(spark, tables_dir), latest_bars(inputs.stock_prices(spark, tables_dir)),
                            watchlist(spark, tables_dir))
