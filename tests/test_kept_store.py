"""Jobs on a store that is kept between runs: late rows, failed runs, backfills and replaced tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlytics.operators import ingest, models
from barlytics.operators.bars import latest_bars
from barlytics.plans import loads, refresh
from barlytics.sources.store import TableStore
from tests.compare import assert_same_rows

SCHEMA = ("ticker string, trade_date date, open double, high double, low double, close double, volume bigint, "
          "run_ts timestamp")
DAYS = [d for d in (dt.date(2025, 10, 1) + dt.timedelta(days=i) for i in range(130)) if d.weekday() < 5]
EARLY, LATE = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 20)


def bars(spark, days, run_ts, factor=1.0, tickers=("AAA", "BBB")):
    rows = [(t, d, *[factor * (10.0 + (i * 7 + len(t) + k) % 13)] * 4, 100 + i, run_ts)
            for k, t in enumerate(tickers) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, SCHEMA)


def assert_mart_is_rebuilt(store, prices):
    assert_same_rows(store.read(refresh.MART), models.mart_stock_features(latest_bars(prices)).toPandas())
    assert_same_rows(store.read(refresh.METRICS), models.stock_daily_metrics(latest_bars(prices)).toPandas())


def test_rows_that_arrive_late_with_an_older_run_ts_are_taken(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = bars(spark, DAYS[:70], LATE)
    refresh.build_tables(store, first)
    prices = first.unionByName(bars(spark, DAYS[70:], EARLY))
    refresh.refresh_derived(store, prices)
    assert store.read(refresh.FACT).count() == 2 * len(DAYS)
    assert_mart_is_rebuilt(store, prices)


@pytest.mark.parametrize("broken", [refresh.FACT, refresh.METRICS, refresh.MART])
def test_a_failed_refresh_is_completed_by_the_next(spark, tmp_path, monkeypatch, broken):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("stock_prices", bars(spark, DAYS[:80], EARLY))
    refresh.build_tables(store, store.read("stock_prices"))
    source = bars(spark, DAYS[75:], LATE, 1.5)
    loads.upsert_into_store(store, "stock_prices", source)
    write = TableStore.replace_months

    def fail_after(self, name, df):
        written = write(self, name, df)
        if name == broken:
            raise RuntimeError("the run was lost")
        return written

    monkeypatch.setattr(TableStore, "replace_months", fail_after)
    with pytest.raises(RuntimeError):
        refresh.refresh_derived(store, store.read("stock_prices"), update=True)
    monkeypatch.undo()
    refresh.refresh_derived(store, store.read("stock_prices"), update=True)
    assert_mart_is_rebuilt(store, store.read("stock_prices"))
    assert not any(store.stale_dates(t) for t in (refresh.FACT, refresh.METRICS, refresh.MART))


def test_an_earlier_correction_reaches_the_next_refresh(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("stock_prices", bars(spark, DAYS, EARLY))
    refresh.build_tables(store, store.read("stock_prices"))
    loads.upsert_into_store(store, "stock_prices", bars(spark, DAYS[60:61], LATE, 2.0))
    loads.upsert_into_store(store, "stock_prices", bars(spark, DAYS[-1:], LATE, 1.1))
    refresh.refresh_derived(store, store.read("stock_prices"), update=True)
    assert_mart_is_rebuilt(store, store.read("stock_prices"))


def test_a_full_write_leaves_no_old_months(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"
    refresh.build_tables(store, bars(spark, DAYS, EARLY))
    refresh.build_tables(store, bars(spark, DAYS[:60], EARLY))
    for table in (refresh.FACT, refresh.METRICS, refresh.MART):
        assert store.read(table).agg(F.max("trade_date")).first()[0] == DAYS[59]


def test_parity_refresh_keeps_one_row_per_key(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = bars(spark, DAYS[:70], EARLY)
    refresh.build_tables(store, first)
    prices = first.unionByName(bars(spark, DAYS[70:], EARLY)).unionByName(bars(spark, DAYS[70:], LATE))
    refresh.refresh_derived(store, prices, parity=True)
    for table in (refresh.METRICS, refresh.MART):
        rows = store.read(table)
        assert rows.count() == rows.select("ticker", "trade_date").distinct().count()


def test_symbols_of_an_empty_download_are_empty_not_absent(spark):
    bar = "struct<open: double, high: double, low: double, close: double, volume: double>"
    wide = spark.createDataFrame([], f"trade_date date, aaa {bar}")
    watchlist = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")
    assert {tuple(r) for r in ingest.skipped_tickers(watchlist, wide).collect()} == {("AAA", "empty"), ("BBB", "absent")}


def test_new_listings_and_earlier_bars_move_the_first_dates(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("stock_prices", bars(spark, DAYS[20:80], EARLY))
    refresh.build_tables(store, store.read("stock_prices"))
    for source in (bars(spark, DAYS[80:82], LATE, tickers=("AAA", "NEWCO")), bars(spark, DAYS[5:7], LATE, tickers=("BBB",))):
        loads.upsert_into_store(store, "stock_prices", source)
        refresh.refresh_derived(store, store.read("stock_prices"), update=True)
        assert_mart_is_rebuilt(store, store.read("stock_prices"))
    assert {tuple(r) for r in refresh.first_dates(store).collect()} == {("AAA", DAYS[20]), ("BBB", DAYS[5]), ("NEWCO", DAYS[80])}


def test_only_tickers_with_older_bars_are_read_again(spark):
    since = DAYS[-3]
    every = bars(spark, DAYS, EARLY, tickers=("OLD",))
    young = bars(spark, DAYS[-20:], EARLY, tickers=("NEW",))
    gapped = bars(spark, DAYS[:60] + DAYS[-5:], EARLY, tickers=("GAP",))

    def starts_read(prices):
        starts = []

        def bars_from(start, tickers):
            starts.append(start)
            rows = prices if start is None else prices.where(F.col("trade_date") >= F.lit(start))
            return rows if tickers is None else rows.join(tickers, "ticker", "left_semi")

        first = prices.groupBy("ticker").agg(F.min("trade_date").alias("first_date"))
        window = refresh.warm_window(bars_from, since, (100, 130, None), first)
        for build in (models.mart_stock_features, models.stock_daily_metrics):
            recent = F.col("trade_date") >= F.lit(since)
            assert_same_rows(build(window).where(recent), build(prices).where(recent).toPandas())
        return [start and (since - start).days for start in starts]

    assert starts_read(every.unionByName(young)) == [100]
    assert starts_read(every.unionByName(young).unionByName(gapped)) == [100, 130]


def test_a_build_reads_each_raw_row_once_for_the_fact_and_once_for_the_tables_after_it(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def counted(close):
        reads.add(1)
        return close

    prices = bars(spark, DAYS, EARLY)
    store = TableStore(spark, str(tmp_path))
    refresh.build_tables(store, prices.withColumn("close", F.udf(counted, "double")("close")))
    assert reads.value == 2 * prices.count()


def test_missing_dates_are_those_with_a_key_that_the_fact_lacks(spark):
    rows = lambda *keys: spark.createDataFrame([(t, dt.date.fromisoformat(d)) for t, d in keys], "ticker string, trade_date date")
    source = rows(("A", "2026-01-31"), ("A", "2026-02-01"), ("A", "2026-02-01"), ("B", "2026-02-01"), ("B", "2026-03-31"), ("C", "2025-12-01"))
    fact = rows(("A", "2026-01-31"), ("A", "2026-01-31"), ("A", "2026-02-01"), ("B", "2026-02-02"), ("B", "2026-03-30"))
    assert refresh.missing_dates(source, fact) == [dt.date(2025, 12, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 31)]
    assert refresh.missing_dates(fact, fact) == []
    assert refresh.missing_dates(source, fact.limit(0)) == [
        dt.date(2025, 12, 1), dt.date(2026, 1, 31), dt.date(2026, 2, 1), dt.date(2026, 3, 31)]
