"""Repairs, versions, checked marts and runs over several loads, on small histories made up for the tests."""

from __future__ import annotations

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from barlytics.operators import ingest
from barlytics.operators.bars import bar_versions, known_at, latest_bars
from barlytics.plans import load_sql, refresh, report_sql
from barlytics.sources.store import TableStore
from tests.compare import assert_same_rows
from tests.conftest import duck

PRICES = "ticker string, trade_date date, open double, high double, low double, close double, volume bigint, run_ts timestamp"
DAY = dt.date(2026, 3, 2)


def at(hour: int, day: int = 2) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour)


def bar(close, run_ts, volume=100, day=DAY, ticker="AAA", **prices):
    base = {"open": 10.0, "high": 12.0, "low": 9.0} | prices
    return (ticker, day, base["open"], base["high"], base["low"], close, volume, run_ts)


def loaded_in_turn(con: duckdb.DuckDBPyConnection, *loads: str) -> duckdb.DuckDBPyConnection:
    """The connection with ``stock_prices`` replaced by what each load makes of it, one after the other."""
    for n, sql in enumerate(loads):
        con.execute(f"CREATE TABLE load_{n} AS {sql}")
        con.execute(f"CREATE OR REPLACE VIEW stock_prices AS SELECT * FROM load_{n}")
    return con


def test_refreshes_after_two_loads_equal_a_rebuild_and_then_write_nothing(spark, sf0001, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"))
    mart = refresh.refresh_since_watermark(spark, sf0001, store=store)
    con = loaded_in_turn(duck(sf0001), load_sql.DAILY_INGEST_SQL, load_sql.BACKFILL_DATE_SQL)
    assert_same_rows(mart, con.execute(report_sql.BUILD_MART_FEATURES_SQL).df())
    monkeypatch.setattr(TableStore, "replace_months", None)
    assert refresh.refresh_derived(store, store.read("stock_prices"), update=True).count() == mart.count()


def test_each_evening_shows_its_own_picks(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    evenings = refresh.WEEK[:2]
    shown = refresh.week_of_closes(spark, sf0001, evenings, store=store)
    first = load_sql.DAILY_INGEST_SQL.replace("2026-03-17 22:30", "2026-03-16 22:30")
    expected = []
    for evening, loads in (("2026-03-16", [first]), ("2026-03-17", [first, load_sql.BACKFILL_DATE_SQL, load_sql.DAILY_INGEST_SQL])):
        picks = loaded_in_turn(duck(sf0001), *loads).execute(report_sql.DAILY_STOCK_SCREENER_SQL).fetchall()
        expected += [(dt.date.fromisoformat(evening), *row[:2]) for row in picks]
    seen = lambda rows: sorted((r[0], r[1], r[2]) for r in rows.collect())
    assert seen(shown) == sorted(expected)
    before = shown.collect()
    refresh.daily_close_run(spark, sf0001, evenings[-1], store)
    assert sorted(refresh.week_of_closes(spark, sf0001, evenings[-1:], store=store).collect()) == sorted(before)


def test_versions_give_the_bars_known_at_any_instant(spark):
    nan = float("nan")
    rows = [
        bar(10.0, at(1)), bar(10.0, at(2)), bar(11.0, at(3)), bar(10.0, at(4)), bar(10.5, at(4)),  # back to an old value, and a tie
        bar(None, at(2), ticker="BBB"), bar(None, at(5), ticker="BBB"), bar(nan, at(6), ticker="BBB"), bar(nan, at(7), ticker="BBB"),
    ]
    prices = spark.createDataFrame(rows[::-1], PRICES)
    versions = bar_versions(prices)
    periods = [(r.ticker, str(r.close), r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in versions.orderBy("ticker", "valid_from").collect()]
    assert periods == [("AAA", "10.0", 1, 3), ("AAA", "11.0", 3, 4), ("AAA", "10.5", 4, None), ("BBB", "None", 2, 6), ("BBB", "nan", 6, None)]
    for hour in range(9):
        instant = F.lit(at(hour))
        expected = latest_bars(prices.where(F.col("run_ts") <= instant)).drop("run_ts").toPandas()
        assert_same_rows(known_at(versions, instant), expected)


def test_landed_and_stored_bars_that_disagree(spark):
    landing = spark.createDataFrame(
        [("f1", at(1), DAY, " aaa", DAY, 1.0, 1.0, 1.0, 1.0, 5.9), ("f1", at(1), DAY, "BBB", DAY, 1.0, 1.0, float("nan"), 2.0, 5.0),
         ("f1", at(1), DAY, "CCC", DAY, 1.0, 1.0, 1.0, 3.0, 5.0)],
        "file_name string, landed_at timestamp, requested_date date, ticker string, trade_date date, open double, high double, low double, close double, volume double")
    stored = spark.createDataFrame(
        [("AAA", DAY, 1.0, 1.0, 1.0, 1.0, 5, at(0)), ("BBB", DAY, 1.0, 1.5, None, 2.5, 5, at(0)), ("DDD", DAY, 1.0, 1.0, 1.0, 4.0, 5, at(0)),
         ("ZZZ", DAY, 1.0, 1.0, 1.0, 4.0, 5, at(0)), ("DDD", DAY + dt.timedelta(days=1), 1.0, 1.0, 1.0, 4.0, 5, at(0))], PRICES)
    symbols = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",), ("DDD",)], "ticker string")
    found = {r["ticker"]: tuple(r)[2:] for r in ingest.reconcile(landing, stored, symbols).collect()}
    assert found == {"BBB": ("differs", "high,close", 2.0, 2.5, "f1"), "CCC": ("not loaded", None, 3.0, None, "f1"),
                     "DDD": ("not landed", None, None, 4.0, None)}
