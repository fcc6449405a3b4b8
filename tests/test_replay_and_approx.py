"""Queries without reference SQL: the trigger replay against a brute-force sequential
replay, and approximate percentiles against their rank-error promise."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
import tempfile

import numpy as np
import pandas as pd

from barlytics.operators import rolling
from barlytics.plans import loads, reports
from barlytics.sources.store import TableStore
from tests.conftest import tables_dir

FIELDS = ["open", "high", "low", "close", "volume"]


def _sessions(holidays: pd.DataFrame) -> set:
    closed = set(holidays.loc[holidays["session_kind"].str.strip().str.lower() == "closed", "holiday_date"])
    days = pd.date_range("2015-12-01", "2027-12-31", freq="D").date
    return {d for d in days if d.weekday() < 5 and d not in closed}


def _target(fired_at: pd.Timestamp, sessions: set):
    local = fired_at.tz_convert("America/New_York")
    today = local.date()
    if today in sessions and local.time() >= dt.time(16, 0):
        return today
    earlier = [today - dt.timedelta(days=k) for k in range(1, 8)]
    return next((d for d in earlier if d in sessions), None)


def brute_force_replay(folder: str):
    """Run the daily load once per trigger, one after another, on pandas frames."""
    def read(name):
        return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    prices, landing, triggers = read("stock_prices"), read("bar_landing"), read("ingest_triggers")
    symbols = set(read("watchlist")["tickers"].dropna().str.strip().str.upper()) - {""}
    sessions = _sessions(read("market_holidays"))
    landing = landing.assign(ticker=landing["ticker"].str.strip().str.upper())
    landing = landing[landing["ticker"].isin(symbols) & landing["trade_date"].notna()]
    landing = landing[~landing[FIELDS].isna().all(axis=1)]
    table = {}
    for row in prices.itertuples(index=False):
        table.setdefault((row.ticker, row.trade_date), []).append(tuple(row))
    report = {}
    for trig in triggers.sort_values(["fired_at", "trigger_id"]).itertuples(index=False):
        day = _target(trig.fired_at, sessions)
        if day is None:
            report[trig.trigger_id] = (None, 0)
            continue
        src = landing[(landing["landed_at"] <= trig.fired_at) & (landing["trade_date"] == day)]
        src = src.sort_values(["landed_at", "file_name", "close", "open", "high", "low", "volume"],
                              na_position="first", kind="mergesort").groupby("ticker", sort=False).head(1)
        for r in src.itertuples(index=False):
            vals = [None if pd.isna(getattr(r, f)) else getattr(r, f) for f in FIELDS]
            vals[4] = None if vals[4] is None else int(np.trunc(vals[4]))
            table[(r.ticker, r.trade_date)] = [(r.ticker, r.trade_date, *vals, trig.fired_at)]
        report[trig.trigger_id] = (day, len(src))
    return report, [row for rows in table.values() for row in rows]


def test_replay_equals_sequential_daily_loads(spark):
    folder = tables_dir("sf0.001")
    store = TableStore(spark, tempfile.mkdtemp(prefix="replay-", dir="/tmp"))
    got_report = {r.trigger_id: (r.target_session, r.bars_loaded)
                  for r in loads.replay_ingest_triggers(spark, folder, store=store).collect()}
    want_report, want_rows = brute_force_replay(folder)
    assert got_report == want_report
    got = store.read("stock_prices").toPandas()
    got["run_ts"] = pd.to_datetime(got["run_ts"]).dt.tz_localize("UTC")
    got_rows = [
        tuple(None if (isinstance(v, float) and np.isnan(v)) else v for v in row)
        for row in got.astype(object).where(got.notna(), None).itertuples(index=False)
    ]
    assert len(got_rows) == len(want_rows)
    assert Counter(_normalised(got_rows)) == Counter(_normalised(want_rows))


def _normalised(rows):
    return [(t, d, *[None if v is None or pd.isna(v) else round(float(v), 9) for v in vals], pd.Timestamp(ts))
            for t, d, *vals, ts in rows]


def test_approximate_percentiles_keep_their_rank_error(spark):
    folder = tables_dir("sf0.01")
    ratios = rolling.volume_ratios(reports.bars(spark, folder)).select("volume_spike_ratio").toPandas()
    values = np.sort(ratios["volume_spike_ratio"].dropna().to_numpy())
    got = reports.volume_spike_percentiles_approx(spark, folder).collect()[0]
    previous = -np.inf
    for name, p in rolling.PERCENTILE_COLUMNS:
        v = got[name]
        assert v in set(values)
        share = np.searchsorted(values, v, side="right") / len(values)
        assert abs(share - p) <= 0.01
        assert v >= previous
        previous = v
