"""The stream ingest gives the same table whatever the batching, and a restart adds nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd


from barlytics.sources.store import TableStore
from barlytics.streaming.ingest import QUARANTINE, stream_ingest

# Landing files made up for the test: overlapping keys, a correction, junk rows.
UTC = dt.timezone.utc


def _files():
    day1, day2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    def t(hour):
        return pd.Timestamp(dt.datetime(2026, 3, 3, hour, tzinfo=UTC))
    base = dict(requested_date=day1, open=1.0, high=2.0, low=0.5, volume=100.7)
    return [
        ("landing/eod/a.csv", t(1), [dict(base, ticker="aaa ", trade_date=day1, close=1.5),
                                     dict(base, ticker="BBB", trade_date=day1, close=2.5)]),
        ("landing/eod/b.csv", t(2), [dict(base, ticker="AAA", trade_date=day2, close=1.6),
                                     dict(base, ticker="ZZZ", trade_date=day2, close=9.9),
                                     dict(base, ticker=None, trade_date=day2, close=1.0)]),
        ("landing/resend/c.csv", t(3), [dict(base, ticker="AAA", trade_date=day1, close=1.55),
                                        dict(ticker="BBB", trade_date=day2, requested_date=day2, open=float("nan"),
                                             high=float("nan"), low=float("nan"), close=float("nan"),
                                             volume=float("nan"))]),
    ]


def _write_landing(folder: str, files) -> None:
    for name, landed, rows in files:
        frame = pd.DataFrame(rows)
        frame.insert(0, "landed_at", landed)
        frame.insert(0, "file_name", name)
        frame = frame[["file_name", "landed_at", "requested_date", "ticker", "trade_date", "open", "high", "low",
                       "close", "volume"]]
        path = os.path.join(folder, os.path.basename(name) + ".parquet")
        frame.to_parquet(path, index=False)
        os.utime(path, (landed.timestamp(), landed.timestamp()))


def _run(spark, files_now, files_later=(), per_trigger=None):
    root = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    store = TableStore(spark, os.path.join(root, "store"))
    initial = spark.createDataFrame(
        [("AAA", dt.date(2026, 2, 27), 1.0, 1.0, 1.0, 1.0, 10, dt.datetime(2026, 2, 27, 21))],
        "ticker string, trade_date date, open double, high double, low double, close double, volume bigint, run_ts timestamp",
    )
    store.write("stock_prices", initial)
    symbols = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")
    ckpt = os.path.join(root, "checkpoint")
    _write_landing(landing, files_now)
    stream_ingest(spark, landing, store, ckpt, symbols, per_trigger)
    if files_later:
        _write_landing(landing, files_later)
    result = stream_ingest(spark, landing, store, ckpt, symbols, per_trigger)
    return sorted(map(tuple, result.collect())), store


def test_batching_and_restarts_do_not_change_the_result(spark):
    files = _files()
    one_batch, store = _run(spark, files)
    one_per_batch, _ = _run(spark, files, per_trigger=1)
    split_run, _ = _run(spark, files[:1], files[1:], per_trigger=1)
    assert one_batch == one_per_batch == split_run
    by_key = {(r[0], r[1]): r for r in one_batch}
    assert len(one_batch) == 4
    assert by_key[("AAA", dt.date(2026, 3, 2))][5] == 1.55        # the later correction wins
    assert by_key[("AAA", dt.date(2026, 3, 2))][6] == 100         # volume truncated toward zero
    assert ("BBB", dt.date(2026, 3, 3)) not in by_key            # all fields missing: quarantined
    quarantined = spark.read.parquet(store.path(QUARANTINE)).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in quarantined} == {
        "unknown symbol": 1, "null symbol": 1, "all fields missing": 1}


def test_a_restart_without_new_files_adds_no_rows(spark):
    files = _files()
    first, _ = _run(spark, files, per_trigger=2)
    again, _ = _run(spark, files, (), per_trigger=2)
    assert first == again

