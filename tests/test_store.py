"""The table store rewrites only the months a job touches."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from barlytics.operators import models
from barlytics.operators.bars import latest_bars
from barlytics.plans import refresh
from barlytics.sources import inputs
from barlytics.sources.store import TableStore
from tests.compare import assert_same_rows
from tests.conftest import tables_dir


def month_files(store: TableStore, name: str) -> dict[str, set[str]]:
    out: dict[str, set[str]] = {}
    for path in glob.glob(os.path.join(store.path(name), "trade_month=*", "*.parquet")):
        out.setdefault(os.path.basename(os.path.dirname(path)), set()).add(os.path.basename(path))
    return out


def test_exact_refresh_rewrites_only_months_from_since(spark, tmp_path):
    prices = inputs.stock_prices(spark, tables_dir("sf0.001"))
    cutoff = dt.date(2026, 2, 11)
    store = TableStore(spark, str(tmp_path / "store"))
    store.write(refresh.MART, models.mart_stock_features(latest_bars(prices.where(F.col("trade_date") <= cutoff))))
    before = month_files(store, refresh.MART)
    mart = refresh.features_exact_refresh(store, prices)
    after = month_files(store, refresh.MART)
    untouched = [m for m in before if m < "trade_month=2026-02"]
    assert untouched and all(before[m] == after[m] for m in untouched)
    assert before["trade_month=2026-02"] != after["trade_month=2026-02"]
    assert "trade_month=2026-03" in after
    assert_same_rows(mart, models.mart_stock_features(latest_bars(prices)).toPandas())


def test_fact_update_writes_only_changed_months(spark, tmp_path):
    prices = inputs.stock_prices(spark, tables_dir("sf0.001"))
    bars = models.fact_stock_daily(latest_bars(prices))
    stale_day = dt.date(2026, 2, 20)
    stale = bars.withColumn("close", F.when(F.col("trade_date") == F.lit(stale_day), F.col("close") * 1.01)
                            .otherwise(F.col("close")))
    store = TableStore(spark, str(tmp_path / "store"))
    store.write(refresh.FACT, stale)
    before = month_files(store, refresh.FACT)
    fact, since = refresh.refresh_fact(store, bars, update=True)
    after = month_files(store, refresh.FACT)
    assert since == stale_day
    changed = {m for m in after if before.get(m) != after[m]}
    assert changed == {"trade_month=2026-02"}
    assert_same_rows(fact, bars.toPandas())
    _, again = refresh.refresh_fact(store, bars, update=True)
    assert again is None


def test_fact_update_stores_only_changed_rows_in_between(spark, tmp_path, monkeypatch):
    days = [dt.date(2026, 2, day) for day in range(2, 7)]
    rows = [(f"S{n}", day, 1.0, 2.0, 0.5, None if n == 3 else 1.5, 100) for n in range(8) for day in days]
    schema = "ticker string, trade_date date, open double, high double, low double, close double, volume bigint"
    held = spark.createDataFrame([*rows, rows[0]], schema)
    source = spark.createDataFrame([(*row[:6], 200) if row[:2] == ("S3", days[4]) else row for row in rows] + [("NEW", *rows[0][1:])], schema)
    store = TableStore(spark, str(tmp_path / "store"))
    store.write(refresh.FACT, held)
    stored, checkpoint = [], type(held).checkpoint

    def counted(self, eager=True):
        stored.append(self.count())
        return checkpoint(self, eager)

    monkeypatch.setattr(type(held), "checkpoint", counted)
    fact, since = refresh.refresh_fact(store, source, update=True)
    assert stored == [3]  # the key held twice, the changed volume and the new symbol
    assert since == days[0]
    assert_same_rows(fact, source.toPandas())


def test_a_write_computes_its_rows_once(spark, tmp_path):
    evaluated = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            evaluated.add(len(batch))
            yield batch

    prices = inputs.stock_prices(spark, tables_dir("sf0.001")).where(F.col("trade_date") >= "2026-01-01")
    store = TableStore(spark, str(tmp_path / "store"))
    written = store.write("stock_prices", prices.mapInPandas(count, prices.schema)).count()
    assert evaluated.value == written > 0
