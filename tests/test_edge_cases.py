"""Hand-built inputs for warm-up boundaries, NULLs, zero divisors, ties and calendar edges.

Every bar, symbol and holiday here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlytics.operators import  models, ranking, rolling, streaks
from barlytics.operators.bars import latest_bars
from barlytics.operators.ingest import upsert
from tests.compare import assert_same_rows

BAR_SCHEMA = "ticker string, trade_date date, open double, high double, low double, close double, volume bigint"
DAY0 = dt.date(2024, 1, 1)


def weekdays(n: int, start: dt.date = DAY0) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def series(spark, ticker: str, closes, volumes=None):
    days = weekdays(len(closes))
    volumes = volumes or [1000 + i for i in range(len(closes))]
    rows = [(ticker, d, c, c, c, c, v) for d, c, v in zip(days, closes, volumes)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_returns_and_drawdown_on_three_closes(spark):
    bars = series(spark, "AAA", [100.0, 110.0, 99.0])
    metrics = models.stock_daily_metrics(bars).orderBy("trade_date").collect()
    assert [r.daily_return for r in metrics][0] is None
    assert metrics[1].daily_return == pytest.approx(0.1)
    assert metrics[2].daily_return == pytest.approx(-0.1)
    dd = rolling.drawdown(bars).orderBy("trade_date").collect()
    assert [r.drawdown for r in dd] == pytest.approx([0.0, 0.0, -10.0])


def test_zero_close_gives_null_return_without_error(spark):
    bars = series(spark, "ZZZ", [10.0, 0.0, 5.0])
    rows = models.stock_daily_metrics(bars).orderBy("trade_date").collect()
    assert rows[1].daily_return == pytest.approx(-1.0)
    assert rows[2].daily_return is None


def test_mart_starts_at_the_52nd_bar_and_rank_counts_short_tickers(spark):
    closes = [100.0 + i for i in range(60)]
    bars = (
        series(spark, "L51", closes[:51])
        .unionByName(series(spark, "L52", closes[:52]))
        .unionByName(series(spark, "SHORT", [10.0 * (1.1 ** i) for i in range(52)]).where(F.col("trade_date") > weekdays(22)[-1]))
    )
    mart = models.mart_stock_features(bars).collect()
    assert {r.ticker for r in mart} == {"L52"}
    assert len(mart) == 1
    # the short ticker is absent from the mart but outranks L52 on the shared date
    assert mart[0].momentum_rank == 2


def test_volume_rises_of_two_make_a_rising_day_but_no_streak(spark):
    bars = series(spark, "VOL", [1.0, 1.0, 1.0], volumes=[1, 2, 3])
    assert streaks.rising_volume_days(bars).count() == 1
    assert streaks.volume_up_streaks(bars).count() == 0


def test_tiny_fall_splits_a_down_run(spark):
    closes = [100.0, 99.0, 98.0, 97.0, 96.0, 95.0]
    split = closes[:3] + [closes[2] * (1 - 0.00004)] + [c * (1 - 0.00004) for c in closes[3:]]
    assert streaks.down_streaks(series(spark, "RUN", closes)).count() == 1
    assert streaks.down_streaks(series(spark, "RUN", split)).count() == 0


def test_latest_bars_keeps_the_latest_load_and_collapses_copies(spark):
    ts1, ts2 = dt.datetime(2026, 1, 2, 21), dt.datetime(2026, 1, 3, 21)
    d = dt.date(2026, 1, 2)
    rows = [("AAA", d, 1.0, 1.0, 1.0, 1.0, 5, ts1)] * 500 + [
        ("AAA", d, 1.0, 1.0, 1.0, 2.0, 5, ts2),
        ("AAA", d, 1.0, 1.0, 1.0, None, 5, ts2),
        ("AAA", d, 1.0, 1.0, 1.0, float("nan"), 5, ts2),
    ]
    df = spark.createDataFrame(rows, BAR_SCHEMA + ", run_ts timestamp").repartition(7)
    out = latest_bars(df).collect()
    assert len(out) == 1 and out[0].close == 2.0 and out[0].run_ts == ts2
    assert latest_bars(latest_bars(df)).collect() == out


def test_upsert_twice_adds_nothing(spark):
    target = series(spark, "AAA", [1.0, 2.0, 3.0])
    source = series(spark, "AAA", [9.0]).unionByName(series(spark, "BBB", [4.0]))
    once = upsert(target, source)
    twice = upsert(once, source)
    assert once.count() == 4
    assert sorted(once.collect()) == sorted(twice.collect())


def test_top_gainers_break_ties_by_ticker(spark):
    d = dt.date(2026, 1, 5)
    rows = [(t, d, 100.0, 110.0, 100.0, 110.0, 1) for t in ("DDD", "BBB", "CCC", "AAA")]
    out = ranking.top_daily_gainers(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("rank").collect()
    assert [r.ticker for r in out] == ["AAA", "BBB", "CCC"]


def test_month_with_14_and_15_returns_for_robust_volatility(spark):
    days = [d for d in weekdays(40, dt.date(2026, 2, 2))]
    feb = [d for d in days if d.month == 2]
    rows = []
    for ticker, count in (("FOURTEEN", 14), ("FIFTEEN", 15)):
        use = [dt.date(2026, 1, 30)] + feb[:count]
        for i, d in enumerate(use):
            rows.append((ticker, d, 1.0, 1.0, 1.0, 100.0 + (i % 3) * (5 if ticker == "FOURTEEN" else 1), 1))
    out = ranking.most_volatile_per_month_robust(spark.createDataFrame(rows, BAR_SCHEMA)).collect()
    feb_rows = [r for r in out if r.mo == 2]
    assert [r.ticker for r in feb_rows] == ["FIFTEEN"] and feb_rows[0].trading_days == 15


@pytest.mark.parametrize("values", [[3.0], [1.0, 2.0], [5.0, 1.0, 1.0, 2.0, 9.0, 4.0], list(range(1000))])
def test_exact_percentiles_match_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(5)
    got = rolling.exact_percentiles(df, "v").collect()[0]
    expected = np.percentile(np.array(values, dtype=float), [50, 75, 90, 95])
    assert [got.median, got.p75, got.p90, got.p95] == pytest.approx(list(expected))


def test_exact_percentiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert list(rolling.exact_percentiles(df, "v").collect()[0]) == [None] * 4


def test_distributed_row_number_matches_the_window_on_a_hot_group(spark):
    from barlytics.functions.ranking import row_number_within

    rng = random.Random(3)
    hot, cold = dt.date(2026, 3, 2), [dt.date(2026, 3, d) for d in range(3, 9)]
    rows = [(f"H{i:05d}", hot, rng.choice([None, round(rng.uniform(-1, 1), 2)])) for i in range(3000)]
    rows += [(f"C{i:03d}", rng.choice(cold), rng.uniform(-1, 1)) for i in range(600)]
    df = spark.createDataFrame(rows, "ticker string, trade_date date, r double").repartition(5)
    order = [F.col("r").desc_nulls_last(), F.col("ticker")]
    got = row_number_within(df, "trade_date", order, "rn", partitions=6)
    from pyspark.sql import Window
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("trade_date").orderBy(*order)))
    assert_same_rows(got.select("ticker", "trade_date", "r", "rn"), want.toPandas())


def test_mart_ranks_agree_between_strategies(spark):
    bars = series(spark, "AAA", [100.0 + i for i in range(60)]).unionByName(
        series(spark, "BBB", [100.0 - i * 0.5 for i in range(60)])).unionByName(
        series(spark, "CCC", [100.0 + (i % 5) for i in range(60)]))
    window = models.mart_stock_features(bars)
    distributed = models.mart_stock_features(bars, rank_strategy="distributed")
    assert_same_rows(distributed, window.toPandas())


def test_exact_percentiles_full_sort_fallback_matches_numpy(spark):
    values = [float(v % 17) for v in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    # an accuracy of 1 gives brackets that may miss the target ranks, exercising the full sort
    got = rolling.exact_percentiles(df, "v", accuracy=1).collect()[0]
    expected = np.percentile(np.array(values), [50, 75, 90, 95])
    assert [got.median, got.p75, got.p90, got.p95] == pytest.approx(list(expected))
