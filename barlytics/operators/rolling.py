"""Rolling metrics over each ticker's bars: moving averages, volatility, drawdown, volume spikes."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.functions import bar_number, pct, ratio, return_rows, running, trailing, when_full
from barlytics.session import checkpoint_root


def _date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def moving_average_recent(bars: DataFrame, as_of: dt.date | str | Column, n: int = 7,
                          days: int = 30) -> DataFrame:
    """``n``-bar mean close over the bars of the last ``days`` calendar days.

    Bars before ``as_of - days`` are dropped first, so each ticker's first
    ``n - 1`` kept rows average a partial window.
    """
    recent = bars.where(F.col("trade_date") >= F.date_sub(_date(as_of), days))
    return recent.select(
        "ticker", "trade_date", "close",
        F.avg("close").over(trailing(n)).alias(f"moving_average_{n}_day"),
    )


def moving_average_strict(bars: DataFrame, n: int = 7) -> DataFrame:
    """``n``-bar mean close over all history, NULL until the ticker's ``n``-th bar."""
    return bars.select(
        "ticker", "trade_date", "close",
        when_full(n, bar_number(), F.avg("close").over(trailing(n))).alias(f"{n}day_moving_average"),
    )


def rolling_volatility(bars: DataFrame, n: int = 30) -> DataFrame:
    """Daily return and 100 x the sample deviation of up to ``n`` returns.

    Works on return rows; rows whose volatility is NULL (fewer than two
    returns) are dropped, so output starts at a ticker's third bar.
    """
    rows = return_rows(bars)
    vol = F.lit(100) * F.stddev_samp("daily_return").over(trailing(n))
    return (
        rows.select("ticker", "trade_date", "close", "daily_return", vol.alias("daily_volatility"))
        .where(F.col("daily_volatility").isNotNull())
    )


def rolling_volatility_strict(bars: DataFrame, n: int = 30) -> DataFrame:
    """As :func:`rolling_volatility`, NULL until a full window of ``n`` returns; NULL rows kept."""
    rows = return_rows(bars)
    vol = F.lit(100) * F.stddev_samp("daily_return").over(trailing(n))
    return rows.select(
        "ticker", "trade_date", "close", "daily_return",
        when_full(n, bar_number(), vol).alias("daily_volatility"),
    )


def drawdown(bars: DataFrame) -> DataFrame:
    """Running peak close and the percentage the close sits below it, per bar."""
    peak = F.max("close").over(running())
    return bars.select("ticker", "trade_date", "close", peak.alias("rolling_max")).withColumn(
        "drawdown", pct(F.col("close") - F.col("rolling_max"), F.col("rolling_max"))
    )


def volume_spikes(bars: DataFrame, n: int = 20, factor: float = 2) -> DataFrame:
    """Bars whose volume exceeds ``factor`` x the mean of up to ``n`` bars (current included)."""
    avg = F.avg("volume").over(trailing(n))
    return (
        bars.select("ticker", "trade_date", "volume", avg.alias(f"avg_volume_{n}"))
        .where(F.col("volume") > F.lit(factor) * F.col(f"avg_volume_{n}"))
        .withColumn("volume_spike_flag", F.lit(1))
    )


def volume_ratios(bars: DataFrame, n: int = 20) -> DataFrame:
    """From each ticker's ``n``-th bar on: the ``n``-bar mean volume and volume over it."""
    avg = when_full(n, bar_number(), F.avg("volume").over(trailing(n)))
    return (
        bars.select("ticker", "trade_date", "volume", avg.alias(f"avg_volume_{n}"),
                    bar_number().alias("_bar"))
        .where(F.col("_bar") >= n)
        .select("ticker", "trade_date", "volume", f"avg_volume_{n}",
                ratio(F.col("volume"), F.col(f"avg_volume_{n}")).alias("volume_spike_ratio"))
    )


def volume_spikes_strict(bars: DataFrame, n: int = 20, min_ratio: float = 1.85) -> DataFrame:
    """From the ``n``-th bar on, bars whose volume is above ``min_ratio`` x the ``n``-bar mean."""
    return volume_ratios(bars, n).where(F.col("volume_spike_ratio") > min_ratio)


PERCENTILE_COLUMNS = (("median", 0.5), ("p75", 0.75), ("p90", 0.9), ("p95", 0.95))


def _percentile_schema(names) -> T.StructType:
    return T.StructType([T.StructField(name, T.DoubleType()) for name in names])


def values_at_ranks(values: DataFrame, ranks: list[int], order: tuple[str, ...] = ("v",)) -> dict[int, float]:
    """The values of column ``v`` at the given 0-based ranks of the rows sorted by ``order``, which includes ``v``.

    Equal rows are counted first, so a value that many rows share is one row here. The distinct
    rows are range-sorted across the cluster and checkpointed, which fixes the partitions. A running count
    within each partition, on top of the count of earlier partitions, says which ranks a row stands for.
    """
    checkpoint_root(values.sparkSession)
    ordered = (
        values.groupBy(*order).agg(F.count("*").alias("n")).orderBy(*order)
        .withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    )
    # One row a partition, summed up in one task.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("part").agg(F.sum("n").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = ordered.withColumn("upto", F.sum("n").over(within)).join(starts, "part").select(
        "v", "n", (F.col("start") + F.col("upto")).alias("end"))
    wanted = F.array(*[F.lit(rank).cast("long") for rank in sorted(set(ranks))])
    hits = F.filter(wanted, lambda rank: (rank >= F.col("end") - F.col("n")) & (rank < F.col("end")))
    return {row["rank"]: row["v"] for row in ends.select("v", F.explode(hits).alias("rank")).collect()}


def exact_percentiles(values: DataFrame, column: str, percentiles=PERCENTILE_COLUMNS,
                      accuracy: int = 10000) -> DataFrame:
    """Exact continuous percentiles of ``column`` as one row, without sorting every value.

    For ``p`` the value sits at position ``p * (n - 1)`` of the sorted values,
    interpolated between its two neighbouring ranks. One aggregate pass gives
    ``n`` and ``percentile_approx`` brackets a little wider than its rank error
    around each target. A second pass counts the values below each bracket and
    keeps only the values inside it (a fraction of about ``4 / accuracy`` of the
    data per percentile), which alone are sorted to pick the exact ranks. If a
    target rank is not inside its bracket, the full sort is used instead, so the
    result is exact in every case. Unlike ``percentile()``, no task buffers all
    the values of the group.
    """
    spark = values.sparkSession
    checkpoint_root(spark)
    names = [name for name, _ in percentiles]
    # The values are read several times below; materialise them once.
    vals = (
        values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
        .checkpoint(eager=True)
    )
    eps = 2.0 / accuracy
    probs = [q for _, p in percentiles for q in (max(0.0, p - eps), min(1.0, p + eps))]
    first = vals.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", probs, accuracy).alias("q")).first()
    total = first["n"]
    if total == 0:
        return spark.createDataFrame([tuple(None for _ in names)], _percentile_schema(names))

    wanted = {}
    for name, p in percentiles:
        pos = p * (total - 1)
        wanted[name] = (math.floor(pos), math.ceil(pos), pos - math.floor(pos))
    brackets = list(zip(first["q"][0::2], first["q"][1::2]))
    stats = vals.agg(*[
        expr for i, (lo, hi) in enumerate(brackets) for expr in (
            F.count_if(F.col("v") < lo).alias(f"below_{i}"),
            F.count_if((F.col("v") >= lo) & (F.col("v") <= hi)).alias(f"inside_{i}"),
        )
    ]).first()
    covered = []
    for i, (name, _) in enumerate(percentiles):
        lo_rank, hi_rank, _ = wanted[name]
        below, inside = stats[f"below_{i}"], stats[f"inside_{i}"]
        if below <= lo_rank and hi_rank < below + inside:
            covered.append(i)
    found: dict[tuple[int, int], float] = {}
    if covered:
        # All brackets in one sort: rows ordered by (bracket, value), ranks offset per bracket.
        bands = None
        offsets, start = {}, 0
        for i in covered:
            lo, hi = brackets[i]
            band = vals.where((F.col("v") >= lo) & (F.col("v") <= hi)).withColumn("band", F.lit(i))
            bands = band if bands is None else bands.unionByName(band)
            offsets[i] = start - stats[f"below_{i}"]
            start += stats[f"inside_{i}"]
        ranks = {(i, r): offsets[i] + r for i in covered for r in wanted[percentiles[i][0]][:2]}
        picked = values_at_ranks(bands, list(ranks.values()), order=("band", "v"))
        found.update({key: picked[g] for key, g in ranks.items()})
    missing = [i for i in range(len(percentiles)) if i not in covered]
    if missing:
        ranks = [r for i in missing for r in wanted[percentiles[i][0]][:2]]
        picked = values_at_ranks(vals, ranks)
        for i in missing:
            lo_rank, hi_rank, _ = wanted[percentiles[i][0]]
            found[(i, lo_rank)], found[(i, hi_rank)] = picked[lo_rank], picked[hi_rank]
    result = []
    for i, (name, _) in enumerate(percentiles):
        lo_rank, hi_rank, frac = wanted[name]
        low, high = found[(i, lo_rank)], found[(i, hi_rank)]
        result.append(low + (high - low) * frac)
    return spark.createDataFrame([tuple(result)], _percentile_schema(names))


def volume_spike_percentiles(bars: DataFrame, n: int = 20,
                             percentiles=PERCENTILE_COLUMNS) -> DataFrame:
    """Exact percentiles of every non-null ``n``-bar volume ratio, before any threshold."""
    return exact_percentiles(volume_ratios(bars, n), "volume_spike_ratio", percentiles)


def volume_spike_percentiles_approx(bars: DataFrame, n: int = 20, percentiles=PERCENTILE_COLUMNS,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of the volume ratios with rank error at most ``1 / accuracy``.

    ``percentile_approx`` keeps a bounded sketch per task and merges sketches, so
    memory does not grow with the data. Every returned value is an input value.
    """
    ps = [p for _, p in percentiles]
    agg = volume_ratios(bars, n).agg(
        F.percentile_approx("volume_spike_ratio", ps, accuracy).alias("q")
    )
    return agg.select(*[F.col("q")[i].alias(name) for i, (name, _) in enumerate(percentiles)])
