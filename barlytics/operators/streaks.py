"""Streaks: runs of consecutive bars with the same direction, found with gaps and islands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions import by_ticker, pct, ratio, return_rows, round2, running, runs


def _direction(change) -> F.Column:
    return F.when(change < 0, "DOWN").when(change > 0, "UP").otherwise("FLAT")


def down_streaks(bars: DataFrame, min_length: int = 5) -> DataFrame:
    """Runs of at least ``min_length`` falling closes.

    The direction comes from the percentage change rounded to two decimals, so a
    fall under 0.005% counts as flat and ends a run.
    """
    rows = return_rows(bars).withColumn(
        "direction", _direction(round2(pct(F.col("close") - F.col("prev_close"), F.col("prev_close"))))
    )
    return runs(rows, F.col("direction") == "DOWN", min_length)


def big_move_streaks(bars: DataFrame, threshold: float = 0.02, min_length: int = 4) -> DataFrame:
    """Every run of at least ``min_length`` bars whose absolute return exceeds ``threshold``."""
    rows = return_rows(bars).withColumn(
        "big", F.coalesce(F.abs(F.col("daily_return")) > threshold, F.lit(False))
    )
    return runs(rows, F.col("big"), min_length)


def volume_up_streaks(bars: DataFrame, min_length: int = 3) -> DataFrame:
    """Runs of at least ``min_length`` volume increases; ``start_date`` is the first increase.

    A change from zero volume has no ratio and counts as flat.
    """
    rows = (
        bars.select("ticker", "trade_date", "volume", F.lag("volume").over(by_ticker()).alias("prev_volume"))
        .where(F.col("prev_volume").isNotNull())
    )
    change = ratio(F.col("volume") - F.col("prev_volume"), F.col("prev_volume"))
    rows = rows.withColumn("direction", _direction(change))
    return runs(rows, F.col("direction") == "UP", min_length)


def rising_volume_days(bars: DataFrame, bars_in_row: int = 3) -> DataFrame:
    """Bars that end ``bars_in_row`` strictly rising volumes (``bars_in_row - 1`` increases)."""
    w = by_ticker()
    lags = [F.lag("volume", i).over(w).alias(f"prev_volume_{i}") for i in range(1, bars_in_row)]
    out = bars.select(*bars.columns, *lags)
    names = ["volume"] + [f"prev_volume_{i}" for i in range(1, bars_in_row)]
    for newer, older in zip(names, names[1:]):
        out = out.where(F.col(newer) > F.col(older))
    return out


def longest_winning_streak(bars: DataFrame) -> DataFrame:
    """Each ticker's longest run of closes above the previous close; tickers that never rose are absent."""
    rows = return_rows(bars).withColumn(
        "win", F.coalesce(F.col("close") > F.col("prev_close"), F.lit(False))
    )
    streaks = runs(rows, F.col("win"), 1)
    return streaks.groupBy("ticker").agg(F.max("streak_length").alias("max_streak"))


# ---- runs of rising and falling closes, summarised by month so that summaries can be merged ----

UP, DOWN, FLAT = 1, -1, 0
LIVE_SCHEMA = "ticker string, direction string, run_length long, run_start date, longest_up long, longest_down long"


def _month(day: str = "trade_date") -> F.Column:
    return F.trunc(day, "month")


def last_closes(bars: DataFrame) -> DataFrame:
    """The last bar's close (NULL included) of each ticker and month, as ``ticker``, ``month`` and ``last_close``."""
    return bars.groupBy("ticker", _month().alias("month")).agg(F.max_by("close", "trade_date").alias("last_close"))


def carry_closes(closes: DataFrame) -> DataFrame:
    """``closes`` with the ``carried`` close before each month and the ``previous_month`` that it comes from."""
    w = by_ticker("month")
    return closes.withColumns({"carried": F.lag("last_close").over(w), "previous_month": F.lag("month").over(w)})


def monthly_runs(bars: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """One row for each ticker and month of ``bars``: its last close, and the runs of rising and falling closes within it.

    A bar counts if the one before it has a close. It is ``up`` or ``down`` from that close, or ``flat`` if the closes are equal or
    one is missing. ``first_*`` and ``last_*`` describe the month's first and last run, which may go on in its neighbours, and
    ``longest_up`` and ``longest_down`` all of its runs. ``bars`` has whole months. ``carried`` gives the close before each; without it, they
    must be all months.
    """
    rows = bars.select("ticker", "trade_date", "close", _month().alias("month"), F.lag("close").over(by_ticker()).alias("previous"),
                       F.lag(_month()).over(by_ticker()).alias("_previous_month"))
    if carried is not None:
        rows = rows.join(carried.select("ticker", "month", "carried"), ["ticker", "month"], "left").withColumn(
            "previous", F.when(F.col("month") == F.col("_previous_month"), F.col("previous")).otherwise(F.col("carried")))
    numbers = ~F.isnan("close") & ~F.isnan("previous")
    way = (F.when(F.col("previous").isNull(), None).when(numbers & (F.col("close") > F.col("previous")), UP)
           .when(numbers & (F.col("close") < F.col("previous")), DOWN).otherwise(FLAT))
    # All windows run over a ticker's bars in date order, so they share one sort. Bars that don't count are passed over.
    rows = rows.withColumn("way", way).withColumn("_counted", F.when(F.col("way").isNotNull(), F.col("month")))
    before = by_ticker().rowsBetween(Window.unboundedPreceding, -1)
    counts = F.col("way").isNotNull()
    opens_month = counts & ~F.col("month").eqNullSafe(F.last("_counted", ignorenulls=True).over(before))
    rows = rows.withColumns({"_opens": opens_month, "_starts": opens_month | (counts & (F.col("way") != F.last("way", ignorenulls=True).over(before)))})
    rows = rows.withColumns({"_n": F.count("way").over(running()), "_run": F.count_if("_starts").over(running()),
                             "start": F.max(F.when(F.col("_starts"), F.col("trade_date"))).over(running())})
    latest = lambda flag, number: F.max(F.when(F.col(flag), F.col(number))).over(running())
    rows = rows.withColumns({"length": F.col("_n") - latest("_starts", "_n") + 1, "_in_first": F.col("_run") == latest("_opens", "_run")})
    day = F.when(counts, F.col("trade_date"))
    found = rows.groupBy("ticker", "month").agg(
        F.max_by("close", "trade_date").alias("last_close"), F.count_if("_starts").alias("runs"),
        F.min_by("way", day).alias("first_way"), F.max(F.when(counts & F.col("_in_first"), F.col("length"))).alias("first_length"),
        F.max_by("way", day).alias("last_way"), F.max_by("length", day).alias("last_length"), F.max_by("start", day).alias("last_start"),
        *[F.max(F.when(F.col("way") == way, F.col("length"))).alias(f"longest_{name}") for name, way in (("up", UP), ("down", DOWN))])
    name = lambda way: F.when(F.col(way) == UP, "up").when(F.col(way) == DOWN, "down").when(F.col(way) == FLAT, "flat")
    longest = lambda way: F.when(F.col("runs") > 0, F.coalesce(way, F.lit(0))).alias(way)
    return found.select(
        "ticker", "month", "last_close", "runs", name("first_way").alias("first_direction"), "first_length",
        name("last_way").alias("last_direction"), "last_length", "last_start", longest("longest_up"), longest("longest_down"))


def merge_months(months: DataFrame) -> DataFrame:
    """Each ticker's current run and longest runs from its :func:`monthly_runs`, in order of the months.

    A month's first run goes on from the last run before it if both have one direction.
    """
    ordered = months.where(F.col("runs") > 0).groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct(
        "month", "runs", "first_direction", "first_length", "last_direction", "last_length", "last_start", "longest_up", "longest_down"))).alias("months"))
    nothing = F.lit(0).cast("long")
    start = F.struct(F.lit("").alias("direction"), nothing.alias("length"), F.lit(None).cast("date").alias("start"),
                     nothing.alias("longest_up"), nothing.alias("longest_down"))

    def add(done: F.Column, month: F.Column) -> F.Column:
        joined = F.when(done["direction"] == month["first_direction"], done["length"]).otherwise(0) + month["first_length"]
        goes_on = (month["runs"] == 1) & (done["direction"] == month["first_direction"])
        longest = lambda way: F.greatest(done[f"longest_{way}"], month[f"longest_{way}"],
                                         F.when(month["first_direction"] == way, joined).otherwise(0)).alias(f"longest_{way}")
        return F.struct(
            month["last_direction"].alias("direction"), F.when(month["runs"] == 1, joined).otherwise(month["last_length"]).alias("length"),
            F.when(goes_on, done["start"]).otherwise(month["last_start"]).alias("start"), longest("up"), longest("down"))

    return ordered.select("ticker", F.aggregate("months", start, add).alias("now")).select(
        "ticker", "now.direction", F.col("now.length").alias("run_length"), F.col("now.start").alias("run_start"),
        "now.longest_up", "now.longest_down")
