"""Declared schemas of every input and table; nothing is inferred at read time."""

from pyspark.sql import types as T

STOCK_PRICES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("run_ts", T.TimestampType()),
])

FACT = T.StructType(STOCK_PRICES.fields[:7])

BAR_LANDING = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("requested_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

WATCHLIST = T.StructType([T.StructField("tickers", T.StringType())])

MARKET_HOLIDAYS = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
    T.StructField("session_kind", T.StringType()),
])

INGEST_TRIGGERS = T.StructType([
    T.StructField("trigger_id", T.LongType()),
    T.StructField("fired_at", T.TimestampType()),
    T.StructField("trigger_kind", T.StringType()),
])

VENDOR_BAR = T.StructType([T.StructField(f, T.DoubleType()) for f in ("open", "high", "low", "close", "volume")])

DAILY_METRICS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("daily_return", T.DoubleType()),
    T.StructField("ma_10", T.DoubleType()),
    T.StructField("ma_20", T.DoubleType()),
    T.StructField("ma_50", T.DoubleType()),
])

MART_FEATURES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in (
        "prev_close", "daily_return", "return_5d", "return_20d", "return_50d", "vol_20d",
        "avg_volume_20d", "high_20d", "pct_of_20d_high")],
    T.StructField("is_volume_spike", T.IntegerType()),
    T.StructField("is_breakout_candidate", T.IntegerType()),
    T.StructField("momentum_rank", T.IntegerType()),
])

QUALITY_REPORT = T.StructType([
    T.StructField("test_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])

WEEKLY_CANDLES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("week_start", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close")],
    T.StructField("volume", T.LongType()),
    T.StructField("bars", T.LongType()),
])

MONTHLY_RUNS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("last_close", T.DoubleType()),
    T.StructField("runs", T.LongType()),
    T.StructField("first_direction", T.StringType()),
    T.StructField("first_length", T.LongType()),
    T.StructField("last_direction", T.StringType()),
    T.StructField("last_length", T.LongType()),
    T.StructField("last_start", T.DateType()),
    T.StructField("longest_up", T.LongType()),
    T.StructField("longest_down", T.LongType()),
])

PRICE_VERSIONS = T.StructType([
    *STOCK_PRICES.fields[:7],
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
])

TABLES = {
    "stock_prices": STOCK_PRICES,
    "bar_landing": BAR_LANDING,
    "watchlist": WATCHLIST,
    "market_holidays": MARKET_HOLIDAYS,
    "ingest_triggers": INGEST_TRIGGERS,
    "fact_stock_daily": FACT,
    "stock_daily_metrics": DAILY_METRICS,
    "mart_stock_features": MART_FEATURES,
    "weekly_candles": WEEKLY_CANDLES,
    "monthly_runs": MONTHLY_RUNS,
    "price_versions": PRICE_VERSIONS,
}
