"""Reference SQL for the reports, written for DuckDB over the input tables registered as
views under their own names. Tests run each statement and compare it with the
Spark job of the same name.

Spark and DuckDB differ in a few places, handled here: Spark rounds a double
half away from zero on its shortest decimal form (so the value goes through
DECIMAL first); a zero divisor gives NULL (``nullif``); ``ln`` of a non-positive
value is NULL; NULLs sort first in Spark's ascending order.
"""


def r2(expr: str) -> str:
    """Round half away from zero to two places, the way Spark rounds a double."""
    return f"round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE"


def _nn(col: str) -> str:
    return f"CASE WHEN isnan({col}) OR lower(CAST({col} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {col} END"


BARS_CTE = f"""
WITH bars AS (
  SELECT ticker, trade_date, open, high, low, close, volume, run_ts FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticker, trade_date
      ORDER BY run_ts DESC, {_nn('close')} DESC NULLS LAST, {_nn('open')} DESC NULLS LAST,
               {_nn('high')} DESC NULLS LAST, {_nn('low')} DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM stock_prices)
  WHERE rn = 1
)"""

RETS_CTE = BARS_CTE + """,
lagged AS (
  SELECT ticker, trade_date, close, volume,
         lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close
  FROM bars
),
rets AS (
  SELECT *, (close - prev_close) / nullif(prev_close, 0) AS daily_return,
         row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn
  FROM lagged WHERE prev_close IS NOT NULL
)"""

DEDUP_STOCK_PRICES_SQL = BARS_CTE + "\nSELECT * FROM bars"

BUILD_FACT_TABLE_SQL = "SELECT ticker, trade_date, open, high, low, close, volume FROM stock_prices"

BUILD_DAILY_METRICS_SQL = BARS_CTE + """
SELECT ticker, trade_date, close,
  (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS daily_return,
  avg(close) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma_10,
  avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma_20,
  avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS ma_50
FROM bars
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)"""

MART_CTE = RETS_CTE + """,
feats AS (
  SELECT ticker, trade_date, close, volume, prev_close, daily_return,
    close / nullif(lag(close, 5) OVER w, 0) - 1 AS return_5d,
    close / nullif(lag(close, 20) OVER w, 0) - 1 AS return_20d,
    close / nullif(lag(close, 50) OVER w, 0) - 1 AS return_50d,
    stddev_samp(daily_return) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS vol_20d,
    avg(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS avg_volume_20d,
    max(close) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS high_20d
  FROM rets
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
mart AS (
  SELECT ticker, trade_date, close, volume, prev_close, daily_return, return_5d, return_20d, return_50d,
    vol_20d, avg_volume_20d, high_20d, close / nullif(high_20d, 0) AS pct_of_20d_high,
    CAST(CASE WHEN volume > avg_volume_20d THEN 1 ELSE 0 END AS INTEGER) AS is_volume_spike,
    CAST(CASE WHEN close >= 0.99 * high_20d AND return_20d > 0 AND volume > avg_volume_20d
              THEN 1 ELSE 0 END AS INTEGER) AS is_breakout_candidate,
    CAST(row_number() OVER (PARTITION BY trade_date ORDER BY return_20d DESC NULLS LAST, ticker)
         AS INTEGER) AS momentum_rank
  FROM feats
)"""

BUILD_MART_FEATURES_SQL = MART_CTE + "\nSELECT * FROM mart WHERE return_50d IS NOT NULL"

MOVING_AVERAGE_RECENT_SQL = BARS_CTE + """
SELECT ticker, trade_date, close,
  avg(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
    AS moving_average_7_day
FROM bars WHERE trade_date >= DATE '2026-03-20' - 30"""

MOVING_AVERAGE_STRICT_SQL = BARS_CTE + """
SELECT ticker, trade_date, close,
  CASE WHEN row_number() OVER w >= 7 THEN avg(close) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END
    AS "7day_moving_average"
FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)"""

ROLLING_VOLATILITY_SQL = RETS_CTE + """
SELECT * FROM (
  SELECT ticker, trade_date, close, daily_return,
    100 * stddev_samp(daily_return) OVER (PARTITION BY ticker ORDER BY trade_date
                                          ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS daily_volatility
  FROM rets) WHERE daily_volatility IS NOT NULL"""

ROLLING_VOLATILITY_STRICT_SQL = RETS_CTE + """
SELECT ticker, trade_date, close, daily_return,
  CASE WHEN rn >= 30 THEN 100 * stddev_samp(daily_return) OVER (PARTITION BY ticker ORDER BY trade_date
                                          ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS daily_volatility
FROM rets"""

DRAWDOWN_SQL = BARS_CTE + """
SELECT ticker, trade_date, close, rolling_max, 100 * (close - rolling_max) / nullif(rolling_max, 0) AS drawdown
FROM (SELECT ticker, trade_date, close,
        max(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS rolling_max
      FROM bars)"""

VOLUME_SPIKES_SQL = BARS_CTE + """
SELECT ticker, trade_date, volume, avg_volume_20, 1 AS volume_spike_flag FROM (
  SELECT ticker, trade_date, volume,
    avg(volume) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
      AS avg_volume_20
  FROM bars) WHERE volume > 2 * avg_volume_20"""

VOLUME_RATIO_CTE = BARS_CTE + """,
ratios AS (
  SELECT ticker, trade_date, volume, avg_volume_20, volume / nullif(avg_volume_20, 0) AS volume_spike_ratio
  FROM (SELECT ticker, trade_date, volume,
          avg(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS avg_volume_20,
          row_number() OVER w AS n
        FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
  WHERE n >= 20
)"""

VOLUME_SPIKES_STRICT_SQL = VOLUME_RATIO_CTE + "\nSELECT * FROM ratios WHERE volume_spike_ratio > 1.85"

VOLUME_SPIKE_PERCENTILES_SQL = VOLUME_RATIO_CTE + """
SELECT quantile_cont(volume_spike_ratio, 0.5) AS median, quantile_cont(volume_spike_ratio, 0.75) AS p75,
       quantile_cont(volume_spike_ratio, 0.9) AS p90, quantile_cont(volume_spike_ratio, 0.95) AS p95
FROM ratios WHERE volume_spike_ratio IS NOT NULL"""

TOP_DAILY_GAINERS_SQL = BARS_CTE + f"""
SELECT ticker, trade_date, returns, rank FROM (
  SELECT ticker, trade_date, returns,
    CAST(row_number() OVER (PARTITION BY trade_date ORDER BY returns DESC NULLS LAST, ticker) AS INTEGER) AS rank
  FROM (SELECT ticker, trade_date, {r2('100 * (close - open) / nullif(open, 0)')} AS returns FROM bars))
WHERE rank <= 3 AND returns >= 5"""

NUMBER_SESSIONS_SQL = BARS_CTE + """
SELECT ticker, trade_date, close,
  CAST(row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS INTEGER) AS row_num FROM bars"""

HIGHEST_VOLUME_DAYS_SQL = BARS_CTE + """
SELECT * FROM (
  SELECT ticker, trade_date, volume,
    CAST(row_number() OVER (PARTITION BY ticker ORDER BY volume DESC NULLS LAST, trade_date) AS INTEGER) AS rank
  FROM bars) WHERE rank <= 3"""

LOWEST_VOLUME_DAYS_SQL = BARS_CTE + """
SELECT * FROM (
  SELECT ticker, trade_date, volume,
    CAST(row_number() OVER (PARTITION BY ticker ORDER BY volume, trade_date) AS INTEGER) AS rank
  FROM bars WHERE volume <> 0) WHERE rank <= 3"""

MONTHLY_VOL_CTE = RETS_CTE + """,
monthly AS (
  SELECT ticker, CAST(year(trade_date) AS INTEGER) AS yr, CAST(month(trade_date) AS INTEGER) AS mo,
    100 * stddev_samp(daily_return) AS volatility, count(*) AS trading_days
  FROM rets GROUP BY ALL
)"""

MOST_VOLATILE_PER_MONTH_SQL = MONTHLY_VOL_CTE + f"""
SELECT ticker, yr, mo, volatility, rnk FROM (
  SELECT ticker, yr, mo, volatility,
    CAST(row_number() OVER (PARTITION BY yr, mo ORDER BY volatility DESC NULLS LAST, ticker) AS INTEGER) AS rnk
  FROM (SELECT ticker, yr, mo, {r2('volatility')} AS volatility FROM monthly))
WHERE rnk = 1"""

MOST_VOLATILE_PER_MONTH_ROBUST_SQL = MONTHLY_VOL_CTE + """
SELECT * FROM (
  SELECT ticker, yr, mo, volatility, trading_days,
    CAST(row_number() OVER (PARTITION BY yr, mo ORDER BY volatility DESC NULLS LAST, ticker) AS INTEGER) AS rnk
  FROM monthly WHERE trading_days >= 15)
WHERE rnk = 1"""

TOP_TRAILING_RETURN_SQL = RETS_CTE + """,
numbered AS (SELECT ticker, close, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rd
             FROM rets)
SELECT ticker, last_close, first_close, last_close / nullif(first_close, 0) - 1 AS cum_return FROM (
  SELECT ticker, max(CASE WHEN rd = 1 THEN close END) AS last_close,
         max(CASE WHEN rd = 40 THEN close END) AS first_close
  FROM numbered GROUP BY ticker)
ORDER BY cum_return DESC NULLS LAST, ticker LIMIT 5"""


def _runs_sql(labelled: str, label: str, keep: str, min_length: int) -> str:
    return f""",
labelled AS ({labelled}),
grouped AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY trade_date)
               - row_number() OVER (PARTITION BY ticker, {label} ORDER BY trade_date) AS INTEGER) AS streak_group
  FROM labelled
)
SELECT ticker, streak_group, count(*) AS streak_length, min(trade_date) AS start_date, max(trade_date) AS end_date
FROM grouped WHERE {keep} GROUP BY ticker, streak_group HAVING count(*) >= {min_length}"""


def _direction(change: str) -> str:
    return f"CASE WHEN {change} < 0 THEN 'DOWN' WHEN {change} > 0 THEN 'UP' ELSE 'FLAT' END"


DOWN_STREAKS_SQL = RETS_CTE + _runs_sql(
    f"SELECT ticker, trade_date, {_direction(r2('100 * (close - prev_close) / nullif(prev_close, 0)'))} AS direction "
    "FROM rets",
    "direction", "direction = 'DOWN'", 5,
)

BIG_MOVE_STREAKS_SQL = RETS_CTE + _runs_sql(
    "SELECT ticker, trade_date, coalesce(abs(daily_return) > 0.02, false) AS big FROM rets",
    "big", "big", 4,
)

VOLUME_UP_STREAKS_SQL = BARS_CTE + """,
vol AS (SELECT ticker, trade_date, volume, lag(volume) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_volume
        FROM bars)""" + _runs_sql(
    f"SELECT ticker, trade_date, {_direction('(volume - prev_volume) / nullif(prev_volume, 0)')} AS direction "
    "FROM vol WHERE prev_volume IS NOT NULL",
    "direction", "direction = 'UP'", 3,
)

RISING_VOLUME_DAYS_SQL = BARS_CTE + """
SELECT * FROM (
  SELECT *, lag(volume, 1) OVER w AS prev_volume_1, lag(volume, 2) OVER w AS prev_volume_2
  FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
WHERE volume > prev_volume_1 AND prev_volume_1 > prev_volume_2"""

LONGEST_WINNING_STREAK_SQL = RETS_CTE + """,
labelled AS (SELECT ticker, trade_date, coalesce(close > prev_close, false) AS win FROM rets),
grouped AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date)
            - row_number() OVER (PARTITION BY ticker, win ORDER BY trade_date) AS streak_group
  FROM labelled
),
streaks AS (SELECT ticker, streak_group, count(*) AS streak_length FROM grouped WHERE win GROUP BY ALL)
SELECT ticker, max(streak_length) AS max_streak FROM streaks GROUP BY ticker"""

MONTHLY_CTE = RETS_CTE + """,
factors AS (
  SELECT ticker, strftime(trade_date, '%Y-%m') AS year_month,
         CASE WHEN 1 + daily_return > 0 THEN ln(1 + daily_return) END AS log_factor
  FROM rets
)"""

MONTHLY_RETURNS_SQL = MONTHLY_CTE + """
SELECT ticker, year_month, exp(sum(log_factor)) - 1 AS monthly_return FROM factors GROUP BY ALL"""

MONTHLY_RETURNS_PIVOT_SQL = MONTHLY_CTE + """
SELECT ticker,
  exp(sum(CASE WHEN year_month = '2025-12' THEN log_factor END)) - 1 AS "Dec25",
  exp(sum(CASE WHEN year_month = '2026-01' THEN log_factor END)) - 1 AS "Jan26",
  exp(sum(CASE WHEN year_month = '2026-02' THEN log_factor END)) - 1 AS "Feb26",
  exp(sum(CASE WHEN year_month = '2026-03' THEN log_factor END)) - 1 AS "March26"
FROM factors GROUP BY ticker"""

TREND_CTE = RETS_CTE + f""",
win AS (
  SELECT ticker, trade_date, close, volume, daily_return, rn,
    CASE WHEN rn >= 20 THEN avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma_20,
    CASE WHEN rn >= 30 THEN 100 * stddev_samp(daily_return) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
    END AS vol_30,
    max(close) OVER (w ROWS UNBOUNDED PRECEDING) AS peak,
    CASE WHEN rn >= 20 THEN avg(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS avg_vol_20
  FROM rets WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
trend AS (
  SELECT ticker, trade_date, close, volume, ma_20,
    {r2('100 * (close - ma_20) / nullif(ma_20, 0)')} AS pct_from_m20,
    {r2('vol_30')} AS vol_30_pct,
    {r2('100 * (close - peak) / nullif(peak, 0)')} AS drawdown,
    avg_vol_20, volume / nullif(avg_vol_20, 0) AS vol_ratio
  FROM win
)"""

TREND_INDICATORS_SQL = TREND_CTE + "\nSELECT * FROM trend"

_SIGNAL = """ma_20 IS NOT NULL AND vol_30_pct IS NOT NULL AND pct_from_m20 > 0 AND drawdown > -5
  AND vol_ratio > 1.5"""

TREND_SIGNALS_LATEST_SQL = TREND_CTE + f"""
SELECT * FROM trend WHERE trade_date = (SELECT max(trade_date) FROM bars) AND {_SIGNAL}"""

TREND_SIGNALS_ON_SQL = TREND_CTE + f"""
SELECT * FROM trend WHERE trade_date = DATE '2026-02-19' AND {_SIGNAL}"""

DAILY_STOCK_SCREENER_SQL = MART_CTE + """
SELECT ticker, trade_date, close, return_5d, return_20d, return_50d, vol_20d, avg_volume_20d, pct_of_20d_high,
       momentum_rank
FROM mart
WHERE return_50d IS NOT NULL
  AND trade_date = (SELECT max(trade_date) FROM mart WHERE return_50d IS NOT NULL)
  AND is_volume_spike = 1 AND is_breakout_candidate = 1 AND return_20d > 0.05 AND vol_20d < 0.5
ORDER BY return_20d DESC, ticker LIMIT 20"""

SCREENER_BACKTEST_SQL = MART_CTE + """,
later AS (
  SELECT ticker, trade_date,
    lead(close, 5) OVER w / nullif(close, 0) - 1 AS r5, lead(close, 20) OVER w / nullif(close, 0) - 1 AS r20
  FROM rets WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
picked AS (
  SELECT ticker, trade_date FROM mart
  WHERE return_50d IS NOT NULL AND is_volume_spike = 1 AND is_breakout_candidate = 1 AND return_20d > 0.05 AND vol_20d < 0.5
  QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY return_20d DESC, ticker) <= 20)
SELECT m.trade_date, count(p.ticker) AS picks,
  avg(r5) FILTER (p.ticker IS NOT NULL) AS pick_return_5d, avg(r20) FILTER (p.ticker IS NOT NULL) AS pick_return_20d,
  avg(r5) AS all_return_5d, avg(r20) AS all_return_20d
FROM mart m JOIN later USING (ticker, trade_date) LEFT JOIN picked p USING (ticker, trade_date)
WHERE m.return_50d IS NOT NULL
GROUP BY m.trade_date"""

WATCHLIST_REPORT_SQL = BARS_CTE + """,
wl AS (SELECT DISTINCT upper(trim(tickers)) AS ticker FROM watchlist WHERE trim(tickers) <> ''),
closes AS (SELECT ticker, trade_date, close FROM bars WHERE close IS NOT NULL AND ticker IN (SELECT ticker FROM wl)),
ends AS (SELECT ticker, max(trade_date) AS last_date, arg_max(close, trade_date) AS last_close FROM closes GROUP BY ticker),
starts AS (
  SELECT ticker, last_date, last_close, last_date - 7 AS week, CAST(last_date - INTERVAL 1 MONTH AS DATE) AS month,
    make_date(year(last_date) - 1, 12, 31) AS ytd, CAST(last_date - INTERVAL 1 YEAR AS DATE) AS year
  FROM ends)
SELECT wl.ticker, s.last_date, s.last_close,
  s.last_close / nullif(w.close, 0) - 1 AS week_return, s.last_close / nullif(m.close, 0) - 1 AS month_return,
  s.last_close / nullif(t.close, 0) - 1 AS year_to_date_return, s.last_close / nullif(y.close, 0) - 1 AS year_return,
  (SELECT max(close) FROM closes c WHERE c.ticker = wl.ticker AND c.trade_date > s.last_date - 364) AS high_52w,
  (SELECT min(close) FROM closes c WHERE c.ticker = wl.ticker AND c.trade_date > s.last_date - 364) AS low_52w
FROM wl LEFT JOIN starts s USING (ticker)
ASOF LEFT JOIN closes w ON s.ticker = w.ticker AND s.week >= w.trade_date
ASOF LEFT JOIN closes m ON s.ticker = m.ticker AND s.month >= m.trade_date
ASOF LEFT JOIN closes t ON s.ticker = t.ticker AND s.ytd >= t.trade_date
ASOF LEFT JOIN closes y ON s.ticker = y.ticker AND s.year >= y.trade_date"""
