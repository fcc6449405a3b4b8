"""Reference SQL for the loading jobs, written for DuckDB over the input tables registered
as views under their own names. Tests compare each with the Spark job of the same name.
"""


def _is_nan(col: str) -> str:
    # DuckDB's isnan() misses some NaN payloads that Parquet writers produce; their text form is 'nan'.
    return f"(isnan({col}) OR lower(CAST({col} AS VARCHAR)) LIKE '%nan%')"


def _nn(col: str) -> str:
    return f"CASE WHEN {_is_nan(col)} THEN NULL ELSE {col} END"


def _missing(col: str) -> str:
    return f"({col} IS NULL OR {_is_nan(col)})"


ALL_MISSING = " AND ".join(_missing(c) for c in ("open", "high", "low", "close", "volume"))

SYMBOL = "nullif(upper(trim(ticker)), '')"

WATCHLIST_CTE = """
wl AS (SELECT DISTINCT nullif(upper(trim(tickers)), '') AS ticker FROM watchlist
       WHERE nullif(upper(trim(tickers)), '') IS NOT NULL)"""

CLOSED = """(SELECT holiday_date FROM market_holidays
            WHERE lower(trim(session_kind)) = 'closed' AND holiday_date IS NOT NULL)"""


def sessions_cte(start: str, end: str) -> str:
    return f"""
sessions AS (
  SELECT CAST(d AS DATE) AS session_date
  FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) AS t(d)
  WHERE dayofweek(d) NOT IN (0, 6) AND CAST(d AS DATE) NOT IN {CLOSED}
)"""


READ_WATCHLIST_SQL = "WITH" + WATCHLIST_CTE + "\nSELECT ticker FROM wl"

TRADING_SESSIONS_SQL = "WITH" + sessions_cte("2016-01-01", "2026-12-31") + "\nSELECT session_date FROM sessions"


def _target_session(instants: str) -> str:
    return "WITH" + sessions_cte("2015-12-01", "2027-12-31") + f""",
inst AS ({instants}),
loc AS (SELECT *, timezone('America/New_York', fired_at) AS lt FROM inst),
x AS (SELECT *, CAST(lt AS DATE) AS today, CAST(lt AS TIME) >= TIME '16:00:00' AS after_close FROM loc),
targets AS (
  SELECT x.*, CASE WHEN after_close AND today IN (SELECT session_date FROM sessions) THEN today
    ELSE (SELECT max(session_date) FROM sessions s WHERE s.session_date < x.today AND s.session_date >= x.today - 7)
    END AS target_session
  FROM x
)"""


LAST_COMPLETED_SESSION_SQL = _target_session("SELECT trigger_id, fired_at FROM ingest_triggers") + """
SELECT trigger_id, fired_at, target_session FROM targets"""

LANDING_CTE = f"""
landing AS (SELECT * REPLACE ({SYMBOL} AS ticker) FROM bar_landing)"""

READ_VENDOR_BARS_SQL = "WITH" + WATCHLIST_CTE + "," + LANDING_CTE + """
SELECT file_name, landed_at, ticker, trade_date, open, high, low, close, volume FROM landing
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
  AND trade_date >= DATE '2026-02-09' AND trade_date < DATE '2026-03-21'
  AND ticker IN (SELECT ticker FROM wl)"""

_FIRST_ORDER = ", ".join(f"{_nn(c)} ASC NULLS FIRST" for c in ("close", "open", "high", "low", "volume"))

DEDUP_BARS_CTE = "," + LANDING_CTE + f""",
firsts AS (
  SELECT ticker, trade_date, file_name, landed_at, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY landed_at, file_name, {_FIRST_ORDER}) AS rn
    FROM landing WHERE ticker IS NOT NULL AND trade_date IS NOT NULL)
  WHERE rn = 1
)"""

DEDUP_BARS_SQL = "WITH dummy AS (SELECT 1)" + DEDUP_BARS_CTE + "\nSELECT * FROM firsts"


def _price_rows(rows: str, run_ts: str) -> str:
    return f"""SELECT ticker, trade_date, {_nn('open')} AS open, {_nn('high')} AS high, {_nn('low')} AS low,
         {_nn('close')} AS close,
         TRY_CAST(trunc({_nn('volume')}) AS BIGINT) AS volume,
         {run_ts} AS run_ts
  FROM {rows} WHERE NOT ({ALL_MISSING})"""


def _upsert(source: str) -> str:
    return f"""
SELECT * FROM stock_prices p
WHERE NOT EXISTS (SELECT 1 FROM {source} s WHERE s.ticker = p.ticker AND s.trade_date = p.trade_date)
UNION ALL SELECT * FROM {source}"""


UPSERT_PRICES_SQL = "WITH dummy AS (SELECT 1)" + DEDUP_BARS_CTE + f""",
src AS ({_price_rows("(SELECT * FROM firsts WHERE file_name LIKE 'landing/resend/%')", "landed_at")})""" + _upsert("src")

_NOW = "TIMESTAMPTZ '2026-03-17 22:30:00+00'"

DAILY_INGEST_SQL = _target_session(f"SELECT 0 AS trigger_id, {_NOW} AS fired_at") + "," + WATCHLIST_CTE + "," + \
    LANDING_CTE + f""",
usable AS (
  SELECT * FROM landing
  WHERE ticker IN (SELECT ticker FROM wl) AND landed_at <= {_NOW}
    AND trade_date = (SELECT target_session FROM targets) AND NOT ({ALL_MISSING})
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY landed_at, file_name, {_FIRST_ORDER}) AS rn
                 FROM usable) WHERE rn = 1
),
src AS ({_price_rows("firsts", _NOW)})""" + _upsert("src")

BACKFILL_DATE_SQL = "WITH" + WATCHLIST_CTE + "," + LANDING_CTE + f""",
usable AS (
  SELECT * FROM landing
  WHERE requested_date = DATE '2026-01-22' AND ticker IN (SELECT ticker FROM wl)
    AND trade_date IS NOT NULL AND NOT ({ALL_MISSING})
),
best AS (
  SELECT * REPLACE (DATE '2026-01-22' AS trade_date) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker
      ORDER BY trade_date DESC, landed_at DESC, file_name, {_FIRST_ORDER}) AS rn FROM usable)
  WHERE rn = 1
),
src AS ({_price_rows("best", "TIMESTAMPTZ '2026-03-16 15:00:00+00'")})""" + _upsert("src")

MISSED_SESSIONS_SQL = "WITH" + sessions_cte("2015-12-01", "2027-12-31") + """
SELECT session_date FROM sessions
WHERE session_date BETWEEN (SELECT min(trade_date) FROM stock_prices) AND (SELECT max(trade_date) FROM stock_prices)
  AND session_date NOT IN (SELECT trade_date FROM stock_prices)"""

NON_SESSION_BARS_SQL = f"""
SELECT * FROM stock_prices WHERE dayofweek(trade_date) IN (0, 6) OR trade_date IN {CLOSED}"""

VENDOR_ROWS_CTE = """
vendor AS (
  SELECT replace(upper(col), '_', '.') AS ticker, trade_date, bar.open AS open, bar.high AS high, bar.low AS low,
         bar.close AS close, bar.volume AS volume
  FROM vendor_wide UNPIVOT INCLUDE NULLS (bar FOR col IN (COLUMNS(* EXCLUDE (trade_date))))
)"""

UNPIVOT_VENDOR_FRAME_SQL = "WITH" + WATCHLIST_CTE + "," + VENDOR_ROWS_CTE + """
SELECT * FROM vendor WHERE ticker IN (SELECT ticker FROM wl)"""

CLEAN_BARS_SQL = "WITH" + WATCHLIST_CTE + "," + VENDOR_ROWS_CTE + f""",
usable AS (SELECT * FROM vendor WHERE ticker IN (SELECT ticker FROM wl) AND NOT ({ALL_MISSING})),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn
                          FROM usable) WHERE rn = 1)
{_price_rows("latest", "TIMESTAMPTZ '2026-03-20 21:30:00+00'")}"""

SKIPPED_TICKERS_SQL = "WITH" + WATCHLIST_CTE + "," + VENDOR_ROWS_CTE + f""",
per_symbol AS (SELECT ticker, max(CASE WHEN NOT ({ALL_MISSING}) THEN 1 ELSE 0 END) AS usable
               FROM vendor GROUP BY ticker)
SELECT * FROM (
  SELECT wl.ticker, CASE WHEN p.usable IS NULL THEN 'absent' WHEN p.usable = 0 THEN 'empty' END AS reason
  FROM wl LEFT JOIN per_symbol p USING (ticker))
WHERE reason IS NOT NULL"""

SESSION_COVERAGE_SQL = "WITH" + sessions_cte("2015-12-01", "2027-12-31") + """,
raw AS (SELECT ticker, count(*) AS raw_rows FROM stock_prices GROUP BY ticker),
keys AS (SELECT DISTINCT ticker, trade_date FROM stock_prices),
per_ticker AS (
  SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
         count(*) FILTER (WHERE trade_date IN (SELECT session_date FROM sessions)) AS session_bars,
         count(*) FILTER (WHERE trade_date NOT IN (SELECT session_date FROM sessions)) AS non_session_bars,
         count(*) AS bar_count
  FROM keys GROUP BY ticker
)
SELECT p.ticker, first_date, last_date,
  (SELECT count(*) FROM sessions s WHERE s.session_date BETWEEN p.first_date AND p.last_date) AS sessions,
  session_bars,
  (SELECT count(*) FROM sessions s WHERE s.session_date BETWEEN p.first_date AND p.last_date) - session_bars
    AS missing_sessions,
  non_session_bars, raw_rows - bar_count AS repeated_loads
FROM per_ticker p JOIN raw USING (ticker)"""

TICKER_GAPS_SQL = "WITH" + sessions_cte("2015-12-01", "2027-12-31") + """,
indexed AS (SELECT session_date, row_number() OVER (ORDER BY session_date) AS pos FROM sessions),
keys AS (SELECT DISTINCT ticker, trade_date FROM stock_prices),
pairs AS (
  SELECT ticker, lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous_bar,
         trade_date AS next_bar
  FROM keys
),
gaps AS (
  SELECT p.ticker, p.previous_bar, p.next_bar, min(i.session_date) AS gap_start, max(i.session_date) AS gap_end,
         count(*) AS missing_sessions
  FROM pairs p JOIN indexed i ON i.session_date > p.previous_bar AND i.session_date < p.next_bar
  WHERE p.previous_bar IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM gaps"""

_LAST_ORDER = ", ".join(f"{_nn(c)} DESC NULLS LAST" for c in ("close", "open", "high", "low", "volume"))

#: The landed row of each key that loading all files leaves, as ``lasts``.
CHOSEN_LANDED_CTE = WATCHLIST_CTE + "," + LANDING_CTE + f""",
lasts AS (
  SELECT * FROM landing WHERE ticker IN (SELECT ticker FROM wl) AND trade_date IS NOT NULL AND NOT ({ALL_MISSING})
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY landed_at DESC, file_name DESC, {_LAST_ORDER}) = 1)"""

_STORED_CTE = f"""
stored AS (
  SELECT * FROM stock_prices
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY run_ts DESC, {_LAST_ORDER}) = 1)"""

RECONCILE_VENDOR_FILES_SQL = "WITH" + CHOSEN_LANDED_CTE + "," + _STORED_CTE + f""",
l AS (SELECT p.*, lasts.file_name FROM ({_price_rows("lasts", "landed_at")}) p JOIN lasts USING (ticker, trade_date)),
both_sides AS (
  SELECT coalesce(l.ticker, s.ticker) AS ticker, coalesce(l.trade_date, s.trade_date) AS trade_date,
    l.ticker IS NOT NULL AS landed, s.ticker IS NOT NULL AS is_stored, l.close AS landed_close, s.close AS stored_close, file_name,
    concat_ws(',', CASE WHEN l.open IS DISTINCT FROM s.open THEN 'open' END, CASE WHEN l.high IS DISTINCT FROM s.high THEN 'high' END,
      CASE WHEN l.low IS DISTINCT FROM s.low THEN 'low' END, CASE WHEN l.close IS DISTINCT FROM s.close THEN 'close' END,
      CASE WHEN l.volume IS DISTINCT FROM s.volume THEN 'volume' END) AS fields
  FROM l FULL JOIN stored s ON l.ticker = s.ticker AND l.trade_date = s.trade_date)
SELECT ticker, trade_date, 'not loaded' AS finding, NULL AS fields, landed_close, stored_close, file_name FROM both_sides WHERE NOT is_stored
UNION ALL SELECT ticker, trade_date, 'not landed', NULL, landed_close, stored_close, file_name FROM both_sides
  WHERE NOT landed AND ticker IN (SELECT ticker FROM wl) AND trade_date IN (SELECT trade_date FROM l)
UNION ALL SELECT ticker, trade_date, 'differs', fields, landed_close, stored_close, file_name FROM both_sides
  WHERE landed AND is_stored AND fields <> ''"""

REPAIR_PRICE_HISTORY_SQL = "WITH" + CHOSEN_LANDED_CTE + "," + _STORED_CTE + f""",
kept AS (SELECT * FROM stored WHERE dayofweek(trade_date) NOT IN (0, 6) AND trade_date NOT IN {CLOSED})
SELECT * FROM kept
UNION ALL SELECT * FROM ({_price_rows("lasts", "landed_at")})
WHERE dayofweek(trade_date) NOT IN (0, 6) AND trade_date NOT IN {CLOSED}
  AND (ticker, trade_date) NOT IN (SELECT (ticker, trade_date) FROM kept)"""
