"""Loading jobs equal their reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from barlytics.plans import load_sql, loads
from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir

CASES = [
    (loads.read_watchlist, load_sql.READ_WATCHLIST_SQL),
    (loads.trading_sessions, load_sql.TRADING_SESSIONS_SQL),
    (loads.last_completed_session, load_sql.LAST_COMPLETED_SESSION_SQL),
    (loads.read_vendor_bars, load_sql.READ_VENDOR_BARS_SQL),
    (loads.unpivot_vendor_frame, load_sql.UNPIVOT_VENDOR_FRAME_SQL),
    (loads.clean_bars, load_sql.CLEAN_BARS_SQL),
    (loads.skipped_tickers, load_sql.SKIPPED_TICKERS_SQL),
    (loads.dedup_bars, load_sql.DEDUP_BARS_SQL),
    (loads.upsert_prices, load_sql.UPSERT_PRICES_SQL),
    (loads.daily_ingest, load_sql.DAILY_INGEST_SQL),
    (loads.backfill_date, load_sql.BACKFILL_DATE_SQL),
    (loads.missed_sessions, load_sql.MISSED_SESSIONS_SQL),
    (loads.non_session_bars, load_sql.NON_SESSION_BARS_SQL),
    (loads.session_coverage, load_sql.SESSION_COVERAGE_SQL),
    (loads.ticker_gaps, load_sql.TICKER_GAPS_SQL),
    (loads.reconcile_vendor_files, load_sql.RECONCILE_VENDOR_FILES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_load_matches_reference_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder).execute(sql).df())
