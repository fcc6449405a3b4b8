"""Reference SQL (DuckDB) for the refresh jobs: each equals a rebuild over the new raw table."""

from barlytics.plans import load_sql, report_sql


def over_new_raw(raw_sql: str, sql: str) -> str:
    """``sql`` evaluated over the raw table that ``raw_sql`` returns instead of ``stock_prices``."""
    body = sql.replace("FROM stock_prices)", "FROM new_raw)")
    head, rest = body.split("WITH", 1)
    return f"WITH new_raw AS ({raw_sql}),{rest}"


BACKFILL_AND_REFRESH_SQL = over_new_raw(load_sql.BACKFILL_DATE_SQL, report_sql.BUILD_MART_FEATURES_SQL)
DAILY_CLOSE_RUN_SQL = over_new_raw(load_sql.DAILY_INGEST_SQL, report_sql.DAILY_STOCK_SCREENER_SQL)
