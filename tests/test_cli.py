"""The command-line runner finds every job and runs one end to end."""

from __future__ import annotations

import contextlib
import io

from barlytics.__main__ import jobs, main
from tests.conftest import tables_dir


def test_every_plan_job_is_runnable_by_name():
    names = set(jobs())
    for expected in ("daily_close_run", "daily_ingest", "backfill_and_refresh", "build_mart_features",
                     "drawdown", "ticker_gaps", "session_coverage", "replay_ingest_triggers"):
        assert expected in names
    assert "bars" in names and "open_store" not in names


def test_a_report_runs_from_the_command_line(spark, tmp_path):
    out = tmp_path / "result"
    assert main(["top_trailing_return", "--tables", tables_dir("sf0.001"), "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 5
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        main(["trading_sessions", "--tables", tables_dir("sf0.001"), "--set", "start=2026-01-01",
              "--set", "end=2026-01-09", "--show", "10"])
    assert "2026-01-02" in shown.getvalue() and "2026-01-01" not in shown.getvalue()
