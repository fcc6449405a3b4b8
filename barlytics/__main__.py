"""Run one barlytics job from the command line.

    python -m barlytics JOB --tables DIR [--store ROOT] [--set key=value ...] [--output PATH | --show N]
    spark-submit --py-files barlytics.zip -m barlytics ...   (or a two-line script calling main())

``JOB`` is any job of :mod:`barlytics.plans` (``daily_close_run``,
``nightly``-style refreshes, reports, loads). ``--set`` passes job parameters
such as ``now=2026-03-17T22:30:00`` or ``as_of=2026-03-20``. Jobs that maintain
tables write them under ``--store`` (default: a new folder under the session's
checkpoint root). The result is written as Parquet to ``--output`` or shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from barlytics.plans import build, loads, refresh, reports
from barlytics.session import build_session
from barlytics.sources.store import TableStore


def jobs() -> dict:
    """Every public ``(spark, tables_dir, ...)`` job of the plan modules, by name."""
    found = {}
    for module in (reports, loads, build, refresh):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="barlytics", description="Run a barlytics job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", required=True, help="folder of <name>.parquet input tables")
    parser.add_argument("--store", help="root folder of the maintained tables")
    parser.add_argument("--set", action="append", default=[], metavar="KEY=VALUE", help="job parameter")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = build_session()
    fn = available[args.job]
    kwargs = dict(item.split("=", 1) for item in args.set)
    if args.store and "store" in inspect.signature(fn).parameters:
        kwargs["store"] = TableStore(spark, args.store)
    result = fn(spark, args.tables, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
