"""barlytics: daily stock-bar analytics on Apache Spark.

Loads vendor bar files against a trading calendar with repeatable upserts and
backfills, builds the fact, metrics and feature tables and refreshes them
incrementally, and offers rolling, ranking, streak, period-return, screening and
data-quality reports as composable ``DataFrame -> DataFrame`` functions.
"""

__version__ = "0.1.0"
