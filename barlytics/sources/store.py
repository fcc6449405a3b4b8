"""Month-partitioned Parquet tables under one root folder.

Parquet has no ``MERGE``; an upsert or refresh here is a join that yields the
new contents of the months it touches, written back with dynamic partition
overwrite so only those months are rewritten. That works while the same table
is being read, but it is not atomic across months: run one writer per table and
recover from a failed write by running the job again (every job here is
idempotent).
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.session import checkpoint_root
from barlytics.sources import schemas

MONTH = "trade_month"
#: Tables are kept for long and mostly hold measured numbers, which zstd packs better than Spark's default.
CODEC = "zstd"
#: Which dates of which table were written, with the time of the note: one row for each date and load.
ARRIVALS = "arrivals"
ARRIVALS_SCHEMA = "source string, trade_date date, arrived_at long"
#: How far each derived table has followed the arrivals.
POSITIONS = "positions"
POSITIONS_SCHEMA = "table string, position long"


@dataclass(frozen=True)
class Pending:
    """Dates that arrived after a table's position, in order, and the position that covers them."""
    dates: list[dt.date]
    upto: int


def month_of(date: Column | str) -> Column:
    """The partition value of a date: its ``yyyy-MM`` month."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "yyyy-MM")


def month_key(day: dt.date) -> str:
    return f"{day.year:04d}-{day.month:02d}"


class TableStore:
    """Named tables, each a folder of Parquet files partitioned by ``trade_month``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Jobs on a store cut lineage with checkpoint(); make sure a shared folder is set.
        checkpoint_root(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _schema(self, name: str, schema: T.StructType | None) -> T.StructType | None:
        schema = schema or schemas.TABLES.get(name)
        if schema is None:
            return None
        return T.StructType([*schema.fields, T.StructField(MONTH, T.StringType())])

    def exists(self, name: str) -> bool:
        """Whether the table folder exists, asked of the Hadoop file system that holds it."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(path))

    def _written(self, name: str) -> None:
        # Drop any cached file listing of the table so the next read sees the new files.
        self.spark.catalog.refreshByPath(self.path(name))

    def read(self, name: str, from_month: str | None = None, schema: T.StructType | None = None,
             dates: list[dt.date] | None = None) -> DataFrame:
        """The table's rows; ``from_month`` prunes whole month folders before any file is opened.

        With ``dates`` only rows of those dates are returned, and only their months are opened.
        """
        full = self._schema(name, schema)
        reader = self.spark.read
        if full is not None:
            reader = reader.schema(full)
        df = reader.parquet(self.path(name))
        if from_month is not None:
            df = df.where(F.col(MONTH) >= from_month)
        if dates is not None:
            df = df.where(F.col(MONTH).isin(sorted({month_key(d) for d in dates})) & F.col("trade_date").isin(dates))
        return df.drop(MONTH)

    def note_arrivals(self, source: str, dates: list[dt.date]) -> None:
        """Note that table ``source`` changes for ``dates``. Call it before the write that changes them: a note too many costs a refresh,
        a missing one would leave derived tables behind."""
        now = time.time_ns()
        self._log(ARRIVALS, [(source, day, now) for day in dates], ARRIVALS_SCHEMA)

    def pending(self, table: str) -> Pending:
        """What arrived in other tables since ``table`` was last brought up to date."""
        arrivals = self._read_log(ARRIVALS, ARRIVALS_SCHEMA)
        position = self._read_log(POSITIONS, POSITIONS_SCHEMA).where(F.col("table") == table).agg(F.max("position")).first()[0] or 0
        new = arrivals.where((F.col("arrived_at") > position) & (F.col("source") != table)).groupBy("trade_date").agg(F.max("arrived_at").alias("at")).collect()
        return Pending(sorted(row["trade_date"] for row in new), max([position, *(row["at"] for row in new)]))

    def stale_dates(self, table: str) -> list[dt.date]:
        """Dates whose bars changed since ``table`` was last brought up to date, in order."""
        return self.pending(table).dates

    def advance(self, table: str, upto: int) -> None:
        """Note that ``table`` follows all arrivals up to a position. Call it after the table's own write.

        What arrived since the position was read stays pending.
        """
        if upto:
            self._log(POSITIONS, [(table, upto)], POSITIONS_SCHEMA)

    def _read_log(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name)) if self.exists(name) else self.spark.createDataFrame([], schema)

    def _log(self, name: str, rows: list[tuple], schema: str) -> None:
        if rows:
            self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(self.path(name))
            self._written(name)

    @staticmethod
    def _layout(df: DataFrame, day: str, by_month: bool = False) -> DataFrame:
        # A month lands in few files. Adaptive execution splits heavy months by their shuffled size, so df runs
        # once, where a range partitioning would run it first for a sample. Files are sorted by ticker, so
        # row-group statistics can skip tickers on read.
        with_month = df.withColumn(MONTH, month_of(day))
        return (with_month if by_month else with_month.hint("rebalance", MONTH)).sortWithinPartitions(MONTH, "ticker", day)

    def write(self, name: str, df: DataFrame, day: str = "trade_date", by_month: bool = False) -> DataFrame:
        """Replace the whole table with ``df`` (which must not read this table) and read it back.

        ``day`` names the date column whose months partition the table. With ``by_month`` the rows of a month already lie
        in few tasks, which write them as they are.
        """
        (
            self._layout(df, day, by_month).write.mode("overwrite")
            .option("compression", CODEC).option("partitionOverwriteMode", "static")  # months that df lacks go, whatever the session's default
            .partitionBy(MONTH).parquet(self.path(name))
        )
        self._written(name)
        return self.read(name)

    def replace_months(self, name: str, df: DataFrame, day: str = "trade_date") -> DataFrame:
        """Rewrite only the months present in ``df``; ``df`` must hold their complete new contents.

        Months absent from ``df`` are left as they are. ``df`` may read this very
        table: dynamic partition overwrite stages the new files and swaps the
        month folders only after every task has finished reading.
        """
        (
            self._layout(df, day).write.mode("overwrite")
            .option("compression", CODEC).option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH).parquet(self.path(name))
        )
        self._written(name)
        return self.read(name)

    def write_plain(self, name: str, df: DataFrame) -> DataFrame:
        """Replace an unpartitioned table (reports, logs) and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        self._written(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def append_plain(self, name: str, df: DataFrame) -> None:
        """Add a few rows, as one file, to an unpartitioned table."""
        df.coalesce(1).write.mode("append").parquet(self.path(name))
        self._written(name)
