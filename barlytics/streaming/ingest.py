"""Upsert landed vendor files into the raw price table as they arrive.

A file-source stream over the landing folder with a declared schema; each
micro-batch sets unusable rows aside and upserts the usable ones into the raw
table. Run with ``availableNow`` it processes every file that arrived since the
last run and stops; the checkpoint makes a restart skip processed files.

Bars cannot be windowed in a stream (no ``lag`` or row frames), so the stream
keeps no aggregation state: the winning landed row per key is kept in a table
(``stream_latest``) and each batch merges into it. The winner of a key is the
row with the latest ``landed_at``, then the greatest file name, then the greatest
close, open, high, low and volume (missing lowest), so the result does not
depend on how files are grouped into batches, nor on stops and restarts. No
watermark is used: late backfill files must still land.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.functions import BAR_FIELDS, KEY
from barlytics.operators import ingest
from barlytics.plans.loads import upsert_into_store
from barlytics.sources import schemas
from barlytics.sources.store import TableStore

STATE = "stream_latest"
QUARANTINE = "landing_quarantine"

STATE_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    *[T.StructField(f, T.DoubleType()) for f in BAR_FIELDS],
])
QUARANTINE_SCHEMA = T.StructType([*schemas.BAR_LANDING.fields, T.StructField("reason", T.StringType())])


def set_aside(store: TableStore, flagged: DataFrame, batch_id: int) -> None:
    """Write the rows that have a ``reason``, as they landed. A repeated batch replaces its own rows."""
    bad = flagged.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames(), F.lit(batch_id).alias("batch_id"))
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
        store.path(QUARANTINE)
    )


def merge_batch(store: TableStore, batch: DataFrame, symbols: DataFrame, batch_id: int) -> None:
    """Set a micro-batch's unusable rows aside and upsert its winners into the raw table."""
    flagged = ingest.landed_faults(batch, symbols).checkpoint(eager=True)
    set_aside(store, flagged, batch_id)
    usable = flagged.where(F.col("reason").isNull()).withColumn("ticker", F.col("symbol")).select(*STATE_SCHEMA.fieldNames())
    if usable.isEmpty():
        return
    winners = ingest.last_landed(usable)
    if store.exists(STATE):
        dates = [row[0] for row in winners.select("trade_date").distinct().collect()]
        held = store.read(STATE, schema=STATE_SCHEMA, dates=dates).join(winners.select(*KEY), KEY, "left_semi")
        winners = ingest.last_landed(winners.unionByName(held))
    winners = winners.checkpoint(eager=True)
    upsert_into_store(store, STATE, winners, base=store.spark.createDataFrame([], STATE_SCHEMA))
    upsert_into_store(store, "stock_prices", ingest.to_price_rows(winners, F.col("landed_at")))


def read_new_files(spark: SparkSession, landing_dir: str, checkpoint_dir: str, each: Callable[[DataFrame, int], None],
                   max_files_per_trigger: int | None = None) -> None:
    """Call ``each`` with the rows of every landing file that arrived since the last run, batch by batch, then stop."""
    reader = spark.readStream.schema(schemas.BAR_LANDING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing_dir).writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_ingest(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str,
                  symbols: DataFrame, max_files_per_trigger: int | None = None,
                  then: Callable[[TableStore], object] | None = None) -> DataFrame:
    """Upsert every landing file that arrived since the last run into ``stock_prices``, then stop.

    ``store`` must already hold ``stock_prices``. ``then`` is called after each batch, to bring derived tables up
    to date; if it fails, the batch is repeated by the next run. Returns the raw table after the run.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(store, batch, symbols, batch_id)
        if then:
            then(store)

    read_new_files(spark, landing_dir, checkpoint_dir, each, max_files_per_trigger)
    return store.read("stock_prices")


def stream_quarantine(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str,
                      symbols: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Set aside the unusable rows of every landing file that arrived since the last run; returns all rows set aside so far.

    Rows keep their landed values and get a ``reason``. Every landed row is either here or usable for :func:`stream_ingest`,
    which sets the same rows aside itself.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        set_aside(store, ingest.landed_faults(batch, symbols), batch_id)

    read_new_files(spark, landing_dir, checkpoint_dir, each, max_files_per_trigger)
    if not store.exists(QUARANTINE):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(store.path(QUARANTINE)).select(*QUARANTINE_SCHEMA.fieldNames())
