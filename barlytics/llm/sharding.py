"""Shards of near equal size through fixed virtual slots.

Records are hashed by id into thousands of slots that never change. What changes is the small map
from slot to shard: the first one packs slots by their bytes, and adding shards or evening out moves
single slots, so that most records stay where they are. Every map is a new version in a Parquet folder.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
MAP_SCHEMA = "version int, slot int, shard int"


def virtual_slot(slots: int = SLOTS) -> Column:
    """The slot of a record, by ``doc_id``; rows without one are hashed by ``text``."""
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return F.pmod(key, F.lit(slots)).cast("int")


def record_size() -> Column:
    """The text's UTF-8 bytes (null: none) plus 8 for the id."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")


def pack(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A first map: slots in descending size, each to the shard that has least."""
    heap, placed = [(0, shard) for shard in range(shards)], {}
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        held, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (held + sizes[slot], shard))
    return placed


def rebalance(placed: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The map edited for new sizes or more shards by moving slots from the fullest shard to the emptiest.

    A slot moves only while that narrows the gap between the two, so slots beyond those needed stay.
    """
    if placed and max(placed.values()) >= shards:
        raise ValueError("shards can be added, not removed")
    placed, members, held = dict(placed), defaultdict(list), dict.fromkeys(range(shards), 0)
    for slot, shard in placed.items():
        held[shard] += sizes.get(slot, 0)
        members[shard].append(slot)
    while True:
        full, empty = max(held, key=held.get), min(held, key=held.get)
        gap = held[full] - held[empty]
        fitting = [s for s in members[full] if 0 < sizes.get(s, 0) < gap]
        if not fitting:
            return placed
        slot = min(fitting, key=lambda s: (abs(gap / 2 - sizes[s]), s))
        members[full].remove(slot)
        members[empty].append(slot)
        placed[slot] = empty
        held[full] -= sizes[slot]
        held[empty] += sizes[slot]


def latest_map(spark: SparkSession, folder: str) -> tuple[int, dict[int, int]]:
    """The newest version in ``folder`` and its slot-to-shard map."""
    rows = spark.read.schema(MAP_SCHEMA).parquet(folder)
    version = rows.agg(F.max("version")).first()[0]
    return version, {r["slot"]: r["shard"] for r in rows.where(F.col("version") == version).collect()}


def store_map(spark: SparkSession, folder: str, version: int, placed: dict[int, int]) -> None:
    """Add a version of the map; earlier ones stay."""
    spark.createDataFrame([(version, *x) for x in sorted(placed.items())], MAP_SCHEMA).coalesce(1).write.mode(
        "append").parquet(folder)


def update_map(records: DataFrame, folder: str, shards: int = 24, slots: int = SLOTS) -> DataFrame:
    """Fit the map in ``folder`` to the records' sizes: ``virtual_slot``, ``shard`` and ``ahead``, a row for each slot.

    The first call packs the slots and stores version 1; later calls edit the newest version and store the next.
    ``ahead`` is the number of records in earlier slots of the same shard. The driver sees one sum a slot.
    """
    spark = records.sparkSession
    totals = records.groupBy(virtual_slot(slots).alias("slot")).agg(F.sum(record_size()).alias("size"), F.count("*").alias("n")).collect()
    sizes, counts = dict.fromkeys(range(slots), 0), defaultdict(int)
    for slot, size, n in totals:
        sizes[slot], counts[slot] = size, n
    if _exists(spark, folder):
        version, old = latest_map(spark, folder)
        placed = rebalance(old, sizes, shards)
    else:
        version, placed = 0, pack(sizes, shards)
    store_map(spark, folder, version + 1, placed)
    ahead, rows = defaultdict(int), []
    for slot, shard in sorted(placed.items()):
        rows.append((slot, shard, ahead[shard]))
        ahead[shard] += counts[slot]
    return spark.createDataFrame(rows, "virtual_slot int, shard int, ahead long")


def assign_shards(records: DataFrame, folder: str, shards: int = 24, slots: int = SLOTS) -> DataFrame:
    """Place every record in a shard from 0 to ``shards`` - 1, sizes near equal.

    Takes ``doc_id`` and ``text``, and the ``folder`` that keeps the slot map. Returns a row for each input row:
    ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``position``, the record's place in its
    shard, from 0 without gaps. Null texts count as empty; rows that repeat an id share its shard. An empty table
    gives an empty result.
    """
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    placed = update_map(records, folder, shards, slots)
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.select("doc_id", record_size().alias("size"), crc.alias("text_crc32"), virtual_slot(slots).alias("virtual_slot"))
        .withColumn("rank", F.row_number().over(within) - 1)
        .join(F.broadcast(placed), "virtual_slot")  # one row a slot
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("ahead") + F.col("rank")).alias("position"))
    )


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
