"""The corpus pipeline: from raw documents to a filtered, mixed and sharded training set.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written and read again as the next
stage's documents. Stages return the columns of the documents that they keep; the last one adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import decontamination, jobs, mixing, sharding, simhash, toxicity
from barlytics.llm.words import read_table
from barlytics.session import new_run_root


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold; null and empty texts stay."""
    model = jobs.toxicity_model(spark, tables_dir)
    return docs.where(toxicity.score(docs["text"], model) < toxicity.SCORE_AT_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, or one without an id if none has any.

    Rows are told apart by id and text together, so an id that stands on different texts loses none of them.
    """
    row = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    groups = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle=3, max_distance=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", row).join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark text in them, whether they have an id or not.

    Rows are told apart by a 64-bit hash of id and text. A clean one is lost if it shares that of a leak, which at a
    billion documents and a million leaks has a chance of one in ten thousand.
    """
    row = F.xxhash64("doc_id", "text")
    leaks = decontamination.find_benchmark_passages(
        docs.select(row.alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", row).join(leaks, "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: a row taken twice appears twice, one not taken is left out."""
    row = F.xxhash64("doc_id", "text", "source")
    copies = mixing.mix_sources(docs.select(row.alias("doc_id"), "text", "source")).groupBy(F.col("doc_id").alias("_row")).agg(
        F.max("copies").alias("_copies"))
    again = docs.withColumn("_row", row).join(copies, "_row")
    return again.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy")).drop("_copy")


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their ``shard``, 24 of near equal size."""
    placed = sharding.update_map(docs, new_run_root(spark, "slot-map"), shards=24).drop("ahead")
    slotted = docs.drop("shard").withColumn("virtual_slot", sharding.virtual_slot())
    return slotted.join(F.broadcast(placed), "virtual_slot").drop("virtual_slot")  # one row a slot


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each result written to the shared folder and read again."""
    root = new_run_root(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
