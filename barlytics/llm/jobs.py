"""Jobs over a folder of tables: each applies one operator to a whole table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import (decontamination, divergence, importance, licenses, mixing, sharding, simhash, substrings, token_files,
                           toxicity, url_rules)
from barlytics.llm.words import read_table
from barlytics.session import new_run_root


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half corpora takes, sources weighted 5, 2, 1 in turn."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, whose labels no model sees; rows without an id aren't in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel | None:
    """The model learned from the labelled documents that aren't held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return toxicity.fit(read_table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score and verdict for every document."""
    docs = read_table(spark, tables_dir, "documents")
    score = toxicity.score(F.col("text"), toxicity_model(spark, tables_dir))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.SCORE_AT_THRESHOLD).cast("int"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that each document is, and those that its lines name."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without word sequences of 35 and more that occur twice, as a digest."""
    return substrings.remove_repeated_windows(read_table(spark, tables_dir, "documents"), width=35).select(
        "doc_id", "n_words", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"), "removed")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, max_distance=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark text, with the item and where it starts."""
    return decontamination.find_benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal size, with each one's place in its shard."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), new_run_root(spark, "slot-map"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by fixed rules or by rules mined from what those decide."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and a verdict for each document by how far it is from its language."""
    return divergence.quality_rules(read_table(spark, tables_dir, "documents"))


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents drawn for being like the benchmark texts, with every document's weight and score."""
    return importance.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def token_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's ids stand in a token table of all documents, with their checksum as read back from it.

    The tokenizer file is ``word_bpe_49k.json`` in ``tokenizer_dir``, which defaults to the environment's ``TOKENIZER_DIR``.
    """
    root = new_run_root(spark, "tokens")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # This tokenizer drops white space, so words can be encoded one by one.
    token_files.write_token_table(read_table(spark, tables_dir, "documents"), root, path, end_id=1, by_word=True)
    return token_files.read_documents(spark, root).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
