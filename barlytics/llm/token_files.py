"""Token ids in as few bits as the vocabulary needs, in files that can be read from any place.

A token table is a folder with two Parquet tables:

``blocks``  runs of whole documents in order of their id: ``part`` and ``block`` give the order, ``first`` is the number of ids
            before the block in its part, ``doc_ids`` and ``sizes`` name its documents and their numbers of ids, and ``packed`` has all
            ids one after the other, ``bits`` bits each, the highest bit first.
``parts``   ``start``, the number of ids before each part, and ``n_ids``, its own.

Ids have a fixed width, so id ``i`` of a block stands at bit ``i * bits``, and any stretch is unpacked without the rest.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Text in one part, which a task encodes and writes.
PART_BYTES = 32_000_000
#: A block ends with the document that brings it to so many ids.
BLOCK_IDS = 1 << 16
#: Words whose ids a worker remembers; beyond that it starts anew.
KNOWN_WORDS = 1 << 20
#: Ids packed or unpacked in one go: a multiple of eight, so that each go ends with a whole byte.
STEP = 1 << 16

BLOCKS = "part int, block int, first long, bits int, doc_ids array<long>, sizes array<long>, packed binary"
_LIST = pa.list_(pa.int64())
_BLOCKS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("bits", pa.int32()),
                     ("doc_ids", _LIST), ("sizes", _LIST), ("packed", pa.binary())])


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` one after the other in ``bits`` bits each; the last byte is filled with zeros."""
    parts = []
    for at in range(0, ids.size, STEP):
        wide = ids[at:at + STEP].astype(">u4").view(np.uint8).reshape(-1, 4)
        parts.append(np.packbits(np.unpackbits(wide, axis=1)[:, 32 - bits:]).tobytes())
    return b"".join(parts)


def unpack(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from number ``first`` on, without touching the bytes of the others."""
    ids = np.zeros(count, np.uint32)
    for at in range(0, count, STEP):
        n, bit = min(STEP, count - at), (first + at) * bits
        stretch = np.frombuffer(packed, np.uint8, (bit + n * bits + 7) // 8 - bit // 8, bit // 8)
        wide = np.zeros((n, 32), np.uint8)
        wide[:, 32 - bits:] = np.unpackbits(stretch)[bit % 8:bit % 8 + n * bits].reshape(n, bits)
        ids[at:at + n] = np.packbits(wide, axis=1).view(">u4")[:, 0]
    return ids


class Encoder:
    """Texts to ids with a tokenizer file.

    With ``by_word``, every distinct word is encoded once and remembered. That gives the same ids, several times
    faster, for tokenizers that drop white space and never join what it separates.
    """

    def __init__(self, path: str, by_word: bool):
        # Spark runs a task on every core; the tokenizer's own threads would only get in their way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.by_word, self.known = Tokenizer.from_file(path), by_word, {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str | None) -> np.ndarray:
        if not self.by_word:
            return np.frombuffer(self._ids([text or ""])[0], np.uint32)
        words = (text or "").encode("utf-8", "replace").split()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        if new := list(set(words).difference(self.known)):
            self.known.update(zip(new, self._ids([word.decode() for word in new])))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)


@lru_cache(maxsize=1)
def _encoder(path: str, by_word: bool) -> Encoder:
    """One encoder for all tasks of a worker, which then know the words of those before."""
    return Encoder(path, by_word)


def write_token_table(docs: DataFrame, root: str, tokenizer_path: str, end_id: int, by_word: bool = False,
                      block_ids: int = BLOCK_IDS) -> None:
    """Encode ``text`` of every row, put ``end_id`` after it, and write a token table to the new folder ``root``.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored. Documents follow each other by ascending id, rows that
    repeat an id by a hash of their text, and rows without an id come first. Null and empty texts have only the end id.
    Special tokens are not added; where a text spells one out, the tokenizer file decides. The file must be readable on every executor.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(math.ceil((size + 1) / PART_BYTES), docs.sparkSession.sparkContext.defaultParallelism)
    highest = max(Tokenizer.from_file(tokenizer_path).get_vocab_size() - 1, end_id)
    bits = max(highest.bit_length(), 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, first = TaskContext.get().partitionId(), 0, 0
        encoder, end = _encoder(tokenizer_path, by_word), np.array([end_id], np.uint32)
        doc_ids, held, n = [], [], 0

        def finished() -> pa.RecordBatch:
            row = {"part": part, "block": block, "first": first, "bits": bits, "doc_ids": doc_ids,
                   "sizes": [ids.size for ids in held], "packed": pack(np.concatenate(held), bits)}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCKS)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                held.append(np.append(encoder.encode(text.as_py()), end))
                n += held[-1].size
                if n >= block_ids:
                    yield finished()
                    block, first, doc_ids, held, n = block + 1, first + n, [], [], 0
        if held:
            yield finished()

    order = ["doc_id", F.xxhash64("text")]
    # The row number splits an id that very many rows repeat.
    ranges = docs.repartitionByRange(parts, *order, F.monotonically_increasing_id())
    ranges.sortWithinPartitions(*order).mapInArrow(encode, BLOCKS).write.parquet(f"{root}/blocks")

    blocks = docs.sparkSession.read.schema(BLOCKS).parquet(f"{root}/blocks")
    # One row for each part, that is for PART_BYTES of text.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ids = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    blocks.groupBy("part").agg(F.sum(ids).alias("n_ids")).select(
        "part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"), "n_ids").write.parquet(f"{root}/parts")


def read_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The blocks of a token table with ``start``, the number of ids before each in the whole table."""
    parts = spark.read.parquet(f"{root}/parts").select("part", F.col("start").alias("part_start"))
    return spark.read.schema(BLOCKS).parquet(f"{root}/blocks").join(parts, "part").withColumn(
        "start", F.col("part_start") + F.col("first")).drop("part_start")


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before it in the table), ``n_tokens`` and ``ids`` (32-bit, little-endian) of every document."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, bits, doc_ids, sizes, packed in zip(*(batch[c] for c in ("start", "bits", "doc_ids", "sizes", "packed"))):
                size = np.array(sizes.as_py(), np.int64)
                ends = np.cumsum(size)
                ids = unpack(packed.as_py(), bits.as_py(), 0, int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids.as_py(), pa.int64()), "start": ends - size + start.as_py(), "n_tokens": size,
                    "ids": pa.array([ids[end - n:end].tobytes() for n, end in zip(size.tolist(), ends.tolist())], pa.binary())})

    return read_blocks(spark, root).select("start", "bits", "doc_ids", "sizes", "packed").mapInArrow(
        split, "doc_id long, start long, n_tokens long, ids binary")


def read_stretch(spark: SparkSession, root: str, start: int, count: int) -> np.ndarray:
    """The ids from number ``start`` on, across documents; fewer than ``count`` at the end of the table.

    Parts and blocks elsewhere are ruled out by their offsets, and of the others only the bytes asked for are unpacked.
    """
    parts = spark.read.parquet(f"{root}/parts").where((F.col("start") < start + count) & (F.col("start") + F.col("n_ids") > start)).collect()
    starts = {row["part"]: row["start"] for row in parts}
    found = []
    blocks = spark.read.schema(BLOCKS).parquet(f"{root}/blocks").where(F.col("part").isin(list(starts)))
    ids = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    for part, at in sorted(starts.items()):
        here = (F.col("part") == part) & (F.col("first") < start + count - at) & (F.col("first") + ids > start - at)
        for row in blocks.where(here).orderBy("block").collect():
            skip = max(start - at - row["first"], 0)
            wanted = min(sum(row["sizes"]), start + count - at - row["first"]) - skip
            found.append(unpack(row["packed"], row["bits"], skip, wanted))
    return np.concatenate([np.empty(0, np.uint32), *found])
