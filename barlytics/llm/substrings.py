"""Removal of word sequences that occur more than once in a corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp hash, Spark counts
the hashes over the whole corpus, and the words of repeated windows go.
Documents are dealt by id and text into *chunks* of a few megabytes, which a task handles
at a time. A chunk sends each of its hashes once, with a note of whether it has it
twice itself, to the *bucket* for that range of hashes. So a passage found in a
third of all documents costs a bucket one entry a chunk, not one an occurrence. The
bucket answers with one bit a hash. The chunk then computes its hashes anew, which
is cheaper than moving their positions, and cuts the words that repeated windows cover.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.words import hash_words, rolling_hashes, split_words

CHUNK_BYTES = 2_000_000
#: A bucket is sized for the hashes of so many bytes of text; there is at most one hash for two bytes.
BUCKET_BYTES = 6_000_000

RESULT = "doc_id long, n_words long, removed array<struct<start: int, end: int>>, kept_text string"


def _unique_hashes(texts: list, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of all windows in a chunk, and which of them it has more than once."""
    parts = [rolling_hashes(hash_words(split_words(text)), width) for text in texts]
    hashes, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *parts]), return_counts=True)
    return hashes, counts > 1


def _bucket_runs(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that sorted hashes fall into, and the hashes' places where each begins and the last one ends."""
    half = np.uint64(32)
    number = (hashes >> half) * np.uint64(buckets) >> half
    full, first = np.unique(number, return_index=True)
    return full.astype(np.int64), np.append(first, hashes.size)


def spans(covered: np.ndarray) -> list[dict]:
    """The maximal runs of true values as start (included) and end (excluded)."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], covered, [False])).astype(np.int8)))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def remove_repeated_windows(docs: DataFrame, width: int = 35) -> DataFrame:
    """Each document without the words that a repeated window covers.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored. A window is repeated
    if its word sequence also starts anywhere else, in the same document or another; all of its
    occurrences go, the first included. Windows are judged on the texts as given. Returns one row
    per input row: ``doc_id``, ``n_words``, ``removed`` (maximal word intervals, end excluded) and
    ``kept_text`` (the other words joined by one space). Null and empty texts have no words and
    give an empty ``kept_text``; texts shorter than a window stay whole; rows that repeat a
    ``doc_id`` count as separate documents.

    A window is taken for repeated by its 64-bit hash: the chance that a unique one is removed is
    the number of windows in the corpus divided by 2**64.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = math.ceil((size + 1) / CHUNK_BYTES), math.ceil((size + 1) / BUCKET_BYTES)
    chunked = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))

    def send(table: pa.Table) -> pa.Table:
        hashes, twice = _unique_hashes(table["text"].to_pylist(), width)
        full, edges = _bucket_runs(hashes, buckets)
        runs = list(zip(edges, edges[1:]))
        return pa.table({
            "bucket": pa.array(full, pa.int64()),
            "chunk": pa.array(np.full(full.size, table["chunk"][0].as_py()), pa.int64()),
            "hashes": pa.array([hashes[a:b].tobytes() for a, b in runs], pa.binary()),
            "twice": pa.array([np.packbits(twice[a:b]).tobytes() for a, b in runs], pa.binary()),
        })

    def count(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        twice = [np.unpackbits(np.frombuffer(x, np.uint8), count=p.size)
                 for x, p in zip(table["twice"].to_pylist(), parts)]
        _, where, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        inside = np.zeros(counts.size, bool)
        inside[where[np.concatenate(twice) > 0]] = True
        repeated = np.split(((counts > 1) | inside)[where], np.cumsum([p.size for p in parts])[:-1])
        return pa.table({
            "chunk": table["chunk"], "bucket": table["bucket"],
            "repeated": pa.array([np.packbits(x).tobytes() for x in repeated], pa.binary()),
        })

    def cut(documents: pa.Table, answers: pa.Table) -> pa.Table:
        texts = documents["text"].to_pylist()
        hashes, _ = _unique_hashes(texts, width)
        full, edges = _bucket_runs(hashes, buckets)
        answer = dict(zip(answers["bucket"].to_pylist(), answers["repeated"].to_pylist()))
        bits = [np.unpackbits(np.frombuffer(answer[b], np.uint8), count=n) for b, n in zip(full.tolist(), np.diff(edges))]
        repeated = hashes[np.concatenate([np.empty(0, np.uint8), *bits]) > 0]
        rows = []
        for doc_id, text in zip(documents["doc_id"].to_pylist(), texts):
            words = split_words(text)
            own = rolling_hashes(hash_words(words), width) if repeated.size else np.empty(0, np.uint64)
            starts = np.flatnonzero(_among(own, repeated))
            steps = np.zeros(len(words) + 1, np.int32)
            steps[starts] += 1
            np.subtract.at(steps, starts + width, 1)
            covered = np.cumsum(steps[:-1]) > 0
            rows.append({"doc_id": doc_id, "n_words": len(words), "removed": spans(covered),
                         "kept_text": b" ".join(compress(words, ~covered)).decode()})
        return pa.Table.from_pylist(rows, schema=RESULT_ARROW)

    answers = (
        chunked.groupBy("chunk").applyInArrow(send, "bucket long, chunk long, hashes binary, twice binary")
        .groupBy("bucket").applyInArrow(count, "chunk long, bucket long, repeated binary")
    )
    return chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(cut, RESULT)


RESULT_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept_text", pa.string()),
])


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not values.size or not known.size:
        return np.zeros(values.size, bool)
    return known[np.minimum(np.searchsorted(known, values), known.size - 1)] == values
