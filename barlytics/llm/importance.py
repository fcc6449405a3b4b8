"""Choosing the documents that look most like a target text collection.

Words and runs of words are hashed into buckets. A bucket's *gain* is the logarithm of how much more frequent it is in
the target than in the corpus, a document's weight is the mean gain of its features, and seeded Gumbel noise on the weight turns
taking the highest scores into sampling by importance without replacement.

Within a batch of texts, features are interned in an open-addressed table of NumPy arrays: the xxhash64 of a
feature gives its slot, the bytes are compared, and each slot has its bucket and count. Occurrences keep only their slot,
by which they look up gains.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.session import checkpoint_root

BUCKETS = 10_000
GAIN_UNIT = 1000
#: Texts are interned together until they have so many bytes.
PIECE_BYTES = 4_000_000

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
#: Maps A-Z to a-z, keeps word bytes, and makes everything else a space.
_FOLD = bytes(b if b in _WORD_BYTES else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def fold_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and any characters beyond ASCII, with A-Z as lower case; a null text has none."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


def features(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words, joined by one space."""
    found = list(words)
    for n in range(2, longest + 1):
        found += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return found


@dataclass(frozen=True)
class Interned:
    """Features of some texts: the slot of each occurrence, and bucket and count of each slot."""
    slots: np.ndarray
    bucket: np.ndarray
    count: np.ndarray


def intern(found: list[bytes], buckets: int = BUCKETS) -> Interned:
    """Put every feature into an open-addressed table with linear probing.

    All occurrences take their next slot at once: those at a free slot claim it, those that meet their own bytes there
    stay, and the rest go on to the next slot. Equal features always stand at the same slot, so each gets one.
    """
    keys = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    texts = np.empty(len(found), object)
    texts[:] = found
    mask = (1 << max(2 * len(found), 1).bit_length()) - 1
    slots = (keys & np.uint64(mask)).astype(np.int64)
    owner = np.full(mask + 1, -1, np.int64)
    moving = np.arange(len(found))
    while moving.size:
        at = slots[moving]
        free = owner[at] < 0
        owner[at[free]] = moving[free]
        held = owner[at]
        same = keys[held] == keys[moving]
        same[same] = texts[held[same]] == texts[moving[same]]
        moving = moving[~same]
        slots[moving] = (slots[moving] + 1) & mask
    bucket = np.zeros(mask + 1, np.int64)
    used = np.flatnonzero(owner >= 0)
    bucket[used] = [zlib.crc32(text) % buckets for text in texts[owner[used]]]
    return Interned(slots, bucket, np.bincount(slots, minlength=mask + 1))


def _pieces(texts: list[str | None]) -> Iterator[list[str | None]]:
    piece, size = [], 0
    for text in texts:
        piece.append(text)
        size += len(text or "")
        if size >= PIECE_BYTES:
            yield piece
            piece, size = [], 0
    yield piece


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of ``text`` fall into each bucket, over all rows.

    Tasks add up their own counts, so a row for each task and bucket is shuffled and one for each bucket comes back.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in _pieces(batch["text"].to_pylist()):
                table = intern([f for text in piece for f in features(fold_words(text), longest)], buckets)
                total += np.bincount(table.bucket, table.count, buckets).astype(np.int64)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": met, "n": total[met]})

    counts = np.zeros(buckets, np.int64)
    summed = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in summed.collect():  # one row a bucket, whatever the size of the corpus
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths, rounded down, with one feature added to every bucket of both sides."""
    all_corpus, all_target = float(corpus.sum() + corpus.size), float(target.sum() + target.size)
    return np.array([
        math.floor(GAIN_UNIT * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of each row: the mean gain of its features, rounded down."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, sizes, weights = [], [], []
            for piece in _pieces(batch["text"].to_pylist()):
                words = [fold_words(text) for text in piece]
                found = [features(own, longest) for own in words]
                size = np.array([len(f) for f in found], np.int64)
                table = intern([f for one in found for f in one], gain.size)
                sums = np.concatenate(([0], np.cumsum(gain[table.bucket][table.slots])))
                ends = np.cumsum(size)
                weights.append((sums[ends] - sums[ends - size]) // np.maximum(size, 1))
                sizes.append(size)
                n_words.append(np.array([len(own) for own in words], np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_words": np.concatenate(n_words),
                "n_features": np.concatenate(sizes), "weight": np.concatenate(weights)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` in 100 of the documents, those like ``target`` with a higher chance.

    Takes ``doc_id`` (integer) and ``text``, and ``text`` of ``target``; other columns are ignored. Returns one row for
    each row of ``docs``: ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``, which is 1, 2, 3, ... for the drawn
    documents by descending score, ties by smaller id, and null for the others. Documents under ``min_words`` words are never
    drawn and don't count for the share. Null and empty texts have no features and weight 0. Rows that repeat an id get the
    same noise and are ranked one after the other. With an empty target, rarer features have the higher gain.
    """
    checkpoint_root(docs.sparkSession)
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    drawn = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), F.lit(8)), 16, 10)
    noise = F.floor(-GAIN_UNIT * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    scored = weigh(docs, gain, longest).withColumn("score", F.col("weight") + noise).checkpoint()

    # Scores are whole numbers within a fixed range, so one row for each score places all documents, however many there are.
    eligible = F.col("n_words") >= min_words
    by_score = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    better = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = by_score.select("score", F.coalesce(F.sum("n").over(better), F.lit(0)).alias("before"))
    wanted = (scored.where(eligible).count() * percent) // 100
    taken = (
        scored.where(eligible).join(places.where(F.col("before") < wanted), "score")
        .withColumn("rank", F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())))
    )
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    lowest = places.where(F.col("before") < wanted).agg(F.min("score")).first()[0]
    others = scored.where(~eligible | (F.col("score") < lowest) if lowest is not None else F.lit(True))
    return taken.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).cast("long").alias("rank")).unionByName(
        others.select(*columns, F.lit(None).cast("long").alias("rank")))
