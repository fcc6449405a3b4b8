"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are cut into ``max_distance + 2`` blocks of bits. Two fingerprints within
``max_distance`` bits leave at least two blocks untouched, so they meet in at least one group
of those that share two blocks. Within a group, links are followed from one fingerprint to
the next, and each linked fingerprint is tied to the first of its set, never to all others. A
group holds distinct fingerprints only, so exact copies, however many, cost nothing there.

Many near copies of one text can still crowd a group. Its fingerprints are then cut again, in the bits
that they need not share, by the same rule. As the free bits get fewer each time, so do the fingerprints
that a group can hold, and no pair within the distance is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.components import connected_components
from barlytics.llm.words import split_words
from barlytics.session import checkpoint_root

BITS = 64
SHINGLES_AT_ONCE = 1 << 15
#: A group of more distinct fingerprints than this is divided.
CROWDED = 1 << 14


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The text's fingerprint as a signed 64-bit integer; 0 for a text without words."""
    words = [word.lower() for word in split_words(text)]  # of bytes: only A-Z change
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - shingle + 1, 1)
    ends = ends[-n:].tolist()
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts[:n].tolist(), ends)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = hashes[at:at + SHINGLES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text)


def finer_masks(mask: int, max_distance: int) -> list[int]:
    """Bit masks that add to ``mask`` two of the blocks into which its other bits are cut.

    Masks are signed integers. Any two close fingerprints that agree under ``mask`` agree under one of them at least.
    """
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    blocks = [sum(1 << int(bit) for bit in part) for part in np.array_split(free, max_distance + 2)]
    finer = [mask % (1 << BITS) | a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in finer]


def block_groups(distinct: DataFrame, max_distance: int, crowded: int = CROWDED) -> DataFrame:
    """Groups of fingerprints (``members``) such that any two close ones are in one group together.

    ``distinct`` has each ``fingerprint`` once. No group has more than ``crowded`` members, or than
    ``2 ** (max_distance + 2)`` if that is more.
    """
    crowded = max(crowded, 1 << (max_distance + 2))
    members, masks, groups = distinct.select("fingerprint", F.lit(0).alias("mask")), [0], None
    while masks:
        finer = F.create_map(*[F.lit(x) for mask in masks for x in (mask, finer_masks(mask, max_distance))])
        blocks = members.select("fingerprint", F.explode(finer[F.col("mask")]).alias("mask")).withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        if masks != [0]:
            blocks = blocks.distinct()  # several masks can have a finer one in common
        large = blocks.groupBy("mask", "bits").agg(F.count("*").alias("n")).where(F.col("n") > crowded).select("mask", "bits").checkpoint()
        masks = [r["mask"] for r in large.select("mask").distinct().collect()]
        small = blocks.join(large, ["mask", "bits"], "left_anti") if masks else blocks
        found = small.groupBy("mask", "bits").agg(F.collect_list("fingerprint").alias("members")).where(
            F.size("members") > 1).select("members")
        groups = found if groups is None else groups.unionByName(found)
        members = blocks.join(large, ["mask", "bits"], "left_semi").select("fingerprint", "mask")
    return groups


def close_links(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Ties between distinct fingerprints that connect just those which chains of close pairs connect."""
    ties, rest = [], np.unique(values).view(np.uint64)  # bits of a signed number are counted without its sign
    while rest.size > 1:
        first, rest = rest[0], rest[1:]
        waiting = [first]
        while waiting and rest.size:
            near = np.bitwise_count(rest ^ waiting.pop()) <= max_distance
            if near.any():
                found = rest[near]
                ties += [(x, int(first.view(np.int64))) for x in found.view(np.int64).tolist()]
                waiting.extend(found)
                rest = rest[~near]
    return ties


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed integer) and ``component_id`` for each row of ``docs``.

    A component holds the documents that chains of fingerprints within ``max_distance`` bits
    connect; its id is the smallest ``doc_id`` in it. Texts without words, null ones included,
    have fingerprint zero and are linked like any other. Null ids are ignored when the smallest is
    sought; rows that repeat an id or a text fall into one component if their fingerprints link.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ties = [tie for group in batch["members"] for tie in close_links(np.asarray(group, np.int64), max_distance)]
            yield pd.DataFrame(ties, columns=["a", "b"], dtype="int64")

    links = block_groups(distinct.select("fingerprint"), max_distance).mapInPandas(link, "a long, b long")
    linked = distinct.join(connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    linked = linked.join(smallest, "component").select("fingerprint", "linked_id")
    ids = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id"))
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")
