"""Documents that contain a benchmark passage, allowing for a few edits.

By the q-gram lemma, a passage of m characters and any text within k edits of it share at least m + 1 - q(k + 1)
substrings of q characters, on diagonals (place in the text minus place in the passage) no more than k apart. The
scan counts shared q-grams in overlapping bands of diagonals, keeps the regions that reach the bound, and aligns
the passage there in a band as wide as the edits allow. Benchmarks are read in blocks of bounded size;
each block is sent to all executors and every document is held against it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.words import rolling_hashes

Q = 16
EDIT_SHARE = 0.04
#: Characters of benchmark text in one block, which bounds what executors receive at once.
BLOCK_CHARS = 2_000_000
#: Characters of a document whose q-grams are looked up at once.
PIECE_CHARS = 1 << 16
#: Pairs of equal q-grams that are counted at once.
PAIRS = 1 << 21
#: More bands than any text has.
BANDS = 1 << 40
FILTER_BITS = 22

MATCHES = "doc_id long, item_id long, start long, edits int, shared_grams int"


def normal_form(text: str | None) -> str:
    """Lower-case letters and digits with single spaces between the words."""
    return re.sub(r"[\W_]+", " ", text.lower()).strip() if text else ""


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)


@dataclass(frozen=True)
class Block:
    """Benchmark passages with their q-grams in order of their hash."""
    ids: list[int]
    texts: list[str]
    edits: np.ndarray  # allowed for each passage
    needed: np.ndarray  # shared q-grams that the lemma asks of each
    grams: np.ndarray  # hashes, sorted
    items: np.ndarray  # the passage of each hash
    places: np.ndarray  # and its place there


def build_block(passages: list[tuple[int, str]]) -> Block:
    texts = [text for _, text in passages]
    sizes = np.array([len(t) for t in texts], np.int64)
    edits = np.minimum((sizes * EDIT_SHARE).astype(int), sizes // Q - 1)
    hashes = [rolling_hashes(codes(t), Q) for t in texts]
    grams = np.concatenate([np.empty(0, np.uint64), *hashes])
    items = np.repeat(np.arange(len(texts)), np.array([h.size for h in hashes], np.int64))
    places = np.concatenate([np.empty(0, np.int64), *[np.arange(h.size) for h in hashes]])
    order = np.argsort(grams, kind="stable")
    return Block([i for i, _ in passages], texts, edits, sizes + 1 - Q * (edits + 1), grams[order], items[order], places[order])


def shared_grams(text: np.ndarray, block: Block, seen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Passage and diagonal of every q-gram that the text shares with the block, in portions in order of their place in
    the text; with each comes a place that all later ones have reached."""
    for at in range(0, text.size - Q + 1, PIECE_CHARS):
        grams = rolling_hashes(text[at:at + PIECE_CHARS + Q - 1], Q)
        likely = np.flatnonzero(seen[grams >> np.uint64(64 - FILTER_BITS)])
        first = np.searchsorted(block.grams, grams[likely])
        number = np.searchsorted(block.grams, grams[likely], "right") - first
        likely, first, number = (x[number > 0] for x in (likely, first, number))
        cuts = np.flatnonzero(np.diff(np.cumsum(number) // PAIRS)) + 1
        for places, begin, n in zip(*(np.split(x, cuts) for x in (likely + at, first, number))):
            if places.size:
                which = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
                yield block.items[which], np.repeat(places, n) - block.places[which], int(places[-1])


def candidate_bands(shared: Iterator[tuple[np.ndarray, np.ndarray, int]], block: Block) -> Iterator[tuple[int, int, int]]:
    """Passage, first diagonal and count of each band with enough shared q-grams.

    A band is ``2 (k + 1)`` diagonals wide and starts every ``k + 1``, so any ``k + 1`` neighbours lie in one together. A band is settled once
    the text has passed it by the passage's length, so only the counts of a stretch of text are held, however often a phrase comes back.
    """
    sizes = np.array([len(text) for text in block.texts], np.int64)
    held = counts = np.empty(0, np.int64)  # passage and band as one number

    def settled(done: np.ndarray) -> Iterator[tuple[int, int, int]]:
        items, bands = held[done] // BANDS, held[done] % BANDS - BANDS // 2
        enough = counts[done] >= block.needed[items]
        for item, band, count in zip(items[enough].tolist(), bands[enough].tolist(), counts[done][enough].tolist()):
            yield item, band * int(block.edits[item] + 1), count

    for items, diagonals, reached in shared:
        found = items * BANDS + np.floor_divide(diagonals, block.edits[items] + 1) + BANDS // 2
        found, n = np.unique(np.concatenate([found, found - 1]), return_counts=True)
        held, where = np.unique(np.concatenate([held, found]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, n])).astype(np.int64)
        items, bands = held // BANDS, held % BANDS - BANDS // 2
        done = (bands + 2) * (block.edits[items] + 1) + sizes[items] < reached
        yield from settled(done)
        held, counts = held[~done], counts[~done]
    yield from settled(np.ones(counts.size, bool))


def banded_edits(passage: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int]:
    """Fewest edits between the passage and any stretch of ``text``, and where that stretch ends.

    Row i of the table covers text places i to i + band, as a match runs along the region's diagonals.
    """
    width = text.size - passage.size + 1
    slots = np.arange(width)
    row = np.zeros(width, np.int64)  # the match may start anywhere
    for i, char in enumerate(passage):
        match = row + (text[i:i + width] != char)
        match[:-1] = np.minimum(match[:-1], row[1:] + 1)
        row = np.minimum.accumulate(match - slots) + slots
        if row.min() > most:
            break
    end = int(np.argmin(row))
    return int(row[end]), end + passage.size


def find_short(text: str, short: dict[str, list[int]]) -> list[tuple[int, int, int, int]]:
    """Item id and first start of each passage of ``short`` that stands in a normal-form text as whole words, with no edits."""
    sizes, found = sorted(set(map(len, short))), {}
    for start in (0, *(m.end() for m in re.finditer(" ", text))) if short else ():
        for size in sizes:
            if text[start + size:start + size + 1] in ("", " ") and (ids := short.get(text[start:start + size])):
                for item in ids:
                    found.setdefault(item, start)
    return [(item, start, 0, 0) for item, start in found.items()]


def find_passages(text: str, block: Block, seen: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Item id, start, edits and shared q-grams of the best match of each passage in a normal-form text."""
    chars = codes(text)
    best: dict[int, tuple[int, int, int]] = {}
    for item, diagonal, count in candidate_bands(shared_grams(chars, block, seen), block):
        most, size = int(block.edits[item]), len(block.texts[item])
        if best.get(item, (most + 1,))[0] == 0:
            continue
        # The band's diagonals and as many on either side as there may be edits, also where the text has ended.
        start, stop = diagonal - most, diagonal + 3 * most + 2 + size
        region = np.pad(chars[max(start, 0):max(stop, 0)], (max(-start, 0), max(stop - chars.size, 0)))
        edits, end = banded_edits(codes(block.texts[item]), region, most)
        if edits <= most:
            best[item] = min(best.get(item, (most + 1, 0, 0)), (edits, max(start + end - size, 0), count))
    return [(block.ids[item], start, edits, count) for item, (edits, start, count) in best.items()]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, short_items: bool = False) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document contains the benchmark text.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``. Case, punctuation and white space don't count; 4 in
    100 characters may differ. Returns one row for each document row and item, with ``start`` (character of the
    document's normal form), ``edits`` and ``shared_grams``. Null and empty texts match nothing, nor do items shorter
    than 16 characters, which clean text contains by chance; with ``short_items`` they match where they stand as whole words without edits. An item listed twice is reported twice. Every document
    is compared whole.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], MATCHES)
    for passages in _blocks(benchmark, 1 if short_items else Q):
        sent = spark.sparkContext.broadcast(passages)

        def scan(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            block, seen = build_block([(i, t) for i, t in sent.value if len(t) >= Q]), np.zeros(1 << FILTER_BITS, bool)
            seen[block.grams >> np.uint64(64 - FILTER_BITS)] = True
            short: dict[str, list[int]] = {}
            for item_id, text in sent.value:
                if len(text) < Q:
                    short.setdefault(text, []).append(item_id)
            for batch in batches:
                rows = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"], map(normal_form, batch["text"]))
                        for match in (*find_passages(text, block, seen), *find_short(text, short))]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "edits", "shared_grams"])

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, MATCHES))
    return found


def _blocks(benchmark: DataFrame, least: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        if len(text := normal_form(text)) < least:
            continue
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block
