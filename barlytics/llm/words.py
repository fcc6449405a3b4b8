"""What the text operators share: the definition of a word, and hashes of word sequences.

A word is a longest run of characters other than the space and the control
characters from tab to carriage return. ``bytes.split()`` cuts at exactly those
six, so Python code splits the UTF-8 form of a text; a null text has no words.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd multiplier has an inverse modulo 2**64, which lets a sum of earlier terms be shifted back.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def split_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash a word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes (modulo 2**64) of all ``width`` consecutive items; none if there are fewer.

    Equal runs of items hash equal wherever they stand, in this array or another.
    """
    n = items.size - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up = np.cumprod(np.full(n, BASE, np.uint64))
    down = np.cumprod(np.full(items.size, INVERSE, np.uint64))
    sums = np.zeros(items.size + 1, np.uint64)
    np.cumsum(items * down, out=sums[1:])
    return (sums[width:] - sums[:-width]) * up
