"""Small tables made for the tests, and helpers that several of them use."""

from __future__ import annotations

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, score string, component_id string"


def documents(spark, texts, sources=None):
    """A documents table with extra columns whose names clash with those that operators make."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, "en", s, len(t or ""), 7, "x", "y") for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def prose(words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


ODD_TEXTS = [None, "", " \n\t ", "one", "one", "é ü \x85 x", "a\nb\r\nc"]
