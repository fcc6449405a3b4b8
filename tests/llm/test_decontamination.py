"""Benchmark search against edit distances worked out cell by cell, and its memory on repeated phrases."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from barlytics.llm import decontamination as search
from tests.llm.rows import documents, prose


def fewest_edits(passage: str, text: str) -> int:
    """Edits between the passage and the stretch of the text that is most like it."""
    row = [0] * (len(text) + 1)
    for i, char in enumerate(passage, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (char != other)))
    return min(row)


def prepared(passages):
    block = search.build_block(list(enumerate(passages)))
    seen = np.zeros(1 << search.FILTER_BITS, bool)
    seen[block.grams >> np.uint64(64 - search.FILTER_BITS)] = True
    return block, seen


def test_finds_all_passages_within_their_edits_and_no_others(monkeypatch):
    monkeypatch.setattr(search, "PIECE_CHARS", 64)
    monkeypatch.setattr(search, "PAIRS", 16)
    rng = random.Random(3)
    passages = [prose(n, n, 60) for n in (6, 20, 40, 41)] + [prose(20, 20, 60)]
    block, seen = prepared(passages)
    for n in range(40):
        part = list(rng.choice(passages))
        for _ in range(rng.randrange(0, 9)):
            at = rng.randrange(len(part))
            part[at:at + rng.randrange(2)] = rng.choice(["", "q", "z"])
        text = search.normal_form(prose(rng.randrange(30), n, 60) + " " + "".join(part) + " " + prose(rng.randrange(30), -n, 60))
        expected = {i: edits for i, p in enumerate(passages) if (edits := fewest_edits(p, text)) <= block.edits[i]}
        assert {item: edits for item, _, edits, _ in search.find_passages(text, block, seen)} == expected


def test_a_phrase_repeated_on_both_sides_takes_bounded_memory():
    phrase = "all of the above and none of the following answers are right "
    block, seen = prepared([phrase + prose(60, n) for n in range(500)])
    text = "".join(phrase + prose(5, -n) + " " for n in range(500))
    tracemalloc.start()
    search.find_passages(text, block, seen)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250_000_000


def test_short_items_match_as_whole_words_if_asked(spark):
    docs = documents(spark, ["What is 2+2?", "somewhat is 2 2", "is 2 2 2", "", None])
    benchmark = spark.createDataFrame([(7, "is 2+2"), (8, " ? "), (9, None)], "item_id long, text string")
    found = lambda **how: sorted(tuple(r)[:4] for r in search.find_benchmark_passages(docs, benchmark, **how).collect())
    assert found() == []
    assert found(short_items=True) == [(0, 7, 5, 0), (1, 7, 9, 0), (2, 7, 0, 0)]
