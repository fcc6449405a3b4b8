"""Importance resampling against a plain version of the same rules."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from barlytics.llm import importance
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_buckets(text, buckets, longest=1):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % buckets for run in runs]


def plain_sample(texts, target, percent, min_words, buckets, longest=1):
    """The expected ``doc_id``, ``weight``, ``score`` and ``rank`` of every document."""
    found = [plain_buckets(text, buckets, longest) for text in texts]
    s, t = Counter(b for one in found for b in one), Counter(b for text in target for b in plain_buckets(text, buckets, longest))
    all_s, all_t = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(buckets)]
    rows = []
    for doc_id, one in enumerate(found):
        weight = sum(gain[b] for b in one) // len(one) if one else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = [row for row, text in zip(rows, texts) if len(plain_buckets(text, buckets)) >= min_words]
    best = sorted(able, key=lambda row: (-row[2], row[0]))[:len(able) * percent // 100]
    rank = {row[0]: n for n, row in enumerate(best, 1)}
    return [(*row, rank.get(row[0])) for row in rows]


def sample_of(docs, target, **how):
    return [(r.doc_id, r.weight, r.score, r["rank"])
            for r in importance.resample(docs, target, **how).orderBy("doc_id", "rank").collect()]


def test_equals_the_plain_version_with_odd_texts(spark):
    texts = [*ODD_TEXTS, "Ärger, ÄRGER; naïve x-ray 42\x00z", *(prose(5 + n % 40, n, 300) for n in range(120))]
    target = [prose(50, 7, 30), None, "W1 w2"]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 2):
        got = sample_of(documents(spark, texts), benchmark, percent=25, min_words=20, buckets=97, longest=longest)
        assert got == plain_sample(texts, target, 25, 20, 97, longest)


def test_equal_scores_go_by_smaller_id_and_repeated_rows_both_count(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (5, "a b")], "doc_id long, text string")
    got = sample_of(docs, docs, percent=100, min_words=1)
    assert sorted(row[3] for row in got) == [1, 2, 3]
    first, second = [row for row in got if row[0] == 3]
    assert first[2] == second[2] and abs(first[3] - second[3]) == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = documents(spark, [prose(30, 1), prose(3, 2)])
    assert sample_of(none, some) == []
    assert [row[3] for row in sample_of(some, none, percent=100)] == [1, None]


def test_features_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(importance.xxhash, "xxh64_intdigest", lambda word: 5)
    found = [b"a", b"b", b"a", b"c", b"b", b"a"]
    table = importance.intern(found, 1000)
    assert len(set(table.slots.tolist())) == 3
    assert table.count[table.slots].tolist() == [3, 2, 3, 1, 2, 3]
    assert table.bucket[table.slots].tolist() == [zlib.crc32(word) % 1000 for word in found]
    assert importance.intern([], 10).slots.size == 0 and np.all(importance.intern([], 10).count == 0)
