"""Operators on whole texts against brute-force versions, over made-up texts with odd rows among them."""

import hashlib
import random
import re
import time
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest
import xxhash

from barlytics.llm import decontamination, divergence, licenses, mixing, simhash, substrings
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    shared = prose(50, 1)
    return [*ODD_TEXTS, prose(80, 2) + "\n" + shared, shared + " " + prose(30, 3), prose(40, 4), prose(40, 4),
            "the " * 100, prose(3000, 5, 9), prose(34, 6), prose(34, 6), " ".join([prose(35, 7)] * 2)]


def test_repeated_windows_match_brute_force(spark, texts):
    width = 35
    words = [WORD.findall(t or "") for t in texts]
    counts = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    found = {r["doc_id"]: r for r in substrings.remove_repeated_windows(documents(spark, texts), width).collect()}
    assert len(found) == len(texts)
    for doc_id, own in enumerate(words):
        gone = {j for i in range(len(own) - width + 1) if counts[tuple(own[i:i + width])] > 1 for j in range(i, i + width)}
        row = found[doc_id]
        assert row["kept_text"] == " ".join(w for i, w in enumerate(own) if i not in gone)
        assert {i for s in row["removed"] for i in range(s["start"], s["end"])} == gone
        assert row["n_words"] == len(own)


def brute_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark, texts):
    base = prose(400, 8).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 400, 10)]
    texts = [*texts, *near, "ÀB c D", "Àb C d"]
    prints = [brute_fingerprint(t) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in rows} == dict(
        enumerate(zip(prints, smallest)))


def test_close_links_connect_what_all_pairs_connect():
    import numpy as np
    values = np.array([x for x in range(0, 4000, 7)] + [-1, -2, -(1 << 63)], np.int64)
    ties = simhash.close_links(values, 1)
    assert len(ties) < len(values)
    group = {int(v): int(v) for v in values}
    for member, first in ties:
        group[member] = first
    for a, b in combinations(values.tolist(), 2):
        if ((a ^ b) % 2**64).bit_count() <= 1:
            assert group[a] == group[b]


@pytest.mark.parametrize("crowded", [40, 1 << 14])
def test_crowded_groups_lose_no_close_pair(spark, crowded):
    rng, centre = random.Random(4), 0x5DEECE66D1234567
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(400)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    groups = [r["members"] for r in simhash.block_groups(
        spark.createDataFrame(signed, "fingerprint long"), 3, crowded).collect()]
    assert max(map(len, groups)) <= crowded
    together = {pair for g in groups for pair in combinations(sorted(g), 2)}
    close = {(a, b) for a, b in combinations(sorted(v for v, in signed), 2) if ((a ^ b) % 2**64).bit_count() <= 3}
    assert close and close <= together


def test_mix_meets_targets(spark):
    texts, sources = [], []
    for i in range(300):
        texts.append(prose(1 + i % 37, i))
        sources.append(["b", "a", None, "c"][i % 4 if i % 3 else 0])
    docs = documents(spark, texts + ODD_TEXTS, sources + ["odd"] * len(ODD_TEXTS))
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts) + len(ODD_TEXTS)))
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == size and target <= 2 * size + 1e-6
        assert abs(sum(r["taken"] for r in own) - target) <= 1
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in own)
    # Weights are 5, 2, 1, 5, 2 for a, b, c, odd and null.
    open_shares = {s: t / w for (s, w) in zip(["a", "b", "c", "odd", None], [5, 2, 1, 5, 2])
                   for t, size in [targets[s]] if t < 2 * size - 1e-6}
    assert len({round(x, 6) for x in open_shares.values()}) <= 1
    again = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}


def test_fill_budget_finds_every_reachable_sum():
    lengths = {3: 2, 7: 3, 10: 1}
    sums = {3 * a + 7 * b + 10 * c for a in range(3) for b in range(4) for c in range(2)}
    for budget in range(38):
        took = mixing.fill_budget(lengths, budget)
        assert all(0 <= took[k] <= n for k, n in lengths.items())
        reached = sum(k * n for k, n in took.items())
        assert reached <= budget and reached in sums


def test_fill_budget_takes_short_and_long_documents_alike():
    rng = random.Random(5)
    sizes = sorted(int(rng.lognormvariate(5, 1)) + 1 for _ in range(500))
    for share in (0.2, 0.5, 0.8):
        budget = int(sum(sizes) * share)
        took = mixing.fill_budget(dict(Counter(sizes)), budget)
        assert sum(k * n for k, n in took.items()) == budget
        chosen = [size for size, n in took.items() for _ in range(n)]
        for low, high in ((0, 125), (125, 250), (250, 375), (375, 500)):
            quarter = sum(sizes[low] <= x < sizes[high - 1] for x in chosen) / sum(sizes[low] <= x < sizes[high - 1] for x in sizes)
            assert abs(quarter - share) < 0.1
    # One text far longer than all others, and texts of which no two fit.
    assert mixing.fill_budget({10: 100, 5_000_000: 1}, 900) == {10: 90, 5_000_000: 0}
    assert mixing.fill_budget({900_000: 2, 900_001: 1}, 950_000) == {900_000: 0, 900_001: 1}


def test_benchmark_passages_with_edits(spark):
    item, other = prose(40, 11), prose(30, 12)
    edited = item.replace("w1", "W1", 3).replace(" ", ",  ", 5)
    typo = item[:60] + "x" + item[61:120] + item[121:]
    broken = "".join(c if i % 9 else "#" for i, c in enumerate(item))
    texts = [*ODD_TEXTS, item, prose(500, 13) + " " + edited + " " + prose(20, 14), typo + " end", broken, prose(300, 15),
             other + " " + item, item[: len(item) // 2]]
    benchmark = spark.createDataFrame([(0, item), (1, other), (2, None), (3, "w1")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_benchmark_passages(
        documents(spark, texts), benchmark).collect()}
    n = len(ODD_TEXTS)
    assert set(found) == {(n, 0), (n + 1, 0), (n + 2, 0), (n + 5, 0), (n + 5, 1)}
    assert found[n, 0]["edits"] == 0 and found[n + 2, 0]["edits"] == 2
    start = found[n + 1, 0]["start"]
    assert decontamination.normal_form(texts[n + 1])[start:].startswith(item[:40])
    none = decontamination.find_benchmark_passages(documents(spark, texts), benchmark.limit(0))
    assert none.count() == 0


def test_quality_counts_and_verdicts(spark):
    letters = str.maketrans("w0123456789", "abcdefghijk")
    common = divergence.COMMON_WORDS["en"].split()
    plain = [" ".join(common[int(w[1:]) % 21] if i % 2 else w.translate(letters) for i, w in enumerate(prose(120, k).split()))
             for k in range(20)]
    loud = plain[0].upper().replace(" ", "!! ")
    texts = [*ODD_TEXTS, *plain, loud, "x y z v w " * 20, "a b\n a b\n\n \na b\n#|&"]
    rows = {r["doc_id"]: r for r in divergence.quality_rules(documents(spark, texts)).collect()}
    n = len(ODD_TEXTS)
    assert [rows[n + i]["kept"] for i in range(22)] == [True] * 20 + [False] * 2
    for doc_id, text in enumerate(texts):
        words, row = WORD.findall(text or ""), rows[doc_id]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        twice = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(twice))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(twice) > 20 * len(words))


def test_full_licenses_are_found(spark):
    from barlytics.llm.license_texts import BSD_3_CLAUSE
    folder = Path("/usr/share/common-licenses")
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only",
             "LGPL-3": "LGPL-3.0-only", "MPL-2.0": "MPL-2.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0"}
    here = {file: name for file, name in names.items() if (folder / file).exists()}
    texts = [BSD_3_CLAUSE, *((folder / file).read_text() for file in here)]
    rows = {r["doc_id"]: r["text_license"] for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == ["BSD-3-Clause", *here.values()]


def test_copyright_headers_do_not_hide_a_license(spark):
    from barlytics.llm.license_texts import BSD_2_CLAUSE, MIT
    wrapped = MIT.replace("AUTHORS OR\nCOPYRIGHT", "AUTHORS OR COPYRIGHT\n")
    heads = ["Copyright Jane Doe\n", "Copyright 1999 Jane Doe\nAll rights reserved.\n",
             "# Copyright Jane Doe\r\n# Copyright John Doe\r\n# All rights reserved.\r\n"]
    texts = [head + body for head in heads for body in (MIT, wrapped, BSD_2_CLAUSE)] + [heads[1], "All rights reserved."]
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    reserved = "LicenseRef-All-Rights-Reserved"
    assert [rows[i]["text_license"] for i in range(len(texts))] == ["MIT", "MIT", "BSD-2-Clause"] * 3 + [reserved] * 2
    assert [rows[i]["notices"] for i in (0, 3)] == [[], [reserved]]


def test_license_scan(spark):
    from barlytics.llm.license_texts import MIT
    british = MIT.replace("sublicense", "sub-licence").replace("\n", "\n * ").upper()
    texts = [*ODD_TEXTS, "Copyright (c) 2020 A. Person\n" + MIT, british, MIT + " and more",
             "Text.\nReleased under  the MIT licence!\nAll rights reserved.", "All rights reserved"]
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    n = len(ODD_TEXTS)
    assert len(rows) == len(texts)
    assert [rows[n + i]["text_license"] for i in range(4)] == ["MIT", "MIT", None, None]
    assert rows[n + 3]["notices"] == ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert all(not rows[i]["notices"] and not rows[i]["text_license"] for i in range(n))


def test_kept_digest_of_an_empty_text(spark):
    row = substrings.remove_repeated_windows(documents(spark, [None])).first()
    assert hashlib.sha256(row["kept_text"].encode()).hexdigest() == hashlib.sha256(b"").hexdigest()


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    for operator in (substrings.remove_repeated_windows, simhash.near_duplicates, mixing.mix_sources,
                     divergence.quality_rules, licenses.scan_licenses):
        assert operator(none).count() == 0


def test_licenses_under_very_long_headers(spark):
    from barlytics.llm.license_texts import MIT
    # Headers made up for the test, far longer than any real one.
    texts = ["\n" + "Copyright Jane Doe\n" * 100_000 + MIT, "copyright" + "\n" * 100_000 + MIT, "# " * 100_000 + "(c) 2020\n" + MIT,
             "Copyright 2020 A\nCopyright B\nAll rights reserved.\n\n" + MIT, "Some prose.\nCopyright is a right.\n" + MIT]
    started = time.monotonic()
    rows = {r["doc_id"]: r["text_license"] for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(5)] == ["MIT", "MIT", "MIT", "MIT", None]
    assert time.monotonic() - started < 60
