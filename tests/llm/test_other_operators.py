"""Toxicity, sharding, preference and URL operators over rows made up for the tests."""

import random
import re
import time
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from barlytics.llm import preferences, sharding, toxicity, url_rules
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_toxicity_on_held_out_documents(spark):
    # Invented words stand for insults.
    rng, insults = random.Random(1), ["grobnik", "sluvverous", "plonkard", "zweebish"]
    texts, toxic = [], []
    for i in range(400):
        words = prose(60, i, 800).split()
        toxic.append(i % 4 == 0)
        for at in rng.sample(range(60), 4) if toxic[-1] else ():
            words[at] = rng.choice(insults)
        texts.append(" ".join(words))
    docs = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:300])] + [(0, None), (0, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    rows = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity.score(docs["text"], model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in rows.values())
    right = sum((rows[i] >= toxicity.SCORE_AT_THRESHOLD) == toxic[i] for i in range(300, 400))
    assert right >= 95
    assert rows[400] == rows[401] == rows[402] == 0
    assert toxicity.fit(docs, labels.where("toxic = 0")) is None
    assert docs.select(toxicity.score(docs["text"], None).alias("s")).distinct().collect()[0]["s"] == 0


def test_shards_are_even_and_maps_are_edited(spark, tmp_path):
    texts = [*ODD_TEXTS, *(prose(5 + i % 90, i) for i in range(2000))]
    docs, folder = documents(spark, texts), str(tmp_path / "map")
    first = {r["doc_id"]: r for r in sharding.assign_shards(docs, folder, 7, 512).collect()}
    assert len(first) == len(texts)
    sizes, places = Counter(), defaultdict(list)
    for doc_id, row in first.items():
        assert row["size"] == len((texts[doc_id] or "").encode()) + 8
        sizes[row["shard"]] += row["size"]
        places[row["shard"]].append(row["position"])
    assert len(sizes) == 7 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    grown = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, folder, 8, 512).collect()}
    moved = [i for i in grown if grown[i] != first[i]["shard"]]
    assert all(grown[i] == 7 for i in moved) and 0 < len(moved) < len(texts) / 4
    assert sharding.latest_map(spark, folder)[0] == 2
    assert sharding.assign_shards(docs.limit(0), str(tmp_path / "none")).count() == 0


TURNS = "array<struct<role: string, text: string>>"


def test_preference_pairs(spark):
    # Made-up chat turns.
    ask, good, bad = ("user", "Hello <|end|>"), ("assistant", "Hi!"), ("assistant", "No.")
    rows = [(1, [ask, good, ("user", "More")], [ask, bad]), (2, [ask, good], [ask, good]), (3, None, [ask]),
            (4, [ask, None, good], [ask, good, bad]), (5, [("user", None)], [("user", ""), bad]), (6, [], [])]
    pairs = spark.createDataFrame(rows, f"pair_id long, chosen {TURNS}, rejected {TURNS}").selectExpr("*", "'x' AS prompt")
    out = {r["pair_id"]: r for r in preferences.format_preferences(pairs).collect()}
    assert [out[i]["prompt_turns"] for i in range(1, 7)] == [1, 2, 0, 2, 1, 0]
    assert out[1]["prompt"] == "<|user|>\nHello < |end|><|end|>\n"
    assert out[1]["chosen"] == "<|assistant|>\nHi!<|end|>\n<|user|>\nMore<|end|>\n"
    assert [p["text"] for p in out[1]["chosen_pieces"] if p["train"]] == ["Hi!<|end|>\n"]
    for row in out.values():
        assert "".join(p["text"] for p in row["rejected_pieces"]) == row["rejected"]
    assert out[2]["chosen"] == out[2]["rejected"] == ""


def test_url_rules(spark):
    urls = [None, "", "no scheme", "https://A.Example.ORG/es/1?x#y", "http://example.org/en/12", "http://notexample.org/es/",
            "http://example.org", "http://x.com/de/1", "http://x.com/fr/1", "http://x.com?q=/de/", "http://com/de/"]
    urls += [f"http://shop{i % 5}.com/{'de' if i % 2 else 'fr'}/{i}" for i in range(60)] + ["http://shop1.net/de/5"] * 3
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'z' AS verdict", "1 AS host")
    rows = {r["page_id"]: r for r in url_rules.judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    expected = [("", "", None), ("", "", None), ("", "", None), ("a.example.org", "/es/1", "example.org/es/"),
                ("example.org", "/en/12", "example.org/en/1"), ("notexample.org", "/es/", "org/"), ("example.org", "", None),
                ("x.com", "/de/1", "com/de/"), ("x.com", "/fr/1", "com/fr/"), ("x.com", "", None), ("com", "/de/", "com/de/")]
    assert [(rows[i]["host"], rows[i]["path"], rows[i]["rule"]) for i in range(len(expected))] == expected
    assert rows[len(urls) - 1]["rule"] is None and rows[len(urls) - 1]["verdict"] == "block"  # as /de/ is blocked elsewhere
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_every_part_of_a_url_can_make_a_rule(spark):
    # Made-up URLs. Thirty parameters that always go together have 2 ** 30 combinations.
    many = "&".join(f"p{i}=1" for i in range(30))
    block = ["http://www.pills.shop.com/de/1", "http://a.b.com/de/x/y/buy/1", f"http://a.b.com/de/1?id=1&{many}"]
    allow = ["http://www.books.shop.com/fr/1", "http://a.b.com/fr/x/y/read/1", "http://a.b.com/fr/1?id=1"]
    asked = ["http://www.pills.shop.net/", "http://c.net/z/z/buy", "http://c.net/?id=2&p7=3", "http://www.books.shop.net/"]
    pages = spark.createDataFrame(list(enumerate(asked + (block + allow) * 20)), "page_id long, url string")
    rows = {r["page_id"]: r for r in url_rules.judge_urls(pages).where("page_id < 4").collect()}
    assert [(rows[i]["verdict"], rows[i]["confidence"]) for i in range(4)] == [("block", 1.0)] * 3 + [("allow", 1.0)]


def test_mined_rules_hold_their_limits(spark):
    rows = [(["a", "b"], "block")] * 9 + [(["a", "b"], "allow")] + [(["a"], "allow")] * 10
    rules = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.3, 0.85)
    found = {(tuple(r["tokens"]), r["verdict"]): round(r["confidence"], 2) for r in rules.collect()}
    assert found == {(("b",), "block"): 0.9, (("a", "b"), "block"): 0.9}


def best_verdict(asked, labelled, support=0.05, confidence=0.7):
    """The verdict of the best rule among all combinations of tokens, found by trying them."""
    found = []
    for size in range(1, len(asked) + 1):
        for tokens in combinations(sorted(asked), size):
            verdicts = [verdict for other, verdict in labelled if other.issuperset(tokens)]
            for verdict in set(verdicts):
                n = verdicts.count(verdict)
                if n >= support * len(labelled) and n >= confidence * len(verdicts):
                    found.append((n / len(verdicts), -size, n, verdict))
    return max(found)[3] if found else "allow"


def test_mined_rules_equal_trying_all_combinations(spark):
    rng = random.Random(8)
    # The parameters a and b stand together mostly in blocked URLs, and alone in both kinds.
    allowed, blocked = ["ac", "bd", "ce", "df", "acf", "be", "ab"], ["ab", "abc", "abd", "de", "a", "bf"]
    query = lambda names: "&".join(f"{name}=1" for name in names)
    urls = [f"http://s.org/?{query(rng.choice(allowed))}" for _ in range(100)] + [f"http://s.com/de/?{query(rng.choice(blocked))}" for _ in range(90)]
    urls += [f"http://s.net/?{query(rng.sample('abcdef', rng.randrange(1, 5)))}" for _ in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    host, path = url_rules.split_url(pages["url"])
    tokens = {r[0]: frozenset(r[1]) for r in pages.select("page_id", url_rules.url_tokens(pages["url"], host, path)).collect()}
    rows = url_rules.judge_urls(pages, min_support=0.05, min_confidence=0.7).collect()
    labelled = [(tokens[r["page_id"]], r["verdict"]) for r in rows if r["rule"]]
    judged = [r for r in rows if not r["rule"]]
    assert len(judged) == 40 and len({r["verdict"] for r in judged}) == 2
    # Tokens in equal rows count as one item, so only sizes of rules may differ from trying single tokens, not verdicts.
    assert [r["verdict"] for r in judged] == [best_verdict(tokens[r["page_id"]], labelled) for r in judged]


def test_many_optional_parameters(spark):
    query = lambda without: "&".join(f"p{i}=1" for i in range(40) if i != without)
    urls = [f"http://shop.org/list?{query(n % 40)}" for n in range(400)] + [f"http://shop.com/de/?q={n}" for n in range(100)] + ["http://x.net/?p3=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    started = time.monotonic()
    rows = {r["page_id"]: r for r in url_rules.judge_urls(pages).collect()}
    assert time.monotonic() - started < 60
    assert (rows[500]["verdict"], rows[500]["confidence"]) == ("allow", 1.0)
