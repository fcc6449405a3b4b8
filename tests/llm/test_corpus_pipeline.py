"""The whole pipeline over a small corpus written for the test."""

import random
import zlib
from collections import Counter

import corpus_pipeline
from barlytics.llm import jobs
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_stages_keep_clean_documents(spark, tmp_path):
    item = prose(40, 1)
    texts = [prose(100, i) for i in range(2, 40)] + [prose(100, 2), prose(20, 90) + " " + item, None, ""]
    documents(spark, texts).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    ids = {r["doc_id"] for r in out.collect()}
    assert set(range(38)) <= ids and not ids & {38, 39, 41}


def test_missing_and_repeated_ids(spark, tmp_path):
    item, schema = prose(40, 1), "doc_id long, text string, lang string, source string, n_chars long"
    clean = {name: prose(100, seed) for name, seed in zip("abcd", range(2, 6))}
    rows = [(7, clean["a"]), (7, clean["b"]), (None, clean["c"]), (None, clean["c"]), (None, clean["d"]), (3, clean["d"]), (3, clean["d"]),
            (None, prose(20, 9) + " " + item), (8, prose(20, 10) + " " + item), (8, prose(90, 11))]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], schema)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(set(rows) - {(None, clean["d"])})
    safe = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert Counter((r["doc_id"], r["text"]) for r in safe.collect()) == Counter(r for r in rows if item not in r[1])
    assert kept.columns == safe.columns == docs.columns


def test_mix_repeats_rows(spark, tmp_path):
    # The first source is smaller than its share and comes twice; the second fills what is left.
    docs = documents(spark, [prose(50, i) for i in range(40)], ["a"] * 10 + ["b"] * 30)
    copies = Counter(r["doc_id"] for r in corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).collect())
    assert [copies[i] for i in range(10)] == [2] * 10
    assert sum(copies.values()) == 60 and set(copies[i] for i in range(10, 40)) == {1, 2}


def test_toxic_documents_go_and_the_rest_stays(spark, tmp_path):
    # Invented words stand for insults.
    rng, insults = random.Random(4), ["grobnik", "sluvverous", "plonkard", "zweebish"]
    texts = [prose(60, i, 800).split() for i in range(400)]
    for words in texts[::4]:
        for at in rng.sample(range(60), 4):
            words[at] = rng.choice(insults)
    docs = documents(spark, [" ".join(words) for words in texts] + ODD_TEXTS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    unseen = {i for i in range(len(texts) + len(ODD_TEXTS)) if zlib.crc32(str(i).encode()) % 4 == 2}
    # Labels of held-out documents are turned round: a model that sees them fails.
    labels = [(i, int((i % 4 == 0) != (i in unseen))) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    clean = {i for i in range(400) if i % 4} | set(range(400, 400 + len(ODD_TEXTS)))
    assert len(clean - ids) <= 4 and len(ids - clean) <= 10

    scores = jobs.toxicity_scores(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in scores if r["held_out"]} == unseen
    assert {r["doc_id"] for r in scores if r["predicted"] == 0} == ids
    assert all(r["predicted"] == int(r["score"] >= 0.3) for r in scores)
