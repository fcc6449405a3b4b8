"""Packed token tables give back exactly the ids of the tokenizer."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlytics.llm import token_files
from barlytics.session import new_run_root
from tests.llm.rows import ODD_TEXTS, documents, prose


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_any_stretch_unpacks(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 3 * token_files.STEP + 5, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-ids.size * bits // 8)
    for first, count in ((0, ids.size), (3, 0), (1, 1), (token_files.STEP - 1, token_files.STEP + 2), (ids.size - 1, 1)):
        assert np.array_equal(token_files.unpack(packed, bits, first, count), ids[first:first + count])


@pytest.mark.parametrize("name,by_word", [("word_bpe_49k.json", True), ("word_bpe_49k.json", False), ("byte_bpe_50k.json", False)])
def test_round_trip_of_odd_texts(spark, name, by_word):
    texts = [*ODD_TEXTS, "It's a naïve　<|endoftext|>test… 123\x1cx é", *(prose(n, n) for n in range(0, 400, 9))]
    root = new_run_root(spark, "tokens")
    token_files.write_token_table(documents(spark, texts), root, tokenizer_file(name), end_id=1, by_word=by_word, block_ids=300)
    got = token_files.read_documents(spark, root).orderBy("start").collect()
    expected = [e.ids + [1] for e in Tokenizer.from_file(tokenizer_file(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [row.doc_id for row in got] == list(range(len(texts)))
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in got] == expected
    assert [row.start for row in got] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert [row.n_tokens for row in got] == list(map(len, expected))
    every = [i for ids in expected for i in ids]
    for start, count in ((0, 10), (1234, 2000), (len(every) - 3, 10), (len(every) + 5, 4)):
        assert token_files.read_stretch(spark, root, start, count).tolist() == every[start:start + count]


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(2, "b"), (None, "n"), (2, "a"), (2, "b"), (1, None)], "doc_id long, text string")
    root = new_run_root(spark, "tokens")
    token_files.write_token_table(docs, root, tokenizer_file("word_bpe_49k.json"), end_id=1)
    got = token_files.read_documents(spark, root).orderBy("start").select("doc_id", "start", "n_tokens").collect()
    assert [tuple(row) for row in got] == [(None, 0, 2), (1, 2, 1), (2, 3, 2), (2, 5, 2), (2, 7, 2)]
    root = new_run_root(spark, "tokens")
    token_files.write_token_table(docs.where(F.lit(False)), root, tokenizer_file("word_bpe_49k.json"), end_id=1)
    assert token_files.read_documents(spark, root).count() == 0
    assert token_files.read_stretch(spark, root, 0, 5).size == 0
