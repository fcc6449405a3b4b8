"""Toxicity by compression distance: which of two dictionaries packs a text's words better.

One zstandard dictionary is trained on toxic text and one on ordinary text. A window, here a
single word, that the toxic dictionary shortens and the ordinary one doesn't speaks for toxicity;
how strongly is read from a table of length pairs calibrated on labelled text. A threshold on the
sum, also calibrated, turns it into a score.

A toxic document is mostly ordinary text. Its dictionary is therefore trained on the words found in
more different contexts than ordinary text would explain. Counting contexts rather than
occurrences keeps a text that was copied many times from looking typical of its label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.words import split_words

ORDINARY_BYTES, TOXIC_BYTES = 8192, 2048
LEVEL = 3
#: Compressed lengths from here on count as this one.
LONGEST = 63
#: Windows whose lengths a task keeps, so that frequent words are compressed once.
REMEMBERED = 200_000
#: A document at the calibrated threshold gets this score.
SCORE_AT_THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes  # trained dictionary
    toxic: bytes  # trained dictionary
    evidence: np.ndarray  # log-odds by ordinary and toxic compressed length
    threshold: float


def _pad(word: bytes) -> bytes:
    return b" %b " % word


def _train(words: dict[bytes, int], size: int) -> bytes:
    """A dictionary for the given words, each as often as stated."""
    rng = np.random.default_rng(7)
    each = rng.permutation(np.repeat(np.arange(len(words)), list(words.values())))
    known = [_pad(w) for w in words]
    samples = [b"".join(known[i] for i in each[k:k + 8]) for k in range(0, each.size, 8)]
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        return b"".join(known)[-size:].rjust(8, b" ")


class _Lengths:
    """Compressed lengths of windows under both dictionaries."""

    def __init__(self, *dictionaries: bytes):
        self.packers, self.known = [], {}
        for raw in dictionaries:
            data = zstandard.ZstdCompressionDict(raw)
            data.precompute_compress(level=LEVEL)
            self.packers.append(zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False))

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """One number a word that stands for its two lengths."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := [w for w in dict.fromkeys(words) if w not in self.known]:
            padded = [_pad(w) for w in new]
            a, b = ([min(len(x), LONGEST) for x in p.multi_compress_to_buffer(padded, threads=1)] for p in self.packers)
            self.known.update(zip(new, (x * (LONGEST + 1) + y for x, y in zip(a, b))))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def _strength(text: str | None, lengths: _Lengths, evidence: np.ndarray) -> float:
    """The evidence of a text's distinct words, in proportion to the root of their number."""
    words = list(dict.fromkeys(w.lower() for w in split_words(text)))
    return float(evidence[lengths(words)].sum() / math.sqrt(len(words) + 5)) if words else 0.0


def fit(docs: DataFrame, labels: DataFrame, ordinary_documents: int = 8000, toxic_documents: int = 4000,
        vocabulary: int = 60_000) -> ToxicityModel | None:
    """Learn from labelled documents; None if there are none of one kind.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is no label; of several for one id the largest counts).
    At most ``ordinary_documents`` and ``toxic_documents``, chosen by a hash of their id, are learned from. The
    driver receives at most ``vocabulary`` words of each kind with their counts, and one number a document.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    order = F.xxhash64("doc_id", F.lit(3))
    sample = known.where("toxic").orderBy(order, "doc_id").limit(toxic_documents).unionByName(
        known.where("NOT toxic").orderBy(order, "doc_id").limit(ordinary_documents))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text").checkpoint()

    words = F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x20\x09-\x0D]+")
    around = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.xxhash64(
        F.get("words", i - 1), F.get("words", i + 1)).alias("context")))
    contexts = (
        texts.select("toxic", F.filter(words, lambda w: w != "").alias("words"))
        .select("toxic", F.explode(around).alias("use")).select("toxic", "use.*").distinct()
        .groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("ordinary"))
        .where(F.octet_length("word") <= LONGEST).checkpoint()
    )
    n_toxic, n_ordinary = contexts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not n_toxic or not n_ordinary:
        return None
    typical = (F.col("toxic") >= 5) & (F.col("toxic") / n_toxic > 4 * (F.col("ordinary") + 1) / n_ordinary)
    pick = lambda rows, count: {
        r["word"].encode(): min(r[count], 500)
        for r in rows.orderBy(F.desc(count), "word").limit(vocabulary).select("word", count).toLocalIterator()}
    toxic, ordinary = pick(contexts.where(typical), "toxic"), pick(contexts.where(~typical), "ordinary")
    ordinary = {w: n for w, n in ordinary.items() if n}
    if not toxic or not ordinary:
        return None
    dictionaries = _train(ordinary, ORDINARY_BYTES), _train(toxic, TOXIC_BYTES)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths = _Lengths(*dictionaries)
        for batch in batches:
            batch["cell"] = lengths([w.encode() for w in batch["word"]])
            yield batch[["cell", "toxic", "ordinary"]]

    cells = (contexts.mapInPandas(measure, "cell long, toxic long, ordinary long")
             .groupBy("cell").agg(F.sum("toxic"), F.sum("ordinary")).collect())
    evidence = np.zeros((LONGEST + 1) ** 2)
    for cell, t, o in cells:
        odds = math.log((t + 0.5) / n_toxic) - math.log((o + 1) / n_ordinary)
        evidence[cell] = odds if t >= 5 and odds > 1 else 0.0

    @F.pandas_udf("double")
    def strength(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = _Lengths(*dictionaries)
        for batch in batches:
            yield pd.Series([_strength(t, lengths, evidence) for t in batch], dtype="float64")

    # The sample holds more toxic documents than the corpus; weights undo that before the threshold is set.
    weight = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    measured = texts.select("toxic", strength("text").alias("strength")).toPandas()
    weights = measured["toxic"].map(weight) / measured["toxic"].map(measured["toxic"].value_counts())
    return ToxicityModel(*dictionaries, evidence, best_threshold(
        measured["strength"].to_numpy(), measured["toxic"].to_numpy(bool), weights.to_numpy(float)))


def best_threshold(strengths: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The strength from which on calling a document toxic gives the best F1."""
    order = np.argsort(-strengths, kind="stable")
    s, right, called = strengths[order], np.cumsum((weights * toxic)[order]), np.cumsum(weights[order])
    last = np.append(s[1:] < s[:-1], True) & (s > 0)
    if not last.any():
        return math.inf
    f1 = np.where(last, 2 * right / (called + (weights * toxic).sum()), -1.0)
    best = int(np.argmax(f1))
    below = s[best + 1] if best + 1 < s.size else 0.0
    return float((s[best] + max(below, 0.0)) / 2)


def score(text: Column, model: ToxicityModel | None) -> Column:
    """From 0 to 1: how much of the text is toxic. Null and empty texts, and all without a model, get 0."""
    if model is None or math.isinf(model.threshold):
        return F.lit(0.0)
    half = model.threshold * (1 - SCORE_AT_THRESHOLD) / SCORE_AT_THRESHOLD

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = _Lengths(model.ordinary, model.toxic)
        for batch in batches:
            found = np.array([_strength(t, lengths, model.evidence) for t in batch], float)
            yield pd.Series(found / (found + half))

    return of(text)
