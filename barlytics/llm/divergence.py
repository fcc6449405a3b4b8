"""Quality rules: simple counts, and how far a text's letters and words are from its language.

Every document gets two histograms: its characters by class, and its words by the most common words of its
language. The sums over all documents of a language are the reference. A document whose Jensen-Shannon
distance from it is large, such as one in capitals, a table or a list of symbols, is dropped. Short texts are
kept, since their histograms say little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.words import split_words
from barlytics.session import checkpoint_root

#: Frequent function words by language code; a language that isn't listed is judged by its characters alone.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to a in for is on that by this with you it not or be are from at as was",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur avec",
}
SYMBOLS = "#*$%&|<>"
#: Lower case, upper case, digits, white space, punctuation of prose, the symbols above, anything else.
CHAR_CLASSES = 7
WORD_BINS = 1 + max(len(words.split()) for words in COMMON_WORDS.values())
REPEAT_WINDOW = 5

STATS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
         "chars array<double>, words array<double>")


def repeated_words(words: list[bytes], width: int = REPEAT_WINDOW) -> int:
    """How many words lie in windows of ``width`` words that the text has at least twice."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    first, marked = {}, np.zeros(len(words) + 1, np.int32)
    for at, window in enumerate(windows):
        before = first.setdefault(window, at)
        if before != at:
            for start in (before, at):
                marked[start] += 1
                marked[start + width] -= 1
    return int(np.count_nonzero(np.cumsum(marked[:-1]) > 0))


def _char_classes(text: str) -> list[float]:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    low = np.bincount(codes[codes < 128], minlength=128)
    of = lambda chars: int(low[[ord(c) for c in chars]].sum())
    beyond = "".join(map(chr, codes[codes >= 128].tolist()))
    lower = int(low[97:123].sum()) + sum(map(str.islower, beyond))
    upper = int(low[65:91].sum()) + sum(map(str.isupper, beyond))
    digits, space, symbols, prose = int(low[48:58].sum()), of("\t\n\v\f\r "), of(SYMBOLS), of(".,;:!?'\"()-")
    return [lower, upper, digits, space, prose, symbols, codes.size - lower - upper - digits - space - prose - symbols]


def text_stats(text: str | None, lang: str | None) -> tuple:
    """The values of ``STATS`` for one text; zeros for null."""
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    bins = [0.0] * WORD_BINS
    if common := COMMON_WORDS.get(lang):
        places = {w.encode(): i for i, w in enumerate(common.split(), 1)}
        for word in words:
            bins[places.get(word.lower().strip(b".,;:!?"), 0)] += 1
    return (len(words), len(re.sub(r"[\x20\x09-\x0D]+", "", text)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), _char_classes(text), bins)


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance from 0 to 1 between two arrays of counts of one length; null if either has no counts."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    share = lambda x, sum_: F.transform(x, lambda v: F.try_divide(v, sum_))
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(share(p, total(p)), share(q, total(q)), lambda a, b: part(a, b) + part(b, a))
    return F.when((total(p) > 0) & (total(q) > 0), F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0))))


def quality_rules(docs: DataFrame, min_words: int = 50, max_char_distance: float = 0.25,
                  max_word_distance: float = 0.33) -> DataFrame:
    """Counts, distances and a verdict for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``base_failed`` is true for fewer than 10 words, or if over a fifth of the words lie in repeated 5-word windows.
    ``kept`` is false for those, and for texts of at least ``min_words`` words that are further from their
    language's reference than either limit. Null texts count as empty; the null language is a language of its own;
    repeated rows are judged alike. The references take in every document that passes the base rules.
    """
    checkpoint_root(docs.sparkSession)

    @F.pandas_udf(STATS)
    def stats(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in STATS.split(", ")]
        for texts, langs in batches:
            yield pd.DataFrame([text_stats(*x) for x in zip(texts, langs)], columns=names)

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = docs.select("doc_id", "lang", stats("text", "lang").alias("s")).select("doc_id", "lang", "s.*").withColumn(
        "base_failed", failed).checkpoint()
    sums = lambda name, n: F.array(*[F.sum(F.col(name)[i]) for i in range(n)]).alias(f"all_{name}")
    references = measured.where("NOT base_failed").groupBy("lang").agg(sums("chars", CHAR_CLASSES), sums("words", WORD_BINS))
    near = lambda distance, most: F.coalesce(F.col(distance) <= most, F.lit(True))
    return (
        measured.alias("m").join(references.alias("r"), F.col("m.lang").eqNullSafe(F.col("r.lang")), "left")
        .select("m.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words", "m.base_failed",
                jensen_shannon(F.col("m.chars"), F.col("r.all_chars")).alias("char_distance"),
                jensen_shannon(F.col("m.words"), F.col("r.all_words")).alias("word_distance"))
        .withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < min_words) | (
            near("char_distance", max_char_distance) & near("word_distance", max_word_distance))))
    )
