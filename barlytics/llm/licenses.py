"""Licence scan by canonical digest.

A text is brought to a canonical form, in which spelling, punctuation, line breaks and copyright
lines no longer matter, and its SHA-256 is looked up among those of known licences. Both whole documents and
their single lines are looked up, as a licence may be the document or a notice in it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.license_texts import LICENSE_DIGESTS, LICENSE_TEXTS

#: Spellings that mean the same, as patterns over lower-case words, with the one that stays.
EQUIVALENTS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sub license": "sublicense",
    "non infringement": "noninfringement", "merchantibility": "merchantability", "favour": "favor",
    "organisation": "organization", "copyright owner": "copyright holder", "v 2": "version 2", "v 3": "version 3",
    "v2": "version 2", "v3": "version 3", "http": "https",
}
COPYRIGHT_MARKS = ("copyright", "©", "(c)")
#: What a lower-case line is, by the first pattern that it fits: a dated copyright line, an undated one, "all rights reserved", or
#: blank. Each pattern starts at the line's first character and never goes back over it.
LINE_KINDS = {
    "c": r"^[\s*#/;-]*+(?:copyright|©|\(c\)).*(?:\d{4}|©|\(c\))",
    "u": r"^[^\p{L}\p{N}©]*+(?:copyright\b|©)",
    "r": r"^[^\p{L}\p{N}]*+all rights reserved[^\p{L}\p{N}]*+$",
    "b": r"^[^\p{L}\p{N}]*+$",
}


def copyright_flags(lines: Column) -> Column:
    """One letter for each line: ``c`` for a dated copyright line, ``-`` for another line of a copyright header, ``.`` for the rest.

    Headers are undated copyright lines at the start of a paragraph or under a dated one (further down, a line of prose may begin with the
    word), and "all rights reserved" right under a copyright line.
    """
    kind = lambda line: F.coalesce(*[F.when(F.regexp_like(line, F.lit(pattern)), name) for name, pattern in LINE_KINDS.items()], F.lit("o"))
    # Runs of lines that go or stay together, each beside the one before it. Linear in the number of lines.
    runs = F.regexp_extract_all(F.array_join(F.transform(lines, kind), ""), F.lit("cr?|u+r?|[^cu]"), F.lit(0))

    def flags(run: Column, before: Column) -> Column:
        header = run.startswith("u") & F.substring(before, 1, 1).isin("b", "c")
        return F.when(run.startswith("c"), F.rpad(F.lit("c"), F.length(run), "-")).otherwise(
            F.repeat(F.when(header, "-").otherwise("."), F.length(run)))

    return F.split(F.array_join(F.zip_with(runs, F.concat(F.array(F.lit("b")), runs), flags), ""), "")


def digests(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``whole`` and ``digest``: one row for each ``text`` as a whole, and one for each of its lines with words.

    The canonical form is lower-case words with one space between them, without copyright lines, in one spelling.
    Whole texts also lose copyright lines without a year, and "All rights reserved." right under a copyright line, unless
    nothing else is left; as a single line it is a notice.
    """
    # Plain substring searches tell which texts need the costly patterns at all.
    any_of = lambda text, words: reduce(or_, [F.contains(text, F.lit(word)) for word in words])
    low = F.col("low")
    flags = F.when(any_of(low, COPYRIGHT_MARKS), copyright_flags(F.split(low, "\n")))
    plain = F.split(F.regexp_replace(low, r"[^\p{L}\p{N}\n]+", " "), "\n")
    without = lambda kinds: F.array_compact(F.zip_with("plain", "flags", lambda line, flag: F.when(~flag.isin(*kinds), line)))
    words = lambda lines: F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != "")
    lines = words(F.when(F.col("flags").isNull(), F.col("plain")).otherwise(without("c")))
    body = F.when(F.col("flags").isNotNull(), F.array_join(words(without("c-")), " "))
    part = lambda whole, text: F.struct(F.lit(whole).alias("whole"), text.alias("part"))
    parts = F.concat(F.array(part(True, F.col("all"))), F.transform("lines", lambda line: part(False, line)))
    spelled = F.col("part")
    for found, kept in EQUIVALENTS.items():
        spelled = F.regexp_replace(spelled, rf"\b{found}\b", kept)
    return (
        texts.where("text IS NOT NULL").select(key, F.lower("text").alias("low"))
        .select(key, plain.alias("plain"), flags.alias("flags")).select(key, lines.alias("lines"), body.alias("body"))
        .withColumn("joined", F.array_join("lines", " "))
        .withColumn("all", F.when(F.col("body") != "", F.col("body")).otherwise(F.col("joined")))
        .withColumn("respell", any_of(F.concat(F.lit(" "), "joined", F.lit(" ")), [f" {word} " for word in EQUIVALENTS]))
        .select(key, "respell", F.explode(parts).alias("p")).select(key, "respell", "p.*")
        .select(key, "whole", F.sha2(F.when(F.col("respell"), spelled).otherwise(F.col("part")), 256).alias("digest"))
    )


def known_licenses(spark: SparkSession, texts: dict[str, tuple[str, ...]] = LICENSE_TEXTS,
                   long_texts: dict[str, tuple[str, ...]] = LICENSE_DIGESTS) -> DataFrame:
    """``license`` and ``digest`` for every known wording; of ``long_texts`` only the digests are given."""
    rows = [(name, text) for name, wordings in texts.items() for text in wordings]
    wordings = digests(spark.createDataFrame(rows, "license string, text string"), "license")
    given = spark.createDataFrame([(name, digest) for name, known in long_texts.items() for digest in known],
                                  "license string, digest string")
    return wordings.where("whole").select("license", "digest").unionByName(given).distinct()


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The licences that each document is or names.

    Takes ``doc_id`` and ``text``; ``known`` has ``license`` and ``digest``. Returns ``doc_id``,
    ``text_license`` (the whole text is this licence), ``notices`` (sorted distinct licences that single
    lines state) for every distinct ``doc_id``. Null and empty texts match nothing. Rows that repeat an id are taken
    together; if their texts are different licences, the first by name counts.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    found = (
        digests(docs, "doc_id").join(known, "digest")
        .groupBy("doc_id").agg(F.min(F.when(F.col("whole"), F.col("license"))).alias("text_license"),
                               F.collect_set(F.when(~F.col("whole"), F.col("license"))).alias("notices"))
    )
    ids = docs.select("doc_id").distinct()
    return ids.alias("i").join(found.alias("f"), F.col("i.doc_id").eqNullSafe(F.col("f.doc_id")), "left").select(
        "i.doc_id", "f.text_license", F.array_sort(F.coalesce("f.notices", F.array().cast("array<string>"))).alias("notices"))
