"""Mixing document sources to target amounts of words.

Targets follow weights, but no source gives more than ``max_repeats`` times what it has. Each
source then takes whole documents whose lengths add up to its target: documents are counted by
exact length, every range of lengths gives the same share, and a bounded-knapsack dynamic programme over
the remaining counts fills what is left. Which documents of a length are taken is
decided by a seeded hash. Only lengths, ids and counts are moved, never texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.words import word_count
from barlytics.session import checkpoint_root

#: Documents of one length in one source are ranked in so many parts, so that no task ranks a whole large source.
PARTS = 1024
#: The dynamic programme fills about so many average documents' worth of words, and at most so many words.
KNAPSACK_DOCUMENTS, KNAPSACK_WORDS = 16, 20_000


def source_targets(sources: DataFrame, total: float, max_repeats: float = 2.0) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``, shares of ``total`` by weight.

    A target never exceeds ``max_repeats`` times its source's size; what is above is shared among
    the other sources by weight, again and again until none is above. Each turn brings two sums to
    the driver. If all sources together allow less than ``total``, each gets all that it allows.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    level = 0.0
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        held, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        higher = (total - held) / open_weight if open_weight else level
        if higher <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        level = higher


def even_choice(lengths: dict[int, int], budget: int) -> dict[int, int]:
    """As many documents as ``budget`` allows, the same share of every range of lengths.

    Of the documents in order of their length every r-th is taken, for the smallest r that keeps their words within ``budget``.
    """
    sizes = np.array(sorted(lengths, reverse=True), np.int64)
    ends = np.cumsum([lengths[x] for x in sizes.tolist()])
    chosen = lambda share: np.diff(np.floor(ends * share + 0.5).astype(np.int64), prepend=0)
    low, high = 0.0, 1.0
    if sizes @ chosen(high) <= budget:
        return dict(lengths)
    for _ in range(60):  # a larger share never takes fewer words
        middle = (low + high) / 2
        low, high = (middle, high) if sizes @ chosen(middle) <= budget else (low, middle)
    return dict(zip(sizes.tolist(), chosen(low).tolist()))


def fill_budget(lengths: dict[int, int], budget: int, seed: int = 17) -> dict[int, int]:
    """How many documents of each length to take so that their words come near ``budget``, not above.

    ``lengths`` maps a length to its number of documents. Short and long documents are taken in the same share. Only the last
    few documents' worth is left to a knapsack over the remaining ones, tried in seeded order until a choice fits exactly.
    """
    words, documents = sum(length * n for length, n in lengths.items()), sum(lengths.values())
    if words <= budget:
        return dict(lengths)
    take = {length: 0 if length else n * budget // words for length, n in lengths.items()}
    rest, last = budget, min(KNAPSACK_WORDS, KNAPSACK_DOCUMENTS * words // documents)
    left = lambda most: {x: n - take[x] for x, n in lengths.items() if 0 < x <= most and n > take[x]}
    while fitting := left(rest - last):
        for length, n in even_choice(fitting, rest - last).items():
            take[length] += n
            rest -= length * n
    items = sorted(left(rest))
    if items and items[0] > last:
        items = items[-1:]  # no two of them fit
    # Bit s of `sums` says that some choice adds up to s; `before` keeps the sums without each item.
    sums, before, within = 1, [], (1 << (rest + 1)) - 1
    for length in np.random.default_rng(seed).permutation(items).astype(int).tolist():
        more, copies = min(lengths[length] - take[length], rest // length), 1
        while more > 0 and not sums >> rest & 1:
            copies = min(copies, more)
            before.append((length, copies, sums))
            sums |= sums << length * copies & within
            more, copies = more - copies, copies * 2
    at = sums.bit_length() - 1
    for length, copies, without in reversed(before):
        if not without >> at & 1:
            take[length] += copies
            at -= length * copies
    return take


def mix_sources(docs: DataFrame, weights: Column | None = None, share: float = 1.5, max_repeats: int = 2,
                seed: int = 17, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """How often each document enters a mix of ``share`` times all words.

    Takes ``doc_id``, ``text`` and ``source``. ``weights`` is an expression over ``source``; without it
    the sources in code-point order, null last, take the weights of ``cycle`` in turn. Returns one row
    per input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and
    ``taken`` (``copies`` times ``size``). A document enters at most ``max_repeats`` times. The null source is
    a source of its own. Texts without words add nothing and are taken as often as their source's
    other documents on average, rounded down. Runs with one seed agree.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).withColumn(
        "part", F.pmod(order, F.lit(PARTS)).cast("int")).checkpoint()
    counts = sized.groupBy("source", "size", "part").agg(F.count("*").alias("n")).checkpoint()
    sources = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    if weights is None:
        # One row a source, numbered in one task: a corpus has few sources next to its documents.
        place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
        weights = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    sources = sources.withColumn("weight", weights.cast("double")).checkpoint()
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = source_targets(sources, total, max_repeats)

    def plan(lengths: pd.DataFrame) -> pd.DataFrame:
        size, target = int(lengths["source_size"].iloc[0]), lengths["target"].iloc[0]
        whole = min(int(target // size), max_repeats) if size else 1
        extra = fill_budget(dict(zip(lengths["size"].tolist(), lengths["n"].tolist())),
                            round(target) - whole * size, seed) if whole < max_repeats and size else {}
        return lengths.assign(whole=whole, extra=[extra.get(x, 0) for x in lengths["size"].tolist()])[
            ["source", "size", "whole", "extra"]]

    lengths = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    same_source = F.col("l.source").eqNullSafe(F.col("t.source"))
    planned = (
        lengths.alias("l").join(targets.alias("t"), same_source).select("l.*", "t.source_size", "t.target")
        .groupBy("source").applyInPandas(plan, "source string, size long, whole int, extra long")
    )
    # Parts are taken one after the other; only the part in which a length's number runs out needs ranks.
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    parts = (
        parts.alias("c").join(planned.alias("p"), F.col("c.source").eqNullSafe(F.col("p.source")) & F.expr("c.size = p.size"))
        .select("c.source", "c.size", "c.part", "p.whole", (F.col("p.extra") - F.col("c.earlier")).alias("extra"))
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(order, "doc_id"))
    ranked = sized.withColumn("rank", rank)
    return (
        ranked.alias("d").join(parts.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))
                               & F.expr("d.size = p.size AND d.part = p.part"))
        .select("d.doc_id", "d.source", "d.size", (F.col("whole") + (F.col("rank") <= F.col("extra")).cast("int")).alias("copies"))
        .alias("m").join(targets.alias("t"), F.col("m.source").eqNullSafe(F.col("t.source")))
        .select("m.doc_id", "m.source", "m.size", "t.source_size", "t.target", "m.copies",
                (F.col("m.copies") * F.col("m.size")).alias("taken"))
    )
