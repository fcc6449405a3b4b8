"""Preference pairs as one prompt and two completions with a mask for the loss.

Everything is an expression over arrays of turns, so a pair is formatted where it is read, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def header(role: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def _clean(turns: Column) -> Column:
    """Turns without nulls; text that looks like a marker is pulled apart so that it can't end a turn."""
    plain = lambda x: F.replace(F.coalesce(x, F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.transform(F.filter(F.coalesce(turns, F.array()), lambda t: t.isNotNull()), lambda t: F.struct(
        F.lower(plain(t["role"])).alias("role"), plain(t["text"]).alias("text")))


def render(turns: Column) -> Column:
    """The turns as one string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(header(t["role"]), t["text"], F.lit(END))), "")


def masked(turns: Column) -> Column:
    """Pieces of the rendered turns, in order, with ``train`` true for what an assistant says and its end mark."""
    piece = lambda text, train: F.struct(text.alias("text"), train.alias("train"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(header(t["role"]), F.lit(False)), piece(F.concat(t["text"], F.lit(END)), t["role"] == "assistant"))))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """One row for each pair: the shared prompt once, then what is left of either conversation.

    Takes ``pair_id``, ``chosen`` and ``rejected``, both arrays of structs with ``role`` and ``text``; other
    columns are ignored. The prompt is the longest run of first turns that both have in common, role and text alike.
    Returns ``pair_id``, ``prompt_turns``, ``prompt``, ``chosen``, ``rejected`` (strings) and
    ``chosen_pieces``, ``rejected_pieces``: the same completions cut into pieces with a ``train`` flag.
    A prompt followed by a completion is the whole conversation. Null turns are left out, null roles and texts are
    empty, a null conversation has no turns; conversations that are alike leave two empty completions.
    """
    turns = pairs.select("pair_id", _clean(F.col("chosen")).alias("a"), _clean(F.col("rejected")).alias("b"))
    parting = F.array_position(F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y)), False)
    shared = F.when(parting > 0, parting - 1).otherwise(F.size("a")).cast("int")
    rest = lambda side: F.slice(side, F.col("shared") + 1, F.greatest(F.size(side) - F.col("shared"), F.lit(0)))
    return (
        turns.withColumn("shared", shared)
        .select("pair_id", "shared", F.slice("a", F.lit(1), F.col("shared")).alias("prompt"), rest("a").alias("a"), rest("b").alias("b"))
        .select("pair_id", F.col("shared").alias("prompt_turns"), render(F.col("prompt")).alias("prompt"),
                render(F.col("a")).alias("chosen"), render(F.col("b")).alias("rejected"),
                masked(F.col("a")).alias("chosen_pieces"), masked(F.col("b")).alias("rejected_pieces"))
    )
