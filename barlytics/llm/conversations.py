"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's turn. The cheapest edits that
make one so are found by dynamic programming over *nodes*: a place before a turn together with who spoke last. Several ways may
cost the same; then the one whose *audit*, the initials of its edits, comes first in ASCII order is taken.

For that, the edits that some cheapest repair may use are ranked by the first letter of the audit that they begin, then by the first
two, four, eight and so on: the rank by twice as many letters follows from an edit's own rank and from that of the edit so many
letters ahead. The pointers to those edits double in length along with the ranks. Following them from the least first edit gives the
whole path in few steps, for all conversations of a batch at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.session import checkpoint_root

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")
IN_ORDER = ("su", "ua", "au")
DELETE, INSERT, KEEP, REROLE = 3, 2, 0, 2
CUT_SHORT = 1  # on top, for a turn that is cut short and stays

START, SYSTEM, USER, ASSISTANT = range(4)  # who spoke last
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = (USER, USER, ASSISTANT, USER)  # who is missing then
NO_END = 99


@cache
def _cheapest(kind: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int, int], ...], tuple[int, ...]]:
    """Cost to the end from the four nodes before a turn, and all edits with which a cheapest repair may go on from there.

    ``kind`` is the turn's letter as in :func:`plan_edits`, or empty at the end, and ``after`` has the costs after it. An edit
    is its initial, 1 if it takes the turn, and who spoke last then. The third part is the number of edits of each node.
    """
    ways = [[] for _ in NEXT]
    extra = CUT_SHORT if kind.isupper() else 0
    for last, missing in enumerate(NEXT):
        if not kind:
            ways[last].append((0 if last in (START, ASSISTANT) else NO_END, "\0", 0, last))
            continue
        ways[last].append((DELETE + after[last], "D", 1, last))
        if kind != "x":
            ways[last].append((REROLE + extra + after[missing], "R", 1, missing))
            speaker = SPEAKERS.get(kind.lower())
            if speaker == missing or (speaker, last) == (SYSTEM, START):
                ways[last].append((KEEP + extra + after[speaker], "K", 1, speaker))
    costs = [min(way)[0] for way in ways]
    for _ in NEXT:  # inserted turns may follow each other
        costs = [min(cost, INSERT + costs[missing]) for cost, missing in zip(costs, NEXT)]
    for last, missing in enumerate(NEXT):
        ways[last] = [way[1:] for way in [*ways[last], (INSERT + costs[missing], "I", 0, missing)] if way[0] == costs[last]]
    return tuple(costs), tuple(edit for way in ways for edit in way), tuple(map(len, ways))


def plan_edits(conversations: list[str]) -> list[tuple[int, str]]:
    """Cost and audit of the best repair of each conversation, given as one letter for each turn.

    The letter is the initial of the turn's role (``o`` for unknown ones), in upper case if the turn is cut short, or ``x`` if it must go.
    The audit has D for a deleted turn, I for an inserted, K for a kept one and R for one given to another speaker.
    """
    costs, starts, letters, targets, sizes = [], [], [], [], []
    for turns in conversations:
        # Only the differences between the four costs matter for the choice. They take few values, so most steps are remembered.
        now, edits, n = _cheapest("", ())
        base, steps = 0, [(edits, n)]
        for kind in reversed(turns):
            low = min(now)
            base += low
            now, edits, n = _cheapest(kind, tuple(cost - low for cost in now))
            steps.append((edits, n))
        costs.append(base + now[START])
        starts.append(len(sizes))
        for edits, n in reversed(steps):
            at = len(sizes)
            letters += [ord(letter) for letter, _, _ in edits]
            targets += [at + 4 * taken + last for _, taken, last in edits]
            sizes += n
    nodes = np.repeat(np.arange(len(sizes)), np.array(sizes, np.int64))
    audits = _least_audits(nodes, np.array(letters, np.int64), np.array(targets, np.int64), np.array(starts, np.int64))
    return list(zip(costs, audits))


def _least_audits(nodes: np.ndarray, letters: np.ndarray, targets: np.ndarray, starts: np.ndarray) -> list[str]:
    """The least string of letters on a path from each start, over edits from ``nodes`` to ``targets``.

    Letter 0 ends a path and leads back to its own node. Edits of one node have different letters, so the least first letters of a
    path always lead to one edit. ``nodes`` and ``starts`` ascend.
    """
    def least(rank: np.ndarray) -> np.ndarray:
        """The edit of each node with the lowest rank."""
        order = np.lexsort((rank, nodes))
        return order[np.unique(nodes[order], return_index=True)[1]]

    if not starts.size:
        return []
    rank = letters
    pointers = [least(rank)[targets]]
    while True:
        ahead = pointers[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[ahead], return_inverse=True)[1]
        first = least(rank)[starts]
        if not letters[ahead[first]].any():
            break
        pointers.append(ahead[ahead])
    place = np.full(letters.size, -1, np.int64)
    place[first] = 0
    path = first
    for k in reversed(range(len(pointers))):
        place[pointers[k][path]] = np.where(letters[path] > 0, place[path] + (1 << k), place[path])
        path = np.flatnonzero(place >= 0)
    path = path[letters[path] > 0]
    whose = np.searchsorted(starts, nodes[path], "right") - 1
    path = path[np.lexsort((place[path], whose))]
    ends = np.searchsorted(np.sort(whose), np.arange(starts.size + 1))
    audits = letters[path].astype(np.uint8).tobytes().decode("ascii")
    return [audits[a:b] for a, b in zip(ends, ends[1:])]


def inspect_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in the conversation and its first fault: ``blank``, ``duplicate``, ``truncated`` or null.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by number, null first, then by role and text. A turn is blank
    without a character other than white space, a duplicate if an earlier one has the same role and text, and truncated if its last such
    character doesn't end a sentence. Null roles and texts are taken as empty.
    """
    order = ["turn", "role", "text"]  # ascending, nulls first
    told = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    seen = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    return told.withColumn("place", place).withColumn(
        "fault", F.when(seen == "", "blank").when(copy > 1, "duplicate").when(~F.right(seen, F.lit(1)).isin(*SENTENCE_ENDS), "truncated"))


def plan_repairs(inspected: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`inspect_turns`: its faults, and the cheapest repair.

    ``gaps`` is how many numbers between the first and the last turn are missing, ``blank``, ``duplicate`` and ``truncated`` count turns by
    their first fault, ``illegal`` counts neighbours whose roles don't follow each other, ``cost`` and ``audit`` describe the edits, and
    ``kinds`` has the letter that each turn had for :func:`plan_edits`. A conversation's kinds and its audit, one letter a turn, are one row; its
    texts are not moved.
    """
    checkpoint_root(inspected.sparkSession)
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin(*SPEAKERS), initial).otherwise("o")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    before = F.lag(initial).over(Window.partitionBy("conv_id").orderBy("place"))
    count = lambda condition, name: F.count_if(condition).alias(name)
    found = (
        inspected.select("conv_id", "turn", "place", "fault", kind.alias("kind"), F.concat(before, initial).alias("pair"))
        .groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
            *[count(F.col("fault") == fault, fault) for fault in ("blank", "duplicate", "truncated")],
            count(~F.col("pair").isin(*IN_ORDER), "illegal"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "kind"))), lambda t: t["kind"]), "").alias("kinds"))
    )

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, audits = zip(*plan_edits(batch["kinds"].to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                             [*batch.schema.names, "cost", "audit"])

    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in found.schema)
    return found.mapInArrow(plan, f"{columns}, cost long, audit string").checkpoint()


def repaired_turns(inspected: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (1, 2, ...), ``role`` and ``text`` of all turns after the repair; inserted ones have an empty text."""
    key_type = plans.schema["conv_id"].dataType.simpleString()

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, kinds, audit in zip(*(batch[c] for c in ("conv_id", "kinds", "audit"))):
                places, roles, last, place = [], [], START, 0
                for edit in audit.as_py():
                    place += edit != "I"
                    if edit == "D":
                        continue
                    speaker = SPEAKERS[kinds.as_py()[place - 1].lower()] if edit == "K" else NEXT[last]
                    places.append(None if edit == "I" else place)
                    roles.append(None if edit == "K" else ("user" if speaker == USER else "assistant"))
                    last = speaker
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conv_id.as_py()] * len(places), batch.schema.field("conv_id").type), pa.array(range(1, len(places) + 1), pa.int64()),
                     pa.array(places, pa.int32()), pa.array(roles, pa.string())], ["conv_id", "position", "place", "new_role"])

    laid = plans.select("conv_id", "kinds", "audit").mapInArrow(lay_out, f"conv_id {key_type}, position long, place int, new_role string")
    same = F.col("l.conv_id").eqNullSafe(F.col("t.conv_id")) & (F.col("l.place") == F.col("t.place"))
    return laid.alias("l").join(inspected.alias("t"), same, "left").select(
        "l.conv_id", "l.position", F.coalesce("l.new_role", "t.role").alias("role"), F.coalesce("t.text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation written as ``role:text`` lines in order of ``position``.

    Turns are hashed as they stream by, so a conversation needs no memory for its texts.
    """
    key_type = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"]):
                if sha is None or conv_id != now:
                    done += [(now, sha.hexdigest())] if sha else []
                    now, sha = conv_id, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(line.as_py().encode())
            yield rows(done, batch.schema)
            schema = batch.schema
        if sha:
            yield rows([(now, sha.hexdigest())], schema)

    def rows(done: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key for key, _ in done], schema.field("conv_id").type),
                                           pa.array([value for _, value in done], pa.string())], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(digest, f"conv_id {key_type}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, how it is repaired, and a digest of the result.

    Returns ``conv_id``, ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost``, ``audit`` and ``repaired_sha256`` for every distinct
    ``conv_id`` of ``conversations`` (default: those of ``turns``). One without turns has zeros, an empty audit and the digest of nothing.
    Turns without a ``conv_id`` are one conversation.
    """
    inspected = inspect_turns(turns)
    plans = plan_repairs(inspected)
    digests = conversation_digests(repaired_turns(inspected, plans))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    same = lambda a, b: F.col(f"{a}.conv_id").eqNullSafe(F.col(f"{b}.conv_id"))
    return (
        (turns if conversations is None else conversations).select("conv_id").distinct().alias("c")
        .join(plans.alias("p"), same("c", "p"), "left").join(digests.alias("d"), same("c", "d"), "left")
        .select("c.conv_id", *[F.coalesce(f"p.{name}", F.lit(0)).alias(name) for name in counts],
                F.coalesce("p.audit", F.lit("")).alias("audit"),
                F.coalesce("d.sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
    )
