"""Conversation repair: the planner against all possible edits, and whole reports worked out by hand."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from barlytics.llm import conversations

# All turns in this file are made up for the tests.
SCHEMA = "conv_id long, turn long, role string, text string, place string, fault int"


def every_repair(kinds: str) -> tuple[int, str]:
    """The best cost and audit among all edits with at most two turns inserted in a row."""
    found = []

    def go(i: int, roles: str, cost: int, audit: str, inserted: int) -> None:
        body = roles[1:] if roles[:1] == "s" else roles
        if any(role != "ua"[n % 2] for n, role in enumerate(body)):
            return
        if i == len(kinds):
            if len(body) % 2 == 0 and roles != "s":
                found.append((cost, audit))
        else:
            kind, extra = kinds[i], kinds[i].isupper()
            go(i + 1, roles, cost + 3, audit + "D", 0)
            if kind != "x":
                if kind.lower() in "sua":
                    go(i + 1, roles + kind.lower(), cost + extra, audit + "K", 0)
                for role in "ua":
                    go(i + 1, roles + role, cost + 2 + extra, audit + "R", 0)
        if inserted < 2:
            for role in "ua":
                go(i, roles + role, cost + 2, audit + "I", inserted + 1)

    go(0, "", 0, "", 0)
    return min(found)


def test_planner_finds_the_least_audit_among_all_cheapest_repairs():
    rng = random.Random(4)
    cases = ["", "s", "S", "x", "aa", "uu", "su", *("".join(rng.choice("suaoSUAOx") for _ in range(rng.randrange(6))) for _ in range(300))]
    assert conversations.plan_edits(cases) == [every_repair(kinds) for kinds in cases]


def test_long_conversations_and_empty_batches():
    assert conversations.plan_edits([]) == []
    assert conversations.plan_edits(["ua" * 5000, "a" + "ua" * 700]) == [(0, "K" * 10000), (2, "I" + "K" * 1401)]


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def report(spark, rows, ids=None):
    turns = spark.createDataFrame([(*row, "p", 1) for row in rows], SCHEMA)
    known = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    return {r[0]: tuple(r)[1:] for r in conversations.repair_report(turns, known).collect()}


def test_reports_worked_out_by_hand(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),  # sound
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", " \n"), (2, 4, "assistant", "Two, and"),  # every fault
        (3, 5, "user", "Anyone there?"),  # no answer
        (None, 1, "user", "Q?"), (None, 2, "assistant", "A."),
        (4, None, None, None),
    ]
    got = report(spark, rows, ids=[1, 2, 3, None, 4, 5, 5])
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (3 - 1, 1, 1, 1, 2, 7, "KDDK", digest("user:One.", "assistant:Two, and")),
        3: (0, 0, 0, 0, 0, 2, "KI", digest("user:Anyone there?", "assistant:")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Q?", "assistant:A.")),
        4: (0, 1, 0, 0, 0, 3, "D", digest()),
        5: (0, 0, 0, 0, 0, 0, "", digest()),
    }


def test_repaired_turns_are_rows(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "A."), (1, 2, "user", "B?"), (1, 3, "tool", "C.")], "conv_id long, turn long, role string, text string")
    inspected = conversations.inspect_turns(turns)
    plans = conversations.plan_repairs(inspected)
    rows = conversations.repaired_turns(inspected, plans).orderBy("position").collect()
    audit = plans.first()["audit"]
    assert (plans.first()["cost"], audit) == (4, "IKKR")
    assert [tuple(r) for r in rows] == [(1, 1, "user", ""), (1, 2, "assistant", "A."), (1, 3, "user", "B?"), (1, 4, "assistant", "C.")]


def test_no_turns_at_all(spark):
    assert report(spark, []) == {}
    assert conversations.inspect_turns(spark.createDataFrame([], SCHEMA)).where(F.col("fault").isNotNull()).count() == 0
