"""Conversations in these tests are made up."""

from __future__ import annotations

import itertools
import random
import re

from feedloom.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, place string"


def cheapest(rows):
    """All edits of up to len(rows) + 3 steps, by brute force: (cost, audit, turns)."""
    best = [(0, "", ())]  # per edit prefix: cost, audit, resulting turns
    done = []
    frontier = {(0, "", (), 0)}
    for _ in range(len(rows) + 4):
        after = set()
        for cost, audit, turns, at in frontier:
            if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in turns)):
                done.append((cost, audit, turns))
            if audit.count("I") < 3:
                after |= {(cost + 2, audit + "I", (*turns, (role, "")), at) for role in ("user", "assistant")}
            if at < len(rows):
                role, text, fault = rows[at]
                after.add((cost + 3, audit + "D", turns, at + 1))
                if fault not in ("blank", "duplicate"):
                    extra = fault == "truncated"
                    after.add((cost + extra, audit + "K", (*turns, (role, text)), at + 1))
                    after |= {(cost + 2 + extra, audit + "R", (*turns, (r, text)), at + 1) for r in ("user", "assistant")}
        frontier = after
    return min(done, key=lambda d: d[:2])


def expected(turns):
    rows, seen = [], set()
    ordered = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", t[2] or " "))
    for _, role, text in ordered:
        role, text = role if role is not None else " ", text if text is not None else " "
        told = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not told else "duplicate" if (role, text) in seen else "truncated" if told[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(f == fault for _, _, f in rows) for fault in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, audit, repaired = cheapest(rows)
    return gaps, *faults, illegal, cost, audit, [tuple(turn) for turn in repaired]


def test_equal_to_trying_all_edits(spark):
    rng = random.Random(5)
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why?\r\n", "dots ", "Yes."]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, "System"]
    talks = {i: [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 5))] for i in range(150)}
    talks |= {1000 + i: [(t, r, f"{t}.") for t, r in enumerate(p)] for i, p in enumerate(itertools.product(["system", "user", "assistant"], repeat=4))}
    rows = [(i, t, r, x, "x", "y") for i, talk in talks.items() for t, r, x in talk]
    rng.shuffle(rows)
    got = {r.conv_id: (*r[1:-1], [tuple(t) for t in r.repaired]) for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == talks.keys()
    for i, talk in talks.items():
        assert got[i] == expected(talk), talk


def test_long_and_lost_conversations(spark):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"{t}.", "", "") for t in range(3000)] + [(None, 1, "user", "a.", "", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(frame, ids).collect()}
    assert got.keys() == {1, 2}
    assert got[1].audit == "K" * 3000 and got[1].cost == 0 and len(got[1].repaired) == 3000
    assert tuple(got[2]) == (2, 0, 0, 0, 0, 0, 0, "", [])
    assert repair_conversations(frame.limit(0)).count() == 0
