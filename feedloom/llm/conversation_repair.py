"""Repair the structure of conversations: an optional system turn, then user and assistant in turns.

A conversation's turns are reduced to one letter each, for role and fault. All conversations' letter strings form an
automaton that shares suffixes: strings that end alike share the states of their common end. What is cheapest
from a state on does not depend on what came before it, so it is worked out once per state and grammar state,
for all conversations that pass through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import ensure_checkpoint_dir

#: Costs of edits, and of a cut-off turn that stays.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Grammar states, named by the last turn so far ("" at the start), and the roles that may follow, with the state after.
#: A conversation may end at the start or after an assistant turn.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
MAY_END = ("", "a")
BLANKS = " \t\n\x0b\x0c\r"
#: Conversations of one hot letter string are dealt over so many tasks.
SPREAD = 16


class Step(NamedTuple):
    """The cheapest way on: its cost, its first edit (K, R, D or I), the role this leaves, and the state behind it."""

    cost: float
    edit: str
    role: str
    after: str


def cheapest_steps(letter: str | None, rest: dict[str, Step] | None) -> dict[str, Step]:
    """The cheapest step from each grammar state at a turn, given those at the next turn; no letter means the end.

    Letters: role initial (``o``: any other role), upper case for a cut-off turn, ``x`` for one that has to go.
    Different steps begin with different edits, so ties are decided by the edit alone, ASCII-least first.
    """
    best = {}
    for state, follows in FOLLOWS.items():
        if rest is None:
            best[state] = Step(0 if state in MAY_END else float("inf"), "", "", state)
            continue
        steps = [Step(DELETE + rest[state].cost, "D", "", state)]
        if letter != "x":
            extra = CUT_OFF if letter.isupper() else 0
            role = letter.lower()
            if role in follows:
                steps.append(Step(extra + rest[follows[role]].cost, "K", role, follows[role]))
            turn = "a" if state == "u" else "u"
            steps.append(Step(REROLE + extra + rest[turn].cost, "R", turn, turn))
        best[state] = min(steps)
    # After an insertion only one more can pay off, so these two rounds are enough.
    for states in (("u", "a"), ("", "s")):
        known = dict(best)
        for state in states:
            turn = "a" if state == "u" else "u"
            best[state] = min(best[state], Step(INSERT + known[turn].cost, "I", turn, turn))
    return best


def repair_plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cheapest edits of each letter string. Strings come sorted by their reversed form.

    Strings with a common end follow each other then, and the path of the last string is all that has to be kept: its
    states are used again up to the common end. Every automaton state of a partition is worked out once.
    """
    letters, path = "", [cheapest_steps(None, None)]
    for batch in batches:
        out = []
        for signature in batch["signature"]:
            reverse = signature[::-1]
            shared = 0
            for old, new in zip(letters, reverse):
                if old != new:
                    break
                shared += 1
            del path[shared + 1 :]
            for letter in reverse[shared:]:
                path.append(cheapest_steps(letter, path[-1]))
            letters = reverse
            state, turn, edits, roles, turns = "", 0, [], [], []
            cost = path[-1][state].cost
            while True:
                step = path[len(signature) - turn][state]
                if not step.edit:
                    break
                edits.append(step.edit)
                roles.append(step.role)
                turns.append(turn if step.edit != "I" else -1)
                turn += step.edit != "I"
                state = step.after
            out.append((signature, int(cost), edits, roles, turns))
        yield pd.DataFrame(out, columns=["signature", "cost", "edits", "roles", "places"])


def count_when(condition: Column) -> Column:
    return F.count_if(F.coalesce(condition, F.lit(False)))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find faults of conversations and repair them with the cheapest edits.

    ``turns``: ``conv_id``, ``turn``, ``role`` and ``text``, a row per turn; other columns are ignored. Turns count in
    the order of ``turn`` (nulls first), then role and text. A turn is blank (no character but ASCII white space), else a
    duplicate (role and text stood earlier), else truncated (not ending in ``.``, ``!`` or ``?``), else sound. A null role
    or text counts as one blank; other roles than system, user and assistant, the empty one too, have to change. Rows without ``conv_id`` are left out.

    Repaired, role initials read ``s?(ua)+`` or nothing. Edits: keep a turn, give it the role of user or assistant
    (costs 2), delete it (3, required for blank turns and duplicates), insert a user or assistant turn without text
    (2). A truncated turn that stays costs 1. Of equally cheap repairs the one with the least ``audit`` is taken.

    Returns a row per conversation: ``conv_id``, ``gaps`` (turn numbers missing between the smallest and the largest),
    ``blank``, ``duplicate``, ``truncated`` (turns), ``illegal`` (neighbours other than system-user, user-assistant
    and assistant-user), ``cost``, ``audit`` (initials of the edits in order) and ``repaired`` (array of role and text).
    Ids that only ``conversations`` holds have no turns left and get zeros and an empty result.

    A conversation is one row of the result, so its turns have to fit into one task. Edits are worked out per different
    letter string, and strings that very many conversations share are spread over tasks.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    blank = F.lit(" ")
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")
    )
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    within = Window.partitionBy("conv_id").orderBy(*order)
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    told = F.rtrim("text", F.lit(BLANKS))
    rows = rows.withColumn("place", F.row_number().over(within)).withColumn("repeat", F.row_number().over(same) > 1)
    rows = rows.withColumns(
        {
            "fault": F.when(told == "", "blank").when(F.col("repeat"), "duplicate").when(~F.right(told, F.lit(1)).isin(*".!?"), "truncated"),
            "initial": F.left("role", F.lit(1)),
            "new_turn": ~F.col("turn").eqNullSafe(F.lag("turn").over(within)) & F.col("turn").isNotNull(),
        }
    )
    pair = F.concat(F.lag("initial").over(within), "initial")
    letter = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    rows = rows.withColumns({"illegal": ~pair.isin("su", "ua", "au"), "letter": letter})

    listed = F.sort_array(F.collect_list(F.struct("place", "letter", "role", "text")))
    whole = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[count_when(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        count_when(F.col("illegal")).alias("illegal"),
        listed.alias("turns"),
    )
    whole = whole.withColumn("signature", F.array_join("turns.letter", "")).checkpoint()

    strings = whole.select("signature", F.reverse("signature").alias("reversed")).distinct()
    plans = strings.repartitionByRange("reversed").sortWithinPartitions("reversed").select("signature")
    plans = plans.mapInPandas(repair_plans, "signature string, cost long, edits array<string>, roles array<string>, places array<int>")
    plans = plans.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    whole = whole.withColumn("part", F.pmod(F.xxhash64("conv_id"), F.lit(SPREAD)).cast("int")).join(plans, ["signature", "part"])

    def left_turn(edit: Column) -> Column:
        old = F.get("turns", edit["places"])
        role = F.when(edit["edits"] == "K", old["role"]).when(edit["roles"] == "u", "user").otherwise("assistant")
        return F.struct(role.alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    kept = F.filter(F.arrays_zip("edits", "roles", "places"), lambda e: e["edits"] != "D")
    audit, repaired = F.array_join("edits", "").alias("audit"), F.transform(kept, left_turn).alias("repaired")
    done = whole.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", audit, repaired)
    if conversations is None:
        return done
    every = conversations.where("conv_id is not null").select("conv_id").distinct()
    numbers = {name: 0 for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    nothing = F.array().cast(done.schema["repaired"].dataType)
    return every.join(done, "conv_id", "left").fillna(numbers | {"audit": ""}).withColumn("repaired", F.coalesce("repaired", nothing))
