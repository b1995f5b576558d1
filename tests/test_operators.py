"""Operators checked against brute-force versions on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from feedloom.operators.graph import connected_components
from feedloom.operators.ordered import last_value_in_order, previous_in_order
from feedloom.operators.topk import top_n_with_ties


def _rows_with_hot_key(n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 9)}"
        rows.append((key, rnd.randint(0, 5_000_000), i, rnd.choice(["a", "b", None])))
    return rows


def test_previous_in_order_matches_brute_force(spark):
    rows = _rows_with_hot_key()
    df = spark.createDataFrame(rows, "k string, t long, i long, v string")
    out = previous_in_order(df, ["k"], ["t", "i"], ["v", "t"], F.floor(F.col("t") / 100_000))
    got = {(r.k, r.i): (r.prev_exists, r.prev_v, r.prev_t) for r in out.collect()}
    by_key = {}
    for k, t, i, v in rows:
        by_key.setdefault(k, []).append((t, i, v))
    for k, items in by_key.items():
        items.sort()
        for j, (t, i, v) in enumerate(items):
            want = (False, None, None) if j == 0 else (True, items[j - 1][2], items[j - 1][0])
            assert got[(k, i)] == want


def test_last_value_in_order_matches_brute_force(spark):
    rows = _rows_with_hot_key(seed=11)
    df = spark.createDataFrame(rows, "k string, t long, i long, v string")
    out = last_value_in_order(df, ["k"], ["t", "i"], "v", F.floor(F.col("t") / 50_000), "lv")
    got = {(r.k, r.i): r.lv for r in out.collect()}
    by_key = {}
    for k, t, i, v in rows:
        by_key.setdefault(k, []).append((t, i, v))
    for k, items in by_key.items():
        items.sort()
        last = None
        for t, i, v in items:
            last = v if v is not None else last
            assert got[(k, i)] == last


def test_top_n_with_ties_keeps_boundary_ties(spark):
    rows = [("m1", f"s{i}", c) for i, c in enumerate([9, 9, 8, 7, 7, 7, 1, 1, 1])] + [("m2", "x", 1)]
    df = spark.createDataFrame(rows, "g string, item string, plays long")
    out = top_n_with_ties(df, ["g"], "plays", 4, "r", ["item"], spread=3).collect()
    got = sorted((r.g, r.item, r.r) for r in out)
    assert got == [("m1", "s0", 1), ("m1", "s1", 1), ("m1", "s2", 3), ("m1", "s3", 4),
                   ("m1", "s4", 4), ("m1", "s5", 4), ("m2", "x", 1)]


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    # A long chain, the worst case for plain label propagation.
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40, 80)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(members[find(n)]) for n in nodes}
    got = connected_components(
        spark,
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    assert {r.id: r.label for r in got.collect()} == want


def test_level_transitions_do_not_depend_on_bucket_width(spark, sf_small):
    from feedloom.operators.events import distinct_events
    from feedloom.plans import music_analytics as ma
    from feedloom.sources.feeds import read_feed

    events = distinct_events(read_feed(spark, sf_small, "activity_log"))
    day = ma.build_level_transitions(events)
    hour = ma.build_level_transitions(events, bucket_ms=3_600_000)
    assert day.exceptAll(hour).count() == 0 and hour.exceptAll(day).count() == 0
    sessions_day = ma.sessionize_instants(ma.instants(events), 1_800_000)
    sessions_min = ma.sessionize_instants(ma.instants(events), 1_800_000, bucket_ms=600_000)
    assert sessions_day.exceptAll(sessions_min).count() == 0 and sessions_min.exceptAll(sessions_day).count() == 0


def test_insert_ignore_and_upsert_columns(spark):
    from feedloom.operators.merge import insert_ignore, latest_per_key, upsert_columns

    stored = spark.createDataFrame([(1, "Ann", "free", 10), (2, "Bo", "paid", 5)],
                                   "user_id int, name string, level string, ts long")
    # Made-up later rows: user 1 renamed and upgraded, a late old row for user 2, a new user 3.
    new = spark.createDataFrame([(1, "Annie", "paid", 20), (2, "Bob", "free", 1), (3, "Cy", "free", 7)],
                                "user_id int, name string, level string, ts long")
    ins = sorted(tuple(r) for r in insert_ignore(stored, new, ["user_id"]).collect())
    assert ins == [(1, "Ann", "free", 10), (2, "Bo", "paid", 5), (3, "Cy", "free", 7)]
    ups = {r.user_id: (r.name, r.level) for r in upsert_columns(stored, new, ["user_id"], "ts", ["level"]).collect()}
    assert ups == {1: ("Ann", "paid"), 2: ("Bob", "paid"), 3: ("Cy", "free")}
    last = {r.user_id: r.name for r in latest_per_key(new.unionByName(stored), ["user_id"], [F.col("ts")]).collect()}
    assert last == {1: "Annie", 2: "Bo", 3: "Cy"}
