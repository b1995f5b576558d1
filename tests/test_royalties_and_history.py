"""Shared fees, user periods and market figures on small made-up rows, against plain Python."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from feedloom.plans import load_comparison, market_moves, royalties, user_history
from feedloom.sources.feeds import ACTIVITY_LOG, SONG_RECORDS

START = 1_704_067_200_000  # 2024-01-01 in epoch milliseconds
DAY = 86_400_000


def activity(spark, rows):
    """Play events; each row gives some columns, the others are filled."""
    base = dict.fromkeys(ACTIVITY_LOG.names) | {"page": "NextSong", "userId": "1", "ts": START, "level": "paid", "artist": "A"}
    return spark.createDataFrame([tuple((base | row)[c] for c in ACTIVITY_LOG.names) for row in rows], ACTIVITY_LOG)


def test_amounts_are_shared_to_the_cent(spark):
    rng = random.Random(3)
    parts = Counter((user, rng.choice("abcdefgh")) for user in ("x", "y", None, "z") for _ in range(rng.randrange(1, 40)))
    parts = {k: n for k, n in parts.items() if k[0]}
    frame = spark.createDataFrame([(*k, n) for k, n in parts.items()], "user string, artist string, plays long")
    for amount in (0, 1, 7, 1000):
        want = {}
        for user in "xyz":
            own = {a: n for (u, a), n in parts.items() if u == user}
            exact = {a: Fraction(amount * n, sum(own.values())) for a, n in own.items()}
            left = amount - sum(map(math.floor, exact.values()))
            lucky = sorted(own, key=lambda a: (math.floor(exact[a]) - exact[a], a))[:left]
            want |= {(user, a): math.floor(x) + (a in lucky) for a, x in exact.items()}
        got = royalties.split_amount(frame, ["user"], "artist", "plays", amount).collect()
        assert {(r.user, r.artist): r.amount_cents for r in got} == want
        assert sum(want.values()) == 3 * amount


def test_only_paid_plays_of_known_users_and_artists_count(spark):
    rows = [{}, {"src_file": "again"}, {"level": "free"}, {"page": "Home"}, {"userId": ""}, {"artist": ""}, {"artist": None}, {"ts": START - 1}]
    got = royalties.build_artist_royalty_statement(activity(spark, rows), 500).collect()
    assert sorted((str(r.month_start), r.artist, r.plays, r.listeners, r.amount_cents) for r in got) == [
        ("2023-12-01", "A", 1, 1, 500),
        ("2024-01-01", "A", 1, 1, 500),
    ]


def test_periods_of_users_and_their_plays(spark, scratch_dir):
    rng = random.Random(4)
    rows = [
        {
            "userId": rng.choice(["1", "1", "1", "2", "3", ""]),
            "ts": START + rng.randrange(0, 5 * DAY, DAY // 6),
            "level": rng.choice(["free", "paid"]),
            "gender": rng.choice(["F", None]),
            "sessionId": i,
            "page": rng.choice(["NextSong", "NextSong", "Home"]),
        }
        for i in range(120)
    ]
    want = defaultdict(list)  # user: [details, first time, plays]
    for user, ts in sorted({(r["userId"], r["ts"]) for r in rows if r["userId"]}):
        now = [r for r in rows if (r["userId"], r["ts"]) == (user, ts)]
        details = (now[-1]["gender"], now[-1]["level"])
        if not want[user] or want[user][-1][0] != details:
            want[user].append([details, ts, 0])
        want[user][-1][2] += sum(r["page"] == "NextSong" for r in now)
    log = activity(spark, rows)
    for _ in range(2):  # a repeated load, with every line landed once more, changes nothing
        tables = user_history.load_user_history(log, scratch_dir)
        users, plays = tables["users"], tables["songplays"]
        assert users.count() == users.select("user_key").distinct().count() == sum(map(len, want.values()))
        counts = {r.user_key: r["count"] for r in plays.groupBy("user_key").count().collect()}
        got = defaultdict(list)
        for r in users.sort("user_id", "valid_from").select("*", F.unix_millis("valid_from").alias("at"), F.unix_millis("valid_to").alias("to")).collect():
            assert not got[str(r.user_id)] or last.to == r.at
            got[str(r.user_id)].append([(r.gender, r.level), r.at, counts.pop(r.user_key, 0)])
            last = r
        assert got == want
        assert counts == {None: sum(r["userId"] == "" and r["page"] == "NextSong" for r in rows)}
        log = log.union(log.withColumn("src_file", F.lit("again")))


def test_loads_that_match_alike_are_not_reported(spark):
    log = activity(spark, [{"song": s, "artist": a, "length": n} for s, a, n in [("s", "A", 10.0), ("s", "A", 10.4), ("s", "B", 10.0), ("t", "A", 1.0), ("u", None, None)]])
    base = dict.fromkeys(SONG_RECORDS.names)
    songs = [("1", "A", "s", 10.0), ("2", "A", "s", 10.2), ("3", "C", "s", 5.0), ("3", "C", "s", 5.0), ("4", "A", "t", 1.0)]
    rows = [tuple((base | dict(song_id=i, artist_id=a, artist_name=a, title=t, duration=d))[c] for c in SONG_RECORDS.names) for i, a, t, d in songs]
    got = load_comparison.build_star_load_reconciliation(log, spark.createDataFrame(rows, SONG_RECORDS)).collect()
    assert {(r.artist, r.length): tuple(r)[4:] for r in got} == {("A", 10.0): (1, 2, 2, 3), ("A", 10.4): (0, 2, 2, 3), ("B", 10.0): (0, 0, 0, 3)}


def test_correlation_of_returns_bridges_no_gap(spark):
    rng = random.Random(5)
    closes = {p: {t: rng.uniform(1, 2) for t in range(60) if rng.random() < 0.9} for p in ("a", "b")}
    closes["flat"] = dict.fromkeys(range(60), 3.0)
    rows = [(f"{p}.csv", t * 60_000, c) for p, x in closes.items() for t, c in x.items()]
    rows += [*rows[:5], ("a.csv", None, 1.0), ("a.csv", 0, float("nan")), ("b.csv", 60_000, 0.0)]
    got = market_moves.build_pair_return_correlation(spark.createDataFrame(rows, "src_file string, time long, close double"), 10).collect()
    change = {p: {t: math.log(c / x[t - 1]) for t, c in x.items() if t - 1 in x} for p, x in closes.items()}
    both = sorted(change["a"].keys() & change["b"].keys())
    r = statistics.correlation(*[[change[p][t] for t in both] for p in "ab"])
    found = {(x.pair_a, x.pair_b): (x.minutes, x.correlation) for x in got}
    assert found.keys() == {("a", "b"), ("a", "flat"), ("b", "flat")}
    assert found["a", "b"][0] == len(both) and math.isclose(found["a", "b"][1], r, rel_tol=1e-9)
    assert found["a", "flat"] == (len(change["a"]), None)
