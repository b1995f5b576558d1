"""As-of joins, interval sweeps, duration bands, song overlaps and erasure, against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from feedloom.operators.asof import as_of_join
from feedloom.plans import erasure, play_repairs
from feedloom.plans import music_star as ms
from feedloom.sources.feeds import ACTIVITY_LOG, SONG_RECORDS, read_feed
from feedloom.sources.manifest import create_table, current_files, read_table_files, retired_files

START = 1_704_067_200_000  # 2024-01-01 in epoch milliseconds


def activity(spark, rows):
    """Play events; each row gives some columns, the others are filled."""
    base = dict.fromkeys(ACTIVITY_LOG.names) | {"page": "NextSong", "userId": "1", "ts": START, "level": "free", "auth": "Logged In"}
    return spark.createDataFrame([tuple((base | row)[c] for c in ACTIVITY_LOG.names) for row in rows], ACTIVITY_LOG)


def test_as_of_join_equals_searching_all_rows(spark):
    rng = random.Random(1)
    zone = dt.timezone.utc

    def rows(n):
        return [(i, rng.choice(["a", "b", None]), rng.choice([None] + [*range(0, 2000, 7)])) for i in range(n)]

    def frame(data):
        return spark.createDataFrame([(i, k, None if t is None else dt.datetime.fromtimestamp(t, zone)) for i, k, t in data], "n int, key string, at timestamp")

    left, right = rows(300), rows(120)
    want = {}
    for i, key, t in left:
        near = [(at, n) for n, k, at in right if None not in (t, at, key) and k == key and 0 <= t - at <= 60]
        want[i] = max(near)[1] if near else None
    for bucket in (1, 100, 5000):
        found = as_of_join(frame(left), frame(right), ["key"], "at", "at", 60, bucket=bucket).collect()
        assert len(found) == len(left) and {r.n: r.latest and r.latest.n for r in found} == want


def test_preferred_repairs_at_band_borders(spark):
    log = activity(spark, [{"song": " My  SONG", "artist": artist, "length": length} for artist, length in [("band", 200.0), (None, 200.0), ("Band", 202.01), ("x", 210.0)]])
    songs = [("S1", "Other", 200.0), ("S2", "Band ", 198.0), ("S3", "BAND", 202.0), ("S0", "Other", 200.1), ("S4", "Far", 212.00001)]
    base = dict.fromkeys(SONG_RECORDS.names)
    rows = [tuple((base | {"song_id": i, "artist_id": i, "artist_name": a, "title": "my song", "duration": d})[c] for c in SONG_RECORDS.names) for i, a, d in songs]
    got = play_repairs.build_unmatched_play_repairs(log, spark.createDataFrame(rows, SONG_RECORDS)).collect()
    assert {(r.artist, r.length): (r.song_id, r.same_artist, r.gap_seconds) for r in got} == {
        ("band", 200.0): ("S2", True, 2.0),
        (None, 200.0): ("S1", False, 0.0),
        ("Band", 202.01): ("S3", True, 0.01),
    }


def test_erasure_rewrites_only_files_with_erased_users(spark, sf_small, scratch_dir):
    log = read_feed(spark, sf_small, "activity_log").repartition(12, "userId")
    users, fact = ms.build_dim_users_levels(log), ms.build_fact_hourly(log, read_feed(spark, sf_small, "song_records"))
    for name, rows in {"activity_log": log, "users": users, "songplays": fact}.items():
        create_table(rows, f"{scratch_dir}/{name}")
    before = set(current_files(spark, f"{scratch_dir}/activity_log"))
    gone = users.agg(F.min("user_id")).first()[0]
    replaced = erasure.erase_users(spark, scratch_dir, users.schema, fact.schema, [str(gone), ""])
    after = set(current_files(spark, f"{scratch_dir}/activity_log"))
    assert len(replaced["activity_log"]) == 1 and before - after == set(replaced["activity_log"])
    assert retired_files(spark, f"{scratch_dir}/activity_log") == replaced["activity_log"]
    for name, schema in {"users": users.schema, "songplays": fact.schema}.items():
        assert read_table_files(spark, f"{scratch_dir}/{name}", schema).where(F.col("user_id") == gone).isEmpty()
    assert read_table_files(spark, f"{scratch_dir}/songplays", fact.schema).count() == fact.count()
    again = erasure.erase_users(spark, scratch_dir, users.schema, fact.schema, [str(gone)])
    assert not any(again.values()) and set(current_files(spark, f"{scratch_dir}/activity_log")) == after


def test_a_short_list_of_erased_users_leaves_the_tables_unshuffled(spark, sf_small, scratch_dir, monkeypatch):
    plans, blank_rows = [], erasure.blank_rows

    def recorded(*args):
        rows = blank_rows(*args)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(erasure, "blank_rows", recorded)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 2000)
    try:
        erasure.closed_account_erasure(spark, sf_small, scratch_dir)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert len(plans) == 2 and all("BroadcastHashJoin" in plan for plan in plans)
