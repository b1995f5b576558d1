"""Approximate reports against exact answers, and model outputs against their promises."""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import functions as F
from feedloom.plans import music_analytics as ma
from feedloom.sources.feeds import read_feed


def _rank_ok(sorted_values, value, q, tolerance):
    n = len(sorted_values)
    lo = sum(1 for v in sorted_values if v < value)
    hi = sum(1 for v in sorted_values if v <= value)
    target = q * n
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_daily_listeners_within_five_percent(spark, sf_mid):
    est = {r.play_date: r for r in ma.approx_daily_listeners(spark, sf_mid).collect()}
    log = read_feed(spark, sf_mid, "activity_log").where("page = 'NextSong'")
    exact = log.groupBy(F.to_date(F.timestamp_millis("ts")).alias("d")).agg(
        F.countDistinct(F.when(F.col("userId") != "", F.col("userId"))).alias("n"), F.count("*").alias("p")
    ).collect()
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[r.d].listeners_est - r.n) <= 0.05 * r.n
        assert est[r.d].plays == r.p


def test_session_length_quantiles_rank_error(spark, sf_mid):
    out = ma.approx_session_length_quantiles(spark, sf_mid).collect()
    log = read_feed(spark, sf_mid, "activity_log").where("sessionId is not null")
    sessions = log.groupBy("sessionId").agg(
        F.count("*").alias("n"),
        F.max(F.struct((-F.col("ts")).alias("t"), (-F.col("itemInSession")).alias("i"), "level")).level.alias("level"),
    ).collect()
    by_level = {}
    for s in sessions:
        by_level.setdefault(s.level, []).append(s.n)
    assert {r.level for r in out} == set(by_level)
    for r in out:
        sizes = sorted(by_level[r.level])
        assert r.sessions == len(sizes)
        assert _rank_ok(sizes, r.value, r.q, 0.01)


def test_popular_songs_bounds(spark, sf_mid):
    out = {(r.song, r.artist): r.plays_est for r in ma.approx_popular_songs(spark, sf_mid).collect()}
    plays = read_feed(spark, sf_mid, "activity_log").where("page = 'NextSong'")
    counts = {(r.song, r.artist): r["count"] for r in plays.groupBy("song", "artist").count().collect()}
    n = sum(counts.values())
    for key, c in counts.items():
        if c >= 0.001 * n:
            assert key in out
        if c < 0.0009 * n:
            assert key not in out
    for key, est in out.items():
        assert counts[key] <= est <= counts[key] + 0.0001 * n
