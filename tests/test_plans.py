"""Physical-plan properties of the queries: native expressions only, filters at the scan."""

from __future__ import annotations

import re

import pytest

from feedloom.operators.events import distinct_events
from feedloom.plans import crypto_listings as cl
from feedloom.plans import feed_delivery as fd
from feedloom.plans import music_analytics as ma
from feedloom.plans import music_star as ms
from feedloom.sources import feeds

QUERIES = [
    ms.dim_users_current, ms.star_schema_hourly_load, ms.dim_time, ms.song_artist_catalog,
    ma.daily_listening_summary, ma.top_songs_by_month, ma.sessions_by_inactivity,
    ma.level_transitions, ma.page_transition_counts, ma.plays_by_area, ma.approx_daily_listeners,
    
    cl.coin_listings_landing, cl.listing_rank_moves,
    
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_query_plans(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_play_filter_reaches_the_parquet_scan(spark, sf_small):
    plan = _plan(ma.daily_listening_summary(spark, sf_small))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(ms.dim_artists(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "title" not in scan and "duration" not in scan and "artist_location" in scan


def test_hot_user_windows_are_split_by_day(spark, sf_small):
    plan = _plan(ma.level_transitions(spark, sf_small))
    windows = [line for line in plan.splitlines() if "windowspecdefinition(user_id" in line]
    assert windows and all("_fl_bucket" in line for line in windows)


def test_one_task_reads_a_bounded_part_of_a_feed(spark, sf_mid, monkeypatch):
    monkeypatch.setattr(feeds, "SCAN_BYTES", 100_000)
    assert feeds.read_feed(spark, sf_mid, "activity_log").rdd.getNumPartitions() > 2


#: Reports and loads that regroup whole lines of the activity log.
REGROUPING = [
    ms.star_schema_staged_load,
    fd.activity_feed_delivery,
    ma.level_transitions,
    ma.page_transition_counts,
]


@pytest.mark.parametrize("query", REGROUPING, ids=lambda q: q.__name__)
def test_shuffles_have_more_partitions_for_larger_feeds(spark, sf_small, monkeypatch, query):
    monkeypatch.setattr(feeds, "SCAN_BYTES", 2000)
    log = feeds.read_feed(spark, sf_small, "activity_log")
    tasks = log.rdd.getNumPartitions()
    try:
        # A load that numbers its rows has run its first shuffles already; the next one shows how they were set.
        plan = _plan(query(spark, sf_small).distinct())
        asked = [int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)]
    finally:
        spark.conf.unset(feeds.INITIAL_PARTITIONS)
    assert tasks > 8 and asked and min(asked) >= tasks


#: Reports, or their inputs, that collapse repeated lines of the activity log.
COLLAPSING = {
    "activity_feed_delivery": fd.build_activity_feed_delivery,
    "level_transitions": lambda log: ma.build_level_transitions(distinct_events(log)),
    "page_transition_counts": lambda log: ma.build_page_transition_counts(distinct_events(log)),
}


@pytest.mark.parametrize("build", COLLAPSING.values(), ids=COLLAPSING)
def test_lines_are_regrouped_before_they_are_collapsed(spark, sf_small, build):
    plan = _plan(build(feeds.read_feed(spark, sf_small, "activity_log"))).splitlines()
    collapsing = [i for i, line in enumerate(plan) if re.search(r"HashAggregate\(keys=\[[^\]]*userAgent", line)]
    assert collapsing
    for i in collapsing:
        # The plan lists a step's input below it; a task that reads the log must not hold its lines.
        below = next(line for line in plan[i + 1 :] if "Exchange " in line or "FileScan" in line)
        assert "Exchange" in below, plan
