"""Runs over windows can be repeated, come in any order and have any size; merges and lake tables keep values."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from feedloom.operators.merge import upsert_columns
from feedloom.plans import star_runs as sr
from feedloom.sources.feeds import read_feed

UTC = dt.timezone.utc


def stored(tables):
    return {name: sorted(map(str, rows.collect())) for name, rows in tables.items()}


def test_repeated_and_unordered_runs_end_in_the_same_tables(spark, sf_small, scratch_dir):
    log, songs = read_feed(spark, sf_small, "activity_log"), read_feed(spark, sf_small, "song_records")
    log = log.where("landed_at < '2024-03-01'").cache()
    cuts = [dt.datetime(2024, month, day, tzinfo=UTC) for month, day in [(1, 1), (1, 20), (2, 5), (3, 1)]]
    windows = list(itertools.pairwise(cuts))
    one = stored(sr.run_window(spark, log, songs, f"{scratch_dir}/one", cuts[0], cuts[-1]))
    for order in ([0, 1, 2, 1, 1, 2, 0], [2, 0, 1]):
        out = f"{scratch_dir}/{len(order)}"
        for i in order:
            tables = sr.run_window(spark, log, songs, out, *windows[i])
        assert stored(tables) == one
    dates = sorted(row.day for row in log.select(F.to_date("landed_at").alias("day")).distinct().collect())
    days = log.where(F.col("landed_at") < F.lit(dates[3]))
    by_day = sr.backfill(spark, days, songs, f"{scratch_dir}/days", "day")
    by_month = sr.backfill(spark, days, songs, f"{scratch_dir}/months")

    def last(history):
        rows = history.where("table_name <> 'staging_events'").groupBy("table_name").agg(F.max_by("row_count", "window_start"))
        return sorted(map(tuple, rows.collect()))

    assert by_day.count() > by_month.count() == 6 and last(by_day) == last(by_month)


def test_a_run_regroups_its_plays_once(spark, sf_small, scratch_dir, monkeypatch):
    log, songs = read_feed(spark, sf_small, "activity_log"), read_feed(spark, sf_small, "song_records")
    cuts = [dt.datetime(2024, month, 1, tzinfo=UTC) for month in (1, 2, 3)]
    plans, stage = {}, sr.stage

    def recorded(rows, path):
        plans[path.rsplit("/", 1)[-1]] = rows._jdf.queryExecution().executedPlan().toString()
        return stage(rows, path)

    monkeypatch.setattr(sr, "stage", recorded)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for window in itertools.pairwise(cuts):
            sr.run_window(spark, log, songs, scratch_dir, *window)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    # One shuffle of the run's plays, and one of the keys that other runs stored.
    assert plans["staging_plays"].count("Exchange hashpartitioning") == 2


def test_first_seen_values_survive_any_order_of_merges(spark):
    # Made-up versions of one user.
    versions = [("Ann", "free", 1), ("Anna", "paid", 5), ("Annie", "free", 10)]
    for order in itertools.permutations(versions):
        table = spark.createDataFrame([], "user_id int, name string, level string, ts long")
        for version in order:
            table = upsert_columns(table, spark.createDataFrame([(1, *version)], table.schema.fieldNames()[:4]), ["user_id"], "ts", ["level"])
        assert [tuple(r) for r in table.collect()] == [(1, "Ann", "free", 10, 1)]
