"""Load steps for any table, quarantine, and what lookups read."""

from __future__ import annotations

import datetime as dt

import pytest

from feedloom.functions.time import weekday_monday0, weekday_name
from feedloom.operators.loads import landed_between, load_dimension, load_fact, stage
from feedloom.plans import checks as qc
from feedloom.plans import music_star as ms
from feedloom.sources.feeds import read_feed


def test_facts_grow_and_dimensions_are_replaced(spark, scratch_dir):
    rows = spark.range(3)
    for load, n in ((load_fact, 5), (load_dimension, 2)):
        path = f"{scratch_dir}/{load.__name__}"
        assert load(spark, rows, path).count() == 3
        assert load(spark, "SELECT id FROM range(10, 12)", path).count() == n
    assert load_dimension(spark, rows, path, truncate=False).count() == 5
    assert load_fact(spark, rows, path, truncate=True).count() == 3
    assert load_fact(spark, rows.limit(0), f"{scratch_dir}/none").count() == 0


def test_staging_holds_one_window(spark, scratch_dir):
    days = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    feed = spark.createDataFrame([(d,) for d in days] + [(None,)], "landed_at timestamp")
    for after, before, kept in ((None, None, [*days, None]), (days[1], days[3], days[1:3]), (days[4], None, days[4:])):
        staged = stage(landed_between(feed, after, before), f"{scratch_dir}/staging")
        assert sorted((r[0] for r in staged.collect()), key=str) == sorted(kept, key=str)


def test_weekdays_in_three_styles(spark):
    times = spark.createDataFrame([(dt.datetime(2024, 1, 7),)], "start_time timestamp")  # a Sunday
    found = [ms.build_dim_time(times, **style).first().weekday for style in ({}, {"weekday": weekday_monday0}, {"weekday": weekday_name})]
    assert found == [0, 6, "Sun"]


def test_crypto_warehouse_is_written_and_reported(spark, sf_small, scratch_dir):
    report = {r[0]: r[1] for r in qc.load_crypto_warehouse(spark, sf_small, scratch_dir).collect()}
    assert len(report) == 8
    assert all(spark.read.parquet(f"{scratch_dir}/{table}").count() == n > 0 for table, n in report.items())
