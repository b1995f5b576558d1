"""Sources, sinks and the table-writing loads, through fresh scratch folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from feedloom.plans.warehouse import TABLE_SPECS, reset_warehouse
from feedloom.sources.feeds import read_feed
from feedloom.sources.files import read_json_tree
from feedloom.sources.feeds import SONG_RECORDS


def test_json_tree_reads_numbers_written_as_text(spark, scratch_dir):
    deep = f"{scratch_dir}/song_data/A/B/C"
    os.makedirs(deep)
    with open(f"{deep}/one.json", "w") as f:
        f.write('{"num_songs": "1", "artist_id": "AR1", "song_id": "S1", "title": "T", '
                '"duration": 200.5, "year": 1999.0}\n')
    with open(f"{scratch_dir}/song_data/A/two.json", "w") as f:
        f.write('{"num_songs": 1, "artist_id": "AR2", "song_id": "S2", "title": "U", "year": "0"}\n')
    rows = {r.song_id: r for r in read_json_tree(spark, f"{scratch_dir}/song_data", SONG_RECORDS).collect()}
    assert rows["S1"].year == 1999 and rows["S1"].num_songs == 1 and rows["S1"].duration == 200.5
    assert rows["S2"].year == 0 and rows["S2"].duration is None


def test_warehouse_reset_creates_typed_empty_tables(spark, scratch_dir):
    reset_warehouse(spark, "wh_test", scratch_dir)
    reset_warehouse(spark, "wh_test", scratch_dir)
    for name, schema in TABLE_SPECS.items():
        t = spark.table(f"wh_test.{name}")
        assert t.schema.names == schema.names
        assert t.count() == 0


def test_json_staged_through_path_list(spark, scratch_dir):
    from pyspark.sql import types as T

    from feedloom.sources.files import read_json_with_paths

    folder = f"{scratch_dir}/log_data/2024/02"
    os.makedirs(folder)
    # Made-up activity lines: a number written as text, a float id, a missing field.
    with open(f"{folder}/2024-02-09-events.json", "w") as f:
        f.write('{"page": "NextSong", "ts": 1707480000123, "user": {"id": "39"}, "len": 200.5}\n')
        f.write('{"page": "Home", "ts": 1707480060456.0, "user": {"id": ""}}\n')
    cols = [("$.page", "page", T.StringType()), ("$.ts", "ts", T.LongType()),
            ("$.user.id", "userId", T.StringType()), ("$.len", "length", T.DoubleType())]
    rows = {r.page: r for r in read_json_with_paths(spark, f"{scratch_dir}/log_data", cols).collect()}
    assert rows["NextSong"].ts == 1707480000123 and rows["NextSong"].userId == "39"
    assert rows["Home"].ts == 1707480060456 and rows["Home"].length is None


def test_listing_landing_later_response_overwrites(spark, sf_mid, scratch_dir):
    from feedloom.plans.crypto_listings import build_coin_listings_landing, land_listings

    listings = read_feed(spark, sf_mid, "coin_listings")
    path = f"{scratch_dir}/landed_listings"
    first = land_listings(listings, path)
    assert first.count() == first.select("crypto_id").distinct().count()
    # A made-up older copy of the responses must not replace anything.
    older = listings.withColumn("fetched_at", F.col("fetched_at") - F.expr("INTERVAL 1 DAY"))
    again = land_listings(older, path)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0
    # A newer copy replaces every coin's record.
    newer = listings.withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 DAY"))
    latest = land_listings(newer, path)
    want = build_coin_listings_landing(newer)
    assert latest.exceptAll(want).count() == 0 and want.exceptAll(latest).count() == 0
    assert all(f.endswith(".json") or f.startswith((".", "_")) for f in os.listdir(f"{path}/v=000000000002"))


def test_command_line_runner_writes_the_query_result(spark, sf_small, scratch_dir):
    from feedloom.__main__ import main
    from feedloom.plans import music_analytics as ma

    out = f"{scratch_dir}/top"
    main(["feedloom.plans.music_analytics:top_songs_by_month", sf_small, out, "--param", "n=3"])
    written = spark.read.parquet(out)
    want = ma.top_songs_by_month(spark, sf_small, n=3)
    assert written.exceptAll(want).count() == 0 and want.exceptAll(written).count() == 0


def test_reports_over_staged_events_equal_direct_reports(spark, sf_small, scratch_dir):
    from feedloom.plans import music_analytics as ma

    staged = ma.stage_events(spark, sf_small, f"{scratch_dir}/events")
    assert any(d.startswith("event_date=") for d in os.listdir(f"{scratch_dir}/events"))
    for build, direct in [(ma.build_daily_listening_summary, ma.daily_listening_summary),
                          (ma.build_plays_by_area, ma.plays_by_area)]:
        a, b = build(staged), direct(spark, sf_small)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
