"""Model rules on small hand-made feeds with the awkward cases spelled out.

All rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from feedloom.plans import crypto_listings as cl
from feedloom.plans import music_star as ms
from feedloom.sources.feeds import ACTIVITY_LOG, COIN_LISTINGS, SONG_RECORDS

T0 = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC in epoch ms


def _song(song_id, title, artist_id, artist_name, duration, year=0):
    return (1, artist_id, None, None, "", artist_name, song_id, title, duration, year)


def _event(ts, song=None, artist=None, length=None, page="NextSong", user="7", level="free",
           first="Ann", last="Lee", session=100, item=0, src="log_data/2024/01/2024-01-01-events.json",
           landed=dt.datetime(2024, 1, 2)):
    return (artist, "Logged In", first, "F", item, last, length, level, "Town, NY", "PUT", page,
            1.7e12, session, song, 200, ts, "agent", user, src, landed)


def test_match_rules_on_shared_titles_and_half_second_durations(spark):
    songs = spark.createDataFrame(
        [
            _song("S2", "Echo", "A1", "Band", 200.4),
            _song("S1", "Echo", "A1", "Band", 200.4),   # same title, artist and duration: lowest id wins
            _song("S3", "Echo", "A1", "Band", 200.5),   # rounds half up to 201
            _song("S4", "Echo", "A2", "Other", 200.2),  # shared title, other artist
        ],
        SONG_RECORDS,
    )
    log = spark.createDataFrame(
        [
            _event(T0, "Echo", "Band", 200.4, item=0),
            _event(T0 + 1000, "Echo", "Band", 201.0, item=1),
            _event(T0 + 2000, "Nothing", "Band", 200.0, item=2),
            _event(T0 + 2000, "Nothing", "Band", 200.0, item=2),  # a repeated line
        ],
        ACTIVITY_LOG,
    )
    lookup = {r.start_time: (r.song_id, r.artist_id) for r in ms.build_fact_lookup(log, songs).collect()}
    assert sorted(lookup.values(), key=str) == sorted([("S1", "A1"), (None, None), (None, None)], key=str)
    assert ms.build_fact_lookup(log, songs).count() == 3

    staged = ms.build_fact_staged(log, songs).collect()
    assert sorted((r.song_id, str(r.start_time)) for r in staged) == sorted(
        (s, str(t)) for s in ("S1", "S2", "S3") for t in (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 1))
    )

    lake = ms.build_fact_lake(log, songs)
    assert lake.count() == 2 * 4 and lake.select("songplay_id").distinct().count() == 8

    hourly = sorted((r.song_id or "", r.start_time) for r in ms.build_fact_hourly(log, songs).collect())
    assert hourly == sorted([
        ("S1", dt.datetime(2024, 1, 1)), ("S2", dt.datetime(2024, 1, 1)),  # 200.4 -> 200 = round(200.4)
        ("S3", dt.datetime(2024, 1, 1, 0, 0, 1)),                              # 200.5 -> 201 = round(201.0)
        ("", dt.datetime(2024, 1, 1, 0, 0, 2)),                                # unmatched kept once
    ])


def test_current_user_keeps_first_names_and_latest_level(spark):
    log = spark.createDataFrame(
        [
            _event(T0, "a", "b", 1.0, level="free", first="Ann", last="Lee", item=0),
            _event(T0 + 10, "a", "b", 1.0, level="paid", first="Ann", last="Moss", item=1),
            # Two plays at the latest position with different levels: the greater level wins.
            _event(T0 + 20, "a", "b", 1.0, level="free", last="Moss", item=2),
            _event(T0 + 20, "a", "b", 1.0, level="paid", last="Moss", item=2),
            _event(T0 + 30, page="Home", level="free", item=3),   # not a play
            _event(T0 + 40, "a", "b", 1.0, user="", item=4),      # logged out
        ],
        ACTIVITY_LOG,
    )
    rows = ms.build_dim_users_current(log).collect()
    assert [tuple(r) for r in rows] == [(7, "Ann", "Lee", "F", "paid")]
    levels = sorted((r.last_name, r.level) for r in ms.build_dim_users_levels(log).collect())
    assert levels == [("Lee", "free"), ("Moss", "free"), ("Moss", "paid")]


def _listing(request_id, fetched, entries, error=0):
    data = None if error else [
        Row(id=i, cmc_rank=rank, name=n, symbol=s, date_added="2013-04-28T00:00:00.000Z",
            max_supply=ms_, num_market_pairs=10, total_supply="100", circulating_supply=supply,
            quote=Row(USD=Row(price=price, volume_24h=1.0)))
        for i, rank, n, s, ms_, supply, price in entries
    ]
    return (request_id, fetched, Row(timestamp="x", error_code=error, error_message="", credit_count=1), data)


def test_top_coins_keep_rank_ties_and_truncate_prices(spark):
    listings = spark.createDataFrame(
        [
            _listing(1, dt.datetime(2024, 3, 1), [
                (1, 1, "Bitcoin", "BTC", "21000000", 19.0, 65000.9),
                (2, 100, "Tiny", "TNY", None, 5.0, 0.0004),
                (3, 100, "Twin", "TWN", None, 5.0, 2.5),       # shares rank 100
                (4, 101, "Out", "OUT", "21000000.0", 5.0, 9.0),
                (2, 150, "Tiny", "TNY", None, 5.0, 0.0001),    # listed twice: the lower rank wins
            ]),
            _listing(2, dt.datetime(2024, 3, 2), [], error=500),  # failed response, no data
            _listing(3, dt.datetime(2024, 2, 1), [(1, 3, "Bitcoin", "BTC", None, 1.0, 1.0)]),  # older
        ],
        COIN_LISTINGS,
    )
    landed = cl.build_coin_listings_landing(listings)
    by_id = {r.crypto_id: r for r in landed.collect()}
    assert by_id[1].cmc_rank == 1 and by_id[2].cmc_rank == 100 and by_id[2].curr_price == 0.0004
    assert by_id[2].max_supply is None and by_id[4].max_supply == "21000000.0"
    top = cl.build_dim_top_coins(landed)
    assert sorted(r.crypto_id for r in top.collect()) == [1, 2, 3]
    rng = top.agg(F.min("curr_price").cast("bigint"), F.max("curr_price").cast("bigint")).first()
    assert tuple(rng) == (0, 65000)


def _post(id_str, text, term, created, fetched, place=None, lang="en", likes=1, sentiment="POSITIVE"):
    user = Row(id=42, name="Poster", screen_name="poster", location="Town", followers_count=10,
               statuses_count=5, created_at=dt.datetime(2020, 1, 1), verified=False)
    return (id_str, text, lang, created, likes, 0, "<a>app</a>", place, user, term, sentiment, fetched)
