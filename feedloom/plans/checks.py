"""Quality reports over the modelled tables: music star schema and crypto warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.functions.time import epoch_millis
from feedloom.operators.events import is_play
from feedloom.operators.quality import (
    Reference,
    null_counts,
    orphan_counts,
    raise_if_failed,
    repeated_keys,
    row_counts,
)
from feedloom.plans import crypto_listings as cl
from feedloom.plans import crypto_prices as cp
from feedloom.plans import music_star as ms
from feedloom.plans import social_posts as sp
from feedloom.sources.feeds import read_feed


def hourly_star_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The five tables of the scheduled load, keyed by table name."""
    log = read_feed(spark, base_dir, "activity_log")
    songs = read_feed(spark, base_dir, "song_records")
    fact = ms.build_fact_hourly(log, songs)
    return {
        "users": ms.build_dim_users_levels(log),
        "songs": ms.build_dim_songs(songs),
        "artists": ms.build_dim_artists(songs),
        "time": ms.build_dim_time(fact),
        "songplays": fact,
    }


def check_star_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null-key counts of the five tables of the scheduled load, one row per check."""
    t = hourly_star_tables(spark, base_dir)
    return null_counts(
        [
            ("users", t["users"], "user_id"),
            ("songs", t["songs"], "song_id"),
            ("artists", t["artists"], "artist_id"),
            ("time", t["time"], "start_time"),
            ("songplays", t["songplays"], "user_id"),
        ]
    )


def check_star_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated primary keys of the music dimensions, one row per repeated key value."""
    log = read_feed(spark, base_dir, "activity_log")
    songs = read_feed(spark, base_dir, "song_records")
    times = log.where(is_play()).select(epoch_millis("ts").alias("start_time"))
    return repeated_keys(
        [
            ("dim_songs", ms.build_dim_songs(songs), "song_id"),
            ("dim_artists", ms.build_dim_artists(songs), "artist_id"),
            ("dim_users_levels", ms.build_dim_users_levels(log), "user_id"),
            ("dim_time", ms.build_dim_time(times), "start_time"),
        ]
    )


def check_star_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact foreign keys of the lookup load that have no parent row in the dimensions."""
    log = read_feed(spark, base_dir, "activity_log")
    songs = read_feed(spark, base_dir, "song_records")
    fact = ms.build_fact_lookup(log, songs, with_ids=False)
    times = log.where(is_play()).select(epoch_millis("ts").alias("start_time"))
    return orphan_counts(
        fact,
        [
            Reference("song_id", "dim_songs", ms.build_dim_songs(songs), "song_id"),
            Reference("artist_id", "dim_artists", ms.build_dim_artists(songs), "artist_id"),
            Reference("user_id", "dim_users_current", ms.build_dim_users_current(log), "user_id"),
            Reference("start_time", "dim_time", ms.build_dim_time(times), "start_time"),
        ],
    )


def crypto_warehouse_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Stage the three crypto feeds and build the eight warehouse tables from them."""
    bars = cp.build_price_files_landing(read_feed(spark, base_dir, "price_bars"))
    listings = cl.build_coin_listings_landing(read_feed(spark, base_dir, "coin_listings"))
    posts = sp.build_post_search_landing(
        read_feed(spark, base_dir, "social_posts"), read_feed(spark, base_dir, "search_terms")
    )
    return {
        "fact_price_history": cp.build_fact_price_history(bars),
        "dim_pair_price": cp.build_dim_pair_price(bars),
        "dim_price_time": cp.build_dim_price_time(bars),
        "fact_posts": sp.build_fact_posts(posts),
        "dim_post_users": sp.build_dim_post_users(posts),
        "dim_user_sentiment": sp.build_dim_user_sentiment(posts),
        "fact_listings": cl.build_fact_listings(listings),
        "dim_top_coins": cl.build_dim_top_coins(listings),
    }


def crypto_warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-count report of the eight crypto warehouse tables (all rows, even on failure)."""
    return row_counts(list(crypto_warehouse_tables(spark, base_dir).items()))


def load_crypto_warehouse(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Stage, load and check the crypto warehouse under ``out_dir``; fail after reporting.

    The staged feeds are written first (typed tables), each warehouse table is written from
    the staged copies, and the emptiness report is computed from the written tables.
    """
    out = out_dir.rstrip("/")
    staged = {
        "staging_prices": cp.build_price_files_landing(read_feed(spark, base_dir, "price_bars")),
        "staging_listings": cl.build_coin_listings_landing(read_feed(spark, base_dir, "coin_listings")),
        "staging_posts": sp.build_post_search_landing(
            read_feed(spark, base_dir, "social_posts"), read_feed(spark, base_dir, "search_terms")
        ),
    }
    for name, df in staged.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    bars = spark.read.parquet(f"{out}/staging_prices")
    listings = spark.read.parquet(f"{out}/staging_listings")
    posts = spark.read.parquet(f"{out}/staging_posts")
    tables = {
        "fact_price_history": cp.build_fact_price_history(bars),
        "dim_pair_price": cp.build_dim_pair_price(bars),
        "dim_price_time": cp.build_dim_price_time(bars),
        "fact_posts": sp.build_fact_posts(posts),
        "dim_post_users": sp.build_dim_post_users(posts),
        "dim_user_sentiment": sp.build_dim_user_sentiment(posts),
        "fact_listings": cl.build_fact_listings(listings),
        "dim_top_coins": cl.build_dim_top_coins(listings),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    report = row_counts([(n, spark.read.parquet(f"{out}/{n}")) for n in tables])
    return raise_if_failed(report)


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# --------------------------------------------------------------------------------------------

_HOURLY = ms.HOURLY_FACT_SQL

CHECK_STAR_NOT_NULL_SQL = f"""
WITH f AS ({_HOURLY}),
u AS ({ms.DIM_USERS_LEVELS_SQL}), s AS ({ms.DIM_SONGS_SQL}), a AS ({ms.DIM_ARTISTS_SQL}),
t AS (SELECT DISTINCT start_time FROM f WHERE start_time IS NOT NULL)
SELECT 'users' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM u
UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM s
UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM a
UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM t
UNION ALL SELECT 'songplays', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM f
"""
CHECK_STAR_NOT_NULL_SQL = f"SELECT *, null_count = 0 AS passed FROM ({CHECK_STAR_NOT_NULL_SQL})"

CHECK_STAR_UNIQUE_SQL = f"""
WITH s AS ({ms.DIM_SONGS_SQL}), a AS ({ms.DIM_ARTISTS_SQL}), u AS ({ms.DIM_USERS_LEVELS_SQL}),
t AS ({ms.DIM_TIME_SQL})
SELECT 'dim_songs' AS table_name, song_id AS key_value, count(*) AS occurrences FROM s
  WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1
UNION ALL SELECT 'dim_artists', artist_id, count(*) FROM a
  WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(*) > 1
UNION ALL SELECT 'dim_users_levels', CAST(user_id AS VARCHAR), count(*) FROM u
  WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'dim_time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), count(*) FROM t
  WHERE start_time IS NOT NULL GROUP BY start_time HAVING count(*) > 1
"""

CHECK_STAR_REFERENCES_SQL = f"""
WITH f AS ({ms.LOOKUP_FACT_SQL}), s AS ({ms.DIM_SONGS_SQL}), a AS ({ms.DIM_ARTISTS_SQL}),
u AS ({ms.DIM_USERS_CURRENT_SQL}), t AS ({ms.DIM_TIME_SQL})
SELECT 'song_id' AS fact_column, 'dim_songs' AS parent_table,
       count(*) FILTER (WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM s WHERE song_id IS NOT NULL)) AS orphan_count FROM f
UNION ALL SELECT 'artist_id', 'dim_artists',
       count(*) FILTER (WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM a WHERE artist_id IS NOT NULL)) FROM f
UNION ALL SELECT 'user_id', 'dim_users_current',
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u WHERE user_id IS NOT NULL)) FROM f
UNION ALL SELECT 'start_time', 'dim_time',
       count(*) FILTER (WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM t WHERE start_time IS NOT NULL)) FROM f
"""
CHECK_STAR_REFERENCES_SQL = f"SELECT *, orphan_count = 0 AS passed FROM ({CHECK_STAR_REFERENCES_SQL})"

CRYPTO_WAREHOUSE_LOAD_SQL = f"""
SELECT * , row_count > 0 AS passed FROM (
  SELECT 'fact_price_history' AS table_name, count(*) AS row_count FROM ({cp.FACT_PRICE_HISTORY_SQL})
  UNION ALL SELECT 'dim_pair_price', count(*) FROM ({cp.DIM_PAIR_PRICE_SQL})
  UNION ALL SELECT 'dim_price_time', count(*) FROM ({cp.DIM_PRICE_TIME_SQL})
  UNION ALL SELECT 'fact_posts', count(*) FROM ({sp.POST_SEARCH_LANDING_SQL})
  UNION ALL SELECT 'dim_post_users', count(*) FROM ({sp.DIM_POST_USERS_SQL})
  UNION ALL SELECT 'dim_user_sentiment', count(*) FROM ({sp.DIM_USER_SENTIMENT_SQL})
  UNION ALL SELECT 'fact_listings', count(*) FROM ({cl.FACT_LISTINGS_SQL})
  UNION ALL SELECT 'dim_top_coins', count(*) FROM ({cl.DIM_TOP_COINS_SQL})
)
"""
