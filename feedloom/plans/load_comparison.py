"""Compare the ways of matching plays to songs before a warehouse moves from one to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.events import distinct_events, is_play
from feedloom.sources.feeds import read_feed

LOADS = ["lookup_songs", "hourly_songs", "staged_songs", "lake_songs"]


def build_star_load_reconciliation(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays that the lookup, hourly, staged and lake loads match to different numbers of songs.

    Plays of the same song, artist and length are matched alike, so they are counted first. The catalogue is counted
    by each load's key too, so every join is one to one however many plays a song or songs a title has.
    """
    played = distinct_events(log).where(is_play()).groupBy("song", "artist", "length").agg(F.count("*").alias("plays"))
    catalog = songs.select(
        F.col("title").alias("song"),
        F.col("artist_name").alias("artist"),
        F.col("duration").alias("length"),
        F.round("duration", 0).alias("seconds"),
        "song_id",
    ).distinct()
    matched = played.withColumn("seconds", F.round("length", 0))
    keys = [["song", "artist", "length"], ["song", "artist", "seconds"], ["song", "artist"], ["song"]]
    for name, key in zip(LOADS, keys):
        matched = matched.join(catalog.groupBy(*key).agg(F.countDistinct("song_id").alias(name)), key, "left")
    matched = matched.fillna(0, LOADS).withColumn("lookup_songs", F.least("lookup_songs", F.lit(1)))
    differs = F.least(*LOADS) < F.greatest(*LOADS)
    return matched.where(differs).select("song", "artist", "length", "plays", *LOADS)


def star_load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which plays the four star schema loads lose, multiply or match differently."""
    return build_star_load_reconciliation(read_feed(spark, base_dir, "activity_log"), read_feed(spark, base_dir, "song_records"))


STAR_LOAD_RECONCILIATION_SQL = """
WITH e AS (SELECT DISTINCT * EXCLUDE (src_file, landed_at) FROM activity_log WHERE page = 'NextSong'),
p AS (SELECT song, artist, length, count(*) AS plays FROM e GROUP BY ALL),
m AS (
  SELECT p.song, p.artist, p.length, p.plays,
         least(1, count(DISTINCT song_id) FILTER (WHERE artist_name = artist AND duration = length)) AS lookup_songs,
         count(DISTINCT song_id) FILTER (WHERE artist_name = artist AND round(duration, 0) = round(length, 0)) AS hourly_songs,
         count(DISTINCT song_id) FILTER (WHERE artist_name = artist) AS staged_songs,
         count(DISTINCT song_id) AS lake_songs
  FROM p LEFT JOIN song_records ON title = song GROUP BY ALL
)
SELECT * FROM m WHERE NOT (lookup_songs = hourly_songs AND hourly_songs = staged_songs AND staged_songs = lake_songs)
"""
