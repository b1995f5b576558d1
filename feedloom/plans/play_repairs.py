"""Catalogue songs for plays that match none exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.events import distinct_events, is_play
from feedloom.sources.feeds import read_feed


def normalized(text: str) -> Column:
    """Lower case, without blanks at the ends, and runs of white space as one blank."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def build_unmatched_play_repairs(log: DataFrame, songs: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Propose a song for each played combination of title, artist and length that the catalogue lacks.

    Candidates have the same normalized title and a duration within ``tolerance`` seconds. One by the same artist goes
    first, then the nearest in duration, then the lowest ids. Durations are cut into bands as wide as the tolerance, so
    the join on title and band meets neighbours only, also where very many songs share a title.
    """
    played = ["song", "artist", "length"]
    plays = distinct_events(log).where(is_play()).groupBy(*played).agg(F.count("*").alias("plays"))
    exact = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")).distinct()
    plays = plays.join(exact, played, "left_anti")

    # Gaps are rounded to five decimals, so one may be a little wider than the tolerance.
    width = tolerance + 0.01
    band = F.floor(F.col("duration") / width)
    side = songs.select(
        normalized("title").alias("title"), normalized("artist_name").alias("artist_name"), "duration", "song_id", "artist_id",
        F.explode(F.sequence(band - 1, band + 1)).alias("band"),
    ).distinct()
    asked = plays.withColumns({"title": normalized("song"), "band": F.floor(F.col("length") / width)})
    gap = F.round(F.abs(F.col("duration") - F.col("length")), 5)
    same = F.coalesce(normalized("artist") == F.col("artist_name"), F.lit(False))
    near = asked.join(side, ["title", "band"]).withColumns({"gap": gap, "same": same}).where(F.col("gap") <= tolerance)
    best = near.groupBy(*played, "plays").agg(F.min(F.struct((~F.col("same")).alias("other"), "gap", "song_id", "artist_id")).alias("b"))
    return best.select(
        *played, "plays", "b.song_id", "b.artist_id", (~F.col("b.other")).alias("same_artist"), F.col("b.gap").alias("gap_seconds")
    )


def unmatched_play_repairs(spark: SparkSession, base_dir: str, tolerance: float = 2.0) -> DataFrame:
    """Songs to propose for plays whose title, artist and length match no catalogue entry exactly."""
    return build_unmatched_play_repairs(read_feed(spark, base_dir, "activity_log"), read_feed(spark, base_dir, "song_records"), tolerance)


UNMATCHED_PLAY_REPAIRS_SQL = r"""
WITH e AS (SELECT DISTINCT * EXCLUDE (src_file, landed_at) FROM activity_log),
p AS (
  SELECT song, artist, length, count(*) AS plays FROM e WHERE page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM song_records s WHERE s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)
  GROUP BY song, artist, length
),
c AS (
  SELECT p.*, song_id, artist_id, round(abs(duration - length), 5) AS gap_seconds,
    coalesce(trim(regexp_replace(lower(artist), '\s+', ' ', 'g')) = trim(regexp_replace(lower(artist_name), '\s+', ' ', 'g')), false) AS same_artist
  FROM p JOIN song_records s ON trim(regexp_replace(lower(song), '\s+', ' ', 'g')) = trim(regexp_replace(lower(title), '\s+', ' ', 'g'))
)
SELECT song, artist, length, plays, song_id, artist_id, same_artist, gap_seconds FROM c WHERE gap_seconds <= 2
QUALIFY row_number() OVER (PARTITION BY song, artist, length ORDER BY same_artist DESC, gap_seconds, song_id, artist_id) = 1
"""
