"""Artist identity groups: artist ids that denote the same artist.

Two ids are linked when they share a normalized artist name, or when each has a record of a
song with the same normalized title and durations within half a second. Groups are the
connected components of these links.

No pairs are enumerated inside a name or title group: a name group is linked as a star (every
id to the group's smallest id), and a title group as a chain of records sorted by duration
(consecutive records within the tolerance are linked; since any two records within the
tolerance are joined through the records sorted between them, the chain has the same
components as all pairwise links).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.text import normalize_spaces_lower
from feedloom.operators.graph import connected_components
from feedloom.operators.ordered import previous_in_order
from feedloom.sources.feeds import read_feed

DURATION_TOLERANCE = Decimal("0.5")


def identity_links(songs: DataFrame, tolerance: Decimal = DURATION_TOLERANCE) -> DataFrame:
    """Edges (src, dst) between artist ids that share a name or a song."""
    s = songs.where(F.col("artist_id").isNotNull())
    named = s.select("artist_id", normalize_spaces_lower("artist_name").alias("nn")).where(
        F.col("nn").isNotNull()
    )
    name_min = named.groupBy("nn").agg(F.min("artist_id").alias("root"))
    name_edges = named.join(name_min, "nn").select(
        F.col("artist_id").alias("src"), F.col("root").alias("dst")
    )

    recs = s.select(
        "artist_id",
        normalize_spaces_lower("title").alias("nt"),
        F.col("duration").cast(T.DecimalType(18, 5)).alias("d"),
    ).where(F.col("nt").isNotNull() & F.col("d").isNotNull()).distinct()
    # Title groups are split into 60-second duration blocks for the ordered step.
    block = F.floor(F.col("d") / F.lit(60))
    chained = previous_in_order(recs, ["nt"], ["d", "artist_id"], ["d", "artist_id"], block)
    song_edges = chained.where(
        F.col("prev_exists") & ((F.col("d") - F.col("prev_d")) <= F.lit(tolerance))
    ).select(F.col("artist_id").alias("src"), F.col("prev_artist_id").alias("dst"))
    return name_edges.unionByName(song_edges)


def build_artist_identity_groups(spark: SparkSession, songs: DataFrame) -> DataFrame:
    """Artist ids with the smallest id of their identity group and the group size."""
    nodes = songs.where(F.col("artist_id").isNotNull()).select(F.col("artist_id").alias("id")).distinct()
    labels = connected_components(spark, nodes, identity_links(songs))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("artist_id"), F.col("label").alias("group_id"), "group_size"
    )


def artist_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every artist id with the smallest id of its identity group and the group's size."""
    return build_artist_identity_groups(spark, read_feed(spark, base_dir, "song_records"))


ARTIST_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE s AS (
  SELECT artist_id, lower(trim(regexp_replace(artist_name, '\\s+', ' ', 'g'))) AS nn,
         lower(trim(regexp_replace(title, '\\s+', ' ', 'g'))) AS nt,
         CAST(duration AS DECIMAL(18,5)) AS d
  FROM song_records WHERE artist_id IS NOT NULL
), nodes AS (SELECT DISTINCT artist_id AS id FROM s),
e AS (
  SELECT a.artist_id AS src, b.artist_id AS dst FROM s a JOIN s b ON a.nn = b.nn
  UNION
  SELECT a.artist_id, b.artist_id FROM s a JOIN s b
    ON a.nt = b.nt AND abs(a.d - b.d) <= 0.5
), reach(id, r) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT reach.id, e.dst FROM reach JOIN e ON reach.r = e.src
), g AS (SELECT id, min(r) AS group_id FROM reach GROUP BY id)
SELECT id AS artist_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""
