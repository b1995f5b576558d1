"""The music-play star schema: one play fact and four dimensions.

The same two feeds (song records and the activity log) can be modelled with four match rules,
each kept as its own load because each answers a different question:

* **lookup** -- every play is kept; at most one exactly matching song (title, artist and
  duration) is attached. Row count equals the play count.
* **staged** -- plays matched on title and artist only; unmatched plays dropped; whole-row
  duplicates removed.
* **lake** -- plays matched on title alone, every pair kept; written as partitioned Parquet.
* **hourly** -- every play kept with a rounded-duration left match and a hashed play id.

All joins are equi-joins left to Catalyst and adaptive execution: the catalogue side is not
forced to broadcast (it grows with the data), and skewed play keys are split by AQE's skew join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.coerce import user_id_int
from feedloom.functions.keys import play_hash_key, with_dense_id, with_monotonic_id
from feedloom.functions.time import calendar_parts, epoch_millis, epoch_seconds, weekday_sunday0
from feedloom.operators.events import distinct_events, has_user, is_play
from feedloom.sources.feeds import ACTIVITY_COLUMNS, read_feed

FACT_COLUMNS = [
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
]


def _asc(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


# --------------------------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------------------------


def build_dim_songs(songs: DataFrame) -> DataFrame:
    """Distinct song rows; a song id re-issued with other metadata keeps one row per version."""
    return (
        songs.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", "duration")
        .distinct()
    )


def build_dim_artists(songs: DataFrame) -> DataFrame:
    """Distinct artist rows; an artist whose records disagree keeps one row per version."""
    return (
        songs.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def user_plays(log: DataFrame) -> DataFrame:
    """Play events of identified users, with the integer ``user_id``."""
    return log.where(is_play() & has_user()).withColumn("user_id", user_id_int())


def build_dim_users_current(log: DataFrame) -> DataFrame:
    """One row per user: names and gender from the earliest play, level from the latest.

    Plays are ordered by (ts, sessionId, itemInSession), nulls first. Each field is one
    ``min``/``max`` over a struct led by that order, so the work is a single partial
    aggregation per user: a hot user costs no more than its share of map-side combining.
    On a tie at the extreme position the greatest level and the smallest names win.
    """
    plays = user_plays(log)
    order = [F.col("ts"), F.col("sessionId"), F.col("itemInSession")]

    def first(c: str) -> Column:
        return F.min(F.struct(*order, F.col(c).alias("v"))).getField("v").alias(c)

    return plays.groupBy("user_id").agg(
        first("firstName"),
        first("lastName"),
        first("gender"),
        F.max(F.struct(*order, F.col("level").alias("v"))).getField("v").alias("level"),
    ).select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def build_dim_users_levels(log: DataFrame) -> DataFrame:
    """One row per distinct user snapshot (id, names, gender, level) seen in plays."""
    return (
        user_plays(log)
        .select(
            "user_id",
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def build_dim_time(
    times: DataFrame, column: str = "start_time", weekday: Callable[[Column], Column] = weekday_sunday0
) -> DataFrame:
    """One calendar row per distinct timestamp of ``column``; ``weekday`` is the style of its weekday."""
    return (
        times.where(F.col(column).isNotNull())
        .select(column)
        .distinct()
        .select(column, *calendar_parts(column, weekday=weekday))
    )


def build_song_artist_catalog(dim_songs: DataFrame, dim_artists: DataFrame) -> DataFrame:
    """Songs joined to their artists on ``artist_id``: the catalogue plays are matched against."""
    return dim_songs.join(dim_artists, "artist_id").select(
        "song_id",
        "title",
        "artist_id",
        "year",
        "duration",
        F.col("name").alias("artist_name"),
        F.col("location").alias("artist_location"),
        "latitude",
        "longitude",
    )


# --------------------------------------------------------------------------------------------
# Facts
# --------------------------------------------------------------------------------------------


def _play_columns(start_time: Column) -> list[Column]:
    return [
        start_time.alias("start_time"),
        user_id_int().alias("user_id"),
        F.col("level"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


def build_fact_lookup(log: DataFrame, songs: DataFrame, with_ids: bool = True, with_event_key: bool = False) -> DataFrame:
    """Every play event, with at most one exactly matching song attached.

    The catalogue is reduced to one row per (title, artist name, duration) -- the lowest
    song id, then artist id -- before the left join, so the join can never multiply plays.
    ``with_ids=False`` leaves out ``songplay_id`` and so the ordered numbering pass, for
    callers that only read the other columns. ``with_event_key=True`` adds ``event_key``, a digest of the
    event itself, which stays the same when a later catalogue gives the play another match.
    """
    plays = distinct_events(log).where(is_play())
    best = songs.groupBy("title", "artist_name", "duration").agg(
        F.min(F.struct("song_id", "artist_id")).alias("m")
    )
    joined = plays.join(
        best,
        (best["title"] == plays["song"])
        & (best["artist_name"] == plays["artist"])
        & (best["duration"] == plays["length"]),
        "left",
    )
    fact = joined.select(
        *_play_columns(epoch_millis("ts")),
        F.col("m.song_id").alias("song_id"),
        F.col("m.artist_id").alias("artist_id"),
        F.sha2(F.to_json(F.struct(*[plays[c] for c in ACTIVITY_COLUMNS])), 256).alias("event_key"),
    ).select(*FACT_COLUMNS, *["event_key"] * with_event_key)
    if not with_ids:
        return fact
    return with_dense_id(fact, "songplay_id", _asc(FACT_COLUMNS)).select(
        "songplay_id", *FACT_COLUMNS
    )


def build_fact_staged(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays matched on title and artist name; unmatched dropped; whole-row duplicates removed."""
    plays = log.where(is_play())
    catalog = songs.select("title", "artist_name", "song_id", "artist_id").distinct()
    joined = plays.join(
        catalog,
        (catalog["title"] == plays["song"]) & (catalog["artist_name"] == plays["artist"]),
        "inner",
    )
    fact = (
        joined.select(*_play_columns(epoch_millis("ts")), "song_id", "artist_id")
        .select(*FACT_COLUMNS)
        .distinct()
    )
    return with_dense_id(fact, "songplay_id", _asc(FACT_COLUMNS)).select(
        "songplay_id", *FACT_COLUMNS
    )


LAKE_FACT_COLUMNS = FACT_COLUMNS + ["year", "month"]


def build_fact_lake(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays paired with every song row of the same title; unmatched plays dropped."""
    plays = distinct_events(log).where(is_play())
    song_side = songs.select("song_id", "title", "artist_id", "year", "duration").distinct()
    joined = plays.join(song_side.drop("year"), song_side["title"] == plays["song"], "inner")
    fact = joined.select(
        *_play_columns(epoch_millis("ts")), "song_id", "artist_id"
    ).select(
        *FACT_COLUMNS,
        F.year("start_time").cast("int").alias("year"),
        F.month("start_time").cast("int").alias("month"),
    )
    # Ids only need to be distinct here: monotonic ids cost no shuffle, unlike dense ids.
    return with_monotonic_id(fact, "songplay_id").select("songplay_id", *LAKE_FACT_COLUMNS)


def rounded_song_side(songs: DataFrame) -> DataFrame:
    """Catalogue keyed for the rounded-duration match: durations rounded half up to seconds."""
    return songs.select(
        "title",
        "artist_name",
        F.round("duration", 0).alias("duration_s"),
        "song_id",
        "artist_id",
    ).distinct()


def match_rounded(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join plays to songs on title, artist and duration rounded to whole seconds.

    Unmatched plays keep null song and artist ids; several matches give one row per
    distinct (song_id, artist_id).
    """
    side = rounded_song_side(songs)
    return plays.join(
        side,
        (side["title"] == plays["song"])
        & (side["artist_name"] == plays["artist"])
        & (side["duration_s"] == F.round(plays["length"], 0)),
        "left",
    ).drop("title", "artist_name", "duration_s")


HOURLY_FACT_COLUMNS = ["songplay_id"] + FACT_COLUMNS
#: What the hourly fact takes from an event.
HOURLY_PLAY_COLUMNS = ["song", "artist", "length", "ts", "userId", "level", "sessionId", "location", "userAgent"]


def build_fact_hourly(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play with the rounded-duration left match and a hashed play id.

    ``start_time`` is truncated to the second and ``songplay_id`` is MD5 of the session id
    joined to that time, so it may repeat; the fact keeps such repeats.
    """
    return hourly_fact(distinct_events(log).where(is_play()), songs)


def hourly_fact(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """The fact of :func:`build_fact_hourly` for plays that are already one row per event."""
    joined = match_rounded(plays, songs)
    start = epoch_seconds("ts")
    return joined.select(
        play_hash_key("sessionId", start).alias("songplay_id"),
        *_play_columns(start),
        "song_id",
        "artist_id",
    ).select(*HOURLY_FACT_COLUMNS)


# --------------------------------------------------------------------------------------------
# Queries over the landed feeds
# --------------------------------------------------------------------------------------------


def dim_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Song dimension from the song records."""
    return build_dim_songs(read_feed(spark, base_dir, "song_records"))


def dim_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist dimension from the song records."""
    return build_dim_artists(read_feed(spark, base_dir, "song_records"))


def dim_users_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user with first-seen names and the level of the latest play."""
    return build_dim_users_current(read_feed(spark, base_dir, "activity_log"))


def dim_users_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct user snapshot seen in plays."""
    return build_dim_users_levels(read_feed(spark, base_dir, "activity_log"))


def dim_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """One calendar row per distinct play time (milliseconds kept)."""
    log = read_feed(spark, base_dir, "activity_log")
    return build_dim_time(log.where(is_play()).select(epoch_millis("ts").alias("start_time")))


def song_artist_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Song dimension joined to the artist dimension on artist_id."""
    songs = read_feed(spark, base_dir, "song_records")
    return build_song_artist_catalog(build_dim_songs(songs), build_dim_artists(songs))


def star_schema_lookup_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Play fact of the lookup load: every play, one exact song match at most."""
    return build_fact_lookup(
        read_feed(spark, base_dir, "activity_log"), read_feed(spark, base_dir, "song_records")
    )


def star_schema_staged_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Play fact of the staged load: distinct plays matched on title and artist."""
    return build_fact_staged(
        read_feed(spark, base_dir, "activity_log"), read_feed(spark, base_dir, "song_records")
    )


def star_schema_lake_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Play fact of the lake load: plays matched on title alone, with year and month."""
    return build_fact_lake(
        read_feed(spark, base_dir, "activity_log"), read_feed(spark, base_dir, "song_records")
    )


def star_schema_hourly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Play fact of the scheduled load: rounded-duration left match, hashed ids."""
    return build_fact_hourly(
        read_feed(spark, base_dir, "activity_log"), read_feed(spark, base_dir, "song_records")
    )


def plays_in_session(spark: SparkSession, base_dir: str, session_id: int | None = None) -> DataFrame:
    """Plays of one session from the lookup-load fact.

    Without a session id, the session of the earliest play is used (smallest start time,
    then smallest session id). Only that session's events are matched with songs.
    """
    log = read_feed(spark, base_dir, "activity_log")
    if session_id is not None:
        log = log.where(F.col("sessionId") == F.lit(session_id))
    else:
        known = log.where(is_play() & F.col("sessionId").isNotNull())
        first = known.agg(F.min(F.struct(epoch_millis("ts"), "sessionId")).getField("sessionId").alias("sessionId"))
        log = log.join(F.broadcast(first), "sessionId", "left_semi")
    fact = build_fact_lookup(log, read_feed(spark, base_dir, "song_records"), with_ids=False)
    return fact.select("start_time", "user_id", "song_id", "artist_id", "location")


def user_by_id(spark: SparkSession, base_dir: str, user_id: int | None = None) -> DataFrame:
    """Id, names and gender of one user from the current-user dimension.

    Without a user id, the user with the most play events is used (ties: smallest id).
    """
    log = read_feed(spark, base_dir, "activity_log")
    cols = ["user_id", "first_name", "last_name", "gender"]
    if user_id is not None:
        return build_dim_users_current(log.where(user_id_int() == F.lit(user_id))).select(*cols)
    counts = user_plays(distinct_events(log)).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    pick = counts.agg(
        F.max(F.struct(F.col("n"), (-F.col("user_id")).alias("neg"))).alias("m")
    ).select((-F.col("m.neg")).cast("int").alias("pick"))
    own = log.join(F.broadcast(pick), user_id_int() == pick["pick"], "left_semi")
    return build_dim_users_current(own).select(*cols)


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the queries above return.
# --------------------------------------------------------------------------------------------

_EVENTS_SQL = "SELECT DISTINCT * EXCLUDE (src_file, landed_at) FROM activity_log"
_FACT_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in FACT_COLUMNS)

DIM_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration
FROM song_records WHERE song_id IS NOT NULL
"""

DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL
"""

DIM_USERS_LEVELS_SQL = """
SELECT DISTINCT CAST("userId" AS INTEGER) AS user_id, "firstName" AS first_name,
       "lastName" AS last_name, gender, level
FROM activity_log WHERE page = 'NextSong' AND "userId" <> ''
"""

DIM_USERS_CURRENT_SQL = """
WITH p AS (
  SELECT CAST("userId" AS INTEGER) AS user_id, "firstName", "lastName", gender, level,
         rank() OVER (PARTITION BY CAST("userId" AS INTEGER)
                      ORDER BY ts NULLS FIRST, "sessionId" NULLS FIRST, "itemInSession" NULLS FIRST) AS r_first,
         rank() OVER (PARTITION BY CAST("userId" AS INTEGER)
                      ORDER BY ts DESC NULLS LAST, "sessionId" DESC NULLS LAST, "itemInSession" DESC NULLS LAST) AS r_last
  FROM activity_log WHERE page = 'NextSong' AND "userId" <> ''
)
SELECT user_id,
       min("firstName") FILTER (WHERE r_first = 1) AS first_name,
       min("lastName") FILTER (WHERE r_first = 1) AS last_name,
       min(gender) FILTER (WHERE r_first = 1) AS gender,
       max(level) FILTER (WHERE r_last = 1) AS level
FROM p GROUP BY user_id
"""

DIM_TIME_SQL = """
WITH t AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM activity_log WHERE page = 'NextSong')
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM t
"""

SONG_ARTIST_CATALOG_SQL = f"""
WITH s AS ({DIM_SONGS_SQL}), a AS ({DIM_ARTISTS_SQL})
SELECT s.song_id, s.title, s.artist_id, s.year, s.duration, a.name AS artist_name,
       a.location AS artist_location, a.latitude, a.longitude
FROM s JOIN a ON s.artist_id = a.artist_id
"""

LOOKUP_FACT_SQL = f"""
WITH ev AS ({_EVENTS_SQL}),
cat AS (
  SELECT title, artist_name, duration, song_id, artist_id FROM (
    SELECT *, row_number() OVER (PARTITION BY title, artist_name, duration
                                 ORDER BY song_id, artist_id NULLS FIRST) AS rn
    FROM song_records) WHERE rn = 1
),
f AS (
  SELECT epoch_ms(p.ts) AS start_time, TRY_CAST(NULLIF(p."userId", '') AS INTEGER) AS user_id,
         p.level, c.song_id, c.artist_id, p."sessionId" AS session_id, p.location,
         p."userAgent" AS user_agent
  FROM ev p LEFT JOIN cat c
    ON c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length
  WHERE p.page = 'NextSong'
)
SELECT CAST(row_number() OVER (ORDER BY {_FACT_ORDER_SQL}) AS BIGINT) AS songplay_id, *
FROM f
"""

STAGED_FACT_SQL = f"""
WITH ev AS ({_EVENTS_SQL}),
f AS (
  SELECT DISTINCT epoch_ms(p.ts) AS start_time,
         TRY_CAST(NULLIF(p."userId", '') AS INTEGER) AS user_id, p.level, s.song_id,
         s.artist_id, p."sessionId" AS session_id, p.location, p."userAgent" AS user_agent
  FROM ev p JOIN song_records s ON s.title = p.song AND s.artist_name = p.artist
  WHERE p.page = 'NextSong'
)
SELECT CAST(row_number() OVER (ORDER BY {_FACT_ORDER_SQL}) AS BIGINT) AS songplay_id, *
FROM f
"""

# Every column of the lake fact except its id, whose values are open.
LAKE_FACT_SQL = f"""
WITH ev AS ({_EVENTS_SQL}),
s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records),
f AS (
  SELECT epoch_ms(p.ts) AS start_time,
         TRY_CAST(NULLIF(p."userId", '') AS INTEGER) AS user_id, p.level, s.song_id,
         s.artist_id, p."sessionId" AS session_id, p.location, p."userAgent" AS user_agent,
         CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
  FROM ev p JOIN s ON s.title = p.song
  WHERE p.page = 'NextSong'
)
SELECT * FROM f
"""

HOURLY_FACT_SQL = f"""
WITH ev AS ({_EVENTS_SQL}),
s AS (SELECT DISTINCT title, artist_name, round(duration, 0) AS d, song_id, artist_id FROM song_records),
f AS (
  SELECT epoch_ms((p.ts // 1000) * 1000) AS start_time,
         TRY_CAST(NULLIF(p."userId", '') AS INTEGER) AS user_id, p.level, s.song_id,
         s.artist_id, p."sessionId" AS session_id, p.location, p."userAgent" AS user_agent
  FROM ev p LEFT JOIN s
    ON s.title = p.song AND s.artist_name = p.artist AND s.d = round(p.length, 0)
  WHERE p.page = 'NextSong'
)
SELECT md5(CAST(session_id AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id, *
FROM f
"""

PLAYS_IN_SESSION_SQL = f"""
WITH f AS ({LOOKUP_FACT_SQL}),
pick AS (SELECT session_id FROM f WHERE session_id IS NOT NULL
         ORDER BY start_time, session_id LIMIT 1)
SELECT start_time, user_id, song_id, artist_id, location
FROM f WHERE session_id = (SELECT session_id FROM pick)
"""

USER_BY_ID_SQL = f"""
WITH ev AS ({_EVENTS_SQL}),
c AS (SELECT CAST("userId" AS INTEGER) AS user_id, count(*) AS n FROM ev
      WHERE page = 'NextSong' AND "userId" <> '' GROUP BY 1),
pick AS (SELECT user_id FROM c ORDER BY n DESC, user_id LIMIT 1),
u AS ({DIM_USERS_CURRENT_SQL})
SELECT user_id, first_name, last_name, gender FROM u WHERE user_id = (SELECT user_id FROM pick)
"""
