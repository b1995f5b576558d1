"""Listening reports over the activity log.

Every report first collapses repeated and replayed lines into one event
(:func:`feedloom.operators.events.distinct_events`), then aggregates with native expressions.
Aggregations are partial (combined map-side) before their shuffle; per-user ordered work goes
through :mod:`feedloom.operators.ordered` so that a heavy account is split by time buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.text import area_code
from feedloom.functions.time import epoch_millis, weekday_sunday0
from feedloom.operators.events import distinct_events, has_user, is_play
from feedloom.operators.ordered import last_value_in_order, previous_in_order
from feedloom.operators.topk import top_n_with_ties
from feedloom.sources.feeds import read_feed

DAY_MS = 86_400_000


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_events(read_feed(spark, base_dir, "activity_log"))


def _listener() -> Column:
    """The user id of identified rows, null otherwise, for distinct-listener counts."""
    return F.when(has_user(), F.col("userId"))


# --------------------------------------------------------------------------------------------


def build_daily_listening_summary(events: DataFrame) -> DataFrame:
    """Per UTC day of distinct plays: plays, distinct listeners, paid plays, seconds listened."""
    plays = events.where(is_play())
    return plays.groupBy(F.to_date(epoch_millis("ts")).alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(_listener()).alias("listeners"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.sum("length").alias("listening_seconds"),
    )


def daily_listening_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: plays, distinct listeners, paid plays and seconds listened."""
    return build_daily_listening_summary(_events(spark, base_dir))


def build_top_songs_by_month(events: DataFrame, n: int = 10) -> DataFrame:
    """Per calendar month, (song, artist) pairs ranked by plays; ranks up to n kept with ties."""
    plays = events.where(is_play())
    per_song = plays.groupBy(
        F.trunc(F.to_date(epoch_millis("ts")), "month").alias("month_start"), "song", "artist"
    ).agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(_listener()).alias("listeners"))
    top = top_n_with_ties(per_song, ["month_start"], "plays", n, "play_rank", ["song", "artist"])
    return top.select("month_start", "song", "artist", "plays", "listeners", "play_rank")


def top_songs_by_month(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per calendar month, the n most played (song, artist) pairs, ties at the boundary kept."""
    return build_top_songs_by_month(_events(spark, base_dir), n)


def build_user_listening_profile(events: DataFrame) -> DataFrame:
    """Per identified listener: plays, sessions, distinct songs, time listened, first/last play, paid share."""
    plays = events.where(is_play() & has_user())
    return plays.groupBy(F.col("userId").cast("bigint").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("sessionId").alias("sessions"),
        F.countDistinct(F.struct("song", "artist")).alias("distinct_songs"),
        F.sum("length").alias("listening_seconds"),
        epoch_millis(F.min("ts")).alias("first_play"),
        epoch_millis(F.max("ts")).alias("last_play"),
        (F.count_if(F.col("level") == "paid") / F.count(F.lit(1))).alias("paid_share"),
    )


def user_listening_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listener: plays, sessions, distinct songs, time listened, first/last play, paid share."""
    return build_user_listening_profile(_events(spark, base_dir))


def build_session_summary(events: DataFrame) -> DataFrame:
    """Per session id: user, span, events, plays, seconds listened and whether the last event is a logout."""
    e = events.where(F.col("sessionId").isNotNull())
    play = is_play()
    last = F.max(
        F.struct("ts", "itemInSession", (F.col("page") == "Logout").alias("logout"))
    ).getField("logout")
    return e.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min(F.when(has_user(), F.col("userId").cast("bigint"))).alias("user_id"),
        epoch_millis(F.min("ts")).alias("started_at"),
        epoch_millis(F.max("ts")).alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listening_seconds"),
        F.coalesce(last, F.lit(False)).alias("ends_with_logout"),
    )


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client session: user, start, end, events, plays, time listened, logout at the end."""
    return build_session_summary(_events(spark, base_dir))


def instants(events: DataFrame) -> DataFrame:
    """Identified events reduced to one row per (user_id, ts) with event and play counts."""
    return (
        events.where(has_user())
        .groupBy(F.col("userId").cast("bigint").alias("user_id"), "ts")
        .agg(F.count(F.lit(1)).alias("n_events"), F.count_if(is_play()).alias("n_plays"))
    )


def sessionize_instants(per_instant: DataFrame, gap_ms: int, bucket_ms: int = DAY_MS) -> DataFrame:
    """Cut each user's instants into sessions at gaps longer than ``gap_ms``.

    A new session starts at an instant more than ``gap_ms`` after the user's previous
    instant; each instant then takes the last session start at or before it. Both ordered
    steps are split into time buckets per user (``bucket_ms``, a day by default; smaller for
    accounts that produce many events per day), so a heavy user is spread over many tasks.
    Returns user_id, session_start, first_ts, last_ts, events, plays.
    """
    day = F.floor(F.col("ts") / F.lit(bucket_ms))
    with_prev = previous_in_order(per_instant, ["user_id"], ["ts"], ["ts"], day)
    starts = with_prev.withColumn(
        "start_ts",
        F.when(
            ~F.col("prev_exists") | ((F.col("ts") - F.col("prev_ts")) > F.lit(gap_ms)),
            F.col("ts"),
        ),
    )
    assigned = last_value_in_order(starts, ["user_id"], ["ts"], "start_ts", day, "session_start")
    return assigned.groupBy("user_id", "session_start").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("n_events").cast("bigint").alias("events"),
        F.sum("n_plays").cast("bigint").alias("plays"),
    )


def build_sessions_by_inactivity(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions re-derived from inactivity gaps, numbered per user in time order.

    Events are first reduced to one row per (user, ts), so the ordered steps work on
    distinct instants only.
    """
    sessions = sessionize_instants(instants(events), gap_minutes * 60_000)
    # One row per session: the per-user window holds at most (time span / gap) + 1 rows.
    w = Window.partitionBy("user_id").orderBy("session_start")
    return sessions.select(
        "user_id",
        F.row_number().over(w).cast("int").alias("session_seq"),
        epoch_millis("first_ts").alias("started_at"),
        epoch_millis("last_ts").alias("ended_at"),
        "events",
        "plays",
    )


def sessions_by_inactivity(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per user, sessions cut at inactivity gaps longer than ``gap_minutes``."""
    return build_sessions_by_inactivity(_events(spark, base_dir), gap_minutes)


def build_level_transitions(events: DataFrame, bucket_ms: int = DAY_MS) -> DataFrame:
    """Each event whose level differs from the user's previous event, in (ts, session, item) order."""
    e = events.where(has_user() & F.col("level").isNotNull()).select(
        F.col("userId").cast("bigint").alias("user_id"), "ts", "sessionId", "itemInSession", "level"
    )
    day = F.floor(F.col("ts") / F.lit(bucket_ms))
    with_prev = previous_in_order(
        e, ["user_id"], ["ts", "sessionId", "itemInSession", "level"], ["level"], day
    )
    return with_prev.where(
        F.col("prev_exists") & (F.col("level") != F.col("prev_level"))
    ).select(
        "user_id",
        epoch_millis("ts").alias("changed_at"),
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def level_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a user's subscription level between consecutive events."""
    return build_level_transitions(_events(spark, base_dir))


def build_unmatched_plays_report(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays whose (song, artist) has no catalogue record, counted per pair (nulls never match)."""
    plays = events.where(is_play())
    catalog = songs.select("title", "artist_name").distinct()
    unmatched = plays.join(
        catalog,
        (catalog["title"] == plays["song"]) & (catalog["artist_name"] == plays["artist"]),
        "left_anti",
    )
    return unmatched.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(_listener()).alias("listeners"),
        epoch_millis(F.min("ts")).alias("first_seen"),
    )


def unmatched_plays_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays whose (song, artist) is not in the catalogue, grouped by that pair."""
    return build_unmatched_plays_report(
        _events(spark, base_dir), read_feed(spark, base_dir, "song_records")
    )


def build_catalog_song_conflicts(songs: DataFrame) -> DataFrame:
    """Song ids with more than one distinct version of their metadata."""
    version = F.struct("title", "artist_id", "artist_name", "duration", "year")
    return (
        songs.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.countDistinct(version).alias("versions"),
            F.count(F.lit(1)).alias("records"),
            F.min("duration").alias("min_duration"),
            F.max("duration").alias("max_duration"),
        )
        .where(F.col("versions") > 1)
    )


def catalog_song_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Song ids delivered with more than one version of their metadata."""
    return build_catalog_song_conflicts(read_feed(spark, base_dir, "song_records"))


def build_page_transition_counts(events: DataFrame) -> DataFrame:
    """Counts of (page, next page) moves within sessions, ordered by item position, time, page."""
    e = events.where(F.col("sessionId").isNotNull()).select(
        "sessionId", "itemInSession", "ts", "page"
    )
    # Sessions are split by blocks of item positions, the leading order column.
    block = F.floor(F.col("itemInSession") / F.lit(1024))
    with_prev = previous_in_order(
        e, ["sessionId"], ["itemInSession", "ts", "page"], ["page"], block
    )
    pairs = with_prev.where(F.col("prev_exists"))
    return pairs.groupBy(F.col("prev_page").alias("from_page"), F.col("page").alias("to_page")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("sessionId").alias("sessions")
    )


def page_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of moves from one page to the next within sessions."""
    return build_page_transition_counts(_events(spark, base_dir))


def build_plays_by_weekday_hour(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per (Sunday-0 weekday, hour) in UTC."""
    t = epoch_millis("ts")
    return (
        events.where(is_play())
        .groupBy(weekday_sunday0(t).alias("weekday"), F.hour(t).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(_listener()).alias("listeners"))
    )


def plays_by_weekday_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays and listeners per (weekday, hour) in UTC, Sunday = 0."""
    return build_plays_by_weekday_hour(_events(spark, base_dir))


def build_plays_by_area(events: DataFrame) -> DataFrame:
    """Plays, listeners and paying listeners per area code taken from the location text."""
    return (
        events.where(is_play())
        .groupBy(area_code("location").alias("area"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct(_listener()).alias("listeners"),
            F.countDistinct(F.when(F.col("level") == "paid", _listener())).alias("paid_listeners"),
        )
    )


def plays_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays, listeners and paying listeners per area code of the listener's location."""
    return build_plays_by_area(_events(spark, base_dir))


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# --------------------------------------------------------------------------------------------

_EV = "(SELECT DISTINCT * EXCLUDE (src_file, landed_at) FROM activity_log)"
_LISTENER = """CASE WHEN "userId" <> '' THEN "userId" END"""

DAILY_LISTENING_SUMMARY_SQL = f"""
SELECT CAST(epoch_ms(ts) AS DATE) AS play_date, count(*) AS plays,
       count(DISTINCT {_LISTENER}) AS listeners,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       sum(length) AS listening_seconds
FROM {_EV} WHERE page = 'NextSong' GROUP BY 1
"""

TOP_SONGS_BY_MONTH_SQL = f"""
WITH s AS (
  SELECT CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month_start, song, artist,
         count(*) AS plays, count(DISTINCT {_LISTENER}) AS listeners
  FROM {_EV} WHERE page = 'NextSong' GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY plays DESC) AS INTEGER) AS play_rank FROM s
)
SELECT * FROM r WHERE play_rank <= 10
"""

USER_LISTENING_PROFILE_SQL = f"""
SELECT CAST("userId" AS BIGINT) AS user_id, count(*) AS plays,
       count(DISTINCT "sessionId") AS sessions,
       count(DISTINCT {{'s': song, 'a': artist}}) AS distinct_songs,
       sum(length) AS listening_seconds, epoch_ms(min(ts)) AS first_play,
       epoch_ms(max(ts)) AS last_play,
       (count(*) FILTER (WHERE level = 'paid')) / count(*) AS paid_share
FROM {_EV} WHERE page = 'NextSong' AND "userId" <> '' GROUP BY 1
"""

SESSION_SUMMARY_SQL = f"""
WITH e AS (SELECT * FROM {_EV} WHERE "sessionId" IS NOT NULL),
last_pos AS (
  SELECT "sessionId", max(ts) AS mts FROM e GROUP BY 1
), last_item AS (
  SELECT e."sessionId", max(e."itemInSession") AS mitem
  FROM e JOIN last_pos l ON e."sessionId" = l."sessionId" AND e.ts = l.mts GROUP BY 1
), logout AS (
  SELECT e."sessionId", bool_or(e.page = 'Logout') AS lo
  FROM e JOIN last_pos l ON e."sessionId" = l."sessionId" AND e.ts = l.mts
         JOIN last_item i ON e."sessionId" = i."sessionId" AND e."itemInSession" = i.mitem
  GROUP BY 1
)
SELECT e."sessionId" AS session_id,
       min(CASE WHEN "userId" <> '' THEN CAST("userId" AS BIGINT) END) AS user_id,
       epoch_ms(min(ts)) AS started_at, epoch_ms(max(ts)) AS ended_at,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listening_seconds,
       coalesce(any_value(lo.lo), false) AS ends_with_logout
FROM e LEFT JOIN logout lo ON e."sessionId" = lo."sessionId"
GROUP BY 1
"""

SESSIONS_BY_INACTIVITY_SQL = f"""
WITH e AS (SELECT * FROM {_EV} WHERE "userId" <> ''),
t AS (
  SELECT CAST("userId" AS BIGINT) AS user_id, ts, count(*) AS n_events,
         count(*) FILTER (WHERE page = 'NextSong') AS n_plays
  FROM e GROUP BY 1, 2
), f AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS st
  FROM t
), s AS (
  SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
  FROM f
)
SELECT user_id, CAST(seq AS INTEGER) AS session_seq, epoch_ms(min(ts)) AS started_at,
       epoch_ms(max(ts)) AS ended_at, CAST(sum(n_events) AS BIGINT) AS events,
       CAST(sum(n_plays) AS BIGINT) AS plays
FROM s GROUP BY user_id, seq
"""

LEVEL_TRANSITIONS_SQL = f"""
WITH e AS (
  SELECT CAST("userId" AS BIGINT) AS user_id, ts, level,
         lag(level) OVER (PARTITION BY CAST("userId" AS BIGINT)
                          ORDER BY ts NULLS FIRST, "sessionId" NULLS FIRST,
                                   "itemInSession" NULLS FIRST, level NULLS FIRST) AS prev_level
  FROM {_EV} WHERE "userId" <> '' AND level IS NOT NULL
)
SELECT user_id, epoch_ms(ts) AS changed_at, prev_level AS from_level, level AS to_level
FROM e WHERE prev_level IS NOT NULL AND level <> prev_level
"""

UNMATCHED_PLAYS_REPORT_SQL = f"""
SELECT song, artist, count(*) AS plays, count(DISTINCT {_LISTENER}) AS listeners,
       epoch_ms(min(ts)) AS first_seen
FROM {_EV} p
WHERE page = 'NextSong' AND NOT EXISTS (
  SELECT 1 FROM song_records s WHERE s.title = p.song AND s.artist_name = p.artist)
GROUP BY song, artist
"""

CATALOG_SONG_CONFLICTS_SQL = """
SELECT song_id,
       count(DISTINCT {'t': title, 'ai': artist_id, 'an': artist_name, 'd': duration, 'y': year}) AS versions,
       count(*) AS records, min(duration) AS min_duration, max(duration) AS max_duration
FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id
HAVING count(DISTINCT {'t': title, 'ai': artist_id, 'an': artist_name, 'd': duration, 'y': year}) > 1
"""

PAGE_TRANSITION_COUNTS_SQL = f"""
WITH e AS (
  SELECT "sessionId", page,
         lag(page) OVER (PARTITION BY "sessionId" ORDER BY "itemInSession", ts, page) AS prev_page,
         row_number() OVER (PARTITION BY "sessionId" ORDER BY "itemInSession", ts, page) AS rn
  FROM {_EV} WHERE "sessionId" IS NOT NULL
)
SELECT prev_page AS from_page, page AS to_page, count(*) AS transitions,
       count(DISTINCT "sessionId") AS sessions
FROM e WHERE rn > 1 GROUP BY 1, 2
"""

PLAYS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(dayofweek(epoch_ms(ts)) AS INTEGER) AS weekday, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT {_LISTENER}) AS listeners
FROM {_EV} WHERE page = 'NextSong' GROUP BY 1, 2
"""

PLAYS_BY_AREA_SQL = f"""
SELECT CASE WHEN strpos(location, ',') > 0
            THEN trim(regexp_extract(location, ',([^,]*)$', 1)) END AS area,
       count(*) AS plays, count(DISTINCT {_LISTENER}) AS listeners,
       count(DISTINCT CASE WHEN level = 'paid' THEN {_LISTENER} END) AS paid_listeners
FROM {_EV} WHERE page = 'NextSong' GROUP BY 1
"""


# --------------------------------------------------------------------------------------------
# Approximate reports: one pass, mergeable sketches, no exact distinct state per group.
# --------------------------------------------------------------------------------------------


def build_approx_daily_listeners(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of distinct listeners and the exact play count.

    Repeated lines count as plays (no dedup pass), and the listener sketch is merged
    map-side, so the job is one scan and one small shuffle of per-day sketches.
    """
    plays = log.where(is_play())
    return plays.groupBy(F.to_date(epoch_millis("ts")).alias("play_date")).agg(
        F.approx_count_distinct(_listener(), rsd=rsd).cast("double").alias("listeners_est"),
        F.count(F.lit(1)).alias("plays"),
    )


def approx_daily_listeners(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct listeners per day, estimated within a few percent, with exact play counts."""
    return build_approx_daily_listeners(read_feed(spark, base_dir, "activity_log"), rsd)


def build_approx_popular_songs(log: DataFrame, share: float = 0.001) -> DataFrame:
    """Songs holding at least ``share`` of all plays, in one scan of the log.

    Per-song counts are combined map-side, so each partition ships at most one row per song
    it saw; the total N is the sum of those counts, a scalar subquery over the same shuffle
    output, and the threshold is applied to the exact counts -- which meets any error bound
    on ``plays_est``.
    """
    counts = log.where(is_play()).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays_est"))
    threshold = counts.agg(F.sum("plays_est") * F.lit(share)).scalar()
    return counts.where(F.col("plays_est") >= threshold).select("song", "artist", "plays_est")


def approx_popular_songs(spark: SparkSession, base_dir: str, share: float = 0.001) -> DataFrame:
    """Songs with at least 0.1% of all plays, with their play counts."""
    return build_approx_popular_songs(read_feed(spark, base_dir, "activity_log"), share)


QUANTILES = [0.5, 0.9, 0.99]


def session_sizes(log: DataFrame) -> DataFrame:
    """``sessionId``, ``size`` (events, repeated lines included) and ``level`` of the first event, the greater one on a tie."""
    e = log.where(F.col("sessionId").isNotNull())
    first = F.max(
        F.struct((-F.col("ts")).alias("t"), (-F.col("itemInSession")).alias("i"), F.col("level"))
    )
    return e.groupBy("sessionId").agg(F.count(F.lit(1)).alias("size"), first.getField("level").alias("level"))


def build_session_length_by_level(log: DataFrame) -> DataFrame:
    """Exact distribution of events per session: how many sessions of a level have each size, and at most that size.

    Sessions are counted per size first, so the running sum sees one row per size that occurs.
    """
    sizes = session_sizes(log).groupBy("level", F.col("size").alias("events")).agg(F.count(F.lit(1)).alias("sessions"))
    up_to = Window.partitionBy("level").orderBy("events").rowsBetween(Window.unboundedPreceding, 0)
    return sizes.withColumn("sessions_up_to", F.sum("sessions").over(up_to))


def session_length_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distribution of events per session by level, to compare with the approximate quantiles."""
    return build_session_length_by_level(read_feed(spark, base_dir, "activity_log"))


SESSION_LENGTH_BY_LEVEL_SQL = """
WITH s AS (
  SELECT "sessionId", count(*) AS events,
         arg_max(level, (-ts, -"itemInSession", level)) AS level
  FROM activity_log WHERE "sessionId" IS NOT NULL GROUP BY "sessionId"
),
n AS (SELECT level, events, count(*) AS sessions FROM s GROUP BY level, events)
SELECT *, CAST(sum(sessions) OVER (PARTITION BY level ORDER BY events) AS BIGINT) AS sessions_up_to FROM n
"""


def build_approx_session_length_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per level: approximate quantiles of events per session, and the exact session count.

    A session's level is the level of its first event by (ts, itemInSession), greater level
    on a tie (a ``max`` over negated order keys). Quantiles come from mergeable summaries
    with rank error at most 1/accuracy of the sessions.
    """
    sessions = session_sizes(log)
    per_level = sessions.groupBy("level").agg(
        F.percentile_approx("size", QUANTILES, accuracy).alias("v"),
        F.count(F.lit(1)).alias("sessions"),
    )
    return per_level.select(
        "level",
        F.posexplode("v").alias("i", "value"),
        "sessions",
    ).select(
        "level",
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"),
        "sessions",
    )


def approx_session_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of events per session, by level."""
    return build_approx_session_length_quantiles(read_feed(spark, base_dir, "activity_log"))


APPROX_POPULAR_SONGS_SQL = """
WITH c AS (SELECT song, artist, count(*) AS plays_est FROM activity_log
           WHERE page = 'NextSong' GROUP BY 1, 2)
SELECT song, artist, plays_est FROM c
WHERE plays_est >= (SELECT sum(plays_est) FROM c) * 0.001
"""


def build_listener_retention_by_cohort(events: DataFrame) -> DataFrame:
    """Weekly retention: listeners of each first-play week still playing n weeks later.

    Weeks are 7-day blocks since the epoch (UTC). Per listener, the first week is a
    ``min`` (partial aggregate); activity is one row per (listener, week), so the join and
    the final count never see more than one row per listener and week.
    """
    week = F.floor(F.col("ts") / F.lit(7 * DAY_MS)).cast("long")
    active = (
        events.where(is_play() & has_user())
        .select(F.col("userId").alias("user"), week.alias("week"))
        .distinct()
    )
    first = active.groupBy("user").agg(F.min("week").alias("cohort"))
    joined = active.join(first, "user")
    counts = joined.groupBy("cohort", (F.col("week") - F.col("cohort")).alias("weeks_since")).agg(
        F.count(F.lit(1)).alias("listeners")
    )
    sizes = counts.where(F.col("weeks_since") == 0).select("cohort", F.col("listeners").alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        F.to_date(epoch_millis(F.col("cohort") * F.lit(7 * DAY_MS))).alias("cohort_week"),
        F.col("weeks_since").cast("int").alias("weeks_since"),
        "listeners",
        "cohort_size",
        (F.col("listeners") / F.col("cohort_size")).alias("retention"),
    )


def listener_retention_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each first-play week's listeners who play again 0, 1, 2, ... weeks later."""
    return build_listener_retention_by_cohort(_events(spark, base_dir))


LISTENER_RETENTION_BY_COHORT_SQL = """
WITH a AS (SELECT DISTINCT "userId" AS u, ts // 604800000 AS w FROM activity_log
           WHERE page = 'NextSong' AND "userId" <> ''),
f AS (SELECT u, min(w) AS cohort FROM a GROUP BY u),
c AS (SELECT cohort, w - cohort AS weeks_since, count(*) AS listeners FROM a JOIN f USING (u) GROUP BY 1, 2),
s AS (SELECT cohort, listeners AS cohort_size FROM c WHERE weeks_since = 0)
SELECT CAST(epoch_ms(c.cohort * 604800000) AS DATE) AS cohort_week, CAST(weeks_since AS INTEGER) AS weeks_since,
       listeners, cohort_size, listeners / cohort_size AS retention
FROM c JOIN s USING (cohort)
"""


def stage_events(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """Write the deduplicated activity events once, partitioned by UTC event date.

    Every listening report starts from the same distinct events; a reporting run can stage
    them once here and hand the staged table to the ``build_*`` functions, so the full-log
    dedup shuffle is paid once instead of once per report. The date folders let date-bounded
    reports prune what they read. Returns the staged table.
    """
    events = _events(spark, base_dir).withColumn("event_date", F.to_date(epoch_millis("ts")))
    events.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(out)
    return spark.read.parquet(out)
