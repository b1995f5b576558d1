"""Catch up the hourly star schema run by run, so that any run can be repeated at any time.

A run loads what landed in one window of time. Everything it adds stands in a partition of its own in
each table, and a ledger keeps a run's row counts once it has ended. Repeating a run, after a failure or by
mistake, replaces its partitions and its ledger entry and so changes nothing else.

An event that lands again in another window stays with the run that loaded it first. That is decided by a
digest of each play, kept per run beside the fact; only digests of the window's own event times are read.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.time import epoch_seconds
from feedloom.operators.events import is_play
from feedloom.operators.loads import landed_between, load_dimension, other_runs, replace_run, stage
from feedloom.operators.merge import unseen_rows
from feedloom.operators.quality import QualityCheckError
from feedloom.plans import music_star as ms
from feedloom.session import ensure_checkpoint_dir
from feedloom.sources.feeds import ACTIVITY_COLUMNS, read_feed

#: The column of each table that must not be null.
TABLE_KEYS = {"songplays": "user_id", "users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time"}
#: Tables that grow by one partition a run; the others are replaced by each run.
GROWING = ("songplays", "users", "time")
LEDGER = "window_start timestamp, table_name string, row_count long, null_keys long"


def run_window(
    spark: SparkSession, log: DataFrame, songs: DataFrame, out_dir: str, start: datetime, end: datetime, fail_on_nulls: bool = True
) -> dict[str, DataFrame]:
    """Load the lines that landed from ``start`` until before ``end``, and return the five tables.

    ``songs`` is staged whole. Runs may come in any order and be repeated. With ``fail_on_nulls`` a run that adds a row
    without its key raises and gets no ledger entry; run it again once the cause is mended.
    """
    out = out_dir.rstrip("/")
    run = start.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S")
    staged = stage(landed_between(log, after=start, before=end), f"{out}/staging_events")
    staged_songs = stage(songs, f"{out}/staging_songs")

    # The digest stands for all columns of an event, so only those of the fact are regrouped, once for both steps.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*ACTIVITY_COLUMNS)), 256)).alias("event_key")
    plays = staged.where(is_play()).select(digest, *ms.HOURLY_PLAY_COLUMNS).repartition("event_key").distinct()
    known = other_runs(spark, f"{out}/play_keys", "event_key string, ts long", run)
    first, last = staged.where(is_play()).agg(F.min("ts"), F.max("ts")).first()
    known = known.where(F.col("ts").between(first, last)) if first is not None else known
    known = known.select(F.unhex("event_key").alias("event_key"))
    plays = stage(plays.join(known, "event_key", "left_anti"), f"{out}/staging_plays")
    keys = plays.select(F.lower(F.hex("event_key")).alias("event_key"), "ts").sortWithinPartitions("ts")
    replace_run(keys, f"{out}/play_keys", run)

    tables = {"songplays": replace_run(ms.hourly_fact(plays, staged_songs), f"{out}/songplays", run)}
    added = {
        "users": ms.build_dim_users_levels(staged),
        "time": ms.build_dim_time(plays.select(epoch_seconds("ts").alias("start_time"))),
    }
    for name, rows in added.items():
        known = other_runs(spark, f"{out}/{name}", rows.schema, run)
        key = ["start_time"] if name == "time" else rows.columns
        tables[name] = replace_run(unseen_rows(rows, known, key), f"{out}/{name}", run)
    tables["songs"] = load_dimension(spark, ms.build_dim_songs(staged_songs), f"{out}/songs")
    tables["artists"] = load_dimension(spark, ms.build_dim_artists(staged_songs), f"{out}/artists")

    counts = [("staging_events", staged.count(), None)]
    for name, key in TABLE_KEYS.items():
        own = tables[name].where(F.col("run") == run) if name in GROWING else tables[name]
        counts.append((name, *own.agg(F.count("*"), F.count_if(F.col(key).isNull())).first()))
    missing = {name: nulls for name, _, nulls in counts if nulls}
    if missing and fail_on_nulls:
        raise QualityCheckError(f"rows without key in run {run}: {missing}")
    entry = spark.createDataFrame([(start, *c) for c in counts], LEDGER)
    replace_run(entry.coalesce(1), f"{out}/runs", run)
    return {name: table.drop("run") for name, table in tables.items()}


def run_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of each table, and rows without key, after each run of the ledger, runs taken in order of time."""
    runs = other_runs(spark, f"{out_dir.rstrip('/')}/runs", LEDGER)
    so_far = Window.partitionBy("table_name").orderBy("window_start")
    grows = F.col("table_name").isin(*GROWING)
    return runs.select(
        "window_start",
        "table_name",
        *[F.when(grows, F.sum(c).over(so_far)).otherwise(F.col(c)).alias(c) for c in ("row_count", "null_keys")],
    )


def backfill(spark: SparkSession, log: DataFrame, songs: DataFrame, out_dir: str, window: str = "month", fail_on_nulls: bool = True) -> DataFrame:
    """Run all windows in which lines landed, oldest first, and return the history of the runs.

    ``window`` is ``month``, ``day`` or ``hour`` (UTC). Whatever it is, the tables end up the same.
    """
    start = F.date_trunc(window, "landed_at")
    end = F.date_trunc(window, "landed_at") + F.expr(f"INTERVAL 1 {window}")
    windows = log.select(F.unix_timestamp(start).alias("start"), F.unix_timestamp(end).alias("end")).distinct()
    for row in windows.sort("start").collect():
        begins, ends = (datetime.fromtimestamp(t, timezone.utc) for t in row)
        run_window(spark, log, songs, out_dir, begins, ends, fail_on_nulls)
    return run_history(spark, out_dir)


def star_schema_window_backfill(spark: SparkSession, base_dir: str, out_dir: str | None = None, window: str = "month") -> DataFrame:
    """Load the whole activity log run by run; one row per run and table, as the table stood after that run.

    Without ``out_dir`` the tables go to a new folder below the checkpoint folder. Rows without a key are reported only.
    """
    log, songs = read_feed(spark, base_dir, "activity_log"), read_feed(spark, base_dir, "song_records")
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/star-runs-{uuid.uuid4().hex}"
    return backfill(spark, log, songs, out_dir, window, fail_on_nulls=False)


_EVENT_LIST = ", ".join(f'"{c}"' for c in ACTIVITY_COLUMNS)

STAR_SCHEMA_WINDOW_BACKFILL_SQL = f"""
WITH ev AS (
  SELECT {_EVENT_LIST}, min(date_trunc('month', landed_at)) AS w FROM activity_log GROUP BY {_EVENT_LIST}
),
s AS (SELECT DISTINCT title, artist_name, round(duration, 0) AS d, song_id, artist_id FROM song_records),
plays AS (
  SELECT w, ts // 1000 AS start_time, TRY_CAST(NULLIF("userId", '') AS INTEGER) AS user_id
  FROM ev p LEFT JOIN s ON s.title = p.song AND s.artist_name = p.artist AND s.d = round(p.length, 0)
  WHERE p.page = 'NextSong'
),
users AS (
  SELECT min(w) AS w, CAST("userId" AS INTEGER) AS user_id FROM ev WHERE page = 'NextSong' AND "userId" <> ''
  GROUP BY CAST("userId" AS INTEGER), "firstName", "lastName", gender, level
),
added AS (
  SELECT w, 'songplays' AS t, count(*) AS n, count(*) FILTER (WHERE user_id IS NULL) AS k FROM plays GROUP BY w
  UNION ALL SELECT w, 'users', count(*), count(*) FILTER (WHERE user_id IS NULL) FROM users GROUP BY w
  UNION ALL SELECT w, 'time', count(*), 0 FROM (SELECT min(w) AS w FROM plays GROUP BY start_time) GROUP BY w
),
runs AS (SELECT date_trunc('month', landed_at) AS w, count(*) AS n FROM activity_log GROUP BY 1)
SELECT r.w AS window_start, t.t AS table_name,
       CAST(coalesce(sum(a.n), 0) AS BIGINT) AS row_count, CAST(coalesce(sum(a.k), 0) AS BIGINT) AS null_keys
FROM runs r CROSS JOIN (SELECT DISTINCT t FROM added) t LEFT JOIN added a ON a.t = t.t AND a.w <= r.w
GROUP BY r.w, t.t
UNION ALL SELECT w, 'staging_events', n, NULL FROM runs
UNION ALL SELECT w, 'songs', (SELECT count(*) FROM ({ms.DIM_SONGS_SQL})), 0 FROM runs
UNION ALL SELECT w, 'artists', (SELECT count(*) FROM ({ms.DIM_ARTISTS_SQL})), 0 FROM runs
"""
