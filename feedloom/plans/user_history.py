"""Users with the periods in which their details held, and plays that point at the period they fall into.

A plain user dimension holds a user several times once a name or level changes, and joining plays to it by user id
multiplies them. Here each period has a key of its own, and each play carries the key of its period.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.time import epoch_millis
from feedloom.operators.events import distinct_events, has_user, is_play
from feedloom.operators.loads import stage
from feedloom.operators.ordered import last_value_in_order, previous_in_order
from feedloom.session import ensure_checkpoint_dir
from feedloom.sources.feeds import read_feed

DETAILS = ["firstName", "lastName", "gender", "level"]
DAY_MS = 86_400_000


def user_number() -> Column:
    """The user id as a number; null where there is none."""
    return F.when(has_user(), F.col("userId").try_cast("bigint"))


def user_details(log: DataFrame) -> DataFrame:
    """One row per user and event time: ``user_id``, ``ts`` and the user's details then. Of several events at one time the last counts."""
    last = F.max(F.struct("sessionId", "itemInSession", "level", "lastName", "firstName", "gender")).alias("last")
    events = log.select("*", user_number().alias("user_id")).where("user_id is not null and ts is not null")
    return events.groupBy("user_id", "ts").agg(last).select("user_id", "ts", *[f"last.{c}" for c in DETAILS])


def detail_changes(details: DataFrame) -> DataFrame:
    """Add ``begins``: the row's own time where the user's details differ from those before, else null.

    A user's times are worked through day by day, with one row carried from day to day, so an account with very many
    events is spread over many tasks.
    """
    moments = previous_in_order(details, ["user_id"], ["ts"], DETAILS, day_of_time())
    same = F.lit(True)
    for c in DETAILS:
        same &= F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    begins = F.when(~(F.coalesce("prev_exists", F.lit(False)) & same), F.col("ts")).alias("begins")
    return moments.select("user_id", "ts", *DETAILS, begins)


def day_of_time() -> Column:
    return F.floor(F.col("ts") / DAY_MS)


def period_starts(changes: DataFrame) -> DataFrame:
    """Each row's ``since`` in place of ``begins``: when the user's details of that time began to hold."""
    return last_value_in_order(changes, ["user_id"], ["ts"], "begins", day_of_time(), "since").drop("begins")


def period_key() -> Column:
    """Names a period by its user and start, so that every load gives it the same key."""
    return F.when(F.col("since").isNotNull(), F.md5(F.concat_ws(":", "user_id", "since"))).alias("user_key")


def build_user_periods(moments: DataFrame) -> DataFrame:
    """One row per period, with ``user_key``. ``valid_to`` is the start of the user's next period, null for the last one."""
    starts = moments.where("ts = since")
    following = F.lead("since").over(Window.partitionBy("user_id").orderBy("since"))
    return starts.select(
        period_key(),
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        epoch_millis("since").alias("valid_from"),
        epoch_millis(following).alias("valid_to"),
    )


def build_plays_by_period(log: DataFrame, moments: DataFrame) -> DataFrame:
    """Every play once, with the key of its user's period; the key is null for plays without a user."""
    plays = distinct_events(log).where(is_play()).withColumn("user_id", user_number())
    return plays.join(moments.select("user_id", "ts", "since"), ["user_id", "ts"], "left").select(
        epoch_millis("ts").alias("start_time"),
        period_key(),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        *("song", "artist", "length", "location"),
        F.col("userAgent").alias("user_agent"),
    )


def load_user_history(log: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the tables ``users`` and ``songplays`` below ``out_dir`` and return them.

    Both are made anew from the whole log, so repeating a load adds nothing, and lines that arrive late move the borders
    of periods in both alike. Steps that read their input several times get it as a staging table.
    """
    out = out_dir.rstrip("/")
    details = stage(user_details(log), f"{out}/staging_details")
    changes = stage(detail_changes(details), f"{out}/staging_changes")
    moments = stage(period_starts(changes), f"{out}/staging_moments")
    return {
        "users": stage(build_user_periods(moments), f"{out}/users"),
        "songplays": stage(build_plays_by_period(log, moments), f"{out}/songplays"),
    }


def star_schema_user_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load both tables and return every period of every user with the number of plays that point at it.

    Without ``out_dir`` the tables go to a new folder below the checkpoint folder.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/user-history-{uuid.uuid4().hex}"
    tables = load_user_history(read_feed(spark, base_dir, "activity_log"), out_dir)
    plays = tables["songplays"].groupBy("user_key").agg(F.count("*").alias("plays"))
    return tables["users"].join(plays, "user_key", "left").fillna(0, ["plays"]).drop("user_key")


STAR_SCHEMA_USER_HISTORY_SQL = """
WITH e AS (
  SELECT DISTINCT * EXCLUDE (src_file, landed_at, "userId"), CAST("userId" AS BIGINT) AS u FROM activity_log WHERE "userId" <> ''
),
m AS (
  SELECT u, ts, "firstName" AS f, "lastName" AS l, gender AS g, level AS v FROM e
  QUALIFY row_number() OVER (PARTITION BY u, ts ORDER BY "sessionId" DESC NULLS LAST, "itemInSession" DESC NULLS LAST,
    level DESC NULLS LAST, "lastName" DESC NULLS LAST, "firstName" DESC NULLS LAST, gender DESC NULLS LAST) = 1
),
c AS (
  SELECT * FROM m
  WINDOW w AS (PARTITION BY u ORDER BY ts)
  QUALIFY lag(ts) OVER w IS NULL OR (f, l, g, v) IS DISTINCT FROM (lag(f) OVER w, lag(l) OVER w, lag(g) OVER w, lag(v) OVER w)
),
p AS (SELECT *, lead(ts) OVER (PARTITION BY u ORDER BY ts) AS until FROM c)
SELECT p.u AS user_id, f AS first_name, l AS last_name, g AS gender, v AS level, epoch_ms(p.ts) AS valid_from,
       epoch_ms(until) AS valid_to, count(e.u) AS plays
FROM p LEFT JOIN e ON e.u = p.u AND e.page = 'NextSong' AND e.ts >= p.ts AND (until IS NULL OR e.ts < until)
GROUP BY ALL
"""
