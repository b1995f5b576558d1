"""Erase the personal data of users who closed their account from stored tables.

Only files that hold such users are written anew; see :mod:`feedloom.sources.manifest`. Plays and sessions stay in place
for statistics, without anything that points to a person.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.coerce import user_id_int
from feedloom.operators.events import has_user
from feedloom.plans import music_star as ms
from feedloom.session import ensure_checkpoint_dir
from feedloom.sources.feeds import ACTIVITY_LOG, read_feed
from feedloom.sources.manifest import create_table, read_table_files, rewrite_files

CLOSED_PAGE = "Cancellation Confirmation"
#: What is put in place of personal values, in the activity log and in the play fact.
LOG_BLANKS = {"userId": "", "firstName": None, "lastName": None, "gender": None, "location": None, "registration": None, "userAgent": None}
FACT_BLANKS = {"user_id": None, "location": None, "user_agent": None}


def closed_accounts(log: DataFrame) -> DataFrame:
    """``userId`` of users with a confirmed cancellation."""
    return log.where(has_user() & (F.col("page") == CLOSED_PAGE)).select("userId").distinct()


def blank_rows(table: DataFrame, key: str, erased: DataFrame, blanks: dict[str, str | None]) -> DataFrame:
    """Replace personal values in the rows of erased users; other rows stay as they are."""
    marked = table.join(erased.select(F.col(erased.columns[0]).alias("_key"), F.lit(True).alias("_erase")), F.col(key) == F.col("_key"), "left")
    types = {field.name: field.dataType for field in table.schema}
    return marked.select(
        *[F.when(F.col("_erase"), F.lit(blanks[c]).cast(types[c])).otherwise(F.col(c)).alias(c) if c in blanks else F.col(c) for c in table.columns]
    )


def erase_users(
    spark: SparkSession, out_dir: str, users_schema: T.StructType, fact_schema: T.StructType, user_ids: Sequence[str] | None = None
) -> dict[str, list[str]]:
    """Erase users from the tables ``activity_log``, ``users`` and ``songplays`` below ``out_dir``.

    ``user_ids``: whom to erase; without it, all who closed their account by the stored log. Their rows leave ``users``; in
    the log and the fact their personal columns are blanked. Returns the files replaced, by table. Tables are changed one
    after the other, the log last, so an erasure that broke off finds the same users again and can simply be repeated.
    """
    if user_ids is None:
        erased = closed_accounts(read_table_files(spark, f"{out_dir}/activity_log", ACTIVITY_LOG))
    else:
        erased = spark.createDataFrame([(u,) for u in user_ids if u], "userId string").distinct()
    # Counted once, the list's true size is known. Spark then sends a short one to the tables and doesn't shuffle these.
    erased = erased.checkpoint().persist()
    erased.count()
    numbers = erased.select(user_id_int().alias("user_id"))

    def files_of(key: str, who: DataFrame):
        return lambda table: table.join(who.withColumnRenamed(who.columns[0], key), key, "left_semi")

    replaced = {
        "users": rewrite_files(
            spark, f"{out_dir}/users", users_schema, files_of("user_id", numbers), lambda table: table.join(numbers, "user_id", "left_anti")
        ),
        "songplays": rewrite_files(
            spark, f"{out_dir}/songplays", fact_schema, files_of("user_id", numbers), lambda table: blank_rows(table, "user_id", numbers, FACT_BLANKS)
        ),
    }
    replaced["activity_log"] = rewrite_files(
        spark, f"{out_dir}/activity_log", ACTIVITY_LOG, files_of("userId", erased), lambda table: blank_rows(table, "userId", erased, LOG_BLANKS)
    )
    erased.unpersist()
    return replaced


def closed_account_erasure(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, user_ids: Sequence[str] | None = None
) -> DataFrame:
    """Store the activity log with its users and plays, erase closed accounts from all three, and return the log.

    Without ``out_dir`` the tables go to a new folder below the checkpoint folder. One row comes back for each row given.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/erasure-{uuid.uuid4().hex}"
    log = read_feed(spark, base_dir, "activity_log")
    users, fact = ms.build_dim_users_levels(log), ms.build_fact_hourly(log, read_feed(spark, base_dir, "song_records"))
    for name, rows in {"activity_log": log, "users": users, "songplays": fact}.items():
        create_table(rows, f"{out_dir}/{name}")
    erase_users(spark, out_dir, users.schema, fact.schema, user_ids)
    return read_table_files(spark, f"{out_dir}/activity_log", ACTIVITY_LOG)


CLOSED_ACCOUNT_ERASURE_SQL = f"""
WITH gone AS (SELECT DISTINCT "userId" AS u FROM activity_log WHERE page = '{CLOSED_PAGE}' AND "userId" <> '')
SELECT artist, auth, CASE WHEN u IS NULL THEN "firstName" END AS "firstName", CASE WHEN u IS NULL THEN gender END AS gender, "itemInSession",
       CASE WHEN u IS NULL THEN "lastName" END AS "lastName", length, level, CASE WHEN u IS NULL THEN location END AS location, method, page,
       CASE WHEN u IS NULL THEN registration END AS registration, "sessionId", song, status, ts,
       CASE WHEN u IS NULL THEN "userAgent" END AS "userAgent", CASE WHEN u IS NULL THEN "userId" ELSE '' END AS "userId", src_file, landed_at
FROM activity_log LEFT JOIN gone ON u = "userId"
"""
