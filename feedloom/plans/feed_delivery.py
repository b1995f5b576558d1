"""Daily check of what the activity feed delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.time import epoch_millis
from feedloom.operators.events import distinct_events
from feedloom.sources.feeds import read_feed


def build_activity_feed_delivery(log: DataFrame) -> DataFrame:
    """An inventory of the feed's files by the date in their name, dates without a file included.

    ``lines`` add up to the feed's rows. ``repeated_lines`` stood before, be it in the same file or because the file came
    again; ``late_events`` are older than their file's date; ``landing_days`` above one tell that a file came again. Lines
    from files without a valid date in their name stand in a row without date.
    """
    named = F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})-events\.[^/]*$", 1)
    log = log.withColumn("file_date", F.try_to_date(named, "yyyy-MM-dd"))
    days = log.groupBy("file_date", F.to_date("landed_at").alias("day")).agg(
        F.count("*").alias("lines"), F.min("landed_at").alias("first"), F.max("landed_at").alias("last")
    )
    files = days.groupBy("file_date").agg(
        F.sum("lines").alias("lines"), F.count("day").alias("landing_days"), F.min("first").alias("first_landed_at"), F.max("last").alias("last_landed_at")
    )
    late = F.coalesce(F.to_date(epoch_millis("ts")) < F.col("file_date"), F.lit(False))
    distinct = distinct_events(log, ("landed_at",)).groupBy("file_date").agg(
        F.count("*").alias("distinct_lines"), F.count_if(late).alias("late_events"), F.count_if(F.col("sessionId").isNull()).alias("no_session")
    )
    span = files.agg(F.min("file_date").alias("a"), F.max("file_date").alias("b")).where("a is not null")
    dates = span.select(F.explode(F.sequence("a", "b")).alias("file_date"))
    dates = dates.unionByName(files.where("file_date is null").select("file_date"))
    for side in (files, distinct):
        side = side.withColumnRenamed("file_date", "of_date")
        dates = dates.join(side, F.col("file_date").eqNullSafe(F.col("of_date")), "left").drop("of_date")
    dates = dates.fillna(0, ["lines", "distinct_lines", "late_events", "no_session", "landing_days"])
    repeated = (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines")
    return dates.select("file_date", "lines", repeated, "late_events", "no_session", "landing_days", "first_landed_at", "last_landed_at")


def activity_feed_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which activity files are missing, came twice, or carry repeated, late or sessionless lines."""
    return build_activity_feed_delivery(read_feed(spark, base_dir, "activity_log"))


ACTIVITY_FEED_DELIVERY_SQL = r"""
WITH l AS (SELECT *, TRY_CAST(nullif(regexp_extract(src_file, '(\d{4}-\d{2}-\d{2})-events\.[^/]*$', 1), '') AS DATE) AS d FROM activity_log),
a AS (SELECT d, count(*) AS lines, count(DISTINCT CAST(landed_at AS DATE)) AS landing_days, min(landed_at) AS f, max(landed_at) AS z FROM l GROUP BY d),
u AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM l),
b AS (SELECT d, count(*) AS n, count(*) FILTER (WHERE CAST(epoch_ms(ts) AS DATE) < d) AS late, count(*) FILTER (WHERE "sessionId" IS NULL) AS ns FROM u GROUP BY d),
days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM a
  UNION ALL SELECT d FROM a WHERE d IS NULL
)
SELECT days.d AS file_date, coalesce(lines, 0) AS lines, coalesce(lines - n, 0) AS repeated_lines, coalesce(late, 0) AS late_events,
       coalesce(ns, 0) AS no_session, coalesce(landing_days, 0) AS landing_days, f AS first_landed_at, z AS last_landed_at
FROM days LEFT JOIN a ON a.d IS NOT DISTINCT FROM days.d LEFT JOIN b ON b.d IS NOT DISTINCT FROM days.d
"""
