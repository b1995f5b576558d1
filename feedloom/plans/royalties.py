"""What artists are owed: each paying listener's fee goes to the artists that this listener played."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.time import epoch_millis
from feedloom.operators.events import distinct_events, has_user, is_play
from feedloom.sources.feeds import read_feed


def split_amount(parts: DataFrame, group: list[str], part: str, weight: str, amount: int) -> DataFrame:
    """Add ``amount_cents``: the whole amount of every group, split among its parts in proportion to ``weight``.

    Every part gets its exact share rounded down. The cents left over go, one each, to the parts with the greatest
    fractions cut off, equal fractions in order of ``part``. Sums are exact, as all steps use whole numbers. Fewer than
    ``amount`` cents can be left over, so a group's parts are ranked only that far, first where they lie and then
    together; a group with very many parts is never sorted in one task.
    """
    totals = parts.groupBy(*group).agg(F.sum(weight).alias("_total"))
    shares = parts.join(totals, group).withColumns(
        {
            "_down": F.expr(f"{amount} * {weight} div _total"),
            "_cut": F.expr(f"{amount} * {weight} % _total"),
        }
    )
    left = shares.groupBy(*group).agg((F.lit(amount) - F.sum("_down")).alias("_left"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("_cut"), part))
    nearest = shares.select(*group, part, place.alias("_place")).where(F.col("_place") <= amount)
    extra = nearest.join(left, group).where("_place <= _left").select(*group, part, F.lit(1).alias("_extra"))
    cents = (F.col("_down") + F.coalesce("_extra", F.lit(0))).alias("amount_cents")
    return shares.join(extra, [*group, part], "left").select(*parts.columns, cents)


def build_artist_royalty_statement(log: DataFrame, fee_cents: int = 1000) -> DataFrame:
    """Per month and artist: plays and listeners on the paid level, and the artist's part of their fees.

    Every user with such plays pays ``fee_cents`` a month, so a month's amounts add up to that fee for each of them.
    """
    paid = is_play() & (F.col("level") == "paid") & has_user() & (F.col("artist") != "")
    month = F.trunc(epoch_millis("ts").cast("date"), "month").alias("month_start")
    plays = distinct_events(log.where(paid)).groupBy(month, "userId", "artist").agg(F.count("*").alias("plays"))
    owed = split_amount(plays, ["month_start", "userId"], "artist", "plays", fee_cents)
    return owed.groupBy("month_start", "artist").agg(
        F.sum("plays").alias("plays"), F.count("*").alias("listeners"), F.sum("amount_cents").alias("amount_cents")
    )


def artist_royalty_statement(spark: SparkSession, base_dir: str, fee_cents: int = 1000) -> DataFrame:
    """Monthly statement of what each artist is owed."""
    return build_artist_royalty_statement(read_feed(spark, base_dir, "activity_log"), fee_cents)


ARTIST_ROYALTY_STATEMENT_SQL = """
WITH e AS (SELECT DISTINCT * EXCLUDE (src_file, landed_at) FROM activity_log),
p AS (
  SELECT CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month_start, "userId" AS u, artist, count(*) AS n
  FROM e WHERE page = 'NextSong' AND level = 'paid' AND "userId" <> '' AND artist <> '' GROUP BY ALL
),
s AS (SELECT *, sum(n) OVER (PARTITION BY month_start, u) AS total FROM p),
d AS (SELECT *, CAST(1000 * n // total AS BIGINT) AS down, 1000 * n % total AS cut FROM s),
r AS (
  SELECT *, 1000 - sum(down) OVER (PARTITION BY month_start, u) AS over,
         row_number() OVER (PARTITION BY month_start, u ORDER BY cut DESC, artist) AS place FROM d
)
SELECT month_start, artist, CAST(sum(n) AS BIGINT) AS plays, count(*) AS listeners,
       CAST(sum(down + CASE WHEN place <= over THEN 1 ELSE 0 END) AS BIGINT) AS amount_cents
FROM r GROUP BY ALL
"""
