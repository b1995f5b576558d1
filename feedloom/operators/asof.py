"""As-of joins: for each row, the latest row of another table at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    within: int,
    name: str = "latest",
    bucket: int = 3600,
) -> DataFrame:
    """Add to each row of ``left`` a struct ``name``: the latest row of ``right`` at or before ``left_time``.

    Rows must agree on the columns ``on``, and ``right_time`` may lie at most ``within`` seconds back, else the struct is null;
    so it is for null keys or times. Of right rows at the same time the greatest by its columns counts. All left rows
    are kept once.

    Both sides are put in order together, in time buckets of at least ``bucket`` seconds, so a key with very many rows is
    spread over many tasks. Right rows near the end of a bucket also go to the next one. No pairs are made.
    """
    on = list(on)
    reach, width = within * 1_000_000, max(bucket, within) * 1_000_000
    keys = [F.col(c).alias(f"_on{i}") for i, c in enumerate(on)]
    asking = left.select(F.struct("*").alias("_left"), *keys, F.unix_micros(left_time).alias("_at"))
    asking = asking.withColumns({"_side": F.lit(1), "_bucket": F.floor(F.col("_at") / width)})
    told = right.select(F.struct("*").alias("_right"), *keys, F.unix_micros(right_time).alias("_at"))
    both_buckets = F.array_distinct(F.array(F.floor(F.col("_at") / width), F.floor((F.col("_at") + reach) / width)))
    told = told.where("_at is not null").withColumns({"_side": F.lit(0), "_bucket": F.explode(both_buckets)})
    told = told.withColumn("_told", F.col("_at"))

    names = [f"_on{i}" for i in range(len(on))]
    before = Window.partitionBy(*names, "_bucket").orderBy("_at", "_side", "_right").rowsBetween(Window.unboundedPreceding, 0)
    both = told.unionByName(asking, allowMissingColumns=True)
    last_told = F.last(F.when(F.col("_side") == 0, F.struct("_told", "_right")), ignorenulls=True).over(before)
    found = both.withColumn("_last", last_told).where("_side = 1")
    known = F.lit(True)
    for key in names:
        known = known & F.col(key).isNotNull()
    near = known & (F.col("_at") - F.col("_last._told") <= reach)
    return found.select("_left.*", F.when(near, F.col("_last._right")).alias(name))
