"""Top-n per group with ties kept, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_with_ties(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    n: int,
    rank_col: str,
    item: Sequence[str],
    spread: int = 64,
) -> DataFrame:
    """Keep rows whose ``rank_col`` = 1 + (rows of the group with a greater ``measure``) is <= n.

    Two phases. First each group is spread over ``spread`` sub-groups by a hash of the item
    columns and ranked there: any row with a global rank <= n also ranks <= n inside its
    sub-group, so this keeps every answer and at most about ``spread * n`` candidates per
    group (plus boundary ties). Then the candidates are ranked per group. A group with
    millions of items is thus never sorted whole in one task.
    """
    group, item = list(group), list(item)
    sub = F.abs(F.xxhash64(*[F.col(c) for c in item])) % F.lit(spread)
    d = df.withColumn("_fl_sub", sub)
    w_sub = Window.partitionBy(*group, "_fl_sub").orderBy(F.col(measure).desc())
    candidates = d.withColumn("_fl_r", F.rank().over(w_sub)).where(F.col("_fl_r") <= n)
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return (
        candidates.withColumn(rank_col, F.rank().over(w).cast("int"))
        .where(F.col(rank_col) <= n)
        .drop("_fl_sub", "_fl_r")
    )
