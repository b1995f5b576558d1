"""Ordered, per-key operations that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task. In the
activity feed one account produces a tenth of all rows, and a key may in general hold a third
of them, so these helpers split each key into buckets of its leading order column (time, or
position in a session): the row-level window runs per ``(key, bucket)``, and only one summary
row per ``(key, bucket)`` crosses bucket borders. The per-key summary window therefore holds
one row per non-empty bucket, which is bounded by the covered time span, not by the data size.

``bucket`` must never decrease along the order (for example ``floor(ts / 86400000)`` when
``ts`` leads the order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_fl_bucket"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def previous_in_order(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the previous row of the key.

    The previous row is the one just before in ``order`` (ascending, nulls first). The first
    row of a key gets nulls, and ``<prefix>exists`` tells whether a previous row exists.
    """
    key, order, carry = list(key), list(order), list(carry)
    d = df.withColumn(_B, bucket)
    part = key + [_B]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    d = d.withColumn("_fl_has_prev", F.lag(F.lit(True)).over(w).isNotNull())
    for c in carry:
        d = d.withColumn(prefix + c, F.lag(F.col(c)).over(w))

    # Last row of every (key, bucket), then the last row of the previous non-empty bucket.
    last = F.max(F.struct(*_cols(order), *[F.col(c).alias("_v_" + c) for c in carry]))
    summary = d.groupBy(*part).agg(last.alias("_fl_last"))
    wb = Window.partitionBy(*key).orderBy(F.col(_B))
    summary = summary.select(*part, F.lag("_fl_last").over(wb).alias("_fl_carry"))

    d = d.join(summary, on=part, how="left")
    for c in carry:
        d = d.withColumn(
            prefix + c,
            F.when(F.col("_fl_has_prev"), F.col(prefix + c)).otherwise(
                F.col("_fl_carry").getField("_v_" + c)
            ),
        )
    d = d.withColumn(
        prefix + "exists", F.col("_fl_has_prev") | F.col("_fl_carry").isNotNull()
    )
    return d.drop(_B, "_fl_has_prev", "_fl_carry")


def last_value_in_order(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row of the key, in ``order``."""
    key, order = list(key), list(order)
    d = df.withColumn(_B, bucket)
    part = key + [_B]
    w = (
        Window.partitionBy(*part)
        .orderBy(*_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    d = d.withColumn("_fl_in", F.last(F.col(value), ignorenulls=True).over(w))
    # Last non-null value of every (key, bucket) -- null when the bucket has none -- then the
    # last such value over the earlier buckets of the key.
    tagged = F.when(F.col(value).isNotNull(), F.struct(*_cols(order), F.col(value).alias("_v")))
    summary = d.groupBy(*part).agg(F.max(tagged).getField("_v").alias("_fl_lastv"))
    wb = (
        Window.partitionBy(*key)
        .orderBy(F.col(_B))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = summary.select(
        *part, F.last("_fl_lastv", ignorenulls=True).over(wb).alias("_fl_carry")
    )
    d = d.join(summary, on=part, how="left")
    return d.withColumn(out, F.coalesce(F.col("_fl_in"), F.col("_fl_carry"))).drop(
        _B, "_fl_in", "_fl_carry"
    )
