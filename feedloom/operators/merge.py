"""Keyed upserts on plain files: the latest record per key wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.streaming.incremental import list_versions, read_version, write_version


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (ties: greatest remaining columns).

    A single ``max`` over a struct led by the order columns, so the choice is a partial
    aggregate combined map-side; no key's rows are sorted or collected in one place.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    ordered = [o.alias(f"_fl_o{i}") for i, o in enumerate(order)]
    best = df.groupBy(*key).agg(F.max(F.struct(*ordered, *[F.col(c) for c in rest])).alias("_fl_w"))
    return best.select(*key, *[F.col("_fl_w." + c).alias(c) for c in rest])


def merge_latest(
    new: DataFrame, path: str, key: Sequence[str], order: Sequence[Column], fmt: str = "json"
) -> DataFrame:
    """Merge ``new`` into the keyed table at ``path``: a later record overwrites its key.

    The stored table is versioned (``path/v=<n>``): the merge reads the newest version,
    keeps the latest record per key over stored and new rows, and writes the next version,
    so a reader never sees a half-written table and an interrupted merge can simply be
    run again. Returns the merged table.
    """
    spark = new.sparkSession
    versions = list_versions(spark, path)
    stored = read_version(spark, path, new.schema, fmt=fmt)
    merged = latest_per_key(stored.unionByName(new), key, order)
    version = (versions[-1] + 1) if versions else 0
    write_version(merged, path, version, fmt=fmt)
    return read_version(spark, path, new.schema, fmt=fmt)


def _null_safe(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def insert_ignore(stored: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Stored rows plus the new rows whose key is not stored yet (the first row wins).

    Keys are compared null-safely; ``new`` should already hold one row per key.
    """
    return stored.unionByName(unseen_rows(new, stored, key))


def unseen_rows(new: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """The new rows whose key is not stored yet; nulls equal each other."""
    return new.join(stored, _null_safe(new, stored, key), "left_anti")


def upsert_columns(
    stored: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    order: str,
    update: Sequence[str],
) -> DataFrame:
    """Upsert on ``key``: ``update`` columns take the latest value, all others keep the first.

    ``order`` names a column that orders versions of a row (for example the event time). The result holds it twice:
    ``order`` of the updated values, and ``first_<order>`` of the kept ones. Store both, and rows may be merged in any
    order and number of steps: an older row that comes late replaces kept values only if it is older than all before it,
    and never rolls back updated ones. Rows without ``first_<order>`` are single versions. Both sides are merged by one
    aggregation per key.
    """
    key, update, first = list(key), list(update), f"first_{order}"
    names = [c for c in stored.columns if c != first]
    kept = [c for c in names if c not in key and c not in update and c != order]

    def versions(rows: DataFrame) -> DataFrame:
        return rows if first in rows.columns else rows.withColumn(first, F.col(order))

    merged = versions(stored).unionByName(versions(new)).groupBy(*key).agg(
        F.min(F.struct(first, *kept)).alias("_first"), F.max(F.struct(order, *update)).alias("_last")
    )
    return merged.select(*key, "_first.*", "_last.*").select(*names, first)
