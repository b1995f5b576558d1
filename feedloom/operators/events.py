"""Event-level cleanup of the activity feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that describe where and when a line landed, not the event itself.
LANDING_COLUMNS = ("src_file", "landed_at")

PLAY_PAGE = "NextSong"


def distinct_events(log: DataFrame, landing_columns: tuple[str, ...] = LANDING_COLUMNS) -> DataFrame:
    """One row per event: lines equal in every column except the landing columns collapse.

    Repeated lines inside a file and whole files landing again are the same event. Lines are
    regrouped before they are collapsed: a task that reads a large row group would otherwise hold
    all its distinct lines in memory. The shuffle is hashed on all event columns but fractions (which
    Spark would shuffle again to collapse), so a hot user does not make a hot partition.
    """
    present = [c for c in landing_columns if c in log.columns]
    lines = log.drop(*present)
    return lines.repartition(*[c for c, kind in lines.dtypes if kind not in ("double", "float")]).distinct()


def is_play(page: str | Column = "page") -> Column:
    """True for a song play: the ``NextSong`` page."""
    p = F.col(page) if isinstance(page, str) else page
    return p == F.lit(PLAY_PAGE)


def has_user(user: str | Column = "userId") -> Column:
    """True when the client's user id is present (logged-out rows carry empty text)."""
    u = F.col(user) if isinstance(user, str) else user
    return u.isNotNull() & (u != F.lit(""))
