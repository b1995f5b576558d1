"""Time conversions and calendar parts, all as native Spark expressions (no UDFs).

Epoch values in the feeds are milliseconds since 1970-01-01 UTC. The session zone must be UTC
(``feedloom.session.use_utc``) for the calendar parts to be UTC parts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(c: str | Column) -> Column:
    """Epoch milliseconds to a timestamp that keeps the milliseconds."""
    return F.timestamp_millis(_col(c))


def epoch_seconds(c: str | Column) -> Column:
    """Epoch milliseconds to a timestamp truncated to the whole second (integer division)."""
    return F.timestamp_seconds(F.floor(_col(c) / F.lit(1000)))


def to_second_text(c: str | Column) -> Column:
    """Render a timestamp to the second, as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def weekday_sunday0(c: str | Column) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_col(c)) - F.lit(1)).cast("int")


def weekday_monday0(c: str | Column) -> Column:
    """Weekday with Monday = 0 through Sunday = 6."""
    return F.weekday(_col(c)).cast("int")


def weekday_name(c: str | Column) -> Column:
    """Short English weekday name (``Mon``, ``Tue``, ...)."""
    return F.date_format(_col(c), "E")


def calendar_parts(
    c: str | Column, hour_name: str = "hour", weekday: Callable[[Column], Column] = weekday_sunday0
) -> list[Column]:
    """Hour, day of month, ISO-8601 week, month, calendar year and weekday of a timestamp.

    ``weekday`` gives the weekday's style: ``weekday_sunday0``, ``weekday_monday0`` or ``weekday_name``.

    The year is the calendar year, not the ISO week-year: 2024-12-30 is in ISO week 1 and
    calendar year 2024.
    """
    t = _col(c)
    return [
        F.hour(t).cast("int").alias(hour_name),
        F.dayofmonth(t).cast("int").alias("day"),
        F.weekofyear(t).cast("int").alias("week"),
        F.month(t).cast("int").alias("month"),
        F.year(t).cast("int").alias("year"),
        weekday(t).alias("weekday"),
    ]


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in the session zone (UTC)."""
    return F.to_date(_col(c))


# Timestamp layouts tried, in order, when a feed does not state its format.
DEFAULT_TIMESTAMP_FORMATS = [
    "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "yyyy-MM-dd'T'HH:mm:ssXXX",
    "yyyy-MM-dd HH:mm:ss.SSS",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
]


def parse_timestamp(c: str | Column, formats: list[str] | None = None) -> Column:
    """Text to timestamp, trying each format in turn; null when none fits (never fails)."""
    c = _col(c)
    fmts = formats or DEFAULT_TIMESTAMP_FORMATS
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in fmts])
