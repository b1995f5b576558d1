"""Text helpers as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_truncate(c: str | Column, max_bytes: int) -> Column:
    """Cut text to at most ``max_bytes`` UTF-8 bytes without splitting a character.

    Shorter text is returned unchanged. When the cut falls inside a multi-byte character
    (the next byte is a continuation byte ``10xxxxxx``), the incomplete lead sequence is
    removed from the end of the kept bytes. Works on the hex form of the bytes so that it
    stays a pure JVM expression.
    """
    c = _col(c)
    raw = F.encode(c, "UTF-8")
    head_hex = F.hex(F.substring(raw, 1, max_bytes))
    next_hex = F.hex(F.substring(raw, max_bytes + 1, 1))
    splits_char = F.substring(next_hex, 1, 1).isin("8", "9", "A", "B")
    cut_hex = F.when(
        splits_char,
        F.regexp_replace(head_hex, r"[C-F][0-9A-F](?:[89AB][0-9A-F]){0,2}$", ""),
    ).otherwise(head_hex)
    return F.when(F.octet_length(c) <= F.lit(max_bytes), c).otherwise(
        F.decode(F.unhex(cut_hex), "UTF-8")
    )


def normalize_spaces_lower(c: str | Column) -> Column:
    """Lowercase, trim, and turn runs of white space into one space (accents are kept)."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def file_stem(c: str | Column) -> Column:
    """File name up to its first dot: ``btcusd.csv`` gives ``btcusd``."""
    return F.substring_index(_col(c), ".", 1)


def area_code(c: str | Column = "location") -> Column:
    """Text after the last comma of a ``"City, ST"`` location, trimmed; null without a comma."""
    c = _col(c)
    return F.when(F.instr(c, ",") > 0, F.trim(F.substring_index(c, ",", -1)))
