"""Text-to-type coercion that never throws under ANSI mode.

Feeds exported as text carry numbers as decimal or scientific text (``'39.0'``,
``'1.70412E+12'``), padded with blanks or empty. These helpers turn such text into typed
columns, give null for empty input and also null for text that does not parse, so a caller
can tell "empty" from "bad" with :func:`parse_failed`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: str | Column) -> Column:
    """Empty text ``''`` becomes null; any other text, blanks included, stays as it is."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def numeric_text(c: str | Column) -> Column:
    """The text with surrounding blanks removed, or null when nothing remains."""
    t = F.trim(_col(c))
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _number(c: str | Column) -> Column:
    """The text without surrounding blanks if it is a decimal or scientific number, else null."""
    return _once(F.trim(_col(c)), lambda text: F.when(text.rlike(_NUMBER), text))


def _finite(text: Column) -> Column:
    return _once(_try_cast(text, "double"), lambda value: F.when(F.abs(value) < F.lit(float("inf")), value))


def parse_double(c: str | Column) -> Column:
    """Decimal or scientific text to double; null when empty, unparsable or too large.

    Hexadecimal numbers, type suffixes (``39d``), ``NaN`` and ``Infinity`` are not decimal text.
    """
    return _once(_number(c), _finite)


def parse_whole(c: str | Column, type_name: str = "bigint") -> Column:
    """Decimal or scientific text to an integer type, only when the value is whole.

    ``'39.0'`` gives 39 and ``'1.70412E+12'`` gives 1704120000000. A fraction or a value out
    of the type's range gives null.
    """

    def whole(text: Column) -> Column:
        is_whole = _once(_finite(text), lambda value: value == F.floor(value))
        exact = _once(_try_cast(text, "decimal(38,10)"), lambda value: F.when(value == F.floor(value), _try_cast(value, type_name)))
        return F.when(is_whole, exact)

    return _once(_number(c), whole)


def parse_failed(raw: str | Column, parsed: Column) -> Column:
    """True when the raw text holds something (after trimming) but the parsed value is null."""
    return numeric_text(raw).isNotNull() & parsed.isNull()


def user_id_int(c: str | Column = "userId") -> Column:
    """The client's user id text as an integer; empty text gives null."""
    return _try_cast(empty_to_null(c), "int")
