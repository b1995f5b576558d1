"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import hashlib


from feedloom.functions.coerce import parse_double, parse_failed, parse_whole, user_id_int
from feedloom.functions.text import area_code, file_stem, normalize_spaces_lower, utf8_truncate
from feedloom.functions.time import calendar_parts, epoch_millis, epoch_seconds


def _truncate_reference(text: str, n: int) -> str:
    data = text.encode("utf-8")
    if len(data) <= n:
        return text
    cut = data[:n]
    while True:
        try:
            return cut.decode("utf-8")
        except UnicodeDecodeError:
            cut = cut[:-1]


def test_utf8_truncate_matches_byte_wise_reference(spark):
    texts = ["", "plain ascii text", "é" * 300, "ab€" * 200, "🚀x" * 150, "x" * 379 + "€", "x" * 380, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(utf8_truncate("t", 380)).collect()]
    want = [None if t is None else _truncate_reference(t, 380) for t in texts]
    assert got == want
    for g in got:
        if g is not None:
            assert len(g.encode("utf-8")) <= 380


def test_parse_whole_and_failures(spark):
    rows = [("39",), ("39.0",), (" 1.70412E+12 ",), ("39.5",), ("",), ("  ",), ("abc",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    out = df.select(
        parse_whole("v", "bigint").alias("w"), parse_double("v").alias("d"),
        parse_failed("v", parse_whole("v", "bigint")).alias("bad"),
    ).collect()
    assert [r.w for r in out] == [39, 39, 1704120000000, None, None, None, None, None]
    assert [r.bad for r in out] == [False, False, False, True, False, False, True, False]
    assert out[3].d == 39.5


def test_user_id_empty_is_null(spark):
    df = spark.createDataFrame([("7",), ("",), (None,)], "userId string")
    assert [r[0] for r in df.select(user_id_int()).collect()] == [7, None, None]


def test_epoch_conversions_keep_or_drop_millis(spark):
    df = spark.createDataFrame([(1704067199999,)], "ts long")
    r = df.select(epoch_millis("ts").alias("a"), epoch_seconds("ts").alias("b")).first()
    assert r.a == dt.datetime(2023, 12, 31, 23, 59, 59, 999000)
    assert r.b == dt.datetime(2023, 12, 31, 23, 59, 59)


def test_calendar_parts_iso_week_calendar_year_sunday_zero(spark):
    # 2024-12-30 is a Monday in ISO week 1 of 2025; 2024-12-29 is a Sunday.
    df = spark.createDataFrame(
        [(dt.datetime(2024, 12, 30, 5, 0),), (dt.datetime(2024, 12, 29, 23, 0),)], "t timestamp"
    )
    rows = df.select(*calendar_parts("t")).collect()
    assert (rows[0].week, rows[0].year, rows[0].weekday, rows[0].hour) == (1, 2024, 1, 5)
    assert (rows[1].weekday, rows[1].day, rows[1].month) == (0, 29, 12)


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("  The   Band\tNAME ", "Mixa, NJ-NY-PA", "btcusd.csv"), (None, "Nowhere", "a.b.c")],
        "n string, loc string, f string",
    )
    rows = df.select(normalize_spaces_lower("n"), area_code("loc"), file_stem("f")).collect()
    assert tuple(rows[0]) == ("the band name", "NJ-NY-PA", "btcusd")
    assert tuple(rows[1]) == (None, None, "a")


def test_parse_timestamp_tries_formats_in_order(spark):
    from feedloom.functions.time import parse_timestamp

    df = spark.createDataFrame(
        [("2024-03-09T02:00:03.000Z",), ("2024-03-09 02:00:03",), ("2024-03-09",), ("not a time",)], "t string"
    )
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2024, 3, 9, 2, 0, 3)
    assert got[1] == dt.datetime(2024, 3, 9, 2, 0, 3)
    assert got[2] == dt.datetime(2024, 3, 9)
    assert got[3] is None
