"""Loads that run again, lookups with one key, checks and parsing of doubtful values."""

from __future__ import annotations

import pytest

from feedloom.functions.coerce import parse_double, parse_whole
from feedloom.sources.feeds import read_feed
from feedloom.sources.files import read_price_files


def test_only_decimal_text_is_a_number(spark):
    texts = ["39d", "0x1p3", "NaN", "Infinity", "1e999", "1.5f", "12345678901234567", " 1.70412E+12 ", "39.0", "39.5", ".5", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_double("t"), parse_whole("t")).collect()
    assert [r[0] for r in rows] == [None] * 6 + [12345678901234567.0, 1704120000000.0, 39.0, 39.5, 0.5, None]
    assert [r[1] for r in rows] == [None] * 6 + [12345678901234567, 1704120000000, 39, None, None, None]


def test_price_file_without_header_fails(spark, tmp_path):
    (tmp_path / "aaabbb.csv").write_text("time,open,close,high,low,volume\n1,1,1,1,1,1\n")
    assert read_price_files(spark, str(tmp_path)).count() == 1
    (tmp_path / "cccddd.csv").write_text("1,1,1,1,1,1\n")
    with pytest.raises(Exception, match="without a header line"):
        read_price_files(spark, str(tmp_path)).collect()
