from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trendlens.functions.counts import parse_count
from trendlens.functions.hashtags import extract_hashtags, fill_empty_hashtags, is_ascii_tag, tokenize
from trendlens.functions.timestamps import parse_iso_utc


def _eval(spark, col, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(col(F.col("x"))).collect()]


def test_extract_hashtags_unicode_runs(spark):
    got = _eval(spark, extract_hashtags, ["#café #日本 #a_b #x² a#b ##c #1", "#live!", "# word", "#🎵", "", None,
                                          "#Music #live #Music", "mid#tag #Tag! x"])
    assert got == [["café", "日本", "a_b", "x²", "b", "c", "1"], ["live"], [], [], [], [],
                   ["Music", "live", "Music"], ["tag", "Tag"]]


def test_combining_mark_ends_a_run(spark):
    # 'e' followed by a combining acute accent: the mark is not a letter
    assert _eval(spark, extract_hashtags, ["#cafe\u0301x"]) == [["cafe"]]


def test_ascii_tags(spark):
    got = _eval(spark, is_ascii_tag, ["Music", "2026", "a_b", "café", "日本", "x²", "", None, "ab\n", "a-b"])
    assert got == [True, True, True, False, False, False, False, False, False, False]


def test_parse_count(spark):
    got = _eval(spark, parse_count, ["15", " 42", "-5", "+7", None, "n/a", "1.2K", "12,345", "", "-", "3e4",
                                     "99999999999999999999"])
    assert got == [15, 42, -5, 7, 0, None, None, None, None, None, None, None]


def test_parse_iso_utc(spark):
    import datetime as dt

    got = _eval(spark, parse_iso_utc, ["2026-03-02T15:26:42Z", "2026-03-02 15:26:42", "2026-03-02T15:26:42.5Z",
                                       "unknown", None, "2026-13-02T00:00:00Z"])
    assert got[0] == got[1] == dt.datetime(2026, 3, 2, 15, 26, 42)
    assert got[2] == dt.datetime(2026, 3, 2, 15, 26, 42, 500000)
    assert got[3:] == [None, None, None]


def test_fill_and_tokenize(spark):
    df = spark.createDataFrame([([],), (None,), (["none"],), (["A", "b"],)], "x array<string>")
    assert [r[0] for r in df.select(fill_empty_hashtags("x")).collect()] == [["none"], ["none"], ["none"], ["A", "b"]]
    assert _eval(spark, tokenize, ["Music", "ÉTÉ", "a b"]) == [["music"], ["été"], ["a", "b"]]


@pytest.mark.parametrize("capacity,rate,bits,hashes", [(10_000, 0.001, 143_776, 10), (1000, 0.01, 9586, 7)])
def test_bloom_parameters(capacity, rate, bits, hashes):
    from trendlens.operators.ingest import bloom_parameters

    assert bloom_parameters(capacity, rate) == (bits, hashes)
