"""Golden landed responses: nine detail responses of one poll, all made up for the tests.

Categories: '10' is Music, '20' is Gaming.  Rows cover a repeated tag in one
description, a non-ASCII tag, defaults for absent counts and an unknown
category, a case variant and a literal 'none', a re-polled video, a missing
title, an empty item list, a tag of a rejected record and a malformed count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trendlens.schemas import CATEGORY_RESPONSES, SEARCH_POLLS, VIDEO_RESPONSES

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)

# seq, id, title, categoryId, description, views, likes, comments
GOLDEN = [
    (0, "a", "Alpha", "10", "#Music #live #Music", "100", "10", "1"),
    (1, "b", "Beta", "20", "#gaming #live #café", "300", "10", "5"),
    (2, "c", "Gamma", "99", None, "50", None, None),
    (3, "d", "Delta", "10", "#music #none", "300", "40", "2"),
    (4, "a", "Alpha", "10", "#Music #live #Music", "120", "12", "1"),
    (5, "e", None, "20", "#lost", "7", "0", "0"),
    (6, None, None, None, None, None, None, None),
    (7, "f", "Zeta", "20", "#lost #new", "9", "0", "0"),
    (8, "g", "Eta", "20", None, "n/a", "0", "0"),
]


def responses(spark: SparkSession) -> DataFrame:
    rows = []
    for seq, vid, title, cat, desc, views, likes, comments in GOLDEN:
        requested = vid if vid is not None else "x"
        if seq == 6:
            items = []
        else:
            items = [{
                "id": vid,
                "snippet": {"title": title, "publishedAt": "2026-03-01T11:00:00Z", "channelId": "ch",
                            "channelTitle": "Chan", "description": desc, "categoryId": cat},
                "statistics": {"viewCount": views, "likeCount": likes, "commentCount": comments},
            }]
        rows.append((seq, 1, requested, T0 + dt.timedelta(seconds=seq), items))
    return spark.createDataFrame(rows, VIDEO_RESPONSES)


def polls(spark: SparkSession) -> DataFrame:
    hits = [{"id": {"kind": "video", "videoId": v}} for v in ["a", "b", "c", "d", "e", "x", "f", "g"]]
    return spark.createDataFrame([(1, T0, "US", "en", hits)], SEARCH_POLLS)


def categories(spark: SparkSession) -> DataFrame:
    items = [{"id": "10", "snippet": {"title": "Music", "assignable": True}},
             {"id": "20", "snippet": {"title": "Gaming", "assignable": True}}]
    return spark.createDataFrame([("US", T0, items)], CATEGORY_RESPONSES)
