"""Small helpers for building test rows and comparing results."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from trendlens.schemas import TOPIC_MESSAGES

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def message(video_id=None, title="t", category="Music", views=0, likes=0, comments=0, hashtags=(),
            description="", published_at="2026-03-01T00:00:00Z", channel="c", **extra) -> str:
    body = {
        "video_id": video_id, "title": title, "published_at": published_at, "channel": channel,
        "description": description, "hashtags": list(hashtags), "category": category,
        "views": views, "likes": likes, "comments": comments,
    }
    body.update(extra)
    return json.dumps(body)


def topic(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (partition, offset, seconds after T0, payload)."""
    return spark.createDataFrame([(p, o, at(s), m) for p, o, s, m in rows], TOPIC_MESSAGES)


def rows_of(df: DataFrame, cols: list[str] | None = None) -> list[tuple]:
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)

