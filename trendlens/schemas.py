"""Declared schemas of every input and stored result.

Nothing is inferred: an inferred schema changes with the data (an all-empty
array has no element type), so each reader names its schema here.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampType()


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


# Landed category-list response, one per region.
CATEGORY_RESPONSES = T.StructType([
    _f("region", S),
    _f("fetched_at", TS),
    _f("items", T.ArrayType(T.StructType([
        _f("id", S),
        _f("snippet", T.StructType([_f("title", S), _f("assignable", T.BooleanType())])),
    ]))),
])

# Landed search response ("newest videos"), one per poll.
SEARCH_POLLS = T.StructType([
    _f("poll_id", L),
    _f("polled_at", TS),
    _f("region", S),
    _f("relevance_language", S),
    _f("items", T.ArrayType(T.StructType([
        _f("id", T.StructType([_f("kind", S), _f("videoId", S)])),
    ]))),
])

VIDEO_SNIPPET = T.StructType([
    _f("title", S),
    _f("publishedAt", S),
    _f("channelId", S),
    _f("channelTitle", S),
    _f("description", S),
    _f("categoryId", S),
])

VIDEO_STATISTICS = T.StructType([
    _f("viewCount", S),
    _f("likeCount", S),
    _f("commentCount", S),
])

# Landed video-detail response, one per detail request.
VIDEO_RESPONSES = T.StructType([
    _f("seq", L),
    _f("poll_id", L),
    _f("requested_id", S),
    _f("ingest_ts", TS),
    _f("items", T.ArrayType(T.StructType([
        _f("id", S),
        _f("snippet", VIDEO_SNIPPET),
        _f("statistics", VIDEO_STATISTICS),
    ]))),
])

VIDEO_CATALOG = T.StructType([
    _f("video_id", S),
    _f("kind", S),
    _f("region", S),
    _f("language", S),
    _f("published_at", TS),
])

# The video topic as a consumer reads it.
TOPIC_MESSAGES = T.StructType([
    _f("topic_partition", I),
    _f("msg_offset", L),
    _f("sent_at", TS),
    _f("payload", S),
])

# The same, where the publisher can write an offset again; the highest version counts.
CORRECTED_MESSAGES = T.StructType([*TOPIC_MESSAGES.fields, _f("version", L)])

VIDEO_LABELS = T.StructType([
    _f("video_id", S),
    _f("trending", I),
    _f("labeled_at", TS),
])

# A decoded video snapshot record from the topic.
VIDEO_RECORD = T.StructType([
    _f("topic_partition", I),
    _f("msg_offset", L),
    _f("ts", TS),
    _f("video_id", S),
    _f("title", S),
    _f("published_at", TS),
    _f("channel", S),
    _f("description", S),
    _f("hashtags", T.ArrayType(S)),
    _f("category", S),
    _f("views", L),
    _f("likes", L),
    _f("comments", L),
])

# A message published by the ingest job (the topic's JSON payload fields).
PUBLISHED_MESSAGE = T.StructType([
    _f("video_id", S),
    _f("title", S),
    _f("published_at", S),
    _f("channel", S),
    _f("description", S),
    _f("hashtags", T.ArrayType(S)),
    _f("category", S),
    _f("views", L),
    _f("likes", L),
    _f("comments", L),
])

TABLE_SCHEMAS = {
    "category_responses": CATEGORY_RESPONSES,
    "search_polls": SEARCH_POLLS,
    "video_responses": VIDEO_RESPONSES,
    "video_catalog": VIDEO_CATALOG,
    "topic_messages": TOPIC_MESSAGES,
    "video_labels": VIDEO_LABELS,
}

# Stored per-batch results of the consumer job, keyed by partition and batch.
BATCH_KEY = [_f("topic_partition", I), _f("batch_id", L)]

RESULT_SCHEMAS = {
    "sliding_window_metrics": T.StructType(BATCH_KEY + [
        _f("total_views", L), _f("total_likes", L), _f("total_comments", L),
    ]),
    "top_videos_by_likes": T.StructType(BATCH_KEY + [
        _f("rank", I), _f("msg_offset", L), _f("title", S), _f("category", S),
        _f("likes", L), _f("views", L), _f("comments", L),
    ]),
    "top_videos_by_views": T.StructType(BATCH_KEY + [
        _f("rank", I), _f("msg_offset", L), _f("title", S), _f("category", S),
        _f("likes", L), _f("views", L), _f("comments", L),
    ]),
    "top_categories": T.StructType(BATCH_KEY + [
        _f("rank", I), _f("category", S), _f("total_views", L),
    ]),
    "top_hashtags": T.StructType(BATCH_KEY + [
        _f("rank", I), _f("hashtag", S),
    ]),
}

RESULT_NAMES = list(RESULT_SCHEMAS)
