"""Landed API responses: video details, category lists, search polls, the catalog.

Responses are read with declared schemas.  A detail response normally holds
one item, the video's current snapshot; the first item is taken.  Rows equal
in ``seq`` are exact copies of one landed response and count once.  Flat
columns are selected before de-duplicating, so the shuffle on ``seq`` moves
only the fields a job uses (Catalyst prunes the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.sources.tables import read_table

SCANNED_COLUMNS = [
    "seq", "poll_id", "requested_id", "ingest_ts", "item_count", "video_id", "title",
    "published_text", "channel_id", "channel", "description", "category_id",
    "view_count", "like_count", "comment_count",
]


def read_video_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "video_responses")


def flat_responses(raw: DataFrame, keep_items: bool = False) -> DataFrame:
    """One flat row per landed row: request fields, the first item's fields as text,
    and flags telling which parts of the first item exist (not de-duplicated).
    ``keep_items`` also keeps the landed item list, for quarantining whole rows."""
    item = F.get(F.col("items"), 0)
    snippet = item.getField("snippet")
    stats = item.getField("statistics")
    return raw.select(
        "seq", "poll_id", "requested_id", "ingest_ts", *(["items"] if keep_items else []),
        F.size("items").alias("_size"),
        item.isNotNull().alias("has_item"),
        snippet.isNotNull().alias("has_snippet"),
        stats.isNotNull().alias("has_statistics"),
        item.getField("id").alias("video_id"),
        snippet.getField("title").alias("title"),
        snippet.getField("publishedAt").alias("published_text"),
        snippet.getField("channelId").alias("channel_id"),
        snippet.getField("channelTitle").alias("channel"),
        snippet.getField("description").alias("description"),
        snippet.getField("categoryId").alias("category_id"),
        stats.getField("viewCount").alias("view_count"),
        stats.getField("likeCount").alias("like_count"),
        stats.getField("commentCount").alias("comment_count"),
    ).withColumn(
        "item_count", F.when(F.col("_size") >= 0, F.col("_size")).cast("int")
    ).drop("_size")


def distinct_responses(raw: DataFrame) -> DataFrame:
    """Flat responses with exact copies removed (one row per ``seq``)."""
    return flat_responses(raw).dropDuplicates(["seq"])


def scan_video_responses(raw: DataFrame) -> DataFrame:
    """One row per distinct request with the first item's values as landed text."""
    return distinct_responses(raw).select(*SCANNED_COLUMNS)


def scan_categories(responses: DataFrame) -> DataFrame:
    """One category name per (region, category_id) from the landed category lists.

    Copies of a response count once; when a region landed several different
    lists, the latest one is used.  Items with a null snippet or id are
    ignored; for an id listed twice the later entry wins.  Titles are kept
    as sent, untrimmed.
    """
    latest = responses.groupBy("region").agg(F.max("fetched_at").alias("fetched_at"))
    lists = responses.join(latest, ["region", "fetched_at"]).dropDuplicates(["region", "fetched_at"])
    entries = lists.select("region", F.posexplode("items").alias("pos", "item")).where(
        F.col("item.snippet").isNotNull() & F.col("item.id").isNotNull()
    )
    return entries.groupBy("region", F.col("item.id").alias("category_id")).agg(
        F.max_by(F.struct(F.col("item.snippet.title").alias("category"),
                          F.col("item.snippet.assignable").alias("assignable")), F.col("pos")).alias("e")
    ).select("region", "category_id", "e.category", "e.assignable")


def search_hits(polls: DataFrame) -> DataFrame:
    """One row per hit of kind 'video' with a video id: (poll_id, hit_position, video_id, polled_at)."""
    hits = polls.select("poll_id", "polled_at", F.posexplode("items").alias("hit_position", "hit"))
    return hits.where(
        (F.col("hit.id.kind") == "video") & F.col("hit.id.videoId").isNotNull()
    ).select(
        "poll_id", F.col("hit_position").cast("int"), F.col("hit.id.videoId").alias("video_id"), "polled_at"
    )
