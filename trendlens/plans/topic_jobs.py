"""Jobs over the video topic: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding ``topic_messages.parquet`` (and, for the
classifier jobs, ``video_labels.parquet``).  The jobs read the whole topic;
per-batch jobs work on complete batches of 25 messages per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.hashtags import fill_empty_hashtags as fill_empty
from trendlens.operators import batches, hashtags, rankings, related, windows
from trendlens.session import stored
from trendlens.sources import topic


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic.read_topic(spark, tables_dir)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic.decode_messages(_messages(spark, tables_dir))


def batch_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records of complete batches, each with its ``batch_id``."""
    messages = _messages(spark, tables_dir)
    return batches.in_complete_batches(topic.decode_messages(messages), messages)


def decode_video_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed snapshot records decoded from the topic's JSON messages."""
    return _records(spark, tables_dir)


def undecodable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the topic that do not decode, with the reason."""
    return topic.undecodable_messages(_messages(spark, tables_dir))


def count_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per complete batch of 25 messages per partition."""
    return batches.count_batches(_messages(spark, tables_dir))


def top_videos_by_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, the ten most liked records."""
    return rankings.top_videos_by_likes(batch_records(spark, tables_dir))


def top_videos_by_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, the ten most viewed records."""
    return rankings.top_videos_by_views(batch_records(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, every category ranked by summed views."""
    return rankings.top_categories(batch_records(spark, tables_dir))


def first_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, the first ten plain-ASCII tags in arrival order."""
    return rankings.first_hashtags(batch_records(spark, tables_dir))


def category_view_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-topic summed views and record counts per category, ranked."""
    return rankings.category_view_totals(_records(spark, tables_dir))


def top_liked_videos_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most liked records of the whole topic."""
    return rankings.top_liked_overall(_records(spark, tables_dir))


def explode_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hashtag occurrence of the decoded topic."""
    return hashtags.explode_hashtags(_records(spark, tables_dir))


def ascii_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag occurrences written only in ASCII letters, digits and '_'."""
    occ = hashtags.explode_hashtags(_records(spark, tables_dir), keep=())
    return hashtags.ascii_hashtags(occ).select("topic_partition", "msg_offset", "pos", "hashtag")


def hashtag_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-cloud weights of all tags written in descriptions on the topic."""
    tags = hashtags.description_hashtags(_records(spark, tables_dir))
    return hashtags.hashtag_weights(tags).select("hashtag", "occurrences", "weight")


def fill_empty_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of complete batches with an empty tag list replaced by ['none']."""
    return batch_records(spark, tables_dir).select(
        "topic_partition", "msg_offset", "batch_id", "video_id", "title",
        fill_empty("hashtags").alias("hashtags"),
    )


def trending_hashtags_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of message time, the ten tags carried by the most distinct videos."""
    return hashtags.trending_hashtags(_records(spark, tables_dir))


def windowed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals in one-hour windows sliding every five minutes (bounded form)."""
    records = _records(spark, tables_dir)
    w = F.window("ts", "1 hour", "5 minutes")
    return (
        records.groupBy(w.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("total_views"),
            F.coalesce(F.sum("likes"), F.lit(0)).cast("bigint").alias("total_likes"),
            F.coalesce(F.sum("comments"), F.lit(0)).cast("bigint").alias("total_comments"),
        )
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "records", "total_views", "total_likes", "total_comments",
        )
    )


def sliding_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact one-hour trailing totals reported after every complete batch."""
    messages = _messages(spark, tables_dir)
    return windows.sliding_totals(topic.decode_messages(messages), messages)


def category_sliding_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour trailing totals per category after every complete batch."""
    messages = _messages(spark, tables_dir)
    return windows.category_sliding_totals(topic.decode_messages(messages), messages)


def bucket_sliding_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged-bucket estimate of the one-hour totals after every complete batch."""
    messages = _messages(spark, tables_dir)
    return windows.bucket_sliding_totals(topic.decode_messages(messages), messages)


def fastest_growing_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten videos that gained the most views."""
    return rankings.fastest_growing_videos(_records(spark, tables_dir))


def related_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hashtag, the ten that share the largest part of their videos with it."""
    return related.related_hashtags(related.video_hashtags(_records(spark, tables_dir)))


def similar_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every video, the ten with the most similar hashtags."""
    return related.similar_videos(stored(related.video_hashtags(_records(spark, tables_dir)), "video-hashtags"))
