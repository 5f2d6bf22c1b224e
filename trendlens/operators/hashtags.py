"""Hashtag occurrences and word-cloud weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.hashtags import extract_hashtags, fold_case, is_ascii_tag


def explode_hashtags(records: DataFrame, keep: Sequence[str] = ("video_id", "title")) -> DataFrame:
    """One row per element of each record's ``hashtags``, with its 0-based ``pos``.

    A record with an empty list gives no row; case and repeats are kept.
    """
    return records.select(
        "topic_partition", "msg_offset", *keep,
        F.posexplode("hashtags").alias("pos", "hashtag"),
    ).select("topic_partition", "msg_offset", F.col("pos").cast("int"), *keep, "hashtag")


def ascii_hashtags(occurrences: DataFrame) -> DataFrame:
    """Occurrences whose tag is only ASCII letters, digits and '_' (not language detection)."""
    return occurrences.where(is_ascii_tag("hashtag"))


def description_hashtags(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Tags extracted from each record's description, case-folded, one row per occurrence."""
    return records.select(
        *keep, F.explode(extract_hashtags("description")).alias("raw_tag")
    ).select(*keep, fold_case("raw_tag").alias("hashtag"))


def hashtag_weights(tags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per case-folded tag and weight relative to the commonest tag of the group.

    ``tags`` has a ``hashtag`` column, one row per occurrence.  Counting is a
    partial aggregate; the group maximum is a second, tiny aggregate over the
    counts (a scalar subquery for the whole table, a small join per group).
    """
    folded = tags.select(*by, fold_case("hashtag").alias("hashtag"))
    counts = folded.groupBy(*by, "hashtag").agg(F.count(F.lit(1)).alias("occurrences"))
    if not by:
        top = counts.select(F.max("occurrences")).scalar()
        return counts.withColumn("weight", F.col("occurrences").cast("double") / top)
    tops = counts.groupBy(*by).agg(F.max("occurrences").alias("_top"))
    return (
        counts.join(tops, list(by))
        .withColumn("weight", F.col("occurrences").cast("double") / F.col("_top"))
        .drop("_top")
    )


def trending_hashtags(records: DataFrame, k: int = 10, window: str = "1 hour") -> DataFrame:
    """Per tumbling hour of record time, the k tags carried by the most distinct videos.

    Tags come from descriptions, case-folded.  Ties: more occurrences first,
    then the tag in byte order.  The distinct-video count is exact: tags are
    first reduced to (window, tag, video) rows, then counted.
    """
    tags = description_hashtags(records.select("ts", "video_id", "description"), keep=("ts", "video_id"))
    tags = tags.withColumn("window_start", F.window("ts", window).start)
    per_video = tags.groupBy("window_start", "hashtag", "video_id").agg(F.count(F.lit(1)).alias("n"))
    per_tag = per_video.groupBy("window_start", "hashtag").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("n").alias("occurrences")
    )
    return rank_trending(per_tag, k)


def rank_trending(per_tag: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("window_start").orderBy(
        F.col("videos").desc(), F.col("occurrences").desc(), F.col("hashtag").asc()
    )
    return (
        per_tag.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("window_start", "rank", "hashtag", "videos", "occurrences")
    )
