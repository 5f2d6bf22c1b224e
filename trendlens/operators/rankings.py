"""Leaderboards, category totals and the per-batch "top hashtags" list.

Every ranking breaks ties explicitly and emits ``rank``, so results do not
depend on partitioning.  Grouped top-k uses ``row_number`` over a window,
which Spark plans with a group limit ahead of the shuffle, so at most k rows
per group and map task are moved.  ``by`` is the list of grouping columns:
``["topic_partition", "batch_id"]`` is the consumer's per-batch scope and an
empty list the whole table.

Re-polled videos are separate snapshot records: they are summed again and
can fill several places of a leaderboard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.hashtags import is_ascii_tag

BATCH_SCOPE = ("topic_partition", "batch_id")
LEADERBOARD_COLUMNS = ["msg_offset", "title", "category", "likes", "views", "comments"]


def _ranked(df: DataFrame, by: Sequence[str], order: list, k: int | None) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def top_videos(records: DataFrame, metric: str, k: int = 10, by: Sequence[str] = BATCH_SCOPE) -> DataFrame:
    """The k records with the highest ``metric`` per group (nulls last, then offset)."""
    order = [F.col(metric).desc_nulls_last(), F.col("msg_offset").asc()]
    if "topic_partition" not in by:
        order = [F.col(metric).desc_nulls_last(), F.col("topic_partition").asc(), F.col("msg_offset").asc()]
    ranked = _ranked(records, by, order, k)
    return ranked.select(*by, F.col("rank").cast("int"), *LEADERBOARD_COLUMNS)


def top_videos_by_likes(records: DataFrame, k: int = 10, by: Sequence[str] = BATCH_SCOPE) -> DataFrame:
    """Leaderboard of the k most liked records of each batch."""
    return top_videos(records, "likes", k, by)


def top_videos_by_views(records: DataFrame, k: int = 10, by: Sequence[str] = BATCH_SCOPE) -> DataFrame:
    """Leaderboard of the k most viewed records of each batch."""
    return top_videos(records, "views", k, by)


def top_liked_overall(records: DataFrame, k: int = 10) -> DataFrame:
    """The k most liked records of the whole topic (a global top-k, planned as a
    partial top-k per task and one small merge)."""
    order = [F.col("likes").desc_nulls_last(), F.col("topic_partition").asc(), F.col("msg_offset").asc()]
    top = records.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "topic_partition", "msg_offset", "video_id", "title", "category", "likes", "views", "comments",
    )


def category_totals(records: DataFrame, by: Sequence[str] = BATCH_SCOPE) -> DataFrame:
    """Summed views (nulls skipped, 0 when none) and record counts per category.

    A null category is a group of its own.  Aggregation is partial on the
    map side, so only one row per task and group is shuffled.
    """
    return records.groupBy(*by, "category").agg(
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("total_views"),
        F.count(F.lit(1)).alias("records"),
    )


def top_categories(records: DataFrame, k: int | None = None, by: Sequence[str] = BATCH_SCOPE) -> DataFrame:
    """Every category of each group ranked by summed views, then name (null last)."""
    totals = category_totals(records, by)
    order = [F.col("total_views").desc(), F.col("category").asc_nulls_last()]
    ranked = _ranked(totals, by, order, k)
    return ranked.select(*by, F.col("rank").cast("int"), "category", "total_views")


def category_view_totals(records: DataFrame) -> DataFrame:
    """Whole-topic category totals with a rank: most viewed first.

    The ranked table has one row per category, which is small by nature; the
    ranking window runs after the aggregate has reduced the data to that.
    """
    totals = category_totals(records, by=())
    w = Window.orderBy(F.col("total_views").desc(), F.col("category").asc_nulls_last())
    return totals.select(F.row_number().over(w).cast("int").alias("rank"), "category", "total_views", "records")


def first_hashtags(records: DataFrame, k: int = 10, by: Sequence[str] = BATCH_SCOPE) -> DataFrame:
    """The first k plain-ASCII tags of each batch in arrival order (offset, then position).

    No counting, sorting or de-duplication: this is the list the consumer
    stores as its "top hashtags".
    """
    tags = records.select(*by, "msg_offset", F.posexplode("hashtags").alias("pos", "hashtag"))
    ascii_tags = tags.where(is_ascii_tag("hashtag"))
    ranked = _ranked(ascii_tags, by, [F.col("msg_offset").asc(), F.col("pos").asc()], k)
    return ranked.select(*by, F.col("rank").cast("int"), "hashtag")


def fastest_growing_videos(records: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the k videos that gained the most views since their last record of an earlier day.

    On its first day a video's gain counts from its first record.  Records
    shrink to one row per video and day before anything is ordered.
    """
    order = F.struct("ts", "topic_partition", "msg_offset")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / F.lit(86_400)).cast("int"))
    days = records.where(F.col("views").isNotNull()).groupBy("video_id", day.alias("day")).agg(
        F.max_by(F.struct("title", "views"), order).alias("closing"), F.min_by("views", order).alias("opening"))
    earlier = F.lag("closing.views").over(Window.partitionBy("video_id").orderBy("day"))
    gains = days.select("day", "video_id", "closing.title", "closing.views",
                        (F.col("closing.views") - F.coalesce(earlier, "opening")).alias("gained"))
    ranked = _ranked(gains, ["day"], [F.col("gained").desc(), F.col("video_id").asc()], k)
    return ranked.select("day", F.col("rank").cast("int"), "video_id", "title", "views", "gained")
