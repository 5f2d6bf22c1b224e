"""The dashboard's reads of the stored results.

Stored rows are ordered as they were stored: by batch, then rank.  "The
last n rows" is taken per topic partition in reverse storing order
(batch descending, rank descending) and ignores batch edges on purpose:
with more than n categories in the newest batch its largest ones are lost,
with fewer the list is filled from the batch before, and a leaderboard comes
back in reverse rank order.  Each read is a per-partition top-n, planned as
a group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.hashtags import fold_case


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """The most recently stored sliding-window totals of every partition."""
    latest = metrics.groupBy("topic_partition").agg(
        F.max_by(F.struct("batch_id", "total_views", "total_likes", "total_comments"), "batch_id").alias("m")
    )
    return latest.select("topic_partition", "m.batch_id", "m.total_views", "m.total_likes", "m.total_comments")


def recent_rows(results: DataFrame, n: int = 10, latest_batch: bool = False) -> DataFrame:
    """The last n stored rows per partition, newest first, numbered ``slot`` 1..n.

    With ``latest_batch`` the rows are those of each partition's newest
    batch instead, in rank order (at most n).
    """
    if latest_batch:
        newest = results.groupBy("topic_partition").agg(F.max("batch_id").alias("batch_id"))
        rows = results.join(newest, ["topic_partition", "batch_id"])
        w = Window.partitionBy("topic_partition").orderBy(F.col("rank").asc())
        return rows.withColumn("slot", F.row_number().over(w).cast("int")).where(F.col("slot") <= n)
    w = Window.partitionBy("topic_partition").orderBy(F.col("batch_id").desc(), F.col("rank").desc())
    return results.withColumn("slot", F.row_number().over(w).cast("int")).where(F.col("slot") <= n)


def recent_results(results: DataFrame, n: int = 10, latest_batch: bool = False) -> DataFrame:
    """The dashboard's video table: the last n stored leaderboard rows."""
    return recent_rows(results, n, latest_batch).select(
        "topic_partition", "slot", "batch_id", "rank", "title", "category", "likes", "views", "comments"
    )


def recent_categories(categories: DataFrame, n: int = 10, latest_batch: bool = False) -> DataFrame:
    """The last n stored category rows, re-sorted by views (then name, null last, then batch)."""
    last = recent_rows(categories, n, latest_batch)
    w = Window.partitionBy("topic_partition").orderBy(
        F.col("total_views").desc(), F.col("category").asc_nulls_last(), F.col("batch_id").desc()
    )
    return last.select(
        "topic_partition", F.row_number().over(w).cast("int").alias("slot"), "batch_id", "category", "total_views"
    )


def recent_hashtag_weights(tags: DataFrame, n: int = 10) -> DataFrame:
    """Word-cloud weights of the last n stored 'top hashtags' rows per partition."""
    last = recent_rows(tags, n).select("topic_partition", fold_case("hashtag").alias("hashtag"))
    counts = last.groupBy("topic_partition", "hashtag").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("topic_partition")
    return counts.withColumn("weight", F.col("occurrences") / F.max("occurrences").over(w)).select(
        "topic_partition", "hashtag", "occurrences", "weight"
    )
