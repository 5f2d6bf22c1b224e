"""Event-time streaming aggregates over the topic: windowed totals and hourly trends.

Both read the topic as a stream, aggregate by the record's own time under a
watermark (records up to ``lateness`` behind the newest one still count;
window state is released once the watermark passes the window's end) and
run in update mode.  Each micro-batch's changed rows are stored in a
partition of their micro-batch id, so a replayed micro-batch rewrites its
own partition; the final value of a key is its row of the latest
micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.hashtags import extract_hashtags, fold_case
from trendlens.operators.hashtags import rank_trending
from trendlens.sources.tables import stream_location
from trendlens.sources.topic import decode_messages, read_topic_stream

LATENESS = "2 hours"


def _decoded_stream(spark: SparkSession, topic_path: str, options: dict[str, str] | None) -> DataFrame:
    source, located = stream_location(spark, topic_path)
    return decode_messages(read_topic_stream(spark, source, "parquet", located | dict(options or {})))


def _run_updates(updates: DataFrame, out: str, checkpoint: str) -> None:
    def sink(df: DataFrame, epoch: int) -> None:
        (df.withColumn("epoch", F.lit(epoch).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(out))

    query = (updates.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_updates(spark: SparkSession, out: str, schema: str, key: Sequence[str]) -> DataFrame:
    """The final row of every key from the stored updates (its latest micro-batch)."""
    stored = spark.read.schema(schema + ", epoch bigint").parquet(out)
    w = Window.partitionBy(*key).orderBy(F.col("epoch").desc())
    return stored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "epoch")


def windowed_totals_updates(records: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Totals in one-hour windows sliding every five minutes, by record time."""
    return (
        records.withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 hour", "5 minutes").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("total_views"),
            F.coalesce(F.sum("likes"), F.lit(0)).cast("bigint").alias("total_likes"),
            F.coalesce(F.sum("comments"), F.lit(0)).cast("bigint").alias("total_comments"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "records", "total_views", "total_likes", "total_comments")
    )


WINDOWED_SCHEMA = ("window_start timestamp, window_end timestamp, records bigint, total_views bigint, "
                   "total_likes bigint, total_comments bigint")


def windowed_totals_stream(spark: SparkSession, topic_path: str, work: str,
                           options: dict[str, str] | None = None, lateness: str = LATENESS) -> DataFrame:
    """Run the windowed totals over the topic as a stream; return the final windows."""
    updates = windowed_totals_updates(_decoded_stream(spark, topic_path, options), lateness)
    _run_updates(updates, f"{work}/updates", f"{work}/checkpoint")
    return latest_updates(spark, f"{work}/updates", WINDOWED_SCHEMA, ["window_start"])


def tag_video_updates(records: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Occurrences per (hour, case-folded description tag, video), by record time."""
    tags = records.withWatermark("ts", lateness).select(
        "ts", "video_id", F.explode(extract_hashtags("description")).alias("raw")
    )
    return (
        tags.groupBy(F.window("ts", "1 hour").alias("w"), fold_case("raw").alias("hashtag"), "video_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "hashtag", "video_id", "n")
    )


def trending_hashtags_stream(spark: SparkSession, topic_path: str, work: str, k: int = 10,
                             options: dict[str, str] | None = None, lateness: str = LATENESS) -> DataFrame:
    """Per hour, the k tags carried by the most distinct videos, from the topic read as a stream.

    The stream keeps one state row per (hour, tag, video), released with
    the watermark; ranking runs on the final counts.
    """
    updates = tag_video_updates(_decoded_stream(spark, topic_path, options), lateness)
    _run_updates(updates, f"{work}/updates", f"{work}/checkpoint")
    final = latest_updates(spark, f"{work}/updates",
                           "window_start timestamp, hashtag string, video_id string, n bigint",
                           ["window_start", "hashtag", "video_id"])
    per_tag = final.groupBy("window_start", "hashtag").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("n").alias("occurrences")
    )
    return rank_trending(per_tag, k)
