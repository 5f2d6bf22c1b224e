"""Jobs built on the streaming consumer and its result store: each takes (spark, tables_dir).

The consumer job reads the topic as a stream until everything available
has been processed, storing its five per-batch results under a fresh
folder of the session's checkpoint root.  The dashboard jobs read those
stored tables.  Within one process the store of an unchanged topic is
reused, so the dashboard reads do not re-run the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import batches, serve
from trendlens.operators.batches import BATCH_SIZE
from trendlens.operators.snapshots import SnapshotTable
from trendlens.schemas import RESULT_NAMES
from trendlens.session import new_work_dir
from trendlens.sources import topic
from trendlens.sources.results import ResultStore
from trendlens.sources.tables import table_path
from trendlens.plans.ingest_jobs import run_ingest
from trendlens.streaming import decode_stream, event_time
from trendlens.streaming.ingest_stream import read_published_topic
from trendlens.streaming.trend_stream import run_trend_stream as run_consumer

_stores: dict[tuple[str, str], str] = {}


def _topic_version(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(jpath)
    return f"{summary.getLength()}:{summary.getFileCount()}:{fs.getFileStatus(jpath).getModificationTime()}"


def consumer_store(spark: SparkSession, tables_dir: str, reuse: bool = True) -> ResultStore:
    """The result store of the consumer job run over the topic of ``tables_dir``."""
    path = table_path(tables_dir, "topic_messages")
    key = (path, _topic_version(spark, path))
    if reuse and key in _stores:
        store = ResultStore(spark, _stores[key])
        if store.segments():  # a store whose folder is gone is built again
            return store
    work = new_work_dir(spark, "trend-stream")
    store = run_consumer(spark, path, f"{work}/store", f"{work}/checkpoint")
    _stores[key] = store.root
    return store


def run_trend_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the consumer job as a stream; the stored sliding-window metrics."""
    return consumer_store(spark, tables_dir, reuse=False).read("sliding_window_metrics")


def stored_counts(store: ResultStore, complete: DataFrame) -> DataFrame:
    """Rows stored per result and complete batch (0 when a result stored nothing)."""
    counts = None
    for name in RESULT_NAMES:
        c = store.read(name).groupBy("topic_partition", "batch_id").agg(
            F.count(F.lit(1)).alias("stored_rows")
        ).withColumn("result_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    names = complete.select(
        "topic_partition", "batch_id", F.explode(F.array(*[F.lit(n) for n in RESULT_NAMES])).alias("result_name")
    )
    return names.join(counts, ["result_name", "topic_partition", "batch_id"], "left").select(
        "result_name", "topic_partition", "batch_id",
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows"),
    )


def store_batch_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the consumer job stored for every result and complete batch."""
    store = consumer_store(spark, tables_dir)
    complete = batches.count_batches(topic.read_topic(spark, tables_dir)).select("topic_partition", "batch_id")
    return stored_counts(store, complete)


def compact_trend_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the consumer's store into few files; per result, its batches, rows and the files that now hold them."""
    store = consumer_store(spark, tables_dir)
    store.merge()
    out = None
    for name in RESULT_NAMES:
        rows = store.read(name).select("topic_partition", "batch_id", F.input_file_name().alias("file"))
        held = rows.agg(
            F.lit(name).alias("result_name"), F.count_distinct("topic_partition", "batch_id").alias("batches"),
            F.count("*").alias("stored_rows"), F.count_distinct("file").alias("files"),
        )
        out = held if out is None else out.unionByName(held)
    return out


def category_sliding_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour trailing totals of every category after every batch, as the consumer job stores them."""
    work = new_work_dir(spark, "category-windows")
    path = table_path(tables_dir, "topic_messages")
    return run_consumer(spark, path, f"{work}/store", f"{work}/checkpoint", by_category=True).read("category_windows")


def trends_of_published(spark: SparkSession, tables_dir: str, root: str, responses: str | None = None) -> DataFrame:
    """Publish what has landed, consume the topic in batches of 25 and report each batch.

    ``root`` keeps both jobs' checkpoints, stores and the topic.  A later run
    with more responses publishes only those and stores the batches they
    change again; a run without new ones changes nothing.
    """
    run_ingest(spark, tables_dir, f"{root}/ingest", responses)
    topic_dir = f"{root}/ingest/topic"
    store = run_consumer(spark, topic_dir, f"{root}/trends/store", f"{root}/trends/checkpoint", corrected=True)

    def leader(name: str, column: str) -> DataFrame:
        return store.read(name).where(F.col("rank") == 1).select("batch_id", F.col(column).alias(f"top_{column}"))

    tags = store.read("top_hashtags").groupBy("batch_id").agg(F.sort_array(F.collect_list(F.struct("rank", "hashtag"))).alias("tags"))
    ends = read_published_topic(spark, topic_dir).where(F.col("msg_offset") % BATCH_SIZE == BATCH_SIZE - 1)
    return (
        store.read("sliding_window_metrics")
        .join(ends.select(F.floor(F.col("msg_offset") / BATCH_SIZE).alias("batch_id"), F.col("seq").alias("last_seq")), "batch_id")
        .join(leader("top_categories", "category"), "batch_id", "left")
        .join(leader("top_videos_by_likes", "title"), "batch_id", "left")
        .join(tags, "batch_id", "left")
        .select("batch_id", "last_seq", "total_views", "total_likes", "total_comments", "top_category", "top_title",
                F.coalesce(F.col("tags.hashtag"), F.array().cast("array<string>")).alias("hashtags"))
    )


def trends_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole service: landed responses published to a topic, consumed again, and each batch's trends."""
    return trends_of_published(spark, tables_dir, new_work_dir(spark, "trend-service"))


def latest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored sliding-window totals per partition (the metric tiles)."""
    return serve.latest_metrics(consumer_store(spark, tables_dir).newest("sliding_window_metrics", 1))


def recent_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last ten stored likes-leaderboard rows per partition (the video table)."""
    return serve.recent_results(consumer_store(spark, tables_dir).newest("top_videos_by_likes", 10))


def recent_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last ten stored category rows per partition, re-sorted by views."""
    return serve.recent_categories(consumer_store(spark, tables_dir).newest("top_categories", 10))


def recent_hashtag_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-cloud weights of the last ten stored 'top hashtags' rows per partition."""
    return serve.recent_hashtag_weights(consumer_store(spark, tables_dir).newest("top_hashtags", 10))


def windowed_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time totals in sliding one-hour windows, from the topic read as a stream."""
    work = new_work_dir(spark, "windowed-totals")
    return event_time.windowed_totals_stream(spark, table_path(tables_dir, "topic_messages"), work)


def trending_hashtags_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly top-ten tags by distinct videos, from the topic read as a stream."""
    work = new_work_dir(spark, "trending-hashtags")
    return event_time.trending_hashtags_stream(spark, table_path(tables_dir, "topic_messages"), work)


def latest_video_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current snapshot of every video, merged into a keyed snapshot table.

    All records (with their batch ids, complete or not) are merged into a
    fresh table; merging them batch by batch gives the same table.
    """
    messages = topic.read_topic(spark, tables_dir)
    records = batches.with_batch_id(topic.decode_messages(messages))
    table = SnapshotTable(spark, new_work_dir(spark, "video-snapshots"))
    table.merge(records)
    return table.read()


def decode_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the topic, read as a stream: a typed record, or its payload and why it has none."""
    work = new_work_dir(spark, "decoded-topic")
    return decode_stream.decode_topic_stream(
        spark, table_path(tables_dir, "topic_messages"), f"{work}/store", f"{work}/checkpoint")
