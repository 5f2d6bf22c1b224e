"""The consumer job as a Structured Streaming query.

Every micro-batch is decoded once and added to the log in the job's store.
The batches of 25 that it completes are then computed from that log with the
same operators that work on the whole topic, and stored.  The store's
manifest says which offsets and which hours on the clock each part of the log
holds, so only the parts that a batch or its trailing hour needs are read,
however old the log is.

Messages may arrive in any order and offsets may start anywhere or have gaps.
When a message comes late, the batches from its own one on are computed again
and replace what was stored, so the stored tables always equal the operators'
results over all messages so far.

A micro-batch counts once its manifest is written.  One that fails before is
replayed with the same input and writes its files again; one that is replayed
afterwards is passed over.  A store belongs to one checkpoint: start both anew
or keep both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlens.operators import rankings
from trendlens.operators.batches import BATCH_SIZE, batch_ends, with_batch_id
from trendlens.operators.windows import HOUR, METRICS, category_sliding_totals, sliding_totals
from trendlens.sources.results import ResultStore, merged_facts
from trendlens.sources.tables import stream_location
from trendlens.sources.topic import parse_payload, read_topic_stream, record_fields

RECORD_FIELDS = ["video_id", "title", "category", "likes", "views", "comments", "hashtags"]


def decoded(messages: DataFrame) -> DataFrame:
    """Every message with the record fields the results use, or its payload and the reason it has none."""
    fields = record_fields()
    ok = F.col("reason").isNull()
    version = F.col("version") if "version" in messages.columns else F.lit(0)
    return parse_payload(messages).select(
        "topic_partition", "msg_offset", "sent_at", version.cast("bigint").alias("version"), "reason",
        F.when(~ok, F.col("payload")).alias("payload"), *[F.when(ok, fields[name]).alias(name) for name in RECORD_FIELDS],
    )


def corrections(new: DataFrame, known: dict) -> list[list[int]]:
    """(partition, version, first offset) where a version writes offsets again that were there before it."""
    last = {p: end for p, _, end in known["offsets"]}
    found = []
    versions = new.groupBy("topic_partition", "version").agg(F.min("msg_offset"), F.max("msg_offset")).collect()
    for partition, version, first, end in sorted(map(tuple, versions)):
        if first <= last.get(partition, -1):
            found.append([partition, version, first])
        last[partition] = max(end, last.get(partition, -1))
    return found


def current_messages(log: DataFrame, corrected: list[list[int]], by: tuple[str, ...]) -> DataFrame:
    """Messages that no later version replaces, each once: a version replaces all offsets from its first one on."""
    later = log.sparkSession.createDataFrame(corrected, "_partition int, _version bigint, _first bigint")
    replaced = (F.col("topic_partition") == F.col("_partition")) & (F.col("version") < F.col("_version")) & (F.col("msg_offset") >= F.col("_first"))
    return log.join(F.broadcast(later), replaced, "left_anti").dropDuplicates([*by, "msg_offset"])


def hour_of(seconds: F.Column, length: int) -> F.Column:
    return F.floor(seconds / F.lit(length))


def held(new: DataFrame, epoch: int, seconds: int) -> dict:
    """The offsets and hours of one micro-batch: one row for each topic partition comes to the driver."""
    hour = hour_of(F.unix_seconds("sent_at"), seconds)
    rows = new.groupBy("topic_partition").agg(F.min("msg_offset"), F.max("msg_offset"), F.min(hour), F.max(hour)).collect()
    hours = [h for r in rows for h in (r[3], r[4]) if h is not None]
    return {"epoch": epoch, "offsets": [[*r[:3]] for r in rows], "hours": [min(hours), max(hours)] if hours else []}


def batches_to_store(known: dict, new: dict, size: int) -> list[tuple[int, int, int]]:
    """(partition, first, last) complete batch whose results a micro-batch makes or changes."""
    last_known = {p: last for p, _, last in known["offsets"]}
    spans = []
    for partition, first, last in new["offsets"]:
        before = last_known.get(partition)
        start = first // size if before is None else min(first, before + 1) // size
        end = (max(last, last if before is None else before) + 1) // size - 1
        if start <= end:
            spans.append((partition, start, end))
    return spans


def store_batches(store: ResultStore, messages: DataFrame, epoch: int, size: int = BATCH_SIZE, seconds: int = HOUR,
                  by_category: bool = False, before_write: Callable[[int, str], None] | None = None) -> None:
    """Log one micro-batch of topic messages and store the results of the batches it completes or changes.

    A publisher that corrects its topic writes it again from some offset on,
    with a higher ``version``, which then counts.  ``by_category`` also stores the trailing
    totals of every category.
    """
    segments = store.segments()
    known = merged_facts([s.facts for s in segments])
    if epoch <= known["epoch"]:
        return
    corrected = "version" in messages.columns
    new = store.write("messages", decoded(messages), store.next_number())
    facts = held(new, epoch, seconds)
    spans = batches_to_store(known, facts, size)
    if corrected:
        facts["corrections"] = corrections(new, known)
        replaced = known["corrections"] + facts["corrections"]

    def logged(wanted: Callable[[dict], bool]) -> DataFrame:
        return store.read("messages", [s for s in segments if "messages" in s.tables and wanted(s.facts)]).unionByName(new)

    starts = {p: first * size for p, first, _ in spans}
    log = with_batch_id(logged(lambda f: any(last >= starts.get(p, last + 1) for p, _, last in f["offsets"])), size)
    spanned = store.spark.createDataFrame(spans, "topic_partition int, first_batch bigint, last_batch bigint")
    log = log.where(F.col("msg_offset") >= min(starts.values(), default=0)).join(F.broadcast(spanned), "topic_partition")
    changed = log.where(F.col("batch_id").between(F.col("first_batch"), F.col("last_batch"))).drop("first_batch", "last_batch")
    changed = changed.repartition("topic_partition", "batch_id")
    changed = (current_messages(changed, replaced, rankings.BATCH_SCOPE) if corrected else changed).persist()
    try:
        records = changed.where(F.col("reason").isNull())
        # One row per hour on the clock, so this stays small.
        hour = hour_of(F.col("now"), seconds)
        hours = [r.hour for r in batch_ends(changed, size).select(F.explode(F.array(hour, hour - 1)).alias("hour")).distinct().collect()]
        results = {
            "top_videos_by_likes": rankings.top_videos_by_likes(records),
            "top_videos_by_views": rankings.top_videos_by_views(records),
            "top_categories": rankings.top_categories(records),
            "top_hashtags": rankings.first_hashtags(records),
        }
        first, last = min(hours, default=0), max(hours, default=-1)
        recent = logged(lambda f: bool(f["hours"]) and f["hours"][0] <= last and f["hours"][1] >= first)
        sent = F.col("sent_at")
        recent = recent.where((sent >= F.timestamp_seconds(F.lit(first * seconds))) & (sent < F.timestamp_seconds(F.lit((last + 1) * seconds))))
        recent = current_messages(recent, replaced, ("topic_partition",)) if corrected else recent
        counters = recent.where(F.col("reason").isNull() & hour_of(F.unix_seconds("sent_at"), seconds).isin(hours)).select(
            "topic_partition", "msg_offset", F.col("sent_at").alias("ts"), "category", *METRICS)
        results["sliding_window_metrics"] = sliding_totals(counters, changed, seconds, size)
        if by_category:
            results["category_windows"] = category_sliding_totals(counters, changed, seconds, size)
        store.commit(
            results, written=["messages"], ranges=spans, facts=facts,
            before_write=None if before_write is None else lambda table: before_write(epoch, table),
        )
    finally:
        changed.unpersist()


def logged_topic(store: ResultStore) -> tuple[DataFrame, DataFrame]:
    """(records, messages) that the stream has logged so far, for operators that work on the whole topic."""
    messages = store.read("messages")
    return messages.where(F.col("reason").isNull()).withColumn("ts", F.col("sent_at")), messages


def start_trend_stream(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                       fmt: str = "parquet", options: dict[str, str] | None = None,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       size: int = BATCH_SIZE, window: int = HOUR, by_category: bool = False, corrected: bool = False,
                       before_write: Callable[[int, str], None] | None = None) -> StreamingQuery:
    """Start the consumer job; returns the running query.

    ``source`` is a folder of landed topic files (``fmt='parquet'``) or, with
    ``fmt='kafka'``, ignored in favour of ``options``.  ``corrected`` says that
    the folder's publisher can write an offset again with a higher ``version``.
    ``before_write`` is called as ``before_write(epoch, table)`` before each
    result is stored.
    """
    opts = dict(options or {})
    if fmt != "kafka":
        source, located = stream_location(spark, source)
        opts = located | opts
    if max_files_per_trigger is not None:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    store = ResultStore(spark, store_root)

    def sink(df: DataFrame, epoch: int) -> None:
        store_batches(store, df, epoch, size, window, by_category, before_write)

    messages = read_topic_stream(spark, source, fmt, opts, corrected)
    writer = messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_trend_stream(spark: SparkSession, source: str, store_root: str, checkpoint: str, **kwargs) -> ResultStore:
    """Run the consumer job over everything available now and return its store."""
    query = start_trend_stream(spark, source, store_root, checkpoint, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return ResultStore(spark, store_root)
