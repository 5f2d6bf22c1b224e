"""Decoding the video topic as a stream into two tables: records and quarantine.

Offsets are checkpointed.  Both tables of a micro-batch count from the same
moment, and one that is replayed after a failure is stored once, so every
message ends in exactly one table, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.schemas import VIDEO_RECORD
from trendlens.sources.segments import SegmentStore, Table
from trendlens.sources.tables import stream_location
from trendlens.sources.topic import parse_payload, read_topic_stream, record_fields

QUARANTINE = "topic_partition int, msg_offset bigint, ts timestamp, payload string, reason string"
PLACE = ("topic_partition", "msg_offset")


def decoded_store(spark: SparkSession, root: str) -> SegmentStore:
    tables = {"records": Table(VIDEO_RECORD, order=PLACE), "quarantine": Table(QUARANTINE, order=PLACE)}
    return SegmentStore(spark, root, tables, lambda facts: {"epoch": max(f["epoch"] for f in facts)})


def store_decoded(store: SegmentStore, messages: DataFrame, epoch: int) -> None:
    """Decode one micro-batch once and write its records and its undecodable messages."""
    if any(s.facts["epoch"] >= epoch for s in store.segments()):
        return
    fields = record_fields()
    parsed = parse_payload(messages).select(
        *PLACE, F.col("sent_at").alias("ts"), "reason", "payload",
        *[F.when(F.col("reason").isNull(), column).alias(name) for name, column in fields.items()],
    ).persist()
    try:
        store.commit(
            {"records": parsed.where("reason IS NULL"), "quarantine": parsed.where("reason IS NOT NULL")}, facts={"epoch": epoch})
    finally:
        parsed.unpersist()


def decode_topic_stream(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Decode what is new in a folder of topic files; all stored records and quarantined messages.

    Running it again with the same store and checkpoint adds only new messages.
    """
    source, located = stream_location(spark, source)
    store = decoded_store(spark, store_root)
    query = (
        read_topic_stream(spark, source, options=located | (options or {})).writeStream
        .foreachBatch(lambda df, epoch: store_decoded(store, df, epoch))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    both = store.read("records").unionByName(store.read("quarantine"), allowMissingColumns=True)
    return both.select("topic_partition", "msg_offset", "ts", "reason", "payload", *record_fields())
