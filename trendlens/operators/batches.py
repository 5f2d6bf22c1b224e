"""Count batches: the consumer's fixed batches of 25 messages per topic partition.

Offsets are dense from 0 within a partition, so message ``o`` belongs to
batch ``o div size`` and batch ``b`` is complete exactly when the partition
holds offset ``size * b + size - 1``.  Because offsets are dense, that is
the same as the partition's greatest offset reaching that slot, so the set
of complete batches is described by one row per topic partition; joining
that small table (its size is the number of topic partitions) by broadcast
keeps the records where they are, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.sources.topic import parse_payload

BATCH_SIZE = 25


def batch_of(offset: Column | str, size: int = BATCH_SIZE) -> Column:
    col = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(col / F.lit(size)).cast("bigint")


def with_batch_id(df: DataFrame, size: int = BATCH_SIZE, offset_col: str = "msg_offset") -> DataFrame:
    return df.withColumn("batch_id", batch_of(offset_col, size))


def complete_batch_bounds(messages: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """One row per topic partition: the highest complete batch id (-1 when none)."""
    return messages.groupBy("topic_partition").agg(
        (F.floor((F.max("msg_offset") + F.lit(1)) / F.lit(size)) - F.lit(1)).cast("bigint").alias("last_batch")
    )


def in_complete_batches(records: DataFrame, messages: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Records of complete batches only, each with its ``batch_id``.

    ``messages`` is the raw topic (undecodable messages fill batch slots too).
    """
    bounds = complete_batch_bounds(messages, size)
    return (
        with_batch_id(records, size)
        .join(F.broadcast(bounds), "topic_partition")
        .where(F.col("batch_id") <= F.col("last_batch"))
        .drop("last_batch")
    )


def batch_ends(messages: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """The last message of every complete batch: (topic_partition, batch_id, last_offset, now).

    ``now`` is the whole epoch second of that message's ``sent_at``, decodable
    or not.  Only last slots are read, so this is a filter, not a shuffle.
    """
    return messages.where(F.col("msg_offset") % F.lit(size) == F.lit(size - 1)).select(
        "topic_partition",
        batch_of("msg_offset", size).alias("batch_id"),
        F.col("msg_offset").alias("last_offset"),
        F.unix_seconds("sent_at").alias("now"),
    )


def count_batches(messages: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """One row per complete batch with its offsets, message and record counts and times.

    ``records`` counts the messages that decode; an undecodable message
    fills a slot but is not a record.  An incomplete trailing batch is held
    back.
    """
    parsed = parse_payload(messages.select("topic_partition", "msg_offset", "sent_at", "payload"))
    return (
        with_batch_id(parsed, size)
        .groupBy("topic_partition", "batch_id")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count(F.lit(1)).cast("int").alias("messages"),
            F.count(F.when(F.col("reason").isNull(), F.lit(1))).cast("int").alias("records"),
            F.min("sent_at").alias("first_ts"),
            F.max("sent_at").alias("last_ts"),
        )
        .where(F.col("last_offset") == F.col("batch_id") * F.lit(size) + F.lit(size - 1))
        .select(
            "topic_partition", "batch_id",
            (F.col("batch_id") * F.lit(size)).alias("first_offset"),
            "last_offset", "messages", "records", "first_ts", "last_ts",
        )
    )
