"""The consumer job's store: its log of messages and its results by batch.

Every result row belongs to a batch (topic_partition, batch_id).  Storing a
batch again replaces its rows, so replaying one is idempotent.  A result that
was never written reads as an empty table with the declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.schemas import RESULT_SCHEMAS
from trendlens.sources.segments import SegmentStore, Table

BATCH = ("topic_partition", "batch_id")

# Decoded messages: the record's fields, or the payload and the reason why there is no record.
MESSAGES = (
    "topic_partition int, msg_offset bigint, sent_at timestamp, version bigint, reason string, payload string, video_id string, "
    "title string, category string, likes bigint, views bigint, comments bigint, hashtags array<string>"
)
CATEGORY_WINDOWS = (
    "topic_partition int, batch_id bigint, category string, total_views bigint, total_likes bigint, total_comments bigint"
)


def merged_facts(facts: list[dict]) -> dict:
    """What several segments hold: the last micro-batch, offsets by partition, hours on the clock, and where a publisher corrected its topic."""
    offsets: dict[int, list[int]] = {}
    for partition, first, last in (o for f in facts for o in f.get("offsets", [])):
        known = offsets.setdefault(partition, [first, last])
        offsets[partition] = [min(known[0], first), max(known[1], last)]
    hours = [h for f in facts for h in f.get("hours", [])]
    return {
        "epoch": max((f["epoch"] for f in facts if "epoch" in f), default=-1),
        "offsets": [[p, *o] for p, o in offsets.items()],
        "hours": [min(hours), max(hours)] if hours else [],
        "corrections": lasting([c for f in facts for c in f.get("corrections", [])]),
    }


def lasting(corrections: list[list[int]]) -> list[list[int]]:
    """(partition, version, first offset) of corrections that no later one covers."""
    return [c for c in corrections if not any(o[0] == c[0] and o[1] > c[1] and o[2] <= c[2] for o in corrections)]


class ResultStore(SegmentStore):
    """The consumer job's messages and results under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        results = {name: Table(schema, BATCH, BATCH) for name, schema in RESULT_SCHEMAS.items()}
        log = {"messages": Table(MESSAGES, order=("topic_partition", "msg_offset"))}
        super().__init__(spark, root, results | {"category_windows": Table(CATEGORY_WINDOWS, BATCH, BATCH)} | log, merged_facts)

    def store_again(self, name: str, rows: DataFrame) -> None:
        """Store the rows of whole batches outside the stream, replacing what these batches had."""
        batches = rows.select(*BATCH).distinct()
        run = F.col("batch_id") - F.row_number().over(Window.partitionBy("topic_partition").orderBy("batch_id"))
        runs = batches.withColumn("run", run).groupBy("topic_partition", "run").agg(F.min("batch_id"), F.max("batch_id")).drop("run")
        self.commit({name: rows}, ranges=[tuple(r) for r in runs.collect()])

    def newest(self, name: str, rows: int) -> DataFrame:
        """Stored rows that hold at least the last ``rows`` of every partition, from as few of the newest batches as that takes."""
        last = self.last_batches()
        batches = rows
        while True:
            since = {p: end - batches + 1 for p, end in last.items()}
            needed = [s for s in self.segments() if any(b >= since[p] for p, _, b in s.ranges)]
            bounds = self.spark.createDataFrame(list(since.items()), "topic_partition int, since bigint")
            found = self.read(name, needed).where(F.col("batch_id") >= min(since.values(), default=0))
            found = found.join(F.broadcast(bounds), "topic_partition").where("batch_id >= since").drop("since")
            short = {p for p, first in since.items() if first > 0} - {
                r.topic_partition for r in found.groupBy("topic_partition").count().where(F.col("count") >= rows).collect()
            }
            if not short:
                return found
            batches *= 8

    def read_quarantine(self) -> DataFrame:
        """Messages without a record, with the reason."""
        return self.read("messages").where(F.col("reason").isNotNull()).select(
            "topic_partition", "msg_offset", F.col("sent_at").alias("ts"), "payload", "reason"
        )
