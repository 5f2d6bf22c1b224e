"""A current table of videos: the latest snapshot of each video and how often it was seen.

A video's latest record is the one with the greatest ``(ts, topic_partition,
msg_offset)``.  The per-video summary (latest record, first time, count) is
a commutative, associative merge, so the table built at once equals the
table built by merging batches in any order.  Aggregation is partial on the
map side, so a video fetched in every poll costs one row per task.

Merging is idempotent: the table keeps a ledger of the offsets merged into it,
one row per batch, and a record already in the ledger is skipped.  A batch that
arrives in parts is thus merged part by part.  Each
merge writes a new version of the table (copy-on-write) next to the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ["video_id", "title", "channel", "category", "views", "likes", "comments",
                    "first_seen", "last_seen", "snapshots"]
SNAPSHOT_SCHEMA = (
    "video_id string, title string, channel string, category string, views bigint, likes bigint, "
    "comments bigint, first_seen timestamp, last_seen timestamp, snapshots bigint, "
    "last_key struct<ts:timestamp,topic_partition:int,msg_offset:bigint>"
)
LEDGER_SCHEMA = "topic_partition int, batch_id bigint, offsets array<bigint>"


def _summaries(records: DataFrame) -> DataFrame:
    latest = F.struct("ts", "topic_partition", "msg_offset")
    return records.groupBy("video_id").agg(
        F.max_by(F.struct("title", "channel", "category", "views", "likes", "comments"), latest).alias("s"),
        F.max(latest).alias("last_key"),
        F.min("ts").alias("first_seen"),
        F.count(F.lit(1)).alias("snapshots"),
    ).select(
        "video_id", "s.title", "s.channel", "s.category", "s.views", "s.likes", "s.comments",
        "first_seen", F.col("last_key.ts").alias("last_seen"), "snapshots", "last_key",
    )


def latest_video_snapshots(records: DataFrame) -> DataFrame:
    """The snapshot table of all records at once."""
    return _summaries(records).select(*SNAPSHOT_COLUMNS)


def merge_summaries(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Combine two snapshot tables video by video (the merge is order-free)."""
    both = current.select(*SNAPSHOT_COLUMNS, "last_key").unionByName(incoming.select(*SNAPSHOT_COLUMNS, "last_key"))
    return both.groupBy("video_id").agg(
        F.max_by(F.struct("title", "channel", "category", "views", "likes", "comments"), "last_key").alias("s"),
        F.max("last_key").alias("last_key"),
        F.min("first_seen").alias("first_seen"),
        F.sum("snapshots").alias("snapshots"),
    ).select(
        "video_id", "s.title", "s.channel", "s.category", "s.views", "s.likes", "s.comments",
        "first_seen", F.col("last_key.ts").alias("last_seen"), "snapshots", "last_key",
    )


class SnapshotTable:
    """A versioned snapshot table with a ledger of merged records."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def version(self) -> int:
        """The newest complete version (0 when the table is empty)."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return 0
        done = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "ledger/_SUCCESS")):
                done.append(int(name[2:]))
        return max(done, default=0)

    def _read(self, version: int) -> tuple[DataFrame, DataFrame]:
        if version == 0:
            return (self.spark.createDataFrame([], SNAPSHOT_SCHEMA), self.spark.createDataFrame([], LEDGER_SCHEMA))
        base = f"{self.root}/v={version}"
        return (self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{base}/table"),
                self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{base}/ledger"))

    def read(self) -> DataFrame:
        return self._read(self.version())[0].select(*SNAPSHOT_COLUMNS)

    def merge(self, batch_records: DataFrame) -> int:
        """Merge the records (with ``batch_id``) that were not merged before; returns the version."""
        version = self.version()
        table, ledger = self._read(version)
        keys = ["topic_partition", "batch_id"]
        known = F.coalesce(F.array_contains("offsets", F.col("msg_offset")), F.lit(False))
        fresh = batch_records.join(ledger, keys, "left").where(~known).drop("offsets")
        if fresh.isEmpty():
            return version
        merged = merge_summaries(table, _summaries(fresh))
        base = f"{self.root}/v={version + 1}"
        merged.write.mode("overwrite").parquet(f"{base}/table")
        new = fresh.groupBy(*keys).agg(F.collect_set("msg_offset").alias("offsets"))
        both = ledger.unionByName(new).groupBy(*keys).agg(F.flatten(F.collect_list("offsets")).alias("offsets"))
        both.write.mode("overwrite").parquet(f"{base}/ledger")
        return version + 1
