"""The ingest job as a Structured Streaming query.

landed detail responses (stream, declared schema) -> flatten and validate ->
pair with the polls' video hits -> category names -> store -> topic.

A hashtag belongs to the response with the lowest ``seq`` that has it, however
late that one lands.  So the job stores, for every tag, its first sighting so
far, and a later response can only lower it.  The minimum is the same in
whatever order and portions responses arrive, and merged segments hold one row
per tag.  The Bloom form keeps the first sighting per bit of the filter
instead, which takes a fixed amount of space: an occurrence passes a
sequential filter exactly if it is the first to set one of its bits.

The topic holds one JSON message per published response, with dense offsets in
the order of ``seq``.  New responses are appended.  Where one lands after
others with a higher ``seq``, the messages from its place on are written again
with a higher ``version``, which counts from then on.

Every micro-batch can be replayed: what it stores counts from the moment its
manifest is written, its messages lie in a folder of its own, and responses
that are already stored are passed over, copies in later files included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from trendlens.functions.hashtags import extract_hashtags
from trendlens.operators import ingest
from trendlens.schemas import CORRECTED_MESSAGES, PUBLISHED_MESSAGE, VIDEO_RESPONSES
from trendlens.sources import landed
from trendlens.sources.segments import Segment, SegmentStore, Table
from trendlens.sources.sinks import payload_of
from trendlens.sources.tables import stream_location

PUBLISHED = StructType([*PUBLISHED_MESSAGE.fields]).add("seq", LongType()).add("sent_at", "timestamp")
QUARANTINE = StructType([*VIDEO_RESPONSES.fields]).add("reason", "string")
TOPIC = StructType([*CORRECTED_MESSAGES.fields]).add("seq", LongType())
FIRST = "seq bigint, pos int, tag string"
# Request numbers per block in which offsets are counted.
BLOCK = 10_000


def first_by(column: str) -> Callable[[DataFrame], DataFrame]:
    """Keeps the first sighting for each value of a column."""
    def reduce(sightings: DataFrame) -> DataFrame:
        first = sightings.groupBy(column).agg(F.min(F.struct("seq", "pos", "tag")).alias("first"))
        return first.select("first.*", *[column] * (column != "tag"))

    return reduce


def newest_facts(facts: list[dict]) -> dict:
    """The last micro-batch and its lowest published ``seq``, the number of published responses, and the ranges of ``seq``."""
    def span(name: str) -> list[int]:
        ranges = [f[name] for f in facts if f[name]]
        return [min(r[0] for r in ranges), max(r[1] for r in ranges)] if ranges else []

    return facts[-1] | {"n": sum(f["n"] for f in facts), "seqs": span("seqs"), "landed": span("landed")}


class IngestStore(SegmentStore):
    """Published responses with all their tags, rejected ones, and first sightings of tags or of a filter's bits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, {
            "published": Table(PUBLISHED, order=("seq",)), "rejected": Table(QUARANTINE, order=("seq",)),
            "sightings": Table(FIRST, reduce=first_by("tag")), "bits": Table(f"{FIRST}, bit bigint", reduce=first_by("bit")),
        }, newest_facts)

    def holding(self, low: int) -> list[Segment]:
        """Segments with published responses from ``low`` on."""
        return [s for s in self.segments() if s.facts["seqs"] and s.facts["seqs"][1] >= low]

    def rows(self, low: int | None = None) -> DataFrame:
        """Published responses (from ``low`` on), each with the tags first seen in it."""
        published = self.read("published", None if low is None else self.holding(low))
        bits = any("bits" in s.tables for s in self.segments())
        first = first_by("bit")(self.read("bits")).drop("bit").distinct() if bits else first_by("tag")(self.read("sightings"))
        if low is not None:
            published, first = published.where(F.col("seq") >= low), first.where(F.col("seq") >= low)
        return ingest.with_kept_tags(first, published)

    def quarantine(self) -> DataFrame:
        """Rejected responses, whole, with the reason."""
        return self.read("rejected")


def judged_responses(responses: DataFrame, categories: DataFrame, hits: DataFrame | None) -> DataFrame:
    """Flat responses with their category names and the ``reason`` for rejection; without ``hits``, any valid one is published."""
    judged = ingest.rejection_reason(landed.flat_responses(responses, keep_items=True))
    if hits is not None:
        asked = hits.select("poll_id", F.col("video_id").alias("requested_id"), F.lit(True).alias("_hit")).distinct()
        judged = judged.join(asked, ["poll_id", "requested_id"], "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("_hit").isNull(), F.lit("no_hit"))))
    return ingest.with_category_names(ingest.with_counts(judged), categories)


def store_responses(store: IngestStore, responses: DataFrame, epoch: int, categories: DataFrame, hits: DataFrame | None = None,
                    bloom: tuple[int, int] | None = None, before_write: Callable[[int, str], None] | None = None) -> None:
    """Store the responses of one micro-batch that are new, and where tags (or bits of the filter) first occur in them."""
    segments = store.segments()
    if segments and epoch <= segments[-1].facts["epoch"]:
        return
    low, high = responses.agg(F.min("seq"), F.max("seq")).first()
    near = [s for s in segments if low is not None and s.facts["landed"] and s.facts["landed"][0] <= high and s.facts["landed"][1] >= low]
    new = responses.dropDuplicates(["seq"])
    if near:
        new = new.join(store.read("published", near).select("seq").unionByName(store.read("rejected", near).select("seq")), "seq", "left_anti")
    judged = judged_responses(new, categories, hits).persist()
    try:
        accepted = judged.where(F.col("reason").isNull()).select(
            "seq", F.col("ingest_ts").alias("sent_at"), "video_id", "title", F.col("published_text").alias("published_at"), "channel",
            F.coalesce("description", F.lit("")).alias("description"), extract_hashtags("description").alias("hashtags"),
            "category", "views", "likes", "comments",
        )
        accepted = store.write("published", accepted, store.next_number())
        count = accepted.agg(F.min("seq"), F.max("seq"), F.count("*")).first()
        first = ingest.first_sightings(accepted)
        if bloom:
            bits = F.explode(F.array_distinct(ingest.bloom_bits(F.col("tag"), *bloom))).alias("bit")
            sightings = {"bits": first_by("bit")(first.select("seq", "pos", "tag", bits))}
        else:
            sightings = {"sightings": first}
        store.commit(
            {"rejected": judged.where(F.col("reason").isNotNull())} | sightings, written=["published"],
            facts={
                "epoch": epoch, "landed": [] if low is None else [low, high],
                "low": count[0], "n": count[2], "seqs": [*count[:2]] if count[2] else [],
            },
            before_write=None if before_write is None else lambda table: before_write(epoch, table),
        )
    finally:
        judged.unpersist()


def publish(store: IngestStore, topic: str, epoch: int) -> None:
    """Bring the topic into line with the store after a micro-batch: write its messages from the first changed one on."""
    low = store.segments()[-1].facts["low"]
    if low is None:
        return
    rows = store.rows(low).withColumn("block", F.floor(F.col("seq") / BLOCK))
    below = [s for s in store.segments() if s.facts["seqs"] and s.facts["seqs"][1] < low]
    across = [s for s in store.holding(low) if s.facts["seqs"][0] < low]
    before = sum(s.facts["n"] for s in below) + (store.read("published", across).where(F.col("seq") < low).count() if across else 0)
    # A block's first offset is the number of responses before it; there is one row per block.
    sizes = store.read("published", store.holding(low)).where(F.col("seq") >= low).groupBy(F.floor(F.col("seq") / BLOCK).alias("block")).count()
    starts = sizes.select("block", (F.sum("count").over(Window.orderBy("block")) - F.col("count") + before).alias("start"))
    place = F.row_number().over(Window.partitionBy("block").orderBy("seq")) - 1
    rows.join(F.broadcast(starts), "block").select(
        F.lit(0).alias("topic_partition"), (F.col("start") + place).alias("msg_offset"), "sent_at", payload_of(rows).alias("payload"), "seq",
    ).write.mode("overwrite").parquet(f"{topic}/version={epoch}")


def read_published_topic(spark: SparkSession, topic: str) -> DataFrame:
    """The messages now on a published topic, each with the ``seq`` of its response.

    A version replaces everything from its first offset on, so one row per
    version decides which messages count.
    """
    messages = spark.read.schema(TOPIC).parquet(topic)
    starts = messages.groupBy("version").agg(F.min("msg_offset").alias("start"))
    later = Window.orderBy(F.col("version").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ends = starts.select("version", F.min("start").over(later).alias("end"))
    return messages.join(F.broadcast(ends), "version").where("end IS NULL OR msg_offset < end").drop("end")


def start_ingest_stream(spark: SparkSession, responses: str, root: str, categories: DataFrame, hits: DataFrame | None = None,
                        mode: str = "exact", capacity: int = 10_000, error_rate: float = 0.001, max_files_per_trigger: int | None = None,
                        before_write: Callable[[int, str], None] | None = None) -> StreamingQuery:
    """Start the ingest job over a folder of landed responses, or go on where it stopped.

    ``root`` holds everything that has to outlast a stop: the checkpoint, the
    ``store`` and the ``topic``.  ``mode`` is ``exact``, or ``bloom`` for a
    filter made for ``capacity`` tags at ``error_rate``.  ``before_write`` is
    called as ``before_write(epoch, table)`` before each table is written.
    """
    source, options = stream_location(spark, responses)
    if max_files_per_trigger is not None:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    store = IngestStore(spark, f"{root}/store")
    bloom = ingest.bloom_parameters(capacity, error_rate) if mode == "bloom" else None

    def sink(new: DataFrame, epoch: int) -> None:
        store_responses(store, new, epoch, categories, hits, bloom, before_write)
        if before_write is not None:
            before_write(epoch, "topic")
        publish(store, f"{root}/topic", epoch)

    # No watermark: a response counts however late it lands.
    stream = spark.readStream.schema(VIDEO_RESPONSES).options(**options).parquet(source)
    return stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()


def run_ingest_stream(spark: SparkSession, responses: str, root: str, categories: DataFrame, hits: DataFrame | None = None, **kwargs) -> IngestStore:
    """Run the ingest job over everything that has landed and return its store."""
    query = start_ingest_stream(spark, responses, root, categories, hits, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return IngestStore(spark, f"{root}/store")
