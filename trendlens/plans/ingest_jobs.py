"""Jobs over the landed API responses: each takes (spark, tables_dir).

``tables_dir`` holds ``video_responses``, ``search_polls``,
``category_responses`` and ``video_catalog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.hashtags import extract_hashtags as extract_hashtags_of
from trendlens.operators import ingest
from trendlens.sources import landed
from trendlens.sources.sinks import encode_messages, write_messages
from trendlens.sources.tables import read_table, table_path
from trendlens.session import new_work_dir
from trendlens.streaming import ingest_stream

PUBLISHED_COLUMNS = [
    "seq", "video_id", "title", "published_at", "channel", "description", "hashtags",
    "category", "views", "likes", "comments",
]


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.distinct_responses(landed.read_video_responses(spark, tables_dir))


def _categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.scan_categories(read_table(spark, tables_dir, "category_responses"))


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.search_hits(read_table(spark, tables_dir, "search_polls"))


def scan_video_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per distinct landed detail response, values as landed text."""
    return landed.scan_video_responses(landed.read_video_responses(spark, tables_dir))


def scan_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category dimension: one name per region and category id."""
    return _categories(spark, tables_dir)


def validate_video_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every distinct response, null when usable or the reason it is not; unusable ones are written whole to a quarantine."""
    quarantine_responses(spark, tables_dir, new_work_dir(spark, "quarantine"))
    return ingest.validate_responses(_responses(spark, tables_dir))


def parse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer counters of every response with statistics (absent 0, malformed null)."""
    return ingest.parse_counts(_responses(spark, tables_dir))


def flatten_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed snapshot records of the valid responses."""
    return ingest.flatten_videos(_responses(spark, tables_dir))


def extract_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag of each response's description, in order."""
    return ingest.response_hashtags(_responses(spark, tables_dir))


def pair_hits_with_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each response paired with the poll hit that asked for it."""
    return ingest.pair_hits_with_details(_hits(spark, tables_dir), _responses(spark, tables_dir))


def hits_without_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video hits of the polls that never got a detail response."""
    responses = landed.read_video_responses(spark, tables_dir).select("poll_id", "requested_id")
    return ingest.hits_without_details(_hits(spark, tables_dir), responses)


def ingest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many polled videos were published, rejected for which reason, or never answered."""
    return ingest.ingest_outcomes(_hits(spark, tables_dir), _responses(spark, tables_dir))


def attach_category_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The US category name of every response with a snippet."""
    return ingest.attach_category_names(_responses(spark, tables_dir), _categories(spark, tables_dir))


def _valid_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = ingest.valid_responses(_responses(spark, tables_dir))
    return ingest.response_hashtags(responses)


def first_seen_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid responses with each tag kept only where it is first seen."""
    return ingest.first_seen_hashtags(_valid_tagged(spark, tables_dir)).select("seq", "video_id", "hashtags")


def bloom_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-seen filtering with a Bloom filter of 10,000 tags at error rate 0.001."""
    return ingest.bloom_first_seen(_valid_tagged(spark, tables_dir)).select("seq", "video_id", "hashtags")


def hashtag_first_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag of the response stream: first seq, video, time, occurrences, videos."""
    responses = ingest.valid_responses(_responses(spark, tables_dir))
    return ingest.hashtag_first_sightings(ingest.response_hashtags(responses, keep=("ingest_ts",)))


def newest_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 150 newest US, English catalog videos, as the ingest search asks for them."""
    return ingest.newest_videos(read_table(spark, tables_dir, "video_catalog"))


def published_rows(spark: SparkSession, tables_dir: str, first_seen: str = "exact") -> DataFrame:
    """The rows the ingest job publishes: valid responses of polled hits, flattened,
    with category names and first-seen hashtags (``first_seen`` is ``exact`` or ``bloom``)."""
    responses = _responses(spark, tables_dir)
    paired = ingest.pair_hits_with_details(_hits(spark, tables_dir), responses).select("seq")
    valid = ingest.valid_responses(responses).join(paired, "seq", "left_semi")
    named = ingest.with_category_names(ingest.with_counts(valid), _categories(spark, tables_dir))
    rows = named.select(
        "seq", "video_id", "title", F.col("published_text").alias("published_at"), "channel",
        F.coalesce("description", F.lit("")).alias("description"),
        "category", "views", "likes", "comments",
    )
    tagged = rows.withColumn("hashtags", extract_hashtags_of("description"))
    kept = ingest.bloom_first_seen(tagged) if first_seen == "bloom" else ingest.first_seen_hashtags(tagged)
    return kept.select(*PUBLISHED_COLUMNS)


def run_ingest(spark: SparkSession, tables_dir: str, root: str, responses: str | None = None, **kwargs) -> ingest_stream.IngestStore:
    """Run the streaming ingest job for polled hits; going on with the same ``root`` adds only what is new."""
    return ingest_stream.run_ingest_stream(
        spark, responses or table_path(tables_dir, "video_responses"), root, _categories(spark, tables_dir), _hits(spark, tables_dir), **kwargs)


def publish_video_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest job run as a stream: published rows with exact first-seen hashtags.

    Its messages are on the job's topic, and rejected responses lie whole,
    with their reason, in its quarantine.
    """
    return run_ingest(spark, tables_dir, new_work_dir(spark, "ingest")).rows().select(*PUBLISHED_COLUMNS)


def publish_video_messages_bloom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest job run as a stream with the Bloom-filter first-seen test."""
    return run_ingest(spark, tables_dir, new_work_dir(spark, "ingest-bloom"), mode="bloom").rows().select(*PUBLISHED_COLUMNS)


def publish_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The responses that the ingest job rejected, whole as they landed, with the reason."""
    return run_ingest(spark, tables_dir, new_work_dir(spark, "ingest-quarantine")).quarantine()


def streaming_first_seen_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid response, read as a stream, with each tag kept only where it is first seen."""
    store = ingest_stream.run_ingest_stream(
        spark, table_path(tables_dir, "video_responses"), new_work_dir(spark, "first-seen"), _categories(spark, tables_dir))
    return store.rows().select("seq", "video_id", "hashtags")


def quarantine_responses(spark: SparkSession, tables_dir: str, target: str) -> None:
    """Write rejected landed responses, whole and with their reason, to ``target``."""
    raw = landed.read_video_responses(spark, tables_dir)
    ingest.rejected_responses(raw, landed.distinct_responses(raw)).write.mode("overwrite").parquet(target)


def encode_video_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published rows written as the topic's JSON messages, one line each: (seq, payload)."""
    encoded = encode_messages(published_rows(spark, tables_dir, "exact"))
    write_messages(encoded, new_work_dir(spark, "messages"))
    return encoded
