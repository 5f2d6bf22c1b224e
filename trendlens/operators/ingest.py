"""The ingest job's operators: validate, flatten, pair with hits, name categories,
extract hashtags and keep only first sightings.

Inputs are the flat, de-duplicated responses of
``trendlens.sources.landed.distinct_responses`` (one row per ``seq``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.counts import count_is_malformed, parse_count
from trendlens.functions.hashtags import extract_hashtags
from trendlens.functions.timestamps import parse_iso_utc

def rejection_reason(responses: DataFrame) -> DataFrame:
    """Add ``reason``: null for a usable response, else the first failing check.

    Checks in order: no items, no snippet, no statistics, a missing id,
    title, publishedAt or channelTitle, a malformed count.  Absent counts,
    an empty description and a null categoryId are fine.
    """
    missing = (
        F.col("video_id").isNull() | F.col("title").isNull()
        | F.col("published_text").isNull() | F.col("channel").isNull()
    )
    bad_count = (
        count_is_malformed("view_count") | count_is_malformed("like_count") | count_is_malformed("comment_count")
    )
    reason = (
        F.when(~F.col("has_item"), F.lit("no_items"))
        .when(~F.col("has_snippet"), F.lit("no_snippet"))
        .when(~F.col("has_statistics"), F.lit("no_statistics"))
        .when(missing, F.lit("missing_field"))
        .when(bad_count, F.lit("bad_count"))
    )
    return responses.withColumn("reason", reason)


def validate_responses(responses: DataFrame) -> DataFrame:
    """(seq, reason) for every response."""
    return rejection_reason(responses).select("seq", "reason")


def valid_responses(responses: DataFrame) -> DataFrame:
    return rejection_reason(responses).where(F.col("reason").isNull()).drop("reason")


def rejected_responses(raw: DataFrame, responses: DataFrame) -> DataFrame:
    """Rejected landed rows, whole (as landed) and with their reason, one per ``seq``."""
    reasons = rejection_reason(responses).where(F.col("reason").isNotNull()).select("seq", "reason")
    return raw.dropDuplicates(["seq"]).join(reasons, "seq")


def with_counts(responses: DataFrame) -> DataFrame:
    return responses.withColumns({
        "views": parse_count("view_count"),
        "likes": parse_count("like_count"),
        "comments": parse_count("comment_count"),
    })


def parse_counts(responses: DataFrame) -> DataFrame:
    """(seq, views, likes, comments) for responses whose first item has statistics.

    Absent counts give 0 and malformed ones null.
    """
    return with_counts(responses.where(F.col("has_statistics"))).select("seq", "views", "likes", "comments")


def flatten_videos(responses: DataFrame) -> DataFrame:
    """Typed video snapshot records from the valid responses, with the defaults:
    a null description or category id becomes ''; publishedAt becomes a UTC
    timestamp (null when it does not parse)."""
    valid = with_counts(valid_responses(responses))
    return valid.select(
        "seq", "poll_id", "ingest_ts", "video_id", "title",
        parse_iso_utc("published_text").alias("published_at"),
        "channel_id", "channel",
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("category_id", F.lit("")).alias("category_id"),
        "views", "likes", "comments",
    )


def response_hashtags(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(seq, video_id, *keep, hashtags) for responses with a snippet: every tag
    of the description, in order, case and repeats kept."""
    return responses.where(F.col("has_snippet")).select(
        "seq", "video_id", *keep, extract_hashtags("description").alias("hashtags")
    )


def pair_hits_with_details(hits: DataFrame, responses: DataFrame) -> DataFrame:
    """Responses whose (poll_id, requested_id) is a video hit of that poll.

    ``hit_position`` is the first listing of the video in the poll.  Hits
    are first reduced to one row per (poll, video), so a response pairs at
    most once and the join is many-to-one.
    """
    first_hit = hits.groupBy("poll_id", "video_id").agg(
        F.min("hit_position").alias("hit_position"), F.first("polled_at").alias("polled_at")
    )
    return responses.select("seq", "poll_id", F.col("requested_id").alias("video_id")).join(
        first_hit, ["poll_id", "video_id"]
    ).select("seq", "poll_id", "video_id", "hit_position", "polled_at")


def hits_without_details(hits: DataFrame, responses: DataFrame) -> DataFrame:
    """Video hits for which no response landed (anti-join on poll and video)."""
    fetched = responses.select("poll_id", F.col("requested_id").alias("video_id"))
    return hits.join(fetched, ["poll_id", "video_id"], "left_anti").select(
        "poll_id", "hit_position", "video_id", "polled_at"
    )


def ingest_outcomes(hits: DataFrame, responses: DataFrame) -> DataFrame:
    """Per UTC day of the poll: what became of its video hits, as counts and shares.

    A hit is ``published`` when any of its responses is usable, else it has
    the reason of its last response, or ``no_response``.  Only one small row
    per response meets the hits.
    """
    reasons = rejection_reason(responses).groupBy("poll_id", F.col("requested_id").alias("video_id")).agg(
        F.max(F.col("reason").isNull()).alias("usable"), F.max_by("reason", "seq").alias("reason"))
    asked = hits.select("poll_id", "video_id", F.date_from_unix_date(F.floor(F.unix_seconds("polled_at") / 86_400).cast("int")).alias("day"))
    outcome = F.when(F.col("usable"), "published").otherwise(F.coalesce("reason", F.lit("no_response")))
    counts = asked.dropDuplicates(["poll_id", "video_id"]).join(reasons, ["poll_id", "video_id"], "left").groupBy(
        "day", outcome.alias("outcome")).agg(F.count("*").alias("hits"))
    return counts.withColumn("share", F.col("hits") / F.sum("hits").over(Window.partitionBy("day")))


def with_category_names(responses: DataFrame, categories: DataFrame, region: str = "US") -> DataFrame:
    """Add ``category``: the region's name for the exact id, 'Unknown' when the id
    is null or unlisted, null when the listed title is null.

    The category list is a small dimension (one API list per region), which
    Spark broadcasts while it is below its threshold.
    """
    names = categories.where(F.col("region") == region).select(
        "category_id", F.col("category").alias("_name"), F.lit(True).alias("_listed")
    )
    joined = responses.join(names, "category_id", "left")
    return joined.withColumn(
        "category", F.when(F.col("_listed"), F.col("_name")).otherwise(F.lit("Unknown"))
    ).drop("_name", "_listed")


def attach_category_names(responses: DataFrame, categories: DataFrame, region: str = "US") -> DataFrame:
    """(seq, category_id, category) for responses with a snippet."""
    named = with_category_names(responses.where(F.col("has_snippet")), categories, region)
    return named.select("seq", "category_id", "category")


def _occurrences(tagged: DataFrame) -> DataFrame:
    return tagged.select("seq", F.posexplode("hashtags").alias("pos", "tag"))


def first_sightings(tagged: DataFrame) -> DataFrame:
    """(tag, seq, pos) of the first occurrence of every tag, in seq then position order.

    Only one row per distinct tag leaves each task (a partial min), so a
    tag written in a third of all descriptions costs no more than a rare one.
    """
    return _occurrences(tagged).groupBy("tag").agg(
        F.min(F.struct("seq", "pos")).alias("first")
    ).select("tag", F.col("first.seq").alias("seq"), F.col("first.pos").alias("pos"))


def with_kept_tags(kept: DataFrame, tagged: DataFrame) -> DataFrame:
    """Rebuild each row's tag list from the kept (seq, pos, tag) occurrences."""
    lists = kept.groupBy("seq").agg(
        F.sort_array(F.collect_list(F.struct("pos", "tag"))).alias("_kept")
    )
    return tagged.drop("hashtags").join(lists, "seq", "left").withColumn(
        "hashtags",
        F.coalesce(F.transform("_kept", lambda e: e.getField("tag")), F.array().cast("array<string>")),
    ).drop("_kept")


def first_seen_hashtags(tagged: DataFrame) -> DataFrame:
    """Keep each tag only at its first occurrence over all rows (seq, then position).

    Tags compare as exact strings.  Every row is kept, possibly with [];
    the result does not depend on partitioning.
    """
    return with_kept_tags(first_sightings(tagged), tagged)


def bloom_parameters(capacity: int = 10_000, error_rate: float = 0.001) -> tuple[int, int]:
    """(bits, hashes) of a Bloom filter for ``capacity`` items at ``error_rate``."""
    bits = math.ceil(-capacity * math.log(error_rate) / (math.log(2) ** 2))
    hashes = max(1, round(bits / capacity * math.log(2)))
    return bits, hashes


def bloom_bits(tag, bits: int, hashes: int):
    """The filter positions of a tag: the first 8 hex digits of md5('i:tag') modulo the size."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(hashes - 1)),
        lambda i: F.pmod(
            F.conv(F.substring(F.md5(F.concat(i.cast("string"), F.lit(":"), tag)), 1, 8), 16, 10).cast("bigint"),
            F.lit(bits),
        ),
    )


def bloom_first_seen(tagged: DataFrame, capacity: int = 10_000, error_rate: float = 0.001) -> DataFrame:
    """The first-seen filter as a Bloom filter that is never reset.

    Filled in seq then position order, a sequential filter passes an
    occurrence exactly when it is the earliest occurrence to touch at least
    one of its bits (a suppressed occurrence's bits are all set already, so
    adding it changes nothing).  Repeats of a tag are never earliest, so
    only first sightings are hashed; the earliest sighting per bit is a
    partial min over at most ``bits`` keys.  The result is a subsequence of
    ``first_seen_hashtags``: a new tag may be suppressed by a false positive.
    """
    bits, hashes = bloom_parameters(capacity, error_rate)
    firsts = first_sightings(tagged)
    per_bit = firsts.select(
        "tag", "seq", "pos", F.explode(F.array_distinct(bloom_bits(F.col("tag"), bits, hashes))).alias("bit")
    )
    earliest = per_bit.groupBy("bit").agg(F.min(F.struct("seq", "pos", "tag")).alias("e"))
    kept = earliest.select("e.seq", "e.pos", "e.tag").distinct()
    return with_kept_tags(kept, tagged)


def hashtag_first_sightings(tagged: DataFrame) -> DataFrame:
    """Per distinct tag: first seq, its video and landing time, occurrences and videos."""
    occ = tagged.select("seq", "video_id", "ingest_ts", F.posexplode("hashtags").alias("pos", "tag"))
    per_video = occ.groupBy("tag", "video_id").agg(
        F.min(F.struct("seq", "pos", "ingest_ts")).alias("first"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_video.groupBy("tag").agg(
        F.min(F.struct(F.col("first.seq").alias("seq"), F.col("first.pos").alias("pos"),
                       F.col("video_id"), F.col("first.ingest_ts").alias("ingest_ts"))).alias("f"),
        F.sum("n").alias("occurrences"),
        F.count(F.lit(1)).alias("videos"),
    ).select(
        F.col("tag").alias("hashtag"),
        F.col("f.seq").alias("first_seq"),
        F.col("f.video_id").alias("first_video_id"),
        F.col("f.ingest_ts").alias("first_seen_at"),
        "occurrences", "videos",
    )


def newest_videos(catalog: DataFrame, n: int = 150, region: str = "US", language: str = "en") -> DataFrame:
    """The n newest catalog videos of a region and language (exact, case-sensitive match).

    A global top-n: each task keeps its n best rows, and one small merge ranks them.
    """
    candidates = catalog.where(
        (F.col("kind") == "video") & (F.col("region") == region)
        & (F.col("language") == language) & F.col("published_at").isNotNull()
    )
    order = [F.col("published_at").desc(), F.col("video_id").asc()]
    top = candidates.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "video_id", "published_at"
    )
