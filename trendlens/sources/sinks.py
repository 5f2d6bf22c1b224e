"""Publishing video records as the topic's JSON messages.

Each record becomes one unkeyed UTF-8 JSON object with the keys
``video_id, title, published_at, channel, description, hashtags, category,
views, likes, comments``; null fields are left out.  Messages go to a Kafka
topic (the connector must be on the class path) or, as one line each, to a
text folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_FIELDS = [
    "video_id", "title", "published_at", "channel", "description", "hashtags",
    "category", "views", "likes", "comments",
]


def payload_of(df: DataFrame) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in MESSAGE_FIELDS]))


def encode_messages(rows: DataFrame, key: str = "seq") -> DataFrame:
    """(key, payload) with the JSON message of every row."""
    return rows.select(key, payload_of(rows).alias("payload"))


def write_messages(encoded: DataFrame, target: str, fmt: str = "text",
                   options: dict[str, str] | None = None, mode: str = "append") -> None:
    """Write encoded messages: one line per message to a text folder, or one
    unkeyed message each to Kafka (``fmt='kafka'``, ``options`` with
    ``kafka.bootstrap.servers`` and ``topic``)."""
    if fmt == "kafka":
        (encoded.select(F.col("payload").alias("value"))
         .write.format("kafka").options(**(options or {})).save())
        return
    encoded.select("payload").write.mode(mode).options(**(options or {})).text(target)
