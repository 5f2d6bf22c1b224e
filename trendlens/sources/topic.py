"""The video topic: reading it as a table or a stream, and decoding messages.

Each message is an unkeyed UTF-8 JSON object.  Decoding parses the payload
once into a VARIANT, which keeps the JSON type of every value, so a count
sent as the string "641" can be told from the integer 641 and a title sent
as a number from a title sent as text.  Messages that do not decode keep
their raw payload and a reason, for the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.timestamps import parse_iso_utc
from trendlens.schemas import CORRECTED_MESSAGES, TOPIC_MESSAGES
from trendlens.sources.tables import read_table

RECORD_COLUMNS = [
    "topic_partition", "msg_offset", "ts", "video_id", "title", "published_at",
    "channel", "description", "hashtags", "category", "views", "likes", "comments",
]

def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic table as a bounded DataFrame."""
    return read_table(spark, tables_dir, "topic_messages")


def read_topic_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None, corrected: bool = False) -> DataFrame:
    """The topic as a stream with the declared message schema.

    ``corrected`` adds the ``version`` of each message, where a publisher
    corrects its topic by writing offsets again.

    ``fmt`` is ``parquet`` for a folder of landed topic files (the default),
    or ``kafka``, whose ``partition``/``offset``/``timestamp``/``value``
    columns are renamed to the message schema.  Kafka needs its connector on
    the class path and ``options`` such as ``kafka.bootstrap.servers`` and
    ``subscribe``.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        raw = reader.load()
        return raw.select(
            F.col("partition").cast("int").alias("topic_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("sent_at"),
            F.col("value").cast("string").alias("payload"),
        )
    return reader.schema(CORRECTED_MESSAGES if corrected else TOPIC_MESSAGES).load(source)


FIELDS = ["video_id", "title", "published_at", "channel", "description", "hashtags", "category",
          "views", "likes", "comments"]


def _f(name: str) -> Column:
    return F.col("_j").getField(name)


def _t(name: str) -> Column:
    return F.col(f"_t_{name}")


def _string(name: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(_t(name) == "STRING", F.variant_get(_f(name), "$", "string"))


def _count(name: str) -> Column:
    """A JSON integer, or a JSON string of decimal digits, as bigint; else null."""
    as_text = F.variant_get(_f(name), "$", "string")
    return (
        F.when(_t(name) == "BIGINT", F.variant_get(_f(name), "$", "bigint"))
        .when((_t(name) == "STRING") & as_text.rlike(r"\A[0-9]+\z"), as_text.try_cast("bigint"))
    )


def _tags() -> Column:
    """The array's string elements; [] when absent, null or not an array."""
    elems = F.when(F.startswith(_t("hashtags"), F.lit("ARRAY")), F.variant_get(_f("hashtags"), "$", "array<variant>"))
    strings = F.filter(elems, lambda e: F.schema_of_variant(e) == "STRING")
    as_text = F.transform(strings, lambda e: F.variant_get(e, "$", "string"))
    return F.coalesce(as_text, F.array().cast("array<string>"))


OBJECT_OF_FIELDS = "struct<" + ",".join(f"{n}:variant" for n in FIELDS) + ">"


def parse_payload(messages: DataFrame) -> DataFrame:
    """Parse each payload once into a VARIANT and add ``reason`` (null when decodable).

    The parsed value is cast once to a struct of the message's fields, each
    kept as a VARIANT with its JSON type (``_j``, ``_t_*``); the cast fails,
    giving null, exactly when the payload is not a JSON object.

    The parser stops after the first value, so the payload is parsed as the
    first of two list items: text behind it then breaks the list or makes it
    longer.  The second item is the payload's digest, which the payload itself
    cannot hold.  Of a repeated key the last value counts.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    end = F.md5("payload")
    items = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(',"'), end, F.lit('"]')))
    parsed = messages.withColumn("_items", F.try_variant_get(items, "$", "array<variant>"))
    whole = (F.size("_items") == 2) & (F.try_variant_get(F.get("_items", F.lit(1)), "$", "string") == end)
    parsed = parsed.withColumn("_v", F.when(whole, F.get("_items", F.lit(0)))).drop("_items")
    parsed = parsed.withColumn("_j", F.try_variant_get(F.col("_v"), "$", OBJECT_OF_FIELDS))
    parsed = parsed.withColumns({f"_t_{n}": F.schema_of_variant(_f(n)) for n in FIELDS})
    reason = (
        F.when(F.col("payload").isNull(), F.lit("null"))
        .when(F.col("_v").isNull(), F.lit("not_json"))
        .when(F.col("_j").isNull(), F.lit("not_object"))
        .when(~F.coalesce(_t("video_id") == "STRING", F.lit(False)), F.lit("no_video_id"))
    )
    return parsed.withColumn("reason", reason)


def record_fields() -> dict[str, Column]:
    """The typed record fields of a parsed payload (see ``parse_payload``), by name."""
    return {
        "video_id": _string("video_id"),
        "title": _string("title"),
        "published_at": parse_iso_utc(_string("published_at")),
        "channel": _string("channel"),
        "description": _string("description"),
        "hashtags": _tags(),
        "category": _string("category"),
        "views": _count("views"),
        "likes": _count("likes"),
        "comments": _count("comments"),
    }


def _records_from_parsed(parsed: DataFrame) -> DataFrame:
    """Decoded records of the parsed messages that decode.

    The decoded row is produced by a one-row generator, so the decodability
    filter above it is not pushed down into the scan, where it would parse
    every payload a second time.
    """
    fields = record_fields()
    row = F.struct(F.col("reason"), F.col("sent_at").alias("ts"), *[col.alias(name) for name, col in fields.items()])
    decoded = parsed.select("topic_partition", "msg_offset", F.inline(F.array(row)))
    return decoded.where(F.col("reason").isNull()).select(RECORD_COLUMNS)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode topic messages into typed snapshot records; undecodable ones are dropped.

    A message decodes when its payload is a JSON object with a string
    ``video_id``.  Strings are kept exactly; counts are JSON integers or
    decimal-digit strings; ``hashtags`` is [] when absent; ``ts`` is the
    producer's ``sent_at``.  A message delivered twice decodes twice.
    """
    return _records_from_parsed(parse_payload(messages))


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """The quarantine: every message that does not decode, with its reason.

    Reasons: ``null`` (no payload), ``not_json``, ``not_object`` and
    ``no_video_id`` (an object without a string ``video_id``).
    """
    parsed = parse_payload(messages)
    return parsed.where(F.col("reason").isNotNull()).select(
        "topic_partition", "msg_offset", F.col("sent_at").alias("ts"), "payload", "reason"
    )
