"""Timestamp parsing for landed and published text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: 'T' or a blank between date and time, optional
# fraction, optional 'Z'.  The time is UTC whether or not the 'Z' is written.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"


def parse_iso_utc(text: Column | str) -> Column:
    """ISO-8601 UTC text -> timestamp; null when it does not parse ('unknown')."""
    col = F.col(text) if isinstance(text, str) else text
    as_utc = F.concat(F.regexp_replace(col, "Z$", ""), F.lit("Z"))
    return F.when(col.rlike(ISO_UTC_PATTERN), as_utc.try_cast("timestamp"))

