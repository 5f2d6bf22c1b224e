"""Parsing the text counters of landed detail responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed count: an optional sign, then decimal digits.
COUNT_PATTERN = r"^[+-]?[0-9]+$"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_count(text: Column | str) -> Column:
    """Text count -> bigint: null (absent) gives 0, malformed text gives null.

    After trimming white space the text must be an optional sign and decimal
    digits within bigint range (' 42' -> 42, '-5' -> -5); 'n/a', '1.2K',
    '12,345', '' and '3e4' are malformed.
    """
    col = F.col(text) if isinstance(text, str) else text
    t = _trimmed(col)
    parsed = F.when(t.rlike(COUNT_PATTERN), t.try_cast("bigint"))
    return F.when(col.isNull(), F.lit(0).cast("bigint")).otherwise(parsed)


def count_is_malformed(text: Column | str) -> Column:
    """True when a count is present but does not parse."""
    col = F.col(text) if isinstance(text, str) else text
    return col.isNotNull() & parse_count(col).isNull()
