"""Column expressions on hashtags.

A hashtag is a maximal run of Unicode letters (category L), Unicode numbers
(category N) or '_' directly after a '#'.  Java's ``\\w`` is ASCII-only and
``(?U)\\w`` also accepts combining marks, so the classes are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The hashtag pattern: '#' then a run of letters, numbers or underscore.
HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"

# Tags the per-batch "top hashtags" list keeps: plain ASCII word characters.
ASCII_TAG_PATTERN = r"\A[A-Za-z0-9_]+\z"

# The placeholder tag the clustering branch gives a record without tags.
NONE_TAG = "none"


def extract_hashtags(text: Column | str) -> Column:
    """Every hashtag of ``text`` in order, case and repeats kept; [] for null text."""
    col = F.col(text) if isinstance(text, str) else text
    found = F.regexp_extract_all(col, F.lit(HASHTAG_PATTERN), 1)
    return F.coalesce(found, F.array().cast("array<string>"))


def is_ascii_tag(tag: Column | str) -> Column:
    """True when the tag is non-empty and made only of A-Z, a-z, 0-9 and '_'."""
    col = F.col(tag) if isinstance(tag, str) else tag
    return F.coalesce(col.rlike(ASCII_TAG_PATTERN), F.lit(False))


def fill_empty_hashtags(tags: Column | str) -> Column:
    """A null or empty tag list becomes ['none']; a real tag 'none' is kept as is."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.when(F.coalesce(F.size(col), F.lit(0)) > 0, col).otherwise(F.array(F.lit(NONE_TAG)))


def fold_case(tag: Column | str) -> Column:
    """Unicode lower-case mapping of a tag, as the word-cloud weights use it."""
    col = F.col(tag) if isinstance(tag, str) else tag
    return F.lower(col)


def tokenize(tag: Column | str) -> Column:
    """Lower-case and split at white space, dropping empty pieces."""
    col = F.col(tag) if isinstance(tag, str) else tag
    return F.filter(F.split(F.lower(col), r"\s+"), lambda t: F.length(t) > 0)
