"""Deterministic random draws keyed by data, independent of partitioning.

``rand(seed)`` depends on how rows are split into partitions, so a replay on
another cluster would draw other numbers.  These draws hash the seed, a
column name and a row or group key with xxhash64 instead: the same key
always gets the same draw.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2**52)


def fresh_seed() -> int:
    """A new random seed, for callers that pass none."""
    return secrets.randbits(62)


def uniform(seed: int, stream: str, *keys: Column) -> Column:
    """A draw from the open interval (0, 1), fixed by (seed, stream, keys)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *keys)
    top52 = F.shiftrightunsigned(h, 12).cast("double")
    return (top52 + F.lit(0.5)) / F.lit(_TWO_52)


def laplace(seed: int, stream: str, *keys: Column, scale: float = 1.0) -> Column:
    """A Laplace(0, scale) draw by inverse transform of a keyed uniform."""
    u = uniform(seed, stream, *keys) - F.lit(0.5)
    return F.lit(-float(scale)) * F.signum(u) * F.log(F.lit(1.0) - F.lit(2.0) * F.abs(u))


def coin(seed: int, stream: str, *keys: Column) -> Column:
    """A fair 0/1 draw fixed by (seed, stream, keys)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), F.lit(stream), *keys), 63).cast("int")
