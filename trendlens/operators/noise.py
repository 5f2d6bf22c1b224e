"""Laplace noise on the engagement counters.

No differential privacy is claimed: the sensitivity of the counters is
unbounded, and anyone who knows the seed can subtract the noise.  Draws are
keyed hashes (``trendlens.functions.noise``), so the same seed gives the
same output however the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.noise import fresh_seed, laplace

COUNTERS = ("views", "likes", "comments")


def batch_laplace_noise(records: DataFrame, seed: int | None = None, scale: float = 1.0,
                        cols: Sequence[str] = COUNTERS) -> DataFrame:
    """Add ``noisy_<col>``: one Laplace(0, scale) draw per column and batch, not clamped.

    Within a batch and column the noise is one constant, so differences
    between rows stay exact.  A null count stays null.
    """
    seed = fresh_seed() if seed is None else seed
    key = (F.col("topic_partition"), F.col("batch_id"))
    return records.withColumns({
        f"noisy_{c}": F.col(c).cast("double") + laplace(seed, f"batch:{c}", *key, scale=scale) for c in cols
    })


def row_laplace_noise(records: DataFrame, seed: int | None = None, scale: float = 1.0,
                      cols: Sequence[str] = COUNTERS) -> DataFrame:
    """Add ``noisy_<col>``: an independent Laplace draw per record and column, clamped at 0."""
    seed = fresh_seed() if seed is None else seed
    key = (F.col("topic_partition"), F.col("msg_offset"))
    return records.withColumns({
        f"noisy_{c}": F.greatest(
            F.lit(0.0), F.col(c).cast("double") + laplace(seed, f"row:{c}", *key, scale=scale)
        ) for c in cols
    })
