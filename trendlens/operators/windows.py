"""Trailing one-hour totals reported after every batch, exact and bucket-estimated.

Exact totals (``sliding_totals``)
---------------------------------
Batch ``b`` of a partition ends at offset ``L`` with clock ``now`` (the whole
second of its last message).  Its totals sum the records with offset <= L
and whole second ``s`` in ``(now - 3600, now]``.  Offsets and seconds are
two independent orders (late records carry old seconds), so this is a
two-dimensional range sum per batch.  A band join of batches to records
would pair every batch with two hours of records; instead:

* Seconds are split into hours ``H = s div 3600`` and a position
  ``x = s mod 3600`` inside the hour.  The window is ``x <= now_x`` in the
  batch's hour plus ``x > now_x`` in the hour before.
* Positions are covered by dyadic intervals (for an hour 13 levels, widths 1 to 4096).
  Every record is added to the one interval per level that holds it, and
  every range ``[0, p)`` is a union of at most 12 intervals, so each batch
  asks at most 25 signed questions "sum of interval I over offsets <= L".
* All questions are answered by one running sum per interval, ordered by
  batch, with records sorted before questions of the same batch.

Work and shuffle grow as ``13 * records + 25 * batches`` and the window
groups are bounded by one hour of one partition, whatever the skew of
videos or channels.

Bucket estimate (``bucket_sliding_totals``)
-------------------------------------------
The merged-bucket rule is order-dependent and cannot be split within a
partition, so it runs as one sequential pass per (partition, metric) over
rows sorted by offset, streaming through Arrow batches with only the
buckets of the last hour in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.batches import BATCH_SIZE, batch_ends, batch_of

METRICS = ("views", "likes", "comments")
HOUR = 3600


def _levels(seconds: int) -> int:
    """Interval widths 1, 2, 4, ... up to one that covers a whole window."""
    return (seconds - 1).bit_length() + 1


def _cells(records: DataFrame, by: Sequence[str], size: int, seconds: int) -> DataFrame:
    """Records added into every dyadic interval holding their position in the hour."""
    s = F.unix_seconds("ts")
    base = records.select(
        "topic_partition", *by,
        batch_of("msg_offset", size).alias("batch_id"),
        F.floor(s / F.lit(seconds)).alias("hour"),
        F.pmod(s, F.lit(seconds)).alias("x"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in METRICS],
        F.lit(1).cast("bigint").alias("n"),
    )
    per_level = base.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(_levels(seconds) - 1))).alias("level")
    ).withColumn("idx", F.expr("shiftright(x, level)"))
    keys = ["topic_partition", *by, "hour", "level", "idx", "batch_id"]
    return per_level.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in (*METRICS, "n")])


def _questions(ends: DataFrame, seconds: int) -> DataFrame:
    """Signed interval questions of every batch: (hour, level, idx, sign)."""
    now_hour = F.floor(F.col("now") / F.lit(seconds))
    p = F.pmod(F.col("now"), F.lit(seconds)) + F.lit(1)  # prefix [0, p) of the batch's hour
    q = ends.select("*", now_hour.alias("now_hour"), p.alias("p"),
                    F.explode(F.sequence(F.lit(0), F.lit(_levels(seconds) - 2))).alias("level"))
    bit_set = F.expr("shiftright(p, level) & 1") == F.lit(1)
    prefix = q.where(bit_set).select(
        "*", (F.expr("shiftright(p, level)") - F.lit(1)).alias("idx")
    ).drop("p")
    # this hour: + prefix; the hour before: + whole hour - prefix
    this_hour = prefix.select("*", F.col("now_hour").alias("hour"), F.lit(1).alias("sign"))
    hour_before = prefix.select("*", (F.col("now_hour") - F.lit(1)).alias("hour"), F.lit(-1).alias("sign"))
    whole = ends.select(
        "*", (F.floor(F.col("now") / F.lit(seconds)) - F.lit(1)).alias("hour"),
        F.lit(_levels(seconds) - 1).alias("level"), F.lit(0).cast("bigint").alias("idx"), F.lit(1).alias("sign"),
    )
    cols = [c for c in ends.columns] + ["hour", "level", "idx", "sign"]
    return this_hour.select(*cols).unionByName(hour_before.select(*cols)).unionByName(whole.select(*cols))


def _answer(cells: DataFrame, questions: DataFrame, by: Sequence[str]) -> DataFrame:
    group = ["topic_partition", *by, "hour", "level", "idx"]
    zero = F.lit(0).cast("bigint")
    c = cells.select(*group, "batch_id", F.lit(0).alias("kind"), F.lit(0).alias("sign"),
                     *[F.col(m) for m in (*METRICS, "n")])
    q = questions.select(*group, "batch_id", F.lit(1).alias("kind"), "sign",
                         *[zero.alias(m) for m in (*METRICS, "n")])
    w = Window.partitionBy(*group).orderBy("batch_id", "kind").rowsBetween(Window.unboundedPreceding, 0)
    running = c.unionByName(q).select(
        "topic_partition", *by, "batch_id", "kind", "sign",
        *[F.sum(m).over(w).alias(m) for m in (*METRICS, "n")],
    ).where(F.col("kind") == 1)
    return running.groupBy("topic_partition", *by, "batch_id").agg(
        *[F.sum(F.col("sign") * F.col(m)).cast("bigint").alias(f"total_{m}" if m != "n" else "n")
          for m in (*METRICS, "n")]
    )


def sliding_totals(records: DataFrame, messages: DataFrame, seconds: int = HOUR,
                   size: int = BATCH_SIZE) -> DataFrame:
    """Exact trailing totals of views, likes and comments after every complete batch.

    ``records`` are decoded records, ``messages`` the raw topic (the last
    message of a batch sets its clock even when it does not decode).
    """
    ends = batch_ends(messages, size).select("topic_partition", "batch_id", "now")
    cells = _cells(records, (), size, seconds)
    totals = _answer(cells, _questions(ends, seconds), ())
    return ends.join(totals, ["topic_partition", "batch_id"], "left").select(
        "topic_partition", "batch_id",
        *[F.coalesce(F.col(f"total_{m}"), F.lit(0)).cast("bigint").alias(f"total_{m}") for m in METRICS],
    )


def category_sliding_totals(records: DataFrame, messages: DataFrame, seconds: int = HOUR,
                            size: int = BATCH_SIZE) -> DataFrame:
    """Trailing totals per category after every batch, for every category with a
    record in the batch's window (a null category is a group of its own).

    Questions are asked for the categories present in the batch's two hours,
    a set bounded by the category dimension; answers with no record in the
    window are dropped.
    """
    ends = batch_ends(messages, size).select("topic_partition", "batch_id", "now")
    s = F.unix_seconds("ts")
    present = records.select(
        "topic_partition", "category", F.floor(s / F.lit(seconds)).alias("hour")
    ).distinct()
    now_hour = F.floor(F.col("now") / F.lit(seconds))
    asked = ends.select("*", F.explode(F.array(now_hour, now_hour - F.lit(1))).alias("hour")).join(
        present, ["topic_partition", "hour"]
    ).select("topic_partition", "batch_id", "now", "category").dropDuplicates(
        ["topic_partition", "batch_id", "category"]
    )
    cells = _cells(records, ("category",), size, seconds)
    totals = _answer(cells, _questions(asked, seconds), ("category",)).withColumnRenamed("category", "_cat")
    keys = (
        (asked["topic_partition"] == totals["topic_partition"]) & (asked["batch_id"] == totals["batch_id"])
        & asked["category"].eqNullSafe(totals["_cat"])
    )
    return asked.join(totals, keys).where(totals["n"] > 0).select(
        asked["topic_partition"], asked["batch_id"], asked["category"],
        *[totals[f"total_{m}"] for m in METRICS],
    )


class MergedBuckets:
    """The merged-bucket estimate of a trailing sum, touching only buckets that change.

    Buckets stand in a chain in order of arrival.  A value adds one at the end;
    buckets outside the window leave it, found through a heap of their seconds.
    Then neighbours with equal sums merge pairwise, starting from the oldest: the
    earlier one takes both sums and keeps its second.  A sum made by a merge
    meets its own neighbours only when the next value arrives.

    Neighbours become equal only where the chain has just changed, so ``equal``
    remembers those places and no value costs a walk through the chain.
    """

    def __init__(self, window: int = HOUR, buckets: Iterable[tuple[int, int]] = ()) -> None:
        self.window = window
        self.total = 0
        self.arrivals = 0
        self.sums: dict[int, int] = {}
        self.seconds: dict[int, int] = {}
        self.after: dict[int | None, int | None] = {None: None}
        self.before: dict[int | None, int | None] = {None: None}
        self.by_second: list[tuple[int, int]] = []
        self.equal: set[int] = set()
        for value, second in buckets:
            self._append(value, second)

    @property
    def buckets(self) -> list[tuple[int, int]]:
        """(sum, second) of every bucket, oldest first; enough to go on from later."""
        return [(self.sums[b], self.seconds[b]) for b in sorted(self.sums)]

    def _join(self, left: int | None, right: int | None) -> None:
        self.after[left], self.before[right] = right, left
        if left is not None and right is not None and self.sums[left] == self.sums[right]:
            self.equal.add(left)

    def _append(self, value: int, second: int) -> None:
        new, self.arrivals = self.arrivals, self.arrivals + 1
        self.sums[new], self.seconds[new] = value, second
        self.total += value
        heappush(self.by_second, (second, new))
        self._join(self.before[None], new)
        self._join(new, None)

    def _remove(self, bucket: int) -> int:
        self.equal.discard(bucket)
        del self.seconds[bucket]
        left, right = self.before.pop(bucket), self.after.pop(bucket)
        value = self.sums.pop(bucket)
        if left is not None:
            self.equal.discard(left)
        self._join(left, right)
        return value

    def add(self, value: int, second: int) -> None:
        self._append(value, second)
        while self.by_second and self.by_second[0][0] <= second - self.window:
            _, old = heappop(self.by_second)
            if old in self.sums:  # else it has merged into an earlier one
                self.total -= self._remove(old)
        pairs, self.equal = [(b, self.after[b]) for b in sorted(self.equal)], set()
        taken, merged = None, []
        for left, right in pairs:
            if left != taken:
                taken = right
                merged.append((left, right))
        for left, right in merged:
            self.sums[left] += self._remove(right)
        for left, _ in merged:
            # Removing the partner compared sums that were still changing.
            for one in (self.before[left], left):
                self.equal.discard(one)
                self._join(one, self.after[one])

    def estimate(self) -> int:
        """All buckets, the newest one by half (rounded down)."""
        newest = self.sums.get(self.before[None], 0)
        return self.total - newest + newest // 2


def _bucket_pass(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            out = []
            for part, metric, kind, number, second, value in zip(
                *(batch.column(c).to_pylist() for c in ("topic_partition", "metric", "kind", "batch_id", "second", "value"))
            ):
                if (part, metric) != key:
                    key, state = (part, metric), MergedBuckets(window)
                if kind == 1:
                    out.append((part, metric, number, state.estimate()))
                elif value is not None:
                    state.add(value, second)
            columns = zip(*out) if out else ([],) * 4
            types = (pa.int32(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["topic_partition", "metric", "batch_id", "estimate"]
            )
    return run


def bucket_sliding_totals(records: DataFrame, messages: DataFrame, seconds: int = HOUR,
                          size: int = BATCH_SIZE) -> DataFrame:
    """The merged-bucket estimates of the trailing totals after every complete batch.

    Each (partition, metric) is one ordered pass: rows are hash-partitioned
    by that key, sorted by offset inside each task (spilling if needed) and
    streamed through the bucket rule; a batch-end marker after the batch's
    last offset emits the estimate.  Memory holds only the buckets of the
    last window.  The rule is sequential by definition, so one key is one
    task; the three metrics run in parallel.
    """
    ends = batch_ends(messages, size)
    values = records.select(
        "topic_partition", "msg_offset", F.unix_seconds("ts").alias("second"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])).alias("mv"),
    ).select("topic_partition", F.col("mv.metric").alias("metric"), "msg_offset",
             F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("batch_id"), "second",
             F.col("mv.value").alias("value"))
    markers = ends.select(
        "topic_partition", F.explode(F.array(*[F.lit(m) for m in METRICS])).alias("metric"),
        F.col("last_offset").alias("msg_offset"), F.lit(1).alias("kind"), "batch_id",
        F.lit(None).cast("bigint").alias("second"), F.lit(None).cast("bigint").alias("value"),
    )
    ordered = (
        values.unionByName(markers)
        .repartition("topic_partition", "metric")
        .sortWithinPartitions("topic_partition", "metric", "msg_offset", "kind")
    )
    est = ordered.mapInArrow(
        _bucket_pass(seconds), "topic_partition int, metric string, batch_id bigint, estimate bigint"
    )
    return est.groupBy("topic_partition", "batch_id").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("estimate"))).alias(f"total_{m}") for m in METRICS]
    )
