"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Pairs are scored block by block, and each block passes on only those that can
stand in the result.  Their keys (anchor, falling score, id) are sorted by the
shuffle itself, so that one pass over each partition finds the negatives of
every positive without holding an anchor's pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.rows import stored
from trendlens.llm.vectors import best, by_id, cells, is_finite, matrix, one_per_id

# Components are compared as integers, in steps of 1 / SCALE.
SCALE = 256
CHUNK = 256
NEVER = np.iinfo(np.int64).min + 1
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def whole_numbers(x: np.ndarray) -> np.ndarray:
    """Each component times SCALE, rounded down."""
    return np.floor(SCALE * x.astype(np.float64))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows that hold whole numbers."""
    if a.shape[1] * max(1.0, np.abs(a).max()) * max(1.0, np.abs(b).max()) < 2**53:
        return (a @ b.T).astype(np.int64)  # every partial sum is exact in double precision
    return a.astype(np.int64) @ b.astype(np.int64).T


def scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The scores of some anchors with all rows at a time, and which of these pairs share a label."""
    a, b = whole_numbers(matrix(anchors, "vector")), whole_numbers(matrix(rows, "vector"))
    own, other = np.asarray(anchors.column("label")), np.asarray(rows.column("label"))
    for start in range(0, len(a), CHUNK):
        here = slice(start, start + CHUNK)
        yield here, products(a[here], b), own[here, None] == other


def pairs(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    anchor, score, vec_id = (np.concatenate(x) for x in zip(*parts)) if parts else ([], [], [])
    return pa.table({"anchor_id": pa.array(anchor, pa.int64()), "score": pa.array(score, pa.int64()), "vec_id": pa.array(vec_id, pa.int64())})


def leading_positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` rows of this block that share an anchor's label and score highest with it."""
    rows = by_id(rows)
    ids, names = np.asarray(rows.column("vec_id")), np.asarray(anchors.column("vec_id"))
    parts = []
    for here, scores, alike in scored(anchors, rows):
        scores[~alike | (names[here, None] == ids)] = NEVER
        i, j = best(scores, k)
        real = scores[i, j] > NEVER
        parts.append((names[here][i[real]], scores[i[real], j[real]], ids[j[real]]))
    return pairs(parts)


def window(positive: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest whole score between ``low`` and ``high`` percent of a positive's."""
    return -(-low * positive // 100), high * positive // 100


def leading_negatives(anchors: pa.Table, rows: pa.Table, k: int, low: int, high: int) -> pa.Table:
    """For every positive of an anchor, this block's ``k`` highest-scoring rows of other labels in its window."""
    rows = by_id(rows)
    ids, names = np.asarray(rows.column("vec_id")), np.asarray(anchors.column("vec_id"))
    known = anchors.column("positive_scores").to_pylist()
    parts = []
    for here, scores, alike in scored(anchors, rows):
        scores[alike] = NEVER
        given = known[here]
        for place in range(max(map(len, given))):
            asked = np.array([n for n, p in enumerate(given) if len(p) > place])
            least, most = window(np.array([given[n][place] for n in asked]), low, high)
            inside = scores[asked]
            inside[(inside < least[:, None]) | (inside > most[:, None])] = NEVER
            i, j = best(inside, k)
            real = inside[i, j] > NEVER
            parts.append((names[here][asked[i[real]]], inside[i[real], j[real]], ids[j[real]]))
    return pairs(parts)


def mined(keys: Iterator[tuple], k: int, low: int, high: int) -> Iterator[tuple]:
    """Read pairs in the order of their keys: a positive opens its window, the next negatives inside it are its own."""
    anchor, last, windows = None, None, []
    for key, _ in keys:
        if key == last:  # a negative that stands in the windows of several positives was sent for each
            continue
        last = key
        name, falling, is_negative, vec_id = key
        if name != anchor:
            anchor, windows = name, []
        score = -falling
        if not is_negative:
            windows.append([vec_id, score, *window(score, low, high), 0])
            continue
        for opened in windows:
            positive, positive_score, least, most, taken = opened
            if taken < k and least <= score <= most:
                opened[-1] += 1
                yield anchor, positive, taken + 1, vec_id, positive_score, score


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For every anchor and each of its positives, the hardest negatives.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor``
    picks the anchors.  A pair's score is the inner product of both vectors
    with components in whole steps of 1/256.  An anchor's positives are the
    ``positives`` other rows of its label that score highest with it.  The
    negatives of a positive are the ``negatives`` highest-scoring rows of
    other labels whose score lies between ``low`` and ``high`` percent of the
    positive's.  Ties go to the smaller ``vec_id``.

    Rows without an id, a label or a vector, and vectors that are empty or
    hold a null or a component that isn't finite, take no part; of rows that
    share an id one counts.  Vectors are compared with those of their own
    length.  Anchors without positives, and positives without negatives, give
    no row.  Scores must fit in 64 bits.
    """
    spark = embeddings.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding")) & (F.size("embedding") > 0)
    vectors = stored(one_per_id(embeddings.where(usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
        F.col("embedding").alias("vector"), F.size("embedding").alias("dims"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )), "labelled-vectors")
    rows, anchors = vectors.drop("is_anchor"), vectors.where("is_anchor").drop("is_anchor")
    pair = "anchor_id bigint, score bigint, vec_id bigint"

    found = cells(anchors, rows, ["dims"]).applyInArrow(lambda a, b: leading_positives(a, b, positives), pair)
    hit = F.struct((-F.col("score")).alias("falling"), "vec_id")
    leaders = stored(
        found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.slice(F.sort_array(F.collect_list(hit)), 1, positives).alias("leaders")), "positives"
    )
    judged = anchors.join(leaders, "vec_id").select(*anchors.columns, F.transform("leaders", lambda p: -p["falling"]).alias("positive_scores"))
    others = cells(judged, rows, ["dims"]).applyInArrow(lambda a, b: leading_negatives(a, b, negatives, low, high), pair)

    keys = (
        leaders.select(F.col("vec_id").alias("anchor_id"), F.explode("leaders").alias("p")).select("anchor_id", "p.falling", F.lit(0), "p.vec_id")
        .unionAll(others.select("anchor_id", -F.col("score"), F.lit(1), "vec_id"))
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = keys.rdd.map(lambda row: (tuple(row), None)).repartitionAndSortWithinPartitions(
        tasks, lambda key: zlib.crc32(key[0].to_bytes(8, "little", signed=True))
    )
    return spark.createDataFrame(in_order.mapPartitions(lambda part: mined(part, negatives, low, high)), RESULT)
