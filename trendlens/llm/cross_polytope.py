"""Approximate nearest neighbours by cross-polytope hashing.

A table of the index turns every unit vector by a pseudo-random rotation
(three rounds of random signs and a fast Hadamard transform) and files it
under the signed axis it comes closest to.  A query looks into the buckets,
over all tables, whose axes its own turned vector leans to most.  Every
vector found in them is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.rows import stored
from trendlens.llm.vectors import at_least, best, by_id, cells, is_finite, leading, matrix, one_per_id

ROUNDS = 3
CHUNK = 256
# Scores from a matrix product can differ in their last digits from those that are returned.
SLACK = 1e-12


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of every row; the row length is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def leanings(unit: np.ndarray, tables: int) -> np.ndarray:
    """How far each vector leans to every signed axis of every table: (vector, table, axis)."""
    dims = unit.shape[1]
    width = 1 << max(0, dims - 1).bit_length()
    padded = np.pad(unit, ((0, 0), (0, width - dims)))
    out = np.empty((len(unit), tables, 2 * width))
    for table in range(tables):
        signs = np.random.default_rng([width, table]).choice([-1.0, 1.0], (ROUNDS, width))
        turned = padded
        for flip in signs:
            turned = hadamard(turned * flip)
        out[:, table, :width], out[:, table, width:] = turned, -turned
    return out


def scaled(x: np.ndarray) -> np.ndarray:
    """Vectors times a power of two each, so that squares neither overflow nor vanish; cosines stay the same."""
    x = x.astype(np.float64)
    return np.ldexp(x, -np.frexp(np.abs(x).max(axis=1))[1][:, None])


def norms(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(axis=1))


def filed(batches: Iterator[pa.RecordBatch], tables: int, scan: float) -> Iterator[pa.RecordBatch]:
    """Adds to each vector its bucket in every table and, to queries, the buckets they look into."""
    for batch in batches:
        dims = np.asarray(batch.column("dims"))
        for width in np.unique(dims):
            part = pa.Table.from_batches([batch]).filter(pa.array(dims == width))
            for start in range(0, part.num_rows, CHUNK):
                rows = part.slice(start, CHUNK)
                x = scaled(matrix(rows, "vector"))
                lean = leanings(x / norms(x)[:, None], tables)
                axes = lean.shape[2]
                buckets = lean.argmax(axis=2) + np.arange(tables) * axes
                probes = [None] * len(x)
                asking = np.nonzero(rows.column("is_query").to_numpy())[0]
                if len(asking):
                    i, j = best(lean[asking].reshape(len(asking), -1), max(1, round(scan * axes)))
                    for at, found in zip(asking, np.split(j, np.searchsorted(i, np.arange(1, len(asking))))):
                        probes[at] = found
                rows = rows.append_column("buckets", pa.array(list(buckets), pa.list_(pa.int32())))
                yield from rows.append_column("probes", pa.array(probes, pa.list_(pa.int32()))).to_batches()


def nearest(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest of the given vectors, itself left out."""
    vectors = by_id(vectors)
    ids, asking = np.asarray(vectors.column("vec_id")), np.asarray(queries.column("vec_id"))
    x, q = scaled(matrix(vectors, "vector")), scaled(matrix(queries, "vector"))
    long, wide = norms(x), norms(q)
    found = []
    for start in range(0, len(q), CHUNK):
        here = slice(start, start + CHUNK)
        scores = (q[here] @ x.T) / (wide[here, None] * long)
        scores[asking[here, None] == ids] = -np.inf
        i, j = at_least(scores, k, SLACK)
        real = scores[i, j] > -np.inf
        i, j = i[real], j[real]
        # The same sum in the same order for every pair, so that equal vectors tie.
        exact = (q[here][i] * x[j]).sum(axis=1) / (wide[here][i] * long[j]) + 0.0
        first = leading(i, j, exact, k)
        found.append((asking[here][i[first]], ids[j[first]], exact[first]))
    query_id, vec_id, score = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
    return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.float64())})


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 5, tables: int = 16, scan: float = 0.75) -> DataFrame:
    """Each query's ``k`` nearest other vectors by cosine: (query_id, rank, vec_id, score).

    ``embeddings`` has ``vec_id`` and ``embedding``; ``is_query`` picks the
    rows that are searched for.  ``scan`` is the share of all vectors that a
    query is compared with, summed over the tables.  The default finds over
    nine tenths of the true neighbours even where vectors lie at random and
    the nearest is hardly nearer than the rest; embeddings with real
    neighbours need far less.

    Equal scores rank by ``vec_id``.  Vectors that are null, empty or zero or
    hold a null or a component that isn't finite take no part, nor do rows
    without an id; of rows that share an id one counts.  Vectors are compared
    with those of their own length.  Queries without any neighbour give no row.
    """
    usable = F.col("vec_id").isNotNull() & is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    vectors = one_per_id(embeddings.where(usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"), F.size("embedding").alias("dims"),
    ))
    kind = vectors.schema["vector"].dataType.simpleString()
    index = stored(vectors.mapInArrow(
        lambda batches: filed(batches, tables, scan),
        f"vec_id bigint, vector {kind}, is_query boolean, dims int, buckets array<int>, probes array<int>",
    ), "signed-axes")
    bucketed = index.select("vec_id", "vector", "dims", F.explode("buckets").alias("bucket"))
    asked = index.where("is_query").select("vec_id", "vector", "dims", F.explode("probes").alias("bucket"))
    found = cells(asked, bucketed, ["dims", "bucket"]).applyInArrow(
        lambda queries, rows: nearest(queries, rows, k), "query_id bigint, vec_id bigint, score double"
    )
    # Several tables can find the same vector; a set holds it once.
    ranked = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("near"))
    return ranked.select("query_id", F.posexplode("near").alias("pos", "hit")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score")
    )
