"""Exact k-means over whole numbers, with centroids filtered by their n-simplex projection.

The distances of a vector to a few fixed pivots determine where it lies
relative to the simplex that the pivots span: its foot inside their space, and
its height above it.  The distance of two vectors lies between that of their
projections with both on the same side and with both on opposite sides.  The
projections are computed once and stored; in every round only centroids whose
lower bound does not exceed the least upper bound are compared exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.rows import stored
from trendlens.llm.vectors import is_finite, matrix

# Components are compared as integers, in steps of 1 / SCALE.
SCALE = 256
CHUNK = 4096
# Allowance for rounding in the bounds, relative to the largest squared length.
SLACK = 1e-9


class Simplex:
    """Pivots, and the projection of vectors by their distances to them."""

    def __init__(self, pivots: np.ndarray):
        """Pivots that lie (nearly) in the space of those before them add nothing and are left out."""
        self.pivots, self.edges = pivots[:1], np.zeros((0, 0))
        for pivot in pivots[1:]:
            foot, height = self.split(pivot[None])
            if height[0] > 1e-3 * max(1.0, np.linalg.norm(pivot - self.pivots[0])):
                side = len(self.edges)
                self.edges = np.pad(self.edges, ((0, 1), (0, 1)))
                self.edges[side] = [*foot[0], height[0]]
                self.pivots = np.vstack([self.pivots, pivot])

    def split(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The foot of each vector in the space of the pivots, and its height above it."""
        squares = ((x[:, None, :] - self.pivots) ** 2).sum(axis=2)
        reach = (squares[:, :1] - squares[:, 1:] + (self.edges**2).sum(axis=1)) / 2
        foot = np.linalg.solve(self.edges, reach.T).T
        return foot, np.sqrt(np.maximum(0.0, squares[:, 0] - (foot**2).sum(axis=1)))

    def project(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack(self.split(x.astype(np.float64)))


def nearest_centroid(x: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    foot, height = apexes[:, :-1], apexes[:, -1:]
    other, rise = centroid_apexes[:, :-1], centroid_apexes[:, -1]
    apart = (foot**2).sum(axis=1)[:, None] + (other**2).sum(axis=1) - 2 * foot @ other.T
    slack = SLACK * (1 + (apexes**2).sum(axis=1).max() + (centroid_apexes**2).sum(axis=1).max())
    possible = apart + (height - rise) ** 2 <= (apart + (height + rise) ** 2).min(axis=1)[:, None] + slack
    cluster, distance = np.zeros(len(x), np.int64), np.full(len(x), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.nonzero(possible[:, number])[0]
        exact = ((x[rows] - centroid) ** 2).sum(axis=1)
        nearer = exact < distance[rows]
        cluster[rows[nearer]], distance[rows[nearer]] = number, exact[nearer]
    return cluster, distance


def projected(batches: Iterator[pa.RecordBatch], simplex: Simplex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            rows = pa.Table.from_batches([batch.slice(start, CHUNK)])
            apexes = simplex.project(matrix(rows, "vector"))
            yield from rows.append_column("apex", pa.array(list(apexes), pa.list_(pa.float64()))).to_batches()


def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, apexes: np.ndarray) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            rows = pa.Table.from_batches([batch.slice(start, CHUNK)])
            x = matrix(rows, "vector").astype(np.int64)
            yield rows, x, *nearest_centroid(x, matrix(rows, "apex"), centroids, apexes)


def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, apexes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The number of vectors and the sum of each component, by cluster, over all batches of a task."""
    count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for _, x, cluster, _ in assigned(batches, centroids, apexes):
        count += np.bincount(cluster, minlength=len(centroids))
        np.add.at(total, cluster, x)
    filled = np.nonzero(count)[0]
    yield pa.RecordBatch.from_pydict({
        "cluster": pa.array(filled, pa.int64()), "n": pa.array(count[filled], pa.int64()), "total": pa.array(list(total[filled]), pa.list_(pa.int64())),
    })


def labels(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, apexes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for rows, _, cluster, distance in assigned(batches, centroids, apexes):
        yield pa.RecordBatch.from_pydict({"vec_id": rows.column("vec_id").combine_chunks(), "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)})


def cluster_vectors(embeddings: DataFrame, dims: int, k: int = 40, rounds: int = 5, seed: int = 2, pivots: int = 16) -> DataFrame:
    """k-means of the vectors with exactly ``dims`` components, in whole steps of 1/256.

    Returns, per vector: vec_id, cluster, distance (squared), cluster_inertia
    and inertia (distances summed over its cluster and over all) and
    centroid_sha256, the digest of its final centroid's components.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of
    ``seed:vec_id`` (all, if fewer).  A round gives every vector to its
    nearest centroid (ties: the smaller number) and moves every centroid that
    has vectors to their mean, rounded down.  All sums are exact, so the
    result does not depend on how the table is partitioned.

    Vectors of another length, null ones and those with a null or a component
    that isn't finite are left out.  Repeated rows count each.  Rows without
    an id are clustered, but are no first centroid before any with one.  An
    empty table gives an empty result.  Components so large that a squared
    distance might not fit in 64 bits (2**19 for 64 dimensions) are an error.
    """
    usable = is_finite(F.col("embedding")) & (F.size("embedding") == dims)
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall("vector", lambda x: F.abs(x) < math.isqrt(2**62 // dims) // 2)
    points = embeddings.where(usable).select("vec_id", steps.alias("vector")).select(
        "vec_id", F.when(fits, F.col("vector")).otherwise(F.raise_error(F.lit("a component is too large"))).cast("array<int>").alias("vector")
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    if not first:
        return points.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")

    centroids = np.array([row.vector for row in first], np.int64)
    simplex = Simplex(centroids[: pivots + 1].astype(np.float64))
    vec_id = points.schema["vec_id"].dataType.simpleString()
    known = stored(points.mapInArrow(lambda b: projected(b, simplex), f"vec_id {vec_id}, vector array<int>, apex array<double>"), "apexes")
    for _ in range(rounds):
        apexes = simplex.project(centroids)
        parts = known.mapInArrow(lambda b, c=centroids, a=apexes: sums(b, c, a), "cluster bigint, n bigint, total array<bigint>")
        means = (
            parts.select("cluster", "n", F.posexplode("total").alias("place", "part")).groupBy("cluster", "place")
            .agg(F.sum("part").alias("total"), F.sum("n").alias("n")).collect()
        )
        centroids = centroids.copy()
        for row in means:  # k * dims rows, however many vectors there are
            centroids[row.cluster, row.place] = row.total // row.n

    apexes = simplex.project(centroids)
    final = stored(known.mapInArrow(lambda b: labels(b, centroids, apexes), f"vec_id {vec_id}, cluster int, distance bigint"), "clusters")
    inertia = {row.cluster: row.inertia for row in final.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = final.sparkSession.createDataFrame(
        [(n, own, sum(inertia.values()), digests[n]) for n, own in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return final.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
