"""Reading vectors, and comparing a set of queries with many vectors in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The most queries and vectors that one task compares at a time, and the fewest worth a task of their own.
QUERIES_PER_CELL = 4096
VECTORS_PER_CELL = 16384
LEAST_PER_CELL = 1024


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def one_per_id(vectors: DataFrame) -> DataFrame:
    """One row for each ``vec_id``: of rows that share one, the least by their other columns."""
    rest = [c for c in vectors.columns if c != "vec_id"]
    return vectors.groupBy("vec_id").agg(F.min(F.struct(*rest)).alias("row")).select("vec_id", "row.*")


def matrix(table: pa.Table, name: str) -> np.ndarray:
    """A column of equally long lists as a matrix with one row per list."""
    values = table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, -1)


def by_id(table: pa.Table) -> pa.Table:
    return table.sort_by("vec_id")


def leading(i: np.ndarray, j: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Of scored places (row ``i``, column ``j``), those of each row's ``k`` largest scores in falling order; ties go to the lower column."""
    order = np.lexsort((j, -scores, i))
    rows = i[order]
    return order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]


def at_least(scores: np.ndarray, k: int, slack: float = 0) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of all scores that reach the ``k``-th largest of their row, less ``slack``."""
    n = scores.shape[1]
    if n <= k:
        return tuple(x.ravel() for x in np.indices(scores.shape))
    return np.nonzero(scores >= np.partition(scores, n - k, axis=1)[:, n - k, None] - slack)


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` largest scores in falling order; ties go to the lower column."""
    i, j = at_least(scores, k)
    first = leading(i, j, scores[i, j], k)
    return i[first], j[first]


def cells(queries: DataFrame, vectors: DataFrame, key: Sequence[str]):
    """Deal queries and vectors that agree in ``key`` to groups that hold every pair of them once.

    Both tables have a ``vec_id`` and the columns of ``key``.  A key with many
    rows is cut into parts, and each part of its queries meets each part of
    its vectors in a cell of its own.  So no task ever holds more than a cell,
    however common a key is, and no pair exists as a row.  Small tables are
    cut finer, so that all tasks of a shuffle get work.  There are as many
    different keys as buckets, which is far fewer than rows; their counts are broadcast.

    Returns the cogrouped tables, for ``applyInArrow``.
    """
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = list(key)
    n_queries, n_vectors = F.col("n_queries"), F.col("n_vectors")
    sizes = (
        queries.groupBy(key).agg(F.count("*").alias("n_queries"))
        .join(vectors.groupBy(key).agg(F.count("*").alias("n_vectors")), key)
        .select(
            *key,
            F.ceil(n_queries / QUERIES_PER_CELL).alias("query_parts"),
            F.greatest(F.ceil(n_vectors / VECTORS_PER_CELL), F.least(F.ceil(n_vectors / LEAST_PER_CELL), F.lit(tasks))).alias("vector_parts"),
        )
    )

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(F.broadcast(sizes), key).select(
            *[F.col(c).alias(c) for c in rows.columns],  # named anew, as both tables can come from one
            F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_parts")).alias(f"{own}_part"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_parts") - 1)).alias(f"{other}_part"),
        )

    cell = [*key, "query_part", "vector_part"]
    return dealt(queries, "query", "vector").groupBy(cell).cogroup(dealt(vectors, "vector", "query").groupBy(cell))
