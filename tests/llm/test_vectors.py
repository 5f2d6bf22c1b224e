"""Searching, mining and clustering vectors, against plain loops over the same rows."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from trendlens.llm import centroids, cross_polytope, hard_negatives, vectors
from trendlens.llm.jobs import similar_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string, score string"
ODD = [
    (9001, None, 1), (9002, [0.1, None, 0.2, 0.3], 1), (9003, [float("nan"), 0.0, 0.0, 1.0], 1), (9004, [float("inf"), 0.0, 0.0, 1.0], 1),
    (9005, [], 1), (9050, [0.0, 0.0, 0.0, 0.0], 1), (9006, [0.5, 0.5], 1), (9007, [0.5, 0.5, 0.5, 0.5], None),
]


def made(spark, n: int, dims: int = 4, seed: int = 3, odd: bool = True):
    """Vectors of few different components, so that scores tie, with equal vectors and odd rows among them."""
    draw = random.Random(seed)
    rows = [(i, [draw.randrange(-8, 9) / 8 for _ in range(dims)], draw.randrange(3)) for i in range(n)]
    rows += [(n + i, rows[0][1], i % 3) for i in range(40)]
    rows = [r if any(r[1]) else (r[0], [1.0] * dims, r[2]) for r in rows] + [*ODD, ODD[-1]] * odd
    return rows, spark.createDataFrame([(*r, "mine", "mine") for r in rows], SCHEMA).repartition(5)


def usable(rows, labelled: bool = False):
    ok = {i: (v, l) for i, v, l in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    return {i: (v, l) for i, (v, l) in ok.items() if not labelled or l is not None}


def product(a, b):
    return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))


def expected_negatives(rows):
    known, out = usable(rows, labelled=True), []
    for anchor in (i for i in known if i % 50 == 0):
        v, own = known[anchor]
        others = sorted((-product(v, w), i, l) for i, (w, l) in known.items() if i != anchor and len(w) == len(v))
        for p, positive, _ in [x for x in others if x[2] == own][:5]:
            hard = [(s, i) for s, i, l in others if l != own and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(anchor, positive, r + 1, i, -p, -s) for r, (s, i) in enumerate(hard[:3])]
    return sorted(out)


@pytest.mark.parametrize("cell", [None, 16])
def test_hard_negatives_equal_sorting_all_pairs(spark, monkeypatch, cell):
    if cell:  # many cells for every key
        monkeypatch.setattr(vectors, "QUERIES_PER_CELL", 3)
        monkeypatch.setattr(vectors, "VECTORS_PER_CELL", cell)
    rows, df = made(spark, 400)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 50 == 0)
    expected = expected_negatives(rows)
    assert len(expected) > 50
    assert sorted(map(tuple, found.collect())) == expected


def expected_clusters(rows, dims, k, rounds):
    points = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, _, v in sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), i, v) for i, v in points)[:k]]

    def assign():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centres)) for _, v in points]

    for _ in range(rounds):
        near = assign()
        for n in range(len(centres)):
            own = [v for (_, v), (_, m) in zip(points, near) if m == n]
            if own:
                centres[n] = [sum(x) // len(own) for x in zip(*own)]
    near = assign()
    total = sum(d for d, _ in near)
    of = {n: sum(d for d, m in near if m == n) for n in range(len(centres))}
    return sorted((i, n, d, of[n], total, hashlib.sha256(",".join(map(str, centres[n])).encode()).hexdigest()) for (i, _), (d, n) in zip(points, near))


@pytest.mark.parametrize("dims,n,k", [(4, 300, 12), (12, 300, 30), (4, 0, 60)])
def test_clusters_equal_plain_k_means(spark, dims, n, k):
    rows, df = made(spark, n or 1, dims, odd=dims == 4)
    found = centroids.cluster_vectors(df, dims, k=k, rounds=3, pivots=6)
    assert sorted(map(tuple, found.collect())) == expected_clusters(rows, dims, k, 3)


def cosines(rows, asked):
    v = asked[1]
    return sorted((-sum(a * b for a, b in zip(v, w)) / math.hypot(*v) / math.hypot(*w), i) for i, (w, _) in rows.items() if i != asked[0] and len(w) == len(v))


def test_neighbours_equal_all_cosines_when_every_bucket_is_searched(spark, monkeypatch):
    monkeypatch.setattr(vectors, "VECTORS_PER_CELL", 16)
    rows, df = made(spark, 300)
    known = {i: x for i, x in usable(rows).items() if any(x[0])}
    found = cross_polytope.nearest_neighbours(df, F.col("vec_id") % 50 == 0, tables=2, scan=2.0).collect()
    by_query = {}
    for r in sorted(found):
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == {i for i in known if i % 50 == 0}
    for asked, hits in by_query.items():
        exact = cosines(known, (asked, known[asked][0]))
        assert [r["rank"] for r in hits] == list(range(1, 6))
        assert [r.score for r in hits] == pytest.approx([-s for s, _ in exact[:5]], abs=1e-12)
        least = {i for s, i in exact if s < exact[4][0] - 1e-9}  # nearer than the last, so no tie decides
        assert least <= {r.vec_id for r in hits}
        equal = [(r.score, r.vec_id) for r in hits]
        assert equal == sorted(equal, key=lambda x: (-x[0], x[1]))


def test_recall_of_random_vectors_is_over_nine_tenths(spark, data_dir):
    """The hardest case: vectors that lie at random have no real neighbours."""
    tables = f"{data_dir}/sf0.1"
    known = {r.vec_id: (r.embedding, None) for r in vectors.read_embeddings(spark, tables).collect()}
    found = {(r.query_id, r.vec_id) for r in similar_vectors(spark, tables).collect()}
    true = {(q, i) for q in known if q % 50 == 0 for _, i in cosines(known, (q, known[q][0]))[:5]}
    assert len(true & found) >= 0.9 * len(true)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0
    assert cross_polytope.nearest_neighbours(none, F.lit(True)).count() == 0
    assert centroids.cluster_vectors(none, 4).count() == 0
