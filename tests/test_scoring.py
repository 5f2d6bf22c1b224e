"""The video classifier against a Newton solver and plain loops over the same videos."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest

from tests.helpers import rows_of
from trendlens.operators import scoring
from trendlens.plans import topic_jobs
from trendlens.sources.tables import read_table


def _brute(spark, tables):
    """(video, label, x): features counted tag by tag; buckets come from the single-tag operator."""
    tags: dict[str, set] = {}
    for r in topic_jobs._records(spark, tables).collect():
        tags.setdefault(r.video_id, set())
    for r in topic_jobs.hashtags.description_hashtags(topic_jobs._records(spark, tables), ["video_id"]).collect():
        tags[r.video_id].add(r.hashtag)
    names = sorted({t for s in tags.values() for t in s})
    hashed = scoring.bucket_counts(spark.createDataFrame([(t, [t]) for t in names], "tag string, tags array<string>"))
    bucket = {r.tag: r.counts.index(1.0) for r in hashed.collect()}
    counts = {v: np.bincount([bucket[t] for t in s], minlength=100).astype(float) for v, s in tags.items()}
    used = sum((c > 0).astype(int) for c in counts.values())
    newest: dict[str, tuple] = {}
    for r in read_table(spark, tables, "video_labels").collect():
        newest[r.video_id] = max(newest.get(r.video_id, (r.labeled_at, r.trending)), (r.labeled_at, r.trending))
    return [(v, newest[v][1] if v in newest else None, c * np.log((len(tags) + 1) / (used + 1))) for v, c in sorted(counts.items())]


def test_pairs_are_counted_across_cells_of_probability(spark):
    """Scores that differ by less than, about and more than the least difference."""
    draw = random.Random(5)
    model = [(j, 1.0, 0.0, 0.0) for j in range(100)]
    model[0] = (0, 1.0, 1e-6, 0.0)  # a step of one tag moves the probability by a quarter of the least difference
    videos = [(f"v{i}", int(draw.random() < 0.4), [float(draw.randrange(12))] + [0.0] * 99) for i in range(300)]
    df = spark.createDataFrame(videos, "video_id string, label int, counts array<double>")
    original = scoring.fit_model
    scoring.fit_model = lambda others, rarity: model
    try:
        rows = scoring.cross_validated(df, [1.0] * 100).collect()
    finally:
        scoring.fit_model = original
    p = {v: 1 / (1 + math.exp(-1e-6 * c[0])) for v, _, c in videos}
    for row in rows:
        part = [(p[v], y) for v, y, _ in videos if zlib.crc32(v.encode()) % 5 == row.fold]
        won = [0.5 if abs(a - b) < 1e-6 else float(a > b) for a, y in part if y for b, z in part if not z]
        assert row.auc == pytest.approx(np.mean(won), abs=1e-2)


def test_the_newest_model_is_read_and_scores_unseen_videos(spark, scratch):
    models = scoring.ModelTable(spark, scratch)
    assert models.load() is None
    for shift in (1.0, 2.0):
        models.save([(j, 0.5, float(j == 70), shift) for j in range(100)])
    newest = scoring.ModelTable(spark, scratch).load()
    assert {m[3] for m in newest} == {2.0}
    new = spark.createDataFrame([("a", ["music"]), ("b", [])], "video_id string, tags array<string>")  # 'music' is in bucket 70
    got = dict(rows_of(scoring.score_videos(new, newest)))
    assert got == pytest.approx({"a": 1 / (1 + math.exp(-2.5)), "b": 1 / (1 + math.exp(-2.0))})


def test_no_rows_without_both_labels(spark):
    one = spark.createDataFrame([("a", 1, [1.0] * 100)], "video_id string, label int, counts array<double>")
    assert scoring.fit_model(one, [1.0] * 100) is None
    row = scoring.cross_validated(one, [1.0] * 100).first()
    assert (row.videos, row.trending, row.auc, row.log_loss, row.base_log_loss) == (1, 1, None, None, None)
