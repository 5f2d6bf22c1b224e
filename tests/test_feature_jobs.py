"""Feature jobs held against what they promise about their own rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tests.helpers import rows_of
from trendlens.operators import similarity
from trendlens.plans import feature_jobs


def test_cluster_label_names_the_first_video_within_the_threshold(spark, odd):
    pairs = feature_jobs.similar_hashtag_pairs(spark, odd)
    labelled = feature_jobs.cluster_label(spark, odd)
    assert rows_of(labelled.select(*pairs.columns)) == rows_of(pairs)
    assert all(r.cluster_id == f"{r.video_a}_cluster" for r in labelled.collect())
    far = spark.createDataFrame([("a", 0.0), ("b", 1.0), ("c", 1.01)], "video_a string, distance double")
    assert rows_of(similarity.cluster_label(far), ["cluster_id"]) == [("a_cluster",), ("b_cluster",), (None,)]


def test_features_hold_the_weight_at_its_bucket_only(spark, odd):
    key = ["topic_partition", "msg_offset", "pos"]
    weights = {tuple(r[c] for c in key): r for r in feature_jobs.hashtag_tfidf(spark, odd).collect()}
    rows = feature_jobs.assemble_features(spark, odd).collect()
    assert len(rows) == len(weights)
    for r in rows:
        source = weights[tuple(r[c] for c in key)]
        expected = [0.0] * 100
        expected[source.bucket] = source.weight
        assert r.features == expected


def test_each_batch_gets_a_fitted_classifier_of_its_own(spark, odd):
    """At the optimum the probabilities of a batch add up to its labels, as the intercept is free."""
    batches = defaultdict(list)
    for r in feature_jobs.explain_batch_random_labels(spark, odd).collect():
        assert r.margin == pytest.approx(r.base + r.total)
        assert r.probability == pytest.approx(1 / (1 + math.exp(-r.margin)))
        batches[r.topic_partition, r.batch_id].append(r)
    mixed = [b for b in batches.values() if len({r.label for r in b}) == 2]
    assert len(mixed) > 5
    for rows in mixed:
        assert sum(r.probability for r in rows) == pytest.approx(sum(r.label for r in rows), abs=1e-6)
        assert sum(r.total for r in rows) == pytest.approx(0, abs=1e-6)
