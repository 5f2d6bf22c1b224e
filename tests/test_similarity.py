from __future__ import annotations

import math
from itertools import product

from tests.helpers import message, topic
from tests.test_topic import _golden_records
from trendlens.operators import batches, similarity
from trendlens.plans import feature_jobs
from trendlens.sources.topic import decode_messages


def test_hashed_buckets_match_check_values(spark):
    rec = _golden_records(spark)
    tf = similarity.hashed_tf(similarity.occurrences(rec))
    got = {r.token: r.bucket for r in tf.collect()}
    assert got == {"music": 70, "live": 93, "gaming": 39, "café": 61, "none": 31, "lost": 33, "new": 85}


def test_golden_tfidf_and_pairs(spark):
    tfidf = similarity.tfidf_occurrences(_golden_records(spark))
    assert tfidf.count() == 10
    weights = {r.token: round(r.weight, 6) for r in tfidf.collect()}
    assert weights["none"] == 1.011601 and weights["music"] == 1.299283
    assert all(weights[t] == 1.704748 for t in ["live", "gaming", "café", "lost", "new"])
    pairs = similarity.similar_hashtag_pairs(tfidf).collect()
    assert len(pairs) == 18 and all(p.distance == 0.0 for p in pairs)


def test_golden_clusters(spark):
    tfidf = similarity.tfidf_occurrences(_golden_records(spark))
    attached = similarity.none_cluster(similarity.attach_clusters(tfidf, similarity.labelled_videos(tfidf)))
    got = {r.cluster_id: r.hashtags_in_cluster
           for r in similarity.cluster_hashtags(similarity.distinct_cluster_tags(attached)).collect()}
    assert got == {"a_cluster": ["Music", "live"], "b_cluster": ["café", "gaming"], "d_cluster": ["music"],
                   "f_cluster": ["lost", "new"], "none_cluster": ["none"]}


def _two_bucket_batch(spark):
    # 13 occurrences of 'music' and 13 of 'none' (12 empty lists and one real tag)
    rows = [(0, i, i, message(f"m{i}", hashtags=["music"])) for i in range(12)]
    rows += [(0, 12, 12, message("mn", hashtags=["music", "none"]))]
    rows += [(0, 13 + i, 13 + i, message(f"n{i}", hashtags=[])) for i in range(12)]
    msgs = topic(spark, rows)
    return batches.in_complete_batches(decode_messages(msgs), msgs)


def test_pairs_across_dominant_buckets(spark):
    tfidf = similarity.tfidf_occurrences(_two_bucket_batch(spark))
    pairs = similarity.similar_hashtag_pairs(tfidf).collect()
    zero = [p for p in pairs if p.distance == 0.0]
    far = [p for p in pairs if p.distance > 0.0]
    assert len(zero) == 338 and len(far) == 338
    assert all(math.isclose(p.distance, 0.928827, abs_tol=1e-6) for p in far)


def _brute_pairs(tfidf):
    occ = tfidf.collect()
    out = set()
    for a, b in product(occ, occ):
        if (a.topic_partition, a.batch_id) != (b.topic_partition, b.batch_id):
            continue
        d = abs(a.weight - b.weight) if a.bucket == b.bucket else math.hypot(a.weight, b.weight)
        if d < 1.0:
            out.add((a.topic_partition, a.batch_id, a.msg_offset, a.pos, b.msg_offset, b.pos, round(d, 9)))
    return out


def test_exact_pairs_match_brute_force(spark, odd):
    tfidf = feature_jobs._tfidf(spark, odd)
    got = {(p.topic_partition, p.batch_id, p.offset_a, p.pos_a, p.offset_b, p.pos_b, round(p.distance, 9))
           for p in similarity.similar_hashtag_pairs(tfidf).collect()}
    assert got == _brute_pairs(tfidf)


def test_approx_pairs_are_exact_subset_with_all_zero_pairs(spark, odd):
    tfidf = feature_jobs._tfidf(spark, odd)
    exact = {(p.topic_partition, p.offset_a, p.pos_a, p.offset_b, p.pos_b): p.distance
             for p in similarity.similar_hashtag_pairs(tfidf).collect()}
    approx = similarity.approx_similar_hashtag_pairs(tfidf, seed=7).collect()
    keys = [(p.topic_partition, p.offset_a, p.pos_a, p.offset_b, p.pos_b) for p in approx]
    assert len(keys) == len(set(keys))
    for k, p in zip(keys, approx):
        assert math.isclose(exact[k], p.distance, abs_tol=1e-9)
    assert {k for k, d in exact.items() if d == 0.0} <= set(keys)


def test_lsh_signatures_laws(spark, odd):
    tfidf = feature_jobs._tfidf(spark, odd)
    a = {(r.topic_partition, r.msg_offset, r.pos): (r.h0, r.h1, r.h2, r.weight, r.bucket)
         for r in similarity.lsh_signatures(tfidf, seed=11).collect()}
    b = {(r.topic_partition, r.msg_offset, r.pos): (r.h0, r.h1, r.h2)
         for r in similarity.lsh_signatures(tfidf, seed=11).collect()}
    assert {k: v[:3] for k, v in a.items()} == b
    by_vector = {}
    for h0, h1, h2, w, bucket in a.values():
        by_vector.setdefault((bucket, round(w, 12)), set()).add((h0, h1, h2))
        for h in (h0, h1, h2):
            assert math.floor(-w / 2) <= h <= math.floor(w / 2)
    assert all(len(s) == 1 for s in by_vector.values())
