from __future__ import annotations

import hashlib
import json
import os

import pandas as pd
from pyspark.sql import functions as F

from tests import golden
from tests.helpers import rows_of
from trendlens.operators import ingest
from trendlens.plans import ingest_jobs
from trendlens.sources import landed
from trendlens.sources.tables import read_table


def _golden(spark):
    raw = golden.responses(spark)
    return raw, landed.distinct_responses(raw)


def test_validation_reasons(spark):
    _, responses = _golden(spark)
    got = dict(rows_of(ingest.validate_responses(responses)))
    assert got == {0: None, 1: None, 2: None, 3: None, 4: None, 5: "missing_field", 6: "no_items", 7: None,
                   8: "bad_count"}


def test_flatten_defaults(spark):
    _, responses = _golden(spark)
    flat = {r.seq: r for r in ingest.flatten_videos(responses).collect()}
    assert sorted(flat) == [0, 1, 2, 3, 4, 7]
    assert flat[2].description == "" and flat[2].likes == 0 and flat[2].comments == 0
    assert flat[0].published_at is not None


def test_first_seen_golden(spark):
    _, responses = _golden(spark)
    tagged = ingest.response_hashtags(ingest.valid_responses(responses))
    got = {r.seq: r.hashtags for r in ingest.first_seen_hashtags(tagged).collect()}
    assert got == {0: ["Music", "live"], 1: ["gaming", "café"], 2: [], 3: ["music", "none"], 4: [],
                   7: ["lost", "new"]}


def test_publish_golden(spark):
    raw, responses = _golden(spark)
    hits = landed.search_hits(golden.polls(spark))
    cats = landed.scan_categories(golden.categories(spark))
    paired = ingest.pair_hits_with_details(hits, responses).select("seq")
    valid = ingest.valid_responses(responses).join(paired, "seq", "left_semi")
    named = ingest.with_category_names(ingest.with_counts(valid), cats)
    got = {r.seq: (r.category, r.views, r.likes) for r in named.collect()}
    assert got == {0: ("Music", 100, 10), 1: ("Gaming", 300, 10), 2: ("Unknown", 50, 0), 3: ("Music", 300, 40),
                   4: ("Music", 120, 12), 7: ("Gaming", 9, 0)}


def _sequential_first_seen(rows):
    seen, out = set(), {}
    for seq, tags in sorted(rows):
        keep = []
        for t in tags:
            if t not in seen:
                seen.add(t)
                keep.append(t)
        out[seq] = keep
    return out


def _sequential_bloom(rows, bits, hashes):
    filled, out = set(), {}
    for seq, tags in sorted(rows):
        keep = []
        for t in tags:
            pos = {int(hashlib.md5(f"{i}:{t}".encode()).hexdigest()[:8], 16) % bits for i in range(hashes)}
            if not pos <= filled:
                keep.append(t)
                filled |= pos
        out[seq] = keep
    return out


def test_first_seen_matches_sequential_filter(spark, odd):
    responses = landed.distinct_responses(landed.read_video_responses(spark, odd))
    tagged = ingest.response_hashtags(ingest.valid_responses(responses))
    rows = [(r.seq, list(r.hashtags)) for r in tagged.collect()]
    got = {r.seq: list(r.hashtags) for r in ingest.first_seen_hashtags(tagged).collect()}
    assert got == _sequential_first_seen(rows)


def test_bloom_matches_sequential_filter_with_false_positives(spark, odd):
    responses = landed.distinct_responses(landed.read_video_responses(spark, odd))
    tagged = ingest.response_hashtags(ingest.valid_responses(responses))
    rows = [(r.seq, list(r.hashtags)) for r in tagged.collect()]
    # a small filter, so that false positives happen
    got = {r.seq: list(r.hashtags) for r in ingest.bloom_first_seen(tagged, capacity=20, error_rate=0.3).collect()}
    bits, hashes = ingest.bloom_parameters(20, 0.3)
    assert got == _sequential_bloom(rows, bits, hashes)
    exact = _sequential_first_seen(rows)
    lost = sum(len(exact[s]) - len(got[s]) for s in exact)
    assert lost > 0
    for s in exact:
        it = iter(exact[s])
        assert all(t in it for t in got[s])


def test_bloom_default_size_keeps_almost_all(spark, sf001):
    tagged = ingest_jobs._valid_tagged(spark, sf001)
    exact = {r.seq: r.hashtags for r in ingest.first_seen_hashtags(tagged).collect()}
    bloom = {r.seq: r.hashtags for r in ingest.bloom_first_seen(tagged).collect()}
    kept = sum(len(v) for v in exact.values())
    missing = kept - sum(len(v) for v in bloom.values())
    assert missing <= 0.002 * kept


def test_hashtag_first_sightings(spark, odd):
    responses = ingest.valid_responses(landed.distinct_responses(landed.read_video_responses(spark, odd)))
    tagged = ingest.response_hashtags(responses, keep=("ingest_ts",))
    got = {r.hashtag: (r.first_seq, r.first_video_id, r.occurrences, r.videos)
           for r in ingest.hashtag_first_sightings(tagged).collect()}
    exp, vids = {}, {}
    for r in sorted(tagged.collect(), key=lambda r: r.seq):
        for t in r.hashtags:
            if t not in exp:
                exp[t] = [r.seq, r.video_id, 0]
            exp[t][2] += 1
            vids.setdefault(t, set()).add(r.video_id)
    assert got == {t: (a, b, c, len(vids[t])) for t, (a, b, c) in exp.items()}


def test_scan_categories_last_entry_wins(spark, odd):
    cats = landed.scan_categories(read_table(spark, odd, "category_responses"))
    raw = pd.read_parquet(os.path.join(odd, "category_responses.parquet"))
    latest = raw.sort_values("fetched_at").groupby("region").tail(1)
    exp = {}
    for _, r in latest.iterrows():
        for item in r["items"]:
            if item["snippet"] is not None and item["id"] is not None:
                exp[(r["region"], item["id"])] = (item["snippet"]["title"], item["snippet"]["assignable"])
    got = {(r.region, r.category_id): (r.category, r.assignable) for r in cats.collect()}
    assert got == exp


def test_hits_without_details_and_pairs_partition_the_hits(spark, odd):
    hits = ingest_jobs._hits(spark, odd)
    missing = ingest_jobs.hits_without_details(spark, odd)
    paired = ingest_jobs.pair_hits_with_details(spark, odd)
    fetched = landed.read_video_responses(spark, odd).select("poll_id", F.col("requested_id").alias("video_id"))
    assert missing.join(fetched, ["poll_id", "video_id"]).count() == 0
    assert hits.join(missing, ["poll_id", "hit_position"], "left_anti").join(
        fetched.distinct(), ["poll_id", "video_id"], "left_anti").count() == 0
    assert paired.select("seq").distinct().count() == paired.count()


def test_encode_round_trip(spark, odd):
    rows = ingest_jobs.publish_video_messages(spark, odd)
    encoded = {r.seq: json.loads(r.payload) for r in ingest_jobs.encode_video_messages(spark, odd).collect()}
    for r in rows.collect():
        back = encoded[r.seq]
        for k in ["video_id", "title", "published_at", "channel", "description", "hashtags", "category",
                  "views", "likes", "comments"]:
            assert back.get(k) == r[k]


def test_extract_matches_python_regex_rule(spark, odd):
    import regex

    responses = landed.distinct_responses(landed.read_video_responses(spark, odd))
    got = {r.seq: r.hashtags for r in ingest.response_hashtags(responses).collect()}
    descs = {r.seq: r.description for r in responses.where(F.col("has_snippet")).collect()}
    pattern = regex.compile(r"#([\p{L}\p{N}_]+)")
    assert got == {s: pattern.findall(d or "") for s, d in descs.items()}
