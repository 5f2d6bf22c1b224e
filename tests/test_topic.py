from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pandas as pd
import pytest

from tests.helpers import message, rows_of, topic
from trendlens.operators import batches, hashtags, rankings, windows
from trendlens.operators.windows import MergedBuckets
from trendlens.plans import topic_jobs
from trendlens.sources.topic import decode_messages, undecodable_messages

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$")


def _python_decode(payload):
    """The decoding rule written with the standard JSON parser."""
    if payload is None:
        return "null"
    try:
        obj = json.loads(payload)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    if not isinstance(obj.get("video_id"), str):
        return "no_video_id"

    def s(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    def n(k):
        v = obj.get(k)
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v
        if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
            return int(v)
        return None

    tags = obj.get("hashtags")
    tags = [t for t in tags if isinstance(t, str)] if isinstance(tags, list) else []
    pub = s("published_at")
    when = None
    if pub is not None and ISO.match(pub):
        when = dt.datetime.fromisoformat(pub.rstrip("Z").replace(" ", "T")[:26])
    return (s("video_id"), s("title"), when, s("channel"), s("description"), tags, s("category"),
            n("views"), n("likes"), n("comments"))


def test_decode_matches_python_json(spark, odd):
    raw = pd.read_parquet(os.path.join(odd, "topic_messages.parquet"))
    expected = {(r.topic_partition, r.msg_offset): _python_decode(r.payload) for r in raw.itertuples()}
    msgs = topic_jobs._messages(spark, odd)
    got = {(r.topic_partition, r.msg_offset): (r.video_id, r.title, r.published_at, r.channel, r.description,
                                                r.hashtags, r.category, r.views, r.likes, r.comments)
           for r in decode_messages(msgs).collect()}
    bad = {(r.topic_partition, r.msg_offset): r.reason for r in undecodable_messages(msgs).collect()}
    assert set(got) | set(bad) == set(expected) and not set(got) & set(bad)
    for k, v in expected.items():
        assert (bad[k] if isinstance(v, str) else got[k]) == v, k


def test_undecodable_reasons(spark):
    # made-up payloads, one per kind of damage
    df = topic(spark, [(0, 0, 0, None), (0, 1, 1, "ping"), (0, 2, 2, ""), (0, 3, 3, '{"video_id": "a", "ti'),
                       (0, 4, 4, "null"), (0, 5, 5, "[1,2]"), (0, 6, 6, "{}"), (0, 7, 7, message("v1"))])
    got = dict(rows_of(undecodable_messages(df), ["msg_offset", "reason"]))
    assert got == {0: "null", 1: "not_json", 2: "not_json", 3: "not_json", 4: "not_object", 5: "not_object",
                   6: "no_video_id"}


@pytest.mark.parametrize("n,expected", [(24, 0), (25, 1), (60, 2)])
def test_count_batches_holds_back_partial(spark, n, expected):
    df = topic(spark, [(0, i, i, message(f"v{i}")) for i in range(n)])
    assert batches.count_batches(df).count() == expected


def test_count_batches_counts_records(spark):
    rows = [(1, i, i, message(f"v{i}") if i % 5 else "ping") for i in range(25)]
    (b,) = batches.count_batches(topic(spark, rows)).collect()
    assert (b.messages, b.records, b.first_offset, b.last_offset) == (25, 20, 0, 24)


def _golden_records(spark):
    # the valid golden records as one batch of one partition
    recs = [(0, "a", "Alpha", "Music", 100, 10, 1, ["Music", "live"]),
            (1, "b", "Beta", "Gaming", 300, 10, 5, ["gaming", "café"]),
            (2, "c", "Gamma", "Unknown", 50, 0, 0, []),
            (3, "d", "Delta", "Music", 300, 40, 2, ["music", "none"]),
            (4, "a", "Alpha", "Music", 120, 12, 1, []),
            (7, "f", "Zeta", "Gaming", 9, 0, 0, ["lost", "new"])]
    rows = [(0, o, o, message(v, title=t, category=c, views=vw, likes=lk, comments=cm, hashtags=h))
            for o, v, t, c, vw, lk, cm, h in recs]
    return batches.with_batch_id(decode_messages(topic(spark, rows)), size=25)


def test_golden_leaderboards(spark):
    rec = _golden_records(spark)
    likes = [r.msg_offset for r in sorted(rankings.top_videos_by_likes(rec).collect(), key=lambda r: r.rank)]
    views = [r.msg_offset for r in sorted(rankings.top_videos_by_views(rec).collect(), key=lambda r: r.rank)]
    assert likes == [3, 4, 0, 1, 2, 7]
    assert views == [1, 3, 4, 0, 2, 7]
    cats = [(r.category, r.total_views) for r in sorted(rankings.top_categories(rec).collect(), key=lambda r: r.rank)]
    assert cats == [("Music", 520), ("Gaming", 309), ("Unknown", 50)]
    tags = [r.hashtag for r in sorted(rankings.first_hashtags(rec).collect(), key=lambda r: r.rank)]
    assert tags == ["Music", "live", "gaming", "music", "none", "lost", "new"]


def test_first_hashtags_stops_at_k(spark):
    rows = [(0, i, i, message(f"v{i}", hashtags=[f"t{i}a", "x", "日本"])) for i in range(25)]
    rec = batches.with_batch_id(decode_messages(topic(spark, rows)))
    got = [r.hashtag for r in sorted(rankings.first_hashtags(rec).collect(), key=lambda r: r.rank)]
    assert got == ["t0a", "x", "t1a", "x", "t2a", "x", "t3a", "x", "t4a", "x"]


def test_hashtag_weights_fold_case(spark):
    rows = [(0, 0, 0, message("a", description="#Music #MUSIC #music #Live")), (0, 1, 1, message("b", description="#live"))]
    tags = hashtags.description_hashtags(decode_messages(topic(spark, rows)))
    got = {r.hashtag: (r.occurrences, r.weight) for r in hashtags.hashtag_weights(tags).collect()}
    assert got == {"music": (3, 1.0), "live": (2, 2 / 3)}


# (values as value@second) -> (bucket estimate, exact total)
TRACES = [
    ([], 0, 0),
    ([(10, 0)], 5, 10),
    ([(10, 0), (10, 1)], 10, 20),
    ([(5, 0), (7, 1), (9, 2)], 16, 21),
    ([(4, 0), (2, 1), (2, 2)], 6, 8),
    ([(4, 0), (2, 1), (2, 2), (1, 3)], 8, 9),
    ([(6, 0), (4, 3599)], 8, 10),
    ([(6, 0), (4, 3600)], 2, 4),
    ([(8, 0), (8, 3000), (3, 3600)], 1, 11),
]


@pytest.mark.parametrize("trace,estimate,exact", TRACES)
def test_bucket_window_traces(trace, estimate, exact):
    w = MergedBuckets(3600)
    for v, s in trace:
        w.add(v, s)
    assert w.estimate() == estimate


@pytest.mark.parametrize("trace,estimate,exact", [t for t in TRACES if t[0]])
def test_window_traces_through_spark(spark, trace, estimate, exact):
    # the trace's values sit at the end of one batch, whose last message sets the clock
    n = len(trace)
    rows = [(0, i, 0, "ping") for i in range(25 - n)]
    rows += [(0, 25 - n + i, s, message(f"v{i}", views=v)) for i, (v, s) in enumerate(trace)]
    df = topic(spark, rows)
    rec = decode_messages(df)
    (exact_row,) = windows.sliding_totals(rec, df).collect()
    (bucket_row,) = windows.bucket_sliding_totals(rec, df).collect()
    assert exact_row.total_views == exact
    assert bucket_row.total_views == estimate


def _brute_totals(spark, tables):
    msgs = pd.read_parquet(os.path.join(tables, "topic_messages.parquet"))
    rec = decode_messages(topic_jobs._messages(spark, tables)).toPandas()
    rec["s"] = rec.ts.values.astype("datetime64[us]").astype("int64") // 10**6
    msgs["s"] = msgs.sent_at.dt.tz_localize(None).values.astype("datetime64[us]").astype("int64") // 10**6
    out = {}
    for (p, last), g in msgs[msgs.msg_offset % 25 == 24].groupby(["topic_partition", "msg_offset"]):
        now = int(g.s.iloc[0])
        r = rec[(rec.topic_partition == p) & (rec.msg_offset <= last) & (rec.s > now - 3600) & (rec.s <= now)]
        out[(p, last // 25)] = tuple(int(r[c].fillna(0).sum()) for c in ["views", "likes", "comments"])
    return out


def test_sliding_totals_match_brute_force(spark, odd):
    got = {(r.topic_partition, r.batch_id): (r.total_views, r.total_likes, r.total_comments)
           for r in topic_jobs.sliding_totals(spark, odd).collect()}
    assert got == _brute_totals(spark, odd)


def test_bucket_estimate_never_exceeds_exact_when_clocks_are_in_order(spark):
    import random

    rnd = random.Random(4)
    rows, second = [], 0
    for o in range(500):
        second += rnd.choice([0, 1, 5, 30, 200])
        rows.append((0, o, second, message(f"v{o}", views=rnd.choice([1, 2, 4, 8, 3]), likes=rnd.randint(0, 9))))
    df = topic(spark, rows)
    rec = decode_messages(df)
    exact = {r.batch_id: r for r in windows.sliding_totals(rec, df).collect()}
    bucket = windows.bucket_sliding_totals(rec, df).collect()
    assert len(bucket) == 20
    for r in bucket:
        assert r.total_views <= exact[r.batch_id].total_views and r.total_likes <= exact[r.batch_id].total_likes


def test_category_totals_add_up(spark, odd):
    per_cat = {}
    for r in topic_jobs.category_sliding_totals(spark, odd).collect():
        k = (r.topic_partition, r.batch_id)
        per_cat[k] = per_cat.get(k, 0) + r.total_views
    exact = {(r.topic_partition, r.batch_id): r.total_views for r in topic_jobs.sliding_totals(spark, odd).collect()}
    assert all(per_cat.get(k, 0) == v for k, v in exact.items())


def test_results_do_not_depend_on_partitioning(spark, odd):
    base = rows_of(topic_jobs.sliding_totals(spark, odd))
    msgs = topic_jobs._messages(spark, odd).repartition(7)
    again = rows_of(windows.sliding_totals(decode_messages(msgs), msgs))
    assert base == again
    assert not any(isinstance(x, float) and math.isnan(x) for r in base for x in r)


def test_totals_of_windows_longer_than_an_hour(spark):
    df = topic(spark, [(0, i, 280 * i, message(f"v{i}", views=1)) for i in range(25)])
    (row,) = windows.sliding_totals(decode_messages(df), df, seconds=7200).collect()
    assert row.total_views == 25


def test_counts_as_text_are_digits_only(spark):
    df = topic(spark, [(0, i, 0, message("v", views=v)) for i, v in enumerate(["641", "641\n", " 641", "6a"])])
    assert [r.views for r in decode_messages(df).orderBy("msg_offset").collect()] == [641, None, None, None]


def test_payloads_with_repeated_keys_or_trailing_text(spark):
    """Made-up payloads: of a repeated key the last value counts; one payload is one JSON value."""
    payloads = ['{"video_id":"a","video_id":"b"}', '{"video_id":"b"} trailing', '{"video_id":"a"}{"video_id":"b"}',
                '{"video_id":"a"},{"video_id":"b"}', "12 abc", "12", "", '{"video_id":"x"} \n']
    msgs = topic(spark, [(0, i, i, p) for i, p in enumerate(payloads)])
    assert {r.msg_offset: r.video_id for r in decode_messages(msgs).collect()} == {0: "b", 7: "x"}
    assert {r.msg_offset: r.reason for r in undecodable_messages(msgs).collect()} == {
        1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json", 5: "not_object", 6: "not_json"}
