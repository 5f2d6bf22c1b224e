"""Similar videos found in many short steps equal those of a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from tests.helpers import rows_of
from trendlens.operators import related


def expected(videos, k=10):
    m, tags = len(videos), {t for v in videos.values() for t in v}
    weight = {t: math.log((m + 1) / (sum(t in v for v in videos.values()) + 1)) ** 2 for t in tags}
    norm = {v: math.sqrt(sum(weight[t] for t in s)) for v, s in videos.items()}
    out = []
    for a, ours in videos.items():
        near = [(-round(sum(weight[t] for t in ours & theirs) / (norm[a] * norm[b]), 9), b, len(ours & theirs))
                for b, theirs in videos.items() if b != a and norm[a] * norm[b] > 0 and ours & theirs]
        out += [(a, r + 1, b, n, -s) for r, (s, b, n) in enumerate(sorted(x for x in near if x[0])[:k])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("short,step", [(1, 2), (5, 3), (64, 16)])
def test_widening_search_finds_the_same_videos(spark, monkeypatch, short, step):
    monkeypatch.setattr(related, "SHORT", short)
    monkeypatch.setattr(related, "STEP", step)
    draw = random.Random(7)
    # Few tags are common, many are rare; some videos share all theirs, some have none.
    sets = [{f"t{int(draw.paretovariate(0.6)) % 60}" for _ in range(draw.randrange(5))} for _ in range(150)] + [{"t1"}] * 40 + [{"t1", "t2"}] * 12
    videos = {f"v{i:03d}": s for i, s in enumerate(sets)}
    df = spark.createDataFrame([(v, sorted(s)) for v, s in videos.items()], "video_id string, tags array<string>")
    got = rows_of(related.similar_videos(df))
    want = expected(videos)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in want], abs=2e-9)


def test_a_common_tag_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(related, "BLOCK", 10)
    rows = [(f"l{i}", ["common"]) for i in range(95)]
    side = lambda c: spark.createDataFrame(rows, "list string, tags array<string>").selectExpr(f"struct(list) {c}", "explode(tags) tag")
    ours, theirs = related._in_blocks(side("a"), side("b"))
    met = ours.join(theirs, ["tag", "ours", "theirs"])
    assert met.count() == met.select("a", "b").distinct().count() == 95 * 95
    assert met.groupBy("ours", "theirs").count().agg({"count": "max"}).first()[0] < 95 * 95 / 10
    assert ours.rdd.getNumPartitions() == 1 + 95 * 95 // 100


def test_a_tag_that_every_video_carries_makes_none_similar(spark):
    df = spark.createDataFrame([("a", ["x"]), ("b", ["x"]), ("c", ["x"])], "video_id string, tags array<string>")
    assert related.similar_videos(df).count() == 0
    assert related.similar_videos(df.limit(0)).count() == 0
