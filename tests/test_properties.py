"""Property tests: operators against plain Python statements of their rules on generated input."""

from __future__ import annotations

import re
import time

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import message, topic
from trendlens.functions.counts import parse_count
from trendlens.functions.hashtags import extract_hashtags
from trendlens.operators import windows
from trendlens.operators.windows import MergedBuckets
from trendlens.sources.topic import decode_messages

SPARK_SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# text built from the characters that matter to the hashtag rule
TAG_TEXT = st.text(
    alphabet=st.sampled_from(list("#ab_Z9 \u00e9\u65e5\u00b2!-\n\u0301\u0663") + ["\U0001f3b5"]), max_size=40
)
COUNT_TEXT = st.one_of(
    st.none(), st.from_regex(r"[ \t]?[+-]?[0-9]{1,20}[ \t]?", fullmatch=True),
    st.text(alphabet=st.sampled_from(list("0123456789 ,.K+-en/a")), max_size=8),
)
HASHTAG = regex.compile(r"#([\p{L}\p{N}_]+)")


def _python_count(text):
    if text is None:
        return 0
    t = text.strip(" \t\n\r\f\v")
    if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63:
        return int(t)
    return None


@SPARK_SETTINGS
@given(st.lists(TAG_TEXT, min_size=1, max_size=20))
def test_extraction_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(extract_hashtags("d")).collect()]
    assert got == [HASHTAG.findall(t) for t in texts]


@SPARK_SETTINGS
@given(st.lists(COUNT_TEXT, min_size=1, max_size=20))
def test_count_parsing_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(parse_count("c")).collect()]
    assert got == [_python_count(t) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 5000)), max_size=60))
def test_bucket_estimate_bounded_by_exact_for_ordered_clocks(values):
    w = MergedBuckets(3600)
    clock = 0
    trace = []
    for v, step in values:
        clock += step
        trace.append((v, clock))
        w.add(v, clock)
    exact = sum(v for v, s in trace if s > clock - 3600)
    assert 0 <= w.estimate() <= exact


@SPARK_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(-4000, 4000), st.booleans()), min_size=25, max_size=75))
def test_sliding_totals_match_brute_force_on_late_data(spark, rows):
    # made-up messages: a value, a clock jitter that makes some rows late, and undecodable ones
    msgs, second = [], 0
    for offset, (v, jitter, bad) in enumerate(rows):
        second += 60
        payload = "ping" if bad else message(f"v{offset}", views=v)
        msgs.append((0, offset, max(0, second + jitter), payload))
    df = topic(spark, msgs)
    got = {r.batch_id: r.total_views for r in windows.sliding_totals(decode_messages(df), df).collect()}
    want = {}
    for last in range(24, len(msgs), 25):
        now = msgs[last][2]
        want[last // 25] = sum(
            rows[o][0] for o, (_, _, s, p) in enumerate(msgs[: last + 1]) if p != "ping" and now - 3600 < s <= now
        )
    assert got == want


@settings(max_examples=300)
@given(st.lists(st.tuples(st.sampled_from([0, 1, 2, 3, 4, 8, 2**53 + 1]), st.integers(0, 60)), max_size=60))
def test_merged_buckets_equal_a_walk_through_the_whole_list(values):
    """Every value again expires, then pairs equal neighbours by a regular expression over the whole list."""
    state, plain = MergedBuckets(20), []
    for value, second in values:
        state.add(value, second)
        plain = [(v, s) for v, s in [*plain, (value, second)] if s > second - 20]
        text = "".join(f"{v}@{s};" for v, s in plain)
        text = re.sub(r"\b(\d+)@(\d+);\1@\d+;", lambda m: f"{2 * int(m[1])}@{m[2]};", text)
        plain = [tuple(map(int, x.split("@"))) for x in text.split(";") if x]
        assert state.buckets == plain
        assert state.estimate() == (sum(v for v, _ in plain[:-1]) + plain[-1][0] // 2)
        state = MergedBuckets(20, state.buckets)


def test_merged_buckets_take_time_in_proportion():
    def took(n):
        state, start = MergedBuckets(3600), time.process_time()
        for i in range(n):
            state.add(i % 7 + 3 * i, i * 3600 // n)
        return time.process_time() - start

    # Eight times the values: a walk per value would take 64 times as long.
    assert took(128_000) < 32 * took(16_000)
