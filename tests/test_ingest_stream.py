"""The ingest stream equals the table form in whatever order and portions responses land."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from trendlens.plans import ingest_jobs, stream_jobs
from trendlens.sources.tables import read_table
from trendlens.streaming import ingest_stream
from trendlens.streaming.ingest_stream import IngestStore, read_published_topic


class _Stop(RuntimeError):
    pass


def _land(responses, folder, parts):
    for part in parts:
        responses.where(part).coalesce(1).write.mode("append").parquet(folder)


def _messages(spark, root):
    return sorted((r.msg_offset, r.seq, r.sent_at, r.payload) for r in read_published_topic(spark, f"{root}/topic").collect())


def _expected_messages(spark, tables, mode="exact"):
    rows = ingest_jobs.encode_messages(ingest_jobs.published_rows(spark, tables, mode)).collect()
    at = {r.seq: r.ingest_ts for r in ingest_jobs.scan_video_responses(spark, tables).collect()}
    return [(n, r.seq, at[r.seq], r.payload) for n, r in enumerate(sorted(rows))]


@pytest.mark.parametrize("mode", ["exact", "bloom"])
def test_reversed_landing_a_stop_and_copies_equal_the_table_form(spark, odd, scratch, mode):
    """The highest seqs land first, copies of responses land later, and the run stops while it writes."""
    responses = read_table(spark, odd, "video_responses")
    top = responses.agg(F.max("seq")).first()[0]
    seq = F.col("seq")
    _land(responses, f"{scratch}/landed", [seq > 0.7 * top, (seq > 0.4 * top) & (seq <= 0.8 * top), seq <= 0.4 * top, seq % 5 == 0])

    def run(stop=None):
        def fail(epoch, table):
            if (epoch, table) == stop:
                raise _Stop("stopped while writing")

        return ingest_jobs.run_ingest(spark, odd, scratch, f"{scratch}/landed", mode=mode, max_files_per_trigger=1, before_write=fail)

    for stop in ((1, "rejected"), (2, "topic")):
        with pytest.raises(Exception, match="stopped while writing"):
            run(stop)
    store = run()
    expected = ingest_jobs.published_rows(spark, odd, mode)
    assert rows_of(store.rows().select(*expected.columns)) == rows_of(expected)
    assert _messages(spark, scratch) == _expected_messages(spark, odd, mode)

    # Rejected responses are kept whole, once each.
    whole = {r.seq: r for r in responses.collect()}
    kept = store.quarantine().collect()
    reasons = {r.seq: r.reason for r in ingest_jobs.validate_video_responses(spark, odd).collect() if r.reason}
    assert {r.seq: r.reason for r in kept if r.reason != "no_hit"} == reasons
    assert len({r.seq for r in kept}) == len(kept)
    assert all((r.requested_id, r["items"]) == (whole[r.seq].requested_id, whole[r.seq]["items"]) for r in kept)

    # Nothing new has landed: a further run changes nothing.
    before = _messages(spark, scratch)
    run()
    assert _messages(spark, scratch) == before


def test_merged_segments_keep_first_sightings(spark, odd, scratch):
    responses = read_table(spark, odd, "video_responses")
    _land(responses, f"{scratch}/landed", [F.pmod(F.xxhash64("seq"), F.lit(9)) == i for i in range(9)])
    ingest_stream.run_ingest_stream(
        spark, f"{scratch}/landed", scratch, ingest_jobs._categories(spark, odd), max_files_per_trigger=1)
    store = IngestStore(spark, f"{scratch}/store")
    assert len(store.segments()) < 9
    assert rows_of(store.rows().select("seq", "video_id", "hashtags")) == rows_of(ingest_jobs.first_seen_hashtags(spark, odd))


def test_trends_are_the_same_at_once_and_in_portions(spark, odd, scratch):
    responses = read_table(spark, odd, "video_responses")
    late = F.pmod(F.xxhash64("seq"), F.lit(40)) == 0
    at_once = rows_of(stream_jobs.trends_from_responses(spark, odd))
    assert at_once
    for part in (~late & (F.col("seq") % 2 == 0), ~late & (F.col("seq") % 2 == 1), late):
        _land(responses, f"{scratch}/landed", [part])
        in_portions = stream_jobs.trends_of_published(spark, odd, scratch, f"{scratch}/landed")
    assert rows_of(in_portions) == at_once
    assert rows_of(stream_jobs.trends_of_published(spark, odd, scratch, f"{scratch}/landed")) == at_once

    # Plain loops over the messages, for the leaders of each batch.
    messages = [json.loads(p) for *_, p in _expected_messages(spark, odd)]
    for row in at_once:
        batch = messages[25 * row[0]: 25 * row[0] + 25]
        best = max(range(25), key=lambda i: (batch[i].get("likes", -1), -i))
        assert row[6] == batch[best].get("title")
