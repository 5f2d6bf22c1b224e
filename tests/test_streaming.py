from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import message, rows_of, topic
from trendlens.operators import rankings, serve
from trendlens.operators.batches import in_complete_batches
from trendlens.operators.snapshots import SnapshotTable, latest_video_snapshots
from trendlens.operators.windows import bucket_sliding_totals, sliding_totals
from trendlens.plans import topic_jobs
from trendlens.sources.results import ResultStore
from trendlens.sources.segments import FAN
from trendlens.sources.tables import read_table
from trendlens.sources.topic import decode_messages, undecodable_messages
from trendlens.streaming import event_time
from trendlens.streaming.decode_stream import decode_topic_stream
from trendlens.streaming.trend_stream import logged_topic, run_trend_stream, start_trend_stream

RESULT_FORMS = {
    "top_videos_by_likes": topic_jobs.top_videos_by_likes,
    "top_videos_by_views": topic_jobs.top_videos_by_views,
    "top_categories": topic_jobs.top_categories,
    "top_hashtags": topic_jobs.first_hashtags,
}


def _land(spark, tables, folder, files):
    """Write the topic as ``files`` files in offset order (rows unchanged)."""
    msgs = read_table(spark, tables, "topic_messages")
    top = msgs.agg(F.max("msg_offset")).first()[0]
    step = top // files + 1
    for i in range(files):
        msgs.where((F.col("msg_offset") >= i * step) & (F.col("msg_offset") < (i + 1) * step)) \
            .coalesce(1).write.mode("append").parquet(folder)


def _land_by_arrival(spark, tables, folder, files):
    """Write the topic as ``files`` files in arrival order: a message arrives at the
    latest producer time seen so far in its partition, so late rows come late."""
    from pyspark.sql import Window

    msgs = read_table(spark, tables, "topic_messages")
    w = Window.partitionBy("topic_partition").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, 0)
    arrived = msgs.withColumn("_arrival", F.unix_seconds(F.max("sent_at").over(w)))
    lo, hi = arrived.agg(F.min("_arrival"), F.max("_arrival")).first()
    step = (hi - lo) // files + 1
    for i in range(files):
        arrived.where((F.col("_arrival") >= lo + i * step) & (F.col("_arrival") < lo + (i + 1) * step)) \
            .drop("_arrival").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def landed(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed") / "topic")
    _land(spark, odd, folder, 5)
    return folder


@pytest.fixture(scope="module")
def arrived(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("arrived") / "topic")
    _land_by_arrival(spark, odd, folder, 5)
    return folder


def _same_as_batch(spark, store, tables):
    assert rows_of(store.read("sliding_window_metrics")) == rows_of(topic_jobs.sliding_totals(spark, tables))
    for name, job in RESULT_FORMS.items():
        stored = store.read(name)
        assert rows_of(stored) == rows_of(job(spark, tables).select(*stored.columns)), name


def test_stream_equals_batch_over_many_micro_batches(spark, odd, landed, scratch):
    store = run_trend_stream(spark, landed, f"{scratch}/store", f"{scratch}/ck", max_files_per_trigger=1)
    _same_as_batch(spark, store, odd)
    assert rows_of(bucket_sliding_totals(*logged_topic(store))) == rows_of(topic_jobs.bucket_sliding_totals(spark, odd))
    quarantined = {(r.topic_partition, r.msg_offset) for r in store.read_quarantine().collect()}
    assert len(quarantined) == topic_jobs.undecodable_messages(spark, odd).count()


class _Stop(RuntimeError):
    pass


def test_restart_after_failed_write_gives_one_run(spark, odd, landed, scratch):
    def fail_third(epoch, table):
        if epoch == 2 and table == "top_categories":  # the other results of the micro-batch are stored
            raise _Stop("injected failure while storing")

    q = start_trend_stream(spark, landed, f"{scratch}/store", f"{scratch}/ck", max_files_per_trigger=1,
                           before_write=fail_third)
    with pytest.raises(Exception):
        q.awaitTermination()
    q = start_trend_stream(spark, landed, f"{scratch}/store", f"{scratch}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    _same_as_batch(spark, ResultStore(spark, f"{scratch}/store"), odd)


def test_any_offsets_clock_order_and_size_of_counts(spark, scratch):
    """Made-up topic: starts at offset 1000, has gaps, a clock that falls back four hours, counts
    above 2**53, and files that land out of order."""
    rows = []
    for part, first in ((0, 1000), (1, 0), (2, 7)):
        for i in range(130):
            at = 1_772_400_000 + 40 * i - (14_400 if 60 <= i < 95 else 0)
            payload = f'{{"video_id":"v{i % 9}","category":"c{i % 4}","views":{2**53 + 1 + i},"likes":{i % 7},"hashtags":["t{i}"]}}'
            rows.append((part, first + i, at, None if i % 11 == 5 else payload))
    rows = [r for r in rows if r[1] not in (1049, 1060, 74)]
    messages = spark.createDataFrame(rows, "topic_partition int, msg_offset bigint, at bigint, payload string").select(
        "topic_partition", "msg_offset", F.timestamp_seconds("at").alias("sent_at"), "payload")
    place = F.pmod(F.col("msg_offset"), F.lit(1000))
    for lo, hi in ((0, 33), (70, 110), (33, 70), (110, 1000)):
        messages.where((place >= lo) & (place < hi)).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    store = run_trend_stream(spark, f"{scratch}/topic", f"{scratch}/store", f"{scratch}/ck", max_files_per_trigger=1)
    records = decode_messages(messages)
    assert rows_of(store.read("sliding_window_metrics")) == rows_of(sliding_totals(records, messages))
    batched = in_complete_batches(records, messages)
    for name, ranked in {"top_videos_by_views": rankings.top_videos_by_views, "top_categories": rankings.top_categories,
                         "top_hashtags": rankings.first_hashtags}.items():
        stored = store.read(name)
        assert rows_of(stored) == rows_of(ranked(batched).select(*stored.columns)), name


def test_a_long_run_leaves_few_files_and_the_same_rows(spark, odd, scratch):
    """Eleven micro-batches, the last of them late, then a merge of everything."""
    messages = read_table(spark, odd, "topic_messages").persist()
    pieces = 11
    late = F.pmod(F.xxhash64("topic_partition", "msg_offset"), F.lit(50)) == 0
    for i in range(pieces):
        part = late if i == pieces - 1 else ~late & (F.floor(F.col("msg_offset") / 13) % (pieces - 1) == i)
        messages.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    store = run_trend_stream(spark, f"{scratch}/topic", f"{scratch}/store", f"{scratch}/ck", max_files_per_trigger=1, by_category=True)
    assert len(store.segments()) <= 2 * FAN
    _same_as_batch(spark, store, odd)
    by_category = rows_of(topic_jobs.category_sliding_totals(spark, odd))
    assert rows_of(store.read("category_windows")) == by_category
    before = {name: rows_of(store.read(name)) for name in RESULT_FORMS}
    for _ in range(2):
        store.merge()
        assert len(store.segments()) == 1
        assert {name: rows_of(store.read(name)) for name in RESULT_FORMS} == before
        assert all(len(store.read(name).inputFiles()) == 1 for name in RESULT_FORMS)

    # The consumer goes on after a merge, and a batch that is stored again replaces its rows.
    one = store.read("top_categories").where("topic_partition = 0 and batch_id = 1")
    store.store_again("top_categories", one)
    assert rows_of(store.read("top_categories")) == before["top_categories"]
    more = messages.where("topic_partition = 0").agg(F.max("msg_offset")).first()[0] + 1
    rows = [(0, more + i, 10 * i, message(f"new{i}", views=i)) for i in range(60)]
    topic(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    store = run_trend_stream(spark, f"{scratch}/topic", f"{scratch}/store", f"{scratch}/ck")
    everything = messages.unionByName(topic(spark, rows))
    assert rows_of(store.read("sliding_window_metrics")) == rows_of(sliding_totals(decode_messages(everything), everything))


def test_a_write_cut_off_before_its_manifest_does_not_count(spark, scratch):
    store = ResultStore(spark, f"{scratch}/store")
    rows = spark.createDataFrame([(0, b, 1, f"c{b}", b) for b in range(5)], store.schemas["top_categories"])
    store.store_again("top_categories", rows)
    store.write("top_categories", rows.withColumn("total_views", F.lit(-1)), store.next_number())
    assert rows_of(store.read("top_categories")) == rows_of(rows)
    with open(f"{scratch}/store/manifest/2.json", "w") as torn:
        torn.write('{"version": 2, "segm')
    assert rows_of(store.read("top_categories")) == rows_of(rows)


def test_newest_rows_come_from_few_segments(spark, scratch):
    store = ResultStore(spark, f"{scratch}/store")
    for b in range(FAN - 1):
        rows = [(p, b, r, f"c{r}", r) for p in (0, 1) for r in range(1, 4 if p else 2)]
        store.store_again("top_categories", spark.createDataFrame(rows, store.schemas["top_categories"]))
    newest = store.newest("top_categories", 1)
    assert len(newest.inputFiles()) < len(store.read("top_categories").inputFiles())
    for n in (1, 3, 5, 50):
        assert rows_of(serve.recent_rows(store.newest("top_categories", n), n)) == rows_of(serve.recent_rows(store.read("top_categories"), n))


def test_replaying_a_batch_changes_nothing(spark, odd, scratch):
    store = ResultStore(spark, f"{scratch}/store")
    rec = topic_jobs.batch_records(spark, odd)
    likes = rankings.top_videos_by_likes(rec)
    store.store_again("top_videos_by_likes", likes)
    before = rows_of(store.read("top_videos_by_likes"))
    one = likes.where((F.col("topic_partition") == 0) & (F.col("batch_id") == 1))
    store.store_again("top_videos_by_likes", one)
    assert rows_of(store.read("top_videos_by_likes")) == before
    assert store.read("top_categories").count() == 0


def test_windowed_totals_stream_equals_batch(spark, odd, arrived, scratch):
    got = event_time.windowed_totals_stream(spark, arrived, scratch, options={"maxFilesPerTrigger": "1"})
    assert rows_of(got) == rows_of(topic_jobs.windowed_totals(spark, odd))


def test_trending_stream_equals_batch(spark, odd, arrived, scratch):
    got = event_time.trending_hashtags_stream(spark, arrived, scratch, options={"maxFilesPerTrigger": "1"})
    assert rows_of(got) == rows_of(topic_jobs.trending_hashtags_hourly(spark, odd))


def test_snapshot_merge_in_pieces_and_replay(spark, odd, scratch):
    rec = decode_messages(topic_jobs._messages(spark, odd)).withColumn(
        "batch_id", F.floor(F.col("msg_offset") / 25).cast("bigint"))
    table = SnapshotTable(spark, f"{scratch}/snap")
    for lo, hi in [(20, 40), (0, 20), (40, 10_000)]:
        table.merge(rec.where((F.col("batch_id") >= lo) & (F.col("batch_id") < hi)))
    version = table.version()
    assert table.merge(rec.where(F.col("batch_id") < 5)) == version
    assert rows_of(table.read()) == rows_of(latest_video_snapshots(rec))


def test_snapshot_merge_of_a_batch_in_two_parts(spark, scratch):
    msgs = topic(spark, [(0, o, o, message(f"v{o % 4}", views=o)) for o in range(25)])
    rec = decode_messages(msgs).withColumn("batch_id", F.lit(0).cast("bigint"))
    table = SnapshotTable(spark, f"{scratch}/snap")
    table.merge(rec.where("msg_offset < 10"))
    table.merge(rec)
    assert rows_of(table.read()) == rows_of(latest_video_snapshots(rec))


def test_dashboard_reads(spark):
    rows = [(0, 1, r, f"c{r}", 100 - r) for r in range(1, 13)] + [(0, 2, r, f"d{r}", 10 - r) for r in range(1, 5)]
    cats = spark.createDataFrame(rows, "topic_partition int, batch_id bigint, rank int, category string, "
                                       "total_views bigint")
    only_newest = cats.where("batch_id = 1")
    got = [r.category for r in sorted(serve.recent_categories(only_newest).collect(), key=lambda r: r.slot)]
    assert got == [f"c{r}" for r in range(3, 13)]
    mixed = serve.recent_categories(cats).collect()
    assert sorted(r.category for r in mixed) == sorted([f"d{r}" for r in range(1, 5)] + [f"c{r}" for r in range(7, 13)])
    empty = spark.createDataFrame([], cats.schema)
    assert serve.recent_categories(empty).count() == 0


def test_dashboard_latest_batch_option(spark):
    rows = [(0, 1, r, f"c{r}", 100 - r) for r in range(1, 13)] + [(0, 2, r, f"d{r}", 10 - r) for r in range(1, 5)]
    cats = spark.createDataFrame(rows, "topic_partition int, batch_id bigint, rank int, category string, "
                                       "total_views bigint")
    got = [r.category for r in sorted(serve.recent_categories(cats, latest_batch=True).collect(), key=lambda r: r.slot)]
    assert got == ["d1", "d2", "d3", "d4"]


def test_decode_stream_goes_on_where_it_stopped(spark, odd, scratch):
    messages = read_table(spark, odd, "topic_messages")
    folder, run = f"{scratch}/topic", (f"{scratch}/store", f"{scratch}/ck")
    messages.where("msg_offset < 300").write.parquet(folder)
    first = decode_topic_stream(spark, folder, *run).count()
    messages.where("msg_offset >= 300").write.mode("append").parquet(folder)
    both = decode_topic_stream(spark, folder, *run)
    assert first == messages.where("msg_offset < 300").count()
    records = decode_messages(messages)
    assert rows_of(both.where("reason IS NULL").select(*records.columns)) == rows_of(records)
    bad = undecodable_messages(messages)
    assert rows_of(both.where("reason IS NOT NULL").select(*bad.columns)) == rows_of(bad)
