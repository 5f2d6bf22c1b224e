from __future__ import annotations

from pyspark.sql import functions as F

from trendlens.operators import noise
from trendlens.plans import topic_jobs


def test_batch_noise_is_one_draw_per_batch_and_column(spark, odd):
    rec = topic_jobs.batch_records(spark, odd)
    out = noise.batch_laplace_noise(rec, seed=5)
    spread = out.groupBy("topic_partition", "batch_id").agg(
        *[(F.max(F.col(f"noisy_{c}") - F.col(c)) - F.min(F.col(f"noisy_{c}") - F.col(c))).alias(c)
          for c in ["views", "likes", "comments"]]
    )
    assert all(abs(v) < 1e-6 for r in spread.collect() for v in r[2:] if v is not None)
    again = noise.batch_laplace_noise(rec.repartition(3), seed=5)
    key = ["topic_partition", "msg_offset", "noisy_views", "noisy_likes", "noisy_comments"]
    assert sorted(out.select(*key).collect()) == sorted(again.select(*key).collect())


def test_draws_follow_laplace(spark):
    keys = spark.range(40_000).select(F.col("id").cast("int").alias("topic_partition"),
                                      F.lit(0).cast("bigint").alias("batch_id"),
                                      F.lit(0).cast("bigint").alias("views"),
                                      F.lit(0).cast("bigint").alias("likes"),
                                      F.lit(0).cast("bigint").alias("comments"))
    d = noise.batch_laplace_noise(keys, seed=9).select(F.col("noisy_views").alias("d"))
    mean, mad = d.agg(F.avg("d"), F.avg(F.abs("d"))).first()
    assert abs(mean) < 0.05 and abs(mad - 1.0) < 0.05


def test_row_noise_is_clamped_and_fixed(spark, odd):
    rec = topic_jobs.batch_records(spark, odd)
    out = noise.row_laplace_noise(rec, seed=1)
    assert out.where("noisy_views < 0 or noisy_likes < 0 or noisy_comments < 0").count() == 0
    assert out.where("views is null and noisy_views is not null").count() == 0
    again = noise.row_laplace_noise(rec.repartition(4), seed=1)
    key = ["topic_partition", "msg_offset", "noisy_views"]
    assert sorted(out.select(*key).collect()) == sorted(again.select(*key).collect())
