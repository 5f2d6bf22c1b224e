"""The trend classifier over whole videos: fitting, a stored model, scoring and evaluation.

A video's features are its distinct hashtags, counted in 100 hashed buckets
and weighted by how few videos use a bucket.  A stored model holds one row per
bucket with that weight and the classifier's, so new videos are scored without
the videos it was fitted on.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.operators.explain import fit_weights
from trendlens.operators.similarity import NUM_FEATURES
from trendlens.sources.segments import SegmentStore, Table

MODEL = "bucket int, rarity double, weight double, intercept double"
# Probabilities closer than this count as equal.
NEAR = 1e-6


def bucket_counts(videos: DataFrame) -> DataFrame:
    """Add ``counts``: how many of a video's ``tags`` fall in each bucket."""
    hashed = HashingTF(inputCol="tags", outputCol="_tf", numFeatures=NUM_FEATURES).transform(videos)
    return hashed.withColumn("counts", vector_to_array("_tf")).drop("_tf")


def bucket_rarity(counted: DataFrame) -> list[float]:
    """Per bucket ``ln((m + 1) / (d + 1))``, where ``d`` of ``m`` videos use it."""
    used = [F.count_if(F.col("counts")[j] > 0).alias(f"d{j}") for j in range(NUM_FEATURES)]
    rarity = counted.agg(F.count("*").alias("m"), *used).select(
        F.array(*[F.log((F.col("m") + 1) / (F.col(f"d{j}") + 1)) for j in range(NUM_FEATURES)]))
    return rarity.first()[0]


def _numbers(values: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def fit_model(labelled: DataFrame, rarity: list[float]) -> list[tuple[int, float, float, float]] | None:
    """The model's rows for ``counts`` and ``label`` of labelled videos; None unless both labels occur."""
    if labelled.select("label").distinct().count() < 2:
        return None
    weighted = F.zip_with("counts", _numbers(rarity), lambda n, r: n * r)
    weights, intercept = fit_weights(labelled.select(array_to_vector(weighted).alias("features"), F.col("label").cast("double")))
    return [(j, r, w, intercept) for j, (r, w) in enumerate(zip(rarity, weights))]


def probability(model: list[tuple[int, float, float, float]]) -> Column:
    """The probability that a video with these ``counts`` trends."""
    steps = F.zip_with("counts", _numbers([r * w for _, r, w, _ in model]), lambda n, w: n * w)
    margin = F.aggregate(steps, F.lit(model[0][3]), lambda total, x: total + x)
    return 1 / (1 + F.exp(-margin))


class ModelTable:
    """Versions of a fitted model; the newest one is read."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = SegmentStore(spark, root, {"model": Table(MODEL)})

    def save(self, model: list[tuple[int, float, float, float]]) -> None:
        self.store.commit({"model": self.store.spark.createDataFrame(model, MODEL).coalesce(1)})

    def load(self) -> list[tuple[int, float, float, float]] | None:
        newest = self.store.segments()[-1:]
        return sorted(map(tuple, self.store.read("model", newest).collect())) if newest else None


def score_videos(videos: DataFrame, model: list[tuple[int, float, float, float]]) -> DataFrame:
    """(video_id, probability) for videos with their ``tags``."""
    return bucket_counts(videos).select("video_id", probability(model).alias("probability"))


def cross_validated(labelled: DataFrame, rarity: list[float], folds: int = 5) -> DataFrame:
    """Score each fold of labelled videos by a model of the others: how well it ranks and predicts.

    ``auc`` is the share of pairs of a trending and another video in which the
    former has the higher probability.  It is counted from the distinct
    probabilities in cells of their least difference, so no fold is ever
    sorted as a whole and no pairs of videos are made.
    """
    labelled = labelled.withColumn("fold", (F.crc32("video_id") % folds).cast("int"))
    scored = None
    for fold in range(folds):
        others = labelled.where(F.col("fold") != fold)
        model = fit_model(others, rarity)
        base = others.agg(F.avg("label")).first()[0]
        p = F.lit(None).cast("double") if model is None else probability(model)
        part = labelled.where(F.col("fold") == fold).select("fold", "label", p.alias("p"), F.lit(None if model is None else float(base)).cast("double").alias("base"))
        scored = part if scored is None else scored.unionByName(part)

    def loss(of: str) -> Column:
        return F.avg(-F.log(F.when(F.col("label") == 1, F.col(of)).otherwise(1 - F.col(of))))

    summary = scored.groupBy("fold").agg(
        F.count("*").alias("videos"), F.sum("label").cast("bigint").alias("trending"), loss("p").alias("log_loss"), loss("base").alias("base_log_loss"))
    values = scored.where("p IS NOT NULL").groupBy("fold", F.floor(F.col("p") / NEAR).alias("cell"), "p").agg(
        F.sum("label").alias("ones"), F.sum(1 - F.col("label")).alias("zeros"))
    cells = values.groupBy("fold", "cell").agg(F.sum("zeros").alias("zeros"))
    below = F.coalesce(F.sum("zeros").over(Window.partitionBy("fold").orderBy("cell").rangeBetween(Window.unboundedPreceding, -2)), F.lit(0))
    sure = values.where("ones > 0").join(cells.select("fold", "cell", below.alias("below")), ["fold", "cell"]).groupBy("fold").agg(
        F.sum(F.col("ones") * F.col("below")).alias("sure"))
    near = values.where("zeros > 0").select("fold", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)).alias("cell"), F.col("p").alias("q"), F.col("zeros").alias("others"))
    won = F.when(F.abs(F.col("p") - F.col("q")) < NEAR, 0.5).when(F.col("p") > F.col("q"), 1.0).otherwise(0.0)
    close = values.where("ones > 0").join(near, ["fold", "cell"]).groupBy("fold").agg(F.sum(won * F.col("ones") * F.col("others")).alias("close"))
    pairs = F.col("trending") * (F.col("videos") - F.col("trending"))
    auc = F.when(F.col("log_loss").isNotNull() & (pairs > 0), (F.coalesce("sure", F.lit(0)) + F.coalesce("close", F.lit(0.0))) / pairs)
    return summary.join(sure, "fold", "left").join(close, "fold", "left").select(
        "fold", "videos", "trending", auc.alias("auc"), "log_loss", "base_log_loss")
