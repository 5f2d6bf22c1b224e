"""Jobs of the feature branch: noise, tag features, similarity, clusters, the
classifier and its attributions.  Each takes (spark, tables_dir).

Noise and random labels use the fixed seed ``SEED`` so a job run twice
returns the same rows; the operators draw a fresh seed when given none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import explain, noise, related, scoring, similarity
from trendlens.plans.topic_jobs import batch_records
from trendlens.session import checkpoint_root, new_work_dir, stored
from trendlens.sources import topic
from trendlens.sources.tables import read_table

SEED = 42
OCC = ["topic_partition", "msg_offset", "pos", "batch_id"]


def _tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.tfidf_occurrences(batch_records(spark, tables_dir))


def batch_laplace_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters with one Laplace draw per column and batch added."""
    rec = batch_records(spark, tables_dir)
    return noise.batch_laplace_noise(rec, seed=SEED).select(
        "topic_partition", "msg_offset", "batch_id", "views", "likes", "comments",
        "noisy_views", "noisy_likes", "noisy_comments",
    )


def row_laplace_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters with an independent Laplace draw per value, clamped at zero."""
    rec = batch_records(spark, tables_dir)
    return noise.row_laplace_noise(rec, seed=SEED).select(
        "topic_partition", "msg_offset", "batch_id", "views", "likes", "comments",
        "noisy_views", "noisy_likes", "noisy_comments",
    )


def tokenize_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag occurrence of a complete batch with its lower-cased tokens."""
    occ = similarity.tokenize_hashtags(similarity.occurrences(batch_records(spark, tables_dir)))
    return occ.select(*OCC, "video_id", "hashtag", "tokens")


def hashed_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag occurrence with its token and hashed bucket."""
    occ = similarity.occurrences(batch_records(spark, tables_dir))
    return similarity.hashed_tf(occ).select(*OCC, "token", "bucket", "tf")


def hashtag_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag occurrence with its per-batch TF-IDF weight."""
    return _tfidf(spark, tables_dir).select(*OCC, "video_id", "bucket", "weight")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag occurrence with its 100-wide feature array."""
    return explain.assemble_features(_tfidf(spark, tables_dir)).select(*OCC, "features")


def random_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fair random label per tag occurrence (the classifier's null baseline)."""
    return explain.random_labels(_tfidf(spark, tables_dir), seed=SEED).select(*OCC, "label")


def lsh_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-projection signatures (3 tables, bucket length 2.0) per occurrence."""
    return similarity.lsh_signatures(_tfidf(spark, tables_dir), seed=SEED).select(*OCC, "h0", "h1", "h2")


PAIR_COLUMNS = ["topic_partition", "batch_id", "offset_a", "pos_a", "video_a", "offset_b", "pos_b", "video_b",
                "distance"]


def similar_hashtag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact pairs of occurrences of a batch closer than 1.0."""
    return similarity.similar_hashtag_pairs(_tfidf(spark, tables_dir)).select(*PAIR_COLUMNS)


def approx_similar_hashtag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs found by the random-projection similarity join, closer than 1.0."""
    return similarity.approx_similar_hashtag_pairs(_tfidf(spark, tables_dir), seed=SEED).select(*PAIR_COLUMNS)


def cluster_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar pairs labelled with the cluster of their first video."""
    pairs = similarity.similar_hashtag_pairs(_tfidf(spark, tables_dir))
    return similarity.cluster_label(pairs).select(
        "topic_partition", "batch_id", "offset_a", "pos_a", "offset_b", "pos_b", "video_a", "video_b",
        "distance", "cluster_id",
    )


def _attached(spark: SparkSession, tables_dir: str) -> DataFrame:
    tfidf = _tfidf(spark, tables_dir)
    return similarity.attach_clusters(tfidf, similarity.labelled_videos(tfidf))


ATTACHED_COLUMNS = ["topic_partition", "batch_id", "msg_offset", "pos", "cluster_id", "video_id", "title", "hashtag"]


def attach_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag occurrences with the clusters of their video in their batch."""
    return _attached(spark, tables_dir).select(*ATTACHED_COLUMNS)


def none_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustered occurrences with every 'none' tag moved to 'none_cluster'."""
    return similarity.none_cluster(_attached(spark, tables_dir)).select(*ATTACHED_COLUMNS)


def distinct_cluster_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per batch, cluster and hashtag."""
    return similarity.distinct_cluster_tags(similarity.none_cluster(_attached(spark, tables_dir)))


def cluster_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of hashtags of every cluster of every batch."""
    tags = similarity.distinct_cluster_tags(similarity.none_cluster(_attached(spark, tables_dir)))
    return similarity.cluster_hashtags(tags)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag occurrences of labelled videos with their latest trend label, checkpointed:
    the fit and every attribution summary read them several times."""
    rows = explain.training_rows(_tfidf(spark, tables_dir), read_table(spark, tables_dir, "video_labels"))
    checkpoint_root(spark)  # makes sure the checkpoint folder is known to the context
    return rows.select(*OCC, "video_id", "bucket", "weight", "label").checkpoint(eager=True)


def save_weights(terms: DataFrame, path: str) -> None:
    terms.coalesce(1).write.mode("overwrite").parquet(path)


def load_weights(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("term string, weight double").parquet(path)


def _fitted(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training rows and the fitted terms, saved for the attribution jobs and read back."""
    rows = training_rows(spark, tables_dir)
    path = new_work_dir(spark, "trend-classifier") + "/weights"
    save_weights(explain.fit_classifier(rows), path)
    return rows, load_weights(spark, path)


def fit_trend_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights and intercept of the L2 logistic regression on trend labels."""
    return _fitted(spark, tables_dir)[1]


def linear_shap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training row and feature, the attribution in log-odds."""
    rows, terms = _fitted(spark, tables_dir)
    return explain.linear_shap(rows, terms)


def shap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution."""
    rows, terms = _fitted(spark, tables_dir)
    return explain.shap_summary(rows, terms)


def explain_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training row: base, total, margin, probability and strongest feature."""
    rows, terms = _fitted(spark, tables_dir)
    return explain.explain_rows(rows, terms)


def explain_batch_random_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, a classifier fitted on random labels and its row attributions."""
    labelled = explain.random_labels(_tfidf(spark, tables_dir), seed=SEED)
    return explain.explain_batches(labelled)


def _counted_videos(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """All videos on the topic with their tags counted by bucket and their latest label, and those with a label."""
    videos = related.video_hashtags(topic.decode_messages(topic.read_topic(spark, tables_dir)))
    labels = explain.latest_labels(read_table(spark, tables_dir, "video_labels"))
    counted = stored(scoring.bucket_counts(videos).join(labels, "video_id", "left").select("video_id", "label", "tags", "counts"), "counted-videos")
    return counted, counted.where(F.col("label").isNotNull())


def predict_trending_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every video on the topic is to trend, by a stored model of the labelled ones."""
    videos, labelled = _counted_videos(spark, tables_dir)
    models = scoring.ModelTable(spark, new_work_dir(spark, "trend-model"))
    model = scoring.fit_model(labelled, scoring.bucket_rarity(videos))
    if model is None:
        return videos.limit(0).select("video_id", "label", F.lit(0.0).alias("probability"))
    models.save(model)
    return videos.select("video_id", "label", scoring.probability(models.load()).alias("probability"))


def evaluate_trend_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validation of the video classifier, next to always guessing the base rate."""
    videos, labelled = _counted_videos(spark, tables_dir)
    return scoring.cross_validated(labelled, scoring.bucket_rarity(videos))
