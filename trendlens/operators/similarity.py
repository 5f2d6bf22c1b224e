"""The clustering branch: hashed TF-IDF of tag occurrences, similar pairs, clusters.

An occurrence is one element of a record's tag list after empty lists became
['none'], within a complete batch.  Each occurrence is a single lower-cased
token, so its hashed term vector has one non-zero entry (``tf = 1`` at its
``bucket``) and its TF-IDF vector one weight.  The vectors are kept in this
long form, ``(bucket, weight)``, and densified only where a 100-wide vector
is the product.

Distances follow from the long form: 0 within a bucket (a batch gives all
occurrences of a bucket the same weight) and ``sqrt(w_a**2 + w_b**2)``
across buckets.  A weight ``ln((m + 1) / (df + 1))`` is below 1 only when the
bucket holds more than about 37% of the batch, so at most two buckets of a
batch can pair with another bucket; the exact pair search joins those
few bucket rows, then expands to occurrences.  The expansion is the result
itself: every ordered pair below the threshold, per batch.

The cluster label uses only the first video of a pair, so a cluster is in
effect one video's own tags plus the shared 'none_cluster'.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.hashtags import NONE_TAG, fill_empty_hashtags, tokenize
from trendlens.functions.noise import uniform

NUM_FEATURES = 100
THRESHOLD = 1.0
SCOPE = ["topic_partition", "batch_id"]


def occurrences(batch_records: DataFrame) -> DataFrame:
    """One row per element of the filled tag list of every record of a complete batch."""
    filled = batch_records.select(
        "topic_partition", "msg_offset", "batch_id", "video_id", "title",
        fill_empty_hashtags("hashtags").alias("hashtags"),
    )
    return filled.select(
        "topic_partition", "msg_offset", "batch_id", "video_id", "title",
        F.posexplode("hashtags").alias("pos", "hashtag"),
    ).withColumn("pos", F.col("pos").cast("int"))


def tokenize_hashtags(occ: DataFrame) -> DataFrame:
    """Add ``tokens``: the tag lower-cased (Unicode, locale-independent) and split at white space."""
    return occ.withColumn("tokens", tokenize("hashtag"))


def hashed_tf(occ: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``token``, ``bucket`` and ``tf`` (the count of the token: 1.0).

    Buckets are MLlib ``HashingTF``'s (MurmurHash3 x86 32-bit, seed 42, of
    the UTF-8 bytes, non-negative modulo the width); different tags can share
    a bucket.  An occurrence without a token has no bucket and a zero vector.
    """
    tok = occ if "tokens" in occ.columns else tokenize_hashtags(occ)
    tok = tok.withColumn("token", F.get(F.col("tokens"), 0)).withColumn(
        "_one", F.when(F.col("token").isNotNull(), F.array(F.col("token"))).otherwise(F.array().cast("array<string>"))
    )
    hashed = HashingTF(inputCol="_one", outputCol="_tf", numFeatures=num_features).transform(tok)
    dense = vector_to_array("_tf")
    bucket = F.array_position(F.transform(dense, lambda v: v > 0), True) - F.lit(1)
    return hashed.withColumn("bucket", F.when(F.col("token").isNotNull(), bucket.cast("int"))).withColumn(
        "tf", F.when(F.col("token").isNotNull(), F.element_at(dense, F.col("bucket") + 1))
    ).drop("_one", "_tf")


def hashtag_tfidf(tf: DataFrame) -> DataFrame:
    """Add ``weight = tf * ln((m + 1) / (df(bucket) + 1))``, refitted per batch.

    ``m`` is the batch's number of occurrences and ``df(b)`` how many of them
    fall in bucket ``b``.  Both are window counts: the occurrences are
    shuffled once by batch, and the per-bucket window reuses that
    partitioning, since a batch holds the occurrences of only 25 messages.
    """
    by_batch = Window.partitionBy(*SCOPE)
    by_bucket = Window.partitionBy(*SCOPE, "bucket")
    counted = tf.withColumn("_m", F.count(F.lit(1)).over(by_batch)).withColumn(
        "_df", F.count(F.lit(1)).over(by_bucket))
    weight = F.col("tf") * F.log((F.col("_m") + F.lit(1)) / (F.col("_df") + F.lit(1)))
    return counted.withColumn(
        "weight", F.when(F.col("bucket").isNotNull(), weight).otherwise(F.lit(0.0))
    ).drop("_m", "_df")


def tfidf_occurrences(batch_records: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Occurrences with token, bucket and TF-IDF weight."""
    return hashtag_tfidf(hashed_tf(tokenize_hashtags(occurrences(batch_records)), num_features))


def dense_features(bucket: Column, weight: Column, num_features: int = NUM_FEATURES) -> Column:
    """The 100-wide TF-IDF vector as an array: ``weight`` at ``bucket``, 0.0 elsewhere."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_features - 1)),
        lambda i: F.when(i == bucket, weight).otherwise(F.lit(0.0)),
    )


def _distance(wa: Column, wb: Column, same_bucket: Column) -> Column:
    return F.when(same_bucket, F.abs(wa - wb)).otherwise(F.sqrt(wa * wa + wb * wb))


def _bucket_pairs(tfidf: DataFrame, threshold: float) -> DataFrame:
    """Bucket pairs of a batch whose occurrences lie closer than ``threshold``.

    Same bucket: distance 0.  Different buckets need both weights below the
    threshold, which only the few dominant buckets of a batch have.
    """
    buckets = tfidf.groupBy(*SCOPE, "bucket").agg(F.first("weight").alias("w"))
    same = buckets.where(F.lit(threshold) > F.lit(0.0)).select(
        *SCOPE, F.col("bucket").alias("bucket_a"), F.col("bucket").alias("bucket_b"), F.lit(0.0).alias("distance")
    )
    light = buckets.where(F.col("w") < F.lit(threshold))
    a = light.select(*SCOPE, F.col("bucket").alias("bucket_a"), F.col("w").alias("wa"))
    b = light.select(*SCOPE, F.col("bucket").alias("bucket_b"), F.col("w").alias("wb"))
    cross = a.join(b, SCOPE).where(~F.col("bucket_a").eqNullSafe(F.col("bucket_b"))).select(
        *SCOPE, "bucket_a", "bucket_b", _distance(F.col("wa"), F.col("wb"), F.lit(False)).alias("distance")
    ).where(F.col("distance") < F.lit(threshold))
    return same.unionByName(cross)


def similar_hashtag_pairs(tfidf: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every ordered pair of occurrences of a batch at distance below ``threshold``,
    self pairs and both directions included."""
    pairs = _bucket_pairs(tfidf, threshold)
    side = tfidf.select(*SCOPE, "bucket", "msg_offset", "pos", "video_id")
    a = side.select(*SCOPE, F.col("bucket").alias("bucket_a"), F.col("msg_offset").alias("offset_a"),
                    F.col("pos").alias("pos_a"), F.col("video_id").alias("video_a"))
    b = side.select(*SCOPE, F.col("bucket").alias("bucket_b"), F.col("msg_offset").alias("offset_b"),
                    F.col("pos").alias("pos_b"), F.col("video_id").alias("video_b"))
    left = pairs.join(a, [pairs[c] == a[c] for c in SCOPE] + [pairs["bucket_a"].eqNullSafe(a["bucket_a"])]).select(
        pairs["topic_partition"], pairs["batch_id"], pairs["bucket_b"], pairs["distance"],
        "offset_a", "pos_a", "video_a",
    )
    both = left.join(b, [left[c] == b[c] for c in SCOPE] + [left["bucket_b"].eqNullSafe(b["bucket_b"])])
    return both.select(
        left["topic_partition"], left["batch_id"], "offset_a", "pos_a", "video_a",
        "offset_b", "pos_b", "video_b", "distance",
    )


def unit_vectors(spark: SparkSession, seed: int = 42, tables: int = 3,
                 num_features: int = NUM_FEATURES) -> DataFrame:
    """(feature, u0 .. u{tables-1}): ``tables`` random unit vectors fixed by the seed.

    Each coordinate is a standard normal draw (Box-Muller over two keyed
    uniforms), and each vector is scaled to length 1, so its direction is
    uniform on the sphere.  The table has ``num_features`` rows.
    """
    grid = spark.range(tables * num_features).select(
        (F.col("id") % num_features).cast("int").alias("feature"),
        (F.col("id") / num_features).cast("int").alias("t"),
    )
    u1 = uniform(seed, "lsh-radius", F.col("t"), F.col("feature"))
    u2 = uniform(seed, "lsh-angle", F.col("t"), F.col("feature"))
    normal = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    drawn = grid.withColumn("g", normal)
    norms = drawn.groupBy("t").agg(F.sqrt(F.sum(F.col("g") * F.col("g"))).alias("norm"))
    unit = drawn.join(norms, "t").withColumn("u", F.col("g") / F.col("norm"))
    return unit.groupBy("feature").agg(
        *[F.max(F.when(F.col("t") == i, F.col("u"))).alias(f"u{i}") for i in range(tables)]
    )


def lsh_signatures(tfidf: DataFrame, seed: int = 42, tables: int = 3, bucket_length: float = 2.0,
                   num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``h0..h{tables-1}``: ``floor(x . u_i / bucket_length)`` of random-projection LSH.

    ``x`` has its one weight at ``bucket``, so ``x . u_i`` is that weight
    times ``u_i[bucket]``: a broadcast join with the unit-vector table (its
    size is the vector width) replaces dense vector products.  A zero vector
    hashes to 0 in every table.
    """
    units = F.broadcast(unit_vectors(tfidf.sparkSession, seed, tables, num_features))
    joined = tfidf.join(units, tfidf["bucket"] == units["feature"], "left").drop("feature")
    return joined.withColumns({
        f"h{i}": F.floor(F.coalesce(F.col("weight") * F.col(f"u{i}"), F.lit(0.0)) / F.lit(bucket_length)).cast("double")
        for i in range(tables)
    }).drop(*[f"u{i}" for i in range(tables)])


def approx_similar_hashtag_pairs(tfidf: DataFrame, seed: int = 42, tables: int = 3, bucket_length: float = 2.0,
                                 threshold: float = THRESHOLD) -> DataFrame:
    """MLlib-style approximate similarity self-join, per batch.

    Candidates share a signature value in at least one table; each candidate
    pair is kept once and only when its distance is below the threshold.
    Equal vectors share every signature, so all pairs at distance 0 appear.
    The join key includes the batch, so candidates never cross batches.
    """
    signed = lsh_signatures(tfidf, seed, tables, bucket_length)
    keyed = signed.select(
        *SCOPE, "msg_offset", "pos", "video_id", "bucket", "weight",
        F.explode(F.array(*[F.struct(F.lit(i).alias("t"), F.col(f"h{i}").alias("h")) for i in range(tables)])).alias("sig"),
    ).select(*SCOPE, "msg_offset", "pos", "video_id", "bucket", "weight", "sig.t", "sig.h")
    a = keyed.select(*SCOPE, "t", "h", F.col("msg_offset").alias("offset_a"), F.col("pos").alias("pos_a"),
                     F.col("video_id").alias("video_a"), F.col("bucket").alias("bucket_a"), F.col("weight").alias("wa"))
    b = keyed.select(*SCOPE, "t", "h", F.col("msg_offset").alias("offset_b"), F.col("pos").alias("pos_b"),
                     F.col("video_id").alias("video_b"), F.col("bucket").alias("bucket_b"), F.col("weight").alias("wb"))
    cand = a.join(b, [*SCOPE, "t", "h"]).dropDuplicates([*SCOPE, "offset_a", "pos_a", "offset_b", "pos_b"])
    dist = _distance(F.col("wa"), F.col("wb"), F.col("bucket_a").eqNullSafe(F.col("bucket_b")))
    return cand.withColumn("distance", dist).where(F.col("distance") < F.lit(threshold)).select(
        *SCOPE, "offset_a", "pos_a", "video_a", "offset_b", "pos_b", "video_b", "distance"
    )


def cluster_label(pairs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``cluster_id``: video_a + '_cluster' when the pair is within the threshold, else null."""
    return pairs.withColumn(
        "cluster_id",
        F.when(F.col("distance") <= F.lit(threshold), F.concat(F.col("video_a"), F.lit("_cluster"))),
    )


def labelled_videos(tfidf: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Distinct (batch, video_a, cluster_id) of the labelled pairs, without listing the pairs.

    A video is the first video of a labelled pair exactly when one of its
    occurrences lies in a bucket of a qualifying bucket pair; the label
    depends on ``video_a`` alone.
    """
    pairs = _bucket_pairs(tfidf, threshold).where(F.col("distance") <= F.lit(threshold))
    firsts = pairs.select(*SCOPE, F.col("bucket_a").alias("bucket")).distinct()
    videos = tfidf.select(*SCOPE, "bucket", "video_id").distinct()
    hit = videos.join(firsts, [videos[c] == firsts[c] for c in SCOPE] + [videos["bucket"].eqNullSafe(firsts["bucket"])])
    return hit.select(videos["topic_partition"], videos["batch_id"], F.col("video_id").alias("video_a")).distinct().withColumn(
        "cluster_id", F.concat(F.col("video_a"), F.lit("_cluster"))
    )


def attach_clusters(tfidf: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every occurrence with each distinct cluster of its video in its batch."""
    return tfidf.join(
        labelled.withColumnRenamed("video_a", "video_id"), [*SCOPE, "video_id"]
    ).select(*SCOPE, "msg_offset", "pos", "cluster_id", "video_id", "title", "hashtag")


def none_cluster(attached: DataFrame) -> DataFrame:
    """Send the tag 'none' (exact, case-sensitive) to the shared 'none_cluster'."""
    return attached.withColumn(
        "cluster_id",
        F.when(F.col("hashtag") == F.lit(NONE_TAG), F.lit("none_cluster")).otherwise(F.col("cluster_id")),
    )


def distinct_cluster_tags(clustered: DataFrame) -> DataFrame:
    """One row per (partition, batch, cluster, hashtag); case variants stay apart."""
    return clustered.select(*SCOPE, "cluster_id", "hashtag").distinct()


def cluster_hashtags(distinct_tags: DataFrame) -> DataFrame:
    """The sorted set of hashtags of every cluster of every batch."""
    return distinct_tags.groupBy(*SCOPE, "cluster_id").agg(
        F.sort_array(F.collect_list("hashtag")).alias("hashtags_in_cluster")
    )
