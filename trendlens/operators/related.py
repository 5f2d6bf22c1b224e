"""Which hashtags go together, and which videos carry similar ones.

Both start from videos with their distinct tags.  Videos with equal tags are
first made one row, so a tag list that a third of all videos share costs no
more than a rare one.

The most similar videos are found through an inverted index, rarest tags
first.  Whatever a video shares only tags that have not been looked up yet
with is at most as similar as those tags weigh, so a video's search ends as
soon as enough others are more similar than that.  Only videos whose tags are
all common go on to the long lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.hashtags import extract_hashtags, fold_case
from trendlens.session import stored

# Lists up to this length are looked up first; each further step takes lists STEP times as long.
SHORT, STEP = 64, 16
# A tag on more lists than this is looked up in blocks of about as many, and a task compares about BLOCK * BLOCK pairs.
BLOCK = 1000


def video_hashtags(records: DataFrame) -> DataFrame:
    """(video_id, tags): the distinct case-folded tags in all descriptions of every video, sorted; [] without any."""
    tags = records.select("video_id", F.explode_outer(F.transform(extract_hashtags("description"), fold_case)).alias("tag"))
    return tags.groupBy("video_id").agg(F.sort_array(F.collect_set("tag")).alias("tags"))


def related_hashtags(videos: DataFrame, k: int = 10) -> DataFrame:
    """For every tag, the ``k`` others with the largest share of common videos.

    Pairs are counted once per distinct tag list, with the number of its
    videos, and added up before they are shuffled.
    """
    lists = videos.groupBy("tags").agg(F.count("*").alias("n"))
    carried = lists.select(F.explode("tags").alias("tag"), "n").groupBy("tag").agg(F.sum("n").alias("videos"))
    pairs = (
        lists.select("tags", "n", F.posexplode("tags").alias("pos", "a"))
        .select("a", "n", F.explode(F.slice("tags", F.col("pos") + 2, F.size("tags"))).alias("b"))
        .groupBy("a", "b").agg(F.sum("n").alias("together"))
    )
    counted = pairs.join(carried.select(F.col("tag").alias("a"), F.col("videos").alias("of_a")), "a").join(
        carried.select(F.col("tag").alias("b"), F.col("videos").alias("of_b")), "b")
    both = F.explode(F.array(F.struct(F.col("a").alias("hashtag"), F.col("b").alias("related")),
                             F.struct(F.col("b").alias("hashtag"), F.col("a").alias("related"))))
    scored = counted.select(both.alias("p"), "together", (F.col("together") / (F.col("of_a") + F.col("of_b") - F.col("together"))).alias("similarity"))
    order = Window.partitionBy("hashtag").orderBy(F.col("similarity").desc(), F.col("together").desc(), "related")
    ranked = scored.select("p.*", "together", "similarity").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("hashtag", "rank", "related", "together", "similarity")


def _list_key(tags: Column | str) -> Column:
    return F.md5(F.concat_ws(" ", tags))


def _tag_lists(videos: DataFrame, k: int) -> DataFrame:
    """One row per distinct tag list: its first ``k + 1`` videos, its tags from rare to common with their weights, and its norm.

    A tag weighs ``ln((m + 1) / (d + 1))`` where ``d`` of ``m`` videos carry it.
    """
    tagged = videos.where(F.size("tags") > 0).withColumn("list", _list_key("tags"))
    first = F.row_number().over(Window.partitionBy("list").orderBy("video_id"))
    members = tagged.select("list", "video_id", first.alias("n")).where(F.col("n") <= k + 1).groupBy("list").agg(
        F.sort_array(F.collect_list("video_id")).alias("videos"))
    carried = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("d"))
    m = videos.select(F.count("*")).scalar()
    weighed = carried.select("tag", "d", F.pow(F.log((m + 1) / (F.col("d") + 1)), F.lit(2.0)).alias("w"))
    lists = tagged.select("list", "tags").dropDuplicates(["list"]).select("list", F.explode("tags").alias("tag"))
    tags = lists.join(weighed, "tag").groupBy("list").agg(F.sort_array(F.collect_list(F.struct("d", "tag", "w"))).alias("tags"))
    return tags.join(members, "list").select(
        "list", "videos", "tags", F.col("tags.tag").alias("names"), _sum(F.col("tags.w")).alias("square"))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _found_by(lists: DataFrame, seeking: DataFrame, low: int, high: int, k: int) -> DataFrame:
    """For the lists in ``seeking``, the ``k`` most similar other lists whose rarest common tag stands on ``low`` < d <= ``high`` videos."""
    def looked_up(rows: DataFrame, prefix: str) -> DataFrame:
        entries = rows.select(F.struct(*rows.columns).alias(prefix), F.explode("tags").alias("t"))
        return entries.where((F.col("t.d") > low) & (F.col("t.d") <= high)).select(prefix, F.col("t.tag").alias("tag"))

    ours = looked_up(seeking.select("list", "tags", "names", "square"), "a")
    theirs = looked_up(lists.select("list", "tags", "names", "square", F.col("videos")[0].alias("first")), "b").select(
        "tag", F.col("b").dropFields("tags").alias("b"))
    ours, theirs = _in_blocks(ours, theirs)
    common = F.array_intersect("a.names", "b.names")  # keeps the order from rare to common
    weights = F.transform(F.filter("a.tags", lambda t: F.array_contains("common", t["tag"])), lambda t: t["w"])
    pairs = ours.join(theirs, ["tag", "ours", "theirs"]).where(F.col("a.list") != F.col("b.list")).withColumn("common", common).where(F.col("common")[0] == F.col("tag"))
    similarity = F.round(F.try_divide(_sum(weights), F.sqrt("a.square") * F.sqrt("b.square")), 9)
    scored = pairs.select(
        F.col("a.list").alias("list"), F.col("b.list").alias("other"), F.col("b.first").alias("first"),
        F.size("common").alias("common_tags"), similarity.alias("similarity"),
    ).where("similarity > 0")
    return _leading(scored, k)


def _in_blocks(ours: DataFrame, theirs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of a lookup by tag, dealt out so that each task meets a bounded number of pairs, however common a tag is.

    Every block of one side meets every block of the other exactly once.
    """
    counts = theirs.groupBy("tag").agg(F.count("*").alias("n"))
    pairs = counts.select(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    busy = F.broadcast(counts.where(F.col("n") > BLOCK).select("tag", F.ceil(F.col("n") / BLOCK).alias("blocks")))

    def dealt(rows: DataFrame, side: str, own: str, other: str) -> DataFrame:
        blocks = F.coalesce("blocks", F.lit(1))
        placed = rows.join(busy, "tag", "left").select(
            "tag", side, F.pmod(F.xxhash64(f"{side}.list"), blocks).alias(own), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias(other))
        return placed.repartition(1 + pairs // (BLOCK * BLOCK), "tag", "ours", "theirs")

    return dealt(ours, "a", "ours", "theirs"), dealt(theirs, "b", "theirs", "ours")


def _leading(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("list").orderBy(F.col("similarity").desc(), "first")
    return found.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k).drop("_n")


def similar_videos(videos: DataFrame, k: int = 10) -> DataFrame:
    """For every video, the ``k`` others with the most similar tags: (video_id, rank, similar_id, common_tags, similarity).

    Similarity is the cosine of the tag weights, rounded to 9 decimals; equal
    ones rank by id.  Of lists with equal tags only the first ``k + 1`` videos
    can stand in a result, and only the ``k`` best lists.
    """
    lists = stored(_tag_lists(videos, k), "tag-lists")
    longest = lists.select(F.max(F.col("tags")[F.size("tags") - 1]["d"])).first()[0] or 0
    found, seeking, low, high = None, lists, 0, SHORT
    while low < longest:
        new = _found_by(lists, seeking, low, high, k)
        found = stored(new if found is None else _leading(found.unionByName(new), k), "similar-lists")
        # What is left of a list weighs at most this share of it.
        rest = F.sqrt(_sum(F.transform(F.filter("tags", lambda t: t["d"] > high), lambda t: t["w"])) / F.col("square"))
        nearer = lists.select("list", rest.alias("rest")).join(found, "list").where(F.col("similarity") > F.col("rest") + 1e-8)
        enough = nearer.groupBy("list").agg(F.count("*").alias("n"))
        seeking = lists.join(enough, "list", "left").where(
            (F.col("tags")[F.size("tags") - 1]["d"] > high) & (F.coalesce("n", F.lit(0)) + F.size("videos") - 1 < k)).drop("n")
        if seeking.isEmpty():
            break
        low, high = high, high * STEP
    if found is None:
        return videos.sparkSession.createDataFrame([], "video_id string, rank int, similar_id string, common_tags int, similarity double")

    own = lists.where("square > 0").select("list", F.col("list").alias("other"), F.size("tags").alias("common_tags"), F.lit(1.0).alias("similarity"))
    hits = found.drop("first").unionByName(own).join(lists.select(F.col("list").alias("other"), "videos"), "other")
    hit = F.struct((-F.col("similarity")).alias("far"), F.col("similar_id"), "common_tags")
    best = hits.select("list", "common_tags", "similarity", F.explode("videos").alias("similar_id")).groupBy("list").agg(
        F.slice(F.sort_array(F.collect_list(hit)), 1, k + 1).alias("hits"))
    near = videos.where(F.size("tags") > 0).select("video_id", _list_key("tags").alias("list")).join(best, "list")
    others = F.slice(F.filter("hits", lambda h: h["similar_id"] != F.col("video_id")), 1, k)
    return near.select("video_id", F.posexplode(others).alias("pos", "hit")).select(
        "video_id", (F.col("pos") + 1).alias("rank"), "hit.similar_id", "hit.common_tags", (-F.col("hit.far")).alias("similarity"))
