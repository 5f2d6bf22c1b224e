"""Near-duplicate texts, found by order MinHash and verified by banded alignment.

Each text is a sequence of words.  Its shingles of five words are labelled with
their occurrence number, so repeats count, and every sketch keeps the two
smallest of them under its own hash order, written in the order they have in the text.
Two texts agree in a sketch when they share those shingles and their order,
which tracks edit similarity rather than mere overlap.

Groups of near copies can hold a large part of the corpus, so pairs inside a
group are never listed.  For each sketch the texts are sorted by it and by the
sketches after it, which puts the most similar texts next to each other, and
neighbours are compared first.  Sixteen such orders link a group many times over.
A link counts when the word-level edit distance, computed in a band of the
permitted width, is at most a fifth of the longer text.  Linked texts form
classes.

Texts that agree in a sketch and are still in different classes come next, all
of them.  Similar texts share at least four fifths of their words, so they share
one of the rarest fifth of each; only pairs that do are looked at.  No link
between texts that agree in a sketch is lost, however many agree in it.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.rows import keyed, only, stored, texts, words
from trendlens.llm.tokens import in_slices

SHINGLE = 5
SKETCHES = 16
SIMILARITY = 0.8
# How many following sketches order the texts that agree in one.
DEPTH = 3
# Texts of a class that share a word are listed in so many parts.
PARTS = 64
# Words are ranked by how frequent their group is.
GROUPS = 1 << 15


def order_minhash(hashes: np.ndarray, seeds: np.ndarray, shingle: int = SHINGLE) -> np.ndarray:
    """One 64-bit sketch per seed of a text given as word hashes."""
    k = min(shingle, len(hashes))
    mixed = np.zeros(len(hashes) - k + 1, np.uint64)
    for i in range(k):
        mixed = (mixed ^ hashes[i:len(hashes) - k + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    ranked = mixed[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    if len(first) < len(ranked):  # equal shingles get their occurrence number
        number = np.arange(len(ranked)) - np.repeat(first, np.diff(np.append(first, len(ranked))))
        mixed[order] += number.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    early, late = np.empty((2, len(seeds)), np.uint64)
    for j, seed in enumerate(seeds):
        h = (mixed ^ seed) * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
        a = int(h.argmin())
        smallest, h[a] = h[a], np.iinfo(np.uint64).max
        b = int(h.argmin())
        early[j], late[j] = (smallest, h[b]) if a < b else (h[b], smallest)
    return early * np.uint64(0x94D049BB133111EB) ^ late


SKETCHED = "at struct<file:bigint,row:bigint>, doc_id bigint, digest binary, letters string, sketch array<bigint>"


def sketches(rows: DataFrame) -> DataFrame:
    """(at, doc_id, digest, letters, sketch) of keyed documents.

    ``digest`` identifies the sequence of words, ``letters`` has one letter for
    each word, and ``sketch`` is null for texts without words.
    """
    def run(batches):
        seeds = np.random.default_rng(5).integers(0, 1 << 63, SKETCHES, dtype=np.uint64)
        for b in in_slices(batches):
            hashes = [x.values.to_numpy().view(np.uint64) for x in b.column("hashes")]
            found = [order_minhash(h, seeds).view(np.int64) if len(h) else None for h in hashes]
            # A million code points beyond the surrogates; a chance match of two words is that rare.
            letters = [(h % np.uint64(1_000_000) + np.uint64(0x10000)).astype("<u4").tobytes().decode("utf-32-le") for h in hashes]
            yield pa.RecordBatch.from_arrays(
                [b.column("at"), b.column("doc_id"), b.column("digest"), pa.array(letters, pa.string()), pa.array(found, pa.list_(pa.int64()))],
                ["at", "doc_id", "digest", "letters", "sketch"])

    cut = texts(rows).select("at", "doc_id", words(F.lower("text")).alias("words"))
    hashed = cut.select("at", "doc_id", F.unhex(F.sha2(F.array_join("words", " "), 256)).alias("digest"),
                        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    return hashed.mapInArrow(run, SKETCHED)


def in_sketch_order(sketched: DataFrame) -> DataFrame:
    """(a, b, j, key, inner): texts next to each other in the order of sketch ``j``, both with its value ``key``.

    Rows that are not ``inner`` name a single text at the end of a sorted range,
    whose neighbour may lie in another one.
    """
    n = SKETCHES
    at = lambda j: F.get("sketch", F.pmod(j, F.lit(n)))
    entries = sketched.select("node", "sketch", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("j")).select(
        "j", at(F.col("j")).alias("key"), *[F.hash(at(F.col("j") + d)).alias(f"next{d}") for d in range(1, DEPTH + 1)], "node")
    order = ["j", "key", *[f"next{d}" for d in range(1, DEPTH + 1)], "node"]
    # Ranges over all order columns split even a sketch that a third of the texts share.
    ranged = stored(entries, "sketch-entries").repartitionByRange(*order).sortWithinPartitions(*order)

    def link(batches):
        last = None
        for b in batches:
            j, key, node = (b.column(c).to_numpy() for c in ("j", "key", "node"))
            if not len(j):
                continue
            if last is None:  # the first row may follow the last one of the range before
                yield pairs([node[0]], [node[0]], [j[0]], [key[0]], [False])
            else:
                j, key, node = (np.append(x, y) for x, y in zip(last, (j, key, node)))
            same = (j[1:] == j[:-1]) & (key[1:] == key[:-1])
            a, z = node[:-1][same], node[1:][same]
            yield pairs(a, z, j[1:][same], key[1:][same], np.ones(len(a), bool))
            last = j[-1:], key[-1:], node[-1:]
        if last is not None:
            yield pairs(last[2], last[2], last[0], last[1], [False])

    def pairs(a, b, j, key, inner):
        columns = [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(j, pa.int32()), pa.array(key, pa.int64()), pa.array(inner, pa.bool_())]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "j", "key", "inner"])

    return stored(ranged.mapInArrow(link, "a bigint, b bigint, j int, key bigint, inner boolean"), "sketch-pairs")


def neighbours(ordered: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), a < b, of texts that agree in a sketch and are next to each other in its order."""
    # Two rows per range: the texts of one sketch at the seams are linked to the smallest of them.
    seams = ordered.where("not inner")
    across = seams.join(F.broadcast(seams.groupBy("j", "key").agg(F.min("a").alias("least"))), ["j", "key"]).select("a", F.col("least").alias("b"))
    both = ordered.where("inner").select("a", "b").unionAll(across).where("a != b")
    return both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def rarest_words(sketched: DataFrame, similarity: float) -> DataFrame:
    """(node, n, rare): each text's length and its rarest words, so many that two similar texts have one of them in common.

    Repeats of a word count as words of their own.
    """
    codes = lambda text: np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)

    def count(batches):
        total = np.zeros(GROUPS, np.int64)
        for b in in_slices(batches):
            total += np.bincount(codes("".join(b.column("letters").to_pylist())) % GROUPS, minlength=GROUPS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(GROUPS)), pa.array(total)], ["letters", "n"])

    counted = sketched.select("letters").mapInArrow(count, "letters bigint, n bigint").groupBy("letters").agg(F.sum("n").alias("n"))
    by_count = [r.letters for r in counted.orderBy("n", "letters").collect()]  # one row per group of letters
    order = np.zeros(GROUPS, np.int64)
    order[by_count] = np.arange(len(by_count))
    places = sketched.sparkSession.sparkContext.broadcast(order)

    def pick(batches):
        for b in in_slices(batches):
            found, sizes = [], []
            for text in b.column("letters").to_pylist():
                letters = codes(text)
                place = np.sort(places.value[letters % GROUPS] << 21 | letters)
                repeat = np.arange(len(place)) - np.searchsorted(place, place)
                sizes.append(len(place))
                found.append((place << 27 | repeat)[:int((1 - similarity) * len(place) + 1e-9) + 1])
            yield pa.RecordBatch.from_arrays([b.column("node"), pa.array(sizes, pa.int32()), pa.array(found, pa.list_(pa.int64()))], ["node", "n", "rare"])

    return sketched.select("node", "letters").mapInArrow(pick, "node bigint, n int, rare array<bigint>")


def still_apart(ordered: DataFrame, linked: DataFrame, sketched: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Distinct pairs (a, b) of texts that agree in a sketch, are in different classes and share one of their rarest words.

    ``linked`` has the (node, root) of the classes so far.  Every other pair that
    agrees in a sketch is in one class or not similar.
    """
    members = ordered.select("j", "key", F.explode(F.array("a", "b")).alias("node")).distinct()
    rooted = stored(members.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node")), "sketch-members")
    # The only pair of two texts has been compared.
    mixed = rooted.groupBy("j", "key").agg(F.count("*").alias("texts"), F.min("root").alias("low"), F.max("root").alias("high")).where("texts > 2 and low < high")
    open_members = stored(rooted.join(mixed.select("j", "key"), ["j", "key"]), "open-members")
    rare = rarest_words(stored(sketched.join(open_members.select("node").distinct(), "node", "left_semi").select("node", "letters"), "open-texts"), similarity)
    # Texts of one class are listed together, in parts of bounded size, and never paired.
    part = F.pmod(F.hash("node"), F.lit(PARTS)).alias("part")
    lists = stored(open_members.join(rare, "node").select("j", "key", "root", part, F.struct("node", "n").alias("text"), F.explode("rare").alias("word"))
                   .groupBy("j", "key", "word", "root", "part").agg(F.collect_list("text").alias("texts")), "rare-words")
    shared = lists.groupBy("j", "key", "word").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("j", "key", "word")
    lists = lists.join(shared, ["j", "key", "word"])
    side = lambda c: lists.select("j", "key", "word", F.col("root").alias(f"{c}_root"), F.col("texts").alias(f"{c}_texts"))
    pairs = side("a").join(side("b"), ["j", "key", "word"]).where("a_root < b_root").select(F.explode("a_texts").alias("a"), "b_texts").select("a", F.explode("b_texts").alias("b"))
    near = pairs.where(F.abs(F.col("a.n") - F.col("b.n")) <= (1 - similarity) * F.greatest("a.n", "b.n") + 1e-9)
    return near.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def similar(pairs: DataFrame, sketched: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose edit similarity over words is at least ``similarity``.

    Pairs with too few common words are dropped before the alignment.  It runs in
    a narrow band first, which settles close copies, and in the full permitted
    band only where that fails.
    """
    def alike(batches):
        for b in batches:
            both = zip(b.column("a_letters").to_pylist(), b.column("b_letters").to_pylist(), b.column("allowed").to_pylist())
            near = [max((Counter(x) - Counter(y)).total(), (Counter(y) - Counter(x)).total()) <= n for x, y, n in both]
            yield b.filter(pa.array(near, pa.bool_()))

    side = lambda c: sketched.select(F.col("node").alias(c), F.col("letters").alias(f"{c}_letters"), F.char_length("letters").alias(f"{c}_n"))
    allowed = F.floor((1 - similarity) * F.greatest("a_n", "b_n") + 1e-9).cast("int")
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("allowed", allowed).where(F.abs(F.col("a_n") - F.col("b_n")) <= F.col("allowed"))
    both = both.select("a", "b", "a_letters", "b_letters", "allowed").mapInArrow(alike, "a bigint, b bigint, a_letters string, b_letters string, allowed int")
    narrow = F.expr("levenshtein(a_letters, b_letters, cast(allowed / 8 as int)) >= 0")
    full = F.expr("levenshtein(a_letters, b_letters, allowed) >= 0")
    return both.where(F.when(narrow, True).otherwise(full)).select("a", "b")


def classes(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; the root is the smallest node of its component.

    Alternates two steps until nothing changes: every node passes the smallest
    node it knows to its larger neighbours, then to its smaller ones.  Only
    minima are exchanged, so a node with very many links is no burden.
    """
    edges = stored(links, "links")
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").where("a != b").distinct()
        lower = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(lower, "b").select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b")).where("a != b").distinct()
        edges = stored(small, "links")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if new == state:
            break
        state = new
    return edges.groupBy("b").agg(F.min("a").alias("root")).select(F.col("b").alias("node"), "root")


def linked_texts(candidates: DataFrame, sketched: DataFrame, similarity: float) -> DataFrame:
    """(node, root) for every text but the roots whose class has others: the classes of all similar pairs that agree in a sketch."""
    ordered = in_sketch_order(candidates)
    compared = stored(neighbours(ordered), "neighbours")
    near = stored(classes(similar(compared, sketched, similarity)), "near-texts")
    apart = still_apart(ordered, near, sketched, similarity).join(compared, ["a", "b"], "left_anti")
    root = lambda c: near.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root"))
    late = similar(apart, sketched, similarity).join(root("a"), "a", "left").join(root("b"), "b", "left").select(
        F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
    # Links between classes join their roots.
    joined = stored(classes(late.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()), "joined-classes")
    moved = near.join(joined.select(F.col("node").alias("root"), F.col("root").alias("new")), "root", "left")
    return moved.select("node", F.coalesce("new", "root").alias("root")).unionByName(joined)


def near_groups(rows: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of near-duplicate keyed documents: (at, doc_id, class_id, class_size, kept).

    Texts with the same words in the same order count as one text and are
    linked without comparison.  ``class_id`` is the smallest ``doc_id`` of the
    class, whose first row is kept.  Null, empty and blank texts have no words and
    form one class.  A text of fewer than five words is one shingle, so only
    equal ones meet.  An empty table gives an empty result.
    """
    sketched = stored(sketches(rows).select(F.monotonically_increasing_id().alias("node"), "*"), "sketches")
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "at", "node")
    distinct = stored(sketched.groupBy("digest").agg(F.min(named).alias("first"), F.count("*").alias("copies"))
                      .select("digest", F.col("first.node").alias("node"), "first", "copies"), "distinct-texts")
    candidates = sketched.where("sketch is not null").select("node", "sketch").join(distinct.select("node"), "node", "left_semi")
    linked = linked_texts(candidates, sketched, similarity)

    rooted = stored(distinct.join(linked, "node", "left").select("digest", "first", "copies", F.coalesce("root", "node").alias("root")), "rooted-texts")
    found = rooted.groupBy("root").agg(F.min("first").alias("first"), F.sum("copies").alias("class_size"))
    by_text = rooted.select("digest", "root").join(found, "root").select("digest", "first", "class_size")
    return sketched.select("at", "doc_id", "digest").join(by_text, "digest").select(
        "at", "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("at") == F.col("first.at")).alias("kept"))


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class of near duplicates; all columns are kept as they are."""
    rows = keyed(docs)
    return only(rows, near_groups(rows, similarity).where("kept"), docs.columns)
