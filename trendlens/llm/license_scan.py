"""Licence notices in documents, found by an exact set-similarity join.

Documents are cut into overlapping blocks of words.  A block belongs to a licence
template when it contains at least a given share of the template's distinct
words.  Words are ranked from rare to frequent over all blocks, so a match
must show itself among the first few words of both sides (prefix filter); block
length and the place of the first common word rule out most of the rest, and
the survivors are counted exactly.  No pair above the threshold is missed.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.rows import keyed, stored, texts
from trendlens.llm.tokens import in_slices

# Phrases that name a licence family by themselves.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Sentences by which texts grant a licence, and the label each one gives.
TEMPLATES = (
    ("released under the mit license", "mit-notice"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit-notice"),
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3.0"),
    ("you can redistribute it and or modify it under the terms of the gnu general public license", "gpl-notice"),
    ("licensed under cc by nc 4 0", "cc-by-nc-4.0"),
    ("licensed under cc by sa 4 0", "cc-by-sa-4.0"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by-4.0"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd-notice"),
    ("subject to the terms of the mozilla public license v 2 0", "mpl-2.0"),
)
# Words in a block; the next one starts half a block later, so any passage of half a
# block lies whole in one of them, wherever its lines break.
BLOCK = 64
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _words(text: str) -> list[bytes]:
    return _WORD.findall(text.encode("utf-8", "surrogatepass").lower())  # bytes lower A-Z only


def _phrases(words: list[bytes], phrases: dict[tuple[bytes, ...], str]) -> tuple[int, int | None, int | None, list[str]]:
    """Places where a phrase's words stand together: how many, the first and last start, the labels."""
    known = set().union(*phrases)
    starts, labels = [], set()
    if known & {*words}:
        for phrase, label in phrases.items():
            at = -1
            while True:
                try:
                    at = words.index(phrase[0], at + 1)
                except ValueError:
                    break
                if tuple(words[at:at + len(phrase)]) == phrase:
                    starts.append(at)
                    labels.add(label)
    return len(starts), min(starts, default=None), max(starts, default=None), sorted(labels)


SCANNED = ("at struct<file:bigint,row:bigint>, doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
           "base_labels array<string>, blocks array<array<string>>")


def _scan(rows: DataFrame, vocabulary: set[str]) -> DataFrame:
    """Word counts and phrase places per document, and its blocks as their distinct template words."""
    phrases = {tuple(w.encode() for w in p.split()): label for p, label in PHRASES.items()}
    wanted = {w.encode(): w for w in vocabulary}

    def scan(batches):
        for b in in_slices(batches):
            counts, blocks = [], []
            for text in b.column("text").to_pylist():
                words = _words(text)
                counts.append((len(words), *_phrases(words, phrases)))
                halves = [wanted.keys() & words[i:i + BLOCK // 2] for i in range(0, len(words), BLOCK // 2)]
                blocks.append([sorted(wanted[w] for w in x | y) for x, y in zip(halves, [*halves[1:], set()]) if x or y])
            types = [pa.int64()] * 4 + [pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [b.column("at"), b.column("doc_id"), *[pa.array(c, t) for c, t in zip(zip(*counts), types)], pa.array(blocks, pa.list_(pa.list_(pa.string())))],
                ["at", "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "blocks"])

    return texts(rows).mapInArrow(scan, SCANNED)


def containing_blocks(blocks: DataFrame, templates: list[tuple[str, str]], threshold: float) -> DataFrame:
    """(at, label, containment) for every block and template with containment of at least ``threshold``.

    ``blocks`` has (at, words), the distinct template words of a block.
    """
    spark = blocks.sparkSession
    # One row per template word, so the ranking is bounded by the templates.
    frequency = dict(blocks.select(F.explode("words").alias("w")).groupBy("w").count().collect())
    order = sorted({w for t, _ in templates for w in t.split()}, key=lambda w: (frequency.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}
    prefixes = []
    for text, label in templates:
        ranks = sorted({rank[w] for w in text.split()})
        need = math.ceil(threshold * len(ranks) - 1e-9)
        prefixes += [(r, i, ranks, need, label) for i, r in enumerate(ranks[:len(ranks) - need + 1])]
    prefix = spark.createDataFrame(prefixes, "rank int, i int, template array<int>, need int, label string")

    ranks = F.create_map(*[F.lit(x) for w in order for x in (w, rank[w])])
    # Only blocks that hold a word of some template's prefix can match at all.
    rare = F.array(*[F.lit(order[r]) for r in sorted({p[0] for p in prefixes})])
    ranked = blocks.where(F.arrays_overlap("words", rare)).select("at", F.sort_array(F.transform("words", lambda w: ranks[w])).alias("block"))
    found = ranked.select("at", "block", F.posexplode("block").alias("j", "rank")).join(F.broadcast(prefix), "rank")
    room = F.least(F.size("template") - F.col("i"), F.size("block") - F.col("j"))
    common = F.size(F.array_intersect("block", "template"))
    return (
        found.where((F.size("block") >= F.col("need")) & (room >= F.col("need")))
        .where(common >= F.col("need"))
        .select("at", "label", (common / F.size("template")).alias("containment"))
    )


def license_labels(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns (doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score).  ``n_base`` counts the places of the phrases and
    ``first_word``, ``last_word`` are the smallest and largest of their starts.
    ``labels`` adds the templates found, and ``score`` is the largest
    containment, 1 where a phrase stands and 0 where nothing was found.  Null
    and empty texts have no words and no labels; repeated rows each get a row.
    """
    vocabulary = {w for t, _ in TEMPLATES for w in t.split()}
    scanned = stored(_scan(keyed(docs), vocabulary), "licence-scan")
    blocks = scanned.select("at", F.explode("blocks").alias("words"))
    notices = containing_blocks(blocks, list(TEMPLATES), threshold)
    by_row = notices.groupBy("at").agg(F.collect_set("label").alias("notices"), F.max("containment").alias("containment"))
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("notices", F.array().cast("array<string>"))))
    return scanned.drop("blocks").join(by_row, "at", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
