"""Exact duplicates of texts, with frequent texts split off before the shuffle.

A text copied into a large part of the corpus would send all its rows to one
task.  A Misra-Gries summary of the text digests (one pass, at most
``1 / support`` counters) names every digest that can be that frequent.  The
candidates are counted exactly and their few winning rows are broadcast, so
their copies are settled where they are read.  All other digests are grouped
by an ordinary shuffle, in which no group exceeds ``support`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.rows import SPACE, keyed, only, stored, texts


def digests(rows: DataFrame) -> DataFrame:
    """(at, doc_id, digest, rank): SHA-256 of each text without white space; the least rank of a group stays."""
    t = texts(rows)
    return t.select(
        "at", "doc_id",
        F.unhex(F.sha2(F.regexp_replace("text", f"[{SPACE}]+", ""), 256)).alias("digest"),
        F.struct((-F.char_length("text")).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "at").alias("rank"),
    )


def exact_groups(rows: DataFrame, support: float = 0.001) -> DataFrame:
    """Group keyed documents whose texts are equal apart from white space.

    Returns one row per document: (at, doc_id, digest, keep_id, group_size,
    kept).  Of equal texts the longest original stays, then the smallest
    ``doc_id`` (null last); among rows that agree in both exactly one is kept.
    Null texts count as empty, and all empty texts are one group.  An empty
    table gives an empty result.
    """
    found = stored(digests(rows), "digests")
    winner = [F.min("rank").alias("winner"), F.count("*").alias("group_size")]

    # The summary compares numbers, so it counts a 64-bit hash of each digest.
    mark = F.xxhash64("digest").alias("mark")
    frequent = found.select(mark).stat.freqItems(["mark"], support).select(F.explode("mark_freqItems").alias("mark"))
    candidates = found.select("*", mark).join(F.broadcast(frequent), "mark")
    winners = stored(candidates.groupBy("digest").agg(*winner), "frequent-digests")
    hot = found.join(F.broadcast(winners), "digest")

    rest = found.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    group = Window.partitionBy("digest")
    rest = rest.select("*", F.min("rank").over(group).alias("winner"), F.count("*").over(group).alias("group_size"))

    return hot.select(rest.columns).unionAll(rest).select(
        "at", "doc_id", "digest", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("rank.at") == F.col("winner.at")).alias("kept"),
    )


def drop_exact_copies(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """``docs`` with one row of each group of equal texts; all columns are kept as they are."""
    rows = keyed(docs)
    return only(rows, exact_groups(rows, support).where("kept"), docs.columns)
