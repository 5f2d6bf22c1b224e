"""Removing passages that repeat across documents.

Texts are cut into short sentences.  The shortest runs of at least three sentences
and twelve words that start or end with each sentence are hashed.  A hash that
occurs more than once in the corpus marks a repeated passage: its first place
(the smallest document id, then the earliest sentence) stays, and the sentences
that any other place covers are removed.

Where a text is cut depends only on the few words around that place, so the
copies of a passage are cut alike whatever stands before them.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from trendlens.llm.rows import SPACE, keyed, stored, texts
from trendlens.llm.tokens import in_slices

RUN = 3
# Shorter runs repeat by chance or as common phrases.
MIN_RUN_WORDS = 12
# Of so many words in a row without an end mark, one ends a sentence: the one with the smallest
# hash of those before a pause, or of all if there is no pause.
WINDOW = 12
_ENDS, _PAUSES = ".?…。！？", ",;:，、；："
# Scripts written without blanks, and how many of their characters make up a word on average.
_UNSPACED = [(0x0E00, 0x0EFF, 4), (0x1000, 0x109F, 4), (0x1780, 0x17FF, 4), (0x3001, 0x30FF, 2), (0x3400, 0x9FFF, 2),
             (0xF900, 0xFAFF, 2), (0xFF01, 0xFF0F, 2), (0xFF1A, 0xFF1F, 2), (0x20000, 0x3FFFF, 2)]
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


@cache
def _characters() -> tuple[np.ndarray, ...]:
    """By code point: white space, letter or digit, end mark (2) or pause (1), and characters to a word (0 where blanks separate words)."""
    white, mark, per_word = np.zeros(0x110000, bool), np.zeros(0x110000, np.uint8), np.zeros(0x110000, np.uint64)
    white[[ord(c) for c in SPACE.encode().decode("unicode_escape")]] = True
    mark[[ord(c) for c in _ENDS]] = 2
    mark[[ord(c) for c in _PAUSES]] = 1
    for first, last, n in _UNSPACED:
        per_word[first:last + 1] = n
    return white, np.fromiter((chr(i).isalnum() for i in range(0x110000)), bool, 0x110000), mark, per_word


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _powers(factor: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n, factor, np.uint64)))


def _hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:stop]`` for each pair; zeros at the start of a range do not count."""
    sums = np.append(np.uint64(0), np.cumsum(values * _powers(_FACTOR, len(values))[:-1], dtype=np.uint64))
    return (sums[stop] - sums[start]) * _powers(_INVERSE, len(values))[stop]


def sentence_runs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bounds, hashes, starts, stops) of a text.

    Sentence ``i`` is ``text[bounds[i]:bounds[i + 1]]``, white space included.
    Run ``r``, in the order of the text, holds the sentences from ``starts[r]``
    to before ``stops[r]`` and has the hash ``hashes[r]``.
    """
    is_white, is_alnum, marks, per_word = _characters()
    c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    white = is_white[c]
    if white.all():
        return np.array([0, len(c)]), np.empty(0, np.uint64), *np.empty((2, 0), np.int64)
    values = np.where(white, np.uint64(0), _mixed(c + np.uint64(_FACTOR)))

    ends = ~white & np.append(white[1:], True)
    unspaced = np.flatnonzero(per_word[c])
    if len(unspaced):  # two characters in a row decide whether a word ends there
        pair = _mixed(values[unspaced] + np.where(unspaced > 0, values[unspaced - 1], np.uint64(0)) * np.uint64(3))
        ends[unspaced] |= (pair % per_word[c[unspaced]] == 0) | (marks[c[unspaced]] > 0)
    last = np.flatnonzero(ends)
    first = np.flatnonzero(~white & np.append(True, (white | ends)[:-1]))
    words = _mixed(_hashes(values, np.append(0, last[:-1] + 1), last + 1))

    # A sentence ends with its line and at a mark, which up to three other signs may follow.
    lines = np.cumsum(c == 10)
    cut = np.append(lines[last[1:]] > lines[last[:-1]], True)
    cut |= (c[last] == ord("!")) & is_alnum[c[last - 1]]
    signs, pause = np.ones(len(last), bool), np.zeros(len(last), bool)
    for back in range(4):
        at = np.maximum(last - back, first)
        cut |= signs & (marks[c[at]] == 2)
        pause |= signs & (marks[c[at]] == 1)
        signs &= ~is_alnum[c[at]]
    if len(words) >= WINDOW:
        rank = (words >> np.uint64(1)) + np.where(pause, np.uint64(1), np.uint64(1 << 63))
        windows = np.lib.stride_tricks.sliding_window_view(np.where(cut, np.uint64(0), rank), WINDOW)
        least = windows.argmin(axis=1) + np.arange(len(windows))
        cut[least] = True  # a window with end marks names one of them

    n_words = np.append(0, np.flatnonzero(cut) + 1)
    each, size = np.arange(len(n_words)), len(n_words)
    onward = np.maximum(each + RUN, np.searchsorted(n_words, n_words + MIN_RUN_WORDS))
    back = np.minimum(each - RUN, np.searchsorted(n_words, n_words - MIN_RUN_WORDS, "right") - 1)
    runs = np.unique(np.concatenate([(each * size + onward)[onward < size], (back * size + each)[back >= 0]]))
    starts, stops = runs // size, runs % size
    bounds = np.concatenate([[0], first[n_words[1:-1]], [len(c)]])
    return bounds, _hashes(words, n_words[starts], n_words[stops]), starts, stops


def _hashed(rows: DataFrame) -> DataFrame:
    """(at, doc_id, hashes): the hashes of all runs of each keyed document, in order."""
    def run(batches):
        for b in in_slices(batches):
            hashes = [sentence_runs(t)[1].view(np.int64) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("at"), b.column("doc_id"), pa.array(hashes, pa.list_(pa.int64()))], ["at", "doc_id", "hashes"])

    return texts(rows).mapInArrow(run, "at struct<file:bigint,row:bigint>, doc_id bigint, hashes array<bigint>")


def repeated_runs(rows: DataFrame) -> DataFrame:
    """(at, runs): for each document with repeated passages, the numbers of the runs to remove.

    Documents are numbered in order once, so that a run is three short numbers
    wherever it is shuffled: its hash, its document and its place there.
    """
    hashed = stored(_hashed(rows), "run-hashes")
    order = [F.col("doc_id").asc_nulls_last(), F.col("at")]
    in_order = hashed.select("at", "doc_id").repartitionByRange(*order).sortWithinPartitions(*order)
    numbers = stored(in_order.select("at", F.monotonically_increasing_id().alias("doc")), "document-numbers")
    spans = hashed.select("at", "hashes").join(numbers, "at").select("doc", F.posexplode("hashes").alias("i", "h"))
    # Most runs occur once; only the others take their places further.
    common = stored(spans.join(spans.groupBy("h").count().where("count > 1").select("h"), "h"), "repeated-runs")
    place = F.struct("doc", "i")
    later = common.join(common.groupBy("h").agg(F.min(place).alias("first")), "h").where(place != F.col("first"))
    return later.groupBy("doc").agg(F.collect_set("i").alias("runs")).join(numbers, "doc").select("at", "runs")


@F.pandas_udf(StructType().add("text", StringType()).add("n_removed", LongType()))
def _without_runs(text, runs):
    """Texts without the runs of the given numbers; null where there are none."""
    def cut(t, r):
        if r is None:
            return None, 0
        bounds, _, starts, stops = sentence_runs(t)
        change = np.zeros(len(bounds), np.int64)
        np.add.at(change, starts[r], 1)
        np.add.at(change, stops[r], -1)
        keep = np.cumsum(change)[:-1] == 0
        return "".join(t[bounds[i]:bounds[i + 1]] for i in np.flatnonzero(keep)), int((~keep).sum())

    return pd.DataFrame([cut(t, r) for t, r in zip(text, runs, strict=True)], columns=["text", "n_removed"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, plus ``n_removed``, the sentences removed.

    A document that consists of repeated passages only is left with an empty
    text.  Null and empty texts come back as they are, and of repeated rows the
    first keeps its text.  An existing column ``n_removed`` is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "n_removed"]
    rows = keyed(docs)
    text = F.col("doc.text")
    found = rows.join(repeated_runs(rows), "at", "left")
    cut = found.withColumn("cut", _without_runs(F.when(F.col("runs").isNotNull(), text), "runs"))
    new = F.when(F.col("runs").isNull(), text).otherwise(F.col("cut.text"))
    return cut.select(*[(new if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in columns], F.col("cut.n_removed").alias("n_removed"))
