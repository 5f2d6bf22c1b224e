"""Line-first cleaning of documents, in DataFrame functions only.

Every line is judged by itself: navigation bars, lines of marked-up or shouted
tokens and known page furniture fail.  Failed lines are removed, and a document
that loses too much of its text that way, or whose text as a whole is too short
or too repetitive, is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.rows import SPACE, keyed, let, words

SYMBOLS = "[#*$%&|<>]"
# Phrases of page furniture: consent banners, script notices, site menus, placeholder text.
BOILERPLATE = (
    r"(?i)\b(?:accept (?:all )?cookies|uses? cookies|cookie policy|privacy policy|terms of (?:use|service)"
    r"|all rights reserved|enable javascript|sign in to|log in to continue|subscribe to our newsletter"
    r"|skip to (?:main )?content|lorem ipsum)\b"
)
# Menu entries stand between these.
NAVIGATION = r"(?:\||»|›|•|·|→)"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _symbols(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.regexp_replace(text, SYMBOLS, ""))


def repeated_words(tokens: Column) -> Column:
    """How many words stand in a three-word window that occurs twice or more in the text.

    The windows' hashes are sorted with their positions, so equal windows are
    neighbours; the marked positions, sorted again, each cover up to three
    words.  Both steps are n log n in the length of the text.
    """
    def windows(h: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(h) - 3),
            lambda i: F.struct(F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)).alias("h"), i.alias("i")),
        )

    def repeated(s: Column) -> Column:
        same = lambda x, i, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
        marked = F.filter(s, lambda x, i: same(x, i, i - 1) | same(x, i, i + 1))
        return F.sort_array(F.transform(marked, lambda x: x["i"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    counted = let(let(let(hashes, windows), lambda w: let(F.sort_array(w), repeated)), covered)
    return F.when(F.size(tokens) < 3, F.lit(0).cast("bigint")).otherwise(counted)


def bad_line(line: Column) -> Column:
    """Whether a line is not prose: a menu, page furniture, or mostly marked or shouted tokens.

    Blank lines pass, and so do short lines and headings without a full stop:
    a missing end mark counts only where a line also has menu separators.
    """
    n_words = F.size(words(line))
    separators = F.size(F.split(line, NAVIGATION)) - 1
    ends = line.rlike(rf"[.!?…:;。！？][\"'”’»)\]]*[{SPACE}]*$")
    shouted = F.size(F.split(line, "!!")) - 1
    return (
        ((separators >= 3) & (separators * 4 >= n_words) | (separators >= 2) & ~ends & (n_words <= 4 * separators))
        | (_symbols(line) * 4 > n_words) & (_symbols(line) >= 3)
        | (shouted * 4 > n_words) & (shouted >= 2)
        | line.rlike(BOILERPLATE) & (n_words <= 40)
    )


def judged(rows: DataFrame, max_lost: float = 0.3) -> DataFrame:
    """Text statistics, the cleaned text and the verdict of keyed documents.

    Returns (at, doc, clean_text, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, lost_chars, base_failed, kept).  The statistics are those
    of the whole original text.  A document is kept when it has at least 50
    words, at most half of them in repeated three-word windows, and loses at
    most ``max_lost`` of its characters with its failed lines.  Null and empty
    texts have no words and are rejected; repeated rows are judged alike.
    """
    text = F.coalesce("doc.text", F.lit(""))
    split = rows.select("*", text.alias("text"), words(text).alias("words"), F.split(text, "\n").alias("lines"))
    full_lines = F.filter("lines", lambda l: l.rlike(f"[^{SPACE}]"))
    measured = split.select(
        "at", "doc",
        F.array_join(F.filter("lines", lambda l: ~bad_line(l)), "\n").alias("clean_text"),
        F.char_length("text").alias("n_chars"),
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        _symbols(F.col("text")).cast("bigint").alias("n_symbols"),
        let(full_lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = (F.col("n_chars") - F.char_length("clean_text")).cast("bigint")
    return measured.select(
        "at", "doc", "clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        lost.alias("lost_chars"), failed.alias("base_failed"),
        (~failed & (lost <= max_lost * F.col("n_chars"))).alias("kept"),
    )


def clean_documents(docs: DataFrame, max_lost: float = 0.3) -> DataFrame:
    """The kept documents with their cleaned texts; ``n_chars``, where present, is the new length."""
    new = {"text": F.col("clean_text"), "n_chars": F.char_length("clean_text").cast("bigint")}
    kept = judged(keyed(docs), max_lost).where("kept")
    return kept.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
