"""Made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
VOCABULARY = ["river", "stone", "garden", "winter", "engine", "paper", "silver", "market", "letter", "window", "morning", "harbour",
              "copper", "signal", "forest", "ladder", "bottle", "carpet", "island", "planet"]


def prose(seed: int, n_words: int = 80, sentence: int = 9) -> str:
    draw = random.Random(seed)
    words = [draw.choice(VOCABULARY) + str(draw.randrange(40)).translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(n_words)]
    return " ".join(w + ("." if i % sentence == sentence - 1 else "") for i, w in enumerate(words)) + "."


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """One document per text, or per (doc_id, text)."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in pairs], SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty, blank and very long texts, repeated rows, and columns named as operators name theirs."""
    long = " ".join(prose(s, 2000) for s in range(10))
    texts = [(0, prose(1)), (0, prose(1)), (1, None), (2, ""), (3, " \n\t"), (None, prose(2)), (None, prose(2)), (4, long), (5, "a"), (6, "é 中 \U0001f600")]
    df = documents(spark, texts).unionAll(spark.createDataFrame([(None,) * 5], SCHEMA))
    for name in ("at", "doc", "digest", "kept", "words", "sketch", "copies", "length", "n_tokens"):
        df = df.selectExpr("*", f"'mine' as {name}")
    return df
