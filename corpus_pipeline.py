"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read back as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.llm import exact_dedup, jobs, line_quality, mixing, near_dedup, packing
from trendlens.llm.rows import read_documents, stored

# Token shares after the quality rules, which leave no domain of low-quality text.
CLEAN_WEIGHTS = {"prose": 0.92, "toxic": 0.08}


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that are not prose and reject documents of low quality."""
    return line_quality.clean_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicate texts."""
    return near_dedup.drop_near_copies(docs)


def target_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Thin out or repeat documents until the domains have their target shares."""
    return mixing.mix_documents(docs, jobs.labelled_domains(spark, tables_dir), CLEAN_WEIGHTS)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and place their pieces in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("target mixture", target_mixture),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; the packed pieces."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
