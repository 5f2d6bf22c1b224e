"""Ready-made corpus jobs, each ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import (
    centroids,
    chat_format,
    cross_polytope,
    exact_dedup,
    hard_negatives,
    license_scan,
    line_quality,
    mixing,
    near_dedup,
    packing,
    span_dedup,
    surrogates,
    token_files,
)
from trendlens.llm.rows import keyed, read_documents, stored
from trendlens.llm.vectors import read_embeddings
from trendlens.session import new_work_dir


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the row that stands for its text, the number of copies and the text's digest."""
    groups = exact_dedup.exact_groups(keyed(read_documents(spark, tables_dir)))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def line_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: statistics of its whole text and whether line-first cleaning keeps it."""
    return line_quality.judged(keyed(read_documents(spark, tables_dir))).select(
        F.col("doc.doc_id").alias("doc_id"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars",
    )


def personal_data_surrogates(spark: SparkSession, tables_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with the personal data in its text replaced by keyed surrogates."""
    return surrogates.with_surrogates(read_documents(spark, tables_dir), key).select("doc_id", "text", "n_entities")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's token pieces, placed in as few sequences of 4096 tokens as possible."""
    return packing.pack_documents(read_documents(spark, tables_dir), tokenizer or tokenizer_file("word_bpe_49k.json"))


def written_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as token files and sum up, per document, what reading them back gives."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_documents(spark, tables_dir), path, tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def formatted_conversations(conversations: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Format conversations, store the tokens and masks, and summarise what reading them back gives."""
    tokenizer = tokenizer or tokenizer_file("byte_bpe_50k.json")
    formatted = stored(chat_format.format_conversations(conversations, tokenizer), "conversations")
    return chat_format.read_conversations(formatted, tokenizer)


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier place in it, already has."""
    return span_dedup.drop_repeated_passages(read_documents(spark, tables_dir)).select("doc_id", "text", "n_removed")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: where licences are named, and the notices its text blocks contain."""
    return license_scan.license_labels(read_documents(spark, tables_dir))


# Token shares of the corpus: plain prose, text of low quality and toxic text.
DOMAIN_WEIGHTS = {"prose": 0.90, "junk": 0.02, "toxic": 0.08}


def labelled_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, domain) of the labelled documents."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "prose")
    return labels.select("doc_id", domain.alias("domain"))


def domain_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its domain probabilities and the rate at which the target mixture uses it; the shares that mixture reaches."""
    rates = mixing.mixing_rates(read_documents(spark, tables_dir), labelled_domains(spark, tables_dir), DOMAIN_WEIGHTS)
    p = [F.get("p", F.lit(i)).alias(f"p_{d}") for i, d in enumerate(DOMAIN_WEIGHTS)]
    return rates.select("doc_id", "n_tokens", *p, "rate", "copies", "shares")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its class of near-duplicate texts and whether it stands for the class."""
    return near_dedup.near_groups(keyed(read_documents(spark, tables_dir))).drop("at")


# Every fiftieth vector is searched for.
ASKED_EVERY = 50


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh has been given the label after its own."""
    vectors = read_embeddings(spark, tables_dir)
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % ASKED_EVERY == 0)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster of 40, with exact distances."""
    return centroids.cluster_vectors(read_embeddings(spark, tables_dir), dims=64)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return cross_polytope.nearest_neighbours(read_embeddings(spark, tables_dir), F.col("vec_id") % ASKED_EVERY == 0)
