"""Corpus preprocessing pipeline: language filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except the last
preserve the input schema. The first stage drops documents whose text is null or has no letters, and the second drops
duplicate rows. Rows with a null id can be removed as exact duplicates, but not as near duplicates. An empty corpus
produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.llm import bpe, decontamination, exact_dedup, language, simhash
from tallydock.llm.queries import read_table
from tallydock.sinks.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the corpus's language labels and drop the documents it cannot identify."""
    return language.filter_identified_languages(
        docs, language.train_language_model(docs), min_score=0.5, max_bits_per_byte=8.0
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 2, keeping the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with BPE, returning `doc_id`, the token `ids` and the round-trip `decoded` text."""
    return bpe.encode(docs, with_decoded=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
