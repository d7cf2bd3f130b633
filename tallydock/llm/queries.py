"""Queries that run each operator with its production parameters over the full tables in a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from tallydock.llm import (
    bpe,
    chats,
    decontamination,
    exact_dedup,
    language,
    quality,
    simhash,
    suffix_dedup,
    token_files,
    urls,
)
from tallydock.sinks.scratch import scratch_path
from tallydock.sources.storage import literal_glob

QUALITY_THRESHOLD = 0.3
END_OF_DOCUMENT = 1

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_glob(f"{folder}/{name}.parquet"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash (3-word shingles) and near-duplicate group (Hamming distance <= 2)."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, holding out one fifth of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = quality.train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate passages of 50 or more words, and its text with later occurrences removed."""
    cleaned = suffix_dedup.remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=50
    )
    return cleaned.select(
        "doc_id",
        (col("n_repeated_words") > 0).alias("has_repeats"),
        *cleaned.columns[1:],
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, applied rule and verdict under `URL_RULES`. Unmatched URLs are allowed."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("verdict", "host", "path")
    )
    return urls.classify_urls(
        read_table(spark, folder, "pages"), rules, default="allow"
    )


def maximal_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Drop conversations that are a snapshot or duplicate of another; render the rest as ChatML with training spans."""
    return chats.format_chats(read_table(spark, folder, "conversations"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the benchmark items each document matches in full or for 80+ characters, allowing up to 10% edits."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, holding out one quarter of the documents for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its text. Each group keeps its largest id."""
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    return exact_dedup.exact_duplicate_groups(
        read_table(spark, folder, "documents"), digest
    )


def token_file_index(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the corpus as token files, by default to scratch space, and read back the document index."""
    target = target or scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), target, end_id=END_OF_DOCUMENT
    )
    return token_files.read_token_files(spark, target, with_ids=False)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.encode(read_table(spark, folder, "documents"), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, *, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
