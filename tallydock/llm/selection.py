"""Document selection: size-bounded training samples and exclusion by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallydock.llm.slabs import select_id_and_text
from tallydock.sinks.scratch import materialize

# A broadcast hash table with this many numeric values takes under 100 MB, regardless of row width.
MAX_BROADCAST_NUMBERS = 1_000_000
MAX_CLASSES = 4096

_STEPS_PER_HALVING = 16
_BYTES_PER_ROW = 64


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized, narrow numeric DataFrame if it is small. Otherwise joins shuffle."""
    width = sum(
        len(field.dataType) if isinstance(field.dataType, StructType) else 1
        for field in df.schema
    )
    return broadcast(df) if df.count() * width <= MAX_BROADCAST_NUMBERS else df


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on `doc_id`, keeping all columns. The join is null-safe, so null ids match."""
    ids = broadcast_if_few_rows(materialize(excluded.select("doc_id")))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")


def text_bytes() -> Column:
    """Return `n_bytes`, a row's size for sampling: its text bytes plus a fixed overhead, so empty texts count too."""
    return (coalesce(octet_length("text"), lit(0)).cast("long") + _BYTES_PER_ROW).alias(
        "n_bytes"
    )


def sample_training_data(
    docs: DataFrame, candidates: DataFrame, max_bytes: int
) -> tuple[DataFrame, dict]:
    """Return a reproducible stratified sample with `doc_id`, `text` and `label`, and the candidate count per label.

    `candidates` has `doc_id`, `label` and `text_bytes()`. The `max_bytes` budget is split equally between labels. Each
    label's sample grows in steps of about 4% until it reaches its budget. Documents are never truncated, so the last
    step may overshoot. Candidates with a null id or label, or larger than `max_bytes`, are excluded. No text is
    shuffled.
    """
    eligible = (
        candidates.select("doc_id", "label", "n_bytes")
        .dropna()
        .filter(col("n_bytes") <= max_bytes)
    )
    uniform = (shiftrightunsigned(xxhash64("doc_id"), 11) + 1) / 2**53
    ranked = materialize(
        eligible.withColumn("step", floor(log2(uniform) * _STEPS_PER_HALVING))
    )
    label_counts = dict(ranked.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} different labels")
    cutoffs = (
        ranked.groupBy("label", "step")
        .agg(F.sum("n_bytes").alias("own"))
        .withColumn(
            "drawn_before",
            F.sum("own").over(Window.partitionBy("label").orderBy("step")) - col("own"),
        )
        .filter(col("drawn_before") * len(label_counts) < max_bytes)
        .groupBy("label")
        .agg(F.max("step").alias("last_step"))
    )
    sampled = ranked.join(broadcast(cutoffs), "label").filter(
        col("step") <= col("last_step")
    )
    ids = broadcast_if_few_rows(
        materialize(sampled.select("doc_id", "label").distinct())
    )
    return select_id_and_text(docs).join(ids, "doc_id"), label_counts
