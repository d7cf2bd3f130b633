"""Exact deduplication using composable polynomial fingerprints and byte-for-byte verification.

Each text is treated as a polynomial with its bytes as coefficients. Its hash is the sum of its chunk hashes, each
multiplied by the base raised to the chunk's byte offset, so a large text can be hashed across multiple tasks.

Matching fingerprints only identify candidate duplicates. Each candidate is compared, chunk by chunk, with its group's
canonical document, and hash collisions are regrouped and verified again. No shuffle key is longer than a chunk.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
)

from tallydock.llm.selection import broadcast_if_few_rows
from tallydock.llm.slabs import Columns, as_buffer, select_id_and_text, map_text_batches
from tallydock.operators.joins import join_group_totals
from tallydock.sinks.scratch import materialize

# The two largest primes below 2**31, so that a product of two residues fits in a long.
PRIMES = (2**31 - 1, 2**31 - 19)
BASE = 1_000_000_007
CHUNK_BYTES = 1 << 16

# Large groups are salted into subgroups to avoid skew, with the canonical document's chunks replicated to each. A group
# of n members gets about sqrt(n) subgroups, so neither replication nor comparison overloads a single task. Fewer are
# used if the subgroups would otherwise fall below this size.
_MIN_SUBGROUP_SIZE = 64


def exact_duplicate_groups(
    docs: DataFrame,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
    primes: Sequence[int] = PRIMES,
) -> DataFrame:
    """Return `doc_id`, `keep_id` (largest id with the same text), `group_size` (row count) and `kept` for each row.

    `extra_cols` are expressions over `doc_id` and `text` to append to the output. Null text is treated as empty, and
    null ids sort lowest. Repeated rows are all returned and counted; different texts that share an id are evaluated
    separately. Texts are compared in full regardless of length, other columns are ignored, and empty input produces an
    empty result.
    """
    keyed_docs = select_id_and_text(docs).select(_row_identity(), *extra_cols)
    docs_with_groups = keyed_docs.join(
        _find_verified_groups(docs, chunk_bytes, primes), "identity"
    )
    keep_id = col("keeper.doc_id").alias("keep_id")
    return docs_with_groups.select(
        "identity.doc_id", keep_id, "group_size", "kept", *keyed_docs.columns[1:]
    )


def drop_exact_duplicates(
    docs: DataFrame, *, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Return exactly one row per distinct text, as selected by `exact_duplicate_groups`, preserving all columns."""
    groups = _find_verified_groups(docs, chunk_bytes, primes)

    def join_groups(condition: Column, how: str) -> DataFrame:
        join_keys = broadcast_if_few_rows(
            materialize(groups.filter(condition).select("identity"))
        )
        return docs.join(join_keys, _row_identity() == join_keys["identity"], how)

    is_repeated_canonical = col("kept") & (col("n_rows") > 1)
    unique_docs = join_groups(~col("kept") | is_repeated_canonical, "left_anti")
    if groups.filter(is_repeated_canonical).isEmpty():
        return unique_docs
    temp_col = f"identity_{uuid.uuid4().hex}"
    deduplicated_docs = (
        join_groups(is_repeated_canonical, "left_semi")
        .withColumn(temp_col, _row_identity())
        .dropDuplicates([temp_col])
    )
    return unique_docs.union(deduplicated_docs.drop(temp_col))


def fingerprints(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Return `identity` (a struct containing `doc_id`), `n_rows` and `fingerprint` for each distinct (id, text) pair.

    The fingerprint is the text's byte length and its polynomial hash modulo each prime, independent of chunk size.
    """
    if not 0 < chunk_bytes <= 1 << 23:
        raise ValueError("chunk_bytes must be between 1 and 2**23")

    def hash_chunks(batch: pa.RecordBatch) -> Columns:
        data, bounds = as_buffer(batch["text"])
        chunks = np.split(data.astype(np.int64), bounds[1:-1])
        columns = [batch["identity"], batch["n_bytes"], batch["offset"]]
        for prime in primes:
            powers = _modular_powers(prime, chunk_bytes)
            columns.append(
                np.array([chunk @ powers[: len(chunk)] for chunk in chunks]) % prime
            )
            columns.append(
                [pow(BASE, offset, prime) for offset in batch["offset"].to_pylist()]
            )
        return columns

    texts = _select_identity_and_text(docs)
    is_multi_chunk = length("text") > chunk_bytes
    repartitioned_chunks = _split_into_chunks(
        texts.filter(is_multi_chunk), chunk_bytes
    ).repartition("identity", "offset")
    hash_schema = ", ".join(
        f"value_{prime} long, shift_{prime} long" for prime in primes
    )
    chunk_hashes = map_text_batches(
        _split_into_chunks(texts.filter(~is_multi_chunk), chunk_bytes).union(
            repartitioned_chunks
        ),
        hash_chunks,
        f"identity struct<doc_id: long, version: long>, n_bytes long, offset long, {hash_schema}",
    )
    hash_sums = [
        F.sum(col(f"value_{prime}") * col(f"shift_{prime}") % prime) % prime
        for prime in primes
    ]
    return (
        chunk_hashes.groupBy(chunk_hashes.columns)
        .count()
        .groupBy("identity")
        .agg(
            F.max("count").alias("n_rows"),
            struct(F.max("n_bytes"), *hash_sums).alias("fingerprint"),
        )
    )


@cache
def _modular_powers(prime: int, n: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < n:
        powers = np.append(powers, powers * pow(BASE, len(powers), prime) % prime)
    return powers


def _row_identity() -> Column:
    """Build a row key from `doc_id` and `version`, a hash used only to distinguish texts with the same or a null id."""
    doc_id = col("doc_id").cast("long")
    version = xxhash64(_text_as_binary())
    return struct(doc_id.alias("doc_id"), version.alias("version")).alias("identity")


def _text_as_binary() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def _select_identity_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(_row_identity(), _text_as_binary().alias("text"))


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode texts into one row per chunk, with its bytes in `text`. An empty text produces one empty chunk."""
    offsets = sequence(lit(0), greatest(col("n_bytes") - 1, lit(0)), lit(chunk_bytes))
    exploded = texts.withColumn("n_bytes", length("text")).withColumn(
        "offset", explode(offsets)
    )
    return exploded.withColumn(
        "text", substring("text", col("offset") + 1, chunk_bytes)
    )


def _find_verified_groups(
    docs: DataFrame, chunk_bytes: int, primes: Sequence[int]
) -> DataFrame:
    """Return each `identity` with its `n_rows`, its verified group's `keeper` and `group_size`, and a `kept` flag."""
    unverified = materialize(fingerprints(docs, chunk_bytes, primes))
    verified_groups = []
    while True:
        candidates = materialize(_join_fingerprint_groups(unverified))
        collisions = materialize(
            _find_hash_collisions(
                _select_identity_and_text(docs),
                candidates.filter(col("n_members") > 1),
                chunk_bytes,
            )
        )
        if collisions.isEmpty():
            break
        verified_groups.append(
            _join_fingerprint_groups(
                unverified.join(collisions, "identity", "left_anti")
            )
        )
        unverified = materialize(unverified.join(collisions, "identity", "left_semi"))
    return reduce(DataFrame.unionByName, verified_groups, candidates).withColumn(
        "kept", col("identity") == col("keeper")
    )


def _join_fingerprint_groups(doc_fingerprints: DataFrame) -> DataFrame:
    groups = doc_fingerprints.groupBy("fingerprint").agg(
        F.max("identity").alias("keeper"),
        count("*").alias("n_members"),
        F.sum("n_rows").alias("group_size"),
    )
    return join_group_totals(doc_fingerprints, groups, "fingerprint")


def _find_hash_collisions(
    texts: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the candidates that differ from their canonical document in at least one chunk.

    The canonical chunk sorts first in each subgroup, so the other chunks are compared with it in a single pass.
    """
    n_subgroups = ceil(
        least(sqrt("n_members"), col("n_members") / _MIN_SUBGROUP_SIZE)
    ).alias("n_teams")

    def get_chunks(members: DataFrame) -> DataFrame:
        member_lookup = broadcast_if_few_rows(
            members.select("identity", "keeper", n_subgroups)
        )
        return _split_into_chunks(texts.join(member_lookup, "identity"), chunk_bytes)

    chunks = get_chunks(candidates.filter(col("n_rows") == 1))
    repeated_candidates = candidates.filter(col("n_rows") > 1)
    if not repeated_candidates.isEmpty():
        chunks = chunks.union(
            get_chunks(repeated_candidates).distinct()
        )  # Repeats would all hash to one subgroup.
    is_non_canonical = col("identity") != col("keeper")
    salt = array(pmod(xxhash64("identity"), "n_teams"))
    subgroup_ids = when(is_non_canonical, salt).otherwise(
        sequence(lit(0), col("n_teams") - 1)
    )
    salted_chunks = chunks.select(
        "identity", "keeper", "offset", "text", explode(subgroup_ids).alias("team")
    )
    window = Window.partitionBy("keeper", "offset", "team").orderBy(is_non_canonical)
    canonical_chunk = first("text").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    compared_chunks = salted_chunks.withColumn(
        "differs", col("text") != canonical_chunk
    )
    return (
        compared_chunks.filter(is_non_canonical & col("differs"))
        .select("identity")
        .distinct()
    )
