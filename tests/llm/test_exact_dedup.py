from __future__ import annotations

import random
from collections import Counter

import pytest

from tallydock.llm import exact_dedup, queries, selection
from tallydock.statements import load_job_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, rows


def reference_duplicate_groups(texts) -> list[tuple]:
    texts = [text or "" for text in texts]
    max_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    group_sizes = Counter(texts)
    return [
        (doc_id, max_ids[text], group_sizes[text], doc_id == max_ids[text])
        for doc_id, text in enumerate(texts)
    ]


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    actual = assert_matches_sql(
        queries.exact_copies(spark, data_dir),
        load_job_sql(queries.exact_copies),
        data_dir,
    )
    assert not all(is_kept for _, _, _, is_kept, _ in actual)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1000])
def test_chunked_fingerprint_equals_polynomial_hash_of_full_text(spark, chunk_bytes):
    fingerprints_df = exact_dedup.fingerprints(
        make_documents_df(spark, EDGE_CASE_TEXTS), chunk_bytes
    )
    actual = collect_by_id(fingerprints_df.select("identity.doc_id", "fingerprint"))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        data = (text or "").encode()
        hash_value = sum(
            byte * exact_dedup.BASE**position for position, byte in enumerate(data)
        )
        assert tuple(actual[doc_id].fingerprint) == (
            len(data),
            *[hash_value % prime for prime in exact_dedup.PRIMES],
        )


def test_resolves_fingerprint_collisions(spark):
    # Modulo 2, all of these have the same fingerprint.
    texts = ["aaaaa", "aaaac", "caaaa", "aaaaa", "aaaac", "aacaa", "aaaac"]
    groups_df = exact_dedup.exact_duplicate_groups(
        make_documents_df(spark, texts), chunk_bytes=2, primes=[2]
    )
    assert sorted(rows(groups_df)) == reference_duplicate_groups(texts)


def test_handles_edge_cases_long_texts_and_large_duplicate_group(spark):
    long_text = generate_prose(400_000, seed=2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text + "a",
        long_text + "b",
        long_text + "a",
        "one ",
        "One",
        *["hot"] * 500,
    ]
    groups_df = exact_dedup.exact_duplicate_groups(
        with_clashing_columns(make_documents_df(spark, texts))
    )
    assert sorted(rows(groups_df)) == reference_duplicate_groups(texts)


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark, tmp_path):
    expected = [
        (1, "same", 2, 4, False),
        (2, "same", 2, 4, True),
        (2, "same", 2, 4, True),
        (None, "same", 2, 4, False),
        (3, "x", 4, 2, False),
        (3, "", 3, 2, True),
        (3, None, 3, 2, True),
        (4, "x", 4, 2, True),
        (None, "nameless", None, 2, True),
        (None, "nameless", None, 2, True),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [row[:2] for row in expected])
    )
    groups_df = exact_dedup.exact_duplicate_groups(docs_df, chunk_bytes=3)
    assert Counter(rows(groups_df)) == Counter(
        (doc_id, *group_fields) for doc_id, _, *group_fields in expected
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(
        queries.exact_copies(spark, str(tmp_path)),
        load_job_sql(queries.exact_copies),
        tmp_path,
    )

    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = sorted((text or "", doc_id) for doc_id, text, *_ in rows(deduped_df))
    assert actual == [("", 3), ("nameless", None), ("same", 2), ("x", 4)]


def test_resolves_collisions_with_duplicate_ids_and_broadcast_disabled(
    spark, monkeypatch, no_automatic_broadcast
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_NUMBERS", -1)
    rng = random.Random(5)
    # Modulo 2, these texts have the same fingerprint, and the last is made of chunks of the others.
    records = [
        (rng.choice([None, 1, 2, 3]), rng.choice(["aaca", "caaa", "aaaa"]))
        for _ in range(25)
    ]
    deduped_df = exact_dedup.drop_exact_duplicates(
        make_documents_df(spark, records), chunk_bytes=2, primes=[2]
    )
    max_ids = {
        text: doc_id
        for doc_id, text in sorted(records, key=lambda record: record[0] or 0)
    }
    assert sorted(rows(deduped_df.select("text", "doc_id"))) == sorted(max_ids.items())


def test_empty_table(spark):
    assert (
        exact_dedup.exact_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )
