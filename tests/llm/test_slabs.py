from __future__ import annotations

from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tallydock.llm import selection, slabs
from tallydock.llm.words import split_words
from tests.llm.corpora import make_documents_df
from tests.support import get_physical_plan

SPACED_TEXT = st.text("ab é\n\t\x0b\x1c", max_size=60)


@given(st.lists(st.none() | SPACED_TEXT, max_size=8), st.integers(0, 3))
def test_split_words_matches_bytes_split(texts, offset):
    words = split_words(pa.array(texts, pa.string())[offset:])
    tokens = words.spellings()[words.codes].tolist()
    actual = [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]
    assert actual == [(text or "").encode().split() for text in texts[offset:]]


@given(SPACED_TEXT, st.integers(1, 4))
def test_sections_contain_every_ngram_exactly_once(text, n):
    def get_ngrams(content):
        return list(zip(*(content.split()[shift:] for shift in range(n))))

    with patch.object(slabs, "SLAB_BYTES", 5):
        actual = [
            ngram
            for section in slabs.split_text_sections(text.encode(), n - 1)
            for ngram in get_ngrams(section)
        ]
    assert actual == get_ngrams(text.encode())


def test_oversized_text_gets_its_own_batch():
    input_batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d", ""]})
    assert [
        len(batch) for batch in slabs.iter_text_batches(iter([input_batch]), 4)
    ] == [3, 1, 2]


@given(st.lists(st.integers(0, 6), min_size=1), st.integers(1, 5))
def test_rebatch_by_key_never_splits_groups(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    keys_per_batch = [
        batch["key"].to_pylist() for batch in slabs.rebatch_by_key(iter(batches), "key")
    ]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))


def test_training_sample_is_bounded_and_retains_rare_labels(spark):
    label = when(col("id") < 3, "rare").when(col("id") > 3, "common")
    examples_df = spark.range(20_000).withColumns(
        {"doc_id": col("id"), "text": lit("x" * 36), "label": label}
    )
    sample_df, label_counts = selection.sample_training_data(
        examples_df, examples_df.select("*", selection.text_bytes()), 200_000
    )
    sample_counts = dict(sample_df.groupBy("label").count().collect())
    assert label_counts == {"rare": 3, "common": 19_996}
    assert sample_counts["rare"] == 3 and 1000 <= sample_counts["common"] <= 1100


@pytest.mark.parametrize("limit", [0, 100])
def test_broadcasts_ids_only_within_threshold(
    spark, monkeypatch, no_automatic_broadcast, limit
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_NUMBERS", limit)
    docs_df = make_documents_df(spark, [(1, "a"), (2, "b"), (None, "c")])
    filtered_df = selection.exclude_doc_ids(docs_df, docs_df.filter("text != 'b'"))
    assert [row.text for row in filtered_df.collect()] == ["b"]
    assert ("BroadcastHashJoin" in get_physical_plan(filtered_df)) == bool(limit)
