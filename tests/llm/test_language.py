from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallydock.llm import language, queries
from tallydock.sources.inline import create_inline_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import rows

LABELED_DOCUMENTS_DDL = "doc_id long, text string, lang string"
TRAINING_TEXTS = {
    "aa": [generate_prose(300, seed=1), "a", "abracadabra"],
    "bb": ["the cat sat on the mat", "then there were three"],
}


def reference_code_length(training_texts, text, order=4) -> float:
    """Compute the code length of the text in bits, byte by byte, using PPM escape method C with exclusions."""

    def get_context_byte_pairs(content):
        padded = b"\xff" * order + content.encode()
        return [
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        ]

    context_counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        pair for example in training_texts for pair in get_context_byte_pairs(example)
    ):
        for backoff in range(order + 1):
            context_counts[context[backoff:]][byte] += 1
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for backoff in range(order + 1):
            counts = {
                symbol: n
                for symbol, n in context_counts[context[backoff:]].items()
                if symbol not in excluded
            }
            if counts:
                bits += math.log2(
                    (sum(counts.values()) + len(counts)) / counts.get(byte, len(counts))
                )
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts
    ]
    examples += [(None, "cc"), ("", "cc"), ("untagged", None)]
    labeled_df = create_inline_df(
        spark,
        [(doc_id, *example) for doc_id, example in enumerate(examples)],
        LABELED_DOCUMENTS_DDL,
    )
    return language.train_language_model(with_clashing_columns(labeled_df))


@pytest.mark.parametrize("run_bytes", [3, 1 << 20])
def test_code_lengths_match_reference(model, monkeypatch, run_bytes):
    monkeypatch.setattr(language, "_SCORING_BYTES", run_bytes)
    texts = [*EDGE_CASE_TEXTS, "a", "b", "the cadabra sat", generate_prose(50, seed=2)]
    expected = [
        [
            reference_code_length(training_texts, text or "")
            for training_texts in TRAINING_TEXTS.values()
        ]
        for text in texts
    ]
    assert list(model.trees) == list(TRAINING_TEXTS)
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("context", [b"the ", b"\xff\xff\xff\xff", b"zzzt", b"????"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-model.trees["bb"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    predictions = collect_by_id(queries.language_predictions(spark, data_dir))
    held_out = [
        row
        for row in read_table_rows(data_dir, "documents")
        if predictions[row["doc_id"]].held_out
    ]
    assert len(held_out) > 200
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        >= 0.98
    )

    corrupted_label = when(
        col("doc_id").isin([row["doc_id"] for row in held_out]), "xx"
    ).otherwise(col("lang"))
    docs_df = queries.read_table(spark, data_dir, "documents")
    docs_df.withColumn("lang", corrupted_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        collect_by_id(queries.language_predictions(spark, str(tmp_path))) == predictions
    )


def test_handles_edge_case_rows_and_scores_long_text_without_truncation(spark, model):
    long_text = "the cat sat " * 50_000 + generate_prose(500_000, seed=3)
    records = [
        (0, None),
        (1, ""),
        (2, "12 + 3"),
        *[(3, "then the cat")] * 2,
        (None, "the mat"),
        (4, long_text),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, records))
    predictions = (
        language.identify_languages(docs_df, model).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "bb",
        "und",
        "und",
        "und",
        "bb",
        "bb",
        "aa",
    ]
    assert all(
        0.5 < row.score <= 1 or (row.lang_pred, row.score) == ("und", 0)
        for row in predictions
    )
    filtered_df = language.filter_identified_languages(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(rows(filtered_df.select("doc_id", "text"))) == Counter(records[3:])


def test_filters_out_texts_in_unknown_scripts(spark, model):
    docs_df = make_documents_df(spark, ["the cat", "日本語のテキスト", "это не кошка"])
    assert rows(language.filter_identified_languages(docs_df, model)) == [
        (0, "the cat")
    ]


def test_breaks_language_ties_alphabetically(spark):
    tied_model = language.train_language_model(
        create_inline_df(
            spark, [(1, "same", "zz"), (2, "same", "yy")], LABELED_DOCUMENTS_DDL
        )
    )
    assert language.identify_languages(
        make_documents_df(spark, ["some"]), tied_model
    ).first()[1:3] == ("yy", 0.5)


def test_empty_tables(spark, model):
    empty_model = language.train_language_model(
        create_inline_df(spark, [], LABELED_DOCUMENTS_DDL)
    )
    assert rows(
        language.identify_languages(make_documents_df(spark, ["text"]), empty_model)
    ) == [(0, "und", 0.0, 0.0)]
    assert rows(language.identify_languages(make_documents_df(spark, []), model)) == []
