from __future__ import annotations

import pytest

import corpus_pipeline
from tallydock.llm.queries import read_table
from tallydock.sinks.scratch import materialize
from tallydock.sources.inline import create_inline_df
from tests.llm.corpora import collect_by_id, generate_prose, with_clashing_columns

DOCUMENTS_DDL = "doc_id long, text string, lang string"
QUESTION = generate_prose(30, seed=1)
RECORDS = [
    (1, generate_prose(100, seed=2), "aa"),
    (1, generate_prose(100, seed=2), "aa"),
    (2, None, "aa"),
    (3, "12 345", None),
    (4, generate_prose(100, seed=3), "aa"),
    (5, generate_prose(100, seed=3), None),
    (6, generate_prose(5000, seed=4), "aa"),
    (7, generate_prose(5000, seed=4) + " more", "aa"),
    (8, f"{generate_prose(100, seed=5)} {QUESTION.upper()}?", "aa"),
    (9, "the cat sat on the mat", "bb"),
    (10, generate_prose(300_000, seed=6), None),
    (None, generate_prose(100, seed=7), "aa"),
]


def write_corpus(spark, corpus_dir, records) -> str:
    with_clashing_columns(
        create_inline_df(spark, records, DOCUMENTS_DDL)
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_inline_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, RECORDS)
    docs_df, ids_per_stage = read_table(spark, corpus_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, corpus_dir))
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.exceptAll(docs_df).isEmpty()
        )
        docs_df = result_df
        ids_per_stage.append(
            [row.doc_id for row in docs_df.orderBy("doc_id").collect()]
        )
    assert ids_per_stage == [
        [None, 1, 1, 4, 5, 6, 7, 8, 9, 10],
        [None, 1, 5, 6, 7, 8, 9, 10],
        [None, 1, 5, 6, 8, 9, 10],
        [None, 1, 5, 6, 9, 10],
    ]


def test_sample_corpus_keeps_most_documents(spark, data_dir):
    encoded = collect_by_id(corpus_pipeline.run(spark, data_dir))
    assert len(encoded) / read_table(
        spark, data_dir, "documents"
    ).count() == pytest.approx(0.87, abs=0.07)
    assert all(len(row.ids) == len(row.decoded.split(" ")) for row in encoded.values())


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
