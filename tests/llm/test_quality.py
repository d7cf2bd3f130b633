from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallydock.llm import quality, queries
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

LABELS_DDL = "doc_id long, quality int"


def generate_spam(seed) -> str:
    """Generate synthetic low-quality text."""
    return generate_prose(40, seed).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [
            generate_prose(40, seed) if seed % 3 else generate_spam(seed)
            for seed in range(90)
        ],
    )
    labels_df = create_inline_df(
        spark, [(seed, int(seed % 3 > 0)) for seed in range(90)], LABELS_DDL
    )
    return quality.train_quality_model(
        with_clashing_columns(docs_df), with_clashing_columns(labels_df)
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    predictions = collect_by_id(queries.quality_scores(spark, data_dir))
    held_out = [
        row
        for row in read_table_rows(data_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]].predicted == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            >= 0.9
        )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions.values()
    )

    is_held_out = col("doc_id").isin([row["doc_id"] for row in held_out])
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df, docs_df = (
        queries.read_table(spark, data_dir, name) for name in ("labels", "documents")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.select("doc_id", "text").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == predictions


def test_coordinate_descent_finds_maximum_margin():
    # With support vectors at 3 and 1, the decision boundary is at 2 (w = 1, b = -2); the outer points have no effect.
    values = [np.array([x]) for x in (3.0, 1.0, 5.0, -2.0)]
    feature_indices = [np.array([0])] * 4
    labels = np.array([1.0, -1.0, 1.0, -1.0])
    weights, bias = quality.dual_coordinate_descent(
        feature_indices, values, labels, 100.0, 1, tolerance=1e-6, max_epochs=2000
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-4)


def test_coordinate_descent_minimizes_hinge_loss_for_overlapping_classes():
    rng = np.random.default_rng(5)
    labels = np.repeat([1.0, -1.0], 30)
    features = rng.normal(size=(60, 3)) + labels[:, None] / 2
    feature_indices = [np.arange(3)] * 60
    fitted_params = np.append(
        *quality.dual_coordinate_descent(
            feature_indices, features, labels, 0.5, 3, tolerance=1e-6, max_epochs=2000
        )
    )

    def objective(params):
        return (
            params @ params / 2
            + 0.5
            * np.maximum(1 - labels * (features @ params[:3] + params[3]), 0).sum()
        )

    assert all(
        objective(fitted_params) <= objective(fitted_params + delta)
        for delta in rng.normal(size=(500, 4)) / 100
    )


def test_binary_features_are_scaled_by_log_count_ratios():
    features = pa.array([[1, 2], [1], [2, 3]], pa.list_(pa.int32()))
    classifier = quality.fit_linear_classifier(
        features, np.array([True, True, False]), cost=1.0, smoothing=1.0
    )
    positive_probs = np.array([3, 2, 1]) / 6
    negative_probs = np.array([1, 2, 2]) / 5
    np.testing.assert_allclose(
        classifier.ratios[:5], [0, *np.log(positive_probs / negative_probs), 0]
    )


def test_batch_scores_match_single_row_scores(model):
    texts = [*EDGE_CASE_TEXTS, "one", "one one", generate_spam(100)]
    single_row_scores = [
        model.scores(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert model.scores(pa.array(texts)).tolist() == single_row_scores


def test_handles_edge_case_rows_and_scores_long_text_without_truncation(spark, model):
    long_text = " " * 2_500_000 + generate_spam(101)
    records = [
        (0, None),
        (1, ""),
        (2, generate_prose(40, 102)),
        (2, generate_prose(40, 102)),
        (3, long_text),
        (None, generate_spam(103)),
    ]
    scored_df = quality.score_quality(
        with_clashing_columns(make_documents_df(spark, records)), model
    ).orderBy("doc_id")
    (
        null_id_score,
        null_text_score,
        empty_score,
        prose_score,
        duplicate_score,
        spam_score,
    ) = (row.score for row in scored_df.collect())
    assert 0 < null_text_score == empty_score < 1
    assert (
        prose_score == duplicate_score > 0.9
        and spam_score < 0.1
        and null_id_score < 0.1
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(0, 1), (0, 1), (1, None), (None, 0), (7, 0)], 2 / 3),
        ([(0, 0), (1, 0), (1, 1)], 1 / 3),
    ],
)
def test_falls_back_to_class_prior_with_fewer_than_two_classes(spark, labels, score):
    docs_df = make_documents_df(spark, ["some words", None])
    fitted_model = quality.train_quality_model(
        docs_df, create_inline_df(spark, labels, LABELS_DDL)
    )
    assert [
        row.score for row in quality.score_quality(docs_df, fitted_model).collect()
    ] == pytest.approx([score, score])


def test_identical_texts_with_conflicting_labels_score_one_half(spark):
    fitted_model = quality.train_quality_model(
        make_documents_df(spark, [None, ""]),
        create_inline_df(spark, [(0, 0), (1, 1)], LABELS_DDL),
    )
    assert fitted_model.scores(pa.array(["", "new"])) == pytest.approx([0.5, 0.5])


def test_empty_table(spark, model):
    assert rows(quality.score_quality(make_documents_df(spark, []), model)) == []
