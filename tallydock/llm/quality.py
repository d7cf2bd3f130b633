"""A quality classifier: a support vector machine over naive Bayes features (Wang and Manning, 2012).

Each text is represented by its set of hashed n-grams. Each indicator is scaled by the log-count ratio of positive to
negative examples, the vector is L2-normalised, and a linear model with hinge loss is fitted by dual coordinate descent
(Hsieh et al., 2008). Platt scaling, fitted to cross-validated margins, converts a margin into a probability.

The model has a fixed size. Scoring is a single scan without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallydock.llm.selection import text_bytes, sample_training_data
from tallydock.llm.slabs import (
    as_buffer,
    select_id_and_text,
    map_text_batches,
    iter_batch_sections,
)
from tallydock.llm.words import (
    TokenizedTexts,
    byte_lookup_table,
    ngram_hashes,
    split_words,
)

FEATURE_BITS = 20
TOKEN_NGRAMS = (1, 2)
SHAPE_NGRAMS = (2, 5)

_N_FOLDS = 3

_PUNCTUATION = byte_lookup_table(string.punctuation)
_BYTE_CLASSES = np.select(
    [
        byte_lookup_table(string.ascii_lowercase),
        byte_lookup_table(string.ascii_uppercase),
        byte_lookup_table(string.digits),
        _PUNCTUATION,
    ],
    [1, 2, 3, 4],
)


@dataclass(frozen=True)
class LinearClassifier:
    """A linear model with a log-count ratio and a weight for each feature."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: pa.ListArray) -> np.ndarray:
        feature_ids = features.flatten().to_numpy()
        rows = features.value_parent_indices().to_numpy()
        values = self.ratios[feature_ids]
        dot_products = np.bincount(
            rows, values * self.weights[feature_ids], len(features)
        )
        return (
            dot_products
            / np.maximum(np.sqrt(np.bincount(rows, values**2, len(features))), 1e-12)
            + self.bias
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier and the Platt scaling parameters that calibrate its margins."""

    separator: LinearClassifier
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _logistic(
            self.slope * self.separator.margins(ngram_features(texts)) + self.intercept
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    max_training_bytes: int = 16 << 20,
    cost: float = 1.0,
    smoothing: float = 1.0,
) -> QualityModel:
    """Train a quality model on the documents labelled 1 or 0 in `labels`, joined on `doc_id`.

    The model is fitted on a sample of about `max_training_bytes` of text (see `sample_training_data`). Only its
    features are collected to the driver. Probabilities are calibrated to the class distribution of all labelled rows.
    Null labels, null ids and ids with conflicting labels are ignored. With fewer than two classes, every text scores
    the smoothed positive rate.
    """
    label = col(label_column).cast("int")
    doc_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("top"))
    )
    labelled = docs.select("doc_id", text_bytes()).join(
        doc_labels.filter(col("label") == col("top")), "doc_id"
    )
    sample, label_counts = sample_training_data(docs, labelled, max_training_bytes)
    examples = map_text_batches(
        sample,
        lambda batch: [batch["doc_id"], batch["label"], ngram_features(batch["text"])],
        "doc_id long, label int, features array<int>",
    )
    table = examples.toArrow().sort_by("doc_id")
    features = table["features"].combine_chunks()
    is_positive = table["label"].to_numpy() == 1
    if len(label_counts) < 2:
        zeros = np.zeros(1 << FEATURE_BITS)
        prior_odds = (label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)
        return QualityModel(
            LinearClassifier(zeros, zeros, 0.0), 0.0, np.log(prior_odds)
        )

    folds = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % _N_FOLDS
    )
    margins = np.zeros(len(is_positive))
    for held_out in (folds == fold for fold in range(_N_FOLDS)):
        classifier = fit_linear_classifier(
            features.filter(~held_out), is_positive[~held_out], cost, smoothing
        )
        margins[held_out] = classifier.margins(features.filter(held_out))
    sample_weights = np.where(
        is_positive,
        label_counts[1] / is_positive.sum(),
        label_counts[0] / (~is_positive).sum(),
    )
    return QualityModel(
        fit_linear_classifier(features, is_positive, cost, smoothing),
        *_fit_platt_scaling(margins, is_positive, sample_weights),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability of label 1, for every row, including duplicates and null ids.

    Null and empty texts have no features and are scored from the bias alone. Texts are never truncated, other columns
    are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    ddl = "doc_id long, score double"
    return map_text_batches(
        select_id_and_text(docs),
        lambda batch: [batch["doc_id"], broadcast_model.value.scores(batch["text"])],
        ddl,
    )


def ngram_features(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed n-grams of each text's tokens and token shapes.

    Tokens are runs of punctuation and runs of other characters. Shape features generalise to unseen words.
    """
    keys = reduce(
        np.union1d,
        map(_feature_keys, iter_batch_sections(texts, max(SHAPE_NGRAMS) - 1)),
    )
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
    )


def fit_linear_classifier(
    features: pa.ListArray, is_positive: np.ndarray, cost: float, smoothing: float
) -> LinearClassifier:
    """Scale the indicators by their log-count ratios and fit the hinge-loss model."""
    pos_counts, neg_counts = (
        np.bincount(
            features.filter(class_mask).flatten().to_numpy(),
            minlength=1 << FEATURE_BITS,
        )
        for class_mask in (is_positive, ~is_positive)
    )
    seen = pos_counts + neg_counts > 0
    pos_counts = pos_counts[seen] + smoothing
    neg_counts = neg_counts[seen] + smoothing
    ratios = np.zeros(1 << FEATURE_BITS)
    ratios[seen] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    columns = [row.values.to_numpy() for row in features]
    values = [
        ratios[row] / max(np.sqrt(np.square(ratios[row]).sum()), 1e-12)
        for row in columns
    ]
    weights, bias = dual_coordinate_descent(
        columns, values, np.where(is_positive, 1.0, -1.0), cost, len(ratios)
    )
    return LinearClassifier(ratios, weights, bias)


def dual_coordinate_descent(
    columns: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    signs: np.ndarray,
    cost: float,
    n_features: int,
    *,
    tolerance: float = 0.05,
    max_epochs: int = 40,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to sparse rows, minimising half their squared norm plus `cost` times total hinge loss."""
    weights = np.zeros(n_features)
    bias = 0.0
    duals = np.zeros(len(signs))
    hessian_diag = [row @ row + 1 for row in values]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for row in rng.permutation(len(signs)):
            gradient = signs[row] * (weights[columns[row]] @ values[row] + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
                - duals[row]
            )
            if abs(step) > 1e-12:
                duals[row] += step
                weights[columns[row]] += step * signs[row] * values[row]
                bias += step * signs[row]
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights, bias


def _feature_keys(texts: pa.Array) -> np.ndarray:
    """Return sorted, distinct keys that each pack a row index and a feature id into one integer."""
    tokens = split_words(texts, lambda data: np.diff(_PUNCTUATION[data]))
    rows, keys = tokens.rows(), []
    for values, ngram_sizes in (
        (tokens.hashes(), TOKEN_NGRAMS),
        (_token_shapes(tokens, rows), SHAPE_NGRAMS),
    ):
        for n in ngram_sizes:
            features = (ngram_hashes(values, n) >> np.uint64(64 - FEATURE_BITS)).view(
                np.int64
            )
            start_rows = rows[: len(features)]
            keys.append(
                (start_rows << FEATURE_BITS | features)[start_rows == rows[n - 1 :]]
            )
    keys = np.sort(np.concatenate(keys))
    return keys[np.diff(keys, prepend=-1) != 0]


def _token_shapes(tokens: TokenizedTexts, rows: np.ndarray) -> np.ndarray:
    """Encode each token's first and last byte classes, and whether it repeats either of the two previous tokens."""
    data, offsets = as_buffer(tokens.distinct)
    shapes = (
        _BYTE_CLASSES[data[offsets[:-1]]] << 5
        | _BYTE_CLASSES[data[offsets[1:] - 1]] << 2
    )[tokens.codes]
    for lag in (1, 2):
        shapes[lag:] += lag * (
            (tokens.codes[lag:] == tokens.codes[:-lag]) & (rows[lag:] == rows[:-lag])
        )
    return shapes


def _fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept by Newton's method. The returned slope is never negative."""
    n_positive = sample_weights[is_positive].sum()
    n_negative = sample_weights[~is_positive].sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = _logistic(coefficients @ inputs)
        hessian = (
            inputs * sample_weights * predicted * (1 - predicted)
        ) @ inputs.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs @ (sample_weights * (targets - predicted))
        )
        coefficients += step / max(1.0, np.abs(step @ inputs).max())
    return (
        tuple(coefficients)
        if coefficients[0] > 0
        else (0.0, np.log(n_positive / n_negative))
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
