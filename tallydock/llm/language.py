"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which it
was observed, plus an escape cost for each longer context (method C, with exclusions). Counts are fixed after training,
so a byte's code length depends only on the preceding few bytes and is computed once per distinct n-gram in a batch.
The predicted language is the one that encodes the text in the fewest bits. Scoring is a single scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallydock.llm.selection import text_bytes, sample_training_data
from tallydock.llm.slabs import (
    SLAB_BYTES,
    Batches,
    Columns,
    as_buffer,
    filter_texts,
    select_id_and_text,
    map_batches,
    map_text_batches,
    iter_text_batches,
)

UNDETERMINED = "und"

_SCORING_BYTES = 2 * SLAB_BYTES


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for all contexts of one length.

    Each n-gram packs a context and the next byte into one integer, with the most recent byte in the lowest bits.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_successors: np.ndarray
    # Total count of each context's successors in its parent (one byte shorter), where they are excluded on escape.
    totals_in_parent: np.ndarray


class ContextTree:
    """Static PPM statistics for one language, built from counts of n-grams of `order + 1` bytes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_ContextLevel] = []
        for length in range(order + 1):
            level_ngrams, inverse = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            level_counts = parent_counts = np.bincount(inverse, counts)
            if self.levels:
                parent = self.levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _last_bytes(level_ngrams, length))
                ]
            contexts, context_starts, n_successors = np.unique(
                level_ngrams >> 8, return_index=True, return_counts=True
            )
            totals, totals_in_parent = np.add.reduceat(
                [level_counts, parent_counts], context_starts, axis=1
            )
            self.levels.append(
                _ContextLevel(
                    level_ngrams,
                    level_counts,
                    contexts,
                    totals,
                    n_successors,
                    totals_in_parent,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        n_excluded, excluded_total = np.zeros((2, len(ngrams)))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            context_idx, has_context = _search_sorted_keys(
                level.contexts, suffixes >> 8
            )
            ngram_idx, has_ngram = _search_sorted_keys(level.grams, suffixes)
            escape_count = has_context * (level.n_successors[context_idx] - n_excluded)
            total = level.totals[context_idx] - excluded_total + escape_count
            symbol_count = np.where(has_ngram, level.counts[ngram_idx], escape_count)
            has_successors = escape_count > 0
            bits[pending[has_successors]] += np.log2(
                total[has_successors] / symbol_count[has_successors]
            )
            pending = pending[~has_ngram]
            context_idx = context_idx[~has_ngram]
            has_context = has_context[~has_ngram]
            n_excluded = has_context * level.n_successors[context_idx]
            excluded_total = has_context * level.totals_in_parent[context_idx]
        bits[pending] += np.log2(256 - n_excluded)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams, inverse = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            ngram_idx = inverse[encoded.indices.to_numpy()]
            rows = np.flatnonzero(np.diff(offsets))
            for column, tree in enumerate(self.trees.values()):
                bits[rows, column] += np.add.reduceat(
                    tree.code_lengths(unique_ngrams)[ngram_idx], offsets[rows]
                )
        return bits

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language, its posterior probability under a uniform prior, and bits per byte."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores, bits_per_byte = np.zeros((2, len(texts)))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.trees and has_letter.any():
            texts = texts.filter(has_letter)
            bits = self.code_lengths(texts)
            min_bits = bits.min(axis=1)
            languages[has_letter] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[has_letter] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[has_letter] = min_bits / pc.binary_length(texts).to_numpy()
        return languages, scores, bits_per_byte


def train_language_model(
    docs: DataFrame, *, order: int = 4, max_training_bytes: int = 16 << 20
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows with empty text or a null `doc_id`, `text` or `lang`.

    The model is fitted on a sample of about `max_training_bytes` (see `sample_training_data`). Each byte adds at most
    one n-gram per level, so this limit also bounds the amount of data collected and broadcast.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be 0 to 6")

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        for batch in iter_text_batches(batches, _SCORING_BYTES):
            for label in batch["label"].unique():
                for ngrams, _ in _iter_ngrams(
                    batch["text"].filter(pc.equal(batch["label"], label)), order
                ):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield [pa.repeat(label, len(unique_ngrams)), unique_ngrams, counts]

    labeled_docs = docs.filter(col("text") != "").select(
        "doc_id", col("lang").cast("string").alias("label"), text_bytes()
    )
    sample, _ = sample_training_data(docs, labeled_docs, max_training_bytes)
    partial_counts = map_batches(
        sample, count_ngrams, "label string, gram long, n long"
    )
    counts = (
        partial_counts.groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    trees = {}
    for label in sorted(counts["label"].unique().to_pylist()):
        label_counts = counts.filter(pc.field("label") == label)
        trees[label] = ContextTree(
            label_counts["gram"].to_numpy(), label_counts["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (0 to 1) and `bits_per_byte` per row, including duplicate and null ids.

    The prediction is `und`, with both metrics zero, if the text is null or has no letters, or if the model is empty.
    Ties are broken alphabetically by language. Texts are scored in full, other columns are ignored, and empty input
    produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_text_batches(
        select_id_and_text(docs),
        lambda batch: [batch["doc_id"], *broadcast_model.value.predict(batch["text"])],
        "doc_id long, lang_pred string, score double, bits_per_byte double",
        _SCORING_BYTES,
    )


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `identify_languages` predicts a language within both thresholds.

    The score is relative to the trained languages only. Text in an unseen script is detected by its code length
    exceeding its raw size of 8 bits per byte.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def is_identified(texts: pa.Array) -> np.ndarray:
        languages, scores, bits_per_byte = broadcast_model.value.predict(texts)
        return (
            (languages != UNDETERMINED)
            & (scores >= min_score)
            & (bits_per_byte <= max_bits_per_byte)
        )

    return filter_texts(docs, is_identified, _SCORING_BYTES)


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in chunks of bounded size, along with the text offsets within each chunk.

    Each text is left-padded with 0xFF bytes, which never occur in UTF-8.
    """
    data, offsets = as_buffer(texts)
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    for start in range(0, len(data), _SCORING_BYTES):
        ngrams = np.zeros(min(_SCORING_BYTES, len(data) - start), np.int64)
        for shift in range(order + 1):
            ngrams <<= 8
            ngrams |= padded[start + shift : start + shift + len(ngrams)]
        for prefix_length in range(1, order + 1):
            positions = offsets[:-1] + prefix_length - 1 - start
            ngrams[positions[(positions >= 0) & (positions < len(ngrams))]] |= (
                256 ** (order + 1) - 256**prefix_length
            )
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _last_bytes(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & (256**n - 1)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries
