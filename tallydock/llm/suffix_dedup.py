"""Find and remove repeated passages with a sparse suffix array over words.

A passage is repeated if it is covered by windows of `min_words` words that also occur elsewhere. Each window has an
anchor: its minimiser, the n-gram with the smallest hash. Equal windows have it at the same offset, and adjacent windows
usually share it, so about one suffix in twenty is sampled, and only those whose anchor n-gram recurs are shuffled.

Sorting these suffixes and comparing adjacent ones extends matches to the right. Sorting the reversed words before each
anchor extends them to the left. Two windows are equal if they fall in the same run in both sort orders, so a match is
found even when other suffixes sort between the two.

An n-gram that anchors more than `max_group` suffixes is a hot key that would skew one task. Its windows are instead
hashed individually and partitioned by digest, with each task deduplicating its digests first. The result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, sort_array, struct

from tallydock.llm.slabs import (
    Batches,
    Columns,
    as_bytes,
    select_id_and_text,
    map_batches,
    map_text_batches,
    lengths_to_offsets,
    iter_batch_sections,
    iter_text_batches,
    rebatch_by_key,
)
from tallydock.llm.words import TokenizedTexts, ngram_hashes, split_words, word_extents
from tallydock.operators.joins import join_group_totals
from tallydock.sinks.scratch import materialize

# A run of windows starting at consecutive words. `later` is true if they also have an earlier occurrence.
_RUN_DDL = "doc_id long, first int, n_windows int, later boolean"
# `lead` holds the words before an anchor and `suffix` those from the anchor to the end of its last window. Digest rows
# set only `suffix`. Runs already known to be repeated set neither.
_SUFFIX_DDL = f"{_RUN_DDL}, key long, suffix binary, lead binary"

_MAX_CACHED_DIGESTS = 200_000


@dataclass(frozen=True)
class _SamplingConfig:
    min_words: int
    anchor_words: int

    @property
    def n_offsets(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.min_words - self.anchor_words + 1


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    anchor_words: int = 10,
    max_group: int = 1024,
) -> DataFrame:
    """Deduplicate passages, returning `doc_id`, `n_repeated_words`, `n_removed_words`, `repeated_spans`,
    `removed_spans` and the remaining `text` per row. Spans are zero-based, half-open character ranges of the original.

    Words are split on ASCII whitespace and compared exactly. Every occurrence of a passage counts as repeated, even
    within one document, and all but the first, by id and position, are removed. Null, empty or too-short texts and rows
    with a null id are returned unchanged. Rows sharing an id are treated as one document: they are not duplicates of
    each other, and all get that id's spans. Texts are not truncated, other columns are ignored, and empty input returns
    no rows. `anchor_words` and `max_group` affect only performance.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    sampling = _SamplingConfig(min_words, anchor_words)
    texts = select_id_and_text(docs)
    anchors = materialize(
        map_batches(
            texts.filter(col("doc_id").isNotNull()),
            lambda batches: _find_anchors(batches, sampling, max_group),
            "gram long, doc_id long, position int, first int, n_windows int, n_anchors int",
        )
    )
    repeated_ngrams = (
        anchors.groupBy("gram")
        .agg(F.sum("n_anchors").alias("count"))
        .filter(col("count") > 1)
    )
    is_hot_key = (col("count") > max_group).alias("crowded")
    anchor = struct("first", "n_windows", "position", "gram", "crowded")
    doc_anchors = (
        join_group_totals(anchors, repeated_ngrams.select("gram", is_hot_key), "gram")
        .groupBy("doc_id")
        .agg(sort_array(collect_set(anchor)).alias("anchors"))
    )
    # Both joins on the texts are outer joins, so Spark shuffles the texts once and reuses the exchange.
    suffixes = map_batches(
        texts.join(doc_anchors, "doc_id", "left"),
        lambda batches: _extract_suffixes(batches, sampling),
        _SUFFIX_DDL,
    )
    suffix_array = suffixes.repartition("key").sortWithinPartitions(
        "key", "suffix", "doc_id", "first"
    )
    runs = map_batches(
        suffix_array, lambda batches: _find_repeated_runs(batches, sampling), _RUN_DDL
    )
    doc_runs = runs.groupBy("doc_id").agg(
        collect_list(struct("first", "n_windows", "later")).alias("runs")
    )
    spans_ddl = "array<struct<start: int, end: int>>"
    return map_text_batches(
        texts.join(doc_runs, "doc_id", "left"),
        lambda batch: _remove_batch_repeats(batch, min_words),
        f"doc_id long, n_repeated_words int, n_removed_words int, repeated_spans {spans_ddl}, removed_spans {spans_ddl}, "
        "text string",
    )


def _find_anchors(
    batches: Batches, sampling: _SamplingConfig, max_group: int
) -> Iterator[Columns]:
    for batch in iter_text_batches(batches):
        section_offset = 0
        for section in iter_batch_sections(batch["text"], sampling.min_words - 1):
            ngrams, rows, positions, first_windows, n_windows = _minimisers(
                split_words(section), sampling
            )
            bounds = _collapse_anchor_runs(ngrams, rows, max_group)
            starts = bounds[:-1]
            window_offsets = lengths_to_offsets(n_windows)
            locations = (
                positions[starts] + section_offset,
                first_windows[starts] + section_offset,
                np.diff(window_offsets[bounds]),
            )
            yield [
                ngrams[starts],
                batch["doc_id"].take(rows[starts]),
                *locations,
                np.diff(bounds),
            ]
            section_offset += window_offsets[-1]


def _collapse_anchor_runs(
    ngrams: np.ndarray, rows: np.ndarray, max_group: int
) -> np.ndarray:
    """Return anchor boundaries, collapsing runs of one n-gram (as in "ha ha ha") that are longer than `max_group`."""
    is_run_start = np.ones(len(ngrams), bool)
    is_run_start[1:] = (ngrams[1:] != ngrams[:-1]) | (rows[1:] != rows[:-1])
    run_ids = is_run_start.cumsum()
    return np.append(
        np.flatnonzero(is_run_start | (np.bincount(run_ids)[run_ids] <= max_group)),
        len(ngrams),
    )


def _minimisers(
    words: TokenizedTexts, sampling: _SamplingConfig
) -> tuple[np.ndarray, ...]:
    """Return each anchor's n-gram hash, text index, position, first window and window count. Ties pick the leftmost."""
    ngrams = ngram_hashes(words.hashes(), sampling.anchor_words).view(np.int64)
    rows = words.rows()
    rolling_min = ngrams & -(1 << 32) | np.arange(len(ngrams))
    width = 1
    while step := min(width, sampling.n_offsets - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    windows = np.flatnonzero(rows[: len(rolling_min)] == rows[sampling.min_words - 1 :])
    min_positions = rolling_min[windows] & 0xFFFFFFFF
    run_starts = np.flatnonzero(np.diff(min_positions, prepend=-1))
    positions = min_positions[run_starts]
    first_windows = windows[run_starts]
    n_windows = np.diff(run_starts, append=len(min_positions))
    text_starts = words.bounds[rows[positions]]
    return (
        ngrams[positions],
        rows[positions],
        positions - text_starts,
        first_windows - text_starts,
        n_windows,
    )


def _extract_suffixes(batches: Batches, sampling: _SamplingConfig) -> Iterator[Columns]:
    hasher = _WindowHasher()
    for text_batch in iter_text_batches(
        batch.filter(batch["anchors"].is_valid()) for batch in batches
    ):
        rows = []
        for doc_id, text, anchors in zip(
            text_batch["doc_id"].to_pylist(),
            as_bytes(text_batch["text"]),
            text_batch["anchors"],
        ):
            normalized = b" ".join([*text.split(), b""])
            starts = [
                0,
                *(
                    np.flatnonzero(np.frombuffer(normalized, np.uint8) == 0x20) + 1
                ).tolist(),
            ]
            fields = (
                field.to_numpy(zero_copy_only=False).tolist()
                for field in anchors.values.flatten()
            )
            for first, n_windows, position, ngram, is_hot_key in zip(*fields):
                if (end := first + n_windows - 1 + sampling.min_words) >= len(starts):
                    continue  # The anchor belongs to a longer text with the same id.
                if is_hot_key:
                    for window in range(first, first + n_windows):
                        hasher.add(
                            doc_id,
                            window,
                            normalized[
                                starts[window] : starts[window + sampling.min_words]
                            ],
                        )
                else:
                    left_context = normalized[starts[first] : starts[position]]
                    suffix = normalized[starts[position] : starts[end]]
                    rows.append(
                        (doc_id, first, n_windows, None, ngram, suffix, left_context)
                    )
        yield [list(column) for column in zip(*rows, *hasher.take_rows())]


class _WindowHasher:
    """Hashes windows, marking them as repeats map-side if this task already emitted an earlier occurrence."""

    def __init__(self):
        self._sent: dict[bytes, list] = {}
        self._digests: list[tuple] = []
        self._runs: dict[bool, list[list[int]]] = {False: [], True: []}

    def add(self, doc_id: int, position: int, window: bytes) -> None:
        digest = xxhash.xxh3_128_digest(window)
        location = (doc_id, position)
        cached = self._sent.get(digest)
        if cached and cached[0] < location:
            self._settle(*location, later=True)
            if not cached[1]:
                self._settle(*cached[0], later=False)
                cached[1] = True
            return
        if len(self._sent) >= _MAX_CACHED_DIGESTS:
            self._sent.clear()
        self._sent[digest] = [location, False]
        self._digests.append(
            (*location, 1, None, int.from_bytes(digest[:8], signed=True), digest, None)
        )

    def take_rows(self) -> list[tuple]:
        run_rows = [
            (*run, later, hash(tuple(run)), None, None)
            for later, runs in self._runs.items()
            for run in runs
        ]
        rows, self._digests, self._runs = (
            self._digests + run_rows,
            [],
            {False: [], True: []},
        )
        return rows

    def _settle(self, doc_id: int, position: int, *, later: bool) -> None:
        runs = self._runs[later]
        if runs and runs[-1][0] == doc_id and runs[-1][1] + runs[-1][2] == position:
            runs[-1][2] += 1
        else:
            runs.append([doc_id, position, 1])


def _find_repeated_runs(
    batches: Batches, sampling: _SamplingConfig
) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "key"):
        has_suffix = batch["suffix"].is_valid()
        has_left_context = batch["lead"].is_valid()
        yield batch.filter(pc.invert(has_suffix)).columns[:4]
        if (digests := batch.filter(pc.and_not(has_suffix, has_left_context))).num_rows:
            yield _compare_digests(digests)
        if (suffixes := batch.filter(has_left_context)).num_rows:
            yield from _extend_matches(suffixes, sampling)


def _compare_digests(digests: pa.RecordBatch) -> Columns:
    doc_ids = digests["doc_id"].to_numpy()
    positions = digests["first"].to_numpy()
    repeated, later = _flag_repeated_windows(
        digests["suffix"].dictionary_encode().indices.to_numpy(), doc_ids, positions
    )
    return [
        doc_ids[repeated],
        positions[repeated],
        np.ones(repeated.sum(), np.int32),
        later[repeated],
    ]


def _extend_matches(
    suffixes: pa.RecordBatch, sampling: _SamplingConfig
) -> Iterator[Columns]:
    """Extend matches between sorted suffixes in both directions and yield the runs of repeated windows."""
    doc_ids, first_windows, n_windows = (
        suffixes[name].to_numpy() for name in ("doc_id", "first", "n_windows")
    )
    left_contexts = split_words(suffixes["lead"])
    n_context_words = np.diff(left_contexts.bounds)
    n = suffixes.num_rows
    right_lcp = _common_prefix_lengths(
        _word_matrix(split_words(suffixes["suffix"]), sampling.min_words)
    )
    reversed_contexts = _word_matrix(left_contexts, sampling.n_offsets, backwards=True)
    left_order = np.lexsort(reversed_contexts.T[::-1])
    left_lcp = _common_prefix_lengths(reversed_contexts[left_order])
    left_rank = np.argsort(left_order)

    repeated, later = np.zeros((2, n, sampling.n_offsets), bool)
    for n_left in range(sampling.n_offsets):
        rows = np.flatnonzero(
            (n_context_words >= n_left) & (n_context_words - n_left < n_windows)
        )
        windows = n_context_words[rows] - n_left
        right_runs = np.cumsum(right_lcp < sampling.min_words - n_left)[rows]
        left_runs = np.cumsum(left_lcp < n_left)[left_rank[rows]]
        flags = _flag_repeated_windows(
            right_runs * (n + 1) + left_runs,
            doc_ids[rows],
            first_windows[rows] + windows,
        )
        repeated[rows, windows], later[rows, windows] = flags
    for is_later, mask in ((False, repeated & ~later), (True, later)):
        rows, edges = np.nonzero(np.diff(mask, axis=1, prepend=False, append=False))
        rows = rows[::2]
        starts = edges[::2]
        ends = edges[1::2]
        yield [
            doc_ids[rows],
            first_windows[rows] + starts,
            ends - starts,
            np.full(len(rows), is_later),
        ]


def _word_matrix(
    words: TokenizedTexts, width: int, *, backwards: bool = False
) -> np.ndarray:
    """Build a matrix with one row of word codes per text, padded with -1."""
    rows = words.rows()
    positions = np.arange(len(words.codes))
    matrix = np.full((len(words.bounds) - 1, width), -1, np.int32)
    matrix[
        rows,
        (
            words.bounds[rows + 1] - 1 - positions
            if backwards
            else positions - words.bounds[rows]
        ),
    ] = words.codes
    return matrix


def _common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix (LCP) with the previous row."""
    return np.append(
        0, np.logical_and.accumulate(matrix[1:] == matrix[:-1], axis=1).sum(axis=1)
    )


def _flag_repeated_windows(
    group_ids: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each window's group also occurs at another location, and at an earlier one."""
    order = np.lexsort((positions, doc_ids, group_ids))
    earliest = order[np.searchsorted(group_ids[order], group_ids)]
    latest = order[np.searchsorted(group_ids[order], group_ids, "right") - 1]
    repeated = (doc_ids[latest] != doc_ids[earliest]) | (
        positions[latest] != positions[earliest]
    )
    return repeated, (doc_ids != doc_ids[earliest]) | (positions != positions[earliest])


def _remove_batch_repeats(batch: pa.RecordBatch, min_words: int) -> Columns:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    rows = [
        (
            _remove_text_repeats(text, runs.values, min_words)
            if text and runs.is_valid
            else (0, 0, [], [], text)
        )
        for text, runs in zip(texts, batch["runs"])
    ]
    *columns, deduped_texts = map(list, zip(*rows))
    return [
        batch["doc_id"],
        *columns,
        pa.array(deduped_texts, pa.binary()).view(pa.string()),
    ]


def _remove_text_repeats(text: bytes, runs: pa.StructArray, min_words: int) -> tuple:
    """Return the counts and spans of a text's repeated and removed words, followed by the deduplicated text."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_extents(data, np.array([0, len(data)]))
    utf8_continuations = np.flatnonzero(data & 0xC0 == 0x80)
    first_windows, n_windows, later = (
        field.to_numpy(zero_copy_only=False) for field in runs.flatten()
    )
    extents = np.minimum(
        [first_windows, first_windows + n_windows - 1 + min_words], len(starts)
    )
    n_words, spans = [], []
    for run_starts, run_ends in (extents, extents[:, later]):
        coverage_deltas = np.bincount(
            run_starts, minlength=len(starts) + 1
        ) - np.bincount(run_ends, minlength=len(starts) + 1)
        covered = coverage_deltas.cumsum() > 0
        edges = np.flatnonzero(np.diff(covered, prepend=False))
        byte_spans = np.stack([starts[edges[::2]], ends[edges[1::2] - 1]], axis=1)
        n_words.append(int(covered.sum()))
        spans.append(
            list(
                map(
                    tuple,
                    (
                        byte_spans - np.searchsorted(utf8_continuations, byte_spans)
                    ).tolist(),
                )
            )
        )
    retained_spans = np.concatenate([[0], byte_spans.ravel(), [len(text)]]).reshape(
        -1, 2
    )
    return *n_words, *spans, b"".join(text[start:end] for start, end in retained_spans)
