"""Detect exact and approximate benchmark matches in a corpus using a q-gram filter and banded alignment.

By the q-gram lemma, if a substring of `m` characters matches with at most `k` edits, then at least
`m + 1 - q * (k + 1)` of its q-grams are preserved, on at most `k + 1` adjacent diagonals. Shared q-grams are therefore
counted in overlapping diagonal bands, and a band is aligned only if it meets this bound for both full-length and
half-length q-grams. The filter has no false negatives.

Texts are lowercased, and each run of whitespace, punctuation and symbols is collapsed to one space. The benchmark is
indexed in blocks of bounded size, which are broadcast one at a time. Each block requires one scan of the corpus, and
corpus text is never shuffled.
"""

from __future__ import annotations

import logging
import math
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from tallydock.llm.selection import exclude_doc_ids
from tallydock.llm.slabs import (
    Columns,
    as_bytes,
    select_id_and_text,
    map_text_batches,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_sections,
)
from tallydock.llm.words import ngram_hashes
from tallydock.sinks.scratch import materialize

log = logging.getLogger(__name__)

_SPACE = ord(" ")
_HITS_AT_ONCE = 1 << 20
_BANDS_PER_BATCH = 1 << 8
_MAX_BUCKET_BITS = 23

# Half-open code point ranges of scripts that do not separate words with spaces.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x0F00),  # Thai, Lao
        (0x1000, 0x10A0),  # Myanmar
        (0x1780, 0x1800),  # Khmer
        (0x3000, 0x3130),  # Kana, Bopomofo
        (0x31A0, 0xA4D0),  # Han, Yi
        (0xF900, 0xFB00),  # Han variants
        (0xFF66, 0xFFA0),  # Half-width kana
        (0x20000, 0x40000),  # Rare Han
    ]
)


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and performance settings for benchmark decontamination.

    An excerpt is any substring of an item with a length between half of `passage_chars` and `passage_chars`; a shorter
    item is its own only excerpt. An excerpt matches if its edit distance to a substring of the document is at most
    `max_edit_percent` of its length. If a longer substring or a whole item meets that threshold, so does one of its
    excerpts. Passage `n` contains the excerpts that start within `passage_chars` characters from offset
    `n * passage_chars`, so passages overlap.

    Fuzzy matching would give false positives for items shorter than `min_chars`, so these must match exactly, in full
    and on word boundaries. In scripts without spaces, such as Chinese and Japanese, each character counts as a word.
    Short items with fewer than `min_words` words, such as "yes", are not evidence of contamination: they are counted in
    a warning and listed by `skipped_items`. With `min_words=1`, every item containing a letter or digit is included.

    `q` (reduced for passages that require it) and `block_passages` affect only performance.
    """

    max_edit_percent: int = 10
    passage_chars: int = 160
    min_chars: int = 30
    q: int = 8
    block_passages: int = 25_000
    min_words: int = 2

    def __post_init__(self):
        if (
            not 0 <= self.max_edit_percent <= 50
            or min(self.passage_chars, self.min_chars, self.min_words, self.q) < 1
        ):
            raise ValueError(
                "max_edit_percent must be 0 to 50, and the lengths positive"
            )

    def budget(self, n_chars: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for any excerpt of up to `n_chars` characters."""
        return np.minimum(n_chars, self.passage_chars) * self.max_edit_percent // 100

    def quote_lengths(self, n_chars: int) -> np.ndarray:
        """Return the valid excerpt lengths for an item or passage, in ascending order."""
        return np.arange(
            min(n_chars, (self.passage_chars + 1) // 2),
            min(n_chars, self.passage_chars) + 1,
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `item_id`, `passage` (index within the item) and the minimum `edits` for each matching passage.

    `benchmark` must have `item_id` and `text` columns. Null and empty texts never match, on either side. Rows with the
    same id share a result, and null is treated as a regular id. Texts are searched in full, other columns are ignored,
    and the result is empty if either input is empty.
    """
    entries = materialize(_split_into_passages(benchmark, config).distinct())
    n_entries, n_passages = entries.agg(count("*"), count("passage")).first()
    if n_skipped := n_entries - n_passages:
        log.warning(
            "%d benchmark items are too trivial to count as a leak; skipped_items lists them",
            n_skipped,
        )
    passages = entries.filter(col("passage").isNotNull())
    n_blocks = max(math.ceil(n_passages / config.block_passages), 1)
    block_col = pmod(xxhash64(*passages.columns), lit(n_blocks))
    block_matches = [
        _scan(docs, passages.filter(block_col == i).toArrow(), config)
        for i in range(n_blocks)
    ]
    return (
        reduce(DataFrame.union, block_matches)
        .groupBy("doc_id", "item_id", "passage")
        .agg(F.min("edits").alias("edits"))
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, sorted matching `item_ids` and `min_edits` (null if no match) for each row."""
    matches_by_doc = find_overlaps(docs, benchmark, config).groupBy(
        col("doc_id").alias("found_in")
    )
    summary = matches_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("min_edits"),
    )
    doc_ids = select_id_and_text(docs).select("doc_id")
    return doc_ids.join(
        summary, col("doc_id").eqNullSafe(col("found_in")), "left"
    ).select(
        "doc_id",
        col("min_edits").isNotNull().alias("contaminated"),
        coalesce("item_ids", F.array()).alias("item_ids"),
        "min_edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs` that have no match in `find_overlaps`, preserving all columns."""
    return exclude_doc_ids(
        docs, find_overlaps(docs, benchmark, config).select("doc_id").distinct()
    )


def skipped_items(
    benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `item_id` and `text` for items excluded from matching: null, empty, or short and under `min_words`."""

    def select_trivial_items(batch: pa.RecordBatch) -> Columns:
        return batch.filter(
            pa.array([_is_trivial(item, config) for item in _normalize_items(batch)])
        ).columns

    return map_text_batches(
        _select_items(benchmark), select_trivial_items, "item_id long, text string"
    )


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points and the offsets of each text. Every word is followed by one space."""
    strings = [text.decode(errors="replace") + " " for text in as_bytes(texts)]
    points = _build_normalization_table().take(
        np.frombuffer("".join(strings).encode("utf-32-le"), "<i4")
    )
    in_word = points != _SPACE
    keep_indices = np.flatnonzero(in_word | np.append(False, in_word[:-1]))
    return points[keep_indices], np.searchsorted(
        keep_indices, lengths_to_offsets([len(string) for string in strings])
    )


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that maps letters, marks and digits to lowercase and other characters to a space.

    Code points beyond the first two Unicode planes have no case and are left unchanged.
    """
    table = np.arange(0x110000, dtype="<i4")
    characters = map(chr, range(0x20000))
    table[:0x20000] = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else _SPACE
        for c in characters
    ]
    return table


def _is_word_boundary(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Return whether there is a word boundary between each pair of adjacent code points."""
    pairs = np.stack([before, after])
    return (
        (pairs == _SPACE)
        | (np.searchsorted(_UNSPACED_SCRIPT_RANGES, pairs, "right") % 2 == 1)
    ).any(axis=0)


def _is_trivial(item: np.ndarray, config: MatchConfig) -> bool:
    if len(item) >= config.min_chars:
        return False
    word_ends = (item != _SPACE) & _is_word_boundary(item, np.append(item, _SPACE)[1:])
    return int(word_ends.sum()) < config.min_words


def _select_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(col("item_id").cast("long"), col("text").cast("string"))


def _normalize_items(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the normalized code points of each text, without the trailing space."""
    points, offsets = normalize_texts(batch["text"])
    return [item[:-1] for item in np.split(points, offsets[1:-1])]


def _split_into_passages(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Split benchmark items into passages. A trivial item produces a single row with a null `passage`."""

    def split_batch(batch: pa.RecordBatch) -> Columns:
        rows = []
        for item_id, item in zip(batch["item_id"].to_pylist(), _normalize_items(batch)):
            if len(item) < config.min_chars:
                rows.append(
                    (item_id, None if _is_trivial(item, config) else 0, item, True)
                )
            else:
                starts = range(
                    0,
                    len(item) - config.quote_lengths(len(item))[0] + 1,
                    config.passage_chars,
                )
                passages = [
                    item[start : start + 2 * config.passage_chars - 1]
                    for start in starts
                ]
                rows += [
                    (item_id, i, passage, False) for i, passage in enumerate(passages)
                ]
        return [list(column) for column in zip(*rows)]

    return map_text_batches(
        _select_items(benchmark),
        split_batch,
        "item_id long, passage int, points array<int>, exact boolean",
    )


def _scan(docs: DataFrame, passages: pa.Table, config: MatchConfig) -> DataFrame:
    """Scan the corpus for matches against one block of passages.

    The result is materialized so the broadcast indexes can be destroyed before the next block.
    """
    exact_config = replace(
        config, max_edit_percent=0, passage_chars=2 * config.min_chars
    )
    indexes = _QGramIndex.by_gram_length(passages.filter(~pc.field("exact")), config)
    indexes += _ExactIndex.by_gram_length(
        passages.filter(pc.field("exact")), exact_config
    )
    overlap_chars = max(2 * config.passage_chars, config.min_chars) + 1
    broadcast_indexes = docs.sparkSession.sparkContext.broadcast(indexes)

    def search_batch(batch: pa.RecordBatch) -> Columns:
        matches = [np.zeros((4, 0), np.int64)]
        overlap = np.zeros(0, "<i4")
        for section in iter_batch_sections(batch["text"]):
            points, offsets = normalize_texts(section)
            # The overlap may start mid-word, so its first character is used only for the word boundary check.
            start = int(len(overlap) == overlap_chars)
            points = np.append(overlap, points)
            offsets = np.append(start, offsets[1:] + len(overlap))
            for index_id, index in enumerate(broadcast_indexes.value):
                matches.append(
                    np.insert(index.occurrences(points, offsets), 0, index_id, axis=0)
                )
            overlap = points[-overlap_chars:]
        index_ids, rows, passage_ids, edits = np.unique(
            np.concatenate(matches, axis=1), axis=1
        )
        passage_keys = [
            broadcast_indexes.value[i].names[passage_id]
            for i, passage_id in zip(index_ids, passage_ids)
        ]
        return [batch["doc_id"].take(rows), *map(list, zip(*passage_keys)), edits]

    try:
        return materialize(
            map_text_batches(
                select_id_and_text(docs),
                search_batch,
                "doc_id long, item_id long, passage int, edits int",
            )
        )
    finally:
        broadcast_indexes.destroy()


def _min_over_quote_lengths(
    lengths: np.ndarray, func: Callable[[np.ndarray], np.ndarray], config: MatchConfig
) -> np.ndarray:
    """Return the minimum of `func` over the valid excerpt lengths for each passage length."""
    unique_lengths, inverse = np.unique(lengths, return_inverse=True)
    return np.array(
        [func(config.quote_lengths(n_chars)).min() for n_chars in unique_lengths],
        np.int64,
    )[inverse]


def _min_shared_qgrams(lengths: np.ndarray, q: int, config: MatchConfig) -> np.ndarray:
    """Return, per passage, the minimum number of q-grams preserved in any match."""
    return _min_over_quote_lengths(
        lengths, lambda n_chars: n_chars + 1 - q * (config.budget(n_chars) + 1), config
    )


def _min_match_chars(
    lengths: np.ndarray, n_edits: int, config: MatchConfig
) -> np.ndarray:
    """Return, per passage, the length of a substring with at most `n_edits` edits that every match must contain."""
    return _min_over_quote_lengths(
        lengths,
        lambda n_chars: n_chars // (config.budget(n_chars) // (n_edits + 1) + 1),
        config,
    )


def _map_band_batches(func: Callable[..., np.ndarray], bands: np.ndarray) -> np.ndarray:
    """Apply `func` in batches, passing the rows of `bands` as arguments, and return one value per column."""
    results = np.zeros(bands.shape[1], np.int64)
    for start in range(0, len(results), _BANDS_PER_BATCH):
        results[start : start + _BANDS_PER_BATCH] = func(
            *bands[:, start : start + _BANDS_PER_BATCH]
        )
    return results


class _QGramIndex:
    """Inverted index from q-gram hashes to passage positions. Hash collisions can only increase a band's hit count."""

    def __init__(self, passages: pa.Table, q: int, config: MatchConfig):
        point_lists = passages["points"].combine_chunks()
        self.names = list(
            zip(passages["item_id"].to_pylist(), passages["passage"].to_pylist())
        )
        self._q = q
        self._matching = config
        self._points = point_lists.flatten().to_numpy()
        self._lengths = point_lists.value_lengths().to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        max_edits = int(config.budget(self._lengths).max())
        self._shortest = _min_over_quote_lengths(
            self._lengths, lambda n_chars: n_chars, config
        )
        self._min_hits = _min_shared_qgrams(self._lengths, q, config)
        self._half_q = (q + 1) // 2
        self._min_half_hits = _min_shared_qgrams(self._lengths, self._half_q, config)
        self._promised = [
            _min_match_chars(self._lengths, n_edits, config)
            for n_edits in range(max_edits + 1)
        ]
        # A band spans two strips of diagonals, so any `_strip + 1` consecutive diagonals fit within one band.
        self._strip = max(max_edits, 1)
        self._reach = int(self._lengths.max()) + 2 * self._strip

        self._bucket_bits = min(len(self._points).bit_length() + 4, _MAX_BUCKET_BITS)
        n_grams = self._lengths - q + 1
        positions = concat_ranges(self._starts, n_grams)
        passage_ids = np.arange(len(n_grams), dtype=np.int32).repeat(n_grams)
        buckets = self._buckets(self._points)[positions]
        order = np.argsort(buckets, kind="stable")
        self._owners, self._places = (
            passage_ids[order],
            (positions - self._starts[passage_ids]).astype(np.int32)[order],
        )
        self._bucket_starts = lengths_to_offsets(
            np.bincount(buckets, minlength=1 << self._bucket_bits)
        ).astype(np.int32)
        self._occupied = np.diff(self._bucket_starts) > 0

    @classmethod
    def by_gram_length(
        cls, passages: pa.Table, config: MatchConfig
    ) -> list[_QGramIndex]:
        """Build one index per q, using the largest q up to `config.q` that guarantees each passage a shared q-gram."""
        lengths = passages["points"].combine_chunks().value_lengths().to_numpy()
        qgram_lengths = np.minimum(_min_match_chars(lengths, 0, config), config.q)
        return [
            cls(passages.filter(qgram_lengths == q), int(q), config)
            for q in np.unique(qgram_lengths)
        ]

    def occurrences(self, points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return matches as a three-row array: text index, passage index and edit distance within the band."""
        passage_ids, diagonals = self._promising_bands(points)
        # Texts are concatenated, so a band may span several of them. Align it against each one separately.
        first_row, last_row = np.searchsorted(
            offsets[1:-1], [diagonals, diagonals + self._reach], "right"
        )
        rows = concat_ranges(first_row, last_row - first_row + 1)
        n_rows = last_row - first_row + 1
        bands = np.stack(
            [
                passage_ids.repeat(n_rows),
                diagonals.repeat(n_rows),
                offsets[rows],
                offsets[rows + 1],
            ]
        )
        candidates = np.flatnonzero(
            _map_band_batches(partial(self._has_half_grams, points), bands)
        )
        edits = _map_band_batches(
            partial(self._banded_distances, points), bands[:, candidates]
        )
        return np.stack([rows[candidates], bands[0, candidates], edits])[:, edits >= 0]

    def _buckets(self, points: np.ndarray) -> np.ndarray:
        return (
            ngram_hashes(points, self._q) >> np.uint64(64 - self._bucket_bits)
        ).view(np.int64)

    def _promising_bands(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage index and lowest diagonal of each band that meets the q-gram lemma's threshold."""
        candidates = []
        for hits in self._hits(points):
            strips, counts = np.unique(hits, return_counts=True)
            min_hits = self._min_hits[strips >> 32]
            band_counts = counts.copy()
            band_counts[:-1] += counts[1:] * (np.diff(strips) == 1)
            # A strip that meets the threshold alone also qualifies the band starting at the previous strip,
            # which may have no hits and so be missing from `strips`.
            candidates += [
                strips[band_counts >= min_hits],
                strips[counts >= min_hits] - 1,
            ]
        bands = np.unique(np.concatenate(candidates))
        return bands >> 32, (bands & 0xFFFFFFFF) * self._strip - self._reach

    def _hits(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a packed (passage, strip) key per shared q-gram, in batches that overlap by the span of a band."""
        buckets = self._buckets(points)
        positions = np.flatnonzero(self._occupied.take(buckets))
        bucket_starts = self._bucket_starts[buckets[positions]]
        n_hits = self._bucket_starts[buckets[positions] + 1] - bucket_starts
        split_indices = np.searchsorted(
            lengths_to_offsets(n_hits),
            np.arange(_HITS_AT_ONCE, n_hits.sum(), _HITS_AT_ONCE),
        )
        for start, end in pairwise([0, *np.unique(split_indices), len(positions)]):
            batch_slice = slice(start, end + self._reach)
            entries = concat_ranges(bucket_starts[batch_slice], n_hits[batch_slice])
            strips = (
                positions[batch_slice].repeat(n_hits[batch_slice])
                - self._places[entries]
                + self._reach
            ) // self._strip
            yield self._owners[entries].astype(np.int64) << 32 | strips

    def _differences(
        self,
        points: np.ndarray,
        passage_ids: np.ndarray,
        diagonals: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return a mismatch mask against `points[start:end]`, indexed by passage position, diagonal and band."""
        n_chars = self._lengths[passage_ids].max()
        width = 2 * self._strip
        text_positions = diagonals + np.arange(n_chars + width)[:, None]
        text = np.where(
            (text_positions >= starts) & (text_positions < ends),
            points.take(text_positions, mode="clip"),
            -1,
        )
        pattern = self._points.take(
            self._starts[passage_ids] + np.arange(n_chars)[:, None], mode="clip"
        )
        return np.stack(
            [text[shift : shift + n_chars] != pattern for shift in range(width)], axis=1
        )

    def _has_half_grams(
        self, points: np.ndarray, passage_ids: np.ndarray, *band_bounds: np.ndarray
    ) -> np.ndarray:
        """Check whether each band also meets the threshold for half-length q-grams, to filter out chance overlaps."""
        mismatches = self._differences(points, passage_ids, *band_bounds)
        n_grams = len(mismatches) - self._half_q + 1
        qgram_mismatches = reduce(
            np.logical_or,
            (mismatches[shift : shift + n_grams] for shift in range(self._half_q)),
        )
        return (
            n_grams - qgram_mismatches.all(axis=1).sum(axis=0)
            >= self._min_half_hits[passage_ids]
        )

    def _banded_distances(
        self,
        points: np.ndarray,
        passage_ids: np.ndarray,
        diagonals: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return each band's minimum edit distance for an excerpt in `points[start:end]`, or -1 if none matches.

        For each edit count in increasing order, `match_starts` holds, per passage position and diagonal, the start of
        the longest substring that ends there with at most that many edits. This evaluates all excerpts at once. A band
        is pruned as soon as it matches or lacks the substring that every match must contain.
        """
        lengths = self._lengths[passage_ids]
        width = 2 * self._strip
        positions = np.arange(lengths.max() + 1).astype(
            np.min_scalar_type(lengths.max())
        )[:, None]
        mismatches = self._differences(points, passage_ids, diagonals, starts, ends)
        distances, active_bands, starts_after_edit = (
            np.full(len(passage_ids), -1),
            np.arange(len(passage_ids)),
            positions[1:, None],
        )
        for n_edits, min_spans in enumerate(self._promised):
            match_starts = np.zeros(
                (len(positions), width, len(active_bands)), positions.dtype
            )
            np.multiply(starts_after_edit, mismatches, out=match_starts[1:])
            for previous, current in pairwise(match_starts):
                np.maximum(previous, current, out=current)
            earliest_start = match_starts.min(axis=1)
            spans = (positions - earliest_start) * (positions <= lengths[active_bands])
            max_span = (
                (spans * (earliest_start < self._matching.passage_chars))
                .max(axis=0)
                .astype(np.int64)
            )
            is_match = (max_span >= self._shortest[passage_ids[active_bands]]) & (
                n_edits <= self._matching.budget(max_span)
            )
            distances[active_bands[is_match]] = n_edits
            is_active = ~is_match & (
                spans.max(axis=0) >= min_spans[passage_ids[active_bands]]
            )
            if not is_active.any():
                break
            if not is_active.all():
                active_bands, match_starts, mismatches = (
                    array.compress(is_active, axis=-1)
                    for array in (active_bands, match_starts, mismatches)
                )
            # Allow one more edit: a substitution, deletion or insertion.
            starts_after_edit = match_starts[:-1].copy()
            np.minimum(
                starts_after_edit[:, :-1],
                match_starts[:-1, 1:],
                out=starts_after_edit[:, :-1],
            )
            np.minimum(
                starts_after_edit[:, 1:],
                match_starts[1:, :-1],
                out=starts_after_edit[:, 1:],
            )
        return distances


class _ExactIndex(_QGramIndex):
    """Index of short items that must match in full on word boundaries. With no edits, a strip is a single diagonal."""

    def occurrences(self, points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        passage_ids, starts = self._promising_bands(points)
        rows = np.searchsorted(offsets[1:-1], starts, "right")
        ends = starts + self._lengths[passage_ids]
        in_bounds = (starts >= offsets[rows]) & (ends < offsets[rows + 1])
        rows, passage_ids, starts, ends = np.stack([rows, passage_ids, starts, ends])[
            :, in_bounds
        ]
        is_match = (starts == 0) | _is_word_boundary(points[starts - 1], points[starts])
        is_match &= _is_word_boundary(points[ends - 1], points[ends])
        for position in range(self._lengths.max()):
            candidates = np.flatnonzero(is_match & (starts + position < ends))
            is_match[candidates] = (
                points[starts[candidates] + position]
                == self._points[self._starts[passage_ids[candidates]] + position]
            )
        return np.stack([rows, passage_ids, np.zeros_like(rows)])[:, is_match]
