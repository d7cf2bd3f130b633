"""Split batches of text into dictionary-encoded word arrays. A word is a run of bytes other than ASCII whitespace."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tallydock.llm.slabs import as_buffer, lengths_to_offsets

# 2**64 divided by the golden ratio: the standard odd multiplier for bit mixing (Fibonacci hashing).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

Splitter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: `codes` indexes into `distinct`, and text `i` is `codes[bounds[i]:bounds[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.spellings()), np.uint64)[
            self.codes
        ]

    def spellings(self) -> np.ndarray:
        """Return the distinct words as `bytes`."""
        return self.distinct.to_numpy(zero_copy_only=False)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array, splitter: Splitter | None = None) -> TokenizedTexts:
    """Split `texts` into words. `splitter` takes their bytes and flags extra split points between adjacent bytes."""
    data, offsets = as_buffer(texts)
    starts, ends = word_extents(data, offsets, splitter)
    packed = data.tobytes().translate(None, string.whitespace.encode())
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(packed),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.intp),
        np.searchsorted(starts, offsets),
    )


def word_extents(
    data: np.ndarray, offsets: np.ndarray, splitter: Splitter | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte positions of the words in `data`. Words never cross a boundary in `offsets`."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    if splitter:
        is_boundary[1:-1] |= splitter(data)
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & is_word_byte),
        np.flatnonzero(is_boundary[1:] & is_word_byte) + 1,
    )


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of `n` consecutive values. The high bits are the best mixed."""
    values = values.astype(np.uint64, copy=False)
    hashes = np.full(max(len(values) - n + 1, 0), n, np.uint64)
    for shift in range(n):
        hashes += values[shift : shift + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes


def byte_lookup_table(chars: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(chars.encode()))
