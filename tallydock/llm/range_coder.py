"""An adaptive context-mixing range coder for one block of token ids.

Three predictions are mixed for every id. Order 0 is the frequency of all ids so far. Orders 1 and 2 each predict the id
that recently followed the previous one or two ids, with a confidence. The mixture weights are learned for each
combination of confidences. The model is reset for every block and uses only integer arithmetic, so a block can be
decoded independently and on any machine.

A block is split into lanes that each have their own coder but share the model and advance in lockstep, so each step is
a few vectorised operations. The block layout is little-endian:

    uint32  number of ids, CRC-32 of the ids as uint32, size of the alphabet in bytes
    bytes   the alphabet: the sorted distinct ids, delta-encoded as uint32 and deflated
    uint16  number of code words in each lane
    uint32  the code words, in lane order
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

from tallydock.llm.slabs import lengths_to_offsets

MAX_BLOCK_IDS = 1 << 21

_HEADER = struct.Struct("<III")
_IDS_PER_LANE = 512
_WORD = np.uint64(1 << 32)
_WORD_BITS = np.uint64(32)

_WEIGHT_BITS = 8
_PAIR_BITS = 16
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_REWARD = 4
_N_STATES = 1 << 2 * _CONFIDENCE_BITS
_STEPS_PER_REFRESH = 64


def encode_block(ids: np.ndarray) -> bytes:
    """Encode 1 to `MAX_BLOCK_IDS` unsigned 32-bit ids as one block."""
    ids = np.ascontiguousarray(ids, "<u4")
    if not 0 < len(ids) <= MAX_BLOCK_IDS:
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_IDS} ids")
    encoded = pa.array(ids).dictionary_encode()
    alphabet, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    n_lanes, n_steps = _lane_shape(len(ids))
    grid = np.resize(encoded.indices.to_numpy(), (n_lanes, n_steps)).T.copy()

    model = _MixtureModel(len(alphabet), n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    words = np.empty((n_steps + 1, n_lanes), np.uint32)
    emitted, carries = np.ones((2, n_steps + 1, n_lanes), bool)
    for step, codes in enumerate(grid):
        start, size = model.advance(rank.take(codes))
        unit = width >> model.total_bits
        start *= unit
        low += start
        width = unit * size
        carries[step], emitted[step], words[step] = (
            low < start,
            width < _WORD,
            low >> _WORD_BITS,
        )
        shift = emitted[step] * _WORD_BITS
        low <<= shift
        width <<= shift
    # Flush the coder. Every interval is at least one word wide, so one more word, rounded up, lies within it.
    final_code = low + (_WORD - np.uint64(1))
    carries[-1], words[-1] = final_code < low, final_code >> _WORD_BITS
    carry = carries[-1]
    for step in reversed(range(n_steps)):
        words[step] += carry
        carry = carries[step] | (carry & ~(emitted[step] & (words[step] != 0)))

    packed_alphabet = zlib.compress(
        np.diff(alphabet, prepend=0).astype("<u4").tobytes()
    )
    header = _HEADER.pack(len(ids), zlib.crc32(ids), len(packed_alphabet))
    n_words = emitted.sum(axis=0).astype("<u2")
    code = words.T[emitted.T].astype("<u4")
    return b"".join([header, packed_alphabet, n_words.tobytes(), code.tobytes()])


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into its ids. Raises `ValueError` on a checksum mismatch."""
    n_ids, checksum, alphabet_bytes = _HEADER.unpack_from(block)
    counts_offset = _HEADER.size + alphabet_bytes
    alphabet = (
        np.frombuffer(zlib.decompress(block[_HEADER.size : counts_offset]), "<u4")
        .cumsum()
        .astype("<u4")
    )
    n_lanes, n_steps = _lane_shape(n_ids)
    lane_offsets = lengths_to_offsets(
        np.frombuffer(block, "<u2", n_lanes, counts_offset)
    )
    # The decoder reads ahead, so pad every lane with two zero words.
    words = np.insert(
        np.frombuffer(block[counts_offset + 2 * n_lanes :], "<u4"),
        lane_offsets[1:].repeat(2),
        0,
    ).astype(np.uint64)
    cursor = lane_offsets[:-1] + 2 * np.arange(1, n_lanes + 1)

    model = _MixtureModel(len(alphabet), n_lanes)
    code = words[cursor - 2] << _WORD_BITS | words[cursor - 1]
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    grid = np.empty((n_steps, n_lanes), "<u4")
    for step in range(n_steps):
        unit = width >> model.total_bits
        symbols = model.locate((code // unit).view(np.int64))
        start, size = model.advance(symbols)
        grid[step] = alphabet.take(symbols)
        code -= unit * start
        width = unit * size
        refill_lanes = np.flatnonzero(width < _WORD)
        read_offsets = cursor[refill_lanes]
        code[refill_lanes] = code[refill_lanes] << _WORD_BITS | words.take(
            read_offsets, mode="clip"
        )
        width[refill_lanes] <<= _WORD_BITS
        cursor[refill_lanes] = read_offsets + 1
    ids = grid.T.ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise ValueError("the ids of a block do not match its checksum")
    return ids


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // _IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)


class _MixtureModel:
    """Each lane's next-symbol distribution: scaled order-0 frequencies plus a point mass on each of two predictions.

    Two-row arrays hold order 1 and order 2. Interval sizes sum to at most 2**32, so the tables use 32-bit integers.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._frequency_bits = max(16, n_symbols.bit_length() + 2)
        self.total_bits = np.uint64(self._frequency_bits + _WEIGHT_BITS)
        self._counts = np.zeros(n_symbols, np.int64)
        # Counts per confidence pair: neither prediction correct, only the first, only the second, or both.
        self._outcomes = np.tile([4, 1, 1, 0], _N_STATES)
        # Context table: a prediction and its confidence for every hashed symbol pair, then for every single symbol.
        self._memory = np.zeros((1 << _PAIR_BITS) + n_symbols, np.int32)
        self._slots = np.zeros((2, n_lanes), np.int64)
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_steps = 0
        self._refresh()
        self._predict()

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain the targets, subtracting point masses for an order-0 lookup."""
        predictions, masses = self._guesses, self._masses
        offsets = targets - self._scale * self._starts.take(predictions)
        swapped = predictions[1] < predictions[0]
        offsets[0] -= masses[1] * swapped
        offsets[1] -= masses[0] * ~swapped
        mass_below = np.minimum(np.maximum(offsets, 0), masses)
        return self._symbol_at.take(
            (targets - mass_below[0] - mass_below[1]) // self._scale, mode="clip"
        ).astype(np.int64)

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, then update the model and predict the next symbols."""
        symbols_int32 = symbols.astype(np.int32)
        hits = symbols_int32 == self._guesses
        mass_below = self._masses * (self._guesses < symbols_int32)
        hit_mass = self._masses * hits
        start = self._scale * self._starts.take(symbols) + mass_below[0] + mass_below[1]
        size = self._scale * self._sizes.take(symbols) + hit_mass[0] + hit_mass[1]
        self._learn(symbols_int32, hits)
        self._predict()
        return start.astype(np.uint64), size.astype(np.uint64)

    def _predict(self) -> None:
        self._entries = self._memory.take(self._slots)
        self._guesses, self._confidences = (
            self._entries >> _CONFIDENCE_BITS,
            self._entries & _MAX_CONFIDENCE,
        )
        self._states = (
            self._confidences[0] << _CONFIDENCE_BITS | self._confidences[1]
        ).astype(np.intp)
        self._scale, self._masses = self._scales.take(
            self._states
        ), self._mass_table.take(self._states, axis=1)

    def _learn(self, symbols: np.ndarray, hits: np.ndarray) -> None:
        """Raise confidence on a hit and lower it on a miss. A miss at zero confidence replaces the predicted symbol."""
        entries = np.minimum(
            self._entries + (hits.view(np.int8) * (_REWARD + 1) - 1),
            self._entries | _MAX_CONFIDENCE,
        )
        replaced = (self._confidences == 0) & ~hits
        self._memory[self._slots.ravel()] = (
            entries + replaced * ((symbols << _CONFIDENCE_BITS) - entries)
        ).ravel()
        self._slots[1] = (self._slots[0] * 40_503 + symbols) & ((1 << _PAIR_BITS) - 1)
        self._slots[0] = symbols + (1 << _PAIR_BITS)

        self._recent.append(
            (symbols, self._states << 2 | (hits[1].view(np.int8) * 2 + hits[0]))
        )
        self._n_steps += 1
        if len(self._recent) >= min(self._n_steps / 2, _STEPS_PER_REFRESH):
            for totals, observations in zip(
                (self._counts, self._outcomes), zip(*self._recent)
            ):
                totals += np.bincount(
                    np.concatenate(observations), minlength=len(totals)
                )
            self._recent.clear()
            self._refresh()

    def _refresh(self) -> None:
        n_symbols = len(self._counts)
        counts = 4 * self._counts + 1
        self._sizes = (
            1 + counts * ((1 << self._frequency_bits) - n_symbols) // counts.sum()
        ).astype(np.uint32)
        self._starts = lengths_to_offsets(self._sizes[:-1]).astype(np.uint32)
        self._symbol_at = np.arange(n_symbols, dtype=np.int32).repeat(self._sizes)
        neither, first, second, both = self._outcomes.reshape(-1, 4).T
        hit_scores = np.stack([2 * first + both, 2 * second + both])
        weights = (
            hit_scores
            * ((1 << _WEIGHT_BITS) - 1)
            // (2 * (neither + first + second + both))
        ).astype(np.uint32)
        self._scales, self._mass_table = (1 << _WEIGHT_BITS) - weights[0] - weights[
            1
        ], weights << self._frequency_bits
