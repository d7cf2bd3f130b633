"""Load `tokenizers` library files and encode text, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain, compress
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallydock.llm.slabs import (
    SLAB_BYTES,
    as_bytes,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_sections,
)
from tallydock.llm.words import Splitter, TokenizedTexts, byte_lookup_table, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_TOKENIZER_BYTES = 64 << 20

# Use larger batches than usual, since they contain a higher share of duplicate words.
ENCODING_BYTES = 4 * SLAB_BYTES

# The split pattern of word-level vocabularies. Matches never contain whitespace, so words can be encoded independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOWER_CASE = {"type": "Lowercase"}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWER_CASE,
]

# Cache size limit: enough for about a million words and their ids.
_MAX_KNOWN_BYTES = 40 << 20
_NEW_WORDS_PER_BATCH = 20_000

# The concatenated token ids of several texts, and the offsets that delimit them.
Encoded = tuple[np.ndarray, np.ndarray]


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the JSON of a tokenizer file on the driver, by default `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    file = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer")
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def flatten_id_lists(id_lists: list[list[int]]) -> Encoded:
    return np.fromiter(chain.from_iterable(id_lists), np.int32), lengths_to_offsets(
        [len(ids) for ids in id_lists]
    )


class BatchEncoder:
    """Encodes batches with `encode_strings`, passing it only uncached words if the tokenizer ignores whitespace.

    "Word", "word" and "word," share a cache entry whenever the tokenizer would produce the same pre-token for the word.
    """

    def __init__(
        self,
        config: dict,
        encode_strings: Callable[[list[str]], Encoded],
        max_cache_bytes: int,
    ):
        self._max_known_bytes = max_cache_bytes
        self._by_words = _encodes_words_independently(config)
        self._ignores_case = _LOWER_CASE in _get_normalizers(config)
        self._cutter = _make_punctuation_splitter(
            token["content"] for token in config["added_tokens"]
        )
        self._encode_strings = encode_strings
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._n_uses = np.zeros(0, np.float32)

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode `texts`, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
        if not self._by_words:
            return self._encode_bytes(as_bytes(texts))
        ids, offsets = zip(
            *(
                self._encode_words(split_words(section, self._cutter))
                for section in iter_batch_sections(texts)
            )
        )
        return np.concatenate(ids), sum(offsets)

    def _encode_bytes(self, texts: Iterable[bytes]) -> Encoded:
        return self._encode_strings([text.decode(errors="replace") for text in texts])

    def _encode_words(self, words: TokenizedTexts) -> Encoded:
        words = _lowercase_plain_words(words) if self._ignores_case else words
        cache_indices = self._entries_of(words.distinct)
        id_lists = self._known_ids.take(cache_indices)
        offsets = id_lists.offsets.to_numpy()
        lengths = np.diff(offsets)[words.codes]
        return (
            id_lists.values.to_numpy()[concat_ranges(offsets[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _entries_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        if self._known_words.nbytes + self._known_ids.nbytes > self._max_known_bytes:
            self._forget_rare_words()
        word_indices = (
            pc.index_in(self._known_words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(word_indices >= 0)
        self._n_uses[cache_hits] += 1
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(word_indices) + np.arange(len(new_words))
        id_lists = [self._known_ids]
        for start in range(0, len(new_words), _NEW_WORDS_PER_BATCH):
            ids, offsets = self._encode_bytes(
                new_words[start : start + _NEW_WORDS_PER_BATCH].to_numpy(
                    zero_copy_only=False
                )
            )
            id_lists.append(pa.ListArray.from_arrays(offsets.astype(np.int32), ids))
        self._known_ids = pa.concat_arrays(id_lists)
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._n_uses = np.append(self._n_uses, np.ones(len(new_words), np.float32))
        return cache_indices

    def _forget_rare_words(self) -> None:
        """Evict the least used words, keeping at most half. Counts decay so the cache adapts to a new language."""
        is_frequent = self._n_uses > np.median(self._n_uses)
        self._known_words, self._known_ids = self._known_words.filter(
            is_frequent
        ), self._known_ids.filter(is_frequent)
        self._n_uses = self._n_uses[is_frequent] * 0.8


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str) -> BatchEncoder:
    """Build a `tokenizers`-backed encoder without added special tokens, truncation or padding. Cached per worker."""
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs a task per core.
    config = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    separators = (
        config["added_tokens"][:1] if _encodes_words_independently(config) else []
    )

    def encode_each(strings: list[str]) -> Encoded:
        return flatten_id_lists(
            [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
        )

    def encode_joined(words: list[str]) -> Encoded:
        """Encode words in joined chunks to reduce per-call overhead, ending each word with a special token."""
        sep = separators[0]["content"]
        sep_id = separators[0]["id"]
        ids, _ = encode_each(
            [
                f" {sep} ".join([*words[i : i + 200], ""])
                for i in range(0, len(words), 200)
            ]
        )
        ends = np.flatnonzero(ids == sep_id)
        if len(ends) != len(words):
            return encode_each(words)
        return ids[ids != sep_id], np.append(0, ends - np.arange(len(ends)))

    encode_with_pipeline = encode_joined if separators else encode_each
    model = tokenizer.model

    def encode_with_fast_path(words: list[str]) -> Encoded:
        """Encode plain words directly with the tokenizer's model, and all others with the full pipeline."""
        is_plain = np.fromiter(map(is_plain_word, words), bool)
        plain_encoded = flatten_id_lists(
            [
                [token.id for token in model.tokenize(word)]
                for word in compress(words, is_plain)
            ]
        )
        other_encoded = encode_with_pipeline(list(compress(words, ~is_plain)))
        lengths = np.empty(len(words), np.int64)
        lengths[is_plain], lengths[~is_plain] = np.diff(plain_encoded[1]), np.diff(
            other_encoded[1]
        )
        ids = np.empty(lengths.sum(), np.int32)
        is_plain_token = is_plain.repeat(lengths)
        ids[is_plain_token], ids[~is_plain_token] = plain_encoded[0], other_encoded[0]
        return ids, lengths_to_offsets(lengths)

    return BatchEncoder(
        config,
        (
            encode_with_fast_path
            if preserves_plain_words(config)
            else encode_with_pipeline
        ),
        _MAX_KNOWN_BYTES,
    )


def is_plain_word(string: str) -> bool:
    """Return whether `string` consists only of lowercase ASCII letters."""
    return string.isascii() and string.isalpha() and string.islower()


def preserves_plain_words(config: dict) -> bool:
    """Return whether normalization and pre-tokenization leave plain words unchanged, so both can be skipped."""
    return _encodes_words_independently(config) and not any(
        step.get("add_prefix_space")
        for step in config["pre_tokenizer"].get("pretokenizers", [])
    )


def _encodes_words_independently(config: dict) -> bool:
    """Return whether a word's ids are independent of context and no special token is purely alphabetic."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    special_tokens = config["added_tokens"]
    first_step, *other_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        first_step == _WORD_SPLIT
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and all(step in _WORD_NORMALIZERS for step in _get_normalizers(config))
        and all(
            token["content"].split() == [token["content"]] for token in special_tokens
        )
        and not any(
            token["content"].isalpha() or token["single_word"] or token["normalized"]
            for token in special_tokens
        )
    )


def _get_normalizers(config: dict) -> list[dict]:
    normalizer = config["normalizer"] or {"normalizers": []}
    return normalizer.get("normalizers", [normalizer])


def _make_punctuation_splitter(special_tokens: Iterable[str]) -> Splitter:
    """Build a splitter for an ASCII letter followed by ASCII punctuation, skipping pairs found in a special token."""
    split_table = np.outer(
        byte_lookup_table(ascii_letters), byte_lookup_table(punctuation)
    )
    for token in special_tokens:
        token_bytes = np.frombuffer(token.encode(), np.uint8)
        split_table[token_bytes[:-1], token_bytes[1:]] = False

    def find_splits(data: np.ndarray) -> np.ndarray:
        is_letter = (data | 0x20) - ord("a") < 26
        split_mask = is_letter[:-1] & ~is_letter[1:] & (data[1:] != ord(" "))
        positions = np.flatnonzero(split_mask)
        split_mask[positions] = split_table[data[positions], data[positions + 1]]
        return split_mask

    return find_splits


def _lowercase_plain_words(words: TokenizedTexts) -> TokenizedTexts:
    """Lowercase only words of ASCII letters, since an accent may compose with one case of a letter but not the other."""
    distinct_words = words.distinct.view(pa.large_string())
    lowercased = pc.if_else(
        pc.ascii_is_alpha(distinct_words),
        pc.ascii_lower(distinct_words),
        distinct_words,
    )
    encoded = lowercased.view(pa.large_binary()).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.intp)[words.codes],
        words.bounds,
    )
