"""Byte-pair encoding (BPE) using a pair occurrence index, and decoding.

For each batch of a partition, the pre-tokens are concatenated into one linked list of symbols, and an index maps each
mergeable pair to all its positions. Merges are applied in ascending rank order, each to all its positions at once; a
merge adds the two pairs it creates to the index. Duplicate pre-tokens are merged only once. The work is linear even
for very long words, and no shuffle is needed.

Normalization and pre-tokenization are delegated to the `tokenizers` library, whose Unicode tables define them.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallydock.llm.slabs import (
    SLAB_BYTES,
    Columns,
    select_id_and_text,
    map_batches,
    map_text_batches,
    lengths_to_offsets,
)
from tallydock.llm.tokenizer_files import (
    Encoded,
    BatchEncoder,
    is_plain_word,
    flatten_id_lists,
    preserves_plain_words,
    broadcast_tokenizer,
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_NO_SYMBOL = -1
_EMPTY_MODEL = {"type": "BPE", "vocab": {}, "merges": []}

# Cache size limit, enough for about half a million encoded words.
_MAX_KNOWN_BYTES = 20 << 20


def encode(
    docs_df: DataFrame, tokenizer_path: str | None = None, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize documents into `doc_id` and `ids`, adding `decoded` (see `decode`) if `with_decoded` is set.

    Rows with a duplicate or null `doc_id` are kept. No special tokens are added, but any that appear in the text are
    mapped to their ids. Null and empty texts yield no ids. Texts are not truncated, other columns are ignored, and
    empty input returns no rows.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)
    _check_supported(json.loads(tokenizer_broadcast.value))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codec = _get_codec(tokenizer_broadcast.value)
        ids = codec.encode(batch["text"])
        return (
            [batch["doc_id"], ids, codec.decode(ids)]
            if with_decoded
            else [batch["doc_id"], ids]
        )

    ddl = "doc_id long, ids array<int>" + (", decoded string" if with_decoded else "")
    return map_text_batches(
        select_id_and_text(docs_df), encode_batch, ddl, 2 * SLAB_BYTES
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's `ids` to text, returning `doc_id` and `decoded`.

    Special tokens are kept. If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are
    skipped, and a null list decodes to an empty string.
    """
    tokenizer_broadcast = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)
    return map_batches(
        encoded_df.select(col("doc_id").cast("long"), col("ids").cast("array<int>")),
        lambda batches: (
            [
                batch["doc_id"],
                _get_codec(tokenizer_broadcast.value).decode(batch["ids"]),
            ]
            for batch in batches
        ),
        "doc_id long, decoded string",
    )


class MergeTable:
    """BPE merge rules as (left, right, merged) token ids in rank order. No merge may depend on a later one."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]):
        self._merges = list(merges)
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }
        rank_by_merged_id = {
            merged: rank for rank, (_, _, merged) in enumerate(self._merges)
        }
        if any(
            rank_by_merged_id.get(token_id, -1) >= rank
            for pair, rank in self._ranks.items()
            for token_id in pair
        ):
            raise ValueError("a merge uses a token that a later merge makes")

    def apply(self, pre_tokens: list[list[int]]) -> list[list[int]]:
        """Apply all merges and return the token ids of each pre-token."""
        symbols, starts = [_NO_SYMBOL], []
        for pre_token in pre_tokens:
            starts.append(len(symbols))
            symbols += [*pre_token, _NO_SYMBOL]
        prev_position = list(range(-1, len(symbols) - 1))
        next_position = list(range(1, len(symbols) + 1))

        get_rank = self._ranks.get
        positions_by_rank: dict[int, list[int]] = {}
        for position, rank in enumerate(map(get_rank, zip(symbols, symbols[1:]))):
            if rank is not None:
                positions_by_rank.setdefault(rank, []).append(position)
        rank_heap = sorted(positions_by_rank)
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right, merged = self._merges[rank]
            for position in sorted(positions_by_rank.pop(rank)):
                right_position = next_position[position]
                if symbols[position] != left or symbols[right_position] != right:
                    continue  # Stale entry: an earlier merge consumed one of the two symbols.
                symbols[position], symbols[right_position] = merged, _NO_SYMBOL
                next_position[position] = next_position[right_position]
                prev_position[next_position[right_position]] = position
                for pair_start in (prev_position[position], position):
                    if (
                        new_rank := get_rank(
                            (symbols[pair_start], symbols[next_position[pair_start]])
                        )
                    ) is None:
                        continue
                    if new_rank not in positions_by_rank:
                        heapq.heappush(rank_heap, new_rank)
                    positions_by_rank.setdefault(new_rank, []).append(pair_start)
        return [
            [
                symbol
                for symbol in symbols[start : start + len(pre_token)]
                if symbol != _NO_SYMBOL
            ]
            for start, pre_token in zip(starts, pre_tokens)
        ]


class _Codec:
    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        # The library only normalizes, pre-tokenizes and decodes, so avoid a second copy of the vocabulary and merges.
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": _EMPTY_MODEL, "added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self._vocabulary = vocabulary = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        )
        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary | self._special_ids).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )
        self._keeps_plain_words = preserves_plain_words(config)
        self._encoder = BatchEncoder(config, self._encode_strings, _MAX_KNOWN_BYTES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self._encoder.encode(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        # Out-of-range ids map to the last entry of the lookup table, which is a null sentinel.
        ids = (
            id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(self._tokens) - 1)
        )
        in_vocabulary = self._tokens.is_valid().to_numpy(zero_copy_only=False)[ids]
        offsets = lengths_to_offsets(in_vocabulary)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._tokens.take(ids[in_vocabulary])
        )
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [self._decoder.decode(row.as_py()) for row in tokens], pa.string()
        )

    def _encode_strings(self, texts: list[str]) -> Encoded:
        pre_tokenized = [self._pieces(text) for text in texts]
        unique_pre_tokens = list(
            {pre_token for pre_tokens in pre_tokenized for pre_token in pre_tokens}
        )
        ids_by_pre_token = dict(
            zip(
                unique_pre_tokens,
                self._merges.apply(
                    [self._symbols(pre_token) for pre_token in unique_pre_tokens]
                ),
            )
        )
        return flatten_id_lists(
            [
                [
                    token_id
                    for pre_token in pre_tokens
                    for token_id in ids_by_pre_token[pre_token]
                ]
                for pre_tokens in pre_tokenized
            ]
        )

    def _pieces(self, text: str) -> list[str | int]:
        """Split text into pre-tokens and the ids of the special tokens between them. Merges never cross pre-tokens."""
        if self._keeps_plain_words and is_plain_word(text):
            return [text]
        pre_tokens = []
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                pre_tokens.append(self._special_ids[segment])
            elif segment := (
                self._normalizer.normalize_str(segment) if self._normalizer else segment
            ):
                pre_tokens += (
                    [
                        pre_token
                        for pre_token, _ in self._splitter.pre_tokenize_str(segment)
                    ]
                    if self._splitter
                    else [segment]
                )
        return pre_tokens

    def _symbols(self, pre_token: str | int) -> list[int]:
        if isinstance(pre_token, int):
            return [pre_token]
        symbols = map(
            self._vocabulary.get, [*pre_token[:-1], pre_token[-1] + self._word_end]
        )
        return [symbol for symbol in symbols if symbol is not None]


@lru_cache(maxsize=1)
def _get_codec(tokenizer_json: str) -> _Codec:
    """Return the worker's cached codec, so that its cache of encoded words is reused across tasks."""
    return _Codec(tokenizer_json)


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    options = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    options += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in added_tokens)
    ]
    if model["type"] != "BPE" or options:
        raise ValueError(
            f"only plain BPE is supported, not {model['type']} with {options}"
        )
