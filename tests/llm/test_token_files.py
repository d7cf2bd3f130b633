from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallydock.llm import queries, range_coder, token_files, tokenizer_files
from tallydock.session import changed_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.llm.test_bpe import (
    BYTE_LEVEL,
    WORD_LEVEL,
    generate_random_texts,
    tokenizer_path,
)
from tests.support import rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_index(records, tokenizer_name=WORD_LEVEL) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    index = []
    start = 0
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        index.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids))
        start += len(ids)
    return index


def bits_per_id(ids: np.ndarray) -> float:
    block = range_coder.encode_block(ids)
    assert np.array_equal(range_coder.decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(max_examples=60)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), min_size=1),
    st.integers(1, 40),
)
def test_any_block_round_trips(ids, n_repeats):
    bits_per_id(np.array(ids * n_repeats, np.uint32))


def test_each_context_order_improves_compression():
    rng, n = np.random.default_rng(9), 400_000
    first, second = rng.integers(0, 32, (2, n // 3))
    assert bits_per_id(np.full(n, 7)) < 0.2
    assert bits_per_id(rng.geometric(0.5, n)) < 2.6
    # The ids below are uniformly distributed, so an order-0 model alone would need 6 and 5 bits per id.
    assert bits_per_id(np.stack([first, first + 32], axis=1).ravel()) < 3.5
    assert (
        bits_per_id(np.stack([first, second, (first + second) % 32], axis=1).ravel())
        < 4.9
    )


def test_max_size_block_of_distinct_ids_round_trips():
    bits_per_id(np.random.default_rng(10).permutation(range_coder.MAX_BLOCK_IDS) * 2047)


def test_corrupt_code_word_fails_checksum():
    block = bytearray(range_coder.encode_block(np.arange(3000) % 100))
    block[-40] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        range_coder.decode_block(bytes(block))


def test_ids_are_correct_after_word_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizer_files, "_MAX_KNOWN_BYTES", 3000)
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_LEVEL))
    encoder = tokenizer_files.library_encoder(tokenizer.to_str())
    for text in [
        *[generate_prose(100, seed, vocabulary=400) for seed in range(20)],
        *generate_random_texts(300),
        "0 100 a0b",
    ]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_sample_corpus_matches_reference_tokenizer(spark, data_dir):
    with changed_settings(spark, NO_COALESCE_SETTINGS):
        actual = sorted(rows(queries.token_file_index(spark, data_dir)))
    records = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    )
    assert actual == [row[:-1] for row in reference_index(records)]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_edge_case_rows_and_multi_block_text_round_trip(spark, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(30_000, seed=1),
        *generate_random_texts(300),
    ]
    records = [
        (-(2**63), "first"),
        (-1, "again"),
        (-1, "again"),
        (-1, "other"),
        *enumerate(texts),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, [*records, (None, "no place")])
    )
    with changed_settings(spark, NO_COALESCE_SETTINGS):
        token_files.write_token_files(
            docs,
            f"{tmp_path}/out [1]",
            tokenizer_path(name),
            end_id=1,
            block_ids=20_000,
        )
    stored_df = token_files.read_token_files(spark, f"{tmp_path}/out [1]")
    assert rows(stored_df.orderBy("start")) == reference_index(records, name)


def test_ignores_orphan_shards_and_detects_corruption(spark, tmp_path):
    docs = make_documents_df(spark, ["a few words"])
    token_files.write_token_files(docs, str(tmp_path), end_id=1)
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, str(tmp_path), end_id=1)
    (shard,) = (tmp_path / "shards").iterdir()
    shard.with_name("000000-lostattempt.tokens").write_bytes(shard.read_bytes()[:20])
    assert rows(token_files.read_token_files(spark, str(tmp_path))) == reference_index(
        [(0, "a few words")]
    )
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="checksum"):
        token_files.read_token_files(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    token_files.write_token_files(make_documents_df(spark, []), str(tmp_path), end_id=1)
    assert rows(token_files.read_token_files(spark, str(tmp_path))) == []
