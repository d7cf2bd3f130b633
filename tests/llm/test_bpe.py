from __future__ import annotations

import json
import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallydock.llm import bpe, queries
from tallydock.llm.tokenizer_files import library_encoder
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

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_random_texts(n: int) -> list[str]:
    rng = random.Random(8)
    fragments = [*"aaeilnst '.,!09 \n\t\u0301\u0308\u00a0\u2028İΣßé각\u1100\u1161🙂"]
    fragments += ["'ll", "<|endoftext|>", "<|", "ing"]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(n)]


def test_sample_corpus_matches_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_LEVEL))
    actual = collect_by_id(queries.bpe_round_trip(spark, data_dir))
    for doc in read_table_rows(data_dir, "documents"):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert actual[doc["doc_id"]][1:] == (
            len(ids),
            *[sha256(text.encode()).hexdigest() for text in texts],
        )


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_edge_case_and_long_texts_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(1000),
        "a" * 100_001,
        "!" * 777,
        " " * 4_000_000 + generate_prose(250_000, seed=1),
    ]
    encoded_df = bpe.encode(
        with_clashing_columns(make_documents_df(spark, texts)),
        tokenizer_path(name),
        with_decoded=True,
    )
    actual = collect_by_id(encoded_df)
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id][1:] == (
            ids,
            tokenizer.decode(ids, skip_special_tokens=False),
        )


@pytest.mark.parametrize(
    "change",
    [
        lambda config: None,
        lambda config: config["normalizer"]["normalizers"].pop(),
        lambda config: config["pre_tokenizer"]["pretokenizers"][1].update(
            add_prefix_space=True
        ),
    ],
    ids=["unchanged", "keeping case", "with prefix space"],
)
def test_word_variants_reuse_encoding_only_when_token_ids_match(
    spark, tmp_path, change
):
    config = json.loads(Path(tokenizer_path(WORD_LEVEL)).read_text())
    change(config)
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    texts = [
        "Word word WORD word, Word. it's IT'S it'sa a.'s a.Σ a<\u0338b",
        "<|endoftext|> <|ENDOFTEXT|> <|endoftexT|> a<|endoftext|>b endoftext|> Text|",
        "J\u030c j\u030c I\u0307 T\u0308 W\u030a,",
        *(text.title() for text in generate_random_texts(300)),
    ]
    expected = [
        encoding.ids for encoding in Tokenizer.from_file(str(path)).encode_batch(texts)
    ]
    assert sorted(rows(bpe.encode(make_documents_df(spark, texts), str(path)))) == list(
        enumerate(expected)
    )
    ids, offsets = library_encoder(path.read_text()).encode(pa.array(texts))
    assert (
        pa.ListArray.from_arrays(offsets.astype("int32"), ids).to_pylist() == expected
    )


def test_byte_level_encoding_round_trips(spark):
    encoded_df = bpe.encode(
        make_documents_df(spark, EDGE_CASE_TEXTS), tokenizer_path(BYTE_LEVEL)
    )
    assert sorted(rows(bpe.decode(encoded_df, tokenizer_path(BYTE_LEVEL)))) == list(
        enumerate(text or "" for text in EDGE_CASE_TEXTS)
    )


def test_merges_apply_by_rank_then_left_to_right():
    merge_table = bpe.MergeTable([(1, 2, 10), (0, 0, 11), (0, 1, 12), (11, 10, 13)])
    assert merge_table.apply([[0, 1, 2], [0, 0, 0], [0, 0, 1, 2], [0], [], [1]]) == [
        [0, 10],
        [11, 0],
        [13],
        [0],
        [],
        [1],
    ]
    with pytest.raises(ValueError, match="later merge"):
        bpe.MergeTable([(10, 0, 11), (1, 2, 10)])


def test_handles_duplicate_rows_nulls_and_unknown_token_ids(spark):
    encoded_df = bpe.encode(
        make_documents_df(spark, [(1, "!"), (1, "!"), (None, None)])
    )
    assert rows(encoded_df.orderBy("doc_id")) == [(None, []), (1, [256]), (1, [256])]
    edge_case_df = create_inline_df(
        spark,
        [(1, None), (2, [0, None, -5, 10**6, 256]), (3, [])],
        "doc_id long, ids array<int>",
    )
    assert sorted(rows(bpe.decode(edge_case_df))) == [(1, ""), (2, "! !</w>"), (3, "")]


def test_empty_table(spark):
    assert rows(bpe.decode(bpe.encode(make_documents_df(spark, [])))) == []


def test_rejects_tokenizer_with_dropout(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(WORD_LEVEL)).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(make_documents_df(spark, ["text"]), str(tmp_path / "dropout.json"))
