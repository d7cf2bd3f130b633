"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from tallydock.sources.inline import create_inline_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "12345 678 ... 9",
    "ÄÖÜ ΟΔΟΣ İstanbul Straße e\u0301 \u0301a ǅ",
    "no\u00a0break\u2003em\u0085next\x1cfile\u200bzero",
    "日本語のテキスト 🙂🙂 \U0001d400 \x00 nul",
    "it's they'RE we'll 'd ''s x'",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "  padded  with\n\nblanks  ",
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "fingerprint component_id keep_id kept group_size n_rows offset count score label lang_pred ids item_id anchors "
    "runs first key host path rule verdict id digest part turns high n_turns step start n_bytes identity keeper "
    "odd.name"
).split()


def make_documents_df(spark, texts, partitions=3):
    """Build a DataFrame from (doc_id, text) pairs, or from plain texts with IDs assigned from 0."""
    records = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_inline_df(spark, records, "doc_id long, text string").repartition(
        partitions
    )


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *[f"'mine' AS `{name}`" for name in CLASHING_COLUMNS if name not in df.columns],
    )


def generate_prose(n_words, seed, vocabulary=5000) -> str:
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouä"
    ]
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        syllables[word_id % 84] + syllables[word_id // 84 % 84] for word_id in word_ids
    )


def read_table_rows(folder, table_name) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_by_id(df) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
