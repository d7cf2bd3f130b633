"""Tests for benchmark decontamination. All benchmark items and injected typos are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Broadcast, SparkContext

from tallydock.llm import decontamination, queries
from tallydock.llm.decontamination import MatchConfig
from tallydock.llm.slabs import SLAB_BYTES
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

ITEMS_DDL = "item_id long, text string"


def reference_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from the passage to any substring of the text, using the full DP table."""
    code_points = np.array([ord(char) for char in text])
    insertion_costs = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(
            next_costs[1:], costs[:-1] + (code_points != ord(char))
        )
        costs = np.minimum.accumulate(next_costs - insertion_costs) + insertion_costs
    return int(costs.min())


def reference_quotes(
    item: str, text: str, max_edit_percent: int, passage_chars: int = 160
) -> dict[int, int]:
    """Return the minimum edit distance per matching passage, using a full DP table for each start offset in the item."""
    item_codes, text_codes = (
        np.array([ord(char) for char in string]) for string in (item, text)
    )
    min_length = min(len(item), (passage_chars + 1) // 2)
    insertion_costs = np.arange(len(text) + 1)
    min_edits = {}
    costs = np.zeros((len(item) - min_length + 1, len(text) + 1), int)
    for length in range(1, min(len(item), passage_chars) + 1):
        costs = costs[: len(item) - length + 1]
        next_costs = costs + 1
        mismatches = text_codes != item_codes[length - 1 :][: len(costs), None]
        next_costs[:, 1:] = np.minimum(next_costs[:, 1:], costs[:, :-1] + mismatches)
        costs = (
            np.minimum.accumulate(next_costs - insertion_costs, axis=1)
            + insertion_costs
        )
        for start, edits in enumerate(costs.min(axis=1).tolist()):
            if length >= min_length and edits <= length * max_edit_percent // 100:
                min_edits[start // passage_chars] = min(
                    edits, min_edits.get(start // passage_chars, edits)
                )
    return dict(sorted(min_edits.items()))


def add_typos(text: str, n: int, rng: random.Random) -> str:
    edit_ops = rng.choice([[(0, "x")], [(1, "")], [(0, "x"), (1, ""), (1, "y")]])
    for _ in range(n):
        position, (n_removed, inserted) = rng.randrange(len(text)), rng.choice(edit_ops)
        text = text[:position] + inserted + text[position + n_removed :]
    return text


@pytest.mark.parametrize(
    ("percent", "q", "block_passages"),
    [(10, 8, 100), (20, 3, 4), (0, 12, 100), (30, 8, 100)],
)
def test_qgram_filter_has_no_false_negatives(spark, percent, q, block_passages):
    rng = random.Random(7)
    items = [
        generate_prose(rng.randint(3, 20), seed, vocabulary=30) for seed in range(10)
    ]
    texts = []
    for seed in range(100, 250):
        item = rng.choice(items)
        leaked_text = add_typos(
            item, max(len(item) * percent // 100 + rng.randint(-2, 2), 0), rng
        )
        prefix, suffix = (
            generate_prose(rng.choice([0, 0, 1, 30]), text_seed, vocabulary=30)
            for text_seed in (seed, 3 * seed)
        )
        texts.append(" ".join(f"{prefix} {leaked_text} {suffix}".split()))
    config = MatchConfig(
        max_edit_percent=percent, min_chars=5, q=q, block_passages=block_passages
    )
    benchmark_df = create_inline_df(spark, enumerate(items), ITEMS_DDL)
    overlaps_df = decontamination.find_overlaps(
        make_documents_df(spark, texts), benchmark_df, config
    )
    expected = [
        (doc_id, item_id, passage, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for passage, edits in reference_quotes(item, text + " ", percent).items()
    ]
    full_item_matches = [
        (doc_id, item_id, 0, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := reference_edit_distance(item, text + " "))
        <= len(item) * percent // 100
    ]
    assert sorted(rows(overlaps_df)) == expected
    assert all(
        any(row[:3] == match[:3] and row[3] <= match[3] for row in expected)
        for match in full_item_matches
    )
    assert 50 < len({row[0] for row in expected}) < len(texts)


@pytest.mark.parametrize("n_words", [30, 62, 130])
def test_detects_excerpts_at_any_item_offset(spark, n_words):
    item = generate_prose(n_words, seed=6)
    words = item.split()
    benchmark_df = create_inline_df(spark, [(7, item)], ITEMS_DDL)
    excerpts = [
        " ".join(words[start : start + 17]) for start in range(n_words - 16)
    ] + [" ".join(words[5:-5])]
    docs_df = make_documents_df(
        spark,
        [
            f"{generate_prose(9, seed=8)} {excerpt} {generate_prose(9, seed=9)}"
            for excerpt in [item[50:100], *excerpts]
        ],
    )
    flags = sorted(rows(decontamination.flag_contaminated(docs_df, benchmark_df)))
    assert flags == [
        (0, False, [], None),
        *[(i + 1, True, [7], 0) for i in range(len(excerpts))],
    ]
    assert list(
        collect_by_id(decontamination.drop_contaminated(docs_df, benchmark_df))
    ) == [0]


@pytest.mark.parametrize(("percent", "passage_chars"), [(10, 160), (20, 45)])
def test_edited_excerpts_of_long_items_match_reference_alignment(
    spark, percent, passage_chars
):
    rng = random.Random(11)
    item = generate_prose(90, seed=10, vocabulary=30)
    texts = []
    for _ in range(60):
        excerpt = item[rng.randrange(380) :][
            : rng.randint(passage_chars // 3, passage_chars + 40)
        ]
        leaked_text = add_typos(
            excerpt, len(excerpt) * percent // 100 + rng.randint(-2, 4), rng
        )
        texts.append(" ".join(leaked_text.split()))
    config = MatchConfig(max_edit_percent=percent, passage_chars=passage_chars)
    overlaps_df = decontamination.find_overlaps(
        make_documents_df(spark, texts),
        create_inline_df(spark, [(0, item)], ITEMS_DDL),
        config,
    )
    expected = [
        (doc_id, 0, passage, edits)
        for doc_id, text in enumerate(texts)
        for passage, edits in reference_quotes(
            item, text + " ", percent, passage_chars
        ).items()
    ]
    assert sorted(rows(overlaps_df)) == expected
    assert 20 < len({row[0] for row in expected}) < len(texts)


def test_flags_verbatim_leaks_in_sample_corpus_without_spurious_matches(
    spark, data_dir
):
    actual = collect_by_id(queries.benchmark_overlaps(spark, data_dir))
    items = {
        row["item_id"]: row["text"] for row in read_table_rows(data_dir, "benchmark")
    }
    for doc in read_table_rows(data_dir, "documents"):
        row, verbatim_ids = actual[doc["doc_id"]], {
            item_id for item_id, item in items.items() if item in doc["text"]
        }
        assert verbatim_ids <= set(row.item_ids) and row.contaminated == bool(
            row.item_ids
        )
        assert all(
            reference_edit_distance(items[item_id], doc["text"])
            < len(items[item_id]) / 2
            for item_id in row.item_ids
        )
    assert sum(row.contaminated for row in actual.values()) > 10


def test_broadcasts_one_benchmark_block_at_a_time(spark, monkeypatch):
    events = []
    original_broadcast = SparkContext.broadcast
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: events.append("sent") or original_broadcast(*args),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: events.append("freed") or original_destroy(broadcast),
    )
    items = [generate_prose(20, seed) for seed in range(6)]
    benchmark_df = create_inline_df(spark, enumerate(items), ITEMS_DDL)
    overlaps_df = decontamination.find_overlaps(
        make_documents_df(spark, items), benchmark_df, MatchConfig(block_passages=2)
    )
    assert events == ["sent", "freed"] * 3
    assert sorted(rows(overlaps_df)) == [(i, i, 0, 0) for i in range(6)]


def test_normalizes_case_and_punctuation():
    code_points, offsets = decontamination.normalize_texts(
        pa.array([" Ünï, CODE--\n42 ", None, "日本。x"])
    )
    assert [
        "".join(map(chr, text)) for text in np.split(code_points, offsets[1:-1])
    ] == ["ünï code 42 ", "", "日本 x "]


def test_matches_excerpts_and_long_texts_but_not_across_rows(spark):
    item = generate_prose(20, seed=1)
    long_item = generate_prose(400, seed=2)
    multi_section_text = "x" * (SLAB_BYTES - 50) + f" {item} " + "y " * SLAB_BYTES
    texts = [
        item[:50],
        item[50:],
        long_item[700:1050],
        multi_section_text,
        "ha " * 60_000,
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = create_inline_df(
        spark, enumerate([item, long_item, "ha " * 50]), ITEMS_DDL
    )
    actual = collect_by_id(
        decontamination.flag_contaminated(
            make_documents_df(spark, texts, partitions=1), benchmark_df
        )
    )
    assert {
        doc_id: row.item_ids for doc_id, row in actual.items() if row.contaminated
    } == {2: [1], 3: [0], 4: [2]}
    assert len(actual) == len(texts)


def test_finds_all_matches_with_small_hit_batches(monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 7)
    item = generate_prose(25, seed=5)
    passages = pa.table(
        {"item_id": [1], "passage": [0], "points": [[ord(char) for char in item]]}
    )
    texts = pa.array(
        [
            f"{generate_prose(50, seed)} {add_typos(item, 5, random.Random(seed))}"
            for seed in range(10, 30)
        ]
    )
    matched_indices, _, _ = decontamination._QGramIndex(
        passages, 8, MatchConfig()
    ).occurrences(*decontamination.normalize_texts(texts))
    assert set(matched_indices) == set(range(len(texts)))


def test_handles_nulls_duplicate_rows_and_short_items(spark):
    item = generate_prose(20, seed=3)
    items = [(1, item), (1, item), (2, None), (3, ""), (4, "yes")]
    benchmark_df = with_clashing_columns(create_inline_df(spark, items, ITEMS_DDL))
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [(1, item), (1, item), (None, item.upper()), (2, "yes"), (3, None)]
        )
    )
    flags_df = decontamination.flag_contaminated(docs_df, benchmark_df).orderBy(
        "doc_id"
    )
    assert rows(flags_df) == [
        (None, True, [1], 0),
        *[(1, True, [1], 0)] * 2,
        (2, False, [], None),
        (3, False, [], None),
    ]
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and sorted(collect_by_id(clean_df)) == [
        2,
        3,
    ]


def test_short_items_require_exact_match_at_word_boundaries(spark):
    items = ["Who rang the bell?", "港はどこですか。", "to be", "山水"]
    cases = [
        ("who rang the bell", [0]),
        ("So: WHO rang, the bell? It has to be you.", [0, 2]),
        ("すみません港はどこですかと聞いた", [1]),
        ("这里的山水很美", [3]),
        *[
            (text, [])
            for text in [
                "who rang the ball",
                "who rang the bells",
                "into be",
                "to",
                "be",
                *EDGE_CASE_TEXTS,
            ]
        ],
    ]
    docs_df = make_documents_df(spark, [text for text, _ in cases], partitions=1)
    benchmark_df = create_inline_df(spark, enumerate(items), ITEMS_DDL)
    expected = [
        (doc_id, bool(ids), ids, 0 if ids else None)
        for doc_id, (_, ids) in enumerate(cases)
    ]
    assert (
        sorted(rows(decontamination.flag_contaminated(docs_df, benchmark_df)))
        == expected
    )
    assert sorted(
        collect_by_id(decontamination.drop_contaminated(docs_df, benchmark_df))
    ) == list(range(4, len(cases)))


def test_section_splits_preserve_short_matches_and_word_boundaries(spark):
    mid_word_texts = [
        "x" * (SLAB_BYTES - 100) + f"to be {'y' * n_chars} z"
        for n_chars in range(312, 317)
    ]
    docs_df = make_documents_df(
        spark, ["x" * (SLAB_BYTES - 2) + " to be", *mid_word_texts], partitions=1
    )
    assert rows(
        decontamination.find_overlaps(
            docs_df, create_inline_df(spark, [(1, "to be")], ITEMS_DDL)
        )
    ) == [(0, 1, 0, 0)]


def test_skips_and_logs_trivial_items_unless_min_words_is_lowered(spark, caplog):
    items = [
        (1, "Yes!"),
        (2, "?"),
        (3, None),
        (4, "a"),
        (5, "yes please"),
        (6, "z" * 30),
    ]
    docs_df = make_documents_df(spark, ["oh yes", "eyes", "plan A"])
    benchmark_df = create_inline_df(spark, items, ITEMS_DDL)
    assert sorted(rows(decontamination.skipped_items(benchmark_df))) == items[:4]
    assert rows(decontamination.find_overlaps(docs_df, benchmark_df)) == []
    assert "4 benchmark items are too trivial" in caplog.text
    single_word_config = MatchConfig(min_words=1)
    assert (
        sorted(rows(decontamination.skipped_items(benchmark_df, single_word_config)))
        == items[1:3]
    )
    assert sorted(
        rows(decontamination.find_overlaps(docs_df, benchmark_df, single_word_config))
    ) == [(0, 1, 0, 0), (2, 4, 0, 0)]


def test_empty_tables(spark):
    docs_df = make_documents_df(spark, [generate_prose(20, seed=4)])
    benchmark_df = create_inline_df(
        spark, [(None, generate_prose(20, seed=4))], ITEMS_DDL
    )
    assert rows(decontamination.flag_contaminated(docs_df, benchmark_df)) == [
        (0, True, [], 0)
    ]
    assert rows(decontamination.flag_contaminated(docs_df, benchmark_df.limit(0))) == [
        (0, False, [], None)
    ]
    assert rows(decontamination.flag_contaminated(docs_df.limit(0), benchmark_df)) == []
