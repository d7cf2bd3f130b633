from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from tallydock.llm import queries, suffix_dedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import rows


def reference_suffix_dedup(texts: dict, min_words: int) -> dict:
    """Compute the expected result by brute force, indexing every window of `min_words` words."""
    words = {
        doc_id: list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text in texts.items()
    }
    ngram_index = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for doc_id in sorted(texts):
        tokens = [word[0] for word in words[doc_id]]
        for start in range(len(tokens) - min_words + 1):
            ngram_index[" ".join(tokens[start : start + min_words])].append(
                (doc_id, start)
            )
    for occurrences in (
        postings for postings in ngram_index.values() if len(postings) > 1
    ):
        for positions_by_doc, selected in (
            (repeated, occurrences),
            (removed, occurrences[1:]),
        ):
            for doc_id, start in selected:
                positions_by_doc[doc_id].update(range(start, start + min_words))

    def to_char_spans(doc_id, positions):
        runs = [
            list(run)
            for is_marked, run in groupby(
                range(len(words[doc_id])), positions.__contains__
            )
            if is_marked
        ]
        return [
            (words[doc_id][run[0]].start(), words[doc_id][run[-1]].end())
            for run in runs
        ]

    result = {}
    for doc_id, text in texts.items():
        removed_spans = to_char_spans(doc_id, removed[doc_id])
        for start, end in reversed(removed_spans):
            text = text[:start] + text[end:]
        counts = len(repeated[doc_id]), len(removed[doc_id])
        result[doc_id] = (
            doc_id,
            *counts,
            to_char_spans(doc_id, repeated[doc_id]),
            removed_spans,
            text,
        )
    return result


def test_sample_corpus_matches_reference(spark, data_dir):
    actual = collect_by_id(
        queries.repeated_passages(spark, data_dir).drop("has_repeats")
    )
    assert actual == reference_suffix_dedup(
        {row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")},
        50,
    )
    assert 50 < sum(row.n_removed_words > 0 for row in actual.values()) < 500


@pytest.mark.parametrize(
    ("anchor_words", "max_group"), [(1, 10_000), (3, 10_000), (3, 60), (4, 1), (9, 3)]
)
def test_finds_all_overlapping_matches(spark, small_batches, anchor_words, max_group):
    rng = random.Random(6)
    texts = [
        generate_prose(rng.randrange(120), seed, vocabulary=3) for seed in range(80)
    ]
    options = {"min_words": 9, "anchor_words": anchor_words, "max_group": max_group}
    actual = collect_by_id(
        suffix_dedup.remove_repeated_passages(
            make_documents_df(spark, texts), **options
        )
    )
    assert actual == reference_suffix_dedup(dict(enumerate(texts)), 9)


def test_threshold_is_exact_and_first_occurrence_is_kept(spark):
    at_threshold = generate_prose(50, seed=1)
    below_threshold = generate_prose(49, seed=2)
    respaced = at_threshold.replace(" ", "\t ")
    texts = [
        f"é {at_threshold} b {below_threshold} c",
        f"🙂 {below_threshold} e\n{respaced}\nf",
    ]
    actual = collect_by_id(
        suffix_dedup.remove_repeated_passages(make_documents_df(spark, texts))
    )
    assert actual[0] == (0, 50, 0, [(2, 2 + len(at_threshold))], [], texts[0])
    assert (actual[1].n_removed_words, actual[1].text) == (
        50,
        f"🙂 {below_threshold} e\n\nf",
    )


def test_handles_edge_case_texts_long_texts_and_skew(spark):
    long_text = generate_prose(230_000, seed=3)
    hot_passage = generate_prose(70, seed=4)
    cross_section_passage = " ".join(long_text.split()[190_000:215_000])
    texts = [*EDGE_CASE_TEXTS, cross_section_passage, long_text, "la " * 3000]
    texts += [
        f"{generate_prose(9, seed)} {hot_passage} {generate_prose(9, 100 + seed)}"
        for seed in range(5, 90)
    ]
    result_df = suffix_dedup.remove_repeated_passages(
        with_clashing_columns(make_documents_df(spark, texts)), max_group=20
    )
    assert collect_by_id(result_df) == reference_suffix_dedup(
        dict(enumerate(texts)), 50
    )


@pytest.mark.parametrize("max_group", [1, 1024])
def test_duplicate_rows_and_null_ids_do_not_count_as_repeats(spark, max_group):
    text = generate_prose(80, seed=5)
    docs = make_documents_df(spark, [(1, text), (1, text), (1, "short"), (None, text)])
    result_df = suffix_dedup.remove_repeated_passages(docs, max_group=max_group)
    assert sorted(rows(result_df.select("n_repeated_words", "text"))) == sorted(
        [(0, text)] * 3 + [(0, "short")]
    )


def test_empty_table(spark):
    assert (
        suffix_dedup.remove_repeated_passages(make_documents_df(spark, [])).collect()
        == []
    )
