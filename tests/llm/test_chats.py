"""Tests for chat deduplication and formatting. All chat turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tallydock.llm import chats, queries
from tallydock.sources.inline import create_inline_df
from tests.llm.corpora import collect_by_id, read_table_rows, with_clashing_columns
from tests.support import get_physical_plan, rows

TURNS_DDL = "conv_id long, turn long, role string, text string"


def reference_chats(records) -> dict:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(records):
        conversations[conv_id].append((role, text))
    return {
        conv_id: "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        for conv_id, turns in conversations.items()
        if not any(
            other[: len(turns)] == turns and (other != turns or other_id < conv_id)
            for other_id, other in conversations.items()
        )
    }


def collect_full_texts(df) -> dict:
    texts = defaultdict(str)
    for row in sorted(df.collect()):
        texts[row.conv_id] += row.text
    return texts


def test_sample_conversations_match_brute_force_without_python_udfs(spark, data_dir):
    formatted_df = queries.maximal_chats(spark, data_dir)
    assert collect_full_texts(formatted_df) == reference_chats(
        tuple(row.values()) for row in read_table_rows(data_dir, "conversations")
    )
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop", get_physical_plan(formatted_df)
    )


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_deduplicates_prefixes_regardless_of_turn_numbering(spark, turns_per_part):
    rng, records = random.Random(4), []
    for conv_id in range(150):
        turn_numbers = sorted(rng.sample(range(-4, 20), rng.randint(1, 6)))
        records += [
            (conv_id, n, ("user", "assistant")[i % 2], rng.choice("ab"))
            for i, n in enumerate(turn_numbers)
        ]
    formatted_df = chats.format_chats(
        create_inline_df(spark, records, TURNS_DDL), turns_per_part=turns_per_part
    )
    assert collect_full_texts(formatted_df) == reference_chats(records)
    assert 10 < len(reference_chats(records)) < 60


def test_deduplication_respects_turn_order_roles_and_boundaries(spark):
    conversations = [
        [("user", "a"), ("user", "b")],
        [("user", "b"), ("user", "a")],
        [("user", "ab")],
        [("usera", "")],
        [("system", "a")],
        [("user", "a")],
        [("user", "a"), ("user", "b")],
    ]
    records = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    maximal_df = chats.find_maximal_conversations(
        create_inline_df(spark, records, TURNS_DDL)
    )
    assert sorted(rows(maximal_df)) == [
        (0, 2, 2),
        (1, 2, 1),
        (2, 1, 1),
        (3, 1, 1),
        (4, 1, 1),
    ]


def test_loss_spans_cover_assistant_responses(spark):
    turns = [
        ("system", "ü"),
        ("user", "🙂?"),
        ("assistant", "ja 🙂"),
        ("user", "x" * 2**21),
        ("assistant", ""),
    ]
    turns_df = create_inline_df(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURNS_DDL
    )
    row = chats.format_chats(
        turns_df, chats.ChatTemplate("[", "] ", "</s>", "")
    ).first()
    assert row.text.startswith("[system] ü</s>[user] 🙂?</s>")
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "ja 🙂</s>",
        "</s>",
    ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    first_chat = [
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, None, None, None),
        (1, 0, "assistant", "tie"),
    ]
    records = [
        *first_chat,
        (2, 5, "unknown", ""),
        (None, 0, "user", "lost"),
        (3, 0, "user", "p"),
        (3, 0, "user", "q"),
    ]
    turns_df = with_clashing_columns(create_inline_df(spark, records, TURNS_DDL))
    actual = collect_by_id(
        chats.format_chats(turns_df, chats.ChatTemplate("", ":", "", ";"))
    )
    assert set(actual) == {1, 3}
    assert (actual[1].n_turns, actual[1].text) == (3, "unknown:;assistant:tie;user:hi;")
    assert sorted(actual[3].text.split(";")) == ["", "user:p", "user:q"]


def test_empty_table(spark):
    assert chats.format_chats(create_inline_df(spark, [], TURNS_DDL)).collect() == []
