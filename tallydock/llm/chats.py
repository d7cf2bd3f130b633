"""Deduplicate cumulative chat log snapshots and render them for training, using only DataFrame functions.

A service that logs every request stores a new snapshot of a conversation after each turn. A rolling hash over the
turns identifies every prefix; a conversation whose full hash matches a proper prefix of another is only a snapshot of
it and is removed with an anti-join. Deduplication uses only the hashes. The texts are shuffled once, for rendering.

Conversations are processed in parts of `turns_per_part` turn numbers, so a very long one cannot produce an oversized
task or row.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    left,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallydock.sinks.scratch import materialize

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

_PART_KEYS = ["conv_id", "part"]
_TURN_ORDER = ["turn", "role", "digest"]
_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `separator`, text, `closing` and `gap`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    conversations_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations as `conv_id`, `part`, `n_turns`, `n_copies`, `text` and `loss_spans`.

    A conversation with turn numbers in `[0, turns_per_part)` yields one row; otherwise, concatenate its parts in order
    to get the full text. `loss_spans` are the zero-based, half-open character ranges of `text` written by a trained
    role, including the closing marker. See `find_maximal_conversations` for null and duplicate handling.
    """
    turns_df = _prepare_turns(conversations_df, turns_per_part)
    hashes_df = _compute_prefix_hashes(turns_df)
    maximal_parts_df = (
        hashes_df.select(_PART_KEYS)
        .distinct()
        .join(_filter_maximal(hashes_df), "conv_id")
    )
    parts_df = turns_df.groupBy(_PART_KEYS).agg(
        sort_array(collect_set(struct(*_TURN_ORDER, "text"))).alias("turns")
    )
    return parts_df.join(maximal_parts_df, _PART_KEYS).select(
        *_PART_KEYS,
        "n_turns",
        "n_copies",
        _render_turns(col("turns"), template).alias("text"),
        _loss_spans(col("turns"), template).alias("loss_spans"),
    )


def find_maximal_conversations(
    conversations_df: DataFrame, *, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return `conv_id`, `n_turns` and `n_copies` for the conversations that are not a prefix of a longer one.

    Conversations are compared by roles and texts, and the smallest id is kept among duplicates. Turn numbers only
    determine order: null sorts just before 0, and ties are broken by role and then by the turn's digest. Duplicate
    rows count once, a null text is treated as empty, a null role becomes `unknown`, and rows with a null `conv_id` are
    dropped. Texts are compared in full, other columns are ignored, and empty input returns no rows.
    """
    return _filter_maximal(
        _compute_prefix_hashes(_prepare_turns(conversations_df, turns_per_part))
    )


def _prepare_turns(conversations_df: DataFrame, turns_per_part: int) -> DataFrame:
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    return conversations_df.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(floor(col("turn") / turns_per_part), lit(0)).alias("part"),
        "turn",
        role.alias("role"),
        unhex(left(sha2(concat_ws(":", length(role), role, text), 256), lit(32))).alias(
            "digest"
        ),
        text.alias("text"),
    )


def _compute_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Hash each turn with its position and XOR the hashes of all preceding turns. Each hash has two 64-bit halves."""
    deduplicated_df = materialize(turns_df.drop("text").distinct()).withColumn(
        "turns", lit(1)
    )
    indexed_df = _add_preceding_totals(deduplicated_df, ["turns"], F.sum, operator.add)
    turn_hashes_df = indexed_df.withColumns(
        {half: xxhash64(lit(half), "earlier_turns", "digest") for half in _HASH_COLUMNS}
    )
    prefix_hashes_df = _add_preceding_totals(
        turn_hashes_df, _HASH_COLUMNS, bit_xor, lambda a, b: a.bitwiseXOR(b)
    )
    return materialize(
        prefix_hashes_df.select(
            *_PART_KEYS, *_HASH_COLUMNS, *[f"earlier_{half}" for half in _HASH_COLUMNS]
        )
    )


def _add_preceding_totals(
    turns_df: DataFrame,
    columns: list[str],
    agg_func: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add `earlier_<name>` per column: the running aggregate over a conversation's preceding turns, across parts."""

    def aggregate_preceding(
        name: str, partition_by: list[str], order_by: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(agg_func(name).over(window), lit(0))

    part_totals_df = turns_df.groupBy(_PART_KEYS).agg(
        *[agg_func(name).alias(name) for name in columns]
    )
    preceding_totals_df = part_totals_df.select(
        *_PART_KEYS,
        *[
            aggregate_preceding(name, ["conv_id"], ["part"]).alias(f"earlier_{name}")
            for name in columns
        ],
    )
    return turns_df.join(preceding_totals_df, _PART_KEYS).withColumns(
        {
            f"earlier_{name}": combine(
                col(f"earlier_{name}"),
                aggregate_preceding(name, _PART_KEYS, _TURN_ORDER),
            )
            for name in columns
        }
    )


def _filter_maximal(hashes_df: DataFrame) -> DataFrame:
    full_hashes_df = hashes_df.groupBy("conv_id").agg(
        count("*").alias("n_turns"), *[bit_xor(h).alias(h) for h in _HASH_COLUMNS]
    )
    deduplicated_df = full_hashes_df.groupBy("n_turns", *_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    prefix_hashes_df = hashes_df.select(
        *[col(f"earlier_{half}").alias(half) for half in _HASH_COLUMNS]
    ).distinct()
    return deduplicated_df.join(prefix_hashes_df, _HASH_COLUMNS, "left_anti").select(
        "conv_id", "n_turns", "n_copies"
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        suffix = lit(template.closing + template.gap)
        return concat(
            lit(template.opening),
            turn["role"],
            lit(template.separator),
            turn["text"],
            suffix,
        )

    return array_join(transform(turns, render_turn), "")


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc["length"]
            + len(template.opening)
            + length(turn["role"])
            + len(template.separator)
        )
        end = start + length(turn["text"]) + len(template.closing)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(
            turn["role"].isin(*template.trained_roles), extended_spans
        ).otherwise(acc["spans"])
        return struct((end + len(template.gap)).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        turns,
        struct(lit(0).alias("length"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]
