"""Tests for join operators and connected components, checked against known results."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, when

from tallydock.operators import joins
from tallydock.operators.components import connected_components
from tallydock.session import changed_settings
from tallydock.sinks.scratch import materialize
from tallydock.sources.inline import create_inline_df
from tests.support import LARGE_TABLE_SETTINGS, get_physical_plan, rows


def test_order_key_range_is_pushed_down_to_lineitem_scan(spark):
    lines_df = materialize(spark.range(-1000, 1000).toDF("l_orderkey"))
    orders_df = spark.range(5, 9, 3).toDF("o_orderkey")
    filtered_df = joins.filter_lines_by_order_key_range(lines_df, orders_df)
    assert sorted(rows(filtered_df)) == [(5,), (6,), (7,), (8,)]
    assert re.search(
        r"DataFilters: \[[^\n]*l_orderkey#\d+L >= (Reused)?Subquery",
        get_physical_plan(filtered_df),
    )
    assert joins.filter_lines_by_order_key_range(lines_df, orders_df.limit(0)).isEmpty()


@pytest.mark.parametrize("is_stored", [True, False])
@pytest.mark.parametrize(("bound", "is_broadcast"), [(1 << 20, True), (1 << 10, False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, monkeypatch, tmp_path, is_stored, bound, is_broadcast
):
    monkeypatch.setattr(
        joins, "MAX_LOOKUP_BYTES" if is_stored else "MAX_LOOKUP_ROWS", bound
    )
    lookup_df = spark.range(2000)
    if is_stored:
        lookup_df.write.parquet(f"{tmp_path}/100% listed")
        lookup_df = spark.read.parquet(f"{tmp_path}/100% listed")
    with changed_settings(spark, LARGE_TABLE_SETTINGS):
        assert (
            "Broadcast"
            in get_physical_plan(
                spark.range(100_000).join(joins.broadcast_if_small(lookup_df), "id")
            )
        ) == is_broadcast


def test_join_group_totals_splits_skewed_partition(spark):
    skew_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", when(col("id") % 10 > 0, 0).otherwise(col("id"))
    )
    with changed_settings(spark, LARGE_TABLE_SETTINGS | skew_settings):
        joined_df = joins.join_group_totals(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        )
        assert {row[2] for row in rows(joined_df)} == {1, 54_001}
    assert "skew=true" in get_physical_plan(joined_df)


def test_connected_components_handles_long_chains_stars_and_self_loops(spark):
    rng = random.Random(1)
    nodes = [*rng.sample(range(-(10**12), 10**12), 2998), -(2**63), 2**63 - 1]
    chain = nodes[:1500]
    star = nodes[1500:2900]
    pairs = list(zip(nodes[2900::2], nodes[2901::2]))
    edges = [
        *pairwise(chain),
        *[(node, star[0]) for node in star],
        *pairs,
        *pairs,
        (7, 7),
    ]
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        labels = rows(
            connected_components(
                create_inline_df(spark, edges, "a long, b long"), chunk_edges=200
            )
        )
    components = defaultdict(set)
    for node, component_id in labels:
        components[component_id].add(node)
    assert {frozenset(members) for members in components.values()} == {
        frozenset(group) for group in (chain, star, *pairs)
    }
    assert all(component_id in members for component_id, members in components.items())
