from __future__ import annotations

import pytest

from tallydock.llm import selection
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("further_columns", "is_broadcast"),
    [([], True), (["id AS a"], True), (["struct(id AS a, id AS b) AS c"], False)],
)
def test_broadcast_threshold_accounts_for_row_width(
    spark, monkeypatch, no_automatic_broadcast, further_columns, is_broadcast
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_NUMBERS", 20)
    lookup_df = selection.broadcast_if_few_rows(
        spark.range(10).selectExpr("id", *further_columns)
    )
    joined_df = spark.range(100).join(lookup_df, "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 10
