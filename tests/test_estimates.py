"""Test that estimates match exact results within their documented error bounds."""

from __future__ import annotations

import os

import pytest

from tallydock import schema
from tallydock.analytics import estimates
from tests.support import connect_duckdb, rows


@pytest.fixture(params=["large", "odd_dir", "empty_dir"])
def folder(request):
    """Return a dataset path. The largest sample replaces the default because sketches are exact at low cardinality."""
    if request.param == "large":
        return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def merge_in_two_steps(monkeypatch):
    monkeypatch.setattr(estimates, "_TASKS_PER_MERGE", 1)


def index_by_key(records, n_keys: int) -> dict[tuple, tuple]:
    return {record[:n_keys]: record[n_keys:] for record in records}


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate > 0) == (
        exact > 0
    )


def test_approx_column_statistics(spark, folder):
    profile = index_by_key(rows(estimates.approx_column_statistics(spark, folder)), 2)
    assert set(profile) == {
        (table.name, name)
        for table in (schema.LINEITEM, schema.ORDERS)
        for name in table.columns
    }
    connection = connect_duckdb(folder)
    for (table, column), (*counts, n_distinct) in profile.items():
        sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM wh_{table}"
        [(*exact_counts, exact_distinct)] = connection.sql(sql).fetchall()
        assert counts == exact_counts and is_close_count(n_distinct, exact_distinct)


def test_approx_supplier_counts(spark, folder):
    sql = """
        SELECT p_brand, year(l_shipdate), count(*), count(DISTINCT l_suppkey), count(DISTINCT l_orderkey)
        FROM wh_lineitem JOIN wh_part ON p_partkey = l_partkey WHERE l_shipdate IS NOT NULL GROUP BY ALL
    """
    exact = index_by_key(connect_duckdb(folder).sql(sql).fetchall(), 2)
    estimated = index_by_key(rows(estimates.approx_supplier_counts(spark, folder)), 2)
    assert set(estimated) == set(exact)
    for key, (n_lines, *distinct_counts) in estimated.items():
        assert n_lines == exact[key][0] and all(
            map(is_close_count, distinct_counts, exact[key][1:])
        )


def test_supplier_counts_never_fall_back_to_sort_aggregation(
    spark, data_dir, monkeypatch
):
    def collect_fallback_metrics(df):
        assert len(df.collect()) > 128
        stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
        while stack:
            node = stack.pop()
            if node.nodeName() == "ObjectHashAggregate":
                fallback_counts.append(
                    node.metrics().apply("numTasksFallBacked").value()
                )
            children = [
                node.children().apply(index) for index in range(node.children().size())
            ]
            stack += (
                [node.plan()] if node.nodeName().endswith("QueryStage") else children
            )

    fallback_counts = []
    monkeypatch.setattr(estimates, "materialize", collect_fallback_metrics)
    estimates.approx_supplier_counts(spark, data_dir)
    assert fallback_counts == [0, 0, 0, 0]


def test_approx_pricing_summary(spark, folder):
    sql = """
        SELECT l_returnflag, l_linestatus, [count(*), sum(qty), sum(net)], [count(*), sum(qty * qty), sum(net * net)]
        FROM (
            SELECT *, coalesce(l_quantity::DOUBLE, 0) AS qty,
                   coalesce(l_extendedprice::DOUBLE * (1 - l_discount), 0) AS net
            FROM wh_lineitem WHERE l_shipdate <= DATE '1998-09-02'
        ) GROUP BY ALL
    """
    exact = index_by_key(connect_duckdb(folder).sql(sql).fetchall(), 2)
    estimated = index_by_key(rows(estimates.approx_pricing_summary(spark, folder)), 2)
    assert (
        {key for key, (sums, _) in exact.items() if sums[0] >= 200}
        <= set(estimated)
        <= set(exact)
    )
    for key, metrics in estimated.items():
        assert metrics[0] % 10 == 0
        for estimate, total, sum_of_squares in zip(metrics, *exact[key]):
            assert abs(float(estimate) - total) <= 20 * sum_of_squares**0.5


def test_approx_heavy_keys(spark, folder):
    estimated = index_by_key(rows(estimates.approx_heavy_keys(spark, folder)), 2)
    for table, columns in estimates.JOIN_KEYS.items():
        for column in columns:
            counts = dict(
                connect_duckdb(folder)
                .sql(f"SELECT {column}, count(*) FROM wh_{table.name} GROUP BY 1")
                .fetchall()
            )
            n_rows = sum(counts.values())
            heavy_keys = {
                key: metrics
                for (name, key), metrics in estimated.items()
                if name == column
            }
            assert {
                key for key, count in counts.items() if count >= 0.01 * n_rows
            } <= set(heavy_keys)
            for key, (est_rows, table_rows) in heavy_keys.items():
                assert (
                    table_rows == n_rows
                    and abs(est_rows - counts[key]) <= 0.005 * n_rows <= counts[key]
                )
