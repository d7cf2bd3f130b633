"""Tests for the standard reports: parity with the reference SQL, and edge cases that random data rarely covers."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import pytest

from tallydock.reports import REPORTS, customers, fulfilment, markets, revenue, sourcing
from tallydock.session import changed_settings
from tallydock.statements import load_job_sql
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_matches_sql,
    name_of,
    get_physical_plan,
    rows,
    write_warehouse,
)

parametrize_reports = pytest.mark.parametrize("report", REPORTS.values(), ids=name_of)

BASE_TABLE_ROWS = {
    "region": [{"r_regionkey": 0, "r_name": "ARVENIA"}],
    "nation": [{"n_nationkey": 0, "n_name": "VELMARA", "n_regionkey": 0}],
}
LATE_LINE_DATES = {"l_commitdate": "1996-01-01", "l_receiptdate": "1996-01-02"}

# Report number -> (non-default parameters, string replacements that apply the same values to the reference SQL).
PARAMETER_VARIATIONS = {
    1: ({"days": 1000}, {"1998-09-02": "1996-03-06"}),
    2: (
        {"size": 9, "material": "N", "limit": 2},
        {"= 5": "= 9", "'ZINC'": "'N'", "LIMIT 100": "LIMIT 2"},
    ),
    3: (
        {"day": date(1997, 6, 1), "limit": 3},
        {"1996-03-15": "1997-06-01", "LIMIT 10": "LIMIT 3"},
    ),
    4: ({"start": date(1994, 7, 1)}, {"1996": "1994"}),
    5: ({"start": date(1997, 1, 1)}, {"1996": "1997"}),
    6: (
        {"discount": Decimal("0.03"), "quantity": 40},
        {"0.06": "0.03", "< 24": "< 40"},
    ),
    7: (
        {"nations": ("QUORRIN", "VELMARA"), "years": (1993, 1994)},
        {"1995, 1996": "1993, 1994"},
    ),
    8: (
        {"nation": "QUORRIN", "years": (1997, 1998)},
        {"VELMARA": "QUORRIN", "1995, 1996": "1997, 1998"},
    ),
    9: ({"name_part": "ed "}, {"amber": "ed "}),
    10: (
        {"start": date(1993, 10, 1), "limit": 5},
        {"1996": "1993", "LIMIT 20": "LIMIT 5"},
    ),
    11: (
        {"fraction": Fraction(3, 200)},
        {"* (SELECT count(*) FROM wh_supplier) >": "* 200 > 3 *"},
    ),
    12: (
        {"modes": ("AIR",), "start": date(1997, 1, 1)},
        {"'MAIL', 'SHIP'": "'AIR'", "1996": "1997"},
    ),
    13: ({"words": ("e", "e")}, {"%special%requests%": "%e%e%"}),
    14: ({"start": date(1993, 9, 1)}, {"1996": "1993"}),
    15: ({"start": date(1994, 1, 1)}, {"1996": "1994"}),
    16: (
        {"excluded_brand": "BR-11", "sizes": (5, 7)},
        {"BR-13": "BR-11", "3, 5, 9, 14, 19, 23, 36, 45": "5, 7"},
    ),
    17: (
        {"brand": "BR-11", "container": "SM BOX"},
        {"BR-12": "BR-11", "MED BOX": "SM BOX"},
    ),
    18: ({"quantity": 150, "limit": 40}, {"> 300": "> 150", "LIMIT 100": "LIMIT 40"}),
    19: ({"quantities": (5, 30, 20)}, {"1, 5)": "5, 5)", "10, 10)": "30, 10)"}),
    20: (
        {"name_start": "a", "nation": "QUORRIN"},
        {"'amber'": "'a'", "VELMARA": "QUORRIN"},
    ),
    21: (
        {"nation": "QUORRIN", "limit": 4},
        {"VELMARA": "QUORRIN", "LIMIT 100": "LIMIT 4"},
    ),
    22: ({"codes": ("10", "12")}, {"'11', '13', '17', '18', '23', '29'": "'12'"}),
}


@parametrize_reports
def test_report_matches_sql(spark, any_dir, empty_dir, report):
    actual = assert_matches_sql(
        report(spark, any_dir), load_job_sql(report), any_dir, ordered=True
    )
    assert any_dir == empty_dir or any(
        value is not None for row in actual for value in row
    )


@parametrize_reports
def test_report_matches_sql_without_broadcast_joins(spark, odd_dir, report):
    with changed_settings(spark, LARGE_TABLE_SETTINGS):
        result = report(spark, odd_dir)
        assert_matches_sql(result, load_job_sql(report), odd_dir, ordered=True)
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Cartesian", "NestedLoop", "Python")
    )


def test_building_reports_triggers_no_spark_jobs_or_writes(spark, data_dir):
    tracker = spark.sparkContext.statusTracker()
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.glob("*/*"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "building")
    try:
        with changed_settings(spark, LARGE_TABLE_SETTINGS):
            plans = {
                number: get_physical_plan(report(spark, data_dir))
                for number, report in REPORTS.items()
            }
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        tracker.getJobIdsForGroup("building") == []
        and set(scratch_dir.glob("*/*")) == paths_before
    )
    with_runtime_filter = {
        number for number, plan in plans.items() if "might_contain" in plan
    }
    assert with_runtime_filter >= {2, 3, 4, 5, 8, 9, 10, 16, 17, 19, 20}


@pytest.mark.parametrize("number", REPORTS)
def test_report_matches_sql_with_custom_parameters(spark, data_dir, number):
    parameters, replacements = PARAMETER_VARIATIONS[number]
    sql = load_job_sql(REPORTS[number])
    for old, new in replacements.items():
        assert old in sql
        sql = sql.replace(old, new)
    assert assert_matches_sql(
        REPORTS[number](spark, data_dir, **parameters), sql, data_dir, ordered=True
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(revenue.revenue_change(spark, data_dir))
    for predicate in (
        "LessThan(l_shipdate,1997-01-01)",
        "GreaterThanOrEqual(l_discount,0.05)",
        "LessThan(l_quantity,24",
    ):
        assert predicate in plan
    assert "l_comment" not in plan


def test_minimum_cost_supplier_allows_one_part_to_fill_the_limit(spark, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path,
        **BASE_TABLE_ROWS,
        part=[{"p_partkey": 1, "p_size": 5, "p_type": "ZINC"}],
        supplier=[
            {"s_suppkey": key, "s_nationkey": 0, "s_acctbal": key} for key in (1, 2, 3)
        ],
        partsupp=[
            {"ps_partkey": 1, "ps_suppkey": supplier_key, "ps_supplycost": cost}
            for supplier_key, cost in [(3, 9), (2, 1), (2, 1), *[(1, 1)] * 500]
        ],
    )
    result = sourcing.minimum_cost_supplier(spark, warehouse_dir)
    assert [row.s_acctbal for row in result.collect()] == [2, 2] + [1] * 98
    assert "row_number(), 100, Partial" in get_physical_plan(result)


@pytest.mark.parametrize(
    ("revenues", "winners"),
    [({1: 5, 2: 5, 9: 4}, [1, 2]), ({1: 5, 9: 6}, []), ({1: -2, 2: None}, [1])],
)
def test_top_supplier_keeps_ties_and_ranks_against_unknown_suppliers(
    spark, tmp_path, revenues, winners
):
    line_defaults = {"l_shipdate": "1996-02-01", "l_discount": 0}
    warehouse_dir = write_warehouse(
        tmp_path,
        supplier=[{"s_suppkey": 1}, {"s_suppkey": 2}],
        lineitem=[
            {"l_suppkey": key, "l_extendedprice": price, **line_defaults}
            for key, price in revenues.items()
        ],
    )
    tables_before = spark.catalog.listTables()
    assert [
        row.s_suppkey for row in sourcing.top_supplier(spark, warehouse_dir).collect()
    ] == winners
    assert spark.catalog.listTables() == tables_before


def test_small_quantity_revenue_excludes_exactly_one_fifth_of_mean(spark, tmp_path):
    quantities_by_part = {1: (1, 7, 7, None), 2: (0.99, 7, 7)}
    warehouse_dir = write_warehouse(
        tmp_path,
        part=[
            {"p_partkey": key, "p_brand": "BR-12", "p_container": "MED BOX"}
            for key in quantities_by_part
        ],
        lineitem=[
            {"l_partkey": key, "l_quantity": quantity, "l_extendedprice": 7 * key}
            for key, quantities in quantities_by_part.items()
            for quantity in quantities
        ],
    )
    assert rows(revenue.small_quantity_revenue(spark, warehouse_dir)) == [(2.0,)]


def test_promotion_effect_is_null_when_total_revenue_is_zero(spark, tmp_path):
    line_defaults = {"l_partkey": 1, "l_shipdate": "1996-09-01", "l_discount": 0}
    warehouse_dir = write_warehouse(
        tmp_path,
        part=[{"p_partkey": 1, "p_type": "PROMO"}],
        lineitem=[{"l_extendedprice": price, **line_defaults} for price in (5, -5)],
    )
    assert rows(revenue.promotion_effect(spark, warehouse_dir)) == [(None,)]


def test_product_profit_counts_duplicate_partsupp_rows_without_join_explosion(
    spark, tmp_path
):
    n_copies = 40_000
    line_item = {
        "l_orderkey": 1,
        "l_partkey": 1,
        "l_suppkey": 1,
        "l_quantity": 1,
        "l_extendedprice": 3,
        "l_discount": 0,
    }
    warehouse_dir = write_warehouse(
        tmp_path,
        **BASE_TABLE_ROWS,
        part=[{"p_partkey": 1, "p_name": "amber"}],
        supplier=[{"s_suppkey": 1, "s_nationkey": 0}],
        partsupp=[{"ps_partkey": 1, "ps_suppkey": 1, "ps_supplycost": 1}] * n_copies,
        orders=[{"o_orderkey": 1}],
        lineitem=[line_item] * n_copies,
    )
    assert rows(markets.product_profit(spark, warehouse_dir)) == [
        ("VELMARA", None, 2 * n_copies**2)
    ]


def test_suppliers_kept_waiting_requires_sole_late_supplier_of_multi_supplier_order(
    spark, tmp_path
):
    lines_by_order = {
        1: [(1, LATE_LINE_DATES), (1, LATE_LINE_DATES), (9, {})],
        2: [(1, LATE_LINE_DATES), (9, LATE_LINE_DATES)],
        3: [(1, LATE_LINE_DATES), (1, {})],
        4: [(1, {}), (9, LATE_LINE_DATES)],
    }
    warehouse_dir = write_warehouse(
        tmp_path,
        **BASE_TABLE_ROWS,
        supplier=[{"s_suppkey": 1, "s_nationkey": 0, "s_name": "slow"}],
        orders=[{"o_orderkey": key, "o_orderstatus": "F"} for key in lines_by_order],
        lineitem=[
            {"l_orderkey": order_key, "l_suppkey": supplier_key, **dates}
            for order_key, lines in lines_by_order.items()
            for supplier_key, dates in lines
        ],
    )
    assert rows(fulfilment.suppliers_kept_waiting(spark, warehouse_dir)) == [
        ("slow", 2)
    ]


def test_customer_distribution_treats_wildcards_as_literals(spark, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path,
        customer=[{"c_custkey": 1}],
        orders=[
            {"o_custkey": 1, "o_comment": comment}
            for comment in ("5% off_", "five off", "_ then %")
        ],
    )
    assert rows(
        customers.customer_distribution(spark, warehouse_dir, words=("%", "_"))
    ) == [(2, 1)]
