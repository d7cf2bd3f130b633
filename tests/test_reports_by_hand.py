"""Report tests on small synthetic datasets, with expected results calculated by hand from the business rules."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallydock.reports import customers, fulfilment, markets, revenue, sourcing
from tests.support import rows, write_warehouse

VELMARA, QUORRIN, ESTOR, NOWHERE = 0, 1, 2, 99


def table(columns: str, *values: tuple, **common_fields) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in values
    ]


def make_rows_per_nation(key_column: str, nation_column: str) -> list[dict]:
    """Build one supplier or customer row per nation, using the nation key as its primary key."""
    return [
        {key_column: nation_key, nation_column: nation_key}
        for nation_key in (VELMARA, QUORRIN, ESTOR, NOWHERE)
    ]


@pytest.fixture
def answer(spark, tmp_path):
    base_tables = {
        "region": table("r_regionkey r_name", (0, "ARVENIA"), (1, "BOREL")),
        "nation": table(
            "n_nationkey n_name n_regionkey",
            (0, "VELMARA", 0),
            (1, "QUORRIN", 1),
            (2, "ESTOR", 0),
        ),
        "supplier": make_rows_per_nation("s_suppkey", "s_nationkey"),
        "customer": make_rows_per_nation("c_custkey", "c_nationkey"),
    }
    return lambda report, **tables: rows(
        report(spark, write_warehouse(tmp_path, **base_tables | tables))
    )


def test_shipping_priority_excludes_cutoff_date_and_breaks_ties_by_date(answer):
    actual = answer(
        fulfilment.shipping_priority,
        customer=table("c_custkey c_mktsegment", (1, "MARINE"), (2, "MARINE ")),
        orders=table(
            "o_orderkey o_custkey o_orderdate",
            *[(1, 1, "1996-03-14"), (2, 1, "1996-03-01"), (3, 1, "1996-03-01")],
            *[(4, 1, "1996-03-15"), (5, 2, "1996-03-01")],
        ),
        lineitem=table(
            "l_orderkey l_shipdate l_extendedprice",
            *[
                (1, "1996-03-16", 10),
                (1, "1996-03-16", 10),
                (1, "1996-03-15", 500),
                (2, "1997-01-01", 20),
            ],
            *[(3, "1996-03-16", None), (4, "1996-03-16", 500), (5, "1996-03-16", 500)],
            l_discount=0.1,
        ),
    )
    march_1 = date(1996, 3, 1)
    march_14 = date(1996, 3, 14)
    assert actual == [
        (2, 18, march_1, None),
        (1, 18, march_14, None),
        (3, None, march_1, None),
    ]


def test_order_priority_counts_each_order_once_and_keeps_null_group(answer):
    actual = answer(
        fulfilment.order_priority_check,
        orders=table(
            "o_orderkey o_orderdate o_orderpriority",
            *[
                (1, "1996-07-01", "A"),
                (2, "1996-10-01", "A"),
                (3, "1996-08-01", "A"),
                (4, "1996-09-30", None),
            ],
        ),
        lineitem=table(
            "l_orderkey l_receiptdate",
            *[
                (1, "1997-01-02"),
                (1, "1997-01-03"),
                (2, "1997-01-02"),
                (3, "1997-01-01"),
                (3, None),
                (4, "1997-01-02"),
            ],
            l_commitdate="1997-01-01",
        ),
    )
    assert actual == [("A", 1), (None, 1)]


def test_local_supplier_volume_requires_same_nation_not_just_same_region(answer):
    actual = answer(
        markets.local_supplier_volume,
        orders=table(
            "o_orderkey o_custkey o_orderdate",
            *[(1, VELMARA, "1996-01-01"), (2, VELMARA, "1997-01-01")],
            *[(3, QUORRIN, "1996-05-05"), (4, ESTOR, "1996-12-31")],
        ),
        lineitem=table(
            "l_orderkey l_suppkey l_extendedprice",
            *[(1, VELMARA, 4), (1, VELMARA, 4), (1, ESTOR, 100)],
            *[(2, VELMARA, 100), (3, QUORRIN, 100), (4, ESTOR, None)],
            l_discount=0.25,
        ),
    )
    assert actual == [("VELMARA", 6), ("ESTOR", None)]


def test_volume_shipping_includes_both_directions_and_excludes_domestic_shipments(
    answer,
):
    actual = answer(
        markets.volume_shipping,
        orders=table("o_orderkey o_custkey", (1, VELMARA), (2, QUORRIN)),
        lineitem=table(
            "l_orderkey l_suppkey l_shipdate l_extendedprice",
            *[
                (1, QUORRIN, "1995-01-01", 1),
                (2, VELMARA, "1996-12-31", 2),
                (2, VELMARA, "1996-01-01", 4),
            ],
            *[
                (1, VELMARA, "1995-06-01", 8),
                (1, QUORRIN, "1997-01-01", 16),
                (1, ESTOR, "1995-06-01", 32),
            ],
            l_discount=0,
        ),
    )
    assert actual == [("QUORRIN", "VELMARA", 1995, 1), ("VELMARA", "QUORRIN", 1996, 6)]


def test_market_share_excludes_suppliers_with_unknown_nation_and_can_be_zero(answer):
    actual = answer(
        markets.national_market_share,
        part=table(
            "p_partkey p_type", (1, "BASIC COATED ZINC"), (2, "BASIC COATED TIN")
        ),
        orders=table(
            "o_orderkey o_custkey o_orderdate",
            *[
                (1, ESTOR, "1995-01-01"),
                (2, VELMARA, "1996-12-31"),
                (3, QUORRIN, "1995-01-01"),
            ],
        ),
        lineitem=table(
            "l_orderkey l_partkey l_suppkey l_extendedprice",
            *[
                (1, 1, VELMARA, 1),
                (1, 1, QUORRIN, 3),
                (1, 1, NOWHERE, 50),
                (1, 2, VELMARA, 50),
                (3, 1, VELMARA, 50),
            ],
            (2, 1, ESTOR, 7),
            l_discount=0,
        ),
    )
    assert actual == [(1995, 0.25), (1996, 0.0)]


def test_returned_items_requires_known_nation_and_breaks_ties_by_lowest_key(answer):
    actual = answer(
        customers.returned_items,
        orders=table(
            "o_orderkey o_custkey o_orderdate",
            *[
                (1, ESTOR, "1996-10-01"),
                (2, ESTOR, "1997-01-01"),
                (3, QUORRIN, "1996-12-31"),
            ],
            *[(4, NOWHERE, "1996-11-01"), (5, VELMARA, "1996-11-01")],
        ),
        lineitem=table(
            "l_orderkey l_returnflag l_extendedprice",
            *[
                (1, "R", 3),
                (1, "R", 3),
                (1, "r", 50),
                (2, "R", 50),
                (3, "R", 6),
                (4, "R", 50),
                (5, "R", None),
            ],
            l_discount=0,
        ),
    )
    assert [(row[0], row[2], row[4]) for row in actual] == [
        (1, 6, "QUORRIN"),
        (2, 6, "ESTOR"),
        (0, None, "VELMARA"),
    ]


def test_important_stock_excludes_value_equal_to_threshold(answer):
    # The nation's total stock value is 100 and there are four suppliers overall, so the threshold is 25.
    actual = answer(
        sourcing.important_stock,
        partsupp=table(
            "ps_partkey ps_suppkey ps_availqty ps_supplycost",
            *[
                (1, VELMARA, 5, 5),
                (2, VELMARA, 1, 25.01),
                (3, VELMARA, 2, 10),
                (3, VELMARA, 2, 10),
            ],
            *[(4, VELMARA, 1, 9.99), (5, VELMARA, None, 9), (1, QUORRIN, 1000, 1)],
        ),
    )
    assert actual == [(3, 40), (2, Decimal("25.01"))]


def test_shipping_modes_returns_zero_counts_for_null_priority(answer):
    actual = answer(
        fulfilment.shipping_modes,
        orders=table(
            "o_orderkey o_orderpriority", (1, "2-HIGH"), (2, "2-high"), (3, None)
        ),
        lineitem=table(
            "l_orderkey l_shipmode l_shipdate",
            *[
                (1, "MAIL", "1995-12-30"),
                (1, "MAIL", "1995-12-30"),
                (2, "MAIL", "1995-12-30"),
            ],
            *[
                (1, "MAIL", "1995-12-31"),
                (9, "MAIL", "1995-12-30"),
                (3, "SHIP", "1995-12-30"),
            ],
            l_commitdate="1995-12-31",
            l_receiptdate="1996-01-01",
        ),
    )
    assert actual == [("MAIL", 2, 1), ("SHIP", 0, 0)]


def test_supplier_relationship_includes_unknown_suppliers_and_null_comments(answer):
    actual = answer(
        sourcing.supplier_relationship,
        part=table(
            "p_partkey p_brand p_type",
            *[
                (1, "BR-11", "TIN"),
                (2, "BR-11", "TIN"),
                (3, None, "TIN"),
                (4, "BR-11", "PROMO COATED TIN"),
            ],
            p_size=3,
        ),
        supplier=table(
            "s_suppkey s_comment",
            (1, None),
            (2, "Customer\nComplaints"),
            (3, "Complaints, Customer"),
        ),
        partsupp=table(
            "ps_partkey ps_suppkey",
            (1, 1),
            (1, 1),
            (2, 1),
            (1, 2),
            (2, 3),
            (2, 77),
            (3, 5),
            (4, 5),
        ),
    )
    assert actual == [("BR-11", "TIN", 3, 3)]


def test_large_volume_customers_excludes_quantity_equal_to_threshold(answer):
    actual = answer(
        customers.large_volume_customers,
        orders=table(
            "o_orderkey o_custkey o_totalprice",
            (1, 1, 9),
            (2, 1, None),
            (3, 1, 5),
            (4, 77, 9),
        ),
        lineitem=table(
            "l_orderkey l_quantity",
            (1, 300),
            (1, None),
            (2, 300.01),
            (3, 200),
            (3, 200),
            (4, 999),
        ),
    )
    assert actual == [
        (None, 1, 3, None, 5, 400),
        (None, 1, 2, None, None, Decimal("300.01")),
    ]


def test_discounted_revenue_bands_are_inclusive_and_matched_independently(answer):
    actual = answer(
        revenue.discounted_revenue,
        part=table(
            "p_partkey p_brand p_container p_size",
            *[(1, "BR-11", "SM PKG", 5), (2, "BR-13", "LG BOX", 15)],
            *[(3, "BR-11", "MED BOX", 1), (4, "BR-12", "MED BOX", 11)],
        ),
        lineitem=table(
            "l_partkey l_quantity l_shipmode l_extendedprice",
            *[(1, 1, "AIR", 1), (1, 11, "AIR REG", 2), (2, 30, "AIR", 4)],
            *[
                (1, 11.01, "AIR", 8),
                (1, 5, "AIR ", 16),
                (2, 11, "AIR", 32),
                (3, 10, "AIR", 64),
                (4, 10, "AIR", 128),
            ],
            l_shipinstruct="DELIVER IN PERSON",
            l_discount=0,
        ),
    )
    assert actual == [(7,)]


def test_potential_promotion_excludes_stock_at_threshold_and_does_not_sum_duplicates(
    answer,
):
    supplier_names = ("half", "more", "unsold", "no quantity", "more")
    actual = answer(
        sourcing.potential_promotion,
        part=table("p_partkey p_name", (1, "amber nut")),
        supplier=table(
            "s_suppkey s_name", *enumerate(supplier_names), s_nationkey=VELMARA
        ),
        partsupp=table(
            "ps_suppkey ps_availqty",
            (0, 5),
            (0, 5),
            (1, 5),
            (2, 5),
            (3, 5),
            (4, 1),
            ps_partkey=1,
        ),
        lineitem=table(
            "l_suppkey l_quantity l_shipdate",
            *[
                (0, 5, "1996-01-01"),
                (0, 5, "1996-12-31"),
                (1, 9.99, "1996-06-01"),
                (1, 50, "1997-01-01"),
            ],
            *[(3, None, "1996-06-01"), (4, 0, "1996-06-01")],
            l_partkey=1,
        ),
    )
    assert actual == [("more", None), ("more", None)]


def test_sales_opportunity_excludes_balance_equal_to_mean(answer):
    # The positive balances for the selected country codes are 1, 20, 21, 28 and 30, so their mean is 20.
    actual = answer(
        customers.sales_opportunity,
        customer=table(
            "c_custkey c_phone c_acctbal",
            *[
                (1, "10-1", 1),
                (2, "10-2", 20),
                (3, "10-3", 21),
                (4, "29-4", 28),
                (5, "29-5", 30),
            ],
            *[(6, "10-6", 0), (7, "10-7", -99), (8, " 10-8", 500), (9, None, 500)],
        ),
        orders=table("o_orderkey o_custkey", (1, 5)),
    )
    assert actual == [("10", 1, 21), ("29", 1, 28)]
