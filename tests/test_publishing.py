"""Tests for multi-table writes: publishing a consistent warehouse and archiving orders."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tallydock import schema
from tallydock.export.consistent import (
    _classify_rows,
    publish_consistent_warehouse,
    read_quarantined_rows,
)
from tallydock.operators import joins
from tallydock.plans.archive import ARCHIVE, LIVE, OrderStores, archive_old_orders
from tallydock.session import changed_settings
from tallydock.sources.warehouse import open_warehouse
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    rows,
    stopping_before,
    write_warehouse,
)

DEFAULTS_BY_TYPE = {"string": "x", "date": "1996-01-01"}


def make_valid_row(table: str, **overrides) -> dict:
    """Build a valid row for the table, with all keys set to 1 unless overridden."""
    fields = schema.TABLES[table].fields
    return {
        field.name: DEFAULTS_BY_TYPE.get(field.data_type.simpleString(), 1)
        for field in fields
    } | overrides


def test_quarantine_cascades_through_foreign_keys(spark, tmp_path):
    tables = {name: [make_valid_row(name)] for name in schema.TABLES}
    tables["customer"].append(make_valid_row("customer", c_custkey=2, c_phone="9" * 16))
    tables["orders"] += [
        make_valid_row("orders", o_orderkey=2, o_custkey=2),
        make_valid_row("orders", o_orderkey=2**63 - 1),
    ]
    tables["part"].append(make_valid_row("part", p_partkey=2, p_size=None))
    tables["partsupp"].append(make_valid_row("partsupp", ps_partkey=2))
    tables["lineitem"] += [
        make_valid_row("lineitem"),
        *[make_valid_row("lineitem", l_orderkey=2)] * 3,
    ]
    tables["lineitem"] += [
        make_valid_row("lineitem", l_linenumber=2, l_partkey=2),
        make_valid_row("lineitem", l_orderkey=9, l_tax=None),
    ]
    counts = publish_consistent_warehouse(
        spark, write_warehouse(tmp_path / "in", **tables), target=str(tmp_path)
    )
    assert {row[0]: row[1:] for row in rows(counts)} == dict.fromkeys(
        schema.TABLES, (0, 0, 0, 1, 1)
    ) | {
        "customer": (0, 1, 0, 1, 1),
        "orders": (0, 0, 1, 2, 2**63),
        "part": (0, 1, 0, 1, 1),
        "partsupp": (0, 0, 1, 1, 1),
        "lineitem": (3, 1, 2, 1, 1),
    }
    quarantined = read_quarantined_rows(
        spark, f"{tmp_path}/published", schema.LINEITEM
    ).select("l_orderkey", "outcome", "n_rows")
    assert sorted(rows(quarantined)) == [
        (1, "orphaned", 1),
        (1, "repeated", 1),
        (2, "orphaned", 1),
        (2, "repeated", 2),
        (9, "unloadable", 1),
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/published/wh_lineitem.parquet").columns
        == schema.LINEITEM.columns
    )


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate large tables."""
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", 0)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("name", ["partsupp", "orders", "lineitem"])
def test_full_rows_are_shuffled_once_without_broadcast_joins(
    spark, tmp_path, no_broadcasts, capsys, name
):
    warehouse = open_warehouse(
        spark,
        write_warehouse(
            tmp_path,
            **{
                table_name: [make_valid_row(table_name)] for table_name in schema.TABLES
            },
        ),
    )
    table = schema.TABLES[name]
    _classify_rows(warehouse.read(table), table, warehouse).explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert sum("_comment" in columns for columns in shuffles) == 1


def test_line_items_with_duplicate_or_null_keys_are_classified_individually(
    spark, tmp_path, no_broadcasts
):
    tables = {name: [make_valid_row(name)] for name in schema.TABLES}
    tables["orders"].append(make_valid_row("orders", o_comment="y"))
    tables["lineitem"] += [
        make_valid_row("lineitem", l_comment="y"),
        make_valid_row("lineitem", l_suppkey=2),
    ]
    tables["lineitem"] += [
        make_valid_row("lineitem", l_orderkey=2, l_partkey=2),
        make_valid_row("lineitem", l_partkey=None),
    ] * 3
    counts = publish_consistent_warehouse(
        spark, write_warehouse(tmp_path / "in", **tables), target=str(tmp_path)
    )
    assert ("lineitem", 4, 1, 2, 2, 2) in rows(counts)
    quarantined = read_quarantined_rows(spark, f"{tmp_path}/published", schema.LINEITEM)
    assert_same_rows(
        rows(
            quarantined.select(
                "l_orderkey", "l_partkey", "l_suppkey", "outcome", "n_rows"
            )
        ),
        [
            (1, 1, 2, "orphaned", 1),
            (2, 2, 1, "orphaned", 1),
            (2, 2, 1, "repeated", 2),
            (1, None, 1, "unloadable", 1),
            (1, None, 1, "repeated", 2),
        ],
    )


def test_publish_is_atomic_and_output_is_consistent(spark, tiny_dir, tmp_path):
    with stopping_before("published"):
        publish_consistent_warehouse(spark, tiny_dir, target=str(tmp_path))
    assert list(tmp_path.iterdir()) == []
    initial_counts = rows(
        publish_consistent_warehouse(spark, tiny_dir, target=str(tmp_path))
    )
    republished_counts = rows(
        publish_consistent_warehouse(spark, f"{tmp_path}/published")
    )
    assert sorted(republished_counts) == sorted(
        (name, 0, 0, 0, *published) for name, _, _, _, *published in initial_counts
    )


def test_archive_moves_orders_and_their_line_items_atomically(spark, tmp_path):
    order_dates = {
        1: "1993-06-01",
        2: "1994-02-14",
        3: "1994-02-15",
        4: "1997-01-01",
        5: None,
    }
    orders = [
        make_valid_row("orders", o_orderkey=key, o_orderdate=order_date)
        for key, order_date in order_dates.items()
    ]
    line_items = [
        make_valid_row("lineitem", l_orderkey=key, l_discount=0.25)
        for key in (1, 2, 2, 3, 4, 5, 6)
    ]
    source = write_warehouse(tmp_path / "in", orders=orders, lineitem=line_items)
    target = tmp_path / "out"

    def verify_and_get_archived_keys() -> tuple[list[int], list[int]]:
        original = open_warehouse(spark, source)
        stores = OrderStores(spark, str(target)).open(original)
        for table in (schema.ORDERS, schema.LINEITEM):
            combined = stores[LIVE].read(table).union(stores[ARCHIVE].read(table))
            assert_same_rows(rows(combined), rows(original.read(table)))
        return tuple(
            sorted(row[0] for row in rows(df))
            for df in (stores[ARCHIVE].orders, stores[ARCHIVE].lineitem)
        )

    with stopping_before("v00000002"):
        archive_old_orders(spark, source, target=str(target))
    assert verify_and_get_archived_keys() == ([], [])
    totals = {
        row[:2]: row[2:]
        for row in rows(archive_old_orders(spark, source, target=str(target)))
    }
    assert verify_and_get_archived_keys() == ([1, 2], [1, 2, 2])
    assert (totals[ARCHIVE, 1994], totals[LIVE, None]) == (
        (1, 2, 1, 1.5),
        (1, 2, 1, 1.5),
    )
    assert not list(target.glob("v00000002/*/*1997"))

    mtimes_before = get_file_mtimes(target)
    archive_old_orders(spark, source, target=str(target))
    assert get_file_mtimes(target) == mtimes_before
    archive_old_orders(spark, source, target=str(target), cutoff=date(1995, 1, 1))
    assert verify_and_get_archived_keys() == ([1, 2, 3], [1, 2, 2, 3])
