"""Tests for typed loads and quarantining of rejected records. The malformed lines are synthetic."""

from __future__ import annotations

import os
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallydock import schema
from tallydock.load import deliveries
from tallydock.load.deliveries import upsert_order_deliveries
from tallydock.load.loose_parquet import load_loose_parquet
from tallydock.load.recovery import recover_damaged_lines
from tallydock.load.tables import load_table
from tallydock.load.warehouse import (
    control_totals,
    load_warehouse,
    read_quarantined_lines,
)
from tallydock.session import changed_settings
from tallydock.sources.raw import scan_folders
from tallydock.sources.warehouse import open_warehouse
from tests.support import (
    assert_same_rows,
    rows,
    stopping_before,
    write_archive,
    write_files,
)


def make_order_record(
    order_key: object, comment: str, order_date: str = "1996-01-01"
) -> str:
    return f"{order_key}|1|O|1.00|{order_date}|5-LOW|clerk|0|{comment}|"


def test_warehouse_load_accounts_for_every_line(spark, tmp_path):
    files = {
        "a/region.tbl": "1|ÄB||\r\n1|ÄB||\r\n2||note|\r\n",
        "b/region.tbl": "",
        "b/orders.tbl": "\n".join(
            [make_order_record(2**63 - 1, "x", "1970-01-03")] * 2
        ),
        "b/Nation.tbl": "ignored|\n",
    }
    tables = load_warehouse(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    totals = {(row[0], row[2]): row[3:] for row in rows(control_totals(spark, tables))}
    assert len(totals) == 3 + 3 + 9
    assert [totals["a", column] for column in schema.REGION.columns] == [
        (2, 1, 2),
        (2, 1, 4),
        (2, 1, 0),
    ]
    assert totals["b", "r_name"] == (0, 0, 0)
    assert (totals["b", "o_orderkey"], totals["b", "o_orderdate"]) == (
        (2, 0, 2**64 - 2),
        (2, 0, 4),
    )
    assert rows(read_quarantined_lines(tables)) == [
        ("a", "region.tbl", "2||note|", "missing_value", "r_name")
    ]
    warehouse = open_warehouse(spark, str(tmp_path / "out"))
    assert (rows(warehouse.region), rows(warehouse.nation)) == (
        [(1, "ÄB", None)] * 2,
        [],
    )


def test_rerun_loads_only_new_files(spark, tmp_path):
    root = write_files(tmp_path / "in", {"a/region.tbl": "1|A||\nbad\n"})
    target = str(tmp_path / "out")
    load_table(spark, root, schema.REGION, target)
    assert load_table(spark, root, schema.REGION, target).n_added == 0
    write_files(tmp_path / "in", {"b/region.tbl": "2|B||\n"})
    loaded = load_table(spark, root, schema.REGION, target)
    assert_same_rows(rows(loaded.rows()), [("a", 1, "A", None), ("b", 2, "B", None)])
    assert loaded.rejected().count() == 1


def test_modified_file_requires_overwrite_to_replace_its_rows(spark, tmp_path):
    files = {"a/region.tbl": "1|A||\nbad\n", "b/region.tbl": "2|B||\nworse\n"}
    root = write_files(tmp_path / "in", files)
    target = str(tmp_path / "out")
    load_table(spark, root, schema.REGION, target)
    for content, expected_keys in (
        ("1|A||\nbad\n3|C||\n", [1, 2, 3]),
        ("4|A||\nbad\n5|C||\n", [2, 4, 5]),
    ):
        write_files(tmp_path / "in", {"a/region.tbl": content})
        with pytest.raises(ValueError, match="a/region.tbl has changed"):
            load_table(spark, root, schema.REGION, target)
        with stopping_before("wh_region.parquet"):
            load_table(spark, root, schema.REGION, target, overwrite=True)
        loaded = load_table(spark, root, schema.REGION, target, overwrite=True)
        assert (
            sorted(row.r_regionkey for row in loaded.rows().collect()) == expected_keys
        )
        assert sorted(row.line_text for row in loaded.rejected().collect()) == [
            "bad",
            "worse",
        ]
    assert load_table(spark, root, schema.REGION, target).n_added == 0


def test_part_and_partsupp_loads_enforce_schema(spark, tmp_path):
    part_template = '007| nut |"M"|BR-11|NULL|{size}|SM BOX|{price}|a\\b|\n'
    raw_values = [
        ("-5", "1.5"),
        ("-5", "1.5"),
        ("2147483648", "1"),
        ("5", "1.005"),
        ("5", ""),
    ]
    files = {
        "part.tbl": "".join(
            part_template.format(size=size, price=price) for size, price in raw_values
        ),
        "partsupp.tbl": "\ufeff1|2|3|4|x|\n1|2|3|4|x|\n1|2| 3|4|x|\n1|2|3|4||\n1|2|3|4|x",
    }
    tables = load_warehouse(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    warehouse = open_warehouse(spark, str(tmp_path / "out"))
    assert (
        rows(warehouse.part)
        == [(7, " nut ", '"M"', "BR-11", "NULL", -5, "SM BOX", Decimal("1.50"), "a\\b")]
        * 2
    )
    assert rows(warehouse.partsupp) == [(1, 2, 3, 4, "x")]
    assert_same_rows(
        rows(read_quarantined_lines(tables).select("reason", "column_name")),
        [
            *[
                ("bad_value", "p_size"),
                ("bad_value", "p_retailprice"),
                ("missing_value", "p_retailprice"),
            ],
            *[
                ("bad_value", "ps_partkey"),
                ("bad_value", "ps_availqty"),
                ("missing_value", "ps_comment"),
            ],
            ("too_few_fields", None),
        ],
    )


def test_loads_files_with_same_name_from_different_folders(spark, tmp_path):
    write_files(
        tmp_path / "in",
        {"monday/region.tbl": "1|A||\n", "tuesday/region.tbl": "2|B||\n"},
    )
    for source in ("in/monday", "in/tuesday", "in"):
        loaded = load_table(
            spark, str(tmp_path / source), schema.REGION, str(tmp_path / "out")
        )
    assert sorted(row.r_regionkey for row in loaded.rows().collect()) == [1, 2]


def test_retry_after_failure_before_commit_creates_no_duplicates(spark, tmp_path):
    root = write_files(tmp_path / "in", {"a/region.tbl": "1|A||\nbad\n"})
    target = str(tmp_path / "out")
    with stopping_before("wh_region.parquet"):
        load_table(spark, root, schema.REGION, target)
    assert rows(open_warehouse(spark, target).region) == []
    loaded = load_table(spark, root, schema.REGION, target)
    assert (loaded.rows().count(), loaded.rejected().count()) == (1, 1)


def test_preserves_dates_before_gregorian_cutover(spark, tmp_path):
    dates = ("0001-01-01", "0996-03-01", "1582-10-10", "9999-12-31")
    root = write_files(
        tmp_path / "in",
        {"orders.tbl": "\n".join(make_order_record(1, "x", day) for day in dates)},
    )
    orders_df = load_table(spark, root, schema.ORDERS, str(tmp_path / "out")).rows()
    assert sorted(row.o_orderdate.isoformat() for row in orders_df.collect()) == list(
        dates
    )


def test_csv_load_applies_same_validation_rules(spark, tmp_path):
    root = write_files(
        tmp_path / "in", {"f/region.csv": '1,"A, ""B""",\\\n2,A, B,x\n3,C,"cut'}
    )
    loaded = load_table(spark, root, schema.REGION, str(tmp_path / "out"), ".csv")
    assert rows(loaded.rows()) == [("f", 1, 'A, "B"', "\\")]
    assert sorted(row.reason for row in loaded.rejected().collect()) == [
        "bad_quoting",
        "too_many_fields",
    ]


def test_float_amounts_are_rounded_from_shortest_decimal_representation(
    spark, tmp_path
):
    valid_amounts = {
        1.005: "1.01",
        -1.005: "-1.01",
        2.675: "2.68",
        0.004: "0.00",
        9999999999999.99: "9999999999999.99",
    }
    invalid_amounts = [None, float("nan"), float("inf"), 9999999999999.996]
    amounts = [*valid_amounts, *invalid_amounts]
    ship_timestamps = [datetime(1969, 12, 31, 23, 30, tzinfo=UTC)] * len(amounts)
    pq.write_table(
        pa.table({"l_quantity": amounts, "l_shipdate": ship_timestamps}),
        tmp_path / "lineitem.parquet",
    )
    with changed_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        typed_rows = rows(
            load_loose_parquet(spark, str(tmp_path), target=str(tmp_path / "out"))
        )
    assert_same_rows(
        typed_rows,
        [(Decimal(amount), date(1969, 12, 31)) for amount in valid_amounts.values()],
    )
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out/quarantine/lineitem")
    ).select("rejection.*")
    reasons = sorted(rows(quarantine_df.select("reason", "column_name")))
    assert reasons == [("bad_value", "l_quantity")] * 3 + [
        ("missing_value", "l_quantity")
    ]


DELIVERIES = {
    "full": [
        make_order_record(1, "first"),
        make_order_record(2, "first"),
        make_order_record(2, "second"),
    ],
    "delta_b": [
        make_order_record("01", "corrected"),
        make_order_record(3, "new"),
        make_order_record(2, ""),
    ],
    "delta_a": [make_order_record(3, "latest")],
}
EXPECTED_MERGED_ROWS = [
    (1, "corrected", "delta_b"),
    (2, "second", "full"),
    (3, "latest", "delta_a"),
]


def ingest_and_merge(spark, tmp_path, folder: str) -> list[tuple]:
    root = write_files(
        tmp_path / "in", {f"{folder}/orders.tbl": "\n".join(DELIVERIES[folder])}
    )
    mtime = 1_600_000_000 + list(DELIVERIES).index(folder)
    os.utime(f"{root}/{folder}/orders.tbl", (mtime, mtime))
    orders_df = upsert_order_deliveries(
        spark, scan_folders(spark, root), target=str(tmp_path / "out")
    )
    return sorted(rows(orders_df.select("o_orderkey", "o_comment", "source_folder")))


def test_upsert_handles_out_of_order_and_duplicate_deliveries(spark, tmp_path):
    for folder in ("delta_a", "full", "delta_b", "full"):
        merged_rows = ingest_and_merge(spark, tmp_path, folder)
    assert merged_rows == EXPECTED_MERGED_ROWS
    assert len(list(tmp_path.glob("out/orders/v*"))) == 3


def test_single_order_upsert_rewrites_one_partition(spark, tmp_path):
    def upsert_orders(folder: str, keys: range) -> dict:
        delivery = {
            f"{folder}/orders.tbl": "\n".join(
                make_order_record(key, folder) for key in keys
            )
        }
        source = scan_folders(spark, write_files(tmp_path / "in", delivery))
        merged_df = upsert_order_deliveries(
            spark, source, target=f"{tmp_path}/out", orders_per_part=200
        )
        assert merged_df.count() == merged_df.select("o_orderkey").distinct().count()
        return dict(rows(merged_df.groupBy("o_comment").count()))

    def count_rows_per_partition(version: int) -> list[int]:
        return [
            len(pq.read_table(partition))
            for partition in tmp_path.glob(f"out/orders/v{version:08d}/part=*")
        ]

    upsert_orders("full", range(-(10**12), 10**12, 2 * 10**9))
    assert (
        len(count_rows_per_partition(1)) == 10
        and max(count_rows_per_partition(1)) <= 200
    )
    assert upsert_orders("delta_1", range(1)) == {"full": 999, "delta_1": 1}
    assert (
        len(count_rows_per_partition(2)) == 1 and count_rows_per_partition(2)[0] <= 200
    )
    assert upsert_orders("delta_2", range(10**13, 10**13 + 500)) == {
        "full": 999,
        "delta_1": 1,
        "delta_2": 500,
    }
    assert (
        sum(count_rows_per_partition(3)) <= 700
        and max(count_rows_per_partition(3)) <= 200
    )


def test_interrupted_upsert_preserves_committed_orders(spark, tmp_path):
    ingest_and_merge(spark, tmp_path, "full")
    with stopping_before("v00000002"):
        ingest_and_merge(spark, tmp_path, "delta_b")
    committed_df = deliveries.read_orders(spark, str(tmp_path / "out"))
    assert sorted(rows(committed_df.select("o_orderkey", "o_comment"))) == [
        (1, "first"),
        (2, "second"),
    ]
    assert ingest_and_merge(spark, tmp_path, "delta_a") == EXPECTED_MERGED_ROWS
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert rows(quarantine_df.select("folder", "file_name", "rejection.reason")) == [
        ("delta_b", "orders.tbl", "missing_value")
    ]


def test_recovery_splits_concatenated_records_and_adds_trailing_delimiters(
    spark, tmp_path
):
    archive = write_archive(
        tmp_path,
        {"f/region.tbl": ["0|ok||", "1|A|a|2|B|b", "3|C|c", "4|D|", "5|E|e|x|", ""]},
    )
    assert sorted(
        rows(
            recover_damaged_lines(spark, archive).select(
                "line_text", "record_no", "repair"
            )
        )
    ) == [
        ("1|A|a|", 1, "unglued"),
        ("2|B|b|", 2, "closed"),
        ("3|C|c|", 1, "closed"),
    ]
