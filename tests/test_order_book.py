"""Tests for streaming order book updates as files arrive. All records, including the malformed one, are synthetic."""

from __future__ import annotations

import os
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tallydock.sinks.keyed import KeyedTable
from tallydock.streaming.order_book import stream_order_book
from tests.support import rows, write_files

SECONDS_PER_MONTH = 30 * 86_400


def order(order_key: object, status: str, price: int, order_date: str) -> str:
    return f"{order_key}|1|{status}|{price}|{order_date}|5-LOW|clerk|0|note|\n"


def make_lineitem_record(order_key: int, line_no: object, price: int) -> str:
    return f"{order_key}|1|1|{line_no}|1|{price}|0.50|0|N|O|1996-01-01|1996-01-01|1996-01-01|NONE|AIR|note|\n"


# Ordered by modification time, oldest first.
FILES = {
    "full/lineitem.tbl": make_lineitem_record(1, 1, 10)
    + make_lineitem_record(1, 2, 99)
    + make_lineitem_record(1, 2, 20)
    + make_lineitem_record(3, 1, 8)
    + make_lineitem_record(9, 1, 500),
    "full/orders.tbl": order(1, "O", 100, "1996-01-31")
    + order(2, "o ", 7, "1996-01-01")
    + "cut|\n",
    "delta_b/orders.tbl": order("01", "F", 110, "1996-02-01")
    + order(3, "F", 5, "1996-02-29"),
    "delta_a 100%/lineitem.tbl": make_lineitem_record(1, "01", 40),
    "other/orders.tbl": order(4, "F", 1, "1996-02-01"),
}
UNCORRECTED_ROW = (date(1996, 1, 1), "o ", 1, 7, 0, 0)
EXPECTED_FINAL_ROWS = [UNCORRECTED_ROW, (date(1996, 2, 1), "F", 2, 115, 3, 34)]


def land_and_run(spark, tmp_path, *file_names: str) -> list[tuple]:
    root = write_files(tmp_path / "in", {name: FILES[name] for name in file_names})
    for name in file_names:
        mtime = 1_600_000_000 + list(FILES).index(name) * SECONDS_PER_MONTH
        os.utime(f"{root}/{name}", (mtime, mtime))
    return sorted(
        rows(
            stream_order_book(
                spark, root, target=str(tmp_path / "out"), files_per_batch=2
            )
        )
    )


def test_line_items_join_late_arriving_orders_and_reflect_updates(spark, tmp_path):
    assert land_and_run(spark, tmp_path) == []
    assert land_and_run(spark, tmp_path, "full/lineitem.tbl") == []
    assert land_and_run(spark, tmp_path, "full/orders.tbl") == [
        (date(1996, 1, 1), "O", 1, 100, 2, 15),
        UNCORRECTED_ROW,
    ]
    assert land_and_run(spark, tmp_path, *list(FILES)[2:]) == EXPECTED_FINAL_ROWS
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert rows(quarantine_df.select("folder", "file_name", "rejection.line_text")) == [
        ("full", "orders.tbl", "cut|")
    ]


def test_late_arriving_files_do_not_overwrite_newer_records(spark, tmp_path):
    land_and_run(spark, tmp_path, *list(FILES)[2:])
    assert land_and_run(spark, tmp_path, *list(FILES)[:2]) == EXPECTED_FINAL_ROWS


def test_batch_replay_after_failure_between_commits_is_idempotent(spark, tmp_path):
    land_and_run(spark, tmp_path, *list(FILES)[:2])
    with patch.object(
        KeyedTable, "upsert", side_effect=RuntimeError("crash")
    ), pytest.raises(StreamingQueryException):
        land_and_run(spark, tmp_path, *list(FILES)[2:])
    assert land_and_run(spark, tmp_path) == EXPECTED_FINAL_ROWS
