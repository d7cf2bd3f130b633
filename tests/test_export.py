"""Test exports by reading them back with Spark and DuckDB."""

from __future__ import annotations

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tallydock import schema
from tallydock.export.csv_tables import export_table_csv, read_exported
from tallydock.export.database import (
    create_table_statement,
    filter_loadable_rows,
    unloadable_rows,
)
from tallydock.export.tbl_files import export_tbl_round_trip
from tallydock.sources.warehouse import Warehouse, open_warehouse
from tests.samples import EDGE_CASE_TEXTS, TBL_UNSAFE_TEXTS
from tests.support import assert_same_rows, rows, text_of, write_files, write_warehouse


def test_any_text_round_trips_through_csv(spark, tmp_path):
    texts = (None, *EDGE_CASE_TEXTS, *TBL_UNSAFE_TEXTS)
    records = [(1, name, comment) for name in texts for comment in texts]
    folder = write_warehouse(
        tmp_path / "in",
        region=[dict(zip(schema.REGION.columns, record)) for record in records],
    )
    export_table_csv(spark, folder, target=str(tmp_path / "out"))
    assert_same_rows(
        rows(read_exported(spark, str(tmp_path / "out"), schema.REGION)), records
    )


def test_database_imports_loadable_rows_unchanged(spark, odd_dir, tmp_path):
    warehouse = open_warehouse(spark, odd_dir)
    export_table_csv(spark, filter_loadable_rows(warehouse), target=str(tmp_path))
    rejected_counts = dict(
        rows(unloadable_rows(spark, warehouse).groupBy("table_name").count())
    )
    connection = duckdb.connect()
    for name, table in schema.TABLES.items():
        connection.execute(create_table_statement(table))
        dialect = """HEADER false, AUTO_DETECT false, QUOTE '"', ESCAPE '"', NEW_LINE '\\n', ALLOW_QUOTED_NULLS false"""
        connection.execute(
            f"COPY {name} FROM '{tmp_path}/{name}/part-*' (FORMAT csv, {dialect})"
        )
        loaded_rows = connection.table(name).fetchall()
        assert_same_rows(loaded_rows, rows(filter_loadable_rows(warehouse).read(table)))
        assert (
            len(loaded_rows) + rejected_counts.get(name, 0)
            == warehouse.read(table).count()
        )


def test_export_overwrites_only_when_requested(spark, tmp_path):
    def export_region(name: str, **options) -> list[tuple]:
        folder = write_warehouse(
            tmp_path / name,
            region=[{"r_regionkey": -1, "r_name": name, "r_comment": ""}],
        )
        return rows(
            export_table_csv(spark, folder, target=str(tmp_path / "out"), **options)
        )

    assert export_region("old") == export_region("skipped") == [("region", '-1,old,""')]
    assert export_region("new", overwrite=True) == [("region", '-1,new,""')]


def test_failed_export_leaves_no_partial_table(spark, odd_dir, tmp_path):
    source_warehouse = open_warehouse(spark, odd_dir)
    failing_df = source_warehouse.part.filter(
        assert_true(col("p_partkey") < 30).isNull()
    )
    warehouse = Warehouse(
        lambda table: (
            failing_df if table is schema.PART else source_warehouse.read(table)
        )
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        export_table_csv(spark, warehouse, target=str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == set(schema.TABLES) - {"part"}


def test_tbl_round_trip_reports_data_loss(spark, tmp_path):
    comments = ("ä", "", None, "a|b")
    folder = write_warehouse(
        tmp_path / "in",
        region=[{"r_regionkey": 1, "r_comment": text} for text in comments],
    )
    report = rows(export_tbl_round_trip(spark, folder, target=str(tmp_path / "out")))
    assert report[:2] == [("region", 3, 1, 17, 1), ("nation", 0, 0, 0, 0)]
    assert text_of(tmp_path / "out/region/00000000/region.tbl") == "1||ä|\n1|||\n1|||\n"
    assert "a|b" in text_of(tmp_path / "out/_quarantine/region/00000000.json")

    tampered_dir = write_files(
        tmp_path / "tampered", {"region/0/region.tbl": "1|ä||\n1|||\n1|||\n"}
    )
    assert rows(export_tbl_round_trip(spark, folder, target=tampered_dir))[0] == (
        "region",
        3,
        1,
        17,
        2,
    )
