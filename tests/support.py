"""Helpers that build small inputs and compare results with DuckDB."""

from __future__ import annotations

import math
import random
import zlib
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock import schema
from tallydock.sinks.staging import Staging
from tallydock.sources.raw import ENTRIES_DDL, LINES_DDL

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}

# Spark settings that make small inputs use the same execution paths as large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "1000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "8192",
}
SMALL_BLOCK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "1",
}


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', hive_partitioning = false)"
        )
    return connection


def rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def sort_rows(records) -> list[tuple]:
    return sorted(
        records,
        key=lambda record: [
            repr(value) for value in record if not isinstance(value, float)
        ],
    )


def assert_same_rows(actual, expected, ordered=False):
    """Assert that the rows match, comparing floats within a tolerance and all other values exactly."""
    if not ordered:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql, folder, ordered=False) -> list[tuple]:
    """Assert that column names, types and rows match DuckDB's result for `sql`, and return the rows."""
    relation = connect_duckdb(folder).sql(sql)
    types = [
        SPARK_TYPE_NAMES.get(str(duckdb_type), str(duckdb_type).lower())
        for duckdb_type in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, types))
    actual = rows(df)
    assert_same_rows(actual, relation.fetchall(), ordered)
    return actual


def coerce_field_value(field, value):
    if value is not None and field.data_type == schema.MONEY:
        return Decimal(str(value))
    if isinstance(value, str) and field.data_type == schema.DATE:
        return date.fromisoformat(value)
    return value


def make_arrow_table(table, records) -> pa.Table:
    """Build an Arrow table from dicts using the schema of `table`. Missing columns are null."""
    assert all(set(record) <= set(table.columns) for record in records)
    typed_records = [
        {
            field.name: coerce_field_value(field, record.get(field.name))
            for field in table.fields
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_records, to_arrow_schema(table.struct))


def write_warehouse(folder: Path, **records_by_table) -> str:
    """Write a warehouse folder from rows keyed by table name. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in schema.TABLES.items():
        pq.write_table(
            make_arrow_table(table, records_by_table.get(name, [])),
            folder / f"wh_{name}.parquet",
        )
    return str(folder)


def write_files(root: Path, files: dict[str, str]) -> str:
    """Write each file's content verbatim under `root`. A name ending in a slash creates a directory."""
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        path = root / name
        if name.endswith("/"):
            path.mkdir(parents=True, exist_ok=True)
        else:
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode())
    return str(root)


def text_of(path: Path) -> str:
    return path.read_bytes().decode()


def read_visible_files(root: Path) -> dict[str, str]:
    """Return file contents under `root` keyed by relative path, excluding `_quarantine/` and `_replaced/`."""
    files = {
        path.relative_to(root).as_posix(): path
        for path in root.rglob("*")
        if path.is_file()
    }
    return {
        name: text_of(path)
        for name, path in files.items()
        if not name.startswith(("_quarantine/", "_replaced/"))
    }


def write_archive(folder: Path, files: dict[str, list[str]]) -> str:
    """Write an archive from lines keyed by `folder/file_name`. Modification times increase in the order given."""
    folder.mkdir(parents=True, exist_ok=True)
    entries, lines = [], []
    for hour, (path, texts) in enumerate(files.items()):
        file_id = zlib.crc32(path.encode())
        parent, _, name = path.rstrip("/").rpartition("/")
        entries.append(
            (
                file_id,
                parent,
                name,
                path.endswith("/"),
                datetime(2020, 1, 1) + timedelta(hours=hour),
            )
        )
        lines += [(file_id, 3 * index - 5, text) for index, text in enumerate(texts)]
    random.Random(0).shuffle(lines)
    for name, records, ddl in (
        ("raw_files", entries, ENTRIES_DDL),
        ("raw_lines", lines, LINES_DDL),
    ):
        struct = StructType.fromDDL(ddl)
        table = pa.Table.from_pylist(
            [dict(zip(struct.names, record)) for record in records],
            to_arrow_schema(struct),
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def get_physical_plan(df) -> str:
    """Return the physical plan. After an action on `df`, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def name_of(job) -> str:
    return job.__name__


def to_csv_line(fields) -> str:
    """Join fields with commas, quoting only those that contain a comma or a quote."""
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set(',"') else field
        for field in fields
    )


def get_file_mtimes(root: Path) -> dict[str, int]:
    """Return the modification time of each file under `root`, keyed by relative path."""
    return {
        path.relative_to(root).as_posix(): path.stat().st_mtime_ns
        for path in root.rglob("*")
        if path.is_file()
    }


@contextmanager
def stopping_before(prefix: str):
    """Interrupt the block when it is about to publish an output whose name begins with `prefix`."""
    original_publish = Staging.publish

    def publish_or_interrupt(staging, staged, name, **options):
        if name.startswith(prefix):
            raise KeyboardInterrupt
        original_publish(staging, staged, name, **options)

    with patch.object(Staging, "publish", publish_or_interrupt), pytest.raises(
        KeyboardInterrupt
    ):
        yield
