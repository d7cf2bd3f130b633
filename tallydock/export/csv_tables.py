"""Export tables as headerless CSV for lossless bulk loading into a relational database."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallydock.functions.delimited import csv_record
from tallydock.parallel import map_concurrently
from tallydock.schema import TABLES, Table
from tallydock.sinks.scratch import scratch_path
from tallydock.sinks.staging import write_once
from tallydock.sources.storage import literal_glob
from tallydock.sources.warehouse import WarehouseSource, open_warehouse

# Part files are not splittable on read, so limit each to a few tens of megabytes.
_PART_WRITE_OPTIONS = {"compression": "none", "maxRecordsPerFile": 500_000}


def export_table_csv(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    target: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write each table to the directory `<target>/<table>` as part files that can be bulk loaded in parallel.

    Null is written as an empty field and the empty string as `""`. Existing tables are skipped unless `overwrite` is
    set. Returns `table_name` and `csv_record` for every record in the target after the export.
    """
    warehouse = open_warehouse(spark, source)
    target = target or scratch_path(spark, "export")

    def export_table(table: Table) -> DataFrame:
        record = csv_record(table.fields).alias("csv_record")
        writer = (
            warehouse.read(table).select(record).write.options(**_PART_WRITE_OPTIONS)
        )
        write_once(spark, target, table.name, writer.text, overwrite=overwrite)
        return _read_fields(spark, target, table).select(
            lit(table.name).alias("table_name"), record
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, export_table, TABLES.values())
    )


def read_exported(spark: SparkSession, target: str, table: Table) -> DataFrame:
    """Read an exported table and cast its columns to their schema types."""
    raw_df = _read_fields(spark, target, table)
    return raw_df.select(
        *[col(field.name).cast(field.data_type) for field in table.fields]
    )


def _read_fields(spark: SparkSession, target: str, table: Table) -> DataFrame:
    """Read all fields as raw strings. Records may span lines, so each part file is read by a single task."""
    return spark.read.schema(
        ", ".join(f"{column} string" for column in table.columns)
    ).csv(
        literal_glob(f"{target}/{table.name}"),
        multiLine=True,
        lineSep="\n",
        escape='"',
        mode="FAILFAST",
        # Unquoted empty fields are always read as null. With the default nullValue, quoted ones would be too.
        nullValue=uuid.uuid4().hex,
    )
