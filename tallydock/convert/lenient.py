"""Lenient conversion that keeps every record and sets unparseable fields to null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.convert.pieces import convert_files_to_parts, list_part_files
from tallydock.convert.recipes import TYPED
from tallydock.operators.parsing import parse_leniently
from tallydock.schema import Table
from tallydock.sources.text_files import CSV, list_files, read_lines


def convert_typed(
    spark: SparkSession,
    root: str,
    table: Table,
    target: str,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Convert a table's `.tbl` files under `root` using its schema, writing unparseable fields as empty values.

    Each file becomes a directory of CSV part files in `target`. Returns the output read back, with `folder` and the
    table's typed columns.
    """
    sources = [
        source for source in list_files(spark, root) if source.stem == table.name
    ]
    run = convert_files_to_parts(
        spark, sources, target, overwrite=overwrite, recipe=TYPED
    ).complete()
    return parse_leniently(
        read_lines(spark, list_part_files(spark, run, CSV)), table, CSV
    ).select("folder", *table.columns)
