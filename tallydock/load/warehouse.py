"""Load folders of `.tbl` files into all eight tables. The target can be passed to any report as its warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    lit,
    map_from_arrays,
    substring_index,
    unix_date,
)

from tallydock.functions.money import total_type
from tallydock.load.tables import LoadedTable
from tallydock.parallel import map_concurrently
from tallydock.schema import DATE, TABLES, Field, Table
from tallydock.sources.inline import create_inline_df
from tallydock.sources.storage import FileEntry
from tallydock.sources.text_files import TBL, list_files


def load_warehouse(
    spark: SparkSession,
    root: str,
    target: str,
    *,
    suffix: str = TBL,
    overwrite: bool = False,
) -> list[LoadedTable]:
    """Load the files under `root` into their tables. See `LoadedTable.load` for handling of already loaded files."""
    return load_files(
        spark,
        list_files(spark, root, suffix),
        target,
        suffix=suffix,
        overwrite=overwrite,
    )


def load_files(
    spark: SparkSession,
    files: Sequence[FileEntry],
    target: str,
    *,
    suffix: str = TBL,
    tables: Iterable[Table] = TABLES.values(),
    overwrite: bool = False,
) -> list[LoadedTable]:
    """Load `tables` concurrently, matching each file to its table by name."""

    def load(table: Table) -> LoadedTable:
        return LoadedTable(spark, target, table).load(
            files, suffix, overwrite=overwrite
        )

    return map_concurrently(spark, load, tables)


def read_quarantined_lines(tables: Iterable[LoadedTable]) -> DataFrame:
    """Return all rejected lines for `tables`, with the source file, rejection reason and invalid column."""
    return reduce(DataFrame.union, [table.rejected() for table in tables])


def control_totals(spark: SparkSession, tables: Sequence[LoadedTable]) -> DataFrame:
    """Return loaded and rejected counts and a control total per file and column, for reconciliation with the source.

    All metrics are computed from the stored tables. Dates are summed as days since the Unix epoch, strings by length.
    """
    file_keys = ["folder", "table_name"]
    loaded = {
        (entry.folder, loaded_table.table)
        for loaded_table in tables
        for entry in loaded_table.files().values()
    }
    file_columns_df = create_inline_df(
        spark,
        [
            (folder, table.name, column)
            for folder, table in loaded
            for column in table.columns
        ],
        "folder string, table_name string, column_name string",
    )
    rejected_counts_df = (
        read_quarantined_lines(tables)
        .groupBy("folder", substring_index("file_name", ".", 1).alias("table_name"))
        .agg(count("*").alias("n_rejected"))
    )
    return (
        file_columns_df.join(
            reduce(DataFrame.union, map(_column_sums, tables)),
            [*file_keys, "column_name"],
            "left",
        )
        .join(rejected_counts_df, file_keys, "left")
        .select(*file_columns_df.columns, "n_loaded", "n_rejected", "control_total")
        .fillna(0)
    )


def _column_sums(loaded: LoadedTable) -> DataFrame:
    table = loaded.table
    sums = array(
        *[F.sum(_control_value(field)).cast(total_type(2)) for field in table.fields]
    )
    return (
        loaded.rows()
        .groupBy("folder", lit(table.name).alias("table_name"))
        .agg(
            count("*").alias("n_loaded"),
            map_from_arrays(lit(table.columns), sums).alias("totals"),
        )
        .select(
            "folder",
            "table_name",
            "n_loaded",
            explode("totals").alias("column_name", "control_total"),
        )
    )


def _control_value(field: Field) -> Column:
    if field.is_text:
        return length(field.name)
    if field.data_type == DATE:
        return unix_date(field.name)
    return col(field.name).cast(total_type(2))
