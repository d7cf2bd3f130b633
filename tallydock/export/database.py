"""DDL generation and constraint checks for loading the warehouse into a relational database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    isnull,
    length,
    lit,
    when,
)

from tallydock.schema import TABLES, Field, Table
from tallydock.sources.warehouse import Warehouse, WarehouseSource, open_warehouse


def create_table_statement(table: Table) -> str:
    """Return the standard SQL CREATE TABLE statement for a table."""
    return (
        f"CREATE TABLE {table.name} (\n"
        + ",\n".join(map(_column_definition, table.fields))
        + "\n);"
    )


def _column_definition(field: Field) -> str:
    sql_type = (
        f"VARCHAR({field.width})"
        if field.is_text
        else field.data_type.simpleString().upper()
    )
    return f"    {field.name} {sql_type}" + ("" if field.nullable else " NOT NULL")


def filter_loadable_rows(warehouse: Warehouse) -> Warehouse:
    """Filter out the rows reported by `unloadable_rows`. A single such row would abort an entire bulk load."""
    return Warehouse(lambda table: warehouse.read(table).filter(is_loadable(table)))


def is_loadable(table: Table) -> Column:
    """Return whether a row satisfies the table's NOT NULL and string length constraints."""
    return _first_invalid_column_index(table).isNull()


def unloadable_rows(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Report the rows that violate the table definitions so that they can be corrected.

    Each row is identified by `table_name` and `key_text`, with its first invalid column and that column's `fault`:
    `null` or `too_long`.
    """
    warehouse = open_warehouse(spark, source)

    def find_violations(table: Table) -> DataFrame:
        invalid_index = col("offender")
        is_null = get(array(*map(isnull, table.columns)), invalid_index)
        return (
            warehouse.read(table)
            .withColumn("offender", _first_invalid_column_index(table))
            .filter(invalid_index.isNotNull())
            .select(
                lit(table.name).alias("table_name"),
                concat_ws("|", *table.key).alias("key_text"),
                get(lit(table.columns), invalid_index).alias("column_name"),
                when(is_null, "null").otherwise("too_long").alias("fault"),
            )
        )

    return reduce(DataFrame.union, map(find_violations, TABLES.values()))


def _first_invalid_column_index(table: Table) -> Column:
    """Return the index of the first column that violates its constraints, or null if all are valid."""

    def violates_constraints(field: Field) -> Column:
        too_long = length(field.name) > field.width if field.is_text else lit(False)
        return too_long if field.nullable else isnull(field.name) | too_long

    return coalesce(
        *[
            when(violates_constraints(field), index)
            for index, field in enumerate(table.fields)
        ]
    )
