"""Access to the eight typed warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallydock import schema
from tallydock.schema import Table
from tallydock.sources.storage import literal_glob


def table_dir(table: Table) -> str:
    """Return the name of the table's Parquet file or directory within a warehouse folder."""
    return f"wh_{table.name}.parquet"


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table_dir(table)}"


@dataclass(frozen=True)
class Warehouse:
    """The eight warehouse tables. Pass a custom `read` function to report on catalog tables or filtered DataFrames."""

    read: Callable[[Table], DataFrame]

    @property
    def region(self) -> DataFrame:
        return self.read(schema.REGION)

    @property
    def nation(self) -> DataFrame:
        return self.read(schema.NATION)

    @property
    def part(self) -> DataFrame:
        return self.read(schema.PART)

    @property
    def supplier(self) -> DataFrame:
        return self.read(schema.SUPPLIER)

    @property
    def partsupp(self) -> DataFrame:
        return self.read(schema.PARTSUPP)

    @property
    def customer(self) -> DataFrame:
        return self.read(schema.CUSTOMER)

    @property
    def orders(self) -> DataFrame:
        return self.read(schema.ORDERS)

    @property
    def lineitem(self) -> DataFrame:
        return self.read(schema.LINEITEM)


WarehouseSource = str | Warehouse


def open_warehouse(spark: SparkSession, source: WarehouseSource) -> Warehouse:
    """Open a warehouse folder using the declared table schemas, or return `source` if it is already a `Warehouse`."""
    if isinstance(source, Warehouse):
        return source

    def read_table(table: Table) -> DataFrame:
        df = spark.read.schema(table.ddl).parquet(
            literal_glob(table_path(source, table))
        )
        return df.selectExpr(*table.columns)

    return Warehouse(read_table)
