"""Partition a copy of the warehouse by quarter, so that quarterly and yearly reports scan only the relevant data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallydock.functions.dates import quarter_start
from tallydock.parallel import map_concurrently
from tallydock.schema import LINEITEM, ORDERS, TABLES, Table
from tallydock.sinks.scratch import scratch_path
from tallydock.sinks.staging import write_once
from tallydock.sources.warehouse import WarehouseSource, open_warehouse, table_dir

# The date column that most reports filter on, for each of the two fact tables.
LAYOUT_COLUMNS = {ORDERS: "o_orderdate", LINEITEM: "l_shipdate"}


def arrange_by_quarter(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    target: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Copy the warehouse to `target` with orders and lines partitioned by quarter, and return row counts per quarter.

    Loads write rows in arrival order, so a few late-arriving rows widen every file's date range to years and defeat
    data skipping on Parquet min/max statistics. The copy restores data skipping, and any report can use `target` as
    its warehouse. Existing tables are skipped unless `overwrite` is set.
    """
    warehouse = open_warehouse(spark, source)
    target = target or scratch_path(spark, "warehouse")

    def copy_table(table: Table) -> None:
        df = warehouse.read(table)
        writer = df.write
        if table in LAYOUT_COLUMNS:
            # Rebalancing splits a large quarter across tasks, whereas repartitioning would send it to a single task.
            rebalanced = df.withColumn(
                "quarter", quarter_start(LAYOUT_COLUMNS[table])
            ).hint("rebalance", "quarter")
            writer = rebalanced.sortWithinPartitions(
                "quarter", *table.key
            ).write.partitionBy("quarter")
        write_once(spark, target, table_dir(table), writer.parquet, overwrite=overwrite)

    map_concurrently(spark, copy_table, TABLES.values())
    output = open_warehouse(spark, target)
    quarters = [
        output.read(table).select(
            lit(table.name).alias("table_name"),
            quarter_start(column).alias("quarter_start"),
        )
        for table, column in LAYOUT_COLUMNS.items()
    ]
    return (
        reduce(DataFrame.union, quarters)
        .groupBy("table_name", "quarter_start")
        .agg(count("*").alias("n_rows"))
    )
