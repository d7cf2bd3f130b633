"""Denormalize all eight tables into one materialized wide table, so that recurring reports need no joins."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallydock.functions.dates import in_years
from tallydock.functions.money import line_profit, line_revenue, total_type
from tallydock.operators.geography import nations_with_region
from tallydock.operators.joins import broadcast_if_small, join_group_totals
from tallydock.operators.order_lines import count_distinct_lines, deduplicate_lines
from tallydock.schema import LINEITEM
from tallydock.sinks.scratch import scratch_path
from tallydock.sinks.staging import Staging
from tallydock.sources.storage import literal_glob
from tallydock.sources.warehouse import Warehouse, WarehouseSource, open_warehouse

TABLE_DIR = "order_lines"


def order_line_wide_table(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    target: str | None = None,
    ship_years: tuple[int, ...] | None = None,
) -> DataFrame:
    """Write one row per order line, with customer, supplier, product, revenue and profit, and return the table.

    Columns from unmatched joins are null. `<target>/order_lines` is partitioned by `ship_year`; if `ship_years` is
    given, only those partitions are rebuilt. Nothing is published unless each line appears exactly once.
    """
    warehouse = open_warehouse(spark, source)
    target = target or scratch_path(spark, "wide")
    lines = warehouse.lineitem
    if ship_years:
        lines = lines.filter(
            reduce(
                operator.or_,
                [in_years("l_shipdate", year, year) for year in ship_years],
            )
        )
    wide_table = denormalize_lines(lines, warehouse)
    reader = spark.read.schema(wide_table.schema)

    with Staging(spark, target) as staging:
        staging_path = staging.new_path()
        wide_table.write.partitionBy("ship_year").parquet(staging_path)
        _check_one_row_per_line(reader.parquet(literal_glob(staging_path)), lines)
        for partition in (
            {f"/ship_year={year}" for year in ship_years} if ship_years else [""]
        ):
            staging.storage.make_dir(staging_path + partition)
            staging.publish(
                staging_path + partition, TABLE_DIR + partition, replace=True
            )
    return reader.parquet(literal_glob(f"{target}/{TABLE_DIR}")).select(
        *wide_table.columns
    )


def denormalize_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build the wide table rows for `lines`.

    Product, supplier and offer are joined to the distinct (product, supplier) keys first, and customers to orders.
    The lines themselves are then shuffled for two joins instead of five.
    """
    nations = broadcast_if_small(
        nations_with_region(warehouse, "left").select("n_nationkey", "n_name", "r_name")
    )
    orders = warehouse.orders.join(
        warehouse.customer, col("o_custkey") == col("c_custkey"), "left"
    )
    join_keys = ["l_partkey", "l_suppkey"]
    costs = warehouse.partsupp.groupBy("ps_partkey", "ps_suppkey").agg(
        F.max("ps_supplycost")
    )
    product_suppliers = (
        lines.select(*join_keys)
        .distinct()
        .join(costs.toDF(*join_keys, "ps_supplycost"), join_keys, "left")
        .join(warehouse.part, col("l_partkey") == col("p_partkey"), "left")
        .join(warehouse.supplier, col("l_suppkey") == col("s_suppkey"), "left")
    )
    unique_lines = deduplicate_lines(
        lines, *join_keys, "l_shipdate", "l_quantity", "l_extendedprice", "l_discount"
    )
    lines_with_orders = unique_lines.join(
        orders, col("l_orderkey") == col("o_orderkey"), "left"
    )
    return (
        join_group_totals(lines_with_orders, product_suppliers, join_keys, "left")
        .join(
            nations.toDF("c_nationkey", "cust_nation", "cust_region"),
            "c_nationkey",
            "left",
        )
        .join(
            nations.toDF("s_nationkey", "supp_nation", "supp_region"),
            "s_nationkey",
            "left",
        )
        .select(
            *LINEITEM.key,
            F.year("l_shipdate").alias("ship_year"),
            "o_orderdate",
            "c_mktsegment",
            "cust_nation",
            "cust_region",
            "supp_nation",
            "supp_region",
            "p_brand",
            "p_type",
            line_revenue().cast(total_type(4)).alias("revenue"),
            line_profit().cast(total_type(4)).alias("profit"),
        )
    )


def _check_one_row_per_line(wide_table: DataFrame, lines: DataFrame) -> None:
    """Check that the row count equals the distinct line count. Outer joins drop no lines, so this rules out fan-out."""
    n_rows = wide_table.count()
    n_lines = count_distinct_lines(lines)
    if n_rows != n_lines:
        raise ValueError(
            f"{n_lines} order lines would give {n_rows} rows; look for repeated keys in the tables"
        )
