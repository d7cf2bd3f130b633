"""Reports on open orders and late deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    when,
)

from tallydock.functions.conditions import is_late
from tallydock.functions.dates import QUARTER, YEAR, in_period
from tallydock.functions.money import line_revenue
from tallydock.operators.geography import nations_named, suppliers_in
from tallydock.operators.joins import filter_lines_by_order_key_range
from tallydock.operators.order_lines import count_sole_late_lines
from tallydock.sources.warehouse import WarehouseSource, open_warehouse

# Order priorities that count as high.
HIGH_PRIORITIES = ("1-URGENT", "2-HIGH")


def shipping_priority(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    segment: str = "MARINE",
    day: date = date(1996, 3, 15),
    limit: int = 10,
) -> DataFrame:
    """Return a market segment's top orders placed before `day`, ranked by unshipped revenue as of that day."""
    warehouse = open_warehouse(spark, source)
    customers = warehouse.customer.filter(col("c_mktsegment") == segment)
    orders = warehouse.orders.filter(col("o_orderdate") < day)
    segment_orders = orders.join(
        customers, col("o_custkey") == col("c_custkey"), "left_semi"
    )
    return (
        filter_lines_by_order_key_range(
            warehouse.lineitem.filter(col("l_shipdate") > day), orders
        )
        .groupBy("l_orderkey")
        .agg(F.sum(line_revenue()).alias("revenue"))
        .join(segment_orders, col("l_orderkey") == col("o_orderkey"))
        .select("l_orderkey", "revenue", "o_orderdate", "o_shippriority")
        .orderBy(desc_nulls_last("revenue"), "o_orderdate", "l_orderkey")
        .limit(limit)
    )


def order_priority_check(
    spark: SparkSession, source: WarehouseSource, *, start: date = date(1996, 7, 1)
) -> DataFrame:
    """Count orders placed in the quarter beginning at `start` that have at least one late line, by order priority."""
    warehouse = open_warehouse(spark, source)
    orders = warehouse.orders.filter(in_period("o_orderdate", start, QUARTER)).select(
        "o_orderkey", "o_orderpriority"
    )
    late_lines = filter_lines_by_order_key_range(
        warehouse.lineitem.filter(is_late()), orders
    )
    return (
        orders.join(
            late_lines.select("l_orderkey").distinct(),
            col("o_orderkey") == col("l_orderkey"),
        )
        .groupBy("o_orderpriority")
        .agg(count("*").alias("order_count"))
        .orderBy(asc_nulls_last("o_orderpriority"))
    )


def shipping_modes(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    modes: tuple[str, ...] = ("MAIL", "SHIP"),
    start: date = date(1996, 1, 1),
) -> DataFrame:
    """Count lines received in the year beginning at `start` that shipped on time but arrived late, by shipping mode.

    High- and low-priority orders are counted separately; a null priority counts as neither.
    """
    warehouse = open_warehouse(spark, source)
    delayed_in_transit = warehouse.lineitem.filter(
        col("l_shipmode").isin(*modes)
        & in_period("l_receiptdate", start, YEAR)
        & (col("l_shipdate") < col("l_commitdate"))
        & is_late()
    )
    line_counts = delayed_in_transit.groupBy("l_orderkey", "l_shipmode").agg(
        count("*").alias("n_lines")
    )
    orders = warehouse.orders.select(
        "o_orderkey", col("o_orderpriority").isin(*HIGH_PRIORITIES).alias("is_high")
    )
    is_high_priority = col("is_high")
    n_lines = col("n_lines")
    return (
        orders.join(line_counts, col("o_orderkey") == col("l_orderkey"))
        .groupBy("l_shipmode")
        .agg(
            F.sum(when(is_high_priority, n_lines).otherwise(0)).alias(
                "high_line_count"
            ),
            F.sum(when(~is_high_priority, n_lines).otherwise(0)).alias(
                "low_line_count"
            ),
        )
        .orderBy("l_shipmode")
    )


def suppliers_kept_waiting(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    nation: str = "VELMARA",
    limit: int = 100,
) -> DataFrame:
    """Rank a nation's supplier names by late lines on completed multi-supplier orders where only they were late."""
    warehouse = open_warehouse(spark, source)
    suppliers = suppliers_in(warehouse, nations_named(warehouse, nation))
    return (
        count_sole_late_lines(warehouse.lineitem, warehouse.orders)
        .join(suppliers, col("l_suppkey") == col("s_suppkey"))
        .groupBy("s_name")
        .agg(F.sum("n_sole_late").alias("numwait"))
        .orderBy(desc("numwait"), asc_nulls_last("s_name"))
        .limit(limit)
    )
