"""Reports on customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    substring,
)

from tallydock.functions.conditions import contains_in_order
from tallydock.functions.dates import QUARTER, in_period
from tallydock.functions.money import line_revenue, total_type
from tallydock.operators.geography import customers_in, with_nation_names
from tallydock.operators.joins import filter_lines_by_order_key_range
from tallydock.sources.warehouse import WarehouseSource, open_warehouse


def returned_items(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    start: date = date(1996, 10, 1),
    limit: int = 20,
) -> DataFrame:
    """Return the top customers by revenue lost to returns, for orders placed in the quarter beginning at `start`.

    Contact details are joined after ranking to avoid shuffling the long customer string columns.
    """
    warehouse = open_warehouse(spark, source)
    orders = warehouse.orders.filter(in_period("o_orderdate", start, QUARTER)).select(
        "o_orderkey", "o_custkey"
    )
    join_condition = col("o_custkey") == col("c_custkey")
    lost_revenue = (
        filter_lines_by_order_key_range(
            warehouse.lineitem.filter(col("l_returnflag") == "R"), orders
        )
        .join(orders, col("l_orderkey") == col("o_orderkey"))
        .groupBy("o_custkey")
        .agg(F.sum(line_revenue()).alias("revenue"))
        .join(customers_in(warehouse, warehouse.nation), join_condition, "left_semi")
    )
    sort_order = [desc_nulls_last("revenue"), "o_custkey"]
    top_customers = warehouse.customer.join(
        lost_revenue.orderBy(sort_order).limit(limit), join_condition
    )
    return (
        with_nation_names(top_customers, warehouse.nation, n_name="c_nationkey")
        .orderBy(sort_order)
        .select(
            "c_custkey",
            "c_name",
            "revenue",
            "c_acctbal",
            "n_name",
            "c_address",
            "c_phone",
            "c_comment",
        )
        .limit(limit)
    )


def customer_distribution(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    words: tuple[str, str] = ("special", "requests"),
) -> DataFrame:
    """Return the distribution of customers by order count, including customers with zero orders.

    Orders are excluded if their comment is null or contains both `words` in the given order.
    """
    warehouse = open_warehouse(spark, source)
    order_counts = (
        warehouse.orders.filter(~contains_in_order("o_comment", *words))
        .groupBy("o_custkey")
        .agg(count("*").alias("n_orders"))
    )
    return (
        warehouse.customer.join(
            order_counts, col("c_custkey") == col("o_custkey"), "left"
        )
        .groupBy(coalesce("n_orders", lit(0)).alias("c_count"))
        .agg(count("*").alias("custdist"))
        .orderBy(desc("custdist"), desc("c_count"))
    )


def large_volume_customers(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    quantity: int = 300,
    limit: int = 100,
) -> DataFrame:
    """Return the highest-priced orders whose total quantity exceeds `quantity`, with their customers."""
    warehouse = open_warehouse(spark, source)
    large_orders = (
        warehouse.lineitem.groupBy("l_orderkey")
        .agg(F.sum("l_quantity").cast(total_type(2)).alias("sum_qty"))
        .filter(col("sum_qty") > quantity)
    )
    return (
        warehouse.orders.join(large_orders, col("o_orderkey") == col("l_orderkey"))
        .join(warehouse.customer, col("o_custkey") == col("c_custkey"))
        .select(
            "c_name",
            "c_custkey",
            "o_orderkey",
            "o_orderdate",
            "o_totalprice",
            "sum_qty",
        )
        .orderBy(
            desc_nulls_last("o_totalprice"), asc_nulls_last("o_orderdate"), "o_orderkey"
        )
        .limit(limit)
    )


def sales_opportunity(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    codes: tuple[str, ...] = ("10", "11", "13", "17", "18", "23", "29"),
) -> DataFrame:
    """Count customers with an above-average balance and no orders, and sum their balances, by phone country code.

    The average covers positive balances across all `codes`. The comparison is cross-multiplied to avoid rounding.
    """
    warehouse = open_warehouse(spark, source)
    balance = col("c_acctbal")
    customers_with_code = warehouse.customer.withColumn(
        "cntrycode", substring("c_phone", 1, 2)
    )
    customers = customers_with_code.filter(col("cntrycode").isin(*codes))
    in_credit = customers.filter(balance > 0)
    is_above_average = (
        balance * in_credit.agg(count("*")).scalar()
        > in_credit.agg(F.sum(balance)).scalar()
    )
    customers_with_orders = warehouse.orders.select("o_custkey").distinct()
    return (
        customers.filter(is_above_average)
        .join(customers_with_orders, col("c_custkey") == col("o_custkey"), "left_anti")
        .groupBy("cntrycode")
        .agg(
            count("*").alias("numcust"),
            F.sum(balance).cast(total_type(2)).alias("totacctbal"),
        )
        .orderBy("cntrycode")
    )
