"""Variants of the standard sales reports that cover every parameter combination in a single run."""

from __future__ import annotations

from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, try_divide, year

from tallydock.functions.conditions import is_small_quantity
from tallydock.functions.dates import in_years
from tallydock.functions.money import line_revenue, per_year, ratio
from tallydock.operators.geography import with_nation_names
from tallydock.reports.revenue import DISCOUNT_TOLERANCE
from tallydock.sinks.scratch import materialize
from tallydock.sources.inline import create_inline_df
from tallydock.sources.warehouse import WarehouseSource, open_warehouse

SWEEP_YEARS = tuple(range(1992, 1999))
SWEEP_DISCOUNTS = tuple(Decimal(percent) / 100 for percent in range(2, 10))


def revenue_change_sweep(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    years: tuple[int, ...] = SWEEP_YEARS,
    discounts: tuple[Decimal, ...] = SWEEP_DISCOUNTS,
    quantity_limits: tuple[int, ...] = (12, 24, 36),
) -> DataFrame:
    """Compute `revenue_change` for every combination of ship year, discount and quantity limit, including empty ones.

    Order lines are scanned once and pre-aggregated by year, discount and quantity before joining the parameter grid.
    """
    years = sorted(set(years))
    discounts = sorted(set(discounts))
    limits = sorted(set(quantity_limits))
    rate = col("l_discount")
    quantity = col("l_quantity")
    line_totals = (
        open_warehouse(spark, source)
        .lineitem.filter(
            in_years("l_shipdate", years[0], years[-1]) & (quantity < limits[-1])
        )
        .groupBy(year("l_shipdate").alias("ship_year"), rate, quantity)
        .agg(count("*").alias("n_lines"), F.sum("l_extendedprice").alias("price"))
    )
    matching_discounts = F.filter(
        lit(discounts), lambda discount: F.abs(discount - rate) <= DISCOUNT_TOLERANCE
    )
    results = (
        line_totals.withColumn("discount", explode(matching_discounts))
        .withColumn(
            "quantity_limit",
            explode(F.filter(lit(limits), lambda limit: quantity < limit)),
        )
        .groupBy("ship_year", "discount", "quantity_limit")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum(col("price") * rate).alias("revenue"),
        )
    )
    param_grid = create_inline_df(
        spark,
        product(years, discounts, limits),
        "ship_year int, discount decimal(15,2), quantity_limit int",
    )
    return param_grid.join(results, param_grid.columns, "left").fillna({"n_lines": 0})


def market_share_matrix(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return each supplier nation's revenue and market share per order year and customer nation."""
    warehouse = open_warehouse(spark, source)
    dated_orders = warehouse.orders.filter(col("o_orderdate").isNotNull())
    orders = dated_orders.join(warehouse.customer, col("o_custkey") == col("c_custkey"))
    nation_pair_revenue = (
        warehouse.lineitem.join(
            warehouse.supplier, col("l_suppkey") == col("s_suppkey")
        )
        .join(orders, col("l_orderkey") == col("o_orderkey"))
        .groupBy(year("o_orderdate").alias("o_year"), "c_nationkey", "s_nationkey")
        .agg(F.sum(line_revenue()).alias("revenue"))
    )
    market_window = Window.partitionBy("o_year", "cust_nation")
    return (
        with_nation_names(
            nation_pair_revenue,
            warehouse.nation,
            cust_nation="c_nationkey",
            supp_nation="s_nationkey",
        )
        .groupBy("o_year", "cust_nation", "supp_nation")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn(
            "mkt_share", ratio(col("revenue"), F.sum("revenue").over(market_window))
        )
    )


def small_quantity_by_brand(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute `small_quantity_revenue` for every brand and container, with total and small-quantity line counts.

    Lines are pre-filtered against an upper bound on all products' mean quantities before the per-product join.
    """
    warehouse = open_warehouse(spark, source)
    group_keys = ["p_brand", "p_container"]
    quantity_sum = col("units")
    quantity_count = col("n_known")
    product_stats = materialize(
        warehouse.lineitem.groupBy("l_partkey")
        .agg(
            F.sum("l_quantity").alias("units"),
            count("l_quantity").alias("n_known"),
            count("*").alias("n_lines"),
        )
        .join(
            warehouse.part.select(col("p_partkey").alias("l_partkey"), *group_keys),
            "l_partkey",
        )
    )
    mean_upper_bound = product_stats.agg(
        F.max(floor(try_divide(quantity_sum, quantity_count))) + 1
    ).scalar()
    small_quantity_lines = (
        warehouse.lineitem.filter(is_small_quantity(mean_upper_bound, lit(1)))
        .join(product_stats, "l_partkey")
        .filter(is_small_quantity(quantity_sum, quantity_count))
        .select(*group_keys, "l_extendedprice", lit(True).alias("is_small"))
    )
    return (
        product_stats.select(*group_keys, "n_lines")
        .unionByName(small_quantity_lines, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count("is_small").alias("n_small"),
            per_year(F.sum("l_extendedprice")).alias("avg_yearly"),
        )
    )
