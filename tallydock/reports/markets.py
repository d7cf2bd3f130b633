"""Reports on trade between nations.

Order lines are joined without pre-aggregation, so each join has its own shuffle directly below both inputs. Spark's
skew join optimization needs this plan shape to split a hot key's partition across tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, when, year

from tallydock.functions.dates import YEAR, in_period, in_years
from tallydock.functions.money import line_profit, line_revenue, share
from tallydock.operators.geography import (
    customers_in,
    nations_named,
    nations_of_region,
    suppliers_in,
    with_nation_names,
)
from tallydock.operators.joins import filter_lines_by_order_key_range
from tallydock.operators.offers import deduplicate_offers
from tallydock.sources.warehouse import WarehouseSource, open_warehouse


def local_supplier_volume(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    region: str = "ARVENIA",
    start: date = date(1996, 1, 1),
) -> DataFrame:
    """Return domestic sales revenue for each nation in `region`, for orders placed in the year beginning at `start`."""
    warehouse = open_warehouse(spark, source)
    nations = nations_of_region(warehouse, region)
    orders = warehouse.orders.filter(in_period("o_orderdate", start, YEAR)).select(
        "o_orderkey", "o_custkey"
    )
    is_local_supplier = (col("l_suppkey") == col("s_suppkey")) & (
        col("c_nationkey") == col("s_nationkey")
    )
    local_lines = (
        filter_lines_by_order_key_range(warehouse.lineitem, orders)
        .join(orders, col("l_orderkey") == col("o_orderkey"))
        .join(customers_in(warehouse, nations), col("o_custkey") == col("c_custkey"))
        .join(suppliers_in(warehouse, nations), is_local_supplier)
    )
    return (
        with_nation_names(local_lines, warehouse.nation, n_name="s_nationkey")
        .groupBy("n_name")
        .agg(F.sum(line_revenue()).alias("revenue"))
        .orderBy(desc_nulls_last("revenue"), "n_name")
    )


def volume_shipping(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    nations: tuple[str, str] = ("VELMARA", "QUORRIN"),
    years: tuple[int, int] = (1995, 1996),
) -> DataFrame:
    """Return revenue from shipments between two nations by direction and year, over the inclusive range `years`."""
    warehouse = open_warehouse(spark, source)
    first_nation, second_nation = nations
    partner_nation = when(col("supp_nation") == first_nation, second_nation).otherwise(
        first_nation
    )
    selected_nations = nations_named(warehouse, *nations)
    shipped_lines = warehouse.lineitem.filter(in_years("l_shipdate", *years))
    trade_lines = (
        shipped_lines.join(
            suppliers_in(warehouse, selected_nations),
            col("l_suppkey") == col("s_suppkey"),
        )
        .join(warehouse.orders, col("l_orderkey") == col("o_orderkey"))
        .join(
            customers_in(warehouse, selected_nations),
            col("o_custkey") == col("c_custkey"),
        )
    )
    return (
        with_nation_names(
            trade_lines,
            selected_nations,
            supp_nation="s_nationkey",
            cust_nation="c_nationkey",
        )
        .filter(col("cust_nation") == partner_nation)
        .groupBy("supp_nation", "cust_nation", year("l_shipdate").alias("l_year"))
        .agg(F.sum(line_revenue()).alias("revenue"))
        .orderBy("supp_nation", "cust_nation", "l_year")
    )


def national_market_share(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    nation: str = "VELMARA",
    region: str = "ARVENIA",
    product_type: str = "BASIC COATED ZINC",
    years: tuple[int, int] = (1995, 1996),
) -> DataFrame:
    """Return a supplier nation's share of `product_type` revenue from customers in `region`, by order year."""
    warehouse = open_warehouse(spark, source)
    products = warehouse.part.filter(col("p_type") == product_type).select("p_partkey")
    market_lines = (
        warehouse.lineitem.join(products, col("l_partkey") == col("p_partkey"))
        .join(
            warehouse.orders.filter(in_years("o_orderdate", *years)),
            col("l_orderkey") == col("o_orderkey"),
        )
        .join(
            customers_in(warehouse, nations_of_region(warehouse, region)),
            col("o_custkey") == col("c_custkey"),
        )
        .join(warehouse.supplier, col("l_suppkey") == col("s_suppkey"))
    )
    return (
        with_nation_names(market_lines, warehouse.nation, n_name="s_nationkey")
        .groupBy(year("o_orderdate").alias("o_year"))
        .agg(share(line_revenue(), col("n_name") == nation).alias("mkt_share"))
        .orderBy("o_year")
    )


def product_profit(
    spark: SparkSession, source: WarehouseSource, *, name_part: str = "amber"
) -> DataFrame:
    """Return profit by supplier nation and order year for products whose name contains `name_part`.

    If an offer is duplicated, its matching lines are counted once per occurrence.
    """
    warehouse = open_warehouse(spark, source)
    products = warehouse.part.filter(col("p_name").contains(name_part)).select(
        "p_partkey"
    )
    offers = (
        deduplicate_offers(warehouse.partsupp, "ps_supplycost")
        .join(products, col("ps_partkey") == col("p_partkey"), "left_semi")
        .join(warehouse.supplier, col("ps_suppkey") == col("s_suppkey"))
        .select("ps_partkey", "ps_suppkey", "ps_supplycost", "copies", "s_nationkey")
    )
    product_lines = (
        warehouse.lineitem.join(products, col("l_partkey") == col("p_partkey"))
        .join(
            offers,
            (col("l_partkey") == col("ps_partkey"))
            & (col("l_suppkey") == col("ps_suppkey")),
        )
        .join(warehouse.orders, col("l_orderkey") == col("o_orderkey"))
    )
    return (
        with_nation_names(product_lines, warehouse.nation, nation="s_nationkey")
        .groupBy("nation", year("o_orderdate").alias("o_year"))
        .agg(F.sum(line_profit() * col("copies")).alias("sum_profit"))
        .orderBy("nation", desc_nulls_last("o_year"))
    )
