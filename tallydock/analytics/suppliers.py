"""Supplier analytics covering all suppliers and offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
)

from tallydock.functions.conditions import has_complaints, is_late
from tallydock.operators.components import connected_components
from tallydock.operators.geography import nations_with_region
from tallydock.operators.joins import broadcast_if_small, join_group_totals
from tallydock.operators.offers import deduplicate_offers
from tallydock.operators.order_lines import count_sole_late_lines
from tallydock.sinks.scratch import materialize
from tallydock.sources.warehouse import WarehouseSource, open_warehouse


def cheapest_offers_by_region(
    spark: SparkSession, source: WarehouseSource
) -> DataFrame:
    """Return the minimum supply cost, supplier counts and preferred supplier per product and region.

    Ties on cost are broken by highest account balance, then by lowest supplier key.
    """
    warehouse = open_warehouse(spark, source)
    regions = broadcast_if_small(
        nations_with_region(warehouse).select("n_nationkey", "r_name")
    )
    suppliers = warehouse.supplier.join(
        regions, col("s_nationkey") == col("n_nationkey")
    )
    tie_breaker = struct(isnull("s_acctbal"), -col("s_acctbal"), "s_suppkey")
    price_levels = (
        deduplicate_offers(warehouse.partsupp, "ps_supplycost")
        .filter(col("ps_supplycost").isNotNull())
        .join(suppliers, col("ps_suppkey") == col("s_suppkey"))
        .groupBy("ps_partkey", "r_name", "ps_supplycost")
        .agg(
            count("*").alias("n_asking"),
            F.min(tie_breaker)["s_suppkey"].alias("preferred"),
        )
    )
    return price_levels.groupBy("ps_partkey", "r_name").agg(
        F.min("ps_supplycost").alias("min_cost"),
        F.sum("n_asking").alias("n_suppliers"),
        min_by("n_asking", "ps_supplycost").alias("n_cheapest"),
        min_by("preferred", "ps_supplycost").alias("best_suppkey"),
    )


def supplier_delay_scorecard(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return each supplier's complaint flag and line counts: total, late, and late as an order's only late supplier."""
    warehouse = open_warehouse(spark, source)
    line_counts = warehouse.lineitem.groupBy("l_suppkey").agg(
        count("*").alias("n_lines"), count_if(is_late()).alias("n_late")
    )
    delay_stats = line_counts.join(
        count_sole_late_lines(warehouse.lineitem, warehouse.orders), "l_suppkey", "left"
    )
    return (
        warehouse.supplier.select("s_suppkey", has_complaints().alias("has_complaints"))
        .join(delay_stats, col("s_suppkey") == col("l_suppkey"), "left")
        .select("s_suppkey", "n_lines", "n_late", "n_sole_late", "has_complaints")
        .fillna({"n_lines": 0, "n_late": 0, "n_sole_late": 0, "has_complaints": False})
    )


def supplier_network_groups(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Group suppliers into connected components, where suppliers are linked if they offer the same product.

    `group_key` is the component's lowest supplier key. Each supplier is linked only to the hub (lowest supplier key)
    of each of its products, which yields the same components as linking all pairs, with one edge per offer.
    """
    warehouse = open_warehouse(spark, source)
    suppliers = warehouse.supplier.select(col("s_suppkey").alias("node"))
    offers = (
        deduplicate_offers(warehouse.partsupp)
        .withColumnRenamed("ps_suppkey", "node")
        .join(suppliers, "node")
    )
    offers = materialize(offers.select("ps_partkey", "node"))
    hubs = materialize(offers.groupBy("ps_partkey").agg(F.min("node").alias("hub")))
    components = connected_components(
        offers.join(hubs, "ps_partkey").select("hub", "node")
    )
    hub_product_counts = hubs.groupBy(col("hub").alias("node")).agg(
        count("*").alias("n_products")
    )
    members = (
        suppliers.join(components, "node", "left")
        .join(hub_product_counts, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("group_key"),
        count("*").alias("n_suppliers"),
        coalesce(F.sum("n_products"), lit(0)).alias("n_products"),
    )
    members_with_stats = join_group_totals(
        members.select("node", "component"), component_stats, "component"
    )
    return members_with_stats.select(
        col("node").alias("s_suppkey"), "group_key", "n_suppliers", "n_products"
    )
