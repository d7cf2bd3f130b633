"""Reports on suppliers, their offers and their stock."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    row_number,
)

from tallydock.functions.conditions import has_complaints
from tallydock.functions.dates import QUARTER, YEAR, in_period
from tallydock.functions.money import line_revenue, total_type
from tallydock.operators.geography import (
    nations_named,
    nations_of_region,
    suppliers_in,
    with_nation_names,
)
from tallydock.sources.warehouse import WarehouseSource, open_warehouse


def minimum_cost_supplier(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    size: int = 5,
    material: str = "ZINC",
    region: str = "ARVENIA",
    limit: int = 100,
) -> DataFrame:
    """Return a region's lowest-cost offers, including ties, for each product of `size` whose type ends in `material`.

    Results are sorted by supplier account balance, descending. Duplicate offers produce duplicate rows.
    """
    warehouse = open_warehouse(spark, source)
    products = warehouse.part.filter(
        (col("p_size") == size) & col("p_type").endswith(material)
    )
    suppliers = suppliers_in(warehouse, nations_of_region(warehouse, region))
    offers = (
        warehouse.partsupp.filter(col("ps_supplycost").isNotNull())
        .join(products, col("ps_partkey") == col("p_partkey"))
        .join(suppliers, col("ps_suppkey") == col("s_suppkey"))
    )
    sort_keys = [
        desc_nulls_last("s_acctbal"),
        "n_name",
        asc_nulls_last("s_name"),
        "p_partkey",
        "s_suppkey",
    ]
    cost_window = Window.partitionBy("p_partkey").orderBy("ps_supplycost", *sort_keys)
    return (
        with_nation_names(offers, warehouse.nation, n_name="s_nationkey")
        # At most `limit` offers per product can appear in the report, so tasks can drop the rest before the shuffle.
        .withColumn("place", row_number().over(cost_window))
        .filter(col("place") <= limit)
        .withColumn("lowest_cost", F.min("ps_supplycost").over(cost_window))
        .filter(col("ps_supplycost") == col("lowest_cost"))
        .orderBy(sort_keys)
        .select(
            "s_acctbal",
            "s_name",
            "n_name",
            "p_partkey",
            "p_mfgr",
            "s_address",
            "s_phone",
            "s_comment",
        )
        .limit(limit)
    )


def important_stock(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    nation: str = "VELMARA",
    fraction: Fraction | None = None,
) -> DataFrame:
    """Return products that account for more than `fraction` of the stock value held by a nation's suppliers.

    `fraction` defaults to 1 / total supplier count, which keeps selectivity stable as the data grows. The comparison
    is cross-multiplied to avoid rounding.
    """
    warehouse = open_warehouse(spark, source)
    suppliers = suppliers_in(warehouse, nations_named(warehouse, nation)).select(
        "s_suppkey"
    )
    stock = (
        warehouse.partsupp.join(suppliers, col("ps_suppkey") == col("s_suppkey"))
        .groupBy("ps_partkey")
        .agg(
            F.sum(col("ps_supplycost") * col("ps_availqty"))
            .cast(total_type(2))
            .alias("value")
        )
    )
    if fraction is None:
        numerator = 1
        denominator = warehouse.supplier.agg(count("*")).scalar()
    else:
        numerator, denominator = fraction.as_integer_ratio()
    total = stock.agg(F.sum("value")).scalar()
    return stock.filter(col("value") * denominator > total * numerator).orderBy(
        desc("value"), "ps_partkey"
    )


def top_supplier(
    spark: SparkSession, source: WarehouseSource, *, start: date = date(1996, 1, 1)
) -> DataFrame:
    """Return the top supplier by revenue, including ties, for shipments in the quarter beginning at `start`."""
    warehouse = open_warehouse(spark, source)
    totals = (
        warehouse.lineitem.filter(
            in_period("l_shipdate", start, QUARTER) & col("l_suppkey").isNotNull()
        )
        .groupBy("l_suppkey")
        .agg(F.sum(line_revenue()).alias("total_revenue"))
    )
    return (
        totals.filter(
            col("total_revenue") == totals.agg(F.max("total_revenue")).scalar()
        )
        .join(warehouse.supplier, col("l_suppkey") == col("s_suppkey"))
        .select("s_suppkey", "s_name", "s_address", "s_phone", "total_revenue")
        .orderBy("s_suppkey")
    )


def supplier_relationship(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    excluded_brand: str = "BR-13",
    excluded_type: str = "PROMO COATED",
    sizes: tuple[int, ...] = (3, 5, 9, 14, 19, 23, 36, 45),
) -> DataFrame:
    """Count distinct suppliers without customer complaints by product brand, type and size.

    Excludes products of `excluded_brand` and products whose type starts with `excluded_type`.
    """
    warehouse = open_warehouse(spark, source)
    products = warehouse.part.filter(
        (col("p_brand") != excluded_brand)
        & ~col("p_type").startswith(excluded_type)
        & col("p_size").isin(*sizes)
    )
    return (
        warehouse.partsupp.join(products, col("ps_partkey") == col("p_partkey"))
        .join(
            warehouse.supplier.filter(has_complaints()),
            col("ps_suppkey") == col("s_suppkey"),
            "left_anti",
        )
        .groupBy("p_brand", "p_type", "p_size")
        .agg(count_distinct("ps_suppkey").alias("supplier_cnt"))
        .orderBy(desc("supplier_cnt"), "p_brand", "p_type", "p_size")
    )


def potential_promotion(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    name_start: str = "amber",
    start: date = date(1996, 1, 1),
    nation: str = "VELMARA",
) -> DataFrame:
    """Return a nation's suppliers with excess stock of a product whose name starts with `name_start`.

    Excess means more than half the quantity of that product the supplier shipped in the year beginning at `start`.
    """
    warehouse = open_warehouse(spark, source)
    products = warehouse.part.filter(col("p_name").startswith(name_start)).select(
        "p_partkey"
    )
    suppliers = suppliers_in(warehouse, nations_named(warehouse, nation))
    demand = (
        warehouse.lineitem.filter(in_period("l_shipdate", start, YEAR))
        .groupBy("l_partkey", "l_suppkey")
        .agg(F.sum("l_quantity").alias("n_shipped"))
        .join(products, col("l_partkey") == col("p_partkey"), "left_semi")
    )
    overstocked = (
        warehouse.partsupp.groupBy("ps_partkey", "ps_suppkey")
        .agg(F.max("ps_availqty").alias("ps_availqty"))
        .join(products, col("ps_partkey") == col("p_partkey"), "left_semi")
        .join(
            demand,
            (col("ps_partkey") == col("l_partkey"))
            & (col("ps_suppkey") == col("l_suppkey")),
        )
        .filter(col("ps_availqty").cast("long") * 2 > col("n_shipped"))
        .select("ps_suppkey")
        .distinct()
    )
    return (
        suppliers.join(overstocked, col("s_suppkey") == col("ps_suppkey"))
        .select("s_name", "s_address")
        .orderBy(asc_nulls_last("s_name"), asc_nulls_last("s_address"))
    )
