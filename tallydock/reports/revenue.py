"""Reports on prices, discounts and promotions."""

from __future__ import annotations

import operator
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from tallydock.functions.conditions import is_promotional, is_small_quantity
from tallydock.functions.dates import MONTH, YEAR, in_period
from tallydock.functions.money import line_revenue, per_year, share
from tallydock.operators import order_lines
from tallydock.sources.warehouse import WarehouseSource, open_warehouse

# Maximum difference between a discount and the target rate for the two to match.
DISCOUNT_TOLERANCE = Decimal("0.01")

# Containers and maximum product size for the small, medium and large bands, and the width of each quantity range.
PACKAGING_BANDS = (
    (("SM CASE", "SM BOX", "SM PACK", "SM PKG"), 5),
    (("MED BAG", "MED BOX", "MED PKG", "MED PACK"), 10),
    (("LG CASE", "LG BOX", "LG PACK", "LG PKG"), 15),
)
BAND_QUANTITY_SPAN = 10

# Air shipping modes and the shipping instruction for hand delivery.
AIR_MODES = ("AIR", "AIR REG")
HAND_DELIVERY = "DELIVER IN PERSON"


def pricing_summary(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    days: int = order_lines.SHIP_CUTOFF_DAYS,
) -> DataFrame:
    """Aggregate quantity, price, discount and charge by return flag and line status.

    The ship date cutoff is `days` days before the closing date.
    """
    totals = order_lines.aggregate_by_rate(open_warehouse(spark, source).lineitem, days)
    summary = order_lines.summarise_pricing(totals)
    return summary.orderBy(
        asc_nulls_last("l_returnflag"), asc_nulls_last("l_linestatus")
    )


def revenue_change(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    start: date = date(1996, 1, 1),
    discount: Decimal = Decimal("0.06"),
    quantity: int = 24,
) -> DataFrame:
    """Calculate the revenue gained by removing discounts within `DISCOUNT_TOLERANCE` of `discount`.

    Covers line items with a quantity below `quantity` that shipped in the year beginning at `start`.
    """
    lines = open_warehouse(spark, source).lineitem
    return lines.filter(
        in_period("l_shipdate", start, YEAR)
        & col("l_discount").between(
            discount - DISCOUNT_TOLERANCE, discount + DISCOUNT_TOLERANCE
        )
        & (col("l_quantity") < quantity)
    ).agg(F.sum(col("l_extendedprice") * col("l_discount")).alias("revenue"))


def promotion_effect(
    spark: SparkSession, source: WarehouseSource, *, start: date = date(1996, 9, 1)
) -> DataFrame:
    """Return the percentage of revenue from promotional products, for shipments in the month beginning at `start`."""
    warehouse = open_warehouse(spark, source)
    sales = (
        warehouse.lineitem.filter(in_period("l_shipdate", start, MONTH))
        .groupBy("l_partkey")
        .agg(F.sum(line_revenue()).alias("revenue"))
    )
    products = warehouse.part.select(
        "p_partkey", is_promotional().alias("is_promotional")
    )
    product_sales = sales.join(products, col("l_partkey") == col("p_partkey"))
    return product_sales.agg(
        (100 * share(col("revenue"), col("is_promotional"))).alias("promo_revenue")
    )


def small_quantity_revenue(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    brand: str = "BR-12",
    container: str = "MED BOX",
) -> DataFrame:
    """Return average yearly revenue for a brand and container from lines below 20% of their product's mean quantity.

    The mean is computed from a per-product quantity histogram, so line items are scanned once and each window
    partition has one row per distinct quantity, regardless of the product's line count.
    """
    warehouse = open_warehouse(spark, source)
    products = warehouse.part.filter(
        (col("p_brand") == brand) & (col("p_container") == container)
    )
    window = Window.partitionBy("l_partkey")
    n_lines = col("n_lines")
    total_quantity = F.sum(col("l_quantity") * n_lines).over(window)
    total_lines = F.sum(n_lines).over(window)
    return (
        warehouse.lineitem.filter(col("l_quantity").isNotNull())
        .groupBy("l_partkey", "l_quantity")
        .agg(count("*").alias("n_lines"), F.sum("l_extendedprice").alias("price"))
        .join(products, col("l_partkey") == col("p_partkey"), "left_semi")
        .withColumn("is_small", is_small_quantity(total_quantity, total_lines))
        .filter("is_small")
        .agg(per_year(F.sum("price")).alias("avg_yearly"))
    )


def discounted_revenue(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    brands: tuple[str, str, str] = ("BR-11", "BR-12", "BR-13"),
    quantities: tuple[int, int, int] = (1, 10, 20),
) -> DataFrame:
    """Sum the revenue of air-shipped, hand-delivered line items in the three packaging bands.

    `brands` and `quantities` give each band's brand and minimum quantity, in the order small, medium, large.
    """
    warehouse = open_warehouse(spark, source)
    product_filters = [
        (col("p_brand") == brand)
        & col("p_container").isin(*containers)
        & col("p_size").between(1, max_size)
        for (containers, max_size), brand in zip(PACKAGING_BANDS, brands, strict=True)
    ]
    band_filters = [
        product_filter
        & col("l_quantity").between(min_quantity, min_quantity + BAND_QUANTITY_SPAN)
        for product_filter, min_quantity in zip(
            product_filters, quantities, strict=True
        )
    ]
    products = warehouse.part.filter(reduce(operator.or_, product_filters))
    lines = warehouse.lineitem.filter(
        col("l_shipmode").isin(*AIR_MODES) & (col("l_shipinstruct") == HAND_DELIVERY)
    )
    return (
        lines.join(products, col("l_partkey") == col("p_partkey"))
        .filter(reduce(operator.or_, band_filters))
        .agg(F.sum(line_revenue()).alias("revenue"))
    )
