"""Line item aggregations. Each uses partial aggregation, so a hot key shuffles only one row per task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    lit,
    shiftright,
    when,
)

from tallydock.functions.conditions import is_late
from tallydock.functions.money import ratio, total_type
from tallydock.schema import LINEITEM

# The pricing summary covers line items shipped at least SHIP_CUTOFF_DAYS before REPORTING_END_DATE.
REPORTING_END_DATE = date(1998, 12, 1)
SHIP_CUTOFF_DAYS = 90


def deduplicate_lines(lines_df: DataFrame, *columns: str) -> DataFrame:
    """Return the key and `columns` of each distinct line item. Rows sharing a key are assumed to be identical."""
    return lines_df.select(*LINEITEM.key, *columns).distinct()


def count_distinct_lines(lines_df: DataFrame) -> int:
    """Count distinct line item keys. Line numbers are packed into 64-bit bitmaps, so most orders shuffle one row."""
    line_number = col("l_linenumber")
    bit = call_function("shiftleft", lit(1).cast("long"), line_number.bitwiseAND(63))
    bitmaps_df = lines_df.groupBy("l_orderkey", shiftright(line_number, 6)).agg(
        bit_or(bit).alias("numbers")
    )
    return bitmaps_df.agg(F.sum(bit_count("numbers"))).first()[0] or 0


def aggregate_by_rate(
    lines_df: DataFrame, cutoff_days: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate quantity and price of lines shipped by the cutoff per `keys`, return flag, status, discount and tax.

    There are few distinct rates. Applying them to these sums is exact and saves two wide multiplications per row.
    """
    return (
        lines_df.filter(
            col("l_shipdate") <= REPORTING_END_DATE - timedelta(days=cutoff_days)
        )
        .groupBy(*keys, "l_returnflag", "l_linestatus", "l_discount", "l_tax")
        .agg(
            F.sum("l_quantity").alias("quantity"),
            count("l_quantity").alias("n_quantities"),
            F.sum("l_extendedprice").alias("price"),
            count("l_extendedprice").alias("n_prices"),
            count("*").alias("n_lines"),
        )
    )


def summarise_pricing(totals_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the pricing summary per `keys`, return flag and line status from the output of `aggregate_by_rate`."""
    discount = col("l_discount")
    n_lines = col("n_lines")
    discounted_price = col("price") * (1 - discount)
    return totals_df.groupBy(*keys, "l_returnflag", "l_linestatus").agg(
        F.sum("quantity").cast(total_type(2)).alias("sum_qty"),
        F.sum("price").cast(total_type(2)).alias("sum_base_price"),
        F.sum(discounted_price).alias("sum_disc_price"),
        F.sum(discounted_price * (1 + col("l_tax"))).alias("sum_charge"),
        ratio(F.sum("quantity"), F.sum("n_quantities")).alias("avg_qty"),
        ratio(F.sum("price"), F.sum("n_prices")).alias("avg_price"),
        ratio(
            F.sum(discount * n_lines), F.sum(when(discount.isNotNull(), n_lines))
        ).alias("avg_disc"),
        F.sum(n_lines).alias("count_order"),
    )


def count_sole_late_lines(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return `n_sole_late` per `l_suppkey`: its late lines on completed multi-supplier orders where only it was late.

    Comparing the minimum and maximum supplier key detects whether an order has multiple suppliers, which avoids a
    self-join on the line items.
    """
    late_supplier = when(is_late(), col("l_suppkey"))
    sole_late_df = (
        lines_df.groupBy("l_orderkey")
        .agg(
            (F.min("l_suppkey") < F.max("l_suppkey")).alias("shared"),
            F.min(late_supplier).alias("lowest_late"),
            F.max(late_supplier).alias("highest_late"),
            count(late_supplier).alias("n_late"),
        )
        .filter(col("shared") & (col("lowest_late") == col("highest_late")))
    )
    completed_orders_df = orders_df.filter(col("o_orderstatus") == "F")
    return (
        sole_late_df.join(completed_orders_df, col("l_orderkey") == col("o_orderkey"))
        .groupBy(col("lowest_late").alias("l_suppkey"))
        .agg(F.sum("n_late").alias("n_sole_late"))
    )
