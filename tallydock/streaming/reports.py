"""Streaming reports, updated incrementally as orders and line items arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc, when

from tallydock.functions.conditions import is_late, is_promotional
from tallydock.functions.dates import quarter_start
from tallydock.functions.money import line_revenue, ratio
from tallydock.operators import order_lines
from tallydock.operators.merges import merge_sums
from tallydock.schema import LINEITEM, ORDERS
from tallydock.sources.warehouse import open_warehouse
from tallydock.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions, StreamJob


def stream_pricing_summary(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    days: int = order_lines.SHIP_CUTOFF_DAYS,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the pricing summary. State is limited to a few sums per flag, status and pair of rates."""
    job = StreamJob(spark, target, pace, job="pricing_summary", days=days)
    totals = order_lines.aggregate_by_rate(job.arriving_rows(source, LINEITEM), days)
    ddl = order_lines.summarise_pricing(totals).schema.toDDL()
    return job.maintain(
        totals,
        "complete",
        ddl,
        lambda existing_df, batch_df: order_lines.summarise_pricing(batch_df),
    )


def stream_monthly_promotion(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain revenue and its promotional percentage per ship month.

    Line items are deduplicated without a watermark, and late-arriving ones still count toward their ship month.
    """
    job = StreamJob(spark, target, pace, job="monthly_promotion")
    products = open_warehouse(spark, source).part.select(
        "p_partkey", is_promotional().alias("is_promotional")
    )
    shipped_lines = (
        job.arriving_rows(source, LINEITEM)
        .filter(col("l_shipdate").isNotNull())
        .select(
            *LINEITEM.key, "l_partkey", "l_shipdate", "l_extendedprice", "l_discount"
        )
    )

    def merge(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        sales = batch_df.join(products, col("l_partkey") == col("p_partkey")).select(
            trunc("l_shipdate", "month").alias("ship_month"),
            lit(1).alias("n_lines"),
            line_revenue().alias("revenue"),
            when(col("is_promotional"), line_revenue()).alias("promo_revenue"),
        )
        promo_share = ratio(coalesce("promo_revenue", lit(0)), col("revenue"))
        return merge_sums(existing_df, sales, ["ship_month"]).withColumn(
            "promo_percent", 100 * promo_share
        )

    ddl = "ship_month date, n_lines long, revenue decimal(38,4), promo_revenue decimal(38,4), promo_percent double"
    return job.maintain(
        shipped_lines.dropDuplicates(list(LINEITEM.key)), "append", ddl, merge
    ).drop("promo_revenue")


def stream_late_order_priority(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the count of orders with a late line item per quarter and priority, from two input streams.

    A line item may arrive any time before or after its order. Both are aggregated into one state row per order, at
    half the cost of a stream-stream join. Only the order and its first late line item update that row, so the
    completed row is emitted exactly once.
    """
    job = StreamJob(spark, target, pace, job="late_order_priority")
    group_columns = ["quarter_start", "o_orderpriority"]
    late_lines = (
        job.arriving_rows(source, LINEITEM)
        .filter(is_late())
        .select(col("l_orderkey").alias("o_orderkey"))
    )
    delay_flags = late_lines.dropDuplicates().withColumn("is_delayed", lit(True))
    delayed_orders = (
        job.arriving_rows(source, ORDERS)
        .select(
            "o_orderkey",
            quarter_start("o_orderdate").alias("quarter_start"),
            "o_orderpriority",
        )
        .unionByName(delay_flags, allowMissingColumns=True)
        .groupBy("o_orderkey")
        .agg(
            *[F.max(column).alias(column) for column in (*group_columns, "is_delayed")]
        )
        .filter(col("is_delayed") & col("quarter_start").isNotNull())
    )
    return job.maintain(
        delayed_orders.select(*group_columns, lit(1).alias("order_count")),
        "update",
        "quarter_start date, o_orderpriority string, order_count long",
        lambda existing_df, batch_df: merge_sums(existing_df, batch_df, group_columns),
    )


def stream_large_orders(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    quantity: int = 300,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the list of orders with more than `quantity` units, deduplicating line items.

    An order is removed if a later line item reduces its total to `quantity` or less. Customer and price are joined at
    read time to avoid scanning all orders in every micro-batch.
    """
    job = StreamJob(spark, target, pace, job="large_orders", quantity=quantity)
    changed_orders = (
        job.arriving_rows(source, LINEITEM)
        .select(*LINEITEM.key, "l_quantity")
        .dropDuplicates(list(LINEITEM.key))
        .groupBy("l_orderkey")
        .agg(F.sum("l_quantity").alias("sum_qty"), count("*").alias("n_lines"))
    )

    def merge(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return existing_df.join(batch_df, "l_orderkey", "left_anti").unionByName(
            batch_df.filter(col("sum_qty") > quantity)
        )

    ddl = "l_orderkey long, sum_qty decimal(38,2), n_lines long"
    large_orders = job.maintain(changed_orders, "update", ddl, merge, key="l_orderkey")
    join_condition = col("l_orderkey") == col("o_orderkey")
    orders = open_warehouse(spark, source).orders.join(
        large_orders, join_condition, "left_semi"
    )
    return large_orders.join(orders, join_condition, "left").select(
        *large_orders.columns, "o_custkey", "o_totalprice"
    )
