"""Approximate aggregations using sketches, samples and histograms, which shuffle per-task summaries instead of rows."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    datediff,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    spark_partition_id,
    struct,
    unix_date,
    when,
    xxhash64,
    year,
)

from tallydock.functions.money import total_type
from tallydock.operators import order_lines
from tallydock.schema import DATE, LINEITEM, MONEY, ORDERS, Field, Table
from tallydock.session import changed_settings
from tallydock.sinks.scratch import materialize
from tallydock.sources.warehouse import WarehouseSource, open_warehouse

# 2^14 registers give a standard error of 0.8%, so a 5% error is a six-sigma event.
_HLL_LG_CONFIG_K = 14

# Merge sketches in two stages so that no single task has to read the sketches from every other task.
_TASKS_PER_MERGE = 500

# By default, a task falls back to sort-based aggregation beyond 128 groups. Sketches for 4096 groups take about 130 MB.
_SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}

# Join keys that tend to be skewed in real-world data.
JOIN_KEYS = {LINEITEM: ("l_partkey", "l_suppkey"), ORDERS: ("o_custkey",)}


def _merge_group() -> Column:
    return floor(spark_partition_id() / _TASKS_PER_MERGE)


def _distinct_sketch(column: Column | str) -> Column:
    return hll_sketch_agg(column, _HLL_LG_CONFIG_K)


def approx_column_statistics(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return exact row and null counts, and distinct counts within 5%, for each `lineitem` and `orders` column."""
    warehouse = open_warehouse(spark, source)
    return _column_statistics(warehouse.lineitem, LINEITEM).union(
        _column_statistics(warehouse.orders, ORDERS)
    )


def _column_statistics(df: DataFrame, table: Table) -> DataFrame:
    partial_stats = df.groupBy(_merge_group()).agg(
        count("*").alias("n_rows"),
        *[count(column).alias(f"n_{column}") for column in table.columns],
        *[
            _distinct_sketch(_to_sketch_input(field)).alias(field.name)
            for field in table.fields
        ],
    )
    n_rows = coalesce(F.sum("n_rows"), lit(0))
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            n_rows.alias("n_rows"),
            coalesce(n_rows - F.sum(f"n_{column}"), lit(0)).alias("n_null"),
            hll_sketch_estimate(hll_union_agg(column)).alias("n_distinct"),
        )
        for column in table.columns
    ]
    merged_stats = partial_stats.agg(array(*column_stats).alias("columns"))
    return merged_stats.select(lit(table.name).alias("table_name"), inline("columns"))


def _to_sketch_input(field: Field) -> Column:
    """Map values one-to-one to integers or non-empty bytes, the only inputs the HLL sketch accepts."""
    value = col(field.name)
    if field.is_text:
        return concat(value.cast("binary"), lit(b"."))
    if field.data_type == DATE:
        return unix_date(value)
    if field.data_type == MONEY:
        return when(value.isNotNull(), xxhash64(value))
    return value


def approx_supplier_counts(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return exact line counts, and distinct supplier and order counts within 5%, per brand and ship year."""
    warehouse = open_warehouse(spark, source)
    estimates = (
        warehouse.lineitem.filter(col("l_shipdate").isNotNull())
        .join(warehouse.part, col("l_partkey") == col("p_partkey"))
        .groupBy("p_brand", year("l_shipdate").alias("ship_year"), _merge_group())
        .agg(
            count("*").alias("n_lines"),
            _distinct_sketch("l_suppkey").alias("suppliers"),
            _distinct_sketch("l_orderkey").alias("orders"),
        )
        .groupBy("p_brand", "ship_year")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            hll_sketch_estimate(hll_union_agg("suppliers")).alias("n_suppliers"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("n_orders"),
        )
    )
    # The config is read at execution time, so materialize the small result while the override is active.
    with changed_settings(spark, _SKETCH_AGG_CONF):
        return materialize(estimates)


def approx_pricing_summary(
    spark: SparkSession, source: WarehouseSource, *, one_in: int = 10, seed: int = 1
) -> DataFrame:
    """Estimate the pricing summary by scaling up a Bernoulli sample of order lines with fraction 1/`one_in`."""
    sample = open_warehouse(spark, source).lineitem.sample(
        fraction=1 / one_in, seed=seed
    )
    summary = order_lines.summarise_pricing(
        order_lines.aggregate_by_rate(sample, order_lines.SHIP_CUTOFF_DAYS)
    )

    def scale_up(column: str) -> Column:
        return coalesce(column, lit(0)) * one_in

    return summary.select(
        "l_returnflag",
        "l_linestatus",
        scale_up("count_order").alias("est_count"),
        scale_up("sum_qty").cast(total_type(2)).alias("est_qty"),
        scale_up("sum_disc_price").cast(total_type(4)).alias("est_disc_price"),
    )


def approx_delay_quantiles(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    percentiles: tuple[int, ...] = (50, 90, 99),
) -> DataFrame:
    """Return percentiles of delivery delay (days past the commit date) per shipping mode and order priority.

    Delays are whole days, so a histogram is exact and smaller than a quantile sketch. The number of bins is bounded
    by the date range.
    """
    warehouse = open_warehouse(spark, source)
    group_keys = ["l_shipmode", "o_orderpriority"]
    window = Window.partitionBy(*group_keys)
    histogram = (
        warehouse.lineitem.withColumn(
            "delay", datediff("l_receiptdate", "l_commitdate")
        )
        .filter(col("delay").isNotNull())
        .join(warehouse.orders, col("l_orderkey") == col("o_orderkey"))
        .groupBy(*group_keys, "delay")
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "reached": F.sum("n").over(window.orderBy("delay")),
                "total": F.sum("n").over(window),
            }
        )
    )
    quantiles = [
        F.min(when(col("reached") * 100 >= col("total") * percent, col("delay"))).alias(
            f"delay_p{percent}"
        )
        for percent in percentiles
    ]
    return histogram.groupBy(*group_keys).agg(F.sum("n").alias("n_lines"), *quantiles)


def approx_heavy_keys(
    spark: SparkSession, source: WarehouseSource, *, share: float = 0.01
) -> DataFrame:
    """Find skewed join keys: products, suppliers and customers with at least `share` of their table's rows.

    All such keys are reported, and none below half that share. Builds a frequent-items sketch per column in one pass.
    """
    if not 0.001 <= share <= 1:
        raise ValueError("share must be between 0.001 and 1")
    warehouse = open_warehouse(spark, source)
    # This many counters keep the estimation error below a quarter of `share` for any data distribution.
    n_tracked = math.ceil(32 / share)

    def estimate_key_counts(table: Table, columns: tuple[str, ...]) -> DataFrame:
        df = warehouse.read(table)
        top_k = array(
            *[
                expr(f"approx_top_k({column}, {n_tracked}, {n_tracked})")
                for column in columns
            ]
        )
        return (
            df.groupBy(_merge_group())
            .agg(map_from_arrays(lit(list(columns)), top_k).alias("tops"))
            .select(explode("tops").alias("column_name", "top"))
            .select("column_name", inline("top").alias("key_value", "est_rows"))
            .groupBy("column_name", "key_value")
            .agg(F.sum("est_rows").alias("est_rows"))
            .withColumn("table_rows", df.agg(count("*")).scalar())
        )

    key_counts = reduce(
        DataFrame.union,
        [estimate_key_counts(table, columns) for table, columns in JOIN_KEYS.items()],
    )
    return key_counts.filter(col("est_rows") >= col("table_rows") * (0.75 * share))
