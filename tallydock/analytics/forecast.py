"""Linear trend forecast of each supplier's quarterly revenue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    year,
)

from tallydock.functions.dates import QUARTER, in_period
from tallydock.functions.money import line_revenue, ratio
from tallydock.sources.warehouse import WarehouseSource, open_warehouse


def revenue_trend_forecast(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    years: tuple[int, int] = (1992, 1997),
    horizon: int = 2,
) -> DataFrame:
    """Fit a linear trend to each supplier's quarterly revenue over `years` (inclusive) and forecast `horizon` quarters.

    Returns one row per supplier and forecast quarter, with the `slope` per quarter and the `actual` revenue for
    comparison. Quarters without order lines count as zero. They add nothing to the least-squares sums, so the fit
    takes a single aggregation and is exact up to the final division.
    """
    first_year, last_year = years
    start_date = date(first_year, 1, 1)
    n_train = 4 * (last_year - first_year + 1)
    forecast_quarters = range(n_train, n_train + horizon)
    quarter = col("quarter")
    revenue = col("revenue")
    train_revenue = when(quarter < n_train, revenue)
    supplier_sums = (
        open_warehouse(spark, source)
        .lineitem.filter(
            in_period("l_shipdate", start_date, QUARTER * forecast_quarters.stop)
        )
        .select(
            "l_suppkey",
            (4 * (year("l_shipdate") - first_year) + F.quarter("l_shipdate") - 1).alias(
                "quarter"
            ),
            coalesce(line_revenue(), lit(0)).alias("revenue"),
        )
        .groupBy("l_suppkey")
        .agg(
            F.sum(train_revenue).alias("total"),
            # Twice the offset from the midpoint of the training period is an integer, which keeps this sum exact.
            F.sum(train_revenue * (2 * quarter - (n_train - 1))).alias("double_moment"),
            *[
                F.sum(when(quarter == index, revenue)).alias(f"actual_{index}")
                for index in forecast_quarters
            ],
        )
        .filter(col("total").isNotNull())
    )
    total = col("total")
    moment = col("double_moment")
    n_squared_minus_one = n_train**2 - 1
    divisor = lit(n_train * n_squared_minus_one)
    forecasts = [
        struct(
            add_months(lit(start_date), QUARTER * index).alias("quarter_start"),
            ratio(6 * moment, divisor).alias("slope"),
            ratio(
                total * n_squared_minus_one
                + moment * (3 * (2 * index - (n_train - 1))),
                divisor,
            ).alias("forecast"),
            coalesce(f"actual_{index}", lit(0)).alias("actual"),
        )
        for index in forecast_quarters
    ]
    return supplier_sums.select("l_suppkey", inline(array(*forecasts)))
