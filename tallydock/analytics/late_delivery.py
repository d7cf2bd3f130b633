"""Predict the probability that an order line arrives after its commit date, using features known at order time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
    pmod,
    rint,
    sort_array,
    when,
    xxhash64,
)

from tallydock.functions.conditions import is_late
from tallydock.operators.order_lines import deduplicate_lines
from tallydock.schema import LINEITEM
from tallydock.sinks.scratch import materialize
from tallydock.sources.warehouse import Warehouse, WarehouseSource, open_warehouse

CATEGORICAL_COLUMNS = ("o_orderpriority", "l_shipmode")

# Pseudo-count that smooths each supplier's mean towards the global mean, so that a few lines cannot dominate it.
_PRIOR_LINES = 20

# Number of feature-hashing buckets per categorical column.
_EFFECTS_PER_COLUMN = 256


def late_delivery_model(
    spark: SparkSession, source: WarehouseSource, *, cutoff: date = date(1997, 1, 1)
) -> DataFrame:
    """Train on lines ordered before `cutoff` and score the rest, returning `p_late` alongside the `is_late` label.

    The model is a logistic regression on promised lead time, order priority, shipping mode and the supplier's
    historical lead time. Unseen categories and suppliers are treated as average. With no training data, `p_late` is 0.5.
    """
    lines = materialize(_get_lines_with_dates(open_warehouse(spark, source)))
    train_df = lines.filter(col("o_orderdate") < cutoff)
    test_df = lines.filter(col("o_orderdate") >= cutoff)
    log_lead = _log_days("lead_days")
    supplier_stats = materialize(
        train_df.groupBy("l_suppkey").agg(
            F.sum(log_lead).alias("log_lead_sum"), count("*").alias("n_lines")
        )
    )
    log_lead_sum = col("log_lead_sum")
    n_lines = col("n_lines")
    log_lead_total, n_train = supplier_stats.agg(
        F.sum(log_lead_sum), F.sum(n_lines)
    ).first()
    if not n_train:
        return test_df.select(*LINEITEM.key, "is_late", lit(0.5).alias("p_late"))

    def with_slowness(
        df: DataFrame, supplier_sum: Column, supplier_count: Column
    ) -> DataFrame:
        smoothed_excess = (
            supplier_sum - supplier_count * (log_lead_total / n_train)
        ) / (supplier_count + _PRIOR_LINES)
        rounded_excess = coalesce(rint(smoothed_excess * 100) / 100, lit(0.0))
        return df.join(supplier_stats, "l_suppkey", "left").withColumn(
            "supplier_slowness", rounded_excess
        )

    # Leave-one-out encoding: exclude each training row from its own supplier's statistics to avoid target leakage.
    p_late = _fit_late_probability(
        with_slowness(train_df, log_lead_sum - log_lead, n_lines - 1)
    )
    return with_slowness(test_df, log_lead_sum, n_lines).select(
        *LINEITEM.key, "is_late", p_late.alias("p_late")
    )


def _get_lines_with_dates(warehouse: Warehouse) -> DataFrame:
    """Return deduplicated order lines with non-null order, commit and receipt dates."""
    return (
        deduplicate_lines(
            warehouse.lineitem,
            "l_suppkey",
            "l_shipmode",
            "l_commitdate",
            "l_receiptdate",
        )
        .join(warehouse.orders, col("l_orderkey") == col("o_orderkey"))
        .filter(col("o_orderdate").isNotNull() & is_late().isNotNull())
        .select(
            *LINEITEM.key,
            "l_suppkey",
            "o_orderdate",
            is_late().alias("is_late"),
            datediff("l_commitdate", "o_orderdate").alias("promised_days"),
            datediff("l_receiptdate", "o_orderdate").alias("lead_days"),
            *CATEGORICAL_COLUMNS,
        )
    )


def _log_days(column: str) -> Column:
    return log1p(greatest(column, lit(0)))


def _fit_late_probability(train_df: DataFrame) -> Column:
    """Fit the logistic regression and return it as a Column expression, so that scoring needs no vectors or UDF.

    Rows with identical features and label are aggregated into one weighted example, so the cost of a solver iteration
    does not depend on the row count.
    """
    feature_columns = ["promised_days", "supplier_slowness", *CATEGORICAL_COLUMNS]
    examples = materialize(
        train_df.groupBy(*feature_columns, "is_late").agg(count("*").alias("weight"))
    )
    buckets = [
        when(isnotnull(column), pmod(xxhash64(column), lit(_EFFECTS_PER_COLUMN)))
        for column in CATEGORICAL_COLUMNS
    ]
    seen_ids = examples.agg(
        *[sort_array(collect_set(bucket)) for bucket in buckets]
    ).first()
    terms = [_log_days("promised_days"), col("supplier_slowness")]
    terms += [
        bucket.eqNullSafe(bucket_id).cast("double")
        for bucket, ids in zip(buckets, seen_ids)
        for bucket_id in ids
    ]
    # With standardization disabled, regularization keeps the coefficients of rare categories small.
    lr = LogisticRegression(
        weightCol="weight",
        family="binomial",
        regParam=2e-5,
        standardization=False,
        tol=1e-5,
    )
    model = lr.fit(
        examples.select(
            array_to_vector(array(*terms)).alias("features"),
            col("is_late").cast("double").alias("label"),
            "weight",
        )
    )
    log_odds = sum(
        (term * float(coef) for term, coef in zip(terms, model.coefficients)),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-log_odds))
