"""Data quality checks for the typed tables, needed because loading is permissive and the schema enforces no keys."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    when,
)

from tallydock.functions.money import line_charge
from tallydock.operators.order_lines import deduplicate_lines
from tallydock.schema import FOREIGN_KEYS, TABLES, Field, ForeignKey, Table
from tallydock.sources.inline import create_inline_df
from tallydock.sources.warehouse import Warehouse, WarehouseSource, open_warehouse


def audit_declared_constraints(
    spark: SparkSession, source: WarehouseSource
) -> DataFrame:
    """Count nulls and over-length strings per column, and report whether its declared constraints are satisfied."""
    warehouse = open_warehouse(spark, source)
    return reduce(
        DataFrame.union,
        [_check_constraints(warehouse.read(table), table) for table in TABLES.values()],
    )


def _check_constraints(df: DataFrame, table: Table) -> DataFrame:
    """Check the nullability and length constraints of all columns in a single table scan."""

    def build_check_sql(field: Field) -> str:
        n_too_long = (
            f"count_if(length({field.name}) > {field.width})"
            if field.is_text
            else "bigint(NULL)"
        )
        return (
            f"struct('{field.name}' AS column_name, count(*) AS n_rows, count(*) - count({field.name}) AS n_null, "
            f"{n_too_long} AS n_too_long, {field.nullable} AS nullable)"
        )

    passes = (col("nullable") | (col("n_null") == 0)) & (
        coalesce("n_too_long", lit(0)) == 0
    )
    return (
        df.selectExpr(
            f"array({', '.join(map(build_check_sql, table.fields))}) AS checks"
        )
        .select(lit(table.name).alias("table_name"), inline("checks"))
        .withColumn("passes", passes)
        .drop("nullable")
    )


def audit_missing_references(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Check referential integrity: count child rows, orphan rows and distinct missing parent keys per foreign key.

    Child and parent keys are unioned into one aggregation instead of ten joins. Hot keys are partially aggregated
    before the shuffle, and duplicate parent keys cannot cause fan-out.
    """
    warehouse = open_warehouse(spark, source)

    def union_child_and_parent_keys(fk_index: int, fk: ForeignKey) -> DataFrame:
        child_keys = _get_child_key_counts(warehouse, fk).select(
            *_pad_key_to_pair(fk.columns), "n_children", lit(True)
        )
        parent_keys = warehouse.read(fk.parent).select(
            *_pad_key_to_pair(fk.parent.key), lit(0), lit(False)
        )
        all_keys = child_keys.union(parent_keys).toDF(
            "key", "second_key", "n_children", "is_child"
        )
        return all_keys.withColumn("link", lit(fk_index))

    counts = (
        reduce(
            DataFrame.union,
            starmap(union_child_and_parent_keys, enumerate(FOREIGN_KEYS)),
        )
        .groupBy("link", "key", "second_key")
        .agg(
            F.sum("n_children").alias("n_children"),
            bool_and("is_child").alias("is_missing"),
        )
        .groupBy("link")
        .agg(
            F.sum("n_children").alias("n_rows"),
            F.sum(when(col("is_missing"), col("n_children"))).alias("n_orphan_rows"),
            count_if("is_missing").alias("n_missing_keys"),
        )
    )
    fk_metadata = create_inline_df(
        spark,
        [
            (fk_index, fk.child.name, fk.parent.name)
            for fk_index, fk in enumerate(FOREIGN_KEYS)
        ],
        "link int, child_table string, parent_table string",
    )
    return fk_metadata.join(counts, "link", "left").drop("link").fillna(0)


def _get_child_key_counts(warehouse: Warehouse, fk: ForeignKey) -> DataFrame:
    """Return child keys weighted by `n_children`. Three `lineitem` foreign keys share one line count per offer."""
    offer_key = ("l_partkey", "l_suppkey")
    if set(fk.columns) <= set(offer_key):
        return warehouse.lineitem.groupBy(*offer_key).agg(
            count("*").alias("n_children")
        )
    return warehouse.read(fk.child).withColumn("n_children", lit(1))


def _pad_key_to_pair(key_columns: tuple[str, ...]) -> tuple[Column | str, ...]:
    return (*key_columns, lit(0))[:2]


def audit_order_totals(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Return orders whose total price does not reconcile with their lines, which suggests an incomplete load.

    `finding` is `no_lines`, `incomplete` if an amount is null, or `mismatch` if the difference exceeds `tolerance`.
    Duplicate lines are counted once.
    """
    warehouse = open_warehouse(spark, source)
    charges = (
        deduplicate_lines(warehouse.lineitem, "l_extendedprice", "l_discount", "l_tax")
        .select("l_orderkey", line_charge().alias("charge"))
        .groupBy("l_orderkey")
        .agg(
            F.sum("charge").alias("lines_total"),
            count("*").alias("n_lines"),
            count("charge").alias("n_charged"),
        )
    )
    order_total = col("o_totalprice")
    finding = (
        when(col("n_lines").isNull(), "no_lines")
        .when(order_total.isNull() | (col("n_charged") < col("n_lines")), "incomplete")
        .when(F.abs(order_total - col("lines_total")) > tolerance, "mismatch")
    )
    return (
        warehouse.orders.join(charges, col("o_orderkey") == col("l_orderkey"), "left")
        .select(
            "o_orderkey",
            finding.alias("finding"),
            order_total,
            "lines_total",
            "n_lines",
        )
        .filter(col("finding").isNotNull())
        .fillna({"n_lines": 0})
    )
