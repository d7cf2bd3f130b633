"""Infer column types for `.tbl` files without a schema, and normalize values according to those types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from tallydock.functions.delimited import csv_text, tbl_pieces
from tallydock.functions.fields import matches, parse_field
from tallydock.schema import DATE

# Regex patterns for type inference. Eighteen digits always fit in 64 bits.
INFERRED_INTEGER = "-?[0-9]{1,18}"
INFERRED_DECIMAL = r"-?[0-9]{1,18}(?:\.[0-9]+)?"

FITTING_PERCENT = 90


def infer_types(
    lines_df: DataFrame, file_col: str, min_percent: int = FITTING_PERCENT
) -> DataFrame:
    """Return `inferred_type`, `n_values`, `n_empty` and `n_misfits` per `file_col` and `position`.

    `lines_df` must contain well-formed lines and a `width` column. The inferred type is the first of `integer`,
    `decimal`, `date` and `text` that matches at least `min_percent` of the non-empty values.
    """
    field = col("field")
    value_type = col("kind")
    n_values = col("n_values")
    narrowest_type = (
        when(field == "", "empty")
        .when(matches(field, INFERRED_INTEGER), "integer")
        .when(matches(field, INFERRED_DECIMAL), "decimal")
        .when(parse_field(field, DATE).isNotNull(), "date")
        .otherwise("text")
    )
    type_counts_df = (
        lines_df.select(
            file_col,
            "width",
            posexplode(tbl_pieces(col("line_text"))).alias("position", "field"),
        )
        .filter(col("position") < col("width"))
        .withColumn("kind", narrowest_type)
        .groupBy(file_col, "position")
        .agg(
            count_if(value_type != "empty").alias("n_values"),
            count_if(value_type == "empty").alias("n_empty"),
            count_if(value_type == "integer").alias("integer"),
            count_if(value_type.isin("integer", "decimal")).alias("decimal"),
            count_if(value_type == "date").alias("date"),
        )
    )

    def build_candidate(name: str, n_matching: Column) -> Column:
        return struct(
            lit(name).alias("inferred_type"), (n_values - n_matching).alias("n_misfits")
        )

    candidates = [
        when(
            (n_values > 0) & (col(name) * 100 >= n_values * min_percent),
            build_candidate(name, col(name)),
        )
        for name in ("integer", "decimal", "date")
    ]
    inferred_df = type_counts_df.withColumn(
        "best", coalesce(*candidates, build_candidate("text", n_values))
    )
    return inferred_df.select(
        file_col,
        "position",
        "best.inferred_type",
        "n_values",
        "n_empty",
        "best.n_misfits",
    )


def inferred_csv_value(field: Column, inferred_type: Column) -> Column:
    """Format a field for CSV by its inferred type, without rounding. Return null if it is missing, empty or invalid."""
    integer = field.try_cast("long").cast("string")
    return (
        when(inferred_type == "text", when(field != "", csv_text(field)))
        .when(
            inferred_type == "integer", when(matches(field, INFERRED_INTEGER), integer)
        )
        .when(
            inferred_type == "decimal",
            when(matches(field, INFERRED_DECIMAL), _normalize_decimal(field)),
        )
        .when(parse_field(field, DATE).isNotNull(), field)
    )


def _normalize_decimal(field: Column) -> Column:
    """Strip redundant zeros and the sign of negative zero, keeping a digit on each side of the decimal point."""
    digits = btrim(
        when(field.contains("."), field).otherwise(concat(field, lit("."))), lit("-0")
    )
    sign = when(field.startswith("-") & (digits != "."), "-")
    return concat_ws(
        "",
        sign,
        when(digits.startswith("."), "0"),
        digits,
        when(digits.endswith("."), "0"),
    )
