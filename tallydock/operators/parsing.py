"""Parse text lines into typed columns according to a table schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, size, struct, when

from tallydock.functions.delimited import csv_pieces, malformed_line_reason, tbl_pieces
from tallydock.functions.fields import parse_field
from tallydock.schema import Table
from tallydock.sources.text_files import CSV, TBL

REJECTION_TYPE = "struct<line_text: string, reason: string, column_name: string>"

_SPLITTERS = {TBL: tbl_pieces, CSV: csv_pieces}


def parse_leniently(lines_df: DataFrame, table: Table, suffix: str = TBL) -> DataFrame:
    """Add the table's columns, parsed from `line_text`. Missing, empty or unparseable fields become null."""
    return _with_parsed_fields(lines_df, table, suffix).drop("pieces")


def parse_strictly(lines_df: DataFrame, table: Table, suffix: str = TBL) -> DataFrame:
    """Replace `line_text` with the table's columns and a `rejection` struct, which is null for valid lines.

    `rejection` holds the raw line, the first applicable reason and, for field errors, the first invalid column.
    """
    line = col("line_text")
    raw_fields = col("pieces")
    first_invalid_index = coalesce(
        *[
            when(
                col(field.name).isNull()
                & (get(raw_fields, index) != "" if field.nullable else True),
                index,
            )
            for index, field in enumerate(table.fields)
        ]
    )
    structural_error = col("shape_fault")
    invalid_index = col("first_faulty")
    field_error = when(get(raw_fields, invalid_index) == "", "missing_value").otherwise(
        "bad_value"
    )
    rejection = struct(
        line,
        coalesce(structural_error, field_error).alias("reason"),
        when(structural_error.isNull(), get(lit(table.columns), invalid_index)).alias(
            "column_name"
        ),
    )
    return (
        _with_parsed_fields(lines_df, table, suffix)
        .withColumns(
            {
                "shape_fault": _structural_error_reason(len(table.fields), suffix),
                "first_faulty": first_invalid_index,
            }
        )
        .withColumn(
            "rejection",
            when(structural_error.isNotNull() | invalid_index.isNotNull(), rejection),
        )
        .drop("line_text", "pieces", "shape_fault", "first_faulty")
    )


def _with_parsed_fields(lines_df: DataFrame, table: Table, suffix: str) -> DataFrame:
    split_df = lines_df.withColumn("pieces", _SPLITTERS[suffix](col("line_text")))
    return split_df.withColumns(
        {
            field.name: parse_field(get("pieces", index), field.data_type)
            for index, field in enumerate(table.fields)
        }
    )


def _structural_error_reason(n_expected_fields: int, suffix: str) -> Column:
    line = col("line_text")
    n_fields = size("pieces") - 1
    if suffix == TBL:
        return malformed_line_reason(line, n_expected_fields, n_pipes=n_fields)
    return (
        when(line == "", "empty_line")
        .when(get("pieces", n_fields) != "", "bad_quoting")
        .when(n_fields < n_expected_fields, "too_few_fields")
        .when(n_fields > n_expected_fields, "too_many_fields")
    )
