"""Data quality checks for raw files, before or after conversion, from an archive or `scan_folders` of live folders."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    left,
    length,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tallydock.functions.delimited import (
    pipe_count,
    malformed_line_reason,
    tbl_field,
    tbl_line_as_csv,
)
from tallydock.operators.inference import FITTING_PERCENT, infer_types
from tallydock.operators.joins import join_group_totals
from tallydock.schema import TABLES
from tallydock.sinks.scratch import materialize
from tallydock.sources.raw import RawFolders, RawSource, open_raw
from tallydock.sources.text_files import CSV, TBL


def field_count_profile(spark: SparkSession, source: RawSource) -> DataFrame:
    """Count the lines of each `.tbl` file by number of pipe delimiters and presence of a trailing pipe.

    The converter relies on `first_line_width`; if it differs from `usual_width`, the first line is probably malformed.
    """
    raw = open_raw(spark, source)
    line = col("line_text")
    line_stats = (
        raw.lines_of(raw.sources)
        .groupBy(
            "file_id",
            pipe_count(line).alias("n_pipes"),
            line.endswith("|").alias("ends_in_pipe"),
        )
        .agg(
            count("*").alias("n_lines"),
            F.max(length(line)).alias("max_chars"),
            F.min("line_seq").alias("first"),
        )
    )
    file_window = Window.partitionBy("file_id")
    same_width_window = file_window.orderBy("n_pipes").rangeBetween(0, 0)
    return (
        line_stats.withColumn("rarity", -F.sum("n_lines").over(same_width_window))
        .join(raw.sources, "file_id")
        .select(
            "folder",
            "file_name",
            "n_pipes",
            "ends_in_pipe",
            "n_lines",
            "max_chars",
            min_by("n_pipes", "first").over(file_window).alias("first_line_width"),
            min_by("n_pipes", struct("rarity", "n_pipes"))
            .over(file_window)
            .alias("usual_width"),
        )
    )


def infer_column_types(
    spark: SparkSession, source: RawSource, *, percent: int = FITTING_PERCENT
) -> DataFrame:
    """Infer each `.tbl` file's column types by position from all well-formed lines, and count type mismatches.

    Picks the first of `integer`, `decimal`, `date` and `text` that matches at least `percent`% of the non-empty fields.
    """
    raw = open_raw(spark, source)
    widths = _get_first_line_widths(raw, raw.sources)
    return (
        widths.select(
            "file_id", explode(sequence(lit(0), col("width") - 1)).alias("position")
        )
        .join(
            infer_types(_get_well_formed_lines(raw, widths), "file_id", percent),
            ["file_id", "position"],
            "left",
        )
        .fillna({"inferred_type": "text", "n_values": 0, "n_empty": 0, "n_misfits": 0})
        .join(raw.sources, "file_id")
        .select(
            "folder",
            "file_name",
            "position",
            "inferred_type",
            "n_values",
            "n_empty",
            "n_misfits",
        )
    )


def reconcile_csv_with_source(spark: SparkSession, source: RawSource) -> DataFrame:
    """Compare the lines of each existing CSV with a fresh conversion of its source file, ignoring order.

    Reruns skip sources that already have a CSV, so this check detects stale, truncated and incorrectly quoted files.
    """
    raw = open_raw(spark, source)
    csv_files = raw.files.select(
        "folder",
        col("file_name").alias("csv_name"),
        col("file_id").alias("csv_id"),
        col("modified_at").alias("converted_at"),
    )
    source_files = raw.sources.withColumn("csv_name", concat(_file_stem(), lit(CSV)))
    file_pairs = materialize(source_files.join(csv_files, ["folder", "csv_name"]))
    expected_lines = _get_well_formed_lines(
        raw, _get_first_line_widths(raw, file_pairs)
    ).select(
        "file_id",
        tbl_line_as_csv(col("line_text")).alias("text"),
        lit(True).alias("is_expected"),
    )
    converted_files = file_pairs.select(
        col("csv_id").alias("file_id"), col("file_id").alias("source_id")
    )
    actual_lines = raw.lines_of(converted_files).select(
        "source_id", "line_text", lit(False)
    )
    n_expected = col("n_expected")
    n_found = col("n_found")
    n_matched = least(n_expected, n_found)
    diff_counts = (
        expected_lines.union(actual_lines)
        .groupBy("file_id", "text")
        .agg(
            count_if("is_expected").alias("n_expected"),
            count_if(~col("is_expected")).alias("n_found"),
        )
        .groupBy("file_id")
        .agg(
            F.sum(n_matched).alias("n_matched"),
            F.sum(n_expected - n_matched).alias("n_missing"),
            F.sum(n_found - n_matched).alias("n_extra"),
        )
    )
    is_outdated = col("converted_at") < col("modified_at")
    return (
        file_pairs.join(diff_counts, "file_id", "left")
        .select(
            "folder",
            "csv_name",
            "n_matched",
            "n_missing",
            "n_extra",
            is_outdated.alias("outdated"),
        )
        .fillna(0)
    )


def audit_repeated_keys(spark: SparkSession, source: RawSource) -> DataFrame:
    """Find duplicate primary keys in each table's `.tbl` files, across all folders.

    One version means the lines are exact duplicates; more mean they conflict. Keys are compared as strings, and lines
    with an incomplete key are ignored. Keys are counted first so that full lines are compared only for duplicate keys.
    """
    raw = open_raw(spark, source)
    keyed_lines = (
        raw.lines_of(raw.declared_sources.withColumn("table_name", _file_stem()))
        .withColumn("key_text", _extract_key_text())
        .select("table_name", "key_text", "folder", "line_text")
    )
    key_columns = ["table_name", "key_text"]
    duplicate_keys = (
        keyed_lines.groupBy(key_columns)
        .agg(count("*").alias("n_lines"))
        .filter(col("n_lines") > 1)
    )
    return (
        join_group_totals(keyed_lines, duplicate_keys, key_columns)
        .groupBy(*key_columns, "n_lines")
        .agg(
            count_distinct("line_text").alias("n_versions"),
            count_distinct("folder").alias("n_folders"),
        )
    )


def _extract_key_text() -> Column:
    """Return a line's pipe-joined key fields for its `table_name`, or null if any is empty or not pipe-terminated."""
    tables_by_positions = defaultdict(list)
    for name, table in TABLES.items():
        tables_by_positions[tuple(map(table.columns.index, table.key))].append(name)

    def build_key(positions: tuple[int, ...]) -> Column:
        fields = [tbl_field(col("line_text"), position) for position in positions]
        return reduce(lambda acc, field: concat(acc, lit("|"), field), fields)

    table_name = col("table_name")
    return coalesce(
        *[
            when(table_name.isin(names), build_key(pos))
            for pos, names in tables_by_positions.items()
        ]
    )


def _file_stem() -> Column:
    return left("file_name", length("file_name") - len(TBL))


def _get_first_line_widths(raw: RawFolders, sources: DataFrame) -> DataFrame:
    """Return `file_id` and `width` for `sources` whose first line has a pipe, materialized so Spark knows the size."""
    widths = (
        raw.lines_of(sources)
        .groupBy("file_id")
        .agg(min_by(pipe_count(col("line_text")), "line_seq").alias("width"))
    )
    return materialize(widths.filter(col("width") > 0))


def _get_well_formed_lines(raw: RawFolders, widths: DataFrame) -> DataFrame:
    return raw.lines_of(widths).filter(
        malformed_line_reason(col("line_text"), col("width")).isNull()
    )
