"""Conversion run summaries. Counts and lines are read back from storage, so they also verify the output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallydock.convert.folders import ConversionRun, PriorOutputState, Status
from tallydock.convert.rendering import QUARANTINE_COLUMNS
from tallydock.sources.inline import create_inline_df
from tallydock.sources.storage import FileEntry, literal_glob
from tallydock.sources.text_files import CSV, count_lines, read_numbered_lines


def read_csv_lines(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Return `folder`, `csv_name`, `row_no` and `csv_line` for every line of the given CSV files."""
    return read_numbered_lines(spark, files).withColumnsRenamed(
        {"file_name": "csv_name", "line_text": "csv_line"}
    )


def read_rejected_lines(spark: SparkSession, run: ConversionRun) -> DataFrame:
    """Read the run's quarantined lines, with their source file and rejection reason."""
    ddl = ", ".join(f"{name} string" for name in QUARANTINE_COLUMNS)
    return spark.read.schema(ddl).json([literal_glob(path) for path in run.quarantine])


def run_report(spark: SparkSession, run: ConversionRun) -> DataFrame:
    """Report each source's status and, if it was written, its written and rejected line counts and CSV size."""
    rejected_df = (
        read_rejected_lines(spark, run)
        .groupBy("folder", "file_name")
        .agg(count("*").alias("n_rejected"))
    )
    is_written = col("status") == Status.WRITTEN.value
    return (
        _outcomes_with_counts(spark, run, run.written)
        .join(rejected_df, ["folder", "file_name"], "left")
        .select(
            "folder",
            "file_name",
            "status",
            col("n_lines").alias("n_written"),
            when(is_written, coalesce("n_rejected", lit(0))).alias("n_rejected"),
            when(is_written, col("csv_bytes")).alias("csv_bytes"),
        )
    )


def overwrite_report(spark: SparkSession, run: ConversionRun) -> DataFrame:
    """Report whether each source's CSV was created or replaced, with its current line and byte counts."""
    action = (
        when(col("status") != Status.WRITTEN.value, col("status"))
        .when(col("found") == PriorOutputState.FINISHED.value, "replaced")
        .otherwise("created")
    )
    outcomes_df = _outcomes_with_counts(spark, run, _list_existing_csv_files(run))
    return outcomes_df.select(
        "folder", "csv_name", action.alias("action"), "n_lines", "n_bytes"
    )


def resume_report(spark: SparkSession, run: ConversionRun) -> DataFrame:
    """Report each source's prior output state and the current line count of its CSV."""
    return _outcomes_with_counts(spark, run, _list_existing_csv_files(run)).select(
        "folder", "file_name", "found", "n_lines"
    )


def _list_existing_csv_files(run: ConversionRun) -> list[FileEntry]:
    return [outcome.csv for outcome in run.outcomes if outcome.csv]


def _outcomes_with_counts(
    spark: SparkSession, run: ConversionRun, csv_files: Sequence[FileEntry]
) -> DataFrame:
    outcomes_df = create_inline_df(
        spark,
        [
            (
                o.source.folder,
                o.source.name,
                o.source.stem + CSV,
                o.found,
                o.status,
                o.csv and o.csv.size,
            )
            for o in run.outcomes
        ],
        "folder string, file_name string, csv_name string, found string, status string, csv_bytes long",
    )
    counts_df = count_lines(spark, csv_files).withColumnRenamed("file_name", "csv_name")
    return outcomes_df.join(counts_df, ["folder", "csv_name"], "left")
