"""Recover records that the loader rejects only because of a missing newline or trailing pipe delimiter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    posexplode,
    regexp_extract_all,
    when,
)

from tallydock.functions.delimited import pipe_count
from tallydock.sources.raw import RawSource, open_raw


def recover_damaged_lines(spark: SparkSession, source: RawSource) -> DataFrame:
    """Return the well-formed records recoverable from malformed lines of the eight known table schemas.

    `repair` is `unglued` for each complete record split out of a concatenated line, and `closed` for a record missing
    its trailing pipe. A `closed` record may also have a truncated comment, which cannot be detected from the line.
    Values are not validated: the output is meant to be resubmitted and go through the normal load validation.
    """
    raw = open_raw(spark, source)
    line = col("line_text")
    terminated_line = col("closed_line")
    width = col("width")
    n_fields = col("n_fields")
    is_unterminated = ~line.endswith("|")
    recoverable_df = (
        raw.lines_of(raw.declared_sources)
        .filter(line != "")
        .withColumn("n_fields", pipe_count(line) + is_unterminated.cast("int"))
        .filter((n_fields % width == 0) & (is_unterminated | (n_fields > width)))
        .withColumn(
            "closed_line", when(is_unterminated, concat(line, lit("|"))).otherwise(line)
        )
    )
    record_no = col("index") + 1
    return recoverable_df.select(
        "*",
        posexplode(_extract_records(terminated_line, width)).alias("index", "record"),
    ).select(
        "folder",
        "file_name",
        "line_seq",
        record_no.alias("record_no"),
        when(is_unterminated & (record_no * width == n_fields), "closed")
        .otherwise("unglued")
        .alias("repair"),
        col("record").alias("line_text"),
    )


def _extract_records(line: Column, width: Column) -> Column:
    return regexp_extract_all(line, format_string(r"(?:[^|]*+\|){%d}", width), 0)
