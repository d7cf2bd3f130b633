"""Streaming conversion of raw archived lines to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tallydock.functions.delimited import malformed_line_reason, tbl_line_as_csv
from tallydock.operators.joins import broadcast_if_small
from tallydock.sources.raw import LINES_DDL, archived_lines_path, open_raw
from tallydock.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions, StreamJob


def stream_convert_lines(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append incoming lines of the eight known tables to `<target>/lines` exactly once, and return the converted rows.

    Lines can arrive out of order, so field counts come from the schema. Valid lines go to the `verdict=converted`
    partition and malformed ones, with source file and reason, to `verdict=rejected`. One commit covers both.
    """
    job = StreamJob(spark, target, pace, job="convert_lines")
    line = col("line_text")
    is_valid = col("reason").isNull()
    validated_lines = (
        job.arrivals(archived_lines_path(source), LINES_DDL)
        .join(broadcast_if_small(open_raw(spark, source).declared_sources), "file_id")
        .withColumn("reason", malformed_line_reason(line, col("width")))
        .select(
            "file_id",
            "line_seq",
            when(is_valid, tbl_line_as_csv(line)).alias("csv_line"),
            when(~is_valid, struct("folder", "file_name", line, "reason")).alias(
                "rejection"
            ),
            when(is_valid, "converted").otherwise("rejected").alias("verdict"),
        )
    )
    output_path = f"{job.target}/lines"
    job.run(
        validated_lines.writeStream.format("parquet")
        .partitionBy("verdict")
        .option("path", output_path)
    )
    output_df = spark.read.schema(validated_lines.schema).parquet(output_path)
    return output_df.filter(col("verdict") == "converted").select(
        "file_id", "line_seq", "csv_line"
    )
