"""The Spark job shared by all conversions. Writes CSV and quarantine output in a single scan, without a shuffle."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, when

from tallydock.convert.failures import Failures, try_each, try_in_batches
from tallydock.convert.recipes import ConversionStrategy
from tallydock.sinks.staging import Staging
from tallydock.sinks.text_pieces import write_part_files
from tallydock.sources.storage import QUARANTINE_DIR, FileEntry, Storage
from tallydock.sources.text_files import read_lines

log = logging.getLogger(__name__)

QUARANTINE_COLUMNS = ("folder", "file_name", "line_text", "reason")

_QUARANTINE_FILE_NO = -1


def convert_sources(
    spark: SparkSession,
    sources: Iterable[FileEntry],
    target: str,
    strategy: ConversionStrategy,
    publish: Callable[[Staging, Mapping[FileEntry, list[FileEntry]]], Failures],
) -> tuple[Failures, list[str]]:
    """Convert the sources in batches, calling `publish` to commit each batch's staged CSV part files.

    Returns the failures, and the new directories under `_quarantine` that hold rejected lines as JSON.
    """
    field_counts, failures = try_each(
        sources, lambda source: strategy.width_of(Storage(spark, source.path), source)
    )
    sources_by_renderer = defaultdict(list)
    quarantine_dirs = []
    for source in field_counts:
        sources_by_renderer[strategy.renderer_of(source)].append(source)

    def convert_batch(batch: Sequence[FileEntry]) -> Failures:
        lines = strategy.renderer_of(batch[0])(
            read_lines(spark, batch, [field_counts[source] for source in batch])
        )
        with Staging(spark, target) as staging:
            part_files = write_part_files(staging, _route_rejected_lines(lines))
            rejected_parts = part_files[_QUARANTINE_FILE_NO]
            quarantine_path = f"{QUARANTINE_DIR}/{staging.run_id}"
            if rejected_parts:
                staging.publish(
                    rejected_parts[0].path.rpartition("/")[0], quarantine_path
                )
                log.warning(
                    "some lines are malformed and are kept in %s/%s",
                    staging.parent,
                    quarantine_path,
                )
            publish_failures = publish(
                staging,
                {source: part_files[file_no] for file_no, source in enumerate(batch)},
            )
        if (
            rejected_parts
        ):  # Record the path only after the batch succeeds, since failed batches are split and retried.
            quarantine_dirs.append(f"{staging.parent}/{quarantine_path}")
        return publish_failures

    for group in sources_by_renderer.values():
        failures |= try_in_batches(group, convert_batch)
    return failures, quarantine_dirs


def _route_rejected_lines(lines: DataFrame) -> DataFrame:
    """Route all rejected lines to a single quarantine file, serialized as JSON."""
    is_valid = col("reason").isNull()
    return lines.select(
        when(is_valid, col("file_no")).otherwise(_QUARANTINE_FILE_NO).alias("file_no"),
        when(is_valid, col("block")).otherwise(0).alias("block"),
        "position",
        when(is_valid, col("csv_line"))
        .otherwise(to_json(struct(*QUARANTINE_COLUMNS)))
        .alias("line_text"),
    )
