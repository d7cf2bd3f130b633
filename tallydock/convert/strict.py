"""All-or-nothing conversion for consumers that cannot accept incomplete files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallydock.convert.failures import Failures, try_each, try_in_batches
from tallydock.convert.pieces import convert_files_to_parts, list_part_files
from tallydock.convert.recipes import CHECKED, first_line_width
from tallydock.functions.delimited import malformed_line_reason
from tallydock.sources.inline import create_inline_df
from tallydock.sources.storage import FileEntry, Storage
from tallydock.sources.text_files import (
    TBL,
    count_lines,
    index_blocks,
    list_files,
    read_lines,
)

COMMITTED = "committed"


def convert_all_or_nothing(
    spark: SparkSession, root: str, target: str, *, overwrite: bool = False
) -> DataFrame:
    """Convert the sources under `root` that have no malformed lines, and write nothing for the others.

    Each valid source becomes a directory of CSV part files in `target`. Returns one row per source with its `status`
    (`committed`, `skipped`, `bad_line`, `empty`, `no_fields` or `error`), the row number of its first malformed line,
    and its record count in `target` after the run.
    """
    storage = Storage(spark, root)
    sources = list_files(spark, root)
    first_bad_rows: dict[FileEntry, int] = {}

    def validate_batch(batch: Sequence[FileEntry]) -> Failures:
        lines = read_lines(spark, batch, [field_counts[source] for source in batch])
        malformed_rows = {
            batch[file_no]: row_no
            for file_no, row_no in _find_first_malformed_rows(lines).collect()
        }
        first_bad_rows.update(malformed_rows)
        return dict.fromkeys(malformed_rows, "bad_line")

    field_counts, statuses = try_each(
        sources, lambda source: first_line_width(storage, source)
    )
    statuses |= try_in_batches(field_counts, validate_batch)
    valid_sources = [source for source in sources if source not in statuses]
    run = convert_files_to_parts(
        spark, valid_sources, target, recipe=CHECKED, overwrite=overwrite
    )
    statuses |= (
        dict.fromkeys(run.outputs, COMMITTED)
        | dict.fromkeys(run.skipped, "skipped")
        | run.failures
    )

    status_df = create_inline_df(
        spark,
        [
            (source.folder, source.name, statuses[source], first_bad_rows.get(source))
            for source in sources
        ],
        "folder string, file_name string, status string, first_bad_row long",
    )
    return status_df.join(
        count_lines(spark, list_part_files(spark, run, TBL)),
        ["folder", "file_name"],
        "left",
    ).select(
        "folder",
        "file_name",
        "status",
        "first_bad_row",
        coalesce("n_lines", lit(0)).alias("n_published"),
    )


def _find_first_malformed_rows(lines: DataFrame) -> DataFrame:
    """Return `file_no` and the row number of the first malformed line, for each file that has one."""
    is_malformed = malformed_line_reason(col("line_text"), col("width")).isNotNull()
    return (
        index_blocks(
            lines, F.min(when(is_malformed, col("position"))).alias("first_bad")
        )
        .filter(col("first_bad").isNotNull())
        .groupBy("file_no")
        .agg(F.min(col("first_bad") + col("shift")))
    )
