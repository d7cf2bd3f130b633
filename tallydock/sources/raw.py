"""Expose directories of raw files as two tables: file metadata and text lines.

Landing zones are often archived in this format (`raw_files` and `raw_lines`). Jobs that only inspect lines accept
either an archive or live directories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays, xxhash64

from tallydock.operators.joins import broadcast_if_small
from tallydock.schema import TABLES
from tallydock.sources.inline import create_inline_df
from tallydock.sources.text_files import CSV, TBL, line_order, list_files, read_lines

ENTRIES_DDL = "file_id long, folder string, file_name string, is_dir boolean, modified_at timestamp_ntz"
LINES_DDL = "file_id long, line_seq long, line_text string"


@dataclass(frozen=True)
class RawFolders:
    """File metadata and text lines for a set of raw files.

    `files` has `file_id`, `folder`, `file_name` and `modified_at`, and excludes directories.
    `lines` has `file_id`, `line_text` and `line_seq`, which orders a file's lines but is not contiguous.
    """

    files: DataFrame
    lines: DataFrame

    @property
    def sources(self) -> DataFrame:
        """The `.tbl` files."""
        return self.files.filter(col("file_name").endswith(TBL))

    @property
    def declared_sources(self) -> DataFrame:
        """The `.tbl` files named after a warehouse table, with that table's column count as `width`."""
        n_fields = {name + TBL: len(table.fields) for name, table in TABLES.items()}
        width = map_from_arrays(lit(list(n_fields)), lit(list(n_fields.values())))[
            col("file_name")
        ]
        return self.files.filter(col("file_name").isin(*n_fields)).withColumn(
            "width", width
        )

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Return the lines of `files`, joined with their file metadata on `file_id`."""
        return self.lines.join(broadcast_if_small(files), "file_id")


RawSource = str | RawFolders


def archived_lines_path(archive_dir: str) -> str:
    return f"{archive_dir}/raw_lines.parquet"


def open_raw(spark: SparkSession, source: RawSource) -> RawFolders:
    """Read the archive at `source`, or return `source` unchanged if it is already a `RawFolders`."""
    if isinstance(source, RawFolders):
        return source
    entries = spark.read.schema(ENTRIES_DDL).parquet(f"{source}/raw_files.parquet")
    lines = spark.read.schema(LINES_DDL).parquet(archived_lines_path(source))
    return RawFolders(entries.filter(~col("is_dir")).drop("is_dir"), lines)


def scan_folders(
    spark: SparkSession, root: str, suffix: str | tuple[str, ...] = (TBL, CSV)
) -> RawFolders:
    """Scan files under `root` ending in `suffix`. File IDs hash the folder and name, so they are stable across runs."""
    entries = list_files(spark, root, suffix)
    file_id = xxhash64("folder", "file_name").alias("file_id")
    files = create_inline_df(
        spark,
        [(file.folder, file.name, file.modified_ms * 1000) for file in entries],
        "folder string, file_name string, modified_at timestamp_ntz",
    )
    lines = read_lines(spark, entries).select(
        file_id, line_order().alias("line_seq"), "line_text"
    )
    return RawFolders(files.select(file_id, "*"), lines)
