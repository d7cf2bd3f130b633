"""Read text files in parallel, tracking the source file and position of each line."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    row_number,
    when,
)

from tallydock.functions.delimited import pipe_count
from tallydock.parallel import map_storage_calls
from tallydock.sinks.scratch import materialize, scratch_path
from tallydock.sources.inline import create_inline_df
from tallydock.sources.storage import FileEntry, Storage, literal_glob, local_path

TBL = ".tbl"
CSV = ".csv"

# Enough input for a few thousand tasks.
BATCH_BYTES = 1 << 40

# A listing of this many files takes tens of megabytes. Larger listings are split across multiple scans.
_MAX_BROADCAST_FILES = 100_000

# An index of this many blocks also takes tens of megabytes, and covers 128 TB at the default block size.
_MAX_BROADCAST_BLOCKS = 1_000_000

# Exceeds any position within a block, so that block offset and position can be packed into one sort key.
_POSITIONS_PER_BLOCK = 2**63 - 1

_BYTE_ORDER_MARK = "\ufeff".encode()
_HEAD_BYTES = 1 << 16
_FILE_DDL = "file_no int, folder string, file_name string, width int"


def list_files(
    spark: SparkSession,
    root: str,
    suffix: str | tuple[str, ...] = TBL,
    *,
    recursive: bool = True,
) -> list[FileEntry]:
    """List the files under `root` whose names end in `suffix` (case-sensitive), excluding directories."""
    storage = Storage(spark, root)
    entries = storage.walk(root) if recursive else storage.entries(root)
    return [
        entry for entry in entries if not entry.is_dir and entry.name.endswith(suffix)
    ]


def batch_files(files: Iterable[FileEntry]) -> Iterator[list[FileEntry]]:
    """Group files into batches sized for one job and commit each, so that an interruption loses at most one batch."""
    batch, n_bytes = [], 0
    for file in files:
        batch.append(file)
        n_bytes += file.size
        if n_bytes >= BATCH_BYTES or len(batch) == _MAX_BROADCAST_FILES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def read_lines(
    spark: SparkSession, files: Sequence[FileEntry], widths: Sequence[int] | None = None
) -> DataFrame:
    """Read each line as `line_text`, with its file's `file_no` (index in `files`), `folder`, `file_name` and `width`.

    Spark splits large files into blocks. `block` orders a file's blocks, and `position` increments by one within each.
    """
    widths = widths or [None] * len(files)
    non_empty_files = [
        _InputFile(file, file_no, widths[file_no])
        for file_no, file in enumerate(files)
        if file.size
    ]
    storage = Storage(spark, files[0].path) if files else None
    prefixes = map_storage_calls(
        lambda input_file: storage.head(input_file.file.path, len(_BYTE_ORDER_MARK)),
        non_empty_files,
    )
    non_bom_files = [
        input_file
        for input_file, prefix in zip(non_empty_files, prefixes)
        if prefix != _BYTE_ORDER_MARK
    ]
    bom_files = [
        input_file
        for input_file, prefix in zip(non_empty_files, prefixes)
        if prefix == _BYTE_ORDER_MARK
    ]
    lines = _scan(spark, storage, non_bom_files)
    return (
        lines.unionByName(_scan_bom_files(spark, storage, bom_files))
        if bom_files
        else lines
    )


def count_first_line_pipes(storage: Storage, file: FileEntry) -> int:
    """Count the pipe delimiters in a file's first line, falling back to a Spark job for very long lines."""
    first_line, *rest = re.split(
        rb"[\r\n]", storage.head(file.path, _HEAD_BYTES), maxsplit=1
    )
    if rest or file.size <= _HEAD_BYTES:
        return first_line.count(b"|")
    return (
        read_lines(storage.spark, [file])
        .agg(min_by(pipe_count(col("line_text")), line_order()))
        .first()[0]
    )


def line_order() -> Column:
    """Return a sort key that orders `read_lines` rows within a file. Its values are not consecutive."""
    return col("block").cast("decimal(18,0)") * _POSITIONS_PER_BLOCK + col("position")


class _InputFile(NamedTuple):
    file: FileEntry
    number: int
    width: int | None

    def describe(self) -> tuple:
        return self.number, self.file.folder, self.file.name, self.width


def _scan(
    spark: SparkSession, storage: Storage, files: Sequence[_InputFile]
) -> DataFrame:
    if len(files) > _MAX_BROADCAST_FILES:
        middle = len(files) // 2
        return _scan(spark, storage, files[:middle]).union(
            _scan(spark, storage, files[middle:])
        )
    readable_files = [
        _ensure_spark_readable(storage, input_file.file) for input_file in files
    ]
    file_metadata = [
        (storage.uri(file), *input_file.describe())
        for file, input_file in zip(readable_files, files)
    ]
    # recursiveFileLookup disables partition discovery from directory names.
    lines = spark.read.text(
        [literal_glob(file.path) for file in readable_files], recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    unlisted_file_error = raise_error(
        concat(lit("read a file that was not listed: "), "uri")
    )
    return (
        lines.join(
            broadcast(
                create_inline_df(spark, file_metadata, f"uri string, {_FILE_DDL}")
            ),
            "uri",
            "left",
        )
        .withColumns(
            {
                name: coalesce(name, unlisted_file_error)
                for name in ("file_no", "file_name")
            }
        )
        .drop("uri")
    )


def _scan_bom_files(
    spark: SparkSession, storage: Storage, files: Sequence[_InputFile]
) -> DataFrame:
    """Read files that start with a BOM (U+FEFF) and restore it. Spark strips it, and reads BOM-only files as empty."""
    bom = _BYTE_ORDER_MARK.decode()
    block_window = Window.partitionBy("file_no", "block").orderBy("position")
    is_first_line = (col("block") == 0) & (row_number().over(block_window) == 1)
    lines = _scan(
        spark,
        storage,
        [
            input_file
            for input_file in files
            if input_file.file.size > len(_BYTE_ORDER_MARK)
        ],
    )
    restored_lines = lines.withColumn(
        "line_text", concat(when(is_first_line, bom).otherwise(""), "line_text")
    )
    bom_only_rows = [
        (0, 0, bom, *input_file.describe())
        for input_file in files
        if input_file.file.size == len(_BYTE_ORDER_MARK)
    ]
    return restored_lines.unionByName(
        create_inline_df(
            spark,
            bom_only_rows,
            f"block long, position long, line_text string, {_FILE_DDL}",
        )
    )


def _ensure_spark_readable(storage: Storage, file: FileEntry) -> FileEntry:
    """Symlink files that Spark would skip (leading `_` or `.`) or fail on (colons). Linking needs a mounted disk."""
    is_hidden = file.path.rpartition("/")[2].startswith(("_", "."))
    if not is_hidden and not (
        file.path.startswith("file:") and ":" in local_path(file.path)
    ):
        return file
    link_dir = scratch_path(storage.spark, "link")
    scratch_storage = Storage(storage.spark, link_dir)
    if not (scratch_storage.is_mounted and storage.is_mounted):
        raise OSError(f"Spark cannot read a file of this name; rename {file.path}")
    scratch_storage.make_dir(link_dir)
    link_path = scratch_storage.qualify(f"{link_dir}/file")
    os.symlink(local_path(file.path), local_path(link_path))
    return replace(file, path=link_path)


def count_lines(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Return `folder`, `file_name`, `n_lines` and `n_bytes` (excluding line endings) for each file, even if empty."""
    empty_file_rows = [
        (file.folder, file.name, 0, 0) for file in files if not file.size
    ]
    return (
        read_lines(spark, files)
        .groupBy("folder", "file_name")
        .agg(
            count("*").alias("n_lines"),
            F.sum(octet_length("line_text")).alias("n_bytes"),
        )
        .union(
            create_inline_df(
                spark,
                empty_file_rows,
                "folder string, file_name string, n_lines long, n_bytes long",
            )
        )
    )


def index_blocks(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """For each `read_lines` block, compute `aggregates` and the `shift` from `position` to a 1-based row number.

    The cumulative sum runs over one row per block, so no single task has to process a whole file.
    """
    preceding_blocks = (
        Window.partitionBy("file_no")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = coalesce(F.sum("n_lines").over(preceding_blocks), lit(0))
    return (
        lines.groupBy("file_no", "block")
        .agg(count("*").alias("n_lines"), F.min("position").alias("first"), *aggregates)
        .withColumn("shift", lines_before - col("first") + 1)
        .drop("n_lines", "first")
    )


def read_numbered_lines(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Return `folder`, `file_name`, `row_no` (1-based) and `line_text` for every line.

    The first scan counts the lines in each block and the second numbers them. Both use a dedicated session with a
    fixed split size, since Spark would otherwise choose different splits when executors are added or removed.
    """
    scan_session = spark.newSession()
    scan_session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        scan_session.conf.set(key, spark.conf.get(key))
    lines = read_lines(scan_session, files)
    lines = create_inline_df(spark, [], lines.schema.toDDL()).union(
        lines
    )  # Run the rest with the caller's config.
    block_index = materialize(index_blocks(lines))
    if block_index.count() <= _MAX_BROADCAST_BLOCKS:
        block_index = broadcast(block_index)
    indexed_lines = lines.join(block_index, ["file_no", "block"])
    return indexed_lines.select(
        "folder",
        "file_name",
        (col("position") + col("shift")).alias("row_no"),
        "line_text",
    )
