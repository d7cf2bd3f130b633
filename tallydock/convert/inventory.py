"""Inventory of source files and their converted outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.sources.inline import create_inline_df
from tallydock.sources.storage import FileEntry, Storage
from tallydock.sources.text_files import CSV, TBL, count_lines


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """List each `.tbl` and `.csv` file under `root` with its line count, size and whether its counterpart exists."""
    entries = list(Storage(spark, root).walk(root))
    existing = {(entry.folder, entry.name) for entry in entries}
    files = [
        entry
        for entry in entries
        if not entry.is_dir and entry.name.endswith((TBL, CSV))
    ]

    def describe_file(file: FileEntry) -> tuple:
        suffix, other_suffix = (TBL, CSV) if file.name.endswith(TBL) else (CSV, TBL)
        return (
            file.folder,
            file.name,
            suffix.lstrip("."),
            file.size,
            (file.folder, file.stem + other_suffix) in existing,
        )

    ddl = "folder string, file_name string, kind string, size_bytes long, has_counterpart boolean"
    return (
        create_inline_df(spark, map(describe_file, files), ddl)
        .join(count_lines(spark, files), ["folder", "file_name"])
        .select(
            "folder", "file_name", "kind", "n_lines", "size_bytes", "has_counterpart"
        )
    )
