"""Load delimited files into a single typed table.

Each load appends a numbered batch to `<target>/wh_<table>.parquet` and `<target>/quarantine/<table>`. A batch includes
a manifest of its source files, so one rename commits both the rows and the manifest, making reruns idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallydock.operators.parsing import REJECTION_TYPE, parse_strictly
from tallydock.parallel import map_storage_calls
from tallydock.schema import Table
from tallydock.sinks.sorted_out import stage_valid_and_rejected
from tallydock.sinks.staging import Staging
from tallydock.sources.storage import FileEntry, Storage, literal_glob
from tallydock.sources.text_files import TBL, batch_files, list_files, read_lines
from tallydock.sources.warehouse import table_dir

log = logging.getLogger(__name__)

_MANIFEST_FILE = "_files.json"


class LoadedTable:
    """A target table and its quarantine. Only one loader per table may run at a time.

    `n_offered` counts the input files that matched this table, and `n_added` counts those loaded or reloaded.
    """

    def __init__(self, spark: SparkSession, target: str, table: Table):
        self.table = table
        self.n_offered = self.n_added = 0
        self._spark = spark
        self._storage = Storage(spark, target)
        self._target = target
        self._rows_dir = table_dir(table)
        self._quarantine_dir = f"quarantine/{table.name}"

    def rows(self) -> DataFrame:
        """Return the accepted rows: the source file's `folder`, followed by the schema columns."""
        reader = self._spark.read.schema(f"folder string, {self.table.ddl}")
        return reader.parquet(literal_glob(f"{self._target}/{self._rows_dir}")).select(
            "folder", *self.table.columns
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined lines: `folder`, `file_name`, `line_text`, `reason` and the invalid `column_name`."""
        reader = self._spark.read.schema(
            f"folder string, file_name string, rejection {REJECTION_TYPE}"
        )
        quarantine_df = reader.parquet(
            literal_glob(f"{self._target}/{self._quarantine_dir}")
        )
        return quarantine_df.select("folder", "file_name", "rejection.*")

    def files(self) -> dict[str, FileEntry]:
        """Return each loaded file's metadata as of load time, keyed by full path."""
        return {file.path: file for files in self._batches().values() for file in files}

    def load(
        self, files: Sequence[FileEntry], suffix: str = TBL, *, overwrite: bool = False
    ) -> LoadedTable:
        """Load the `files` that match this table's name and have not been loaded yet.

        Raise if a loaded file's size or modification time has changed. With `overwrite`, replace its rows instead.
        This rewrites their batch, so any stream reading the table must restart with a new target.
        """
        batches = self._batches()
        incoming = {
            file.path: file for file in files if file.name == self.table.name + suffix
        }
        loaded = {file.path: file for manifest in batches.values() for file in manifest}
        new_files = [file for path, file in incoming.items() if path not in loaded]
        changed = {
            path
            for path, file in incoming.items()
            if _file_version(loaded.get(path, file)) != _file_version(file)
        }
        if changed and not overwrite:
            raise ValueError(
                f"{min(changed)} has changed since it was loaded; overwrite to replace its rows"
            )
        for directory in (self._rows_dir, self._quarantine_dir):
            self._storage.make_dir(f"{self._target}/{directory}")
        for batch_id, manifest in batches.items():
            if stale_folders := {
                file.folder for file in manifest if file.path in changed
            }:
                # Rows identify their source file only by folder, so preserve the folder from the manifest.
                to_reload = [
                    replace(incoming.get(f.path, f), folder=f.folder)
                    for f in manifest
                    if f.folder in stale_folders
                ]
                self._store_batch(
                    batch_id,
                    to_reload,
                    suffix,
                    [file for file in manifest if file.folder not in stale_folders],
                )
        # A batch ID can be reused if an earlier run was interrupted while replacing that batch.
        unused_batch_ids = (
            batch_id for batch_id in count(1) if batch_id not in batches
        )
        for batch, batch_id in zip(batch_files(new_files), unused_batch_ids):
            self._store_batch(batch_id, batch, suffix)
        self.n_offered += len(incoming)
        self.n_added += len(new_files) + len(changed)
        return self

    def _batches(self) -> dict[int, list[FileEntry]]:
        manifest_files = self._storage.glob(
            f"{self._target}/{self._rows_dir}", f"batch=*/{_MANIFEST_FILE}"
        )
        batch_ids = [
            int(entry.path.rpartition("batch=")[2].partition("/")[0])
            for entry in manifest_files
        ]
        manifests = map_storage_calls(
            self._storage.read_json, [entry.path for entry in manifest_files]
        )
        return {
            batch_id: [FileEntry(**file) for file in files]
            for batch_id, files in zip(batch_ids, manifests)
        }

    def _store_batch(
        self,
        batch_id: int,
        files: Sequence[FileEntry],
        suffix: str,
        retained_files: Sequence[FileEntry] = (),
    ) -> None:
        """Parse `files` and write them as a batch, preserving the batch's existing rows from `retained_files`."""
        rows_dir = f"{self._rows_dir}/batch={batch_id}"
        quarantine_dir = f"{self._quarantine_dir}/batch={batch_id}"
        lines_df = read_lines(self._spark, files).select(
            "folder", "file_name", "line_text"
        )
        parsed_df = parse_strictly(lines_df, self.table, suffix)
        if retained_files:
            paths = [
                literal_glob(f"{self._target}/{directory}")
                for directory in (rows_dir, quarantine_dir)
            ]
            existing_df = self._spark.read.schema(parsed_df.schema).parquet(*paths)
            parsed_df = parsed_df.union(
                existing_df.filter(
                    col("folder").isin([file.folder for file in retained_files])
                )
            )
        with Staging(self._spark, self._target) as staging:
            staged = stage_valid_and_rejected(staging, parsed_df)
            self._storage.write_json(
                f"{staged.accepted}/{_MANIFEST_FILE}",
                list(map(asdict, [*retained_files, *files])),
            )
            # A failure between these two calls leaves an orphaned quarantine batch, which the next load overwrites.
            staging.publish(staged.rejected, quarantine_dir, replace=True)
            staging.publish(staged.accepted, rows_dir, replace=True)
        log.info(
            "%s: %d rows loaded, %d lines rejected",
            self.table.name,
            staged.n_accepted,
            staged.n_rejected,
        )


def _file_version(file: FileEntry) -> tuple[int, int]:
    return file.size, file.modified_ms


def load_table(
    spark: SparkSession,
    root: str,
    table: Table,
    target: str,
    suffix: str = TBL,
    *,
    overwrite: bool = False,
) -> LoadedTable:
    """Load every file under `root` matching the table name: `.tbl` by default, or headerless CSV with `suffix=".csv"`.

    A line is accepted if its field count matches the schema, every field is valid for its type, and only nullable
    fields are empty. Values are not trimmed or rounded, duplicates are kept, and keys are not validated.
    """
    return LoadedTable(spark, target, table).load(
        list_files(spark, root, suffix), suffix, overwrite=overwrite
    )
