"""CSV output as a `NAME_out` directory of part files, a layout that works on any storage backend at any size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tallydock.convert.failures import Failures, try_each, try_in_batches
from tallydock.convert.folders import PARTS_DIR_SUFFIX, ExitCode, parts_dir_name
from tallydock.convert.recipes import PADDED, ConversionStrategy, UnusableSourceError
from tallydock.convert.rendering import convert_sources
from tallydock.functions.delimited import csv_pieces
from tallydock.parallel import map_storage_calls
from tallydock.sinks.staging import Staging
from tallydock.sinks.text_pieces import (
    move_part_files,
    concat_part_files,
    require_concat_support,
    write_part_files,
)
from tallydock.sources.storage import FileEntry, Storage, join_path
from tallydock.sources.text_files import CSV, TBL, list_files, read_lines

PART_FILE_PREFIX = "part-"


@dataclass(frozen=True)
class PartFilesRun:
    """The output for each successful input, and a reason code for each failed one.

    `skipped` holds the inputs whose output already existed. `kept` maps merged directories to their archive paths;
    their data is stored twice until they are cleaned up.
    """

    outputs: dict[FileEntry, FileEntry]
    failures: Failures
    skipped: frozenset[FileEntry] = frozenset()
    kept: dict[FileEntry, str] = field(default_factory=dict)

    @property
    def exit_code(self) -> ExitCode:
        n_written = len(self.outputs) - len(self.skipped)
        return ExitCode.of(
            len(self.outputs) + len(self.failures), n_written, self.failures.values()
        )

    def complete(self) -> PartFilesRun:
        """Return this run, or raise `OSError` if any input failed. Use when partial results are not acceptable."""
        if self.failures:
            raise OSError(
                f"could not convert {', '.join(sorted(entry.path for entry in self.failures))}"
            )
        return self


def convert_to_parts(
    spark: SparkSession, root: str, *, recipe: ConversionStrategy = PADDED
) -> PartFilesRun:
    """Convert each source under `root` to a sibling `NAME_out` directory whose part file names sort in source order.

    By default no schema is assumed and no line is rejected: each is truncated or padded to the first line's field
    count. An existing `NAME_out` is archived.
    """
    return convert_files_to_parts(
        spark, list_files(spark, root), root, recipe=recipe, overwrite=True
    )


def convert_files_to_parts(
    spark: SparkSession,
    sources: Sequence[FileEntry],
    target: str,
    *,
    recipe: ConversionStrategy,
    overwrite: bool = False,
) -> PartFilesRun:
    """Convert each source to `<target>/<source folder>/NAME_out`. Skip existing outputs unless `overwrite` is set."""
    storage = Storage(spark, target)
    folders = [source.folder for source in sources]
    listing_before = {} if overwrite else storage.listing(target, folders)
    skipped = frozenset(
        source for source in sources if parts_dir_name(source) in listing_before
    )

    def publish_batch(
        staging: Staging, part_files: Mapping[FileEntry, list[FileEntry]]
    ) -> Failures:
        def publish_parts_dir(source: FileEntry) -> None:
            directory = move_part_files(
                staging, part_files[source], f"{PART_FILE_PREFIX}{{:08d}}{CSV}"
            )
            staging.publish(directory, parts_dir_name(source), replace=overwrite)

        return try_each(part_files, publish_parts_dir)[1]

    failures, _ = convert_sources(
        spark,
        [src for src in sources if src not in skipped],
        target,
        recipe,
        publish_batch,
    )
    listing_after = storage.listing(target, folders)
    return PartFilesRun(
        {
            src: listing_after[parts_dir_name(src)]
            for src in sources
            if src not in failures
        },
        failures,
        skipped,
    )


def list_part_files(
    spark: SparkSession, run: PartFilesRun, suffix: str
) -> list[FileEntry]:
    """List a run's part files, labeled with their source's stem plus `suffix` so they read as one logical file."""

    def list_source_parts(source: FileEntry) -> list[FileEntry]:
        directory = run.outputs[source].path
        entries = Storage(spark, directory).entries(directory)
        overrides = {"folder": source.folder, "name": source.stem + suffix}
        return [
            replace(entry, **overrides)
            for entry in entries
            if entry.name.startswith(PART_FILE_PREFIX)
        ]

    return [
        part
        for parts in map_storage_calls(list_source_parts, run.outputs)
        for part in parts
    ]


def read_fields(spark: SparkSession, run: PartFilesRun) -> DataFrame:
    """Read the records written by `convert_to_parts` as `fields`, with the source's `folder` and `file_name`."""
    split_df = read_lines(spark, list_part_files(spark, run, TBL)).withColumn(
        "pieces", csv_pieces(col("line_text"))
    )
    return split_df.select(
        "folder", "file_name", F.slice("pieces", 1, size("pieces") - 1).alias("fields")
    )


def merge_part_files(spark: SparkSession, root: str) -> PartFilesRun:
    """Merge the part files of each `NAME_out` directory under `root`, in name order, into a sibling `NAME.csv`.

    Lines stay separate even if a part file has no trailing newline. After a merge, any previous CSV is archived, as is
    the directory with all its contents. Nested directories are merged deepest first, so an inner CSV moves with the
    outer directory. A directory with no part files fails without stopping the others.
    """
    storage = Storage(spark, root)
    require_concat_support(storage, root)
    entries = list(storage.walk(root))
    directories = {entry.relative_path for entry in entries if entry.is_dir}
    parts_by_path = defaultdict(list)
    outputs = {}
    archive_paths = {}
    for entry in entries:
        if not entry.is_dir and entry.name.startswith(PART_FILE_PREFIX):
            parts_by_path[entry.folder].append(entry)

    def get_mergeable_parts(directory: FileEntry) -> list[FileEntry]:
        if join_path(directory.folder, _merged_name(directory)) in directories:
            raise UnusableSourceError("target_is_directory")
        if not (parts := parts_by_path.get(directory.relative_path)):
            raise UnusableSourceError("no_pieces")
        return parts

    def merge_batch(batch: Sequence[FileEntry]) -> Failures:
        input_parts = [part for directory in batch for part in parts_by_dir[directory]]
        with Staging(spark, root) as staging:
            staged_blocks = write_part_files(staging, read_lines(spark, input_parts))
            blocks_by_part = {
                part: staged_blocks[file_no] for file_no, part in enumerate(input_parts)
            }
            block_groups = [
                [
                    block
                    for part in parts_by_dir[directory]
                    for block in blocks_by_part[part]
                ]
                for directory in batch
            ]
            merged_files = dict(zip(batch, concat_part_files(staging, block_groups)))

            def publish_csv(directory: FileEntry) -> None:
                staging.publish(
                    merged_files[directory],
                    join_path(directory.folder, _merged_name(directory)),
                    replace=True,
                )
                archive_paths[directory] = staging.set_aside(directory.relative_path)
                outputs[directory] = storage.find(
                    root, directory.folder, _merged_name(directory)
                )

            return try_each(batch, publish_csv)[1]

    parts_by_dir, failures = try_each(
        (e for e in entries if e.is_dir and e.name.endswith(PARTS_DIR_SUFFIX)),
        get_mergeable_parts,
    )
    mergeable = {directory.path: directory for directory in parts_by_dir}
    ancestor_dirs = {
        d: [mergeable[path] for path in _ancestors(d.path) if path in mergeable]
        for d in parts_by_dir
    }
    for depth in sorted(set(map(len, ancestor_dirs.values())), reverse=True):
        failures |= try_in_batches(
            [
                directory
                for directory in parts_by_dir
                if len(ancestor_dirs[directory]) == depth
            ],
            merge_batch,
        )
    for directory, csv in outputs.items():
        if archived_dir := next(
            (
                ancestor
                for ancestor in ancestor_dirs[directory]
                if ancestor in archive_paths
            ),
            None,
        ):
            outputs[directory] = replace(
                csv,
                path=archive_paths[archived_dir]
                + csv.path.removeprefix(archived_dir.path),
            )
    return PartFilesRun(outputs, failures, kept=archive_paths)


def _ancestors(path: str) -> Iterator[str]:
    while path := path.rpartition("/")[0]:
        yield path


def _merged_name(directory: FileEntry) -> str:
    return directory.name.removesuffix(PARTS_DIR_SUFFIX) + CSV
