"""Convert each `NAME.tbl` to a single headerless `NAME.csv`, preserving line order.

Sources are processed in batches, without a shuffle. A CSV is published under its final name only once it is complete,
so a run can be interrupted at any point and restarted.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import IntEnum, StrEnum

from pyspark.sql import DataFrame, SparkSession

from tallydock.convert.failures import IO_ERROR, Failures, try_each
from tallydock.convert.recipes import CHECKED, ConversionStrategy
from tallydock.convert.rendering import convert_sources
from tallydock.sinks.staging import Staging
from tallydock.sinks.text_pieces import concat_part_files, require_concat_support
from tallydock.sources.inline import create_inline_df
from tallydock.sources.storage import FileEntry, Storage, join_path
from tallydock.sources.text_files import CSV, TBL, list_files

log = logging.getLogger(__name__)

PARTS_DIR_SUFFIX = "_out"


class ExitCode(IntEnum):
    """Process exit codes reported to the scheduler."""

    WRITTEN = 0
    ERROR = 1
    NO_SOURCES = 2
    NOTHING_WRITTEN = 3

    @classmethod
    def of(
        cls, n_sources: int, n_written: int, reasons: Iterable[str | None] = ()
    ) -> ExitCode:
        """Derive the exit code from counts and failure `reasons`. I/O failures are errors; unusable sources are not."""
        if IO_ERROR in reasons:
            return cls.ERROR
        if not n_sources:
            return cls.NO_SOURCES
        return cls.WRITTEN if n_written else cls.NOTHING_WRITTEN


class PriorOutputState(StrEnum):
    """State of a source's output before the current run."""

    FINISHED = "finished"
    INTERRUPTED = "interrupted"
    NEW = "new"


class Status(StrEnum):
    WRITTEN = "written"
    SKIPPED = "skipped"
    FAILED = "failed"


@dataclass(frozen=True)
class ConversionResult:
    """Result of converting one source. `csv` is its CSV file after the run, whether pre-existing or newly written."""

    source: FileEntry
    found: PriorOutputState
    status: Status
    reason: str | None
    csv: FileEntry | None


@dataclass(frozen=True)
class ConversionRun:
    """Per-source results of a run, and the quarantine directories that hold its rejected lines as JSON Lines."""

    outcomes: list[ConversionResult]
    quarantine: list[str]

    @property
    def written(self) -> list[FileEntry]:
        return [
            outcome.csv for outcome in self.outcomes if outcome.status is Status.WRITTEN
        ]

    @property
    def exit_code(self) -> ExitCode:
        return ExitCode.of(
            len(self.outcomes),
            len(self.written),
            [outcome.reason for outcome in self.outcomes],
        )


def convert_folder(
    spark: SparkSession,
    folder: str,
    overwrite: bool = False,
    *,
    recipe: ConversionStrategy = CHECKED,
    recursive: bool = False,
    target: str | None = None,
) -> ExitCode:
    """Convert the sources in a folder, writing each CSV next to its source or under `target`.

    Returns `ExitCode.ERROR` if the folder is missing, the storage cannot concatenate part files, or any read or write
    fails.
    """
    try:
        sources = list_files(spark, folder, recursive=recursive)
        return convert_files(
            spark, sources, target or folder, overwrite=overwrite, recipe=recipe
        ).exit_code
    except OSError as error:
        log.error("%s", error)
        return ExitCode.ERROR


def convert_tree(
    spark: SparkSession,
    root: str,
    *,
    overwrite: bool = False,
    recipe: ConversionStrategy = CHECKED,
) -> ConversionRun:
    """Recursively convert the sources under `root`, writing each CSV next to its source."""
    return convert_files(
        spark, list_files(spark, root), root, overwrite=overwrite, recipe=recipe
    )


def convert_folders(
    spark: SparkSession, root: str, folders: Sequence[str], *, overwrite: bool = False
) -> DataFrame:
    """Convert several folders under `root` in one job, and report each folder's exit code as if it had run alone."""
    storage = Storage(spark, root)
    sources = {
        folder: [
            entry
            for entry in storage.entries(root, folder)
            if not entry.is_dir and entry.name.endswith(TBL)
        ]
        for folder in folders
        if storage.is_dir(join_path(root, folder))
    }
    run = convert_files(
        spark,
        [source for files in sources.values() for source in files],
        root,
        overwrite=overwrite,
    )

    def summarize_folder(folder: str) -> tuple:
        folder_run = ConversionRun(
            [outcome for outcome in run.outcomes if outcome.source.folder == folder], []
        )
        exit_code = folder_run.exit_code if folder in sources else ExitCode.ERROR
        return (
            folder,
            overwrite,
            len(folder_run.outcomes),
            len(folder_run.written),
            exit_code,
        )

    return create_inline_df(
        spark,
        map(summarize_folder, folders),
        "folder string, overwrite boolean, n_sources long, n_written long, exit_code int",
    )


def convert_files(
    spark: SparkSession,
    sources: Sequence[FileEntry],
    target: str,
    *,
    overwrite: bool = False,
    recipe: ConversionStrategy = CHECKED,
) -> ConversionRun:
    """Convert each source to `<target>/<source folder>/NAME.csv`.

    A source whose CSV exists is skipped unless `overwrite` is set. The existing CSV is kept if the conversion fails.
    A `NAME_out` directory left by an interrupted run is archived once the new CSV is published.
    """
    storage = Storage(spark, target)
    require_concat_support(storage, target)
    listing_before = storage.listing(target, [source.folder for source in sources])
    directories = {name for name, entry in listing_before.items() if entry.is_dir}
    pending = [
        source
        for source in sources
        if overwrite or _csv_name(source) not in listing_before
    ]
    conflicts = {
        source: "target_is_directory"
        for source in pending
        if _csv_name(source) in directories
    }

    def publish_batch(
        staging: Staging, part_files: Mapping[FileEntry, list[FileEntry]]
    ) -> Failures:
        merged_files = dict(
            zip(part_files, concat_part_files(staging, list(part_files.values())))
        )

        def publish_csv(source: FileEntry) -> None:
            staging.publish(merged_files[source], _csv_name(source), replace=overwrite)
            if parts_dir_name(source) in directories:
                staging.set_aside(parts_dir_name(source))

        return try_each(part_files, publish_csv)[1]

    failures, quarantine_dirs = convert_sources(
        spark,
        [src for src in pending if src not in conflicts],
        target,
        recipe,
        publish_batch,
    )
    failures |= conflicts
    listing_after = storage.listing(target, [source.folder for source in sources])
    statuses = dict.fromkeys(pending, Status.WRITTEN) | dict.fromkeys(
        failures, Status.FAILED
    )

    def build_result(source: FileEntry) -> ConversionResult:
        name = _csv_name(source)
        status = statuses.get(source, Status.SKIPPED)
        reason = failures.get(source)
        unfinished_state = (
            PriorOutputState.INTERRUPTED
            if parts_dir_name(source) in directories
            else PriorOutputState.NEW
        )
        prior_state = (
            PriorOutputState.FINISHED if name in listing_before else unfinished_state
        )
        csv = listing_after.get(name)
        log.info(
            "%s: %s (source of %s bytes, found %s)",
            name,
            reason or status,
            f"{source.size:,}",
            prior_state,
        )
        return ConversionResult(
            source, prior_state, status, reason, csv if csv and not csv.is_dir else None
        )

    return ConversionRun([build_result(source) for source in sources], quarantine_dirs)


def parts_dir_name(source: FileEntry) -> str:
    """Return the directory for a source's CSV part files, relative to the target."""
    return join_path(source.folder, source.stem + PARTS_DIR_SUFFIX)


def _csv_name(source: FileEntry) -> str:
    return join_path(source.folder, source.stem + CSV)
