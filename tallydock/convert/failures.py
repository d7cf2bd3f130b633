"""Per-file error isolation, so that one failed file does not abort the run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallydock.convert.recipes import UnusableSourceError
from tallydock.parallel import map_storage_calls
from tallydock.sources.storage import FileEntry
from tallydock.sources.text_files import batch_files

log = logging.getLogger(__name__)

Failures = dict[FileEntry, str]
Result = TypeVar("Result")

# Reason code for storage or Spark failures. All other codes describe a problem with the source.
IO_ERROR = "error"

_FILE_ERRORS = (UnusableSourceError, OSError, Py4JJavaError, PySparkException)


def try_each(
    entries: Iterable[FileEntry], func: Callable[[FileEntry], Result]
) -> tuple[dict[FileEntry, Result], Failures]:
    """Apply `func` to each entry and return the successful results and a reason code for each failure."""
    entries, results, failures = list(entries), {}, {}

    def try_entry(entry: FileEntry) -> None:
        try:
            results[entry] = func(entry)
        except _FILE_ERRORS as error:
            failures.update(_report_failure(entry, error))

    map_storage_calls(try_entry, entries)
    return {entry: results[entry] for entry in entries if entry in results}, failures


def try_in_batches(
    entries: Iterable[FileEntry], job: Callable[[Sequence[FileEntry]], Failures]
) -> Failures:
    """Run one job per batch of entries. Bisect and retry failed batches to isolate the failing entries."""

    def try_batch(batch: Sequence[FileEntry]) -> Failures:
        try:
            return job(batch)
        except _FILE_ERRORS as error:
            if len(batch) == 1:
                return _report_failure(batch[0], error)
            log.warning("a job for %d files failed; trying each half", len(batch))
        middle = len(batch) // 2
        return try_batch(batch[:middle]) | try_batch(batch[middle:])

    failures = {}
    for batch in batch_files(entries):
        failures |= try_batch(batch)
    return failures


def _report_failure(entry: FileEntry, error: Exception) -> Failures:
    if isinstance(error, UnusableSourceError):
        log.warning("%s is unusable: %s", entry.path, error)
        return {entry: str(error)}
    log.error("%s failed: %s", entry.path, error)
    return {entry: IO_ERROR}
