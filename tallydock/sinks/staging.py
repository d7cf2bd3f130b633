"""Staged writes that publish output to its final path only once it is complete.

Each job writes to its own staging directory and publishes by renaming. Only that directory is ever deleted: replaced
or leftover output is backed up to `_replaced/<run>/`, where an operator can restore or discard it.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tallydock.sources.storage import REPLACED_DIR, STAGING_PREFIX, Storage

log = logging.getLogger(__name__)


class Staging:
    """Context manager for a staging directory in `parent`. Outputs can be published anywhere under `parent`."""

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.storage = Storage(spark, parent)
        self.parent = self.storage.qualify(parent)
        self.run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self._root = f"{self.parent}/{STAGING_PREFIX}{self.run_id}"

    def __enter__(self) -> Staging:
        self.storage.make_dir(self._root)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.storage.fs.delete(self.storage.hadoop_path(self._root), True)

    def new_path(self) -> str:
        """Return a unique path in the staging directory."""
        return f"{self._root}/{uuid.uuid4().hex[:12]}"

    def publish(self, staged_path: str, name: str, *, replace: bool = False) -> None:
        """Move staged output to `name`, relative to the parent. Restore any replaced output if the move fails."""
        target_path = f"{self.parent}/{name}"
        backup_path = (
            self.set_aside(name)
            if replace and self.storage.exists(target_path)
            else None
        )
        try:
            self.storage.rename(staged_path, target_path)
        except BaseException:
            if backup_path:
                self.storage.rename(backup_path, target_path)
            raise

    def set_aside(self, name: str) -> str:
        """Move `name`, relative to the parent, to this run's backup directory and return the backup path."""
        backup_path = f"{self.parent}/{REPLACED_DIR}/{self.run_id}/{name}"
        self.storage.rename(f"{self.parent}/{name}", backup_path)
        log.info(
            "%s is kept as %s (%s bytes)",
            name,
            backup_path,
            f"{self.storage.total_size(backup_path):,}",
        )
        return backup_path


def write_once(
    spark: SparkSession,
    parent: str,
    name: str,
    write: Callable[[str], None],
    *,
    overwrite: bool = False,
) -> bool:
    """Call `write` on a staging path and publish the output as `name`. Return False if skipped because it exists."""
    if not overwrite and Storage(spark, parent).exists(f"{parent}/{name}"):
        log.info("%s exists and is skipped", name)
        return False
    with Staging(spark, parent) as staging:
        staged_path = staging.new_path()
        write(staged_path)
        staging.publish(staged_path, name, replace=overwrite)
    return True
