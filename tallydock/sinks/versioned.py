"""Versioned storage that stays readable while it is being updated."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tallydock.sinks.staging import Staging
from tallydock.sources.inline import create_inline_df
from tallydock.sources.storage import Storage, join_path, literal_glob

_MANIFEST_FILE = "_version.json"
_VERSION_NAME_PATTERN = re.compile(r"v\d{8}")
_RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class Snapshot:
    """A version's manifest: the version storing each directory, the latest sequence per source, and writer metadata."""

    number: int = 0
    directories: dict[str, str] = field(default_factory=dict)
    changes: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionStore:
    """A store of numbered version directories, where the highest is current. Supports only one writer at a time.

    Each version stores the Parquet directories it changes and references earlier versions for the rest. A single
    rename commits the data together with its manifest, so an interrupted write leaves the previous version intact and
    replayed changes can be detected. A writer cleans up only the versions it created, retaining the most recent ones
    for in-flight readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._storage = Storage(spark, path)
        self._path = path
        self._own_versions: set[str] = set()
        self._recently_needed: deque[set[str]] = deque(maxlen=_RETAINED_VERSIONS)

    @property
    def version(self) -> int:
        """The current version number, or 0 before the first commit."""
        names = filter(
            _VERSION_NAME_PATTERN.fullmatch,
            (entry.name for entry in self._storage.glob(self._path, "v*")),
        )
        return max((int(name[1:]) for name in names), default=0)

    def snapshot(self) -> Snapshot:
        if not (version := self.version):
            return Snapshot()
        return Snapshot(
            version,
            **self._storage.read_json(
                f"{self._path}/{_version_name(version)}/{_MANIFEST_FILE}"
            ),
        )

    def has_applied(self, source_id: str, sequence: int) -> bool:
        """Return whether this sequence number, or a later one, has been committed for `source_id`."""
        changes = self.snapshot().changes
        return source_id in changes and changes[source_id] >= sequence

    def scan(
        self, snapshot: Snapshot, include: Callable[[str], bool], ddl: str
    ) -> DataFrame:
        """Read the snapshot's directories that match the `include` predicate."""
        paths = [
            join_path(self._path, ver, name)
            for name, ver in snapshot.directories.items()
            if include(name)
        ]
        if not paths:
            return create_inline_df(self._spark, [], ddl)
        return self._spark.read.schema(ddl).parquet(
            *map(literal_glob, paths), recursiveFileLookup=True
        )

    def commit(
        self,
        write: Callable[[str], Iterable[str]],
        is_replaced: Callable[[str], bool],
        changes: Mapping[str, int],
        meta: Mapping[str, Any],
    ) -> None:
        """Commit the next version, omitting existing directories that match `is_replaced`.

        `write` receives a staging path and returns the names of the directories it wrote there.
        """
        current = self.snapshot()
        version = _version_name(current.number + 1)
        directories = {
            name: ver
            for name, ver in current.directories.items()
            if not is_replaced(name)
        }
        with Staging(self._spark, self._path) as staging:
            staged_path = staging.new_path()
            directories |= dict.fromkeys(write(staged_path), version)
            manifest = {
                "directories": directories,
                "changes": current.changes | changes,
                "notes": current.notes | meta,
            }
            self._storage.write_json(f"{staged_path}/{_MANIFEST_FILE}", manifest)
            staging.publish(staged_path, version)
        self._own_versions.add(version)
        self._recently_needed.append({version, *directories.values()})
        self._drop_own_superseded_versions()

    def _drop_own_superseded_versions(self) -> None:
        for version in self._own_versions.difference(*self._recently_needed):
            self._storage.fs.delete(
                self._storage.hadoop_path(f"{self._path}/{version}"), True
            )
            self._own_versions.remove(version)


class VersionedTable(VersionStore):
    """A versioned table, optionally partitioned by an integer partition ID."""

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        super().__init__(spark, path)
        self._ddl = ddl

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`."""
        return self.scan(self.snapshot(), _make_part_filter(partitions), self._ddl)

    def apply(
        self,
        changes: Mapping[str, int],
        merge: Callable[[DataFrame], DataFrame],
        partitions: Collection[int] | None = None,
        partition_expr: Column | None = None,
        meta: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit `merge(current rows)` as the next version and record `changes`, a sequence number per source.

        For a partitioned table, `merge` receives only the rows in `partitions` and must not return rows outside them.
        `partition_expr` computes each row's partition ID.
        """
        current = self.read(partitions)
        is_selected = _make_part_filter(partitions)
        merged = merge(current).to(current.schema)

        def write(path: str) -> list[str]:
            if partition_expr is None:
                merged.write.parquet(path)
                return [""]
            merged.withColumn("part", partition_expr).hint(
                "rebalance", "part"
            ).write.partitionBy("part").parquet(path)
            written_dirs = [entry.name for entry in self._storage.glob(path, "part=*")]
            if unexpected_dirs := [
                name for name in written_dirs if not is_selected(name)
            ]:
                raise ValueError(
                    f"the merge returned rows of {unexpected_dirs[0]}, which it was not given"
                )
            return written_dirs

        self.commit(write, is_selected, changes, meta or {})


def _version_name(version: int) -> str:
    return f"v{version:08d}"


def _make_part_filter(partitions: Collection[int] | None) -> Callable[[str], bool]:
    partition_dirs = {f"part={partition}" for partition in partitions or ()}
    return lambda directory: partitions is None or directory in partition_dirs
