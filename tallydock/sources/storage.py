"""Listing, metadata and rename operations on Spark's Hadoop file system. Table data is never processed here."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import chain
from typing import Any

from pyspark.sql import SparkSession

from tallydock.parallel import map_storage_calls

# Combined with a run ID, these form the paths of that run's internal directories.
STAGING_PREFIX = "_staging-"
REPLACED_DIR = "_replaced"
QUARANTINE_DIR = "_quarantine"
_INTERNAL_DIR_PATTERN = re.compile(
    rf"/({STAGING_PREFIX}|{REPLACED_DIR}/|{QUARANTINE_DIR}/)\d{{8}}T\d{{6}}-[0-9a-f]{{8}}$"
)


@dataclass(frozen=True)
class FileEntry:
    """A file or directory. `folder` is its parent relative to the listing root, and is empty for top-level entries."""

    path: str
    folder: str
    name: str
    is_dir: bool
    size: int
    modified_ms: int

    @property
    def stem(self) -> str:
        """The name without its final extension."""
        return self.name.rpartition(".")[0]

    @property
    def relative_path(self) -> str:
        return join_path(self.folder, self.name)


def join_path(*parts: str) -> str:
    """Join the non-empty parts with slashes."""
    return "/".join(part for part in parts if part)


def local_path(path: str) -> str:
    """Convert a qualified `file:` path to an operating system path."""
    return path.removeprefix("file:")


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """Wrapper around the Hadoop file system for `location`: a mounted disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        context = spark.sparkContext
        self.spark = spark
        self.hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        self.fs = self.hadoop_path(location).getFileSystem(
            context._jsc.hadoopConfiguration()
        )

    @property
    def is_mounted(self) -> bool:
        """Whether the file system is locally mounted, so that `local_path` applies."""
        return self.fs.getUri().getScheme() == "file"

    @property
    def plain_fs(self) -> Any:
        """The raw file system, which bypasses the hidden checksum files Hadoop writes on mounted disks."""
        return self.fs.getRawFileSystem() if self.is_mounted else self.fs

    def qualify(self, path: str) -> str:
        """Return the absolute path, including its scheme."""
        return self.fs.makeQualified(self.hadoop_path(path)).toString()

    def uri(self, entry: FileEntry) -> str:
        """Return the entry's URI as Spark reports it in `_metadata.file_path`."""
        return self.hadoop_path(entry.path).toUri().toString()

    def exists(self, path: str) -> bool:
        return self.fs.exists(self.hadoop_path(path))

    def find(self, root: str, folder: str, name: str) -> FileEntry | None:
        """Return the entry at `root/folder/name`, or None if it does not exist."""
        path = self.hadoop_path(join_path(root, folder, name))
        return (
            _status_to_entry(self.fs.getFileStatus(path), folder)
            if self.fs.exists(path)
            else None
        )

    def is_dir(self, path: str) -> bool:
        return (
            self.exists(path)
            and self.fs.getFileStatus(self.hadoop_path(path)).isDirectory()
        )

    def can_concat(self, path: str) -> bool:
        """Return whether files at `path` can be concatenated without copying."""
        return self.fs.hasPathCapability(
            self.hadoop_path(path), "fs.capability.paths.concat"
        )

    def total_size(self, path: str) -> int:
        return self.fs.getContentSummary(self.hadoop_path(path)).getLength()

    def entries(self, root: str, folder: str = "") -> list[FileEntry]:
        """List the direct children of `root/folder`, sorted by name."""
        path = join_path(root, folder)
        if not self.is_dir(path):
            raise FileNotFoundError(f"no such folder: {path}")
        children = [
            _status_to_entry(status, folder)
            for status in _java_array_to_list(
                self.fs.listStatus(self.hadoop_path(path))
            )
        ]
        return sorted(children, key=lambda entry: entry.name)

    def listing(self, root: str, folders: Iterable[str]) -> dict[str, FileEntry]:
        """Return the direct children of `folders`, keyed by path relative to `root`. Missing folders are skipped."""

        def list_folder(folder: str) -> list[FileEntry]:
            return (
                self.entries(root, folder)
                if self.is_dir(join_path(root, folder))
                else []
            )

        return {
            entry.relative_path: entry
            for children in map_storage_calls(list_folder, set(folders))
            for entry in children
        }

    def walk(self, root: str) -> Iterator[FileEntry]:
        """Yield all entries under `root` breadth-first, skipping internal run directories."""
        folders = [""]
        while folders:
            children = chain.from_iterable(
                map_storage_calls(lambda folder: self.entries(root, folder), folders)
            )
            level = [
                entry
                for entry in children
                if not (entry.is_dir and _INTERNAL_DIR_PATTERN.search(entry.path))
            ]
            yield from level
            folders = [entry.relative_path for entry in level if entry.is_dir]

    def glob(self, root: str, pattern: str) -> list[FileEntry]:
        statuses = self.fs.globStatus(
            self.hadoop_path(f"{literal_glob(root)}/{pattern}")
        )
        return [
            _status_to_entry(status, "")
            for status in _java_array_to_list(statuses or ())
        ]

    def make_dir(self, path: str) -> None:
        if not self.fs.mkdirs(self.hadoop_path(path)):
            raise OSError(f"cannot create {path}")

    def rename(self, path: str, target: str) -> None:
        """Move a file or directory to `target`, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_dir(target.rpartition("/")[0])
        fs = self._fs_for(path, target)
        if not (
            self.exists(path)
            and fs.rename(self.hadoop_path(path), self.hadoop_path(target))
        ):
            raise OSError(f"cannot move {path} to {target}")

    def read_json(self, path: str) -> Any:
        with closing(self.fs.open(self.hadoop_path(path))) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, path: str, value: Any) -> None:
        self.write_bytes(path, json.dumps(value).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        with closing(self.fs.create(self.hadoop_path(path), False)) as stream:
            stream.write(content)

    def head(self, path: str, n_bytes: int) -> bytes:
        """Read up to `n_bytes` from the start of a file."""
        with closing(self._fs_for(path).open(self.hadoop_path(path))) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def _fs_for(self, *paths: str) -> Any:
        """Use the raw file system if a file name contains a colon, since Hadoop cannot build its checksum path."""
        return (
            self.plain_fs
            if any(":" in path.rpartition("/")[2] for path in paths)
            else self.fs
        )


def _java_array_to_list(java_array: Any) -> list[Any]:
    return [java_array[index] for index in range(len(java_array))]


def _status_to_entry(status: Any, folder: str) -> FileEntry:
    path = status.getPath().toString()
    name = path.rpartition("/")[2]
    return FileEntry(
        path,
        folder,
        name,
        status.isDirectory(),
        status.getLen(),
        status.getModificationTime(),
    )
