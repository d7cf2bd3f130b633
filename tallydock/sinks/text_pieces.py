"""Write ordered text files of any size in parallel.

Tasks write one part file per block of lines. The part files are then concatenated using positional writes on a shared
mount, or native concat on filesystems such as HDFS. On other filesystems, output of any size remains as part files.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from tallydock.parallel import map_storage_calls
from tallydock.sinks.staging import Staging
from tallydock.sources.inline import create_inline_df
from tallydock.sources.storage import FileEntry, Storage, local_path

_PART_FILE_PATTERN = re.compile(r"/file_no=(-?\d+)/block=(\d+)/[^/]+$")
_PART_FILES_PER_CONCAT = 500
_COPY_BYTES = 1 << 20

# Bytes of the output file written by one task. A multiple of the page size, so no two hosts write to the same page.
SEGMENT_BYTES = 64 << 20

ConcatPlan = Mapping[str, Sequence[FileEntry]]


def write_part_files(
    staging: Staging, lines: DataFrame
) -> defaultdict[int, list[FileEntry]]:
    """Write `line_text` sorted by `block` and `position`, and return the ordered part files for each `file_no`.

    All lines of a block must be in one partition, as they are after a scan or range partitioning.
    """
    path = staging.new_path()
    (
        lines.sortWithinPartitions("file_no", "block", "position")
        .select("file_no", "block", "line_text")
        .write.partitionBy("file_no", "block")
        .options(compression="none", maxRecordsPerFile=0)
        .text(path)
    )
    parts_by_file = defaultdict(list)
    for part in sorted(
        staging.storage.glob(path, "file_no=*/block=*/part-*"),
        key=_parse_file_and_block,
    ):
        parts_by_file[_parse_file_and_block(part)[0]].append(part)
    return parts_by_file


def _parse_file_and_block(piece: FileEntry) -> tuple[int, int]:
    file_no, block = _PART_FILE_PATTERN.search(piece.path).groups()
    return int(file_no), int(block)


def move_part_files(staging: Staging, parts: Sequence[FileEntry], name: str) -> str:
    """Move part files to a new staged directory and return its path. `name` is formatted with each file's index."""
    directory = staging.new_path()
    staging.storage.make_dir(directory)
    moves = [
        (part.path, f"{directory}/{name.format(index)}")
        for index, part in enumerate(parts)
    ]
    map_storage_calls(lambda move: staging.storage.rename(*move), moves)
    return directory


def require_concat_support(storage: Storage, folder: str) -> None:
    """Raise `OSError` unless part files can be concatenated in `folder`."""
    if not (storage.is_mounted or storage.can_concat(folder)):
        raise OSError(
            f"the store of {folder} cannot join pieces into one file; keep the output in pieces"
        )


def concat_part_files(
    staging: Staging, part_groups: Sequence[Sequence[FileEntry]]
) -> list[str]:
    """Concatenate each group of part files into one staged file and return the paths. Consumes the part files."""
    storage = staging.storage
    fs = staging.storage.plain_fs
    require_concat_support(storage, staging.parent)
    layout = {staging.new_path(): parts for parts in part_groups}

    def init_target(path: str) -> None:
        if len(layout[path]) != 1:
            fs.create(storage.hadoop_path(path), False).close()
        elif not fs.rename(
            storage.hadoop_path(layout[path][0].path), storage.hadoop_path(path)
        ):
            raise OSError(f"cannot move {layout[path][0].path}")

    def check_size(path: str) -> None:
        actual = storage.total_size(path)
        expected = sum(part.size for part in layout[path])
        if actual != expected:
            raise OSError(f"pieces of {expected} bytes were joined into {actual}")

    map_storage_calls(init_target, layout)
    if multipart_layout := {
        path: parts for path, parts in layout.items() if len(parts) > 1
    }:
        (_copy_segments if storage.is_mounted else _concat_on_hdfs)(
            staging, multipart_layout
        )
        map_storage_calls(check_size, multipart_layout)
    return list(layout)


def _copy_segments(staging: Staging, layout: ConcatPlan) -> None:
    """Copy segments to their target files on a shared mount, in parallel on executors. Retries are idempotent."""
    segments = [
        (local_path(path), *segment)
        for path, parts in layout.items()
        for segment in _plan_segments(parts)
    ]

    def copy_segment(segment) -> None:
        with open(segment.target, "r+b") as target:
            target.seek(segment.offset)
            for span in segment.spans:
                with open(span.piece, "rb") as source:
                    source.seek(span.start)
                    for bytes_copied in range(0, span.length, _COPY_BYTES):
                        target.write(
                            source.read(min(_COPY_BYTES, span.length - bytes_copied))
                        )
            if target.tell() != segment.offset + sum(
                span.length for span in segment.spans
            ):
                raise OSError(
                    f"a piece of {segment.target} is shorter than it was listed"
                )

    ddl = "target string, offset long, spans array<struct<piece: string, start: long, length: long>>"
    create_inline_df(staging.spark, segments, ddl).foreach(copy_segment)


def _plan_segments(
    parts: Sequence[FileEntry],
) -> Iterator[tuple[int, list[tuple[str, int, int]]]]:
    """Yield each segment's offset in the output file and the (path, start, length) byte ranges to copy into it."""
    offset, spans, remaining = 0, [], SEGMENT_BYTES
    for part in parts:
        start = 0
        while length := min(part.size - start, remaining):
            spans.append((local_path(part.path), start, length))
            start = start + length
            remaining = remaining - length
            if not remaining:
                yield offset, spans
                offset = offset + SEGMENT_BYTES
                spans = []
                remaining = SEGMENT_BYTES
    if spans:
        yield offset, spans


def _concat_on_hdfs(staging: Staging, layout: ConcatPlan) -> None:
    """Concatenate part files with HDFS concat, which moves no data but needs sources in the target's directory."""
    storage = staging.storage
    gateway = staging.spark.sparkContext._gateway
    sources = {
        path: [part.path for part in parts if part.size]
        for path, parts in layout.items()
    }
    sibling_paths = {
        part: f"{path}-{index}"
        for path, parts in sources.items()
        for index, part in enumerate(parts)
    }

    def concat_in_batches(path: str) -> None:
        for start in range(0, len(sources[path]), _PART_FILES_PER_CONCAT):
            batch = sources[path][start : start + _PART_FILES_PER_CONCAT]
            hadoop_paths = gateway.new_array(storage.hadoop_path, len(batch))
            for index, part in enumerate(batch):
                hadoop_paths[index] = storage.hadoop_path(sibling_paths[part])
            storage.fs.concat(storage.hadoop_path(path), hadoop_paths)

    map_storage_calls(
        lambda piece: storage.rename(piece, sibling_paths[piece]), sibling_paths
    )
    map_storage_calls(concat_in_batches, sources)
