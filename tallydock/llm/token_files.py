"""Write a corpus as range-coded token ids in ascending order of `doc_id`, and read it back.

Each range of ids becomes a shard, `shards/<number>-<attempt>.tokens`, which is a sequence of frames of whole documents.
Frame layout (little-endian):

    bytes   "TDK1"
    uint32  CRC-32 of the body (everything after the next field)
    uint64  body length
    uint32  number of documents, number of blocks
    int64   document ids, then token counts per document, then block lengths
    bytes   the blocks (see `range_coder`)

The Parquet table `manifest` lists every frame with its position in the corpus. It is written last, and Spark commits
only one attempt per task, so a shard orphaned by a lost executor is never read. Frames are read in parallel.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallydock.llm.range_coder import MAX_BLOCK_IDS, decode_block, encode_block
from tallydock.llm.slabs import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    lengths_to_offsets,
    iter_text_batches,
)
from tallydock.llm.tokenizer_files import (
    ENCODING_BYTES,
    library_encoder,
    broadcast_tokenizer,
)
from tallydock.sinks.scratch import materialize
from tallydock.sources.storage import Storage, literal_glob, local_path

_MAGIC = b"TDK1"
_FRAME_HEADER = struct.Struct("<4sIQ")
_COUNTS = struct.Struct("<II")
_FRAMES_PER_TASK = 16

# Document ids, token counts per document, and the concatenated token ids.
Documents = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    target: str,
    tokenizer_path: str | None = None,
    *,
    end_id: int,
    block_ids: int = MAX_BLOCK_IDS,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to `target`, a new folder accessible to all executors.

    A null or empty text is encoded as just `end_id`. Rows with a null id cannot be ordered and are dropped. Rows with
    duplicate ids are all written, ordered by text. A long text spans as many blocks as it needs, other columns are
    ignored, and empty input produces an empty manifest.
    """
    if not 0 < block_ids <= MAX_BLOCK_IDS:
        raise ValueError(f"block_ids must be between 1 and {MAX_BLOCK_IDS}")
    storage = Storage(docs.sparkSession, target)
    if storage.exists(f"{target}/manifest"):
        raise FileExistsError(target)
    storage.make_dir(f"{target}/shards")
    folder = storage.qualify(target)
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Batches) -> Iterator[Documents]:
        for batch in iter_text_batches(batches, ENCODING_BYTES):
            ids, offsets = library_encoder(tokenizer_broadcast.value).encode(
                batch["text"]
            )
            yield batch["doc_id"].to_numpy(), np.diff(offsets) + 1, np.insert(
                ids, offsets[1:], end_id
            )

    def write_shard(batches: Batches) -> Iterator[Columns]:
        shard_id = TaskContext.get().partitionId()
        name = f"shards/{shard_id:06d}-{uuid.uuid4().hex[:12]}.tokens"
        frames = []
        token_offset = 0
        file_system, root = _resolve_file_system(folder)
        with file_system.open_output_stream(f"{root}/{name}") as shard:
            for doc_ids, lengths, ids in _group_into_frames(
                tokenize_batches(batches), block_ids
            ):
                frame = pack_frame((doc_ids, lengths, ids), block_ids)
                frames.append(
                    (
                        shard_id,
                        name,
                        shard.tell(),
                        len(frame),
                        doc_ids[0],
                        doc_ids[-1],
                        token_offset,
                        len(ids),
                    )
                )
                shard.write(frame)
                token_offset += len(ids)
        yield [list(column) for column in zip(*frames)]

    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    ddl = "shard int, file string, offset long, n_bytes long, first_id long, last_id long, start long, n_tokens long"
    frames = materialize(map_batches(sorted_texts, write_shard, ddl))
    shard_totals = frames.groupBy("shard").agg(F.sum("n_tokens").alias("own"))
    shard_offsets = shard_totals.select(
        "shard",
        (F.sum("own").over(Window.orderBy("shard")) - col("own")).alias("shard_start"),
    )
    manifest = frames.join(shard_offsets, "shard").withColumn(
        "start", col("shard_start") + col("start")
    )
    manifest.drop("shard_start").write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, source: str, *, with_ids: bool = True
) -> DataFrame:
    """Return each document's `doc_id`, `start` (global token offset), `n_tokens`, `ids_crc32` and optionally `ids`.

    Every block is decoded and validated regardless of `with_ids`; a corrupt block fails the job.
    """
    folder = Storage(spark, source).qualify(source)

    def read_frames(batches: Batches) -> Iterator[Columns]:
        file_system, root = _resolve_file_system(folder)
        for frame in (row for batch in batches for row in batch.to_pylist()):
            with file_system.open_input_file(f"{root}/{frame['file']}") as shard:
                doc_ids, lengths, ids = unpack_frame(
                    shard.read_at(frame["n_bytes"], frame["offset"])
                )
            offsets = lengths_to_offsets(lengths)
            checksums = [
                zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())
            ]
            columns = [doc_ids, frame["start"] + offsets[:-1], lengths, checksums]
            if with_ids:
                columns.append(
                    pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids.astype(np.int32)
                    )
                )
            yield columns

    manifest = spark.read.parquet(literal_glob(f"{folder}/manifest"))
    n_tasks = max(
        manifest.count() // _FRAMES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    ddl = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return map_batches(manifest.repartition(n_tasks), read_frames, ddl)


def pack_frame(documents: Documents, block_ids: int = MAX_BLOCK_IDS) -> bytes:
    doc_ids, lengths, ids = documents
    blocks = [
        encode_block(ids[start : start + block_ids])
        for start in range(0, len(ids), block_ids)
    ]
    index = np.concatenate([doc_ids, lengths, [len(block) for block in blocks]]).astype(
        "<i8"
    )
    body = b"".join([_COUNTS.pack(len(doc_ids), len(blocks)), index.tobytes(), *blocks])
    return _FRAME_HEADER.pack(_MAGIC, zlib.crc32(body), len(body)) + body


def unpack_frame(frame: bytes) -> Documents:
    """Decode the documents in a frame. Raises `ValueError` if it is truncated or corrupt."""
    body = frame[_FRAME_HEADER.size :]
    if frame[: _FRAME_HEADER.size] != _FRAME_HEADER.pack(
        _MAGIC, zlib.crc32(body), len(body)
    ):
        raise ValueError("a frame does not match its length and checksum")
    n_docs, n_blocks = _COUNTS.unpack_from(body)
    index = np.frombuffer(body, "<i8", 2 * n_docs + n_blocks, _COUNTS.size)
    doc_ids, lengths, block_sizes = np.split(index, [n_docs, 2 * n_docs])
    offsets = _COUNTS.size + index.nbytes + lengths_to_offsets(block_sizes)
    return (
        doc_ids,
        lengths,
        np.concatenate(
            [decode_block(body[start:end]) for start, end in pairwise(offsets)]
        ),
    )


def _group_into_frames(
    batches: Iterable[Documents], block_ids: int
) -> Iterator[Documents]:
    """Rebatch documents into groups that fit in one block. An oversized document gets its own frame."""
    pending = None
    for documents in batches:
        doc_ids, lengths, ids = (
            map(np.concatenate, zip(pending, documents)) if pending else documents
        )
        while len(ids) >= block_ids:
            offsets = lengths_to_offsets(lengths)
            n = max(np.searchsorted(offsets, block_ids, "right") - 1, 1)
            yield doc_ids[:n], lengths[:n], ids[: offsets[n]]
            doc_ids = doc_ids[n:]
            lengths = lengths[n:]
            ids = ids[offsets[n] :]
        pending = (doc_ids, lengths, ids) if len(ids) else None
    if pending:
        yield pending


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), local_path(uri)
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
