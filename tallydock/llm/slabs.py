"""Process DataFrame text in size-bounded Arrow batches (slabs), so task memory does not depend on partition size."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock.sinks.scratch import scratch_path
from tallydock.sources.storage import Storage

SLAB_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Spark's default 64 MB batch is buffered several times off-heap, on both the JVM and Python sides of every task.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

_WHITESPACE = re.compile(rb"\s")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so other columns are not read and cannot collide with intermediate columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def map_batches(
    df: DataFrame, partition_fn: Callable[[Batches], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Apply `partition_fn` to each partition. It must yield lists of columns in the order of the `ddl` schema."""
    _configure_session(df.sparkSession)
    spark_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in partition_fn(batches):
            if len(columns) and len(columns[0]):
                yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        # Return freed memory to the OS: the Python worker is reused, and its next job may not need it.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    max_bytes: int = SLAB_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to each size-bounded batch of a DataFrame that has a `text` column."""
    return map_batches(
        df, lambda batches: map(batch_fn, iter_text_batches(batches, max_bytes)), ddl
    )


def filter_texts(
    docs: DataFrame,
    predicate: Callable[[pa.Array], np.ndarray],
    max_bytes: int = SLAB_BYTES,
) -> DataFrame:
    """Keep the rows whose `text` satisfies `predicate`, evaluated per batch. No other column leaves the JVM."""
    _configure_session(docs.sparkSession)

    @arrow_udf("boolean")
    def is_accepted(texts: pa.Array) -> pa.Array:
        masks = [
            predicate(batch["text"])
            for batch in iter_text_batches(
                iter([pa.record_batch({"text": texts})]), max_bytes
            )
        ]
        return pa.array(np.concatenate(masks))

    return docs.where(is_accepted(col("text").cast("string")))


def iter_text_batches(batches: Batches, max_bytes: int = SLAB_BYTES) -> Batches:
    """Yield batches of consecutive rows with at most `max_bytes` of `text`. A longer text gets its own batch."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch[start:end]
            start = end


def iter_batch_sections(texts: pa.Array, overlap_words: int = 0) -> Iterator[pa.Array]:
    """Yield a batch of several texts unchanged, or a single text one section at a time."""
    if len(texts) > 1:
        yield texts
    else:
        for section in split_text_sections(as_bytes(texts)[0], overlap_words):
            yield pa.array([section], pa.large_binary())


def split_text_sections(text: bytes, overlap_words: int = 0) -> Iterator[bytes]:
    """Split a text at whitespace into sections of about `SLAB_BYTES` that overlap by `overlap_words` words."""
    start, overlap = 0, b""
    while boundary := _WHITESPACE.search(text, start + SLAB_BYTES):
        section = overlap + text[start : boundary.start()]
        yield section
        overlap = (
            b" ".join(section.rsplit(None, overlap_words)[-overlap_words:])
            if overlap_words
            else b""
        )
        start = boundary.start()
    yield overlap + text[start:]


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by `key` so that no key spans batches. The caller must bound the rows per key."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_group_start := np.searchsorted(keys, keys[-1]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one contiguous byte buffer and the offsets that delimit them, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@cache
def _configure_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured, and ship this package to the executors."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return  # The package was submitted as an archive, which Spark already distributes.
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = scratch_path(spark, "library") + ".zip"
    storage = Storage(spark, path)
    storage.write_bytes(path, content.getvalue())
    spark.sparkContext.addPyFile(storage.qualify(path))
