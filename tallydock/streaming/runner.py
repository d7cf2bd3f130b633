"""Read streaming file sources and merge each micro-batch into a target table exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.streaming import DataStreamWriter

from tallydock.plans.parameters import ParameterError
from tallydock.schema import Table
from tallydock.session import changed_settings
from tallydock.sinks.keyed import KeyedTable
from tallydock.sinks.scratch import scratch_path
from tallydock.sinks.staging import write_once
from tallydock.sinks.versioned import VersionedTable
from tallydock.sources.storage import FileEntry, Storage, literal_glob
from tallydock.sources.warehouse import table_path

# The key under which target tables record the last applied batch ID.
ORIGIN = "stream"

_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length long, content binary"
)
_PARAMETERS_FILE = "_parameters.json"
_BATCH_BYTES_PER_CORE = 256 << 20
_INPUT_BYTES_PER_STATE_PARTITION = 2 << 30

# Late rows are never dropped (no watermark), so state grows with the input and must be stored on disk, not on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark ignores new files whose modification time is more than a week older than the latest file's.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "100000d"}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and state partitioning options for a streaming job.

    `max_bytes` limits how much a micro-batch reads from each source, which also bounds a task's load from a hot key.
    Without a `poll_interval` such as "1 minute", the job stops once it has caught up. `state_partitions` is fixed on
    the first run; the default is sized for the input at that time, so set it if you expect much more data.
    """

    max_bytes: int | None = None
    poll_interval: str | None = None
    state_partitions: int | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


class StreamJob:
    """A streaming query whose checkpoint and output are stored under `target`.

    `parameters` are the values its state depends on. They are saved on the first run and must match on restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str | None,
        pace: StreamOptions,
        **parameters: str | int,
    ):
        self.target = target or scratch_path(spark, "stream")
        storage = Storage(spark, self.target)
        serialized_params = {name: str(value) for name, value in parameters.items()}
        write_once(
            spark,
            self.target,
            _PARAMETERS_FILE,
            lambda path: storage.write_json(path, serialized_params),
        )
        if (
            saved_params := storage.read_json(f"{self.target}/{_PARAMETERS_FILE}")
        ) != serialized_params:
            raise ParameterError(
                f"{self.target} was started with {saved_params}; take a new target for {serialized_params}"
            )
        self._spark = spark
        self._pace = pace
        self._cores = spark.sparkContext.defaultParallelism
        self._input_bytes = 0

    def arrivals(self, path: str, ddl: str) -> DataFrame:
        """Read existing and new Parquet files at `path` as a streaming DataFrame."""
        storage = Storage(self._spark, path)
        self._input_bytes += storage.total_size(path)
        parent, _, name = literal_glob(storage.qualify(path)).rpartition("/")
        reader = self._spark.readStream.schema(ddl).options(
            maxBytesPerTrigger=self._pace.max_bytes
            or self._cores * _BATCH_BYTES_PER_CORE,
            **_FILE_SOURCE_OPTIONS,
        )
        # The file source requires a directory or a glob, so a single-file table is passed as a glob.
        return reader.parquet(
            f"{parent}/{name}" if storage.is_dir(path) else f"{parent}/{{{name}}}"
        )

    def arriving_rows(self, folder: str, table: Table) -> DataFrame:
        """Read a table in a warehouse folder as a streaming DataFrame."""
        return self.arrivals(table_path(folder, table), table.ddl)

    def run(self, writer: DataStreamWriter) -> None:
        """Run the query until it has caught up or, with a poll interval, until it is stopped."""
        interval = self._pace.poll_interval
        triggered_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        default_partitions = max(
            self._cores, self._input_bytes // _INPUT_BYTES_PER_STATE_PARTITION
        )
        settings = {
            key: self._spark.conf.get(key, None) or value
            for key, value in _ROCKSDB_STATE_SETTINGS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(
            self._pace.state_partitions or default_partitions
        )
        # A query copies the session config when it starts, so the caller's settings can be restored immediately.
        with _query_start_lock, changed_settings(self._spark, settings):
            query = triggered_writer.option(
                "checkpointLocation", f"{self.target}/checkpoint"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def follow_files(
        self,
        root: str,
        file_names: Sequence[str],
        files_per_batch: int,
        process_files: Callable[[list[FileEntry], int], None],
    ) -> None:
        """Call `process_files(files, batch_id)` for each batch of new files under `root` that match `file_names`.

        Only file metadata is streamed. After a restart, the last batch may be replayed with the same files and ID.
        """
        root = Storage(self._spark, root).qualify(root)
        reader = self._spark.readStream.format("binaryFile").options(
            pathGlobFilter=f"{{{','.join(file_names)}}}",
            maxFilesPerTrigger=files_per_batch,
            **_FILE_SOURCE_OPTIONS,
        )
        file_stream = reader.schema(_BINARY_FILE_DDL).load(literal_glob(root))

        def to_file_entry(path: str, size: int, modified_ms: int) -> FileEntry:
            folder, _, name = path.removeprefix(f"{root}/").rpartition("/")
            return FileEntry(path, folder, name, False, size, modified_ms)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            process_files([to_file_entry(*row) for row in batch_df.collect()], batch_id)

        file_metadata = file_stream.select(
            "path", "length", unix_millis("modificationTime")
        )
        self.run(file_metadata.writeStream.foreachBatch(process_batch))

    def maintain(
        self,
        changes: DataFrame,
        output_mode: str,
        ddl: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        key: str | None = None,
    ) -> DataFrame:
        """Write `merge(existing_df, batch_df)` to `<target>/table` for each micro-batch, and return the final table.

        With a `key`, the table is range-partitioned on it, and each batch rewrites only the ranges containing its keys.
        """
        path = f"{self.target}/table"
        table = (
            KeyedTable(self._spark, path, ddl, key)
            if key
            else VersionedTable(self._spark, path, ddl)
        )

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                # Count first: even a replayed batch must be fully evaluated, or its state would be incomplete.
                if not batch_df.count() or table.has_applied(ORIGIN, batch_id):
                    return
                if key:
                    table.upsert(
                        {ORIGIN: batch_id},
                        batch_df,
                        lambda existing_df: merge(existing_df, batch_df),
                    )
                else:
                    table.apply(
                        {ORIGIN: batch_id},
                        lambda existing_df: merge(existing_df, batch_df),
                    )
            finally:
                batch_df.unpersist()

        self.run(changes.writeStream.outputMode(output_mode).foreachBatch(merge_batch))
        return table.read()
