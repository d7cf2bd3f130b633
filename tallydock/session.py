"""SparkSession configuration tuned for these jobs. Every job can also run in a caller-provided session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallydock.sources.storage import Storage

SQL_SETTINGS = {
    # A shuffled hash join avoids sorting line items. AQE picks it only after measuring every build-side partition.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Split skewed partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap file listing parallelism. By default, Spark launches one task per input path, up to 10,000.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    # Concurrent writers let loads write accepted and rejected rows in one pass without a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # The reports share many small plans. These two codegen settings let Spark compile each one only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site of every expression takes longer than planning a report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Jobs shuffle only a few input columns, so the resulting partitions fit in a task. AQE coalesces small partitions.
INPUT_BYTES_PER_PARTITION = 512 << 20
_INPUT_BYTES_PER_FILTER_KEY = 4096
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    *,
    sized_for: str | None = None,
) -> SparkSession:
    """Get or create a session, sizing shuffle partitions and Bloom filters for the input directory `sized_for`.

    The derived values and `SQL_SETTINGS` apply only to keys not already set by the cluster or `settings`.
    """
    builder = SparkSession.builder.appName("tallydock").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults, n_bytes = dict(SQL_SETTINGS), 0
    if sized_for:
        storage = Storage(spark, sized_for)
        n_bytes = storage.total_size(sized_for) if storage.exists(sized_for) else 0
        defaults[_SHUFFLE_PARTITIONS] = max(
            spark.sparkContext.defaultParallelism, n_bytes // INPUT_BYTES_PER_PARTITION
        )
    for key, value in (defaults | runtime_filter_settings(n_bytes)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def runtime_filter_settings(input_bytes: int) -> dict[str, int]:
    """Return runtime Bloom filter settings that let Spark prune the large side of a join before the shuffle.

    Spark ignores filter selectivity when estimating the creation side, so the default threshold is rarely met. Every
    task loads the whole filter, so it scales with the input only from 1 to 16 MB and applies only to much larger scans.
    """
    n_keys = min(max(input_bytes // _INPUT_BYTES_PER_FILTER_KEY, 1 << 20), 16 << 20)
    sizes = {
        "expectedNumItems": n_keys,
        "maxNumItems": n_keys,
        "numBits": 8 * n_keys,
        "maxNumBits": 8 * n_keys,
        "creationSideThreshold": 512 * n_keys,
        "applicationSideScanSizeThreshold": 128 * n_keys,
    }
    return {
        f"spark.sql.optimizer.runtime.bloomFilter.{name}": size
        for name, size in sizes.items()
    }


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
