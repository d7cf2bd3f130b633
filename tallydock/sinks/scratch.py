"""Working space that every executor can reach, below the folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallydock.sources.storage import literal_glob


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Results are read lazily, so cleanup is left to the scratch directory's owner."""
    return f"{_shared_folder(spark)}/tallydock-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back.

    This truncates lineage, tolerates executor loss, and gives Spark an accurate size for choosing a join strategy.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_glob(path))


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    """Return a fallback temporary directory for local-mode sessions with no checkpoint directory."""
    return tempfile.mkdtemp(prefix="tallydock-")
