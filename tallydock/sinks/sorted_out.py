"""Write accepted and rejected rows in a single pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, when

from tallydock.sinks.staging import Staging
from tallydock.sources.storage import literal_glob


@dataclass(frozen=True)
class StagedSplit:
    """Staged Parquet directories and row counts for the accepted and rejected rows."""

    accepted: str
    rejected: str
    n_accepted: int
    n_rejected: int


def stage_valid_and_rejected(staging: Staging, df: DataFrame) -> StagedSplit:
    """Stage rows partitioned by whether `rejection` is null, and verify that input and output row counts match."""
    path = staging.new_path()
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("n_rows"))
    status = when(col("rejection").isNull(), "accepted").otherwise("rejected")
    observed_df.withColumn("verdict", status).write.partitionBy("verdict").parquet(path)

    written_df = staging.spark.read.schema("verdict string").parquet(literal_glob(path))
    counts = dict(written_df.groupBy("verdict").count().collect())
    if sum(counts.values()) != observation.get.get("n_rows", 0):
        raise OSError(f"read {observation.get} but stored {counts}")
    staged = StagedSplit(
        f"{path}/verdict=accepted",
        f"{path}/verdict=rejected",
        counts.get("accepted", 0),
        counts.get("rejected", 0),
    )
    staging.storage.make_dir(staged.accepted)
    staging.storage.make_dir(staged.rejected)
    return staged
