"""Merge incremental data into existing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct


def merge_sums(
    existing_df: DataFrame, increments_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of `increments_df` to the matching existing rows, inserting rows for new keys.

    Key matching is null-safe. A sum remains null until it receives a non-null value.
    """
    sums = [
        F.sum(column).alias(column)
        for column in increments_df.columns
        if column not in keys
    ]
    return (
        existing_df.select(*increments_df.columns)
        .union(increments_df)
        .groupBy(*keys)
        .agg(*sums)
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` per key. Partial aggregation deduplicates before the shuffle."""
    latest = max_by(struct(*df.columns), struct(*order_by)).alias("latest")
    return df.groupBy(*keys).agg(latest).select("latest.*")
