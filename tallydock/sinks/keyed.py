"""A range-partitioned table whose merges rewrite only the affected partitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    lit,
    percentile_approx,
    when,
)

from tallydock.sinks.versioned import VersionedTable

ROWS_PER_PART = 4_000_000

_MIN_KEY = -(2**63)


class KeyedTable(VersionedTable):
    """A versioned table range-partitioned on the 64-bit column `key`. Each partition's ID is its lower bound.

    Boundaries adapt to the data: a partition that would exceed `rows_per_part` is split at quantiles when rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        key: str,
        rows_per_part: int = ROWS_PER_PART,
    ):
        super().__init__(spark, path, ddl)
        self._key = key
        self._rows_per_part = rows_per_part

    def near(self, updates: DataFrame) -> DataFrame:
        """Read the partitions whose ranges contain the keys in `updates`."""
        return self.read(self._rows_by_part(updates, self._starts()))

    def upsert(
        self,
        changes: Mapping[str, int],
        updates: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by `updates` using `merge`, which may only add keys present in `updates`."""
        bounds = self._starts()
        update_counts = self._rows_by_part(updates, bounds)
        target = self.read(update_counts)
        target_counts = self._rows_by_part(target, bounds)
        total_counts = {
            partition: n + target_counts.get(partition, 0)
            for partition, n in update_counts.items()
        }
        to_split = {
            partition: n
            for partition, n in total_counts.items()
            if n > self._rows_per_part
        }
        split_points = []
        if to_split:
            # Leave partitions half full so that the next merges do not have to split them again.
            n_partitions = math.ceil(2 * sum(to_split.values()) / self._rows_per_part)
            keys = (
                target.select(self._key)
                .union(updates.select(self._key))
                .filter(self._part_of(bounds).isin(*to_split))
            )
            percentiles = [index / n_partitions for index in range(1, n_partitions)]
            split_points = keys.agg(
                percentile_approx(self._key, percentiles, 20 * n_partitions)
            ).first()[0]
        bounds = sorted({*bounds, *split_points})
        self.apply(
            changes,
            merge,
            {*update_counts, *split_points},
            self._part_of(bounds),
            {"starts": bounds},
        )

    def _starts(self) -> list[int]:
        snapshot = self.snapshot()
        if snapshot.number and "starts" not in snapshot.notes:
            raise ValueError(
                f"{self._path} is not kept in ranges; merge into a new target"
            )
        return snapshot.notes.get("starts", [_MIN_KEY])

    def _rows_by_part(self, df: DataFrame, bounds: Sequence[int]) -> dict[int, int]:
        return dict(df.groupBy(self._part_of(bounds).alias("part")).count().collect())

    def _part_of(self, bounds: Sequence[int]) -> Column:
        """Return each row's partition ID by binary searching the sorted `bounds` for the largest bound <= its key."""
        bounds_array = expr(f"array({', '.join(f'{bound}L' for bound in bounds)})")
        strides = lit(
            [1 << power for power in reversed(range(len(bounds).bit_length()))]
        )

        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(bounds_array, index + stride) <= col(self._key), index + stride
            ).otherwise(index)

        return get(bounds_array, aggregate(strides, lit(0), advance))
