"""Materialized table of quarterly revenue per supplier, refreshed incrementally as order lines are received.

Each version stores a checkpoint under the `ledger` key. For every ship quarter, it holds a watermark (the latest
merged receipt date) and a checksum of the lines up to that date. Lines past the watermark are merged in. If the
checksum no longer matches because of late-arriving, updated or deleted lines, only that quarter is recomputed. Every
line is therefore counted exactly once regardless of batch boundaries, and only new lines and the affected quarters
are shuffled or written.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    lit,
    unix_date,
    when,
    year,
)

from tallydock.functions.checksums import checksum
from tallydock.functions.dates import quarter_start
from tallydock.functions.money import line_revenue
from tallydock.operators.merges import merge_sums
from tallydock.sinks.scratch import scratch_path
from tallydock.sinks.versioned import VersionedTable
from tallydock.sources.warehouse import WarehouseSource, open_warehouse

_STORED_DDL = "supplier_no long, quarter_start date, total_revenue decimal(38,4), n_lines long, is_top boolean"
_REVENUE_INPUT_COLUMNS = ("l_suppkey", "l_extendedprice", "l_discount")

# Sentinel epoch day that precedes every date. Used for lines with a null receipt date.
_EARLIEST_DAY = -(2**31)


class _QuarterStats(NamedTuple):
    """Latest receipt day, row count and sum of row hashes for a subset of one quarter's lines."""

    through: int = _EARLIEST_DAY
    n_lines: int = 0
    digest: int = 0

    def plus(self, other: _QuarterStats) -> _QuarterStats:
        return _QuarterStats(
            max(self.through, other.through),
            self.n_lines + other.n_lines,
            self.digest + other.digest,
        )


class SupplierRevenue:
    """Versioned table of revenue and line count by supplier and ship quarter, flagging each quarter's top suppliers."""

    def __init__(self, spark: SparkSession, target: str):
        self._table = VersionedTable(spark, target, _STORED_DDL)

    def read(self) -> DataFrame:
        return self._table.read()

    def refresh(self, lines: DataFrame, cuts: Iterable[date] = ()) -> None:
        """Sync the table with all `lines`, committing pending lines in batches split by receipt date at `cuts`."""
        snapshot = self._table.snapshot()
        cuts = sorted(set(cuts))
        if snapshot.number and "ledger" not in snapshot.notes:
            raise ValueError(
                "the stored table has no ledger; refresh into a new target"
            )
        checkpoint = {
            quarter: _QuarterStats(*stats)
            for quarter, stats in snapshot.notes.get("ledger", [])
        }
        annotated_lines = _annotate_shipped_lines(lines, checkpoint, cuts)
        quarter_stats = _collect_quarter_stats(annotated_lines)

        observed_stats = {}
        for (quarter, _, is_merged), stats in quarter_stats.items():
            if is_merged:
                observed_stats[quarter] = observed_stats.get(
                    quarter, _QuarterStats()
                ).plus(stats)
        stale_quarters = [
            quarter
            for quarter in checkpoint
            if observed_stats.get(quarter) != checkpoint[quarter]
        ]
        checkpoint = {
            quarter: stats
            for quarter, stats in checkpoint.items()
            if quarter not in stale_quarters
        }
        pending_lines = annotated_lines.filter(
            ~col("is_merged") | col("quarter").isin(stale_quarters)
        )

        for batch in range(len(cuts) + 1):
            reset_quarters = stale_quarters if batch == 0 else []
            affected_quarters = set(reset_quarters)
            for (quarter, stats_batch, is_merged), stats in quarter_stats.items():
                if stats_batch == batch and (
                    quarter in stale_quarters or not is_merged
                ):
                    checkpoint[quarter] = checkpoint.get(quarter, _QuarterStats()).plus(
                        stats
                    )
                    affected_quarters.add(quarter)
            if affected_quarters:
                self._merge(
                    pending_lines.filter(col("batch") == batch),
                    affected_quarters,
                    reset_quarters,
                    checkpoint,
                )

    def _merge(
        self,
        lines: DataFrame,
        quarters: set[int],
        reset_quarters: list[int],
        checkpoint: dict[int, _QuarterStats],
    ) -> None:
        increments = lines.select(
            col("l_suppkey").alias("supplier_no"),
            quarter_start("l_shipdate").alias("quarter_start"),
            line_revenue().alias("total_revenue"),
            lit(1).alias("n_lines"),
        )
        quarter = _quarter_number("quarter_start")

        def merge_increments(existing: DataFrame) -> DataFrame:
            return _flag_top_suppliers(
                merge_sums(
                    existing.filter(~quarter.isin(reset_quarters)),
                    increments,
                    ["supplier_no", "quarter_start"],
                )
            )

        self._table.apply(
            {},
            merge_increments,
            quarters,
            quarter,
            {"ledger": list(checkpoint.items())},
        )


def supplier_revenue_refresh(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    target: str | None = None,
    cuts: tuple[date, ...] = (date(1997, 1, 1), date(1998, 1, 1)),
) -> DataFrame:
    """Refresh the `SupplierRevenue` table in `target` from a warehouse's order lines, and return it.

    Lines are merged by receipt date, with a new batch starting at each date in `cuts`; null receipt dates go in the
    first batch. The result equals a full recomputation, regardless of the batch boundaries and data of earlier runs.
    """
    table = SupplierRevenue(spark, target or scratch_path(spark, "supplier-revenue"))
    table.refresh(open_warehouse(spark, source).lineitem, cuts)
    return table.read()


def _quarter_number(column: str) -> Column:
    """Encode a date's year and quarter as an integer, e.g. 19963 for Q3 1996."""
    return year(column) * 10 + F.quarter(column)


def _annotate_shipped_lines(
    lines: DataFrame, checkpoint: dict[int, _QuarterStats], cuts: list[date]
) -> DataFrame:
    """Return shipped lines with `quarter`, receipt `day`, `batch` and `is_merged` (at or before the watermark)."""
    receipt_date = col("l_receiptdate")
    batch = sum(
        (when(receipt_date >= cutoff, 1).otherwise(0) for cutoff in cuts), lit(0)
    )
    watermarks = create_map(
        *[
            lit(value)
            for quarter, stats in checkpoint.items()
            for value in (quarter, stats.through)
        ]
    )
    watermark = watermarks.cast("map<int, int>")[col("quarter")]
    return (
        lines.filter(col("l_shipdate").isNotNull())
        .withColumns({"quarter": _quarter_number("l_shipdate"), "batch": batch})
        .withColumn("day", coalesce(unix_date(receipt_date), lit(_EARLIEST_DAY)))
        .withColumn("is_merged", coalesce(col("day") <= watermark, lit(False)))
    )


def _collect_quarter_stats(
    annotated_lines: DataFrame,
) -> dict[tuple[int, int, bool], _QuarterStats]:
    """Collect stats keyed by (quarter, batch, is_merged) in one scan, with at most two rows per quarter and batch."""
    stats = annotated_lines.groupBy("quarter", "batch", "is_merged").agg(
        F.max("day"), checksum(_REVENUE_INPUT_COLUMNS)
    )
    return {
        tuple(key): _QuarterStats(day, totals.n_rows, int(totals.digest))
        for *key, day, totals in stats.collect()
    }


def _flag_top_suppliers(totals: DataFrame) -> DataFrame:
    # Both sides of the join reference both sums, so Spark aggregates the lines once and reuses the result.
    max_revenue = (
        totals.filter(col("n_lines") > 0)
        .groupBy("quarter_start")
        .agg(F.max("total_revenue").alias("best"))
    )
    # Safe to broadcast: one narrow row per quarter, so at most 40,000 rows for four-digit years.
    joined = totals.join(broadcast(max_revenue), "quarter_start")
    return joined.withColumn(
        "is_top", coalesce(col("total_revenue") == col("best"), lit(False))
    )
