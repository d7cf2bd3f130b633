"""Atomically move orders and their line items from a live store to an archive store.

All four tables share one version history, so readers get a consistent snapshot from before or after a move. The live
tables are partitioned by order year, and the order date is denormalized onto each line item. A move therefore needs no
join, and scans only the partitions up to the cutoff year.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, when

from tallydock.functions.money import line_revenue, total_type
from tallydock.parallel import map_concurrently
from tallydock.schema import LINEITEM, ORDERS, Table
from tallydock.sinks.scratch import scratch_path
from tallydock.sinks.versioned import Snapshot, VersionStore
from tallydock.sources.storage import Storage
from tallydock.sources.warehouse import Warehouse, WarehouseSource, open_warehouse

LIVE, ARCHIVE = "live", "archive"

_STORED_DDL = {ORDERS: ORDERS.ddl, LINEITEM: f"{LINEITEM.ddl}, o_orderdate date"}


class OrderStores:
    """Live and archive stores for orders and line items in `target`. Only one writer may run at a time."""

    def __init__(self, spark: SparkSession, target: str):
        self._spark = spark
        self._versions = VersionStore(spark, target)

    def start(self, warehouse: Warehouse) -> None:
        """Initialize the live tables from `warehouse`. Do nothing if they are already initialized."""
        if not self._versions.version:
            order_dates_df = warehouse.orders.select(
                col("o_orderkey").alias("l_orderkey"), "o_orderdate"
            )
            lines_df = warehouse.lineitem.join(order_dates_df, "l_orderkey", "left")
            self._commit(
                {ORDERS: warehouse.orders, LINEITEM: lines_df},
                _live_partition_value(),
                lambda partition: False,
                {},
            )

    def move(self, cutoff: date) -> None:
        """Archive orders dated before `cutoff` and their line items. Undated orders and orphaned lines stay live."""
        if self._versions.has_applied("cutoff", cutoff.toordinal()):
            return

        def is_affected(partition: str) -> bool:
            store, _, year = partition.partition("_")
            return store == LIVE and year != "" and int(year) <= cutoff.year

        snapshot = self._versions.snapshot()
        affected_dfs = {
            table: self._scan(snapshot, table, is_affected) for table in _STORED_DDL
        }
        partition_expr = when(
            col("o_orderdate") < cutoff, f"{ARCHIVE}_{cutoff}"
        ).otherwise(_live_partition_value())
        self._commit(
            affected_dfs, partition_expr, is_affected, {"cutoff": cutoff.toordinal()}
        )

    def open(self, base: Warehouse) -> dict[str, Warehouse]:
        """Return both stores as warehouses from the same snapshot, reading the other six tables from `base`."""

        def as_warehouse(overrides: Mapping[Table, DataFrame]) -> Warehouse:
            return Warehouse(
                lambda table: (
                    overrides[table].select(*table.columns)
                    if table in overrides
                    else base.read(table)
                )
            )

        return {store: as_warehouse(tables) for store, tables in self._stores().items()}

    def totals(self) -> DataFrame:
        """Return the order count, line item count, total order price and line revenue per `store` and order year."""
        metric_dfs = [
            df.select(
                lit(store).alias("store"),
                F.year("o_orderdate").alias("o_year"),
                *metric_cols,
            )
            for store, tables in self._stores().items()
            for df, metric_cols in (
                (tables[ORDERS], [lit(True).alias("is_order"), "o_totalprice"]),
                (
                    tables[LINEITEM],
                    [lit(False).alias("is_order"), line_revenue().alias("revenue")],
                ),
            )
        ]
        return (
            reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs)
            .groupBy("store", "o_year")
            .agg(
                count_if("is_order").alias("n_orders"),
                count_if(~col("is_order")).alias("n_lines"),
                F.sum("o_totalprice").cast(total_type(2)).alias("total_price"),
                F.sum("revenue").alias("revenue"),
            )
        )

    def _stores(self) -> dict[str, dict[Table, DataFrame]]:
        snapshot = self._versions.snapshot()

        def read_store(store: str) -> dict[Table, DataFrame]:
            return {
                table: self._scan(
                    snapshot, table, lambda partition: partition.startswith(store)
                )
                for table in _STORED_DDL
            }

        return {store: read_store(store) for store in (LIVE, ARCHIVE)}

    def _scan(
        self, snapshot: Snapshot, table: Table, partition_filter: Callable[[str], bool]
    ) -> DataFrame:
        def should_scan(directory: str) -> bool:
            return directory.startswith(f"{table.name}/") and partition_filter(
                _parse_partition_value(directory)
            )

        return self._versions.scan(snapshot, should_scan, _STORED_DDL[table])

    def _commit(
        self,
        dfs: Mapping[Table, DataFrame],
        partition_expr: Column,
        should_replace: Callable[[str], bool],
        changes: dict[str, int],
    ) -> None:
        def write(path: str) -> list[str]:
            def write_table(table: Table) -> list[str]:
                directory = f"{path}/{table.name}"
                dfs[table].withColumn("shelf", partition_expr).write.partitionBy(
                    "shelf"
                ).parquet(directory)
                return [
                    f"{table.name}/{entry.name}"
                    for entry in Storage(self._spark, path).glob(directory, "shelf=*")
                ]

            return [
                name
                for names in map_concurrently(self._spark, write_table, dfs)
                for name in names
            ]

        self._versions.commit(
            write,
            lambda directory: should_replace(_parse_partition_value(directory)),
            changes,
            {},
        )


def archive_old_orders(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    target: str | None = None,
    cutoff: date = date(1994, 2, 15),
) -> DataFrame:
    """Archive orders dated before `cutoff` and their line items, and return totals by store and order year.

    The first run copies both tables from `source` to `target`. Subsequent runs on the same target append to the
    archive if the cutoff is later, and otherwise move nothing.
    """
    stores = OrderStores(spark, target or scratch_path(spark, "order-stores"))
    stores.start(open_warehouse(spark, source))
    stores.move(cutoff)
    return stores.totals()


def _live_partition_value() -> Column:
    return concat_ws("_", lit(LIVE), F.year("o_orderdate"))


def _parse_partition_value(directory: str) -> str:
    return directory.rpartition("=")[2]
