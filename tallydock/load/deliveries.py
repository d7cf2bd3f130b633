"""Upsert deliveries of new and corrected orders into a table that keeps the latest version of each order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tallydock.operators.merges import get_latest_records
from tallydock.operators.parsing import parse_strictly
from tallydock.schema import ORDERS
from tallydock.sinks.keyed import ROWS_PER_PART, KeyedTable
from tallydock.sinks.scratch import scratch_path
from tallydock.sinks.sorted_out import stage_valid_and_rejected
from tallydock.sinks.staging import Staging
from tallydock.sources.raw import RawFolders, RawSource, open_raw
from tallydock.sources.storage import literal_glob
from tallydock.sources.text_files import TBL

# Ordering columns that determine an order's latest version. They are persisted, so deliveries may arrive out of order.
_PRECEDENCE = ("modified_at", "file_id", "line_seq")
_STORED_DDL = f"{ORDERS.ddl}, source_folder string, modified_at timestamp_ntz, file_id long, line_seq decimal(38,0)"


def upsert_order_deliveries(
    spark: SparkSession,
    source: RawSource,
    *,
    target: str | None = None,
    base_folder: str = "full",
    delta_prefix: str = "delta_",
    orders_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Upsert `orders.tbl` from `base_folder` and from all folders starting with `delta_prefix` into `target`.

    Existing orders are updated, new ones inserted and none deleted; invalid lines go to `<target>/quarantine`. The
    first delivery is the initial load, and all other pending deliveries are merged in one batch. The table is
    partitioned into ranges of up to `orders_per_part` keys, and a merge reads and rewrites only the affected ranges.
    Returns the orders with the `source_folder` of their latest record.
    """
    target = target or scratch_path(spark, "orders")
    raw = open_raw(spark, source)
    orders = _open_orders_table(spark, target, orders_per_part)
    folder = col("folder")
    deliveries = raw.files.filter(
        (col("file_name") == ORDERS.name + TBL)
        & ((folder == base_folder) | folder.startswith(delta_prefix))
    )
    sorted_deliveries = sorted(deliveries.collect(), key=_arrival_time_ms)
    pending = [
        delivery
        for delivery in sorted_deliveries
        if not orders.has_applied(delivery.folder, _arrival_time_ms(delivery))
    ]
    n_initial = 0 if orders.version else 1
    for batch in filter(None, (pending[:n_initial], pending[n_initial:])):
        _merge_deliveries(raw, batch, orders, Staging(spark, target))
    return read_orders(spark, target)


def read_orders(spark: SparkSession, target: str) -> DataFrame:
    """Read the orders as of the last committed merge. Safe to call while another merge is running."""
    return _open_orders_table(spark, target).read().drop(*_PRECEDENCE)


def _open_orders_table(
    spark: SparkSession, target: str, orders_per_part: int = ROWS_PER_PART
) -> KeyedTable:
    return KeyedTable(
        spark, f"{target}/orders", _STORED_DDL, "o_orderkey", orders_per_part
    )


def _arrival_time_ms(delivery: Row) -> int:
    return round(delivery.modified_at.replace(tzinfo=UTC).timestamp() * 1000)


def _merge_deliveries(
    raw: RawFolders, deliveries: Sequence[Row], orders: KeyedTable, staging: Staging
) -> None:
    files = raw.files.filter(
        col("file_id").isin([delivery.file_id for delivery in deliveries])
    )
    parsed = parse_strictly(raw.lines_of(files), ORDERS)
    with staging:
        staged = stage_valid_and_rejected(staging, parsed)
        # A failure after this step leaves a quarantine for an uncommitted version, which the next merge overwrites.
        staging.publish(
            staged.rejected, f"quarantine/version={orders.version + 1}", replace=True
        )
        accepted = staging.spark.read.schema(parsed.schema).parquet(
            literal_glob(staged.accepted)
        )
        incoming = accepted.withColumnRenamed("folder", "source_folder")
        arrival_times = {
            delivery.folder: _arrival_time_ms(delivery) for delivery in deliveries
        }

        def merge(existing: DataFrame) -> DataFrame:
            return get_latest_records(
                existing.union(incoming.select(*existing.columns)),
                ORDERS.key,
                _PRECEDENCE,
            )

        orders.upsert(arrival_times, incoming, merge)
