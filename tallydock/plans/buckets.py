"""Create a copy of the warehouse with orders and line items bucketed by order key.

Ten of the standard reports join line items to orders or group them by order. Bucketing does that shuffle once, which
helps most for reports that scan all line items. Spark stores bucketing metadata in its catalog, so open the copy with
`open_bucketed`. Reading it as a plain warehouse folder gives the same results without the speedup.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.parallel import map_concurrently
from tallydock.schema import LINEITEM, ORDERS, TABLES, Table
from tallydock.sinks.staging import write_once
from tallydock.sources.storage import Storage
from tallydock.sources.warehouse import (
    Warehouse,
    WarehouseSource,
    open_warehouse,
    table_dir,
    table_path,
)

log = logging.getLogger(__name__)

BUCKET_COLUMNS = {ORDERS: "o_orderkey", LINEITEM: "l_orderkey"}

_BUCKET_METADATA_FILE = "_buckets.json"


def bucket_by_order(
    spark: SparkSession, source: WarehouseSource, target: str, n_buckets: int
) -> Warehouse:
    """Copy the warehouse to `target`, bucketing orders and line items by order key and skipping existing tables.

    Each bucket is read by a single task, so choose `n_buckets` for about 1 GB of line items per bucket. If one order
    exceeds the average bucket size, line items are left unbucketed so that Spark can split the skew in a shuffle.
    """
    warehouse = open_warehouse(spark, source)
    max_order_lines, n_lines = (
        warehouse.lineitem.groupBy("l_orderkey")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    bucketed_tables = set(BUCKET_COLUMNS)
    if n_lines and max_order_lines * n_buckets > n_lines:
        log.warning(
            "one order holds %d of %d lines, so the lines are not bucketed",
            max_order_lines,
            n_lines,
        )
        bucketed_tables.remove(LINEITEM)

    def copy_table(table: Table) -> None:
        df = warehouse.read(table)
        if table in bucketed_tables:
            write_once(
                spark,
                target,
                table_dir(table),
                lambda path: _write_buckets(df, table, n_buckets, path),
            )
        else:
            write_once(spark, target, table_dir(table), df.write.parquet)

    map_concurrently(spark, copy_table, TABLES.values())
    return open_bucketed(spark, target)


def open_bucketed(spark: SparkSession, folder: str) -> Warehouse:
    """Open a warehouse written by `bucket_by_order`, registering its bucketed tables as external catalog tables."""
    storage = Storage(spark, folder)
    base_warehouse = open_warehouse(spark, folder)
    catalog_names = {}
    for table, key in BUCKET_COLUMNS.items():
        path = storage.qualify(table_path(folder, table))
        if table is LINEITEM and not storage.exists(f"{path}/{_BUCKET_METADATA_FILE}"):
            continue
        metadata = storage.read_json(f"{path}/{_BUCKET_METADATA_FILE}")
        catalog_names[table] = (
            f"tallydock_{table.name}_{hashlib.sha256(repr((path, metadata)).encode()).hexdigest()[:16]}"
        )
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {catalog_names[table]} ({table.ddl}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(metadata['n_buckets'])} BUCKETS LOCATION '{location}'"
        )
    return Warehouse(
        lambda table: (
            spark.table(catalog_names[table])
            if table in catalog_names
            else base_warehouse.read(table)
        )
    )


def _write_buckets(df: DataFrame, table: Table, n_buckets: int, path: str) -> None:
    """Write bucketed files. Bucketing requires `saveAsTable`, so use an external table and drop it, keeping the data."""
    spark = df.sparkSession
    key = BUCKET_COLUMNS[table]
    name = f"tallydock_staged_{uuid.uuid4().hex}"
    df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(
        key
    ).saveAsTable(name, "parquet", path=path)
    spark.sql(f"DROP TABLE {name}")
    Storage(spark, path).write_json(
        f"{path}/{_BUCKET_METADATA_FILE}", {"n_buckets": n_buckets, "written_as": name}
    )
