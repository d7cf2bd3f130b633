"""Publish a copy of the warehouse that loads into a database with column, primary key and foreign key constraints."""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tallydock.export.database import is_loadable
from tallydock.functions.money import total_type
from tallydock.operators.joins import broadcast_if_small, join_group_totals
from tallydock.parallel import map_concurrently
from tallydock.schema import FOREIGN_KEYS, TABLES, ForeignKey, Table
from tallydock.sinks.scratch import scratch_path
from tallydock.sinks.staging import write_once
from tallydock.sources.inline import create_inline_df
from tallydock.sources.storage import Storage, literal_glob
from tallydock.sources.warehouse import (
    Warehouse,
    WarehouseSource,
    open_warehouse,
    table_path,
)

OUTCOMES = ("repeated", "unloadable", "orphaned", "published")


def publish_consistent_warehouse(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    target: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Publish the valid rows of all tables to `<target>/published` and return outcome counts per table.

    Rows are quarantined by the first matching rule: `repeated` for extra copies of a row, `unloadable` for NOT NULL or
    length violations, and `orphaned` for references to an unpublished row. Rows that share a key must be exact
    duplicates. The tables and quarantine are committed in a single rename; existing output is kept unless `overwrite`
    is set. `key_total` is the sum of the first column of the published rows.
    """
    warehouse, target = open_warehouse(spark, source), target or scratch_path(
        spark, "consistent"
    )
    write_once(
        spark,
        target,
        "published",
        lambda path: _write_tables(spark, warehouse, path),
        overwrite=overwrite,
    )
    published = open_warehouse(spark, f"{target}/published")

    def read_outcomes(table: Table) -> DataFrame:
        quarantined_df = read_quarantined_rows(
            spark, f"{target}/published", table
        ).select("outcome", "n_rows", lit(0).alias("key"))
        outcomes_df = quarantined_df.union(
            published.read(table).select(lit("published"), lit(1), table.columns[0])
        )
        return outcomes_df.withColumn("table_name", lit(table.name))

    outcome_counts = [
        F.sum(when(col("outcome") == name, col("n_rows"))).alias(f"n_{name}")
        for name in OUTCOMES
    ]
    key_total = F.sum(col("key").cast(total_type(0))).alias("key_total")
    totals_df = (
        reduce(DataFrame.union, map(read_outcomes, TABLES.values()))
        .groupBy("table_name")
        .agg(*outcome_counts, key_total)
    )
    return (
        create_inline_df(spark, zip(TABLES), "table_name string")
        .join(totals_df, "table_name", "left")
        .fillna(0)
    )


def read_quarantined_rows(
    spark: SparkSession, published_path: str, table: Table
) -> DataFrame:
    """Read a table's quarantined rows with their `outcome` and `n_rows`, the number of copies with that outcome."""
    reader = spark.read.schema(f"{table.ddl}, outcome string, n_rows long")
    return reader.parquet(literal_glob(_quarantine_path(published_path, table)))


def _quarantine_path(base_dir: str, table: Table) -> str:
    return f"{base_dir}/quarantine/{table.name}"


def _write_tables(spark: SparkSession, warehouse: Warehouse, output_dir: str) -> None:
    """Write tables in dependency order, validating foreign keys against the parent tables already written."""
    storage = Storage(spark, output_dir)
    published = open_warehouse(spark, output_dir)

    def write_table(table: Table) -> None:
        quarantine_dir = _quarantine_path(output_dir, table)
        _classify_rows(warehouse.read(table), table, published).write.partitionBy(
            "outcome", "n_rows"
        ).parquet(quarantine_dir)
        storage.make_dir(valid_dir := f"{quarantine_dir}/outcome=published/n_rows=1")
        storage.rename(valid_dir, table_path(output_dir, table))

    pending = list(TABLES.values())
    while ready := [
        table
        for table in pending
        if all(fk.parent not in pending for fk in _get_foreign_keys_to_check(table))
    ]:
        map_concurrently(spark, write_table, ready)
        pending = [table for table in pending if table not in ready]


def _get_foreign_keys_to_check(table: Table) -> list[ForeignKey]:
    """Return the table's foreign keys, excluding those implied by a wider composite key.

    If an order line's offer is published, so are its product and supplier, which saves two joins.
    """
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.child is table]
    return [
        fk
        for fk in foreign_keys
        if not any(set(fk.columns) < set(other.columns) for other in foreign_keys)
    ]


def _classify_rows(df: DataFrame, table: Table, published: Warehouse) -> DataFrame:
    """Deduplicate rows and assign each an `outcome`, adding a `repeated` row that counts any extra copies.

    Full rows are shuffled only once: the join that flags orphans also co-locates duplicates.
    """
    flagged_df = _flag_orphans(df, table, published)
    deduplicated_df = flagged_df.groupBy(*table.columns, "is_orphan").agg(
        count("*").alias("n_copies")
    )
    outcome = when(~is_loadable(table), "unloadable").when(col("is_orphan"), "orphaned")
    first_copy = struct(
        outcome.otherwise("published").alias("outcome"),
        lit(1).cast("long").alias("n_rows"),
    )
    duplicates = struct(
        lit("repeated").alias("outcome"), (col("n_copies") - 1).alias("n_rows")
    )
    return deduplicated_df.select(
        *table.columns, inline(array(first_copy, duplicates))
    ).filter(col("n_rows") > 0)


def _flag_orphans(df: DataFrame, table: Table, published: Warehouse) -> DataFrame:
    """Add `is_orphan`, true where a foreign key matches no published row. Only key columns are joined to the parents.

    The row's primary key is included to avoid skew from frequently referenced parents. Rows with a null in any of
    these columns are not flagged; they are unloadable.
    """
    if not (foreign_keys := _get_foreign_keys_to_check(table)):
        return df.withColumn("is_orphan", lit(False))
    join_keys = list(
        dict.fromkeys(chain(table.key, *(fk.columns for fk in foreign_keys)))
    )

    def find_orphan_keys(fk: ForeignKey) -> DataFrame:
        parent_keys_df = (
            published.read(fk.parent).select(*fk.parent.key).toDF(*fk.columns)
        )
        return df.join(
            broadcast_if_small(parent_keys_df), list(fk.columns), "left_anti"
        ).select(join_keys)

    orphan_keys_df = reduce(
        DataFrame.union, map(find_orphan_keys, foreign_keys)
    ).distinct()
    return join_group_totals(
        df, orphan_keys_df.withColumn("is_orphan", lit(True)), join_keys, "left"
    )
