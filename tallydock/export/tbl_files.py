"""Export tables in the pipe-delimited `.tbl` format and check the round trip for data loss."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from tallydock.functions.checksums import checksum
from tallydock.functions.delimited import fits_tbl, tbl_record
from tallydock.operators.parsing import parse_leniently
from tallydock.parallel import map_concurrently
from tallydock.schema import TABLES, Field, Table
from tallydock.sinks.scratch import scratch_path
from tallydock.sinks.staging import Staging
from tallydock.sinks.text_pieces import move_part_files, write_part_files
from tallydock.sources.inline import create_inline_df
from tallydock.sources.storage import QUARANTINE_DIR, Storage, literal_glob
from tallydock.sources.text_files import TBL
from tallydock.sources.warehouse import WarehouseSource, open_warehouse

log = logging.getLogger(__name__)

_WRITTEN, _SET_ASIDE = range(2)


def export_tbl(
    df: DataFrame, table: Table, target: str, *, overwrite: bool = False
) -> str:
    """Write rows to `<target>/<table>` and return that path. An existing directory is kept unless `overwrite` is set.

    Each task writes its own `<number>/<table>.tbl`, so the export can be converted or loaded as is. Rows with a pipe
    or line break in a string cannot be represented and are quarantined as JSON in `<target>/_quarantine/<table>`.
    """
    spark = df.sparkSession
    table_dir = f"{target}/{table.name}"
    storage = Storage(spark, target)
    if overwrite or not storage.exists(table_dir):
        with Staging(spark, target) as staging:
            part_files = write_part_files(staging, _route_rows(df, table))
            staged_table = move_part_files(
                staging, part_files[_WRITTEN], f"{{:08d}}/{table.name}{TBL}"
            )
            staged_quarantine = move_part_files(
                staging, part_files[_SET_ASIDE], "{:08d}.json"
            )
            staging.publish(
                staged_quarantine, f"{QUARANTINE_DIR}/{table.name}", replace=True
            )
            staging.publish(staged_table, table.name, replace=overwrite)
    return table_dir


def _route_rows(df: DataFrame, table: Table) -> DataFrame:
    is_exportable = col("fits")
    return df.withColumn("fits", fits_tbl(table.fields)).select(
        when(is_exportable, _WRITTEN).otherwise(_SET_ASIDE).alias("file_no"),
        spark_partition_id().alias("block"),
        monotonically_increasing_id().alias("position"),
        when(is_exportable, tbl_record(table.fields))
        .otherwise(to_json(struct(*table.columns)))
        .alias("line_text"),
    )


def export_tbl_round_trip(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    target: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Run `export_tbl` for every table, read the files back with their schemas, and reconcile them with the source.

    Returns, per table, the number of lines written, the number of rows quarantined, the total file size, and
    `n_changed`, the number of written rows altered by the round trip. The format cannot distinguish an empty string
    from null, so rows containing an empty string always change.
    """
    warehouse = open_warehouse(spark, source)
    target = target or scratch_path(spark, "export")

    def run_round_trip(table: Table) -> tuple:
        source_df = warehouse.read(table)
        table_dir = export_tbl(source_df, table, target, overwrite=overwrite)
        lines_df = spark.read.text(
            literal_glob(table_dir), recursiveFileLookup=True
        ).toDF("line_text")
        n_written, n_quarantined, n_changed = _reconcile_rows(
            source_df, parse_leniently(lines_df, table).select(*table.columns), table
        )
        return (
            table.name,
            n_written,
            n_quarantined,
            Storage(spark, table_dir).total_size(table_dir),
            n_changed,
        )

    ddl = "table_name string, n_written long, n_set_aside long, n_bytes long, n_changed long"
    return create_inline_df(
        spark, map_concurrently(spark, run_round_trip, TABLES.values()), ddl
    )


def _reconcile_rows(
    source_df: DataFrame, exported_df: DataFrame, table: Table
) -> tuple[int, int, int]:
    """Return the counts of rows read back, rows the format cannot represent, and rows that changed.

    Checksums verify that only empty strings changed, without shuffling the rows. A row-level comparison runs only on
    a checksum mismatch.
    """
    is_exportable = col("fits")
    has_empty_string = array_contains(
        array(*[field.name for field in table.fields if field.is_text]), ""
    )
    source_stats_df = source_df.withColumn("fits", fits_tbl(table.fields)).agg(
        checksum(map(_empty_text_to_null, table.fields), only=is_exportable),
        count_if(~is_exportable),
        count_if(is_exportable & has_empty_string),
    )
    expected_checksum, n_quarantined, n_changed = source_stats_df.first()
    actual_checksum = exported_df.agg(checksum(table.columns)).first()[0]
    if actual_checksum != expected_checksum:
        log.warning(
            "%s%s differs from its table in more than empty texts", table.name, TBL
        )
        n_changed = (
            source_df.filter(fits_tbl(table.fields)).exceptAll(exported_df).count()
        )
    return actual_checksum.n_rows, n_quarantined, n_changed


def _empty_text_to_null(field: Field) -> Column:
    value = col(field.name)
    return when(value != "", value) if field.is_text else value
