"""Order and revenue totals by month and status, updated incrementally from raw order and line item files.

The latest version of every order and line item is stored range-partitioned by order key. For each batch of files, the
affected orders are aggregated before and after the update, and the delta is applied to the report. The report is
committed first: if the job stops at that point, the replayed batch skips the report and only upserts the new versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc

from tallydock.functions.money import line_revenue
from tallydock.operators.joins import broadcast_if_small
from tallydock.operators.merges import merge_sums, get_latest_records
from tallydock.operators.parsing import parse_strictly
from tallydock.schema import LINEITEM, ORDERS, Table
from tallydock.sinks.keyed import KeyedTable
from tallydock.sinks.scratch import materialize
from tallydock.sinks.sorted_out import stage_valid_and_rejected
from tallydock.sinks.staging import Staging
from tallydock.sinks.versioned import VersionedTable
from tallydock.sources.inline import create_inline_df
from tallydock.sources.storage import FileEntry, literal_glob
from tallydock.sources.text_files import TBL, line_order, read_lines
from tallydock.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    ORIGIN,
    StreamOptions,
    StreamJob,
)

_GROUP_COLUMNS = ["order_month", "o_orderstatus"]
_METRIC_COLUMNS = ["n_orders", "total_price", "n_lines", "revenue"]
_REPORT_DDL = (
    "order_month date, o_orderstatus string, n_orders long, total_price decimal(38,2), n_lines long, "
    "revenue decimal(38,4)"
)

# Order entries have a null line number and hold the month, status and price. Line item entries hold the revenue.
_KEY_COLUMNS = ["order_key", "line_number"]
_PRECEDENCE_COLUMNS = ["modified_ms", "folder", "line_seq"]
_ENTRY_DDL = (
    "order_key long, line_number int, order_month date, o_orderstatus string, total_price decimal(15,2), "
    "revenue decimal(32,4), modified_ms long, folder string, line_seq decimal(38,0)"
)


def stream_order_book(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    base_folder: str = "full",
    delta_prefix: str = "delta_",
    files_per_batch: int = 1000,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain order count, total price, line count and revenue per order month and status in `<target>/table`.

    Each `orders.tbl` and `lineitem.tbl` in `base_folder` or a folder starting with `delta_prefix` is ingested once,
    and must be complete when it appears. Records are deduplicated by latest file modification time, then last folder
    name, then last position in the file. Line items are counted once their order has arrived, and move with it if an
    update changes its group. Invalid lines are written to `<target>/quarantine`.
    """
    job = StreamJob(
        spark,
        target,
        pace,
        job="order_book",
        base_folder=base_folder,
        delta_prefix=delta_prefix,
    )
    report = VersionedTable(spark, f"{job.target}/table", _REPORT_DDL)
    entries = KeyedTable(spark, f"{job.target}/entries", _ENTRY_DDL, "order_key")

    def process_files(new_files: Sequence[FileEntry], batch_id: int) -> None:
        files = [
            file
            for file in new_files
            if file.folder == base_folder or file.folder.startswith(delta_prefix)
        ]
        if not files or entries.has_applied(ORIGIN, batch_id):
            return
        parsed_df = _parse_entries(spark, files, ORDERS).unionByName(
            _parse_entries(spark, files, LINEITEM), allowMissingColumns=True
        )
        with Staging(spark, job.target) as staging:
            staged = stage_valid_and_rejected(staging, parsed_df)
            staging.publish(
                staged.rejected, f"quarantine/batch={batch_id}", replace=True
            )
            updates_df = spark.read.schema(_ENTRY_DDL).parquet(
                literal_glob(staged.accepted)
            )
            affected_keys = updates_df.select("order_key").distinct().hint("rebalance")
            before_df = entries.near(updates_df).join(
                affected_keys, "order_key", "left_semi"
            )
            after_df = materialize(
                get_latest_records(
                    before_df.unionByName(updates_df), _KEY_COLUMNS, _PRECEDENCE_COLUMNS
                )
            )
            if not report.has_applied(ORIGIN, batch_id):
                report.apply(
                    {ORIGIN: batch_id},
                    lambda existing_df: _apply_corrections(
                        existing_df, before_df, after_df
                    ),
                )
            entries.upsert(
                {ORIGIN: batch_id},
                updates_df,
                lambda existing_df: existing_df.join(
                    affected_keys, "order_key", "left_anti"
                ).unionByName(after_df),
            )

    job.follow_files(
        source, [ORDERS.name + TBL, LINEITEM.name + TBL], files_per_batch, process_files
    )
    return report.read()


def _parse_entries(
    spark: SparkSession, files: Sequence[FileEntry], table: Table
) -> DataFrame:
    """Parse the files belonging to `table` into entries, with additional `file_name` and `rejection` columns."""
    table_files = [file for file in files if file.stem == table.name]
    modified_times = create_inline_df(
        spark,
        enumerate(file.modified_ms for file in table_files),
        "file_no int, modified_ms long",
    )
    parsed_df = parse_strictly(
        read_lines(spark, table_files).join(
            broadcast_if_small(modified_times), "file_no"
        ),
        table,
    )
    metadata_columns = [
        "modified_ms",
        "folder",
        line_order().alias("line_seq"),
        "file_name",
        "rejection",
    ]
    if table is LINEITEM:
        key_columns = col("l_orderkey").alias("order_key"), col("l_linenumber").alias(
            "line_number"
        )
        return parsed_df.select(
            *key_columns, line_revenue().alias("revenue"), *metadata_columns
        )
    month = trunc("o_orderdate", "month").alias("order_month")
    price = col("o_totalprice").alias("total_price")
    return parsed_df.select(
        col("o_orderkey").alias("order_key"),
        month,
        "o_orderstatus",
        price,
        *metadata_columns,
    )


def _apply_corrections(
    report: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    retractions = _compute_order_totals(before_df).withColumns(
        {metric: -col(metric) for metric in _METRIC_COLUMNS}
    )
    return merge_sums(
        report, _compute_order_totals(after_df).union(retractions), _GROUP_COLUMNS
    ).filter(col("n_orders") > 0)


def _compute_order_totals(entries: DataFrame) -> DataFrame:
    """Aggregate the report metrics per order, excluding line items whose order has not arrived yet."""
    orders = entries.groupBy("order_key").agg(
        *[F.max(column).alias(column) for column in (*_GROUP_COLUMNS, "total_price")],
        count("order_month").alias("n_orders"),
        count("line_number").alias("n_lines"),
        coalesce(F.sum("revenue"), lit(0)).alias("revenue"),
    )
    return orders.filter(col("n_orders") > 0).select(*_GROUP_COLUMNS, *_METRIC_COLUMNS)
