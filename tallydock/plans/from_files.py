"""End-to-end pipelines from raw files to a report. Rerunning with the same target skips completed steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year

from tallydock import schema
from tallydock.convert.pieces import convert_files_to_parts, list_part_files
from tallydock.convert.recipes import DECLARED
from tallydock.functions.money import line_revenue
from tallydock.load.tables import load_table
from tallydock.load.warehouse import load_files
from tallydock.operators import order_lines
from tallydock.sinks.staging import write_once
from tallydock.sources.storage import Storage, literal_glob
from tallydock.sources.text_files import CSV, list_files
from tallydock.sources.warehouse import Warehouse, open_warehouse

REPORT_DIR = "report"

# Use standard CSV quoting and preserve whitespace. By default, Spark escapes with backslashes and trims.
_REPORT_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_INPUTS_METADATA_FILE = "_inputs.json"

_LOCAL_TRADE_TABLES = (
    schema.REGION,
    schema.NATION,
    schema.SUPPLIER,
    schema.CUSTOMER,
    schema.ORDERS,
    schema.LINEITEM,
)


def files_to_pricing_summary(
    spark: SparkSession,
    root: str,
    target: str,
    *,
    days: int = order_lines.SHIP_CUTOFF_DAYS,
) -> DataFrame:
    """Load every `lineitem.tbl` below `root`, and write each folder's pricing summary as CSV to `<target>/report`."""
    loaded_table = load_table(spark, root, schema.LINEITEM, f"{target}/tables")
    totals = order_lines.aggregate_by_rate(loaded_table.rows(), days, ["folder"])
    summary = order_lines.summarise_pricing(totals, ["folder"]).orderBy(
        "folder", "l_returnflag", "l_linestatus"
    )
    return _store_report(
        summary, target, {"n_files": len(loaded_table.files()), "days": days}
    )


def files_to_local_supplier_volume(
    spark: SparkSession, folder: str, target: str
) -> DataFrame:
    """Convert a folder's files to CSV part files, load them, and write `local_trade` as CSV to `<target>/report`.

    A missing file is treated as an empty table. Malformed lines are quarantined in `<target>/csv`, and lines with
    unparseable values in `<target>/tables`.
    """
    table_names = {table.name for table in _LOCAL_TRADE_TABLES}
    source_files = [
        source
        for source in list_files(spark, folder, recursive=False)
        if source.stem in table_names
    ]
    conversion = convert_files_to_parts(
        spark, source_files, f"{target}/csv", recipe=DECLARED
    ).complete()
    part_files = list_part_files(spark, conversion, CSV)
    loaded_tables = load_files(
        spark, part_files, f"{target}/tables", suffix=CSV, tables=_LOCAL_TRADE_TABLES
    )
    report = local_trade(open_warehouse(spark, f"{target}/tables")).orderBy(
        "r_name", "n_name", "o_year"
    )
    return _store_report(
        report, target, {"n_files": sum(len(table.files()) for table in loaded_tables)}
    )


def local_trade(warehouse: Warehouse) -> DataFrame:
    """Return revenue and line count by region, nation and order year where customer and supplier share a nation.

    Newly loaded tables may contain duplicate keys, and every duplicate counts as a match. Duplicates are
    pre-aggregated into weights to avoid join fan-out.
    """

    def count_by(df: DataFrame, count_column: str, *columns) -> DataFrame:
        return df.groupBy(*columns).agg(count("*").alias(count_column))

    regions = count_by(
        warehouse.region, "n_regions", col("r_regionkey").alias("n_regionkey"), "r_name"
    )
    nations = count_by(
        warehouse.nation,
        "n_nations",
        col("n_nationkey").alias("nation"),
        "n_name",
        "n_regionkey",
    )
    suppliers = count_by(warehouse.supplier, "n_suppliers", "s_suppkey", "s_nationkey")
    customers = count_by(
        warehouse.customer,
        "n_customers",
        "c_custkey",
        col("c_nationkey").alias("nation"),
    )
    orders = (
        warehouse.orders.join(customers, col("o_custkey") == col("c_custkey"))
        .groupBy("o_orderkey", "nation", year("o_orderdate").alias("o_year"))
        .agg(F.sum("n_customers").alias("n_buyers"))
    )
    line_weight = col("n_suppliers") * col("n_buyers")
    geo_weight = col("n_nations") * col("n_regions")
    return (
        warehouse.lineitem.join(suppliers, col("l_suppkey") == col("s_suppkey"))
        .join(
            orders,
            (col("l_orderkey") == col("o_orderkey"))
            & (col("s_nationkey") == col("nation")),
        )
        .groupBy("nation", "o_year")
        .agg(
            F.sum(line_revenue() * line_weight).alias("revenue"),
            F.sum(line_weight).alias("n_lines"),
        )
        .join(nations.join(regions, "n_regionkey"), "nation")
        .groupBy("r_name", "n_name", "o_year")
        .agg(
            F.sum(col("revenue") * geo_weight).alias("revenue"),
            F.sum(col("n_lines") * geo_weight).alias("n_lines"),
        )
    )


def _store_report(report: DataFrame, target: str, inputs: dict[str, int]) -> DataFrame:
    """Write the report unless it is already stored for the same `inputs`, and read it back."""
    spark = report.sparkSession
    path = f"{target}/{REPORT_DIR}"
    storage = Storage(spark, target)

    def write_report(staging_path: str) -> None:
        report.write.options(**_REPORT_CSV_OPTIONS).csv(staging_path)
        storage.write_json(f"{staging_path}/{_INPUTS_METADATA_FILE}", inputs)

    is_stale = (
        storage.exists(path)
        and storage.read_json(f"{path}/{_INPUTS_METADATA_FILE}") != inputs
    )
    write_once(spark, target, REPORT_DIR, write_report, overwrite=is_stale)
    return (
        spark.read.schema(report.schema)
        .options(**_REPORT_CSV_OPTIONS)
        .csv(literal_glob(path))
    )
