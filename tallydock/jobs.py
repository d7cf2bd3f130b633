"""Registry of jobs by name. Each job takes a session, one source and keyword parameters, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from tallydock.analytics import estimates, forecast, late_delivery, sales, suppliers
from tallydock.audits import raw_files, tables
from tallydock.convert import inventory
from tallydock.export import consistent, csv_tables, database, tbl_files
from tallydock.load import deliveries, loose_parquet, recovery
from tallydock.plans import archive, layout, supplier_revenue, throughput, wide_table
from tallydock.reports import REPORTS
from tallydock.streaming import lines, order_book, reports


def _index_by_name(*jobs: Callable) -> dict[str, Callable]:
    return {job.__name__: job for job in jobs}


# Jobs that read raw lines from an archive or from live directories.
RAW_JOBS = _index_by_name(
    raw_files.field_count_profile,
    raw_files.infer_column_types,
    raw_files.reconcile_csv_with_source,
    raw_files.audit_repeated_keys,
    recovery.recover_damaged_lines,
    deliveries.upsert_order_deliveries,
)

JOBS = RAW_JOBS | _index_by_name(
    inventory.file_inventory,
    loose_parquet.load_loose_parquet,
    tables.audit_declared_constraints,
    tables.audit_missing_references,
    tables.audit_order_totals,
    database.unloadable_rows,
    consistent.publish_consistent_warehouse,
    csv_tables.export_table_csv,
    tbl_files.export_tbl_round_trip,
    *REPORTS.values(),
    layout.arrange_by_quarter,
    archive.archive_old_orders,
    wide_table.order_line_wide_table,
    supplier_revenue.supplier_revenue_refresh,
    throughput.report_suite_concurrent,
    sales.revenue_change_sweep,
    sales.market_share_matrix,
    sales.small_quantity_by_brand,
    suppliers.cheapest_offers_by_region,
    suppliers.supplier_delay_scorecard,
    suppliers.supplier_network_groups,
    estimates.approx_column_statistics,
    estimates.approx_supplier_counts,
    estimates.approx_pricing_summary,
    estimates.approx_delay_quantiles,
    estimates.approx_heavy_keys,
    late_delivery.late_delivery_model,
    forecast.revenue_trend_forecast,
    lines.stream_convert_lines,
    reports.stream_pricing_summary,
    reports.stream_monthly_promotion,
    reports.stream_late_order_priority,
    reports.stream_large_orders,
    order_book.stream_order_book,
)
