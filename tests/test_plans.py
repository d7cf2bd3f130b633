"""Tests for multi-stage pipelines: results, restarts and partial rebuilds. The malformed lines are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallydock import schema
from tallydock.plans import from_files
from tallydock.plans.buckets import bucket_by_order
from tallydock.plans.layout import arrange_by_quarter
from tallydock.plans.parameters import ParameterError, bind_parameters
from tallydock.plans.suite import report_suite_run, result_dir_name
from tallydock.plans.supplier_revenue import SupplierRevenue, supplier_revenue_refresh
from tallydock.plans.throughput import report_suite_concurrent
from tallydock.plans.wide_table import order_line_wide_table
from tallydock.reports import REPORTS, markets
from tallydock.session import changed_settings
from tallydock.statements import load_job_sql
from tests.support import (
    LARGE_TABLE_SETTINGS,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_file_mtimes,
    get_physical_plan,
    rows,
    stopping_before,
    text_of,
    write_files,
    write_warehouse,
)

ORDER_LINE = '1|1|1|1|2|100|0.10|0.50|{flag}|F|1996-01-01|1996-01-01|1996-01-01|NONE|AIR|a, "b"|\n'


def test_files_to_pricing_summary_ingests_new_files(spark, tmp_path):
    root = write_files(
        tmp_path / "in", {"a/lineitem.tbl": ORDER_LINE.format(flag=' ",') * 2}
    )
    target = tmp_path / "out"
    first_row = ("a", ' ",', "F", 4, 200, 180, 270, 2.0, 100.0, 0.1, 2)
    assert rows(from_files.files_to_pricing_summary(spark, root, str(target))) == [
        first_row
    ]
    assert text_of(next(target.glob("report/part-*"))).startswith(
        'a," "",",F,4.00,200.00,180.0000,'
    )

    write_files(
        tmp_path / "in", {"b/lineitem.tbl": "cut|\n" + ORDER_LINE.format(flag="R")}
    )
    summary_df = from_files.files_to_pricing_summary(spark, root, str(target))
    assert sorted(rows(summary_df)) == [
        first_row,
        ("b", "R", "F", 2, 100, 90, 135, 2.0, 100.0, 0.1, 1),
    ]


def test_local_supplier_volume_joins_duplicates_and_skips_completed_stages_on_restart(
    spark, tmp_path
):
    files = {
        "region.tbl": "damaged first line\n" + "1|North, far||\n" * 2,
        "nation.tbl": "1|Home|1||\n" * 3 + "2|Abroad|1||\n",
        "supplier.tbl": "1|s|a|1|p|0|c|\n" * 5 + "1|s|a|2|p|0|c|\n",
        "customer.tbl": "01|c|a|1|p|0|m|c|\n" * 7,
        "orders.tbl": "1|1|F|1|1995-05-05|p|c|0|c|\n" * 11
        + "1|1|F|n/a|1995-05-05|p|c|0|c|\n",
        "lineitem.tbl": ORDER_LINE.format(flag="R") * 13,
    }
    root = write_files(tmp_path / "in", files)
    target = tmp_path / "out"
    with stopping_before("report"):
        from_files.files_to_local_supplier_volume(spark, root, str(target))
    mtimes_before = get_file_mtimes(target)
    n_combinations = 2 * 3 * 5 * 7 * 11 * 13
    report_df = from_files.files_to_local_supplier_volume(spark, root, str(target))
    assert rows(report_df) == [
        ("North, far", "Home", 1995, 90 * n_combinations, n_combinations)
    ]
    assert {
        path: mtime
        for path, mtime in get_file_mtimes(target).items()
        if not path.startswith("report/")
    } == mtimes_before


def test_missing_file_is_treated_as_empty_table(spark, tmp_path):
    root = write_files(tmp_path / "in", {"region.tbl": "1|North||\n", "orders.tbl": ""})
    assert (
        rows(
            from_files.files_to_local_supplier_volume(
                spark, root, str(tmp_path / "out")
            )
        )
        == []
    )


def test_suite_writes_every_report_preserving_sort_order(spark, tiny_dir, tmp_path):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        summary_rows = rows(report_suite_run(spark, tiny_dir, target=str(tmp_path)))
    assert [row[0] for row in summary_rows] == list(REPORTS)
    for report_no, n_rows, seconds in summary_rows:
        files = sorted((tmp_path / result_dir_name(report_no)).glob("part-*"))
        actual = [
            tuple(record.values())
            for file in files
            for record in pq.read_table(file).to_pylist()
        ]
        assert_same_rows(
            actual,
            connect_duckdb(tiny_dir).sql(load_job_sql(REPORTS[report_no])).fetchall(),
            ordered=True,
        )
        assert n_rows == len(actual) and seconds > 0


def test_suite_skips_completed_reports_on_restart(spark, tiny_dir, tmp_path):
    def run_suite(**options):
        return report_suite_run(
            spark, tiny_dir, reports=[1, 6], target=str(tmp_path), **options
        )

    with stopping_before(result_dir_name(6)):
        run_suite()
    assert [path.name for path in tmp_path.iterdir()] == [result_dir_name(1)]
    mtimes_before = get_file_mtimes(tmp_path / result_dir_name(1))
    assert (
        run_suite().count() == 2
        and get_file_mtimes(tmp_path / result_dir_name(1)) == mtimes_before
    )
    with pytest.raises(ParameterError, match="overwrite"):
        run_suite(parameters={1: {"days": 9000}})
    assert run_suite(parameters={1: {"days": 9000}}, overwrite=True).first().n_rows == 0


@pytest.mark.parametrize(
    "options",
    [
        {"reports": [23]},
        {"reports": [1], "parameters": {2: {}}},
        {"parameters": {22: {"codes": "10"}}},
    ],
)
def test_suite_validates_all_options_before_running_reports(
    spark, tiny_dir, tmp_path, options
):
    with pytest.raises(ParameterError):
        report_suite_run(spark, tiny_dir, target=str(tmp_path), **options)
    assert list(tmp_path.iterdir()) == []


def test_concurrent_sequences_differ_and_match_serial_results(spark, odd_dir, tmp_path):
    runs = report_suite_concurrent(
        spark, odd_dir, n_sequences=2, target=str(tmp_path)
    ).collect()
    first, second = (
        {run.report_no: run.parameters for run in runs if run.sequence_no == seq_no}
        for seq_no in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(REPORTS)
    assert list(first) != list(second) and first != second
    assert len(runs) * 3600 / runs[0].reports_per_hour < sum(
        run.seconds for run in runs
    )
    for run in runs:
        report = REPORTS[run.report_no]
        serial_df = report(
            spark, odd_dir, **bind_parameters(report, json.loads(run.parameters))
        )
        actual = pq.read_table(
            tmp_path / f"sequence_{run.sequence_no}" / result_dir_name(run.report_no)
        ).to_pylist()
        assert_same_rows([tuple(record.values()) for record in actual], rows(serial_df))


def test_wide_table_rebuilds_only_selected_year_partitions(spark, tmp_path):
    def build_wide_table(price: int, ship_dates: list, **options) -> list[tuple]:
        sale = {"l_orderkey": 1, "l_extendedprice": price, "l_discount": 0}
        lines = [
            {"l_linenumber": line_no, "l_shipdate": day, **sale}
            for line_no, day in enumerate(ship_dates)
        ]
        warehouse_dir = write_warehouse(tmp_path / str(price), lineitem=lines)
        wide_df = order_line_wide_table(
            spark, warehouse_dir, target=str(tmp_path / "out"), **options
        )
        return rows(wide_df.orderBy("l_linenumber").select("ship_year", "revenue"))

    ship_dates = [None, "1995-01-01", "1996-01-01", "1997-01-01"]
    assert build_wide_table(1, ship_dates) == [
        (None, 1),
        (1995, 1),
        (1996, 1),
        (1997, 1),
    ]
    assert build_wide_table(2, ship_dates[:3], ship_years=(1996, 1997)) == [
        (None, 1),
        (1995, 1),
        (1996, 2),
    ]


def test_wide_table_is_not_published_on_join_fan_out(spark, tmp_path):
    orders = [{"o_orderkey": 1}] * 2
    lines = [{"l_orderkey": 1, "l_linenumber": 1}]
    warehouse_dir = write_warehouse(tmp_path / "in", orders=orders, lineitem=lines)
    with pytest.raises(ValueError, match="repeated keys"):
        order_line_wide_table(spark, warehouse_dir, target=str(tmp_path / "out"))
    assert list((tmp_path / "out").iterdir()) == []


def test_supplier_revenue_counts_each_line_once_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def make_lineitem_df(*sales: tuple):
        columns = (
            "l_suppkey",
            "l_shipdate",
            "l_receiptdate",
            "l_extendedprice",
            "l_discount",
        )
        return spark.createDataFrame(
            make_arrow_table(
                schema.LINEITEM, [dict(zip(columns, (*sale, 0))) for sale in sales]
            )
        )

    initial_sales = [
        (1, "1995-02-01", None, 5),
        (1, "1996-02-01", "1996-03-01", 5),
        (2, "1996-02-01", "1996-03-01", 4),
    ]
    all_lines_df = make_lineitem_df(
        *initial_sales,
        (2, "1996-03-31", "1996-04-01", 2),
        (3, "1996-03-31", "1996-04-01", None),
    )
    table = SupplierRevenue(spark, str(tmp_path))
    table.refresh(make_lineitem_df(*initial_sales))
    with stopping_before("v00000002"):
        table.refresh(all_lines_df)
    assert table.read().count() == 3
    table.refresh(all_lines_df)
    SupplierRevenue(spark, str(tmp_path)).refresh(all_lines_df, [date(1996, 3, 15)])
    assert sorted(rows(table.read())) == [
        (1, date(1995, 1, 1), 5, 1, True),
        (1, date(1996, 1, 1), 5, 1, False),
        (2, date(1996, 1, 1), 6, 2, True),
        (3, date(1996, 1, 1), None, 1, False),
    ]
    assert [path.name for path in tmp_path.glob("v0000000[2-9]/part=*")] == [
        "part=19961"
    ]


def test_incremental_refresh_matches_full_recompute(spark, odd_dir, tmp_path):
    snapshots = [
        ("FROM wh_lineitem WHERE l_receiptdate < '1998-04-01'", [date(1997, 1, 1)]),
        ("FROM wh_lineitem WHERE l_receiptdate IS NOT NULL", [date(1997, 1, 1)]),
        ("FROM wh_lineitem", [date(1996, 3, 15), date(1997, 1, 1), date(1998, 1, 1)]),
        (
            "SELECT * REPLACE (l_suppkey % 20 AS l_suppkey) FROM wh_lineitem WHERE l_shipdate > '1993-01-01'",
            [],
        ),
    ]
    for index, (lineitem_sql, cutoff_dates) in enumerate(snapshots):
        (warehouse_dir := tmp_path / str(index)).mkdir()
        connect_duckdb(odd_dir).sql(lineitem_sql).write_parquet(
            f"{warehouse_dir}/wh_lineitem.parquet"
        )
        options = {"target": f"{tmp_path}/out", "cuts": tuple(cutoff_dates)}
        if index == 2:
            with stopping_before("v00000005"):
                supplier_revenue_refresh(spark, str(warehouse_dir), **options)
        refreshed_df = supplier_revenue_refresh(spark, str(warehouse_dir), **options)
        assert assert_matches_sql(
            refreshed_df, load_job_sql(supplier_revenue_refresh), warehouse_dir
        )


def test_partitioning_writes_one_quarter_per_file_and_preserves_report_results(
    spark, odd_dir, tmp_path
):
    arrange_by_quarter(spark, odd_dir, target=str(tmp_path))
    for file in tmp_path.glob("wh_lineitem.parquet/*/part-*"):
        ship_dates = pq.ParquetFile(file).read(["l_shipdate"])[0].to_pylist()
        assert (
            len({day and (day.year, (day.month - 1) // 3) for day in ship_dates}) == 1
        )
    assert_matches_sql(
        markets.volume_shipping(spark, str(tmp_path)),
        load_job_sql(markets.volume_shipping),
        odd_dir,
    )


def test_bucketing_avoids_lineitem_shuffle_on_order_key(spark, data_dir, tmp_path):
    warehouse = bucket_by_order(
        spark, data_dir, str(tmp_path / "it's bucketed"), n_buckets=16
    )
    with changed_settings(spark, LARGE_TABLE_SETTINGS):
        for report in (REPORTS[report_no] for report_no in (3, 4, 5, 10, 21)):
            result_df = report(spark, warehouse)
            assert_matches_sql(result_df, load_job_sql(report), data_dir, ordered=True)
            assert "hashpartitioning(l_orderkey" not in get_physical_plan(result_df)


def test_skewed_order_is_not_written_to_single_bucket(spark, odd_dir, tmp_path):
    warehouse = bucket_by_order(spark, odd_dir, str(tmp_path), n_buckets=16)
    result_df = REPORTS[18](spark, warehouse)
    assert assert_matches_sql(
        result_df, load_job_sql(REPORTS[18]), odd_dir, ordered=True
    )
    assert "hashpartitioning(l_orderkey" in get_physical_plan(result_df)
