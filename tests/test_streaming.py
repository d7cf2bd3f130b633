"""Tests that streaming jobs match the full batch result across out-of-order increments and restarts."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallydock import schema
from tallydock.load.tables import load_table
from tallydock.plans.parameters import ParameterError
from tallydock.reports.revenue import pricing_summary
from tallydock.sinks.versioned import VersionedTable
from tallydock.statements import load_job_sql
from tallydock.streaming import reports
from tallydock.streaming.lines import stream_convert_lines
from tallydock.streaming.runner import StreamOptions, StreamJob
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    connect_duckdb,
    name_of,
    rows,
    write_files,
)

ONE_FILE_PER_BATCH = StreamOptions(max_bytes=1, state_partitions=2)
N_INCREMENTS = 3

STREAMED_TABLES = {
    stream_convert_lines: ("raw_lines",),
    reports.stream_pricing_summary: ("wh_lineitem",),
    reports.stream_monthly_promotion: ("wh_lineitem",),
    reports.stream_late_order_priority: ("wh_lineitem", "wh_orders"),
    reports.stream_large_orders: ("wh_lineitem",),
}
MERGING_JOBS = [job for job in STREAMED_TABLES if job is not stream_convert_lines]


def copy_to_inbox(
    source: str, inbox: Path, streamed_tables: tuple[str, ...], *increments: int
) -> str:
    """Copy the full static tables and the given increments of the streamed tables to the inbox."""
    for path in Path(source).glob("*.parquet"):
        table = pq.read_table(path)
        table_dir = inbox / path.name
        table_dir.mkdir(parents=True, exist_ok=True)
        if path.stem not in streamed_tables:
            pq.write_table(table, table_dir / "all.parquet")
            continue
        shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
        for increment in increments:
            pq.write_table(
                table.take(shuffled_indices[increment::N_INCREMENTS]),
                table_dir / f"{increment}.parquet",
            )
    return str(inbox)


def expected_result_sql(job) -> str:
    return load_job_sql(
        pricing_summary if job is reports.stream_pricing_summary else job
    )


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=name_of)
def test_result_matches_sql_after_each_incremental_run(spark, odd_dir, tmp_path, job):
    for increments in ((), (0,), (1, 2), ()):
        inbox = copy_to_inbox(
            odd_dir, tmp_path / "in", STREAMED_TABLES[job], *increments
        )
        result = job(
            spark, inbox, target=str(tmp_path / "out"), pace=ONE_FILE_PER_BATCH
        )
        if any(Path(inbox).glob("*/0.parquet")):
            assert_matches_sql(result, expected_result_sql(job), inbox)
        else:
            assert rows(result) == []
    assert assert_matches_sql(result, expected_result_sql(job), odd_dir)
    assert (
        spark.conf.get("spark.sql.shuffle.partitions") == "8"
        and spark.streams.active == []
    )


@pytest.mark.parametrize("job", MERGING_JOBS, ids=name_of)
def test_batch_merged_before_crash_is_applied_exactly_once(
    spark, odd_dir, tmp_path, job
):
    original_apply = VersionedTable.apply

    def apply_and_crash(table, *args):
        original_apply(table, *args)
        if table.version == 2:
            raise RuntimeError("crash")

    inbox = copy_to_inbox(
        odd_dir, tmp_path / "in", STREAMED_TABLES[job], *range(N_INCREMENTS)
    )
    with patch.object(VersionedTable, "apply", apply_and_crash), pytest.raises(
        StreamingQueryException
    ):
        job(spark, inbox, target=str(tmp_path / "out"), pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(
        job(spark, inbox, target=str(tmp_path / "out"), pace=ONE_FILE_PER_BATCH),
        expected_result_sql(job),
        odd_dir,
    )


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (reports.stream_large_orders, {"quantity": 100}),
        (reports.stream_pricing_summary, {"days": 1}),
    ],
)
def test_stream_rejects_changed_parameters_with_existing_state(
    spark, odd_dir, tmp_path, job, changed
):
    job(spark, odd_dir, target=str(tmp_path))
    with pytest.raises(ParameterError, match="new target"):
        job(spark, odd_dir, target=str(tmp_path), **changed)
    with pytest.raises(ParameterError, match="new target"):
        reports.stream_monthly_promotion(spark, odd_dir, target=str(tmp_path))
    assert assert_matches_sql(
        job(spark, odd_dir, target=str(tmp_path)), expected_result_sql(job), odd_dir
    )


@pytest.mark.parametrize("job", MERGING_JOBS, ids=name_of)
def test_streaming_plan_has_no_python_udfs(spark, odd_dir, job):
    with patch.object(
        StreamJob, "maintain", side_effect=SystemExit
    ) as mock_maintain, pytest.raises(SystemExit):
        job(spark, odd_dir)
    plan = mock_maintain.call_args.args[0]._jdf.queryExecution().analyzed().toString()
    assert "StreamingRelation" in plan and not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas")
    )


def test_streamed_lines_are_either_converted_or_quarantined(spark, odd_dir, tmp_path):
    converted = stream_convert_lines(spark, odd_dir, target=str(tmp_path))
    rejected = spark.read.parquet(str(tmp_path / "lines")).where(
        "rejection.file_name IS NOT NULL"
    )
    file_names = [f"{name}.tbl" for name in schema.TABLES]
    sql = f"SELECT count(*) FROM raw_lines JOIN raw_files USING (file_id) WHERE NOT is_dir AND file_name IN {file_names}"
    assert [(converted.count() + rejected.count(),)] == connect_duckdb(odd_dir).sql(
        sql
    ).fetchall()


def test_large_order_is_removed_when_quantity_drops_to_threshold(spark, tmp_path):
    pq.write_table(make_arrow_table(schema.ORDERS, []), tmp_path / "wh_orders.parquet")
    (tmp_path / "wh_lineitem.parquet").mkdir()
    results = []
    for increment, (line_number, quantity) in enumerate([(1, 301), (1, 301), (2, -1)]):
        line_item = {
            "l_orderkey": 1,
            "l_linenumber": line_number,
            "l_quantity": quantity,
        }
        pq.write_table(
            make_arrow_table(schema.LINEITEM, [line_item]),
            tmp_path / f"wh_lineitem.parquet/{increment}.parquet",
        )
        results.append(
            rows(
                reports.stream_large_orders(
                    spark, str(tmp_path), target=str(tmp_path / "out")
                )
            )
        )
    assert results == [[(1, 301, 1, None, None)], [(1, 301, 1, None, None)], []]


def test_running_stream_processes_newly_loaded_files(spark, tmp_path):
    def load_day(day: str) -> None:
        line = "1|1|1|1|2|100|0|0|R|F|1996-01-01|1996-01-01|1996-01-01|NONE|AIR|note|\n"
        load_table(
            spark,
            write_files(tmp_path / "in", {f"{day}/lineitem.tbl": line}),
            schema.LINEITEM,
            warehouse_dir,
        )

    warehouse_dir = str(tmp_path / "warehouse")
    load_day("monday")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            reports.stream_pricing_summary,
            spark,
            warehouse_dir,
            pace=StreamOptions(poll_interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            load_day("tuesday")
            # Call twice: the first call may return after a trigger that started before the load finished.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().first().count_order == 2
