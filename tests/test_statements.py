"""Tests that every job with a reference SQL query matches it. The standard reports are tested separately."""

from __future__ import annotations

from pathlib import Path

import pytest

import tallydock
from tallydock.jobs import JOBS
from tallydock.reports import REPORTS
from tallydock.session import changed_settings
from tallydock.statements import load_job_sql
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_matches_sql,
    name_of,
    get_physical_plan,
    rows,
)

JOBS_WITH_SQL = [
    JOBS[path.stem]
    for path in sorted(Path(tallydock.__file__).parent.rglob("*.sql"))
    if path.stem in JOBS
]
parametrize_jobs = pytest.mark.parametrize(
    "job", [job for job in JOBS_WITH_SQL if job not in REPORTS.values()], ids=name_of
)

# Jobs that report per column, foreign key, table or parameter set return a fixed row count, even on empty input.
FIXED_ROW_COUNTS = {
    "audit_declared_constraints": 61,
    "audit_missing_references": 10,
    "export_tbl_round_trip": 8,
    "publish_consistent_warehouse": 8,
    "revenue_change_sweep": 168,
}


@parametrize_jobs
def test_job_matches_sql_on_sample_data(spark, data_dir, job):
    assert assert_matches_sql(job(spark, data_dir), load_job_sql(job), data_dir)


@parametrize_jobs
def test_job_matches_sql_on_edge_cases_without_broadcast_joins(spark, odd_dir, job):
    with changed_settings(spark, LARGE_TABLE_SETTINGS):
        result = job(spark, odd_dir)
        assert assert_matches_sql(result, load_job_sql(job), odd_dir)
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Cartesian", "NestedLoop", "Python")
    )


@parametrize_jobs
def test_job_runs_on_empty_tables(spark, empty_dir, job):
    assert len(rows(job(spark, empty_dir))) == FIXED_ROW_COUNTS.get(job.__name__, 0)
