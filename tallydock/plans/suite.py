"""Run the standard reports as one restartable job."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallydock.parallel import map_concurrently
from tallydock.plans.parameters import ParameterError, bind_parameters
from tallydock.reports import REPORTS
from tallydock.sinks.scratch import scratch_path
from tallydock.sinks.staging import write_once
from tallydock.sources.inline import create_inline_df
from tallydock.sources.storage import Storage, literal_glob
from tallydock.sources.warehouse import WarehouseSource

log = logging.getLogger(__name__)

ParametersByReport = Mapping[int, Mapping[str, Any]]

_RUN_METADATA_FILE = "_run.json"


class StoredReport(NamedTuple):
    """Run metadata for a completed report, with its parameters serialized as JSON."""

    report_no: int
    n_rows: int
    seconds: float
    parameters: str


def report_suite_run(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    reports: Iterable[int] = REPORTS,
    parameters: ParametersByReport | None = None,
    target: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Run `store_reports`, and return each report's row count and runtime in seconds, as recorded when written."""
    target = target or scratch_path(spark, "reports")
    stored_reports = store_reports(
        spark,
        source,
        target,
        reports=reports,
        parameters=parameters,
        overwrite=overwrite,
    )
    rows = [
        (report.report_no, report.n_rows, report.seconds) for report in stored_reports
    ]
    return create_inline_df(spark, rows, "report_no int, n_rows long, seconds double")


def result_dir_name(report_no: int) -> str:
    """Return the name of a report's output directory within the target."""
    return f"{report_no:02d}_{REPORTS[report_no].__name__}"


def store_reports(
    spark: SparkSession,
    source: WarehouseSource,
    target: str,
    *,
    reports: Iterable[int] = REPORTS,
    parameters: ParametersByReport | None = None,
    overwrite: bool = False,
    workers: int = 4,
) -> list[StoredReport]:
    """Write each report as Parquet under `target`, `workers` at a time. File name order preserves the sort order.

    All parameters are validated up front. Unless `overwrite` is set, completed reports are skipped, and a report
    stored with different parameters raises `ParameterError`, so that a restart never reuses a mismatched result.
    """
    storage = Storage(spark, target)
    bound_params = bind_report_parameters(list(reports), parameters or {})
    params_json = {
        report_no: json.dumps(values, default=str)
        for report_no, values in bound_params.items()
    }

    def read_metadata(report_no: int) -> StoredReport | None:
        metadata_path = f"{target}/{result_dir_name(report_no)}/{_RUN_METADATA_FILE}"
        return (
            StoredReport(**storage.read_json(metadata_path))
            if storage.exists(metadata_path)
            else None
        )

    for report_no in () if overwrite else bound_params:
        if (
            previous := read_metadata(report_no)
        ) and previous.parameters != params_json[report_no]:
            raise ParameterError(
                f"report {report_no} is stored with {previous.parameters}; overwrite it to change them"
            )

    def run_report(report_no: int) -> StoredReport:
        def write_report(path: str) -> None:
            start_time = time.perf_counter()
            result = REPORTS[report_no](spark, source, **bound_params[report_no])
            result.write.parquet(path)
            seconds = time.perf_counter() - start_time
            n_rows = (
                spark.read.schema(result.schema).parquet(literal_glob(path)).count()
            )
            metadata = StoredReport(report_no, n_rows, seconds, params_json[report_no])
            storage.write_json(f"{path}/{_RUN_METADATA_FILE}", metadata._asdict())
            log.info("report %d: %d rows in %.1f s", report_no, n_rows, seconds)

        write_once(
            spark, target, result_dir_name(report_no), write_report, overwrite=overwrite
        )
        return read_metadata(report_no)

    return map_concurrently(spark, run_report, bound_params, workers)


def bind_report_parameters(
    reports: list[int], parameters: ParametersByReport
) -> dict[int, dict[str, Any]]:
    """Return each report's full, typed parameters. Raises `ParameterError` for unknown entries or invalid types."""
    if unknown := [report_no for report_no in reports if report_no not in REPORTS]:
        raise ParameterError(f"there is no report {unknown[0]!r}")
    if unused := [report_no for report_no in parameters if report_no not in reports]:
        raise ParameterError(
            f"parameters are given for report {unused[0]!r}, which is not to be run"
        )
    return {
        report_no: bind_parameters(REPORTS[report_no], parameters.get(report_no, {}))
        for report_no in reports
    }
